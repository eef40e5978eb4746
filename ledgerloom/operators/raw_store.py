"""Transaction documents in the raw store, with field-level last-write-wins semantics."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.addresses import (
    explode_endpoints,
    has_address_length,
    is_non_empty,
)
from ledgerloom.functions.keys import document_id
from ledgerloom.operators.keyed import first_per_key, prefilter_by_keys, union_all
from ledgerloom.schemas import RAW_TRANSACTIONS

# The order in which writes are applied to the store.
ARRIVAL_ORDER = ("fetched_at", "response_id", "item_index")
_UPSERT_COLUMNS = [
    name for name in RAW_TRANSACTIONS.columns if name not in ("doc_id", "hash")
]


def get_current_documents(documents: DataFrame, key: str) -> DataFrame:
    """Return the current document per non-empty key: the oldest one, which updates also target."""
    return first_per_key(
        documents.filter(is_non_empty(F.col(key))), key, F.col("doc_id")
    )


def with_stored_document(batch: DataFrame, documents: DataFrame, key: str) -> DataFrame:
    """Add a `stored` struct with the current document, or null, to a batch with unique keys."""
    current = get_current_documents(prefilter_by_keys(documents, batch, key), key)
    return batch.join(
        current.select(key, F.struct(*documents.columns).alias("stored")), key, "left"
    )


def upsert_raw_transactions(documents: DataFrame, *sources: DataFrame) -> DataFrame:
    """Return the new state of the documents inserted or updated by a batch of writes.

    Each DataFrame in `sources` writes only the fields in its schema. A field takes its value from
    the latest write that includes it, even if null, and otherwise keeps its stored value.
    """
    fields_by_sources = defaultdict(list)
    for field in _UPSERT_COLUMNS:
        if source_indices := tuple(
            n for n, source in enumerate(sources) if field in source.columns
        ):
            fields_by_sources[source_indices].append(field)

    last_writes = []
    values = {field: F.col("stored")[field] for field in _UPSERT_COLUMNS}
    for n, (source_indices, fields) in enumerate(fields_by_sources.items()):
        arrival_key = F.when(
            F.col("shape").isin(*source_indices), F.struct(*ARRIVAL_ORDER)
        )
        last_writes.append(F.max_by(F.struct(*fields), arrival_key).alias(f"last_{n}"))
        last_write = F.col(f"last_{n}")
        for field in fields:
            values[field] = F.when(last_write.isNotNull(), last_write[field]).otherwise(
                values[field]
            )

    writes = union_all(
        source.withColumn("shape", F.lit(n)) for n, source in enumerate(sources)
    )
    batch = writes.groupBy("hash").agg(
        F.min("fetched_at").alias("created_at"), *last_writes
    )
    doc_id = F.coalesce(
        "stored.doc_id", document_id(F.col("created_at"), F.col("hash"))
    )
    return with_stored_document(batch, documents, "hash").select(
        doc_id.alias("doc_id"),
        "hash",
        *(value.alias(field) for field, value in values.items()),
    )


def _explode_addresses(transfers: DataFrame) -> DataFrame:
    address = explode_endpoints(F.col("from_address"), F.col("to_address")).alias(
        "address"
    )
    endpoints = transfers.select("from_address", "to_address", address)
    return endpoints.filter(has_address_length(F.col("address")))


def discover_addresses(transfers: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the distinct sender and receiver addresses of valid length in `transfers`.

    `transaction_count` is the number of `documents` involving each address, and may be 0.
    """
    is_seen = F.col("is_seen")
    endpoints = union_all(
        _explode_addresses(rows).select("address", F.lit(seen).alias("is_seen"))
        for rows, seen in ((transfers, True), (documents, False))
    )
    aggregations = F.bool_or(is_seen).alias("is_seen"), F.count_if(~is_seen).alias(
        "transaction_count"
    )
    return (
        endpoints.groupBy("address").agg(*aggregations).filter(is_seen).drop("is_seen")
    )


def count_transfers_by_address(transfers: DataFrame) -> DataFrame:
    """Count total, sent and received transfers per case-sensitive address."""
    address = F.col("address")
    return (
        _explode_addresses(transfers)
        .groupBy("address")
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_if(F.col("from_address") == address).alias("sent_count"),
            F.count_if(F.col("to_address") == address).alias("received_count"),
        )
    )
