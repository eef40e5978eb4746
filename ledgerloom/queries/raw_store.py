"""Queries for wallet service requests and the raw document store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.addresses import normalize_address, validate_address
from ledgerloom.operators import raw_store, registry, statistics
from ledgerloom.operators.documents import profile_fields
from ledgerloom.operators.listings import paginate_documents
from ledgerloom.plans import dumps, ingest
from ledgerloom.queries.snapshot import create_working_store
from ledgerloom.schemas import (
    ADDRESS_COLUMNS,
    DOCUMENT_DUMP,
    RAW_TRANSACTIONS,
    RAW_WALLETS,
    TRANSFER_COLUMNS,
    WALLET_REQUESTS,
)
from ledgerloom.sources.json_lines import read_export
from ledgerloom.sources.parquet import scan
from ledgerloom.sources.scratch import new_scratch_path


def register_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all registration requests to the raw wallets and return each request's outcome."""
    requests = scan(spark, data_dir, WALLET_REQUESTS)
    return ingest.register_wallets(requests, create_working_store(spark, data_dir))


def ensure_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw wallets that fetch requests create without registration or validation."""
    requests = scan(spark, data_dir, WALLET_REQUESTS)
    return ingest.ensure_wallets(requests, create_working_store(spark, data_dir)).drop(
        "doc_id"
    )


def lookup_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wallet document for each lookup request, omitting unmatched requests."""
    return registry.lookup_wallets(
        scan(spark, data_dir, RAW_WALLETS), scan(spark, data_dir, WALLET_REQUESTS)
    )


def validate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's address after lenient and strict validation, null where invalid."""
    address = F.col("address")
    return (
        scan(spark, data_dir, WALLET_REQUESTS)
        .select(
            "request_id",
            normalize_address(address).alias("normalized_address"),
            validate_address(address).alias("validated_address"),
        )
        .distinct()
    )


def monitored_wallets(
    spark: SparkSession,
    data_dir: str,
    list_limit: int = registry.LIST_LIMIT,
    fetch_limit: int = registry.FETCH_LIMIT,
    fallback: Sequence[str] = (),
) -> DataFrame:
    """Return the normalized, deduplicated, sorted and limited watch list for one fetch cycle."""
    return ingest.select_watched_wallets(
        spark,
        lambda: scan(spark, data_dir, RAW_WALLETS),
        list_limit,
        fetch_limit,
        fallback,
    )


def list_wallets(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the first page of wallet documents, sorted by address, with the total count."""
    return paginate_documents(scan(spark, data_dir, RAW_WALLETS), "address", limit)


def page_transactions(
    spark: SparkSession, data_dir: str, limit: int = 100, skip: int = 200
) -> DataFrame:
    """Return a page of raw transactions sorted by hash (default: third), with the total count."""
    documents = scan(spark, data_dir, RAW_TRANSACTIONS)
    projected = documents.select(
        "doc_id", "hash", *TRANSFER_COLUMNS, "tx_timestamp", "fetched_at"
    )
    return paginate_documents(projected, "hash", limit, skip)


def address_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sent, received and total transactions for each address in the raw store."""
    documents = raw_store.get_current_documents(
        scan(spark, data_dir, RAW_TRANSACTIONS), "hash"
    )
    return raw_store.count_transfers_by_address(documents)


def raw_volume_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw store's row counts and its total, average and maximum amount."""
    return statistics.raw_volume_stats(
        scan(spark, data_dir, RAW_WALLETS), scan(spark, data_dir, RAW_TRANSACTIONS)
    )


def scan_document_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of a mixed-document JSON Lines dump into typed rows with defaults."""
    return dumps.scan_document_dump(
        scan(spark, data_dir, DOCUMENT_DUMP), create_working_store(spark)
    )


def document_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields present in the document dump, with their JSON types and frequencies."""
    return profile_fields(scan(spark, data_dir, DOCUMENT_DUMP))


def export_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw store as JSON Lines and read the transactions back as they were written."""
    export_path = new_scratch_path(spark, "export")
    dumps.export_raw_documents(create_working_store(spark, data_dir), export_path)
    return read_export(spark, RAW_TRANSACTIONS, export_path).select(
        "doc_id",
        "hash",
        *ADDRESS_COLUMNS,
        "value_eth",
        "value_wei",
        "value_raw",
        "gas_used",
        "gas_price",
        "block_number",
        "is_error",
        "tx_timestamp",
        "fetched_at",
        "token_name",
        "token_symbol",
        "contract_address",
    )
