"""Wallet documents in the raw store: registration, lookup and watch list selection.

Functions that update the store return only the inserted or updated documents.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.addresses import (
    is_non_empty,
    looks_like_address,
    normalize_address,
)
from ledgerloom.functions.keys import document_id
from ledgerloom.functions.times import timestamp_literal
from ledgerloom.operators.keyed import join_lookup, first_per_key, prefilter_by_keys
from ledgerloom.operators.ordered import with_window_measures, running_sum
from ledgerloom.operators.raw_store import with_stored_document
from ledgerloom.schemas import RAW_WALLETS

ROUTES = ("register", "fetch", "lookup")
# Maximum number of wallet documents listed, and of addresses then fetched, per fetch cycle.
LIST_LIMIT = 1000
FETCH_LIMIT = 100


def normalize_requests(requests: DataFrame, *routes: str) -> DataFrame:
    """Filter requests to the given routes and lowercase the address without trimming it."""
    return requests.filter(F.col("route").isin(*routes)).withColumn(
        "address", F.lower("address")
    )


def _build_wallet_documents(
    rows: DataFrame, created_at: Column, **fields: Column
) -> DataFrame:
    """Set `fields` on each row's `stored` document, creating the document if it does not exist."""
    stored = F.col("stored")
    doc_id = F.coalesce(stored["doc_id"], document_id(created_at, F.col("address")))
    values = {name: stored[name] for name in RAW_WALLETS.columns}
    values |= {"doc_id": doc_id, "address": F.col("address"), **fields}
    return rows.select(
        *(
            values[name].cast(data_type).alias(name)
            for name, data_type in RAW_WALLETS.columns.items()
        ),
        stored.isNull().alias("is_new"),
    )


def _initialize_wallet_documents(
    rows: DataFrame, timestamp: Column, balance: Column
) -> DataFrame:
    fields = {
        "transaction_count": F.lit(0),
        "added_at": timestamp,
        "last_updated": timestamp,
    }
    return _build_wallet_documents(rows, timestamp, balance_eth=balance, **fields)


def reset_wallets(wallets: DataFrame, registrations: DataFrame) -> DataFrame:
    """Create or reset the document of each distinct `address` as of its `registered_at`."""
    joined = with_stored_document(registrations, wallets, "address")
    return _initialize_wallet_documents(
        joined, F.col("registered_at"), balance=F.lit(0.0)
    )


def create_missing_wallets(wallets: DataFrame, addresses: DataFrame) -> DataFrame:
    """Create default documents, as of `seen_at`, for the distinct addresses not yet in the store."""
    missing = with_stored_document(addresses, wallets, "address").filter(
        F.col("stored").isNull()
    )
    return _initialize_wallet_documents(missing, F.col("seen_at"), balance=F.lit(None))


def build_wallets_from_history(wallets: DataFrame, history: DataFrame) -> DataFrame:
    """Build wallet documents from each address's full history (see `aggregate_request_history`).

    A registration always takes precedence. Otherwise a wallet is created as of its first fetch
    request, unless it was stored before any request (`was_stored`), in which case it is unchanged.
    """
    is_registered = F.col("registered_at").isNotNull()
    changes = history.filter(is_registered | ~F.col("was_stored"))
    joined = with_stored_document(changes, wallets, "address")
    return _initialize_wallet_documents(
        joined, F.coalesce("registered_at", "seen_at"), F.when(is_registered, 0.0)
    )


def aggregate_registrations(requests: DataFrame) -> DataFrame:
    """Return the first registration request ID and latest registration time per accepted address."""
    return (
        normalize_requests(requests, "register")
        .filter(looks_like_address(F.col("address")))
        .groupBy("address")
        .agg(
            F.min(F.struct("requested_at", "request_id"))["request_id"].alias(
                "first_request_id"
            ),
            F.max("requested_at").alias("registered_at"),
        )
    )


def registration_outcomes(
    requests: DataFrame, registrations: DataFrame, documents: DataFrame
) -> DataFrame:
    """Classify each registration request using `aggregate_registrations` and `reset_wallets` output.

    The outcome is `rejected` for a malformed address, `new` for the request that created the
    wallet, and `existing` otherwise.
    """
    lookup = registrations.join(
        documents.select("address", "is_new", "added_at"), "address"
    )
    outcome = (
        F.when(F.col("is_new").isNull(), "rejected")
        .when(
            F.col("is_new") & (F.col("request_id") == F.col("first_request_id")), "new"
        )
        .otherwise("existing")
    )
    return join_lookup(
        normalize_requests(requests, "register").distinct(), lookup, "address"
    ).select(
        "request_id",
        "address",
        outcome.alias("outcome"),
        F.col("added_at").alias("stored_added_at"),
    )


def record_fetch_counts(wallets: DataFrame, fetches: DataFrame) -> DataFrame:
    """Record the time and item count of each wallet's latest successful fetch.

    New wallets are inserted even if no fetch succeeded. The stored count is the size of one page,
    not the wallet's total number of transactions.
    """
    successful_fetch = F.when(
        F.col("saved").isNotNull(), F.struct("fetched_at", "response_id", "saved")
    )
    fetch_summary = fetches.groupBy(F.col("wallet_address").alias("address")).agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max(successful_fetch).alias("success"),
    )
    first_fetched_at = F.col("first_fetched_at")
    last_success = F.col("success")
    is_new = F.col("stored").isNull()
    return _build_wallet_documents(
        with_stored_document(fetch_summary, wallets, "address").filter(
            is_new | last_success.isNotNull()
        ),
        first_fetched_at,
        transaction_count=F.coalesce(last_success["saved"], F.lit(0)),
        added_at=F.when(is_new, first_fetched_at).otherwise(F.col("stored.added_at")),
        last_updated=F.coalesce(last_success["fetched_at"], first_fetched_at),
    )


def upsert_discovered_wallets(
    wallets: DataFrame, counts: DataFrame, as_of: datetime
) -> DataFrame:
    """Upsert the `transaction_count` of each discovered address; `added_at` is set only on insert."""
    now = timestamp_literal(as_of)
    return _build_wallet_documents(
        with_stored_document(counts, wallets, "address"),
        now,
        transaction_count=F.col("transaction_count"),
        added_at=F.when(F.col("stored").isNull(), now).otherwise(
            F.col("stored.added_at")
        ),
        last_updated=now,
    )


def aggregate_request_history(requests: DataFrame) -> DataFrame:
    """Return the latest registration time and first fetch request time for each address."""
    address = F.col("address")
    route = F.col("route")
    requested_at = F.col("requested_at")
    is_registration = (route == "register") & looks_like_address(address)
    is_fetch = (route == "fetch") & is_non_empty(address)
    return (
        normalize_requests(requests, "register", "fetch")
        .filter(is_registration | is_fetch)
        .groupBy("address")
        .agg(
            F.max(F.when(is_registration, requested_at)).alias("registered_at"),
            F.min(F.when(is_fetch, requested_at)).alias("seen_at"),
        )
    )


def lookup_wallets(wallets: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the document, if any, matching each lookup request's lowercased address."""
    lookups = normalize_requests(requests, "lookup").select("request_id", "address")
    candidates = first_per_key(
        prefilter_by_keys(wallets, lookups, "address"), "address", F.col("doc_id")
    )
    matched = join_lookup(lookups.distinct(), candidates, "address", "inner")
    return matched.select("request_id", *RAW_WALLETS.columns)


def build_watch_list(
    wallets: DataFrame, list_limit: int = 0, fetch_limit: int = 0
) -> DataFrame:
    """Return the distinct normalized addresses to fetch. A limit of 0 or less means no limit.

    `list_limit` applies first, to documents sorted by stored address, whether valid or not.
    `fetch_limit` then applies to the sorted normalized addresses.
    """
    addresses = wallets.select("address")
    if list_limit > 0:
        addresses = addresses.orderBy(F.asc_nulls_last("address")).limit(list_limit)
    normalized = addresses.select(normalize_address(F.col("address")).alias("address"))
    watch_list = normalized.dropna().distinct()
    return (
        watch_list.orderBy("address").limit(fetch_limit)
        if fetch_limit > 0
        else watch_list
    )


def get_monitored_wallets(
    wallets: DataFrame, list_limit: int = LIST_LIMIT, fetch_limit: int = FETCH_LIMIT
) -> DataFrame:
    """Return the watch list for one fetch cycle, with each address's position."""
    watch_list = build_watch_list(wallets, list_limit, fetch_limit)
    if list_limit > 0 or fetch_limit > 0:
        return watch_list.withColumn(
            "list_position", F.row_number().over(Window.orderBy("address"))
        )
    single_group = watch_list.withColumn("list", F.lit(0))
    ranked = with_window_measures(
        single_group, "list", [F.col("address")], {"place": running_sum(F.lit(1))}
    )
    return ranked.select("address", F.col("place").cast("int").alias("list_position"))
