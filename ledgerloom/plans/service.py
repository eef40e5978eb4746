"""Handle on-demand wallet fetch requests and record their results."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.addresses import is_non_empty
from ledgerloom.functions.json_text import parse_json_object
from ledgerloom.functions.times import utc_now
from ledgerloom.operators import decode, raw_store, registry
from ledgerloom.operators.keyed import join_lookup, prefilter_by_keys
from ledgerloom.plans.ingest import parse_native_items, build_quarantine_writes
from ledgerloom.schemas import (
    RAW_TRANSACTIONS,
    RAW_WALLETS,
    WALLET_COLUMNS,
    WALLET_REQUESTS,
    Table,
)
from ledgerloom.sources.explorer import (
    Transport,
    filter_attempted_requests,
    explorer_fetch,
)
from ledgerloom.sources.parquet import create_literal_df
from ledgerloom.sources.scratch import ScratchSpace
from ledgerloom.sources.store import Replace, Store, Upsert

# Results of the latest batch of fetch requests, and their possible status messages.
FETCH_RESULTS = Table(
    "fetch_answers",
    {
        "request_id": "bigint",
        "address": "string",
        "response_id": "bigint",
        "message": "string",
        "transactions_saved": "int",
        "error": "string",
    },
)
FETCHED_MESSAGE = "Data fetched successfully"
DECLINED_MESSAGE = "No transactions found or API error"
FAILED_MESSAGE = "Error fetching data"


def serve_fetch_requests(
    requests: DataFrame | str,
    transport: Transport,
    raw: Store,
    as_of: datetime | None = None,
) -> DataFrame:
    """Fetch a single address at `as_of`, or a DataFrame of requests; return a result per request.

    Addresses are lowercased but not validated, and unknown ones are added even if their fetch
    fails. The explorer is called once per wallet. Each request's timestamp is used as the fetch
    time, so a transfer between two wallets is attributed to the one requested last.
    """
    if isinstance(requests, str):
        request = dict(
            zip(WALLET_REQUESTS.columns, (0, "fetch", requests, as_of or utc_now()))
        )
        requests = create_literal_df(raw.spark, WALLET_REQUESTS.columns, [request])
    fetch_requests = registry.normalize_requests(requests, "fetch").filter(
        is_non_empty(F.col("address"))
    )
    fetch_requests = fetch_requests.withColumnRenamed("address", "wallet_address")
    fetch_columns = {
        "fetched_at": F.col("requested_at"),
        "response_id": F.col("request_id"),
    }
    result_renames = {"wallet_address": "address", "saved": "transactions_saved"}
    with ScratchSpace(raw.spark) as scratch:
        fetch_requests = scratch.table(fetch_requests.distinct())
        latest_expr = F.max(F.struct("requested_at", "request_id")).alias("last")
        latest_requests = (
            fetch_requests.groupBy("wallet_address")
            .agg(latest_expr)
            .select("wallet_address", "last.*")
        )
        addresses = latest_requests.select(F.col("wallet_address").alias("address"))
        responses = explorer_fetch(addresses, transport, actions=[decode.NATIVE_ACTION])
        items = scratch.table(parse_native_items(responses))
        results = scratch.table(_build_fetch_results(fetch_requests, responses, items))

        transfers = (
            decode.native_transfers(items)
            .join(latest_requests, "wallet_address")
            .withColumns(fetch_columns)
        )
        documents = raw_store.upsert_raw_transactions(
            raw.read(RAW_TRANSACTIONS), transfers
        )
        wallets = registry.record_fetch_counts(
            raw.read(RAW_WALLETS), results.withColumns(fetch_columns)
        )
        raw.commit(
            Upsert(RAW_TRANSACTIONS, documents),
            Upsert(RAW_WALLETS, wallets),
            Replace(FETCH_RESULTS, results.withColumnsRenamed(result_renames)),
            *build_quarantine_writes(filter_attempted_requests(items)),
        )
    return raw.read(FETCH_RESULTS)


def with_wallet_state(results: DataFrame, raw: Store) -> DataFrame:
    """Enrich the results with each address's wallet document and `stored_transactions` count."""
    wallets = prefilter_by_keys(raw.read(RAW_WALLETS), results, "address")
    documents = raw.read(RAW_TRANSACTIONS).withColumnRenamed(
        "wallet_address", "address"
    )
    candidates = prefilter_by_keys(
        documents, prefilter_by_keys(documents, results, "address"), "hash"
    )
    counts = (
        raw_store.get_current_documents(candidates, "hash").groupBy("address").count()
    )
    wallet_states = raw_store.get_current_documents(wallets, "address").join(
        counts, "address", "left"
    )
    stored_count = F.coalesce("count", F.lit(0)).alias("stored_transactions")
    return join_lookup(
        results,
        wallet_states.select("address", *WALLET_COLUMNS, stored_count),
        "address",
    )


def _build_fetch_results(
    requests: DataFrame, responses: DataFrame, items: DataFrame
) -> DataFrame:
    status = parse_json_object(F.col("body"), "status string")["status"]
    error = F.when(~decode.succeeded(), F.coalesce("error_message", "outcome"))
    errors = decode.get_item_responses(items).select(
        "wallet_address", error.alias("error")
    )
    outcomes = (
        responses.select("wallet_address", "response_id", status.alias("status"))
        .join(
            decode.summarize_native_fetches(items).select("wallet_address", "saved"),
            "wallet_address",
        )
        .join(errors, "wallet_address")
    )
    message = F.when(F.col("saved").isNotNull(), FETCHED_MESSAGE).when(
        F.col("status") != "1", DECLINED_MESSAGE
    )
    results = join_lookup(requests, outcomes, "wallet_address")
    return results.withColumn("message", message.otherwise(FAILED_MESSAGE))
