"""Completeness, timeliness and accuracy audits for loads from the raw store to the warehouse."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.addresses import is_non_empty
from ledgerloom.functions.amounts import from_wei, zero_if_null
from ledgerloom.functions.times import whole_seconds_between
from ledgerloom.operators.keyed import first_per_key, prefilter_by_keys
from ledgerloom.operators.ordered import flag_upper_half
from ledgerloom.operators.raw_store import get_current_documents
from ledgerloom.operators.staging import get_latest_loads
from ledgerloom.operators.warehouse import is_past
from ledgerloom.schemas import ADDRESS_COLUMNS, TRANSFER_COLUMNS

_COMPARED_COLUMNS = (*TRANSFER_COLUMNS, "tx_timestamp")


def reconcile_raw_and_warehouse(
    documents: DataFrame, transactions: DataFrame, cursor: datetime | None
) -> DataFrame:
    """Return the hashes whose records do not match between the raw store and the warehouse.

    A raw-only hash is `pending` if the next sync will read it. Otherwise it is `missed` and needs a
    full reload. The other findings are `warehouse_only` and `differs`.
    """

    def normalize_column(name: str) -> Column:
        if name in ADDRESS_COLUMNS:
            return F.lower(name)
        return F.coalesce(name, F.lit(False)) if name == "is_error" else F.col(name)

    values = F.struct(
        *(normalize_column(name).alias(name) for name in _COMPARED_COLUMNS)
    )
    raw_rows = get_current_documents(documents, "hash").select(
        "hash", "doc_id", "fetched_at", values.alias("raw")
    )
    warehouse_rows = get_latest_loads(
        transactions.filter(is_non_empty(F.col("hash")))
    ).select("hash", "id", values.alias("stored"))
    column_matches = {
        name: F.col("raw")[name].eqNullSafe(F.col("stored")[name])
        for name in _COMPARED_COLUMNS
    }
    differing_columns = F.concat_ws(
        ",", *(F.when(~is_equal, name) for name, is_equal in column_matches.items())
    )
    finding = (
        F.when(F.col("id").isNull() & is_past("fetched_at", cursor), "pending")
        .when(F.col("id").isNull(), "missed")
        .when(F.col("doc_id").isNull(), "warehouse_only")
        .otherwise("differs")
    )
    return (
        raw_rows.join(warehouse_rows, "hash", "full")
        .filter(~F.col("raw").eqNullSafe(F.col("stored")))
        .select(
            "hash",
            finding.alias("finding"),
            "doc_id",
            "id",
            F.when(finding == "differs", differing_columns).alias("differing_columns"),
        )
    )


def late_arrival_audit(transactions: DataFrame) -> DataFrame:
    """Summarize late-arriving rows and load latency for each transaction date.

    A row is late if it was first loaded after its transaction date. A daily summary refresh can
    miss these rows because it does not recompute past dates.
    """
    event_time = F.col("tx_timestamp")
    load_time = F.col("loaded_at")
    loaded_rows = transactions.filter(load_time.isNotNull())
    group_columns = {
        "transaction_date": event_time.cast("date"),
        "delay": whole_seconds_between(event_time, load_time),
    }
    is_late = load_time.cast("date") > event_time.cast("date")
    delays = (
        first_per_key(loaded_rows, "hash", load_time, F.col("id"))
        .filter(event_time.isNotNull())
        .withColumns(group_columns)
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_late).alias("late_rows"),
            F.sum(F.when(is_late, F.col("value_eth"))).alias("late_volume"),
        )
    )
    return (
        flag_upper_half(
            delays,
            "transaction_date",
            "delay",
            "rows",
            loaded_rows.withColumns(group_columns),
        )
        .groupBy("transaction_date")
        .agg(
            F.sum("rows").alias("transaction_count"),
            F.sum("late_rows").alias("late_count"),
            zero_if_null(F.sum("late_volume")).alias("late_volume_eth"),
            F.min(F.when(F.col("in_upper_half"), F.col("delay"))).alias(
                "median_delay_seconds"
            ),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def find_token_amounts_in_marts(
    documents: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return wallets whose ETH volume includes token amounts, with reported and ETH-only volumes.

    A crawl stores amounts in whole-token units in `value_eth`, and the sync drops the token
    metadata. A deduplicated warehouse row is a token row if its raw document has the same amount
    from a token transfer. The contract address persists after a later ETH upsert, so that case is
    detected by a token name and symbol of ETH, or by a `value_wei` that matches the amount.
    """
    has_contract = is_non_empty(F.col("contract_address"))
    is_eth = (F.col("token_name") == "ETH") & (F.col("token_symbol") == "ETH")
    is_eth |= from_wei(F.col("value_wei")) == F.col("value_eth")
    candidates = prefilter_by_keys(documents, documents.filter(has_contract), "hash")
    token_transfers = (
        get_current_documents(candidates, "hash")
        .filter(has_contract & ~is_eth.eqNullSafe(True))
        .select("hash", F.col("value_eth").alias("token_amount"))
    )
    value = F.col("value_eth")
    is_token = value.isNotNull() & value.eqNullSafe(F.col("token_amount"))
    return (
        get_latest_loads(transactions)
        .filter(F.col("wallet_address").isNotNull())
        .join(token_transfers, "hash", "left")
        .groupBy(F.lower("wallet_address").alias("wallet_address"))
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_if(is_token).alias("token_rows"),
            F.sum(value).alias("reported_volume_eth"),
            zero_if_null(F.sum(F.when(~is_token, value))).alias("native_volume_eth"),
        )
        .filter(F.col("token_rows") > 0)
    )
