"""Approximate metrics from bounded-size sketches, which avoid shuffling every address."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.addresses import explode_endpoints, is_non_empty
from ledgerloom.operators.staging import filter_dated, transaction_date
from ledgerloom.operators.statistics import row_count
from ledgerloom.schemas import Table

_SKETCH_COLUMNS = {
    "wallets": "wallet_address",
    "senders": "from_address",
    "receivers": "to_address",
}
DAILY_SKETCHES = Table(
    "daily_address_sketches",
    {
        "transaction_date": "date",
        "transaction_count": "bigint",
        **dict.fromkeys(_SKETCH_COLUMNS, "binary"),
    },
    key=("transaction_date",),
)
# 2^14 HyperLogLog registers take at most 16 KB and have a standard error of 0.8%.
_REGISTER_BITS = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_address_sketches(staged: DataFrame) -> DataFrame:
    """Build daily row counts and mergeable HLL sketches of wallets, senders and receivers."""

    def build_sketch(column: str) -> Column:
        # Hash first because the sketch ignores empty strings.
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_agg(hashed, _REGISTER_BITS)

    return (
        filter_dated(staged)
        .groupBy(transaction_date().alias("transaction_date"))
        .agg(
            F.count("*").alias("transaction_count"),
            *(
                build_sketch(column).alias(name)
                for name, column in _SKETCH_COLUMNS.items()
            ),
        )
    )


def approx_active_addresses(sketches: DataFrame) -> DataFrame:
    """Estimate distinct wallets, senders and receivers per day, week and month from sketches."""
    day = F.col("transaction_date")
    period_starts = {
        "day": day,
        "week": F.trunc(day, "week"),
        "month": F.trunc(day, "month"),
    }
    periods = F.map_from_arrays(
        F.lit(list(period_starts)), F.array(*period_starts.values())
    )
    return (
        sketches.select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
                for name in _SKETCH_COLUMNS
            ),
        )
    )


def approx_daily_quantiles(staged: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the daily median, 90th and 99th percentiles of value and gas price."""
    measures = ("value_eth", "gas_price")

    def summarize_measure(measure: str) -> Column:
        value = F.col(measure).cast("double")
        estimates = F.percentile_approx(
            value, list(QUANTILES.values()), round(1 / rank_error)
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(value).alias("value_count"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )

    return (
        filter_dated(staged)
        .groupBy(transaction_date().alias("transaction_date"))
        .agg(F.array(*map(summarize_measure, measures)).alias("summaries"))
        .select("transaction_date", F.inline("summaries"))
        .filter(F.col("value_count") > 0)
    )


def approx_heavy_addresses(documents: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the lowercased addresses that appear in at least `min_share` of all documents.

    A frequent-items sketch (Misra and Gries, 1982) with 2.5 / `min_share` counters yields
    candidates guaranteed to include every heavy hitter. A second scan counts only those, so the
    shuffle does not grow with the data and the counts are exact.
    """
    address = F.col("address")
    sender = F.lower("from_address")
    receiver = F.lower("to_address")
    endpoints = documents.select(explode_endpoints(sender, receiver).alias("address"))
    endpoints = endpoints.filter(is_non_empty(address))
    # A document has up to two endpoints, so a heavy hitter's support is at least `min_share` / 2.
    candidates = endpoints.stat.freqItems(["address"], 0.4 * min_share).first()[0]
    return (
        endpoints.filter(address.isin(candidates))
        .groupBy(address)
        .agg(F.count("*").alias("approx_count"))
        .withColumn("total_documents", row_count(documents))
        .filter(F.col("approx_count") / F.col("total_documents") >= min_share)
    )
