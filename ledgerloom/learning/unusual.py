"""Per-wallet anomaly scores for transfers, based on amount, counterparty and hour of day.

Each component is a surprisal in nats, near 0 for the wallet's typical behaviour, and the score is
their sum. Wallet statistics are leave-one-out, so an outlier cannot skew its own baseline.
Estimates for wallets with little history are shrunk towards the global profile.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ledgerloom.analytics.flows import counterparty
from ledgerloom.operators.keyed import join_lookup
from ledgerloom.sources.scratch import materialize

HOURS_PER_DAY = 24
# Weight of the global prior, as a number of pseudo-observations added to each wallet.
_PRIOR_ROWS = 5
# Log amounts are modelled as Student's t, whose heavy tails allow for occasional large payments.
_DEGREES_OF_FREEDOM = 8
_MIN_VARIANCE = 0.01


def score_transfer_anomalies(staged_df: DataFrame) -> DataFrame:
    """Score each staged row that has a wallet address and report its largest score component.

    A component is 0 if its input (a positive amount, a counterparty or a timestamp) is missing.
    """
    transfers = materialize(
        staged_df.filter(F.col("wallet_address").isNotNull()).select(
            "transaction_id",
            "wallet_address",
            "transaction_timestamp",
            "value_eth",
            counterparty().alias("counterparty"),
            F.log("value_eth").alias("size"),
            F.hour("transaction_timestamp").alias("hour"),
        )
    )
    pair_keys = ["wallet_address", "counterparty"]
    pair_counts = (
        transfers.dropna(subset=pair_keys)
        .groupBy(*pair_keys)
        .agg(F.count("*").alias("dealings"))
    )
    wallet_profiles = materialize(_build_wallet_profiles(transfers, pair_counts))
    global_profile = _compute_global_profile(wallet_profiles)

    components = {
        "amount": _amount_anomaly_score(global_profile),
        "counterparty": _counterparty_anomaly_score(global_profile),
        "hour": _hour_anomaly_score(global_profile),
    }
    score_cols = {name: F.col(f"{name}_surprise") for name in components}
    named_scores = [
        F.struct(score_cols[name].alias("part"), F.lit(name).alias("name"))
        for name in components
    ]
    return (
        join_lookup(
            join_lookup(transfers, pair_counts, pair_keys),
            wallet_profiles,
            "wallet_address",
        )
        .select(
            "transaction_id",
            "wallet_address",
            "transaction_timestamp",
            "value_eth",
            "counterparty",
            *(
                F.zeroifnull(score).alias(f"{name}_surprise")
                for name, score in components.items()
            ),
        )
        .withColumn("unusual_score", sum(score_cols.values()))
        .withColumn(
            "main_reason",
            F.when(
                F.col("unusual_score") > 0, F.array_max(F.array(*named_scores))["name"]
            ),
        )
    )


def _build_wallet_profiles(transfers: DataFrame, pair_counts: DataFrame) -> DataFrame:
    """Aggregate amount, hour and counterparty statistics into one fixed-size row per wallet."""
    transfer_stats = transfers.groupBy("wallet_address").agg(
        F.count("size").alias("sizes"),
        F.avg("size").alias("mean_size"),
        (F.var_pop("size") * F.count("size")).alias("scatter"),
        F.count("hour").alias("timed"),
        F.array(
            *(F.count_if(F.col("hour") == hour) for hour in range(HOURS_PER_DAY))
        ).alias("by_hour"),
    )
    counterparty_stats = pair_counts.groupBy("wallet_address").agg(
        F.sum("dealings").alias("all_dealings"),
        F.count_if(F.col("dealings") == 1).alias("one_offs"),
    )
    return transfer_stats.join(counterparty_stats, "wallet_address", "left")


def _compute_global_profile(wallet_profiles: DataFrame) -> Row:
    def clamp_variance(estimate: Column) -> Column:
        return F.greatest(F.coalesce(estimate, F.lit(1.0)), F.lit(_MIN_VARIANCE))

    def smoothed_rate(count: Column, total_col: str, num_outcomes: int) -> Column:
        return (F.zeroifnull(F.sum(count)) + 1) / (
            F.zeroifnull(F.sum(total_col)) + num_outcomes
        )

    pooled_variance = F.try_divide(
        F.sum("scatter"), F.sum(F.greatest(F.col("sizes") - 1, F.lit(0)))
    )
    return wallet_profiles.agg(
        F.zeroifnull(F.avg("mean_size")).alias("mean_size"),
        clamp_variance(F.var_samp("mean_size")).alias("between_wallets"),
        clamp_variance(pooled_variance).alias("within_wallet"),
        smoothed_rate(F.col("one_offs"), "all_dealings", 2).alias("one_off_share"),
        F.array(
            *(
                smoothed_rate(F.col("by_hour")[hour], "timed", HOURS_PER_DAY)
                for hour in range(HOURS_PER_DAY)
            )
        ).alias("hour_shares"),
    ).first()


def _amount_anomaly_score(global_profile: Row) -> Column:
    """Score how far the log amount deviates from those of the wallet's other transfers."""
    log_amount = F.col("size")
    count = F.col("sizes")
    other_count = F.col("sizes") - 1
    row_contribution = F.try_divide(
        (log_amount - F.col("mean_size")) ** 2 * count, other_count
    )
    sum_squares = F.greatest(F.col("scatter") - row_contribution, F.lit(0.0))
    prior_weight = global_profile.within_wallet / global_profile.between_wallets
    mean = (
        F.col("mean_size") * count
        - log_amount
        + prior_weight * global_profile.mean_size
    ) / (other_count + prior_weight)
    variance = (sum_squares + _PRIOR_ROWS * global_profile.within_wallet) / (
        F.greatest(other_count - 1, F.lit(0)) + _PRIOR_ROWS
    )
    t_squared = (log_amount - mean) ** 2 / (
        variance * (1 + 1 / (other_count + prior_weight))
    )
    surprisal = (_DEGREES_OF_FREEDOM + 1) / 2 * F.log1p(t_squared / _DEGREES_OF_FREEDOM)
    return F.when(log_amount.isNotNull(), surprisal)


def _counterparty_anomaly_score(global_profile: Row) -> Column:
    """Return the surprisal of a new counterparty (Good, 1953) over the pair's transfer count."""
    other_singletons = F.col("one_offs") - (F.col("dealings") == 1).cast("int")
    unseen_probability = (
        other_singletons + _PRIOR_ROWS * global_profile.one_off_share
    ) / (F.col("all_dealings") - 1 + _PRIOR_ROWS)
    return -F.log(unseen_probability) / F.col("dealings")


def _hour_anomaly_score(global_profile: Row) -> Column:
    """Score how far wallet activity in this and the adjacent hours falls below a uniform rate."""
    nearby_hours = [
        F.pmod(F.col("hour") + offset, F.lit(HOURS_PER_DAY)) for offset in (-1, 0, 1)
    ]
    hour_shares = F.lit(global_profile.hour_shares)
    other_count = sum(F.col("by_hour")[hour] for hour in nearby_hours) - 1
    prior_share = sum(hour_shares[hour] for hour in nearby_hours)
    smoothed_share = (other_count + _PRIOR_ROWS * prior_share) / (
        F.col("timed") - 1 + _PRIOR_ROWS
    )
    return F.greatest(
        F.log(len(nearby_hours) / HOURS_PER_DAY / smoothed_share), F.lit(0.0)
    )
