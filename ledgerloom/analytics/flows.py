"""Value flows by wallet, day and counterparty, and daily gas fees."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.addresses import explode_endpoints, is_non_empty
from ledgerloom.functions.amounts import (
    exact_difference,
    fee_wei,
    from_wei,
    zero_if_null,
    sanitize_amount,
    wide_sum,
)
from ledgerloom.operators.calendar import fill_calendar
from ledgerloom.operators.keyed import top_per_key
from ledgerloom.operators.ordered import flag_upper_half
from ledgerloom.operators.staging import (
    filter_dated_with_wallet,
    has_failed,
    is_receiver,
    is_sender,
    transaction_date,
)

WEI_PER_GWEI = 10**9


def _sum_where(amount: Column, condition: Column) -> Column:
    """Return the exact sum of `amount` over rows matching `condition`, or 0 if there are none."""
    return zero_if_null(F.sum(F.when(condition, amount)))


def compute_two_sided_wallet_flows(wallets: DataFrame, staged: DataFrame) -> DataFrame:
    """Compute each wallet's on-chain flows, which the activity mart does not provide.

    A transfer counts for both its sender and receiver, regardless of which wallet it was fetched
    for. A failed transfer moves no value, but its sender still pays the gas fee.
    """
    sender = F.col("from_address")
    receiver = F.col("to_address")
    endpoints = staged.withColumn("wallet_address", explode_endpoints(sender, receiver))
    transferred_value = F.when(~has_failed(), sanitize_amount(F.col("value_eth")))
    fee = F.when(is_sender(), fee_wei(F.col("gas_used"), F.col("gas_price")))
    flows = endpoints.groupBy("wallet_address").agg(
        F.count("*").alias("transfers"),
        _sum_where(transferred_value, is_sender()).alias("sent"),
        _sum_where(transferred_value, is_receiver()).alias("received"),
        F.sum(fee).alias("fees"),
    )
    net_before_fees = exact_difference(F.col("received_eth"), F.col("sent_eth"))
    return (
        wallets.join(flows, "wallet_address", "left")
        .select(
            "wallet_id",
            "wallet_address",
            F.coalesce("transfers", F.lit(0)).alias("transfer_count"),
            zero_if_null(F.col("sent")).alias("sent_eth"),
            zero_if_null(F.col("received")).alias("received_eth"),
            zero_if_null(from_wei(F.col("fees"))).alias("fees_eth"),
        )
        .withColumn("net_eth", net_before_fees)
        .withColumn("net_eth", exact_difference(F.col("net_eth"), F.col("fees_eth")))
    )


def compute_daily_wallet_balances(staged: DataFrame) -> DataFrame:
    """Compute each wallet's daily flows and running net balance from first to last active date."""
    value = F.col("value_eth")
    cumulative_window = Window.partitionBy("wallet_address").orderBy("balance_date")
    active_days = (
        filter_dated_with_wallet(staged)
        .groupBy("wallet_address", transaction_date().alias("balance_date"))
        .agg(
            F.count("*").alias("transaction_count"),
            _sum_where(value, is_sender()).alias("sent_eth"),
            _sum_where(value, is_receiver()).alias("received_eth"),
        )
        .withColumn("net", exact_difference(F.col("received_eth"), F.col("sent_eth")))
        .withColumn("net_balance_eth", F.sum("net").over(cumulative_window))
    )
    flow_columns = ("transaction_count", "sent_eth", "received_eth")
    return fill_calendar(active_days, "balance_date", ["wallet_address"]).select(
        "wallet_address",
        "balance_date",
        *(
            F.when(F.col("is_gap"), 0).otherwise(F.col(name)).alias(name)
            for name in flow_columns
        ),
        "net_balance_eth",
    )


def counterparty() -> Column:
    """Return the counterparty; null for self-transfers, contract creations and unrelated rows."""
    sender = F.col("from_address")
    receiver = F.col("to_address")
    address = F.when(
        is_sender() != is_receiver(), F.when(is_sender(), receiver).otherwise(sender)
    )
    return F.when(is_non_empty(sender) & is_non_empty(receiver), address)


def get_top_counterparties(staged: DataFrame, limit: int = 5) -> DataFrame:
    """Return each wallet's top `limit` counterparties by total value sent and received."""
    value = sanitize_amount(F.col("value_eth"))
    pair_totals = (
        staged.withColumn("counterparty", counterparty())
        .filter(F.col("counterparty").isNotNull())
        .groupBy("wallet_address", "counterparty")
        .agg(
            F.count("*").alias("transfer_count"),
            _sum_where(value, is_sender()).alias("sent_eth"),
            _sum_where(value, is_receiver()).alias("received_eth"),
            F.struct(*wide_sum(value).floor_and_fraction()).alias("exchanged"),
        )
    )
    order_by = [F.desc("exchanged"), F.col("counterparty")]
    return top_per_key(
        pair_totals, "wallet_address", order_by, limit, "counterparty_rank"
    ).select(
        "wallet_address",
        "counterparty_rank",
        "counterparty",
        "transfer_count",
        "sent_eth",
        "received_eth",
    )


def daily_gas_fees(staged: DataFrame, sample: DataFrame | None = None) -> DataFrame:
    """Compute daily total and failed-transaction fees, and weighted and exact median gas prices.

    See `with_window_measures` for how skewed dates are partitioned and how `sample` is used.
    """

    def filter_priced(df: DataFrame) -> DataFrame:
        complete_rows = df.dropna(
            subset=["transaction_timestamp", "gas_used", "gas_price"]
        )
        return complete_rows.withColumn("transaction_date", transaction_date())

    fee = fee_wei(F.col("gas_used"), F.col("gas_price"))
    price_histogram = (
        filter_priced(staged)
        .groupBy("transaction_date", "gas_price")
        .agg(
            F.count("*").alias("rows"),
            F.sum(F.col("gas_used").cast("decimal(19,0)")).alias("gas"),
            F.sum(fee).alias("fees"),
            F.sum(F.when(has_failed(), fee)).alias("failed_fees"),
        )
    )
    priced_sample = filter_priced(staged if sample is None else sample)
    weighted_price = F.try_divide(
        F.sum("fees").cast("double"), F.sum("gas").cast("double")
    )
    return (
        flag_upper_half(
            price_histogram, "transaction_date", "gas_price", "rows", priced_sample
        )
        .groupBy("transaction_date")
        .agg(
            F.sum("rows").alias("priced_transactions"),
            from_wei(F.sum("fees")).alias("total_fee_eth"),
            zero_if_null(from_wei(F.sum("failed_fees"))).alias("failed_fee_eth"),
            (weighted_price / WEI_PER_GWEI).alias("weighted_price_gwei"),
            F.min(F.when(F.col("in_upper_half"), F.col("gas_price"))).alias(
                "median_gas_price"
            ),
        )
    )
