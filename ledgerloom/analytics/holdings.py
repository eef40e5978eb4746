"""Pass-through transfer detection and FIFO lot matching.

Both match payments to earlier receipts. A join would be quadratic per address, so receipts and
payments are sorted together instead and matched with a window over the preceding rows.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.addresses import is_non_empty
from ledgerloom.functions.amounts import exact_difference, exact_sum, zero_if_null, zero
from ledgerloom.functions.times import seconds_between, whole_seconds_between
from ledgerloom.operators.keyed import join_lookup, first_per_key, matching
from ledgerloom.operators.ordered import (
    preceding_max,
    with_window_measures,
    running_sum,
)
from ledgerloom.operators.staging import filter_dated, has_failed
from ledgerloom.sources.scratch import ScratchSpace, materialize

_TIME = "transaction_timestamp"


def build_ledger_entries(staged: DataFrame) -> DataFrame:
    """Explode each transfer that moved value into a sender's payment and a receiver's receipt."""
    sender = F.col("from_address")
    receiver = F.col("to_address")
    moves_value = (
        (F.col("value_eth") > 0) & ~has_failed() & ~sender.eqNullSafe(receiver)
    )
    is_payment = F.col("is_payment")
    return (
        filter_dated(staged)
        .filter(moves_value)
        .withColumn("is_payment", F.explode(F.lit([False, True])))
        .withColumn("address", F.when(is_payment, sender).otherwise(receiver))
        .filter(is_non_empty(F.col("address")))
        .select("address", _TIME, is_payment, "transaction_id", "value_eth")
    )


def _time_order() -> list[Column]:
    """Return time sort keys; within a block, receipts precede the payments they could fund."""
    return [F.col(_TIME), F.col("is_payment"), F.col("transaction_id")]


def pass_through_transfers(
    staged: DataFrame, max_delay: timedelta = timedelta(days=1), min_share: float = 0.9
) -> DataFrame:
    """Find payments that forward most or all of the sender's latest receipt within `max_delay`.

    Each receipt is matched only to its first qualifying payment. An address that mostly forwards
    funds is a relay, and the wallets worth watching are downstream of it.
    """
    receipt = F.col("receipt")
    value = F.col("value_eth")
    receipt_struct = F.when(
        ~F.col("is_payment"), F.struct(_TIME, "transaction_id", value)
    )
    entries = with_window_measures(
        materialize(build_ledger_entries(staged)),
        "address",
        _time_order(),
        {"receipt": preceding_max(receipt_struct)},
    )
    share = F.round(value.cast("double") / receipt["value_eth"].cast("double"), 9)
    is_within_delay = (
        seconds_between(receipt[_TIME], F.col(_TIME)) <= max_delay.total_seconds()
    )
    candidates = entries.filter(
        F.col("is_payment") & is_within_delay & share.between(min_share, 1)
    )
    return first_per_key(candidates, "receipt.transaction_id", *_time_order()).select(
        "address",
        receipt["transaction_id"].alias("receipt_id"),
        F.col("transaction_id").alias("payment_id"),
        receipt["value_eth"].alias("received_eth"),
        value.alias("sent_eth"),
        whole_seconds_between(receipt[_TIME], F.col(_TIME)).alias("held_seconds"),
    )


def fifo_lots(wallets: DataFrame, staged: DataFrame) -> DataFrame:
    """Match each watched wallet's payments to its receipts in FIFO order, with wei precision.

    Receipts and payments are mapped to cumulative amount intervals, and each overlap is the part
    of one receipt spent by one payment. History starts when a wallet is first watched, so the
    minimum opening balance it must have had is inferred as a lot with a null `receipt_id`.
    """
    watched = wallets.select(F.col("wallet_address").alias("address"))
    with ScratchSpace(staged.sparkSession) as scratch:
        entries = scratch.table(
            matching(build_ledger_entries(staged), watched, "address")
        )
        intervals = materialize(
            _build_amount_intervals(scratch.table(_with_running_totals(entries)))
        )

    is_payment = F.col("is_payment")
    start = F.col("start")
    interval = F.struct("end", "transaction_id", _TIME)
    by_type = {
        "receipt": F.when(~is_payment, interval),
        "payment": F.when(is_payment, interval),
    }
    measures = {
        name: preceding_max(current_interval)
        for name, current_interval in by_type.items()
    }
    lots = with_window_measures(
        intervals, "address", [start, is_payment], measures
    ).withColumns(
        {
            name: F.coalesce(current_interval, name)
            for name, current_interval in by_type.items()
        }
    )
    receipt = F.col("receipt")
    payment = F.col("payment")
    return lots.filter((receipt["end"] > start) & (payment["end"] > start)).select(
        F.col("address").alias("wallet_address"),
        payment["transaction_id"].alias("payment_id"),
        receipt["transaction_id"].alias("receipt_id"),
        exact_difference(F.least(receipt["end"], payment["end"]), start).alias(
            "amount_eth"
        ),
        whole_seconds_between(receipt[_TIME], payment[_TIME]).alias("held_seconds"),
    )


def _with_running_totals(entries: DataFrame) -> DataFrame:
    is_payment = F.col("is_payment")
    value = F.col("value_eth")
    measures = {
        "paid": running_sum(zero_if_null(F.when(is_payment, value)), exact_sum),
        "received": running_sum(zero_if_null(F.when(~is_payment, value)), exact_sum),
    }
    return with_window_measures(entries, "address", _time_order(), measures)


def _build_amount_intervals(running_totals: DataFrame) -> DataFrame:
    """Return the cumulative amount interval of each payment, receipt and opening balance."""
    paid = F.col("paid")
    received = F.col("received")
    opening = F.col("opening")
    max_shortfall = F.max(exact_difference(paid, received)).alias("opening")
    opening_balances = (
        running_totals.groupBy("address").agg(max_shortfall).filter(opening > 0)
    )
    end = F.when(F.col("is_payment"), paid).otherwise(
        exact_sum(received, zero_if_null(opening))
    )
    transfer_intervals = (
        join_lookup(running_totals, opening_balances, "address")
        .withColumn("end", end)
        .withColumn("start", exact_difference(F.col("end"), F.col("value_eth")))
        .select("address", "is_payment", "start", "end", "transaction_id", _TIME)
    )
    opening_intervals = opening_balances.select(
        "address",
        F.lit(False).alias("is_payment"),
        zero().alias("start"),
        opening.alias("end"),
    )
    return transfer_intervals.unionByName(opening_intervals, allowMissingColumns=True)
