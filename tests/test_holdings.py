"""Tests for FIFO lot matching and pass-through detection against hand-computed results."""

from decimal import Decimal

from ledgerloom.analytics import holdings
from ledgerloom.operators.staging import stage_wallets
from ledgerloom.schemas import DWH_WALLETS
from tests.support import A, B, C, create_df, rows_of, staged, transfer

HOUR = 3600
WEI = Decimal("1E-18")


def test_fifo_lots_consume_opening_balance_then_oldest_receipts(spark):
    transactions = [
        transfer(1, A, B, A, "4", "01-01 01:00"),
        transfer(2, A, A, C, "5", "01-01 02:00"),
        transfer(3, A, B, A, "2", "01-01 03:00"),
        transfer(5, B, B, A, "7", "01-01 05:00"),
        transfer(4, A, A, None, 2 + WEI, "01-01 05:00"),
        transfer(6, A, A, C, "9", "01-01 06:00", is_error=True),
        transfer(7, A, A, A, "9", "01-01 07:00"),
    ]
    wallets = [{"id": 1, "address": A}, {"id": 2, "address": A.upper()}]
    wallets_df = stage_wallets(create_df(spark, DWH_WALLETS, wallets))
    assert rows_of(holdings.fifo_lots(wallets_df, staged(spark, transactions))) == [
        (A, 2, 1, 4, HOUR),
        (A, 2, None, 1, None),
        (A, 4, 3, 2, 2 * HOUR),
        (A, 4, 5, WEI, 0),
    ]


def test_pass_through_matches_latest_receipt_within_time_and_amount_tolerance(spark):
    transactions = [
        transfer(1, A, B, A, "50", "01-01 00:00"),
        transfer(2, A, B, A, "10", "01-01 01:00"),
        transfer(3, A, A, C, "50", "01-01 02:00"),
        transfer(4, A, A, C, "8.9", "01-01 03:00"),
        transfer(5, A, A, C, "9", "01-02 01:00"),
        transfer(6, A, A, C, "10", "01-02 01:00:00.000001"),
    ]
    pass_through_df = holdings.pass_through_transfers(staged(spark, transactions))
    assert rows_of(pass_through_df) == [(A, 2, 5, 10, 9, 24 * HOUR)]


def test_pass_through_matches_each_receipt_at_most_once(spark):
    payments = [transfer(n, A, A, C, "9.5", f"01-01 0{9 - n}:00") for n in (2, 3, 4)]
    transactions_df = staged(
        spark, [transfer(1, A, B, A, "10", "01-01 01:00"), *payments]
    )
    assert rows_of(
        holdings.pass_through_transfers(transactions_df), "receipt_id", "payment_id"
    ) == [(1, 4)]
