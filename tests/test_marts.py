"""Tests for the mart models and their incremental builds, using hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from ledgerloom.plans import marts
from ledgerloom.schemas import (
    DAILY_SUMMARY,
    DWH_TRANSACTIONS,
    DWH_WALLETS,
    TRANSACTIONS_APPEND,
)
from tests.support import NOW, A, B, C, D, E, at, create_df, rows_of, transfer

WEI = Decimal("1E-18")
INITIAL_LOADED_AT = at("01-04 00:00")
WALLETS = [
    {
        "id": wallet_id,
        "address": address,
        "transaction_count": 0,
        "loaded_at": INITIAL_LOADED_AT,
    }
    for wallet_id, address in enumerate([A.upper(), B, C, D, "not-an-address"], 1)
]
TRANSACTIONS = [
    transfer(1, A, E, A, "10", "01-01 10:00"),
    transfer(2, A, A, B, "2.5", "01-01 10:00"),
    transfer(3, A, A, A, "1", "01-01 12:00", is_error=True),
    transfer(4, A, A, None, WEI, "01-02 09:00"),
    transfer(5, B, E, B, "7", "01-02 11:00", loaded_at=None),
    transfer(6, B, E, B, "8", "01-02 11:00", hash="h5"),
    transfer(7, B, B, E, "-1", None),
    transfer(8, D, D, E, None, "01-02 15:00", is_error=None),
]
LATE_TRANSACTIONS = [
    transfer(9, time="01-01 23:00", loaded_at=at("02-01 00:00")),
    transfer(10, time="01-02 23:00", loaded_at=at("02-01 00:00")),
]


@pytest.fixture(scope="module")
def models(spark):
    warehouse_dfs = create_df(spark, DWH_WALLETS, WALLETS), create_df(
        spark, DWH_TRANSACTIONS, TRANSACTIONS
    )
    return marts.derive_models(*warehouse_dfs, NOW)


def read_daily_summary(store):
    return rows_of(
        store.read(DAILY_SUMMARY), "transaction_date", "transaction_count", "updated_at"
    )


def test_timeline(models):
    columns = (
        "transaction_id",
        "cumulative_volume_eth",
        "txn_rank_desc",
        "prev_tx_timestamp",
    )
    assert rows_of(models["ods_transactions"], *columns) == [
        (1, 10, 4, None),
        (2, Decimal("12.5"), 3, at("01-01 10:00")),
        (3, Decimal("13.5"), 2, at("01-01 10:00")),
        (4, Decimal("13.5") + WEI, 1, at("01-01 12:00")),
        (6, 8, 2, None),
        (7, 8, 1, at("01-02 11:00")),
        (8, 0, 1, None),
    ]


def test_wallet_activity(models):
    total_columns = (
        "total_sent_eth",
        "total_received_eth",
        "total_volume_eth",
        "net_balance_eth",
    )
    assert rows_of(
        models["fct_wallet_activity"], "wallet_id", "actual_tx_count", *total_columns
    ) == [
        (1, 4, Decimal("3.5") + WEI, 11, Decimal("13.5") + WEI, Decimal("7.5") - WEI),
        (2, 2, -1, 8, 7, 9),
        (3, 0, 0, 0, None, 0),
        (4, 1, None, 0, None, None),
        (5, 0, 0, 0, None, 0),
    ]


def test_daily_summary(models):
    count_columns = (
        "unique_wallets",
        "unique_senders",
        "unique_receivers",
        "successful_transactions",
    )
    summary_df = models["daily_transaction_summary"]
    assert rows_of(
        summary_df, "transaction_date", *count_columns, "failure_rate_pct"
    ) == [
        (date(2024, 1, 1), 1, 2, 2, 2, Decimal("33.33")),
        (date(2024, 1, 2), 3, 3, 2, 3, 0),
    ]


def test_failure_rate_is_rounded_half_up(spark, store):
    rows = [transfer(tx_id, is_error=tx_id < 23) for tx_id in range(160)]
    marts.refresh_daily_summary(create_df(spark, DWH_TRANSACTIONS, rows), store, NOW)
    assert rows_of(store.read(DAILY_SUMMARY), "failure_rate_pct") == [
        (Decimal("14.38"),)
    ]


def test_refresh_prefers_old_row_over_duplicate_with_null_loaded_at(spark, store):
    marts.refresh_daily_summary(
        create_df(spark, DWH_TRANSACTIONS, TRANSACTIONS), store, INITIAL_LOADED_AT
    )
    old_row = transfer(20, time="01-01 05:00", loaded_at=at("01-01 06:00"))
    duplicate = transfer(21, time="01-05 05:00", hash="h20", loaded_at=None)
    marts.refresh_daily_summary(
        create_df(spark, DWH_TRANSACTIONS, [*TRANSACTIONS, old_row, duplicate]),
        store,
        NOW,
    )
    assert read_daily_summary(store) == [
        (date(2024, 1, 1), 3, INITIAL_LOADED_AT),
        (date(2024, 1, 2), 3, NOW),
    ]


def test_repair_rewrites_only_affected_dates_and_deletes_empty_dates(spark, store):
    original = transfer(11, time="01-03 08:00")
    marts.repair_daily_summary(
        create_df(spark, DWH_TRANSACTIONS, [*TRANSACTIONS, original]),
        store,
        INITIAL_LOADED_AT,
    )
    corrected = transfer(
        12, time="01-01 08:00", hash="h11", loaded_at=at("02-01 00:00")
    )
    reloaded = [
        row | {"loaded_at": row["loaded_at"] and at("01-20 00:00")}
        for row in TRANSACTIONS
    ]
    for as_of in (NOW, at("04-02 00:00")):
        transactions_df = create_df(
            spark, DWH_TRANSACTIONS, [*reloaded, original, corrected]
        )
        marts.repair_daily_summary(transactions_df, store, as_of)
        assert read_daily_summary(store) == [
            (date(2024, 1, 1), 4, NOW),
            (date(2024, 1, 2), 3, INITIAL_LOADED_AT),
        ]


@pytest.mark.parametrize("repaired_before", [False, True])
def test_repair_retracts_superseded_rows_counted_by_refresh(
    spark, store, repaired_before
):
    ledger = [transfer(1, time="01-01 08:00")]
    if repaired_before:
        marts.repair_daily_summary(
            create_df(spark, DWH_TRANSACTIONS, ledger), store, INITIAL_LOADED_AT
        )
    times_by_id = {2: "01-02 08:00", 3: "01-03 08:00", 4: "01-03 09:00"}
    ledger += [
        transfer(tx_id, time=time, loaded_at=INITIAL_LOADED_AT)
        for tx_id, time in times_by_id.items()
    ]
    marts.refresh_daily_summary(
        create_df(spark, DWH_TRANSACTIONS, ledger), store, INITIAL_LOADED_AT
    )
    ledger += [
        transfer(tx_id + 5, time="01-09 08:00", hash=f"h{tx_id}", loaded_at=NOW)
        for tx_id in (2, 3)
    ]
    marts.repair_daily_summary(create_df(spark, DWH_TRANSACTIONS, ledger), store, NOW)
    assert read_daily_summary(store) == [
        (date(2024, 1, 1), 1, INITIAL_LOADED_AT),
        (date(2024, 1, 3), 1, NOW),
        (date(2024, 1, 9), 2, NOW),
    ]
