"""Valid edge cases with hand-computed results: huge amounts, mixed assets and adversarial JSON."""

import json
import math
from datetime import date
from decimal import Decimal

import pytest

from ledgerloom import schemas
from ledgerloom.analytics import flows
from ledgerloom.learning.segments import build_wallet_features
from ledgerloom.operators import decode
from ledgerloom.operators.staging import stage_wallets
from ledgerloom.plans.ingest import select_watched_wallets
from ledgerloom.quality.audits import find_token_amounts_in_marts
from ledgerloom.quality.monitors import column_anomalies
from tests.support import A, B, C, create_df, item, response, rows_of, staged, transfer

HUGE_AMOUNT = 6 * 10**19
# On each of two days, wallet A receives a huge amount and sends it back.
ROUND_TRIPS = [
    transfer(2 * day + n, A, *address_pair, HUGE_AMOUNT, f"01-0{day} 10:00")
    for day in (1, 2)
    for n, address_pair in enumerate(
        [(B if day == 1 else C, A), (A, B if day == 1 else C)]
    )
]


def test_huge_amounts_do_not_overflow_intermediate_results(spark):
    transactions_df = staged(spark, ROUND_TRIPS)
    assert rows_of(flows.get_top_counterparties(transactions_df)) == [
        (A, 1, B, 2, HUGE_AMOUNT, HUGE_AMOUNT),
        (A, 2, C, 2, HUGE_AMOUNT, HUGE_AMOUNT),
    ]
    assert rows_of(
        flows.compute_daily_wallet_balances(transactions_df), "net_balance_eth"
    ) == [(0,), (0,)]
    assert build_wallet_features(transactions_df).first().log_volume == pytest.approx(
        math.log(4 * HUGE_AMOUNT)
    )
    scores_df = column_anomalies(
        transactions_df, "transaction_timestamp", "value_eth", ["average"]
    )
    assert rows_of(scores_df, "metric_value") == [(6e19,), (6e19,)]


def test_amount_is_flagged_only_when_written_by_token_transfer(spark):
    token_fields = {"contract_address": C, "token_name": "Coin", "token_symbol": "COIN"}
    documents = [
        transfer(
            1, value="2", **token_fields | {"token_name": "ETH", "token_symbol": "ETH"}
        ),
        transfer(2, value="30", value_wei=Decimal(30 * 10**18), **token_fields),
        transfer(3, value="400", value_wei=Decimal(10**18), **token_fields),
        transfer(4, value="5000", **token_fields),
    ]
    raw_df = create_df(
        spark, schemas.RAW_TRANSACTIONS, [d | {"doc_id": d["hash"]} for d in documents]
    )
    audit_df = find_token_amounts_in_marts(
        raw_df, create_df(spark, schemas.DWH_TRANSACTIONS, documents)
    )
    assert rows_of(audit_df) == [(A, 4, 2, 5432, 32)]


def test_large_integer_is_preserved_in_array_with_non_object_elements(spark):
    large_value_item = item("h1", value=10**40 + 1, tokenDecimal="24")
    page = response(
        1, [7, large_value_item, json.dumps(item("quoted")), None], action="tokentx"
    )
    items_df = decode.read_items(
        decode.read_pages(create_df(spark, schemas.EXPLORER_RESPONSES, [page]))
    )
    transfers_df = decode.get_token_transfers(items_df)
    assert rows_of(transfers_df, "item_index", "value_raw") == [(1, str(10**40 + 1))]


def test_all_watched_wallets_are_selected_by_default(spark):
    wallets_df = create_df(
        spark, schemas.RAW_WALLETS, [{"address": f"0x{n:040x}"} for n in range(1250)]
    )
    assert select_watched_wallets(spark, lambda: wallets_df).count() == 1250
