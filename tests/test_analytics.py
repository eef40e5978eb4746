"""Tests for flow, token and behaviour analytics against hand-computed results."""

from decimal import Decimal

from ledgerloom.queries import analytics
from ledgerloom.schemas import (
    AMOUNT,
    DWH_TRANSACTIONS,
    DWH_WALLETS,
    EXPLORER_RESPONSES,
    RAW_TRANSACTIONS,
    TIME,
)
from tests.support import (
    A,
    B,
    C,
    D,
    assert_result,
    at,
    item,
    make_date,
    response,
    transfer,
)

FLOW_SCHEMA = f"sent_eth {AMOUNT}, received_eth {AMOUNT}"
FEE = Decimal("0.000021")


def make_activity_tables(times_by_wallet: dict[str, list[str]]) -> dict:
    events = (
        (wallet, time) for wallet, times in times_by_wallet.items() for time in times
    )
    return {
        DWH_TRANSACTIONS: [
            transfer(n, w, time=time) for n, (w, time) in enumerate(events)
        ]
    }


def make_token_responses(*pages: list[dict]) -> dict:
    return {
        EXPLORER_RESPONSES: [
            response(n, page, action="tokentx") for n, page in enumerate(pages)
        ]
    }


def token(hash: str, contract: str = C, symbol: str = "USD", **fields) -> dict:
    return item(
        hash, contractAddress=contract, tokenSymbol=symbol, tokenDecimal="2", **fields
    )


def test_failed_transfer_moves_no_value_but_charges_sender_gas(run):
    tables = {
        DWH_WALLETS: [
            {"id": n, "address": wallet} for n, wallet in enumerate((A, B, C))
        ],
        DWH_TRANSACTIONS: [
            transfer(1, value="5"),
            transfer(2, value="9", is_error=True),
        ],
    }
    assert_result(
        run(analytics.two_sided_wallet_flows, tables),
        f"wallet_address string, transfer_count bigint, {FLOW_SCHEMA}, net_eth {AMOUNT}",
        [(A, 2, 5, 0, -5 - 2 * FEE), (B, 2, 0, 5, 5), (C, 0, 0, 0, 0)],
    )


def test_daily_balance_is_forward_filled_on_inactive_days(run):
    transactions = [
        transfer(1, A, B, A, "5"),
        transfer(2, value="2", time="01-03 10:00"),
    ]
    assert_result(
        run(analytics.daily_wallet_balances, {DWH_TRANSACTIONS: transactions}),
        f"balance_date date, transaction_count bigint, {FLOW_SCHEMA}, net_balance_eth {AMOUNT}",
        [
            (make_date("01-01"), 1, 0, 5, 5),
            (make_date("01-02"), 0, 0, 0, 5),
            (make_date("01-03"), 1, 2, 0, 3),
        ],
    )


def test_counterparties_are_ranked_by_total_volume_then_address(run):
    legs = (
        (A, B, "2"),
        (B, A, "2"),
        (A, C, "4"),
        (A, D, "3"),
        (A, A, "99"),
        (A, None, "99"),
    )
    transactions = [transfer(n, A, *leg) for n, leg in enumerate(legs)]
    assert_result(
        run(analytics.top_counterparties, {DWH_TRANSACTIONS: transactions}, 2),
        f"counterparty_rank int, counterparty string, transfer_count bigint, {FLOW_SCHEMA}",
        [(1, B, 2, 2, 2), (2, C, 1, 4, 0)],
    )


def test_gas_fees_are_exact_beyond_64_bits_and_use_lower_median(run):
    transactions = [
        transfer(1, gas_used=3 * 10**10, gas_price=10**9),
        transfer(2, gas_used=10**10, gas_price=5 * 10**9, is_error=True),
        transfer(3, gas_price=None),
    ]
    assert_result(
        run(analytics.daily_gas_fees, {DWH_TRANSACTIONS: transactions}),
        f"priced_transactions bigint, total_fee_eth {AMOUNT}, failed_fee_eth {AMOUNT}, "
        "weighted_price_gwei double, median_gas_price bigint",
        [(2, 80, 50, 2.0, 10**9)],
    )


def test_latest_transactions_sort_null_timestamps_first_and_break_ties_by_id(run):
    transactions = [
        transfer(1, A, A, A, time=None),
        transfer(2),
        transfer(3),
        transfer(4, A, B, A),
    ]
    assert_result(
        run(analytics.latest_wallet_transactions, {DWH_TRANSACTIONS: transactions}, 3),
        "txn_rank_desc bigint, transaction_id bigint, direction string",
        [(1, 1, "self"), (2, 4, "in"), (3, 3, "out")],
    )


def test_activity_stats_count_equal_timestamps_as_zero_gaps(run):
    times = ["03-01 23:59", "03-01 23:59", "03-02 00:00", "03-02 01:00", "03-04 01:00"]
    assert_result(
        run(analytics.wallet_cadence, make_activity_tables({A: times, B: ["04-02"]})),
        "wallet_address string, active_days bigint, longest_streak_days bigint, "
        "median_gap_seconds bigint, max_gap_seconds bigint, dormant_days bigint",
        [(A, 3, 2, 60, 2 * 86400, 28), (B, 1, 1, None, None, -1)],
    )


def test_gap_of_exactly_30_minutes_continues_session(run):
    first, second, third = times = ["01-01 23:45", "01-02 00:15", "01-02 00:45:01"]
    assert_result(
        run(analytics.wallet_activity_bursts, make_activity_tables({A: times})),
        f"started_at {TIME}, ended_at {TIME}, transaction_count bigint, volume_eth {AMOUNT}",
        [(at(first), at(second), 2, 2), (at(third), at(third), 1, 1)],
    )


def test_cohorts_start_on_monday_and_include_inactive_weeks(run):
    tables = make_activity_tables(
        {A: ["01-01", "01-15"], B: ["01-07 23:59"], C: ["01-08"]}
    )
    week1 = make_date("01-01")
    week2 = make_date("01-08")
    assert_result(
        run(analytics.wallet_cohort_retention, tables),
        "cohort_week date, week_offset int, retention double",
        [
            (week1, 0, 1.0),
            (week1, 1, 0.0),
            (week1, 2, 0.5),
            (week2, 0, 1.0),
            (week2, 1, 0.0),
        ],
    )


def test_wallet_drops_out_of_weekly_rolling_count_after_seven_days(run):
    daily_counts = [
        (2, 2, 2, 2),
        (1, 2, 2, 0),
        *[(0, 2, 2, 0)] * 5,
        (0, 1, 2, 0),
        (1, 1, 3, 1),
    ]
    tables = make_activity_tables({A: ["01-01", "01-02"], B: ["01-01"], C: ["01-09"]})
    assert_result(
        run(analytics.rolling_active_wallets, tables),
        "activity_date date, active_1d bigint, active_7d bigint, active_30d bigint, "
        "new_wallets bigint",
        [
            (make_date(f"01-0{day}"), *counts)
            for day, counts in enumerate(daily_counts, 1)
        ],
    )


def test_token_transfers_are_deduplicated_across_overlapping_pages(run):
    payment = token("h1", value="250")
    refund = token("h1", value="50", to=A, **{"from": B})
    tables = make_token_responses(
        [payment], [payment, refund, token("h2", C.upper(), value="9" * 60)]
    )
    assert_result(
        run(analytics.wallet_token_flows, tables),
        "contract_address string, transfer_count bigint, oversized_count bigint, "
        f"sent_amount {AMOUNT}, net_amount {AMOUNT}",
        [(C, 3, 1, Decimal("2.5"), -2)],
    )


def test_less_used_contract_with_same_symbol_is_flagged_as_lookalike(run):
    tables = make_token_responses(
        [token("h1", D, "OLD"), token("h2", C, "usd"), token("h3", B, "")],
        [token("h4", D), token("h2", C, "usd")],
    )
    assert_result(
        run(analytics.token_catalog, tables),
        "contract_address string, token_symbol string, transfer_count bigint, is_lookalike boolean",
        [(B, "", 1, False), (C, "usd", 1, True), (D, "USD", 2, False)],
    )


def test_heavy_hitter_threshold_is_one_in_200_documents(run):
    address_pairs = [
        (A, A),
        (B, C),
        (B.upper(), ""),
        *((f"from{n}", None) for n in range(397)),
    ]
    documents = [
        transfer(n, A, *pair, doc_id=f"d{n}") for n, pair in enumerate(address_pairs)
    ]
    assert_result(
        run(analytics.approx_heavy_addresses, {RAW_TRANSACTIONS: documents}),
        "address string, approx_count bigint, total_documents bigint",
        [(B, 2, 400)],
    )
