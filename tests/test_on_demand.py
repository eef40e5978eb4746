"""Check backfills, lookups, on-demand fetches and the relational warehouse against hand-computed results."""

from datetime import date

import pytest

from ledgerloom import schemas
from ledgerloom.plans import backfill, marts, search, service
from ledgerloom.queries import ingest, warehouse
from ledgerloom.sources.explorer import replay_latest
from ledgerloom.sources.store import Store
from tests.support import (
    NOW,
    A,
    B,
    C,
    D,
    Stopped,
    at,
    get_executed_plan,
    create_df,
    item,
    response,
    rows_of,
    fail_before_commit,
    transfer,
    write_snapshot,
)

ETH = 10**18
NEW_YEARS_EVE = "1704000000"
BACKFILL_TABLES = {
    schemas.DWH_TRANSACTIONS: [transfer(1), transfer(2, time="01-02 10:00")],
    schemas.BACKFILL_RESPONSES: [
        response(1, [item("h1", value=str(9 * ETH)), item("new", value=str(2 * ETH))]),
        response(
            2, [item("new", value=str(3 * ETH), isError="1"), item("bad", value="x")]
        ),
        response(
            3,
            [
                item("new", to=B * 2),
                item("old", value=str(ETH), timeStamp=NEW_YEARS_EVE),
            ],
        ),
        response(4, "Max rate limit reached"),
    ],
}


def request(request_id, route, address, time="03-31 10:00") -> dict:
    return {
        "request_id": request_id,
        "route": route,
        "address": address,
        "requested_at": at(time),
    }


def test_backfill_inserts_latest_valid_item_per_new_hash(spark, tmp_path):
    assert rows_of(
        warehouse.load_backfill(spark, write_snapshot(tmp_path, BACKFILL_TABLES))
    ) == [
        (date(2023, 12, 31), 1, 1, 1, 1, 1, 0),
        (date(2024, 1, 1), 1, 3, 2, 1, 4, 1),
        (date(2024, 1, 2), 0, 0, 1, 1, 1, 0),
    ]


def test_backfill_retry_recomputes_affected_dates_after_failed_summary_commit(
    spark, tmp_path
):
    seed_path = write_snapshot(tmp_path / "seed", BACKFILL_TABLES)
    raw_store, dwh_store, summary_store = (
        Store(spark, str(tmp_path / name), seed_path) for name in "abc"
    )
    marts.refresh_daily_summary(
        dwh_store.read(schemas.DWH_TRANSACTIONS), summary_store, at("03-01")
    )
    responses_df = create_df(
        spark, schemas.BACKFILL_RESPONSES, BACKFILL_TABLES[schemas.BACKFILL_RESPONSES]
    )
    with fail_before_commit(summary_store), pytest.raises(Stopped):
        backfill.load_backfill(responses_df, raw_store, dwh_store, summary_store, NOW)
    backfill.load_backfill(responses_df, raw_store, dwh_store, summary_store, NOW)
    summary = rows_of(
        summary_store.read(schemas.DAILY_SUMMARY), "transaction_count", "updated_at"
    )
    assert summary == [(1, at("03-01")), (1, NOW), (2, NOW)]
    rejected = rows_of(
        raw_store.read(backfill.REJECTED_BACKFILL_ITEMS), "response_id", "reason"
    )
    assert rejected == [(2, "bad_value"), (3, "too_long")]


def test_lookups_are_case_sensitive_for_every_address_role(
    spark, tmp_path, monkeypatch
):
    rows = [
        transfer(1),
        transfer(2, B, A.upper(), A, block_number=41_150_399, hash="h1"),
    ]
    requests = [
        request(1, "lookup", A.upper()),
        request(2, "lookup", A),
        request(3, "fetch", B),
    ]
    tables = {schemas.DWH_TRANSACTIONS: rows, schemas.WALLET_REQUESTS: requests}
    for max_addresses in (1000, 0):
        monkeypatch.setattr(search, "MAX_LISTED_ADDRESSES", max_addresses)
        matches_df = warehouse.lookup_transactions(
            spark, write_snapshot(tmp_path, tables)
        )
        expected = [("block", 2), ("receiver", 2), ("sender", 1), ("wallet", 1)]
        assert rows_of(matches_df, "lookup_kind", "id") == expected


def test_incremental_load_is_searchable_with_predicate_pushdown(spark, store):
    for batch in ([transfer(1), transfer(2)], [transfer(2, receiver=C), transfer(3)]):
        batch_df = create_df(spark, schemas.DWH_TRANSACTIONS, batch)
        search.index_for_search(
            create_df(spark, schemas.DWH_WALLETS, []), batch_df, store
        )
    matches_df = search.find_by_address(store, "receiver", B)
    assert rows_of(matches_df, "id") == [
        (1,),
        (3,),
    ] and "EqualTo(to_address" in get_executed_plan(matches_df)
    assert spark.sql("select total_transactions from overall_stats").first()[0] == 3


def test_fetch_requests_are_applied_in_request_order(spark, tmp_path):
    early, late = "03-31 09:00", "03-31 10:00"
    requests = [request(1, "fetch", A.upper(), early), request(2, "fetch", B, early)]
    requests += [request(3, "fetch", A)] * 2 + [
        request(4, "fetch", C),
        request(5, "fetch", D),
    ]
    responses = [
        response(1, [item("h1"), item("h2"), item("")]),
        response(2, [item("h1")], B),
    ]
    tables = {
        schemas.WALLET_REQUESTS: [
            *requests,
            request(6, "fetch", ""),
            request(7, "lookup", A),
        ],
        schemas.EXPLORER_RESPONSES: [
            *responses,
            response(3, "No transactions found", C),
        ],
    }
    assert rows_of(
        ingest.serve_fetch_requests(spark, write_snapshot(tmp_path, tables))
    ) == [
        (1, A, 1, service.FETCHED_MESSAGE, 2, 2, at(early), at(late), 2),
        (2, B, 2, service.FETCHED_MESSAGE, 1, 1, at(early), at(early), 0),
        (3, A, 1, service.FETCHED_MESSAGE, 2, 2, at(early), at(late), 2),
        (4, C, 3, service.DECLINED_MESSAGE, None, 0, at(late), at(late), 0),
        (5, D, None, service.FAILED_MESSAGE, None, 0, at(late), at(late), 0),
    ]


def test_fetches_single_wallet_by_address(spark, store):
    replay = replay_latest(
        create_df(spark, schemas.EXPLORER_RESPONSES, [response(1, [item("h1")])])
    )
    result_df = service.serve_fetch_requests(A.upper(), replay, store, NOW)
    assert rows_of(result_df, "address", "transactions_saved") == [(A, 1)]
    assert rows_of(store.read(schemas.RAW_TRANSACTIONS), "hash", "fetched_at") == [
        ("h1", NOW)
    ]


def test_relational_sync_upserts_wallets_and_transactions(spark, tmp_path):
    added_at, loaded_at = at("01-01"), at("01-03")
    wallet_fields = {
        "transaction_count": 9,
        "added_at": added_at,
        "last_updated": added_at,
        "loaded_at": loaded_at,
    }
    tables = {
        schemas.DWH_WALLETS: [
            {"id": 1, "address": A} | wallet_fields,
            {"id": 2, "address": B} | wallet_fields,
        ],
        schemas.DWH_TRANSACTIONS: [
            transfer(1),
            transfer(2, hash="h1"),
            transfer(3, value="20"),
        ],
        schemas.RAW_WALLETS: [
            {"doc_id": "w1", "address": A},
            {"doc_id": "w2", "address": C},
        ],
        schemas.RAW_TRANSACTIONS: [
            transfer(1, value="99", doc_id="d1"),
            transfer(4, C, A, C, "300", doc_id="d4"),
        ],
    }
    result_df = warehouse.relational_warehouse_sync(
        spark, write_snapshot(tmp_path, tables)
    )
    assert rows_of(result_df.drop("id")) == [
        (A, 1, 0, added_at, None, NOW, 2, 1, 21, 0, -21),
        (B, 2, 9, added_at, added_at, loaded_at, 0, 0, 0, 0, 0),
        (C, None, 0, None, None, NOW, 1, 1, 0, 300, 300),
    ]
