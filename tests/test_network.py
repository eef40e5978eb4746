"""Compare the graph algorithms with brute-force results on the sample ledger and a synthetic network."""

import heapq
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from random import Random
from types import SimpleNamespace
from unittest import mock

import pytest

from ledgerloom.analytics import reach
from ledgerloom.operators import components
from ledgerloom.queries import analytics
from ledgerloom.queries.marts_sql import STAGE_TRANSACTIONS
from ledgerloom.schemas import DWH_TRANSACTIONS, DWH_WALLETS
from tests.support import (
    A,
    assert_same_rows,
    at,
    rows_of,
    run_sql,
    settings,
    staged,
    transfer,
    write_snapshot,
)


def build_synthetic_network() -> list[dict]:
    """Build transfers covering a hub, a random subgraph, chains, disconnected components and edge-case endpoints."""
    rng, start = Random(3), at("01-01")
    edges = [(A, f"spoke{n}", rng.randrange(50)) for n in range(30)]
    edges += [
        (f"spoke{rng.randrange(45)}", f"Spoke{rng.randrange(45)}", rng.randrange(50))
        for _ in range(90)
    ]
    # The direct edge reaches relay12 late, so the longer path must update its earliest arrival time.
    edges += [(A, "relay0", 1), (A, "relay12", 40), ("relay12", "beyond", 20)]
    edges += [(f"relay{n}", f"relay{n + 1}", 1 + n // 2) for n in range(12)]
    edges += [(f"apart{n}", f"apart{n + 1}", 1) for n in range(300)]
    edges += [
        ("alone", "alone", 1),
        (A, "", 1),
        (None, "unlinked", 1),
        ("É", "\N{COIN}", 1),
    ]
    rows = [
        transfer(n, A, sender, receiver, time=start + timedelta(hours=hour))
        for n, (sender, receiver, hour) in enumerate(edges)
    ]
    return [
        *rows,
        transfer(1001, "idle", A, "failed", is_error=True),
        transfer(1002, "spoke7", A, "unpaid", value="0"),
        transfer(1003, "", A, "undated", time=None),
        transfer(1004, None, A, "apart0", hash="h1003", loaded_at=None),
    ]


@pytest.fixture(scope="module", params=["sf0.01", "made up", "empty"])
def snapshot(request, tmp_path_factory):
    if request.param == "sf0.01":
        yield str(request.getfixturevalue("data_root") / "sf0.01")
        return
    wallets = [{"id": 1, "address": A}, {"id": 2, "address": A.upper()}]
    rows = build_synthetic_network() if request.param == "made up" else []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(reach, "PRUNE_MIN_LABELS", 3)
        patch.setattr(reach, "FEW_LINKS", 700)
        patch.setattr(reach, "STEPS_BEFORE_SHORTCUTS", 2)
        output_dir = tmp_path_factory.mktemp("network")
        yield write_snapshot(output_dir, {DWH_TRANSACTIONS: rows, DWH_WALLETS: wallets})


@pytest.fixture(scope="module")
def ledger(snapshot):
    columns, rows = run_sql(snapshot, STAGE_TRANSACTIONS)
    return [SimpleNamespace(**dict(zip(columns, row, strict=True))) for row in rows]


def filter_valid_edges(ledger):
    return [row for row in ledger if row.from_address and row.to_address]


def get_most_active_wallets(ledger, limit):
    tx_counts = Counter(row.wallet_address for row in ledger if row.wallet_address)
    return sorted(tx_counts, key=lambda wallet: (-tx_counts[wallet], wallet))[:limit]


def build_adjacency_list(ledger):
    neighbours = defaultdict(set)
    for row in filter_valid_edges(ledger):
        neighbours[row.from_address].add(row.to_address)
        neighbours[row.to_address].add(row.from_address)
    return dict(neighbours)


def compute_hop_distances(neighbours, source):
    hops, queue = {source: 0}, [source]
    for address in queue:
        for neighbour in neighbours.get(address, set()) - hops.keys():
            hops[neighbour] = hops[address] + 1
            queue.append(neighbour)
    return hops


@pytest.mark.parametrize("links_at_once", [3, 10_000])
def test_address_clusters_match_connected_components(
    spark, snapshot, ledger, monkeypatch, links_at_once
):
    neighbours = build_adjacency_list(ledger)
    expected = {}
    for address in neighbours:
        if address not in expected:
            members = compute_hop_distances(neighbours, address)
            expected |= {
                member: (member, min(members), len(members)) for member in members
            }
    monkeypatch.setattr(components, "BATCHES_AT_ONCE", 1)
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(links_at_once)}
    ):
        assert_same_rows(
            analytics.address_clusters(spark, snapshot).collect(), expected.values()
        )


def test_discovery_hops_match_bfs_distances(spark, snapshot, ledger):
    neighbours = build_adjacency_list(ledger)
    distances = defaultdict(list)
    for source in get_most_active_wallets(ledger, 3):
        for address, hops in compute_hop_distances(neighbours, source).items():
            distances[address].append((hops, source))
    expected = [
        (address, *min(candidates)) for address, candidates in distances.items()
    ]
    assert_same_rows(analytics.discovery_hops(spark, snapshot).collect(), expected)


def test_trace_funds_returns_earliest_arrival_times(spark, snapshot, ledger):
    out_edges = defaultdict(list)
    first_reached_at = {}
    sources = get_most_active_wallets(ledger, 1)
    for row in filter_valid_edges(ledger):
        if row.transaction_timestamp and (row.value_eth or 0) > 0 and not row.is_error:
            out_edges[row.from_address].append(
                (row.transaction_timestamp, row.to_address)
            )
    arrival_heap = [(datetime.min, source) for source in sources]
    while arrival_heap:
        arrival_time, address = heapq.heappop(arrival_heap)
        if address not in first_reached_at:
            first_reached_at[address] = arrival_time
            for edge in out_edges[address]:
                if edge[0] >= arrival_time:
                    heapq.heappush(arrival_heap, edge)
    expected = [
        (address, *sources, first_reached_at[address])
        for address in first_reached_at.keys() - sources
    ]
    assert_same_rows(analytics.trace_funds(spark, snapshot).collect(), expected)


def test_pagerank_matches_power_iteration(spark, snapshot, ledger):
    edges = [
        (row.from_address, row.to_address)
        for row in filter_valid_edges(ledger)
        if not row.is_error
    ]
    edges = [(sender, receiver) for sender, receiver in edges if sender != receiver]
    addresses = {address for edge in edges for address in edge}
    out_degree = Counter(sender for sender, _ in edges)
    scores = {address: 1 / len(addresses) for address in addresses}
    for _ in range(20):
        dangling_mass = sum(
            scores[address] for address in addresses if not out_degree[address]
        )
        contributions = {
            address: dangling_mass / len(addresses) for address in addresses
        }
        for sender, receiver in edges:
            contributions[receiver] += scores[sender] / out_degree[sender]
        scores = {
            node: 0.15 / len(addresses) + 0.85 * contributions[node]
            for node in addresses
        }

    _, wallets = run_sql(snapshot, "SELECT lower(address) FROM dwh_wallets")
    watched_addresses = {address for (address,) in wallets}
    expected = [
        (address, score, address in watched_addresses)
        for address, score in scores.items()
    ]
    assert_same_rows(analytics.address_rank(spark, snapshot).collect(), expected)


def test_long_chain_converges_in_few_iterations(spark):
    """Traverse a directed cycle of 601 addresses whose transfers are one minute apart."""
    start, size = at("01-01"), 601
    ring = [
        transfer(n, A, f"r{n}", f"r{(n + 1) % size}", time=start + timedelta(minutes=n))
        for n in range(size)
    ]
    with (
        mock.patch.object(reach, "STEPS_BEFORE_SHORTCUTS", 4),
        mock.patch.object(reach, "_advance", wraps=reach._advance) as advance_spy,
    ):
        staged_df = staged(spark, ring)
        hops = rows_of(reach.discovery_hops(staged_df, ["r0"]), "address", "hops")
        arrivals = rows_of(
            reach.trace_funds(staged_df, "r0"), "address", "first_reached_at"
        )
    assert dict(hops) == {f"r{n}": min(n, size - n) for n in range(size)}
    assert dict(arrivals) == {
        f"r{n}": start + timedelta(minutes=n - 1) for n in range(1, size)
    }
    assert sum(steps for (*_, steps), _ in advance_spy.call_args_list) <= 40


def test_long_chain_with_parallel_edges_and_branches_converges_in_few_iterations(spark):
    start, size = at("01-01"), 600
    payments = [(n, f"r{n + 1}", second) for n in range(size) for second in range(3)]
    payments += [(n, f"side{n}", 5) for n in range(size)]
    chain = [
        transfer(
            tx_id,
            A,
            f"r{n}",
            receiver,
            time=start + timedelta(minutes=n, seconds=second),
        )
        for tx_id, (n, receiver, second) in enumerate(payments)
    ]

    def run_traversal(traverse, source, column):
        with mock.patch.object(reach, "_advance", wraps=reach._advance) as advance_spy:
            rows = rows_of(traverse(staged(spark, chain), source), "address", column)
        assert sum(steps for (*_, steps), _ in advance_spy.call_args_list) <= 60
        return dict(rows)

    expected_hops = {receiver: n + 1 for n, receiver, _ in payments}
    assert run_traversal(reach.discovery_hops, ["r0"], "hops") == expected_hops | {
        "r0": 0
    }
    expected_arrivals = {
        row["to_address"]: row["tx_timestamp"] for row in reversed(chain)
    }
    assert (
        run_traversal(reach.trace_funds, "r0", "first_reached_at") == expected_arrivals
    )
