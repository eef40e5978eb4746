"""Reachability from seed wallets: undirected hop distance and time-ordered fund tracing.

Both searches propagate labels along edges until every address has its minimum label. Most of a
transfer graph is a few hops from its hubs, and the rest lies on low-degree relay chains. A search
therefore prunes exhausted edges and, if slow to converge, shortcuts the chains by path doubling.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.analytics.network import add_reverse_edges, build_transfer_edges
from ledgerloom.functions.addresses import is_non_empty
from ledgerloom.functions.times import timestamp_literal
from ledgerloom.operators.components import to_undirected_edges
from ledgerloom.operators.keyed import join_lookup, matching, top_per_key, union_all
from ledgerloom.operators.staging import filter_dated, has_failed
from ledgerloom.sources.parquet import create_literal_df
from ledgerloom.sources.scratch import ScratchSpace, materialize

# Up to this edge count, a step is cheaper than a checkpoint, so several steps run per write.
FEW_LINKS = 250_000
STEPS_PER_WRITE = 4
# Prune exhausted edges once active labels reach both this count and this fraction of the edges.
PRUNE_MIN_LABELS = 50_000
PRUNE_SHARE = 0.05
STEPS_BEFORE_SHORTCUTS = 20
# Maximum paths per address pair used to build shortcuts. The search itself follows all paths.
SHORTCUT_WAYS = 32


@dataclass(frozen=True)
class _PropagationSpec:
    """Rules for propagating labels along edges with a `source`, `target` and attribute `way`."""

    # Candidate label for an edge's target, given its source's `label`; null if there is none.
    offer: Column
    # Whether an edge could still lower its target's `label`.
    can_improve: Column
    # Combines the `way` of two consecutive edges; null if they cannot be traversed in that order.
    joined: Callable[[Column, Column], Column]
    # Grouping key for paths between two addresses; the minimum `way` in a group dominates the rest.
    entry: Column


def get_most_active_wallets(staged: DataFrame, limit: int) -> list[str]:
    """Return the top `limit` watched wallets by row count, breaking ties by lowest address."""
    counts = (
        staged.filter(is_non_empty(F.col("wallet_address")))
        .groupBy("wallet_address")
        .count()
    )
    return [
        row[0] for row in counts.orderBy(F.desc("count"), "wallet_address").take(limit)
    ]


def discovery_hops(staged: DataFrame, origins: Sequence[str]) -> DataFrame:
    """Find every address reachable from `origins` over undirected edges, with no depth limit.

    `hops` is the distance to the nearest origin, `origin_address`; ties go to the lowest address.
    """
    # Encode (hops, origin) as one ordered integer; unlike a struct, it aggregates without a sort.
    origins = sorted(set(origins))
    label = F.col("label")
    hop_weight = max(len(origins), 1)
    origin_array = F.lit(origins).cast("array<string>")
    links = add_reverse_edges(to_undirected_edges(build_transfer_edges(staged)))
    reachable = _propagate_labels(
        links.withColumn("way", F.lit(hop_weight).cast("bigint")),
        _build_seed_labels(
            staged, origins, F.array_position(origin_array, F.col("address")) - 1
        ),
        _PropagationSpec(
            offer=label + F.col("way"),
            can_improve=F.lit(False),
            joined=operator.add,
            entry=F.lit(True),
        ),
    )
    return reachable.select(
        "address",
        F.floor(label / hop_weight).cast("int").alias("hops"),
        F.get(origin_array, (label % hop_weight).cast("int")).alias("origin_address"),
    )


def trace_funds(staged: DataFrame, source: str | None) -> DataFrame:
    """Compute the earliest time at which funds from `source` could have reached each other address.

    Paths follow successful transfers of a positive amount with non-decreasing timestamps.
    """

    def build_path(departure: Column, arrival: Column) -> Column:
        return F.struct(departure.alias("departs"), arrival.alias("arrives"))

    def concat_paths(first: Column, second: Column) -> Column:
        is_time_ordered = first["arrives"] <= second["departs"]
        return F.when(is_time_ordered, build_path(first["departs"], second["arrives"]))

    transfers = build_transfer_edges(filter_dated(staged)).filter(
        (F.col("value_eth") > 0) & ~has_failed()
    )
    timestamp = F.col("transaction_timestamp")
    reached_at = F.col("label")
    path = F.col("way")
    reachable = _propagate_labels(
        transfers.select(
            "source", "target", build_path(timestamp, timestamp).alias("way")
        ),
        _build_seed_labels(
            staged, [source] if source else [], timestamp_literal(datetime.min)
        ),
        _PropagationSpec(
            offer=F.when(path["departs"] >= reached_at, path["arrives"]),
            can_improve=path["arrives"] < reached_at,
            joined=concat_paths,
            entry=path["departs"],
        ),
    )
    return reachable.filter(F.col("address") != source).select(
        "address",
        F.lit(source).cast("string").alias("source_address"),
        reached_at.alias("first_reached_at"),
    )


def _build_seed_labels(
    staged: DataFrame, addresses: Sequence[str], label: Column
) -> DataFrame:
    rows = [{"address": address} for address in addresses]
    return create_literal_df(
        staged.sparkSession, {"address": "string"}, rows
    ).withColumn("label", label)


def _propagate_labels(
    links: DataFrame, seeds: DataFrame, spec: _PropagationSpec
) -> DataFrame:
    """Return every address reachable from `seeds`, with its minimum label."""
    labels = seeds.withColumn("is_fresh", F.lit(True))
    inactive_labels = []
    steps_taken = 0
    with ScratchSpace(links.sparkSession) as scratch:
        links = scratch.table(links, "links")
        link_count, has_shortcuts = links.count(), False
        while True:
            steps = STEPS_PER_WRITE if link_count <= FEW_LINKS else 1
            labels = scratch.table(_advance(labels, links, spec.offer, steps), "labels")
            steps_taken += steps
            active_count, frontier_size = labels.agg(
                F.count("*"), F.count_if("is_fresh")
            ).first()
            if not frontier_size:
                break
            # A label set via a shortcut may still decrease, so stop pruning once shortcuts exist.
            if has_shortcuts:
                continue
            needs_shortcuts = steps_taken >= STEPS_BEFORE_SHORTCUTS
            if needs_shortcuts or active_count >= max(
                PRUNE_MIN_LABELS, PRUNE_SHARE * link_count
            ):
                links = scratch.table(
                    _filter_improving_edges(links, labels, spec.can_improve), "links"
                )
                link_count = links.count()
                inactive_labels.append(scratch.table(labels.filter(~F.col("is_fresh"))))
                labels = labels.filter("is_fresh")
            if needs_shortcuts:
                links, has_shortcuts = (
                    _add_shortcut_edges(links, link_count, spec, scratch),
                    True,
                )
        if inactive_labels:
            min_label = F.min("label").alias("label")
            labels = (
                union_all([*inactive_labels, labels]).groupBy("address").agg(min_label)
            )
        return materialize(labels)


def _advance(
    labels: DataFrame, links: DataFrame, offer: Column, steps: int
) -> DataFrame:
    """Expand the frontier `steps` times; `is_fresh` marks labels the last step added or lowered."""
    frontier = labels.filter("is_fresh")
    candidates = [labels]
    for _ in range(steps):
        source_labels = frontier.select(F.col("address").alias("source"), "label")
        frontier = (
            join_lookup(links, source_labels, "source", "inner")
            .select(F.col("target").alias("address"), offer.alias("label"))
            .filter("address is not null and label is not null")
            .groupBy("address")
            .agg(F.min("label").alias("label"))
        )
        candidates.append(frontier)
    candidates[-1] = frontier.withColumnRenamed("label", "last_offer")
    current_label = F.min("label")
    candidate_label = F.min("last_offer")
    return (
        union_all(candidates)
        .groupBy("address")
        .agg(
            F.least(current_label, candidate_label).alias("label"),
            F.coalesce(candidate_label < current_label, current_label.isNull()).alias(
                "is_fresh"
            ),
        )
    )


def _filter_improving_edges(
    links: DataFrame, labels: DataFrame, can_improve: Column
) -> DataFrame:
    target_labels = labels.select(F.col("address").alias("target"), "label")
    can_update_target = F.col("label").isNull() | can_improve
    return (
        join_lookup(links, target_labels, "target")
        .filter(can_update_target)
        .drop("label")
    )


def _add_shortcut_edges(
    links: DataFrame, link_count: int, spec: _PropagationSpec, scratch: ScratchSpace
) -> DataFrame:
    """Add shortcuts spanning 2, 4, 8... edges so that chains are traversed in O(log n) steps.

    A shortcut only duplicates an existing path, so it cannot change the result.
    """
    levels = [scratch.table(_select_best_paths(_prune_leaf_edges(links), spec))]
    while 2 ** len(levels) <= link_count and not levels[-1].isEmpty():
        levels.append(scratch.table(_double_paths(levels[-1], spec)))
    return scratch.table(union_all([links, *levels[1:]]))


def _prune_leaf_edges(links: DataFrame) -> DataFrame:
    """Drop self-loops and edges incident to leaf nodes, which no path passes through."""
    links = links.filter("source <> target")
    degrees = add_reverse_edges(to_undirected_edges(links)).groupBy("source").count()
    non_leaves = degrees.filter("count > 1").select("source")
    return matching(
        matching(links, non_leaves, "source"), non_leaves.toDF("target"), "target"
    )


def _select_best_paths(links: DataFrame, spec: _PropagationSpec) -> DataFrame:
    keys = ["source", "target"]
    paths = links.groupBy(*keys, spec.entry.alias("entry")).agg(
        F.min("way").alias("way")
    )
    return top_per_key(paths, keys, [F.col("way")], SHORTCUT_WAYS, "rank").select(
        *keys, "way"
    )


def _double_paths(links: DataFrame, spec: _PropagationSpec) -> DataFrame:
    """Join incoming and outgoing paths at nodes with at most two neighbours in each direction."""

    def key_by_endpoint(via_col: str, far_col: str) -> DataFrame:
        degrees = links.groupBy(via_col).agg(
            F.count_distinct(far_col).alias("neighbours")
        )
        chain_links = matching(links, degrees.filter("neighbours <= 2"), via_col)
        return chain_links.select(
            F.col(via_col).alias("via"), far_col, F.col("way").alias(f"{far_col}_way")
        )

    shortcuts = key_by_endpoint("target", "source").join(
        key_by_endpoint("source", "target"), "via"
    )
    shortcuts = shortcuts.withColumn(
        "way", spec.joined(F.col("source_way"), F.col("target_way"))
    )
    return _select_best_paths(
        shortcuts.filter("source <> target and way is not null"), spec
    )
