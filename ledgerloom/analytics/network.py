"""Connected components and PageRank on the transfer graph.

Both algorithms iterate on integer node IDs, which are much cheaper to shuffle than address strings.
They checkpoint to shared storage, so losing an executor costs only a few iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.addresses import explode_endpoints, is_non_empty
from ledgerloom.operators.components import (
    connected_components,
    relabel_edges,
    to_undirected_edges,
    with_component,
)
from ledgerloom.operators.keyed import assign_row_ids, join_lookup, flag_matching
from ledgerloom.operators.staging import has_failed
from ledgerloom.sources.parquet import create_literal_df
from ledgerloom.sources.scratch import ScratchSpace, materialize

DAMPING = 0.85
RANK_ITERATIONS = 20
CHECKPOINT_INTERVAL = 10
# Virtual node for the score redistributed evenly over all addresses. Address IDs start at 1.
_DANGLING_POOL_NODE = 0


def build_transfer_edges(staged: DataFrame) -> DataFrame:
    """Return the staged rows that have both endpoints, renamed to `source` and `target`."""
    edges = staged.withColumnsRenamed(
        {"from_address": "source", "to_address": "target"}
    )
    return edges.filter(is_non_empty(F.col("source")) & is_non_empty(F.col("target")))


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    return edges.select(F.inline(F.array(F.struct("source", "target"), reverse_edge)))


def _assign_node_ids(edges: DataFrame) -> DataFrame:
    addresses = edges.select(
        explode_endpoints(F.col("source"), F.col("target")).alias("address")
    )
    return assign_row_ids(addresses.distinct(), "address", 0, "node")


def cluster_addresses(staged: DataFrame) -> DataFrame:
    """Label each address with the lowest address and the size of its connected component."""
    with ScratchSpace(staged.sparkSession) as scratch:
        edges = scratch.table(to_undirected_edges(build_transfer_edges(staged)))
        node_ids = scratch.table(_assign_node_ids(edges))
        components = connected_components(relabel_edges(edges, node_ids), scratch)
        members = materialize(with_component(node_ids, components, "node").drop("node"))

    clusters = members.groupBy("component").agg(
        F.min("address").alias("cluster_address"), F.count("*").alias("cluster_size")
    )
    return join_lookup(members, clusters, "component").drop("component")


def compute_address_pagerank(
    staged: DataFrame, wallets: DataFrame, iterations: int = RANK_ITERATIONS
) -> DataFrame:
    """Compute PageRank (Page et al., 1999) over successful transfers between different addresses.

    Every transfer is an edge. Dangling nodes (no outgoing edges) spread their score over all
    addresses, so the scores sum to 1. `is_watched` is false for hubs not yet in staged `wallets`.
    """
    transfers = build_transfer_edges(staged).filter(
        ~has_failed() & (F.col("source") != F.col("target"))
    )
    score = F.col("score")
    is_pool = F.col("node") == _DANGLING_POOL_NODE
    with ScratchSpace(staged.sparkSession) as scratch:
        edge_counts = scratch.table(transfers.groupBy("source", "target").count())
        nodes = scratch.table(_build_pagerank_nodes(edge_counts))
        node_count = max(nodes.count(), 1)
        transitions = scratch.table(_build_transition_weights(edge_counts, nodes))
        # The pool is spread evenly, so its transition weights are the mean over all addresses.
        pool_transitions = transitions.groupBy("target").agg(
            F.lit(_DANGLING_POOL_NODE).alias("node"),
            (F.sum("share") / node_count).alias("share"),
        )
        transitions = transitions.unionByName(scratch.table(pool_transitions))

        seed_rows = [{"node": _DANGLING_POOL_NODE, "score": 1.0}]
        scores = create_literal_df(
            staged.sparkSession, {"node": "bigint", "score": "double"}, seed_rows
        )
        for iteration in range(1, iterations + 1):
            scores = (
                join_lookup(transitions, scores, "node", "inner")
                .groupBy(F.col("target").alias("node"))
                .agg(F.sum(score * F.col("share")).alias("score"))
            )
            if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = scratch.table(scores, "scores")

        pool_score = scores.filter(is_pool).agg(F.sum(score)).scalar()
        address_scores = nodes.join(scores, "node", "left").select(
            "address", (F.zeroifnull(score) + pool_score / node_count).alias("score")
        )
        watched = wallets.select(F.col("wallet_address").alias("address"))
        return materialize(
            flag_matching(address_scores, watched, "address", "is_watched")
        )


def _build_pagerank_nodes(edge_counts: DataFrame) -> DataFrame:
    """Return each address with its node ID and `outgoing` transfer count (null if it has none)."""
    outgoing_count = F.when(F.col("address") == F.col("source"), F.col("count"))
    endpoints = edge_counts.withColumn(
        "address", F.explode(F.array("source", "target"))
    )
    addresses = endpoints.groupBy("address").agg(
        F.sum(outgoing_count).alias("outgoing")
    )
    return assign_row_ids(addresses, "address", _DANGLING_POOL_NODE, "node")


def _build_transition_weights(edge_counts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the transition weight (`share`) from each `node` to each `target`, pool included."""
    senders = nodes.withColumnRenamed("address", "source")
    weights = join_lookup(edge_counts, senders, "source", "inner").select(
        "node",
        F.col("target").alias("address"),
        (DAMPING * F.col("count") / F.col("outgoing")).alias("share"),
    )
    receivers = nodes.select("address", F.col("node").alias("target"))
    pool_share = F.when(F.col("outgoing").isNull(), 1.0).otherwise(1 - DAMPING)
    to_pool = nodes.select(
        "node", F.lit(_DANGLING_POOL_NODE).alias("target"), pool_share.alias("share")
    )
    return (
        join_lookup(weights, receivers, "address", "inner")
        .drop("address")
        .unionByName(to_pool)
    )
