"""Connected components for graphs of any size, in a logarithmic number of iterations.

Implements randomized contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges a node
into the minimum node that any task finds it connected to, using a new random ordering each time.
The graph shrinks by a constant factor per iteration, even if it is one long chain.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.keyed import join_lookup
from ledgerloom.sources.scratch import ScratchSpace

# Number of Arrow batches of edges a task processes at a time, which bounds its memory usage.
BATCHES_AT_ONCE = 200


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges regardless of direction, with the smaller endpoint as `source`."""
    endpoint_cols = "source", "target"
    normalized = edges.select(
        F.least(*endpoint_cols).alias("source"),
        F.greatest(*endpoint_cols).alias("target"),
    )
    return normalized.distinct()


def relabel_edges(edges: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Relabel both endpoints of each edge using an (old label, new label) mapping table."""
    for endpoint_col in ("source", "target"):
        edges = join_lookup(
            edges, label_mapping.toDF(endpoint_col, "label"), endpoint_col, "inner"
        )
        edges = edges.drop(endpoint_col).withColumnRenamed("label", endpoint_col)
    return edges


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the `component` of each `node` that has an edge to another node.

    `source` and `target` are 64-bit integers. A component is an opaque struct of `step` (1-based)
    and `label`. The result is backed by tables in `scratch`.
    """
    is_not_self_loop = F.col("source") != F.col("target")
    # xxhash64 is a permutation on a single 64-bit integer, so unrelated nodes never share a label.
    label = F.xxhash64(F.min("lowest")).alias("label")
    edges = scratch.table(
        edges.select("source", "target").filter(is_not_self_loop), "links"
    )
    label_mappings = []
    while not label_mappings or not edges.isEmpty():
        label_mappings.append(
            scratch.table(_find_local_components(edges).groupBy("node").agg(label))
        )
        edges = scratch.table(
            to_undirected_edges(
                relabel_edges(edges, label_mappings[-1]).filter(is_not_self_loop)
            ),
            "links",
        )
    return _resolve_final_labels(label_mappings)


def with_component(rows: DataFrame, components: DataFrame, node: str) -> DataFrame:
    """Add a `component` column, assigning each isolated node a singleton component."""
    singleton = F.struct(F.lit(0).alias("step"), F.col(node).alias("label"))
    joined = join_lookup(rows, components.withColumnRenamed("node", node), node)
    return joined.withColumn("component", F.coalesce("component", singleton))


def union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Union the components in `roots` along 2 x N `edges` and return each node's minimum connected node."""
    while (edges := roots[edges][:, roots[edges[0]] != roots[edges[1]]]).size:
        roots = roots.copy()
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _find_local_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the `lowest` node it is connected to within each chunk of a partition."""

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_AT_ONCE)):
            columns = [
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            ]
            nodes, node_indices = np.unique(
                np.concatenate(columns), return_inverse=True
            )
            roots = union_components(np.arange(len(nodes)), node_indices.reshape(2, -1))
            yield pa.record_batch([nodes, nodes[roots]], names=["node", "lowest"])

    return edges.mapInArrow(find_roots, "node bigint, lowest bigint")


def _resolve_final_labels(label_mappings: list[DataFrame]) -> DataFrame:
    """Resolve each node's final step and label by joining the mappings, smallest table first."""
    resolved = None
    for step, mapping in reversed(list(enumerate(label_mappings, start=1))):
        component = F.struct(F.lit(step).alias("step"), "label")
        if resolved is not None:
            mapping = join_lookup(mapping, resolved.toDF("label", "later"), "label")
            component = F.coalesce("later", component)
        resolved = mapping.select("node", component.alias("component"))
    return resolved
