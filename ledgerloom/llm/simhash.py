"""Near-duplicate detection with SimHash (Charikar, 2002) and pigeonhole blocking (Manku et al., 2007).

Fingerprints within Hamming distance d match exactly in at least one of any d + 1 disjoint blocks.
Fingerprints are therefore bucketed by block and compared only within a bucket. An oversized bucket,
whether caused by a huge corpus or a large group of near-duplicates, is split recursively on its
remaining bits until all buckets are small. No matching pair is missed, and each bucket emits at
most one edge per member.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from ledgerloom.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    document_id,
    document_key,
    select_keyed_texts,
)
from ledgerloom.llm.runtime import Workspace, flat_map, keep, unique_column_name
from ledgerloom.operators.components import (
    connected_components,
    union_components,
    with_component,
)
from ledgerloom.operators.keyed import join_lookup, first_per_key, union_all

BITS = 64
HASH_SEED = 42
# Buckets with more distinct fingerprints than this are split further. Affects performance only.
BUCKET_SIZE = 512


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the bitwise majority of a text's XXH64 shingle hashes as a signed 64-bit integer.

    The text is ASCII-lowercased and split on ASCII whitespace. A text shorter than a shingle is
    treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = (words[n:] for n in range(min(shingle_words, len(words))))
    digests = b"".join(
        map(xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED))
    )
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
    majority = 2 * bits.sum(axis=0, dtype=np.uint32) > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and `fingerprint` with its group's `component_id` and `component_size`.

    Groups are the connected components of fingerprints within Hamming distance `max_distance`. A
    group's id is its minimum document id, which is null only if all its ids are. Null texts and
    texts with no words have fingerprint 0 and are matched like any other. Duplicate rows are all
    returned and counted.
    """
    members = _assign_components(docs, shingle_words, max_distance, id_col, text_col)
    groups = members.groupBy("component").agg(
        document_id(F.min("doc")).alias("component_id"),
        F.count("*").alias("component_size"),
    )
    return join_lookup(members, groups, "component").select(
        document_id(F.col("doc")).alias(id_col),
        "fingerprint",
        "component_id",
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row per `find_near_duplicate_groups` group, by lowest document key.

    Ties between rows with the same id and text are broken by a hash of the other columns.
    """
    members = _assign_components(docs, shingle_words, max_distance, id_col, text_col)
    key_col = unique_column_name(docs)
    canonical_keys = (
        members.groupBy("component")
        .agg(F.min(F.struct(*DOCUMENT_KEY_COLUMNS)).alias(key_col))
        .select(key_col)
    )
    non_text_cols = [
        f"`{name.replace('`', '``')}`" for name in docs.drop(text_col).columns
    ]
    keyed_docs = docs.withColumn(key_col, F.struct(*document_key(id_col, text_col)))
    deduplicated = first_per_key(
        keyed_docs, key_col, F.xxhash64(F.struct(*non_text_cols).cast("string"))
    )
    return deduplicated.join(canonical_keys, key_col).drop(key_col)


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int, workspace: Workspace
) -> DataFrame:
    """Build (`source`, `target`) edges that give the same components as an all-pairs comparison."""
    blocks, width = max_distance + 1, BITS
    pending = fingerprints.select("fingerprint").distinct()
    pending = pending.withColumns({"bucket": F.lit(0), "rest": F.col("fingerprint")})
    finalized = []
    while True:
        entries = _split_blocks(workspace.table(pending), width, blocks)
        width -= width // blocks
        if width < blocks or 2**width <= BUCKET_SIZE:
            break
        bucket_sizes = entries.groupBy("bucket").count()
        oversized_buckets = workspace.table(
            bucket_sizes.filter(F.col("count") > BUCKET_SIZE)
        )
        if oversized_buckets.isEmpty():
            break
        finalized.append(entries.join(oversized_buckets, "bucket", "left_anti"))
        pending = entries.join(oversized_buckets, "bucket", "left_semi")

    members = F.collect_list("fingerprint").alias("members")
    buckets = (
        union_all([*finalized, entries])
        .groupBy("bucket")
        .agg(members)
        .select("members")
    )
    verify = partial(_verify_buckets, max_distance)
    return buckets.filter(F.size("members") > 1).mapInArrow(
        verify, "source bigint, target bigint"
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's document key, `fingerprint` and `component`."""
    if shingle_words < 1 or not 0 <= max_distance <= 9:
        raise ValueError(
            "shingle_words must be positive, and max_distance between 0 and 9."
        )
    with Workspace(docs.sparkSession) as workspace:
        fingerprints = flat_map(
            select_keyed_texts(docs, id_col, text_col, "binary"),
            lambda doc, variant, text: [(doc, variant, simhash(text, shingle_words))],
            "doc bigint, variant bigint, fingerprint bigint",
        )
        fingerprints = workspace.table(fingerprints)
        edges = build_similarity_edges(fingerprints, max_distance, workspace)
        components = connected_components(edges, workspace)
        return keep(with_component(fingerprints, components, "fingerprint"))


def _split_blocks(entries: DataFrame, width: int, blocks: int) -> DataFrame:
    """Explode each entry into one sub-bucket per block of `rest`, its `width` unmatched bits."""

    def bit_range_sql(low: int, high: int) -> str:
        return (
            f"(rest << {BITS - high} >>> {BITS - high + low})" if low < high else "0L"
        )

    block_bounds = pairwise(width * n // blocks for n in range(blocks + 1))
    sub_buckets = [
        F.struct(
            F.xxhash64("bucket", F.lit(low), F.expr(bit_range_sql(low, high))).alias(
                "bucket"
            ),
            F.expr(
                f"({bit_range_sql(high, width)} << {low}) | {bit_range_sql(0, low)}"
            ).alias("rest"),
        )
        for low, high in block_bounds
    ]
    return entries.select("fingerprint", F.inline(F.array(*sub_buckets)))


def _verify_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances within buckets and emit edges from members to their component root."""
    for batch in batches:
        bucket_sizes = batch["members"].value_lengths().to_numpy()
        members = batch["members"].flatten().to_numpy()
        bits = members.view(np.uint64)
        bucket_end = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
        left = roots = np.arange(len(members))
        for offset in range(1, bucket_sizes.max()):
            left = left[left + offset < bucket_end[left]]
            matches = left[
                np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
            ]
            roots = union_components(roots, np.stack([matches, matches + offset]))
        non_roots = np.flatnonzero(roots != np.arange(len(members)))
        yield pa.record_batch(
            [members[non_roots], members[roots[non_roots]]], names=["source", "target"]
        )
