from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from ledgerloom.llm import queries, simhash
from ledgerloom.llm.runtime import Workspace
from tests.llm.corpus import (
    assert_clashing_columns_unchanged,
    documents,
    join_words,
    run_sql,
    with_clashing_columns,
    words,
)
from tests.support import rows_of

LONG_DOCUMENT_WORDS = words("long", 100_000)
EDGE_CASE_ROWS = [
    (5, join_words(LONG_DOCUMENT_WORDS)),
    (3, join_words(LONG_DOCUMENT_WORDS[:-2]).upper()),
    (None, join_words(LONG_DOCUMENT_WORDS)),
    (None, "only a null id has this text"),
    (7, None),
    (8, ""),
    (9, " \t\n"),
    (10, "two words"),
    (10, "two words"),
    (10, "another text under that id"),
]


def reference_simhash(text: str) -> int:
    tokens = text.encode().lower().split()
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize(
    "text", ["", "One", "two\x0bWORDS", "É é x y z x y z", "a b c d"]
)
def test_fingerprints_match_reference_simhash(text):
    assert simhash.simhash(text.encode(), 3) % 2**64 == reference_simhash(text)


def test_query_matches_brute_force(spark, data_root):
    docs = run_sql(data_root / "sf0.001", "from documents")
    fingerprints = {doc["doc_id"]: reference_simhash(doc["text"]) for doc in docs}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    component_ids = reference_connected_components(fingerprints, edges)
    result = queries.simhash_groups(spark, str(data_root / "sf0.001"))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert (
        edges and rows_of(result, "doc_id", "fingerprint", "component_id") == expected
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark, monkeypatch):
    rng = Random(2)
    monkeypatch.setattr(simhash, "BUCKET_SIZE", 40)

    def flip_random_bits(fingerprint: int) -> int:
        mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(2, 7)))
        return (fingerprint ^ mask) - 2**63

    fingerprints = {
        flip_random_bits(base) for base in [rng.getrandbits(64)] * 900 + [0] * 100
    }
    df = documents(spark, [(fp, None) for fp in fingerprints]).toDF(
        "fingerprint", "text"
    )
    with Workspace(spark) as workspace:
        edges = simhash.build_similarity_edges(df, 3, workspace).collect()
    expected_edges = [
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= 3
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, expected_edges)


def test_groups_edge_case_rows(spark):
    groups_df = simhash.find_near_duplicate_groups(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    )
    assert rows_of(groups_df, "doc_id", "component_id", "component_size") == [
        *[(3, 3, 3), (5, 3, 3), (7, 7, 3), (8, 7, 3), (9, 7, 3)],
        *[(10, 10, 1), (10, 10, 2), (10, 10, 2), (None, 3, 3), (None, None, 1)],
    ]


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rows = simhash.drop_near_duplicates(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    ).collect()
    expected = [EDGE_CASE_ROWS[i] for i in (1, 3, 4, 7, 9)]
    assert sorted((row[:2] for row in rows), key=str) == sorted(expected, key=str)
    assert_clashing_columns_unchanged(rows)


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []
