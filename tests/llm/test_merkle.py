from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.merkle import (
    find_changed_documents,
    with_differences,
    with_merkle_tree,
)
from tests.llm.corpus import (
    assert_clashing_columns_unchanged,
    documents,
    with_clashing_columns,
    words,
)
from tests.support import rows_of


def compare_trees(spark, pairs: list[tuple]) -> list:
    df = spark.createDataFrame(pairs, "old string, new string")
    df = with_merkle_tree(with_merkle_tree(df, "old", "old_tree"), "new", "new_tree")
    return with_differences(df, F.col("old_tree"), F.col("new_tree")).collect()


def test_root_hashes_match_iff_texts_match(spark):
    texts = [
        "a\nb",
        "a\nb",
        "b\na",
        "a\nb\n",
        "a\n\nb",
        "ab",
        "\n",
        "",
        None,
        "é" * 1_000_000,
    ]
    docs_df = with_clashing_columns(documents(spark, [(None, text) for text in texts]))
    rows = with_merkle_tree(docs_df).collect()
    pairs = {(row.text or "", row.tree.root) for row in rows}
    assert len(rows) == 10 and len(pairs) == len({root for _, root in pairs}) == 8
    assert_clashing_columns_unchanged(rows)


def test_insertion_in_long_text_changes_only_affected_section(spark):
    lines = words("long", 50_000)
    edited = "\n".join([*lines[:100], "ünïcode 😀", *lines[100:]])
    (row,) = compare_trees(spark, [("\n".join(lines), edited)])
    assert row.removed == [] and [edited[start:end] for start, end in row.added] == [
        "ünïcode 😀"
    ]
    old_digests = {section.digest for section in row.old_tree.sections}
    assert (
        sum(section.digest not in old_digests for section in row.new_tree.sections) <= 2
    )


def test_diff_matches_paragraph_multiset_difference(spark):
    rng, paragraphs = Random(4), ["", "# Title", "é", *words("stock", 12)]
    texts = [
        "\n".join(rng.choices(paragraphs, k=rng.randrange(1, 30))) for _ in range(60)
    ]
    for row in compare_trees(spark, [*zip(texts, texts[1:]), (texts[0], texts[0])]):
        old, new = Counter(row.old.split("\n")), Counter(row.new.split("\n"))
        for text, spans, expected in (row.old, row.removed, old - new), (
            row.new,
            row.added,
            new - old,
        ):
            assert (
                Counter(
                    line for start, end in spans for line in text[start:end].split("\n")
                )
                == expected
            )
        common_chars = sum(len(line) + 1 for line in (old & new).elements())
        assert row.likeness == pytest.approx(
            2 * common_chars / (len(row.old) + len(row.new) + 2)
        )


def test_diffs_edits_within_paragraph_at_sentence_level(spark):
    old = "Één. Two? Three! Four."
    versions = old.replace("Two", "2"), old.replace("! ", "!\n")
    edited, split = compare_trees(spark, [(old, new) for new in versions])
    assert (edited.removed, edited.added, edited.likeness) == (
        [(5, 9)],
        [(5, 7)],
        36 / 44,
    )
    assert split.removed == split.added == [(10, 16)]


def test_similarity_matches_sentence_multiset_overlap(spark):
    rng, sentence_pool = Random(5), [
        "\n",
        "End.\n",
        "End. ",
        "Why? ",
        "é😀! ",
        "3.5 of 4. ",
        "# A. ",
    ]
    samples = [
        [*rng.choices(sentence_pool, k=rng.randrange(40)), "\n"] for _ in range(60)
    ]
    texts = ["".join(sentences)[:-1] for sentences in samples]
    for row, old, new in zip(
        compare_trees(spark, list(zip(texts, texts[1:]))), samples, samples[1:]
    ):
        common_chars = sum(map(len, (Counter(old) & Counter(new)).elements()))
        assert row.likeness == pytest.approx(
            2 * common_chars / (len(row.old) + len(row.new) + 2)
        )


def test_detects_changes_between_corpus_versions(spark):
    old = [
        (1, "same"),
        (2, "keep\nold"),
        (2, "keep\nold"),
        (3, "gone"),
        (5, None),
        (None, "x"),
    ]
    new = [(1, "same"), (2, "keep\nnew"), (4, "fresh"), (5, ""), (None, "y")]
    tree_dfs = [with_merkle_tree(documents(spark, version)) for version in (old, new)]
    assert rows_of(find_changed_documents(*tree_dfs)) == [
        (2, "edited", 10 / 18, [(5, 8)], [(5, 8)]),
        (3, "removed", 0.0, [(0, 4)], []),
        (4, "added", 0.0, [], [(0, 5)]),
    ]


def test_handles_empty_input(spark):
    tree_df = with_merkle_tree(documents(spark, []))
    assert tree_df.collect() == find_changed_documents(tree_df, tree_df).collect() == []
