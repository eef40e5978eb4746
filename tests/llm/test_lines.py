from itertools import groupby
from random import Random

import pytest

from ledgerloom.llm import queries, queries_sql
from ledgerloom.llm.lines import remove_repeated_lines
from tests.llm.corpus import (
    NO_BROADCASTS,
    assert_clashing_columns_unchanged,
    documents,
    run_sql,
    with_clashing_columns,
    words,
)
from tests.support import rows_of, settings


def brute_force(texts: list[str], min_lines: int) -> list[str]:
    seen, results = set(), []
    for text in texts:
        lines = text.split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        duplicate_indices, removed_indices = set(), set()
        for start in range(len(nonblank_indices) - min_lines + 1):
            indices = nonblank_indices[start : start + min_lines]
            window = tuple(lines[i].strip() for i in indices)
            duplicate_indices.update(indices if window in seen else ())
            seen.add(window)
        for is_duplicate, group in groupby(
            nonblank_indices, duplicate_indices.__contains__
        ):
            indices = list(group)
            removed_indices.update(
                range(indices[0], indices[-1] + 1) if is_duplicate else ()
            )
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
    return results


@pytest.mark.parametrize(
    "min_lines, gram_lines, kinds", [(3, 2, 9), (6, 2, 3), (1, 1, 500)]
)
def test_matches_brute_force_on_random_lines(spark, min_lines, gram_lines, kinds):
    rng = Random(min_lines)

    def random_template() -> str:
        return rng.choice(["line {}", "line {}", " line {}\r", "line {}", "", " "])

    texts = [
        "\n".join(
            random_template().format(rng.randrange(kinds))
            for _ in range(rng.randrange(30))
        )
        for _ in range(80)
    ]
    result = remove_repeated_lines(
        documents(spark, enumerate(texts)), min_lines, gram_lines
    )
    assert rows_of(result, "doc_id", "text") == list(
        enumerate(brute_force(texts, min_lines))
    )


@pytest.mark.parametrize(
    "options, rest_of_same", [({"min_lines": 3}, "same"), ({}, "")]
)
def test_handles_edge_case_rows(spark, options, rest_of_same):
    long_text = "\n".join(words("long", 60_000))
    cases = [
        (None, "a\nb\nc\nlast", "last"),
        (1, "a\nb\nc", "a\nb\nc"),
        (1, "a\nb\nc", "a\nb\nc"),
        (2, "own\na\n\nb\nc\n\nend", "own\n\nend"),
        (2, "other\ntext\nunder\nthe\nsame\nid", "other\ntext\nunder\nthe\nsame\nid"),
        (3, None, None),
        (4, "", ""),
        (5, long_text, long_text),
        (6, f"{long_text}\nmore", "more"),
        (7, "\n".join(["same"] * 60_000), rest_of_same),
    ]
    docs_df = with_clashing_columns(documents(spark, [case[:2] for case in cases]))
    with settings(spark, NO_BROADCASTS):
        rows = remove_repeated_lines(docs_df, **options).collect()
    expected = sorted(
        ((doc_id, expected_text) for doc_id, _, expected_text in cases), key=str
    )
    assert sorted(((row.doc_id, row.text) for row in rows), key=str) == expected
    (deduped_row,) = [row for row in rows if row.text == "own\n\nend"]
    assert (deduped_row.removed_runs, deduped_row.removed_lines) == ([(1, 5)], 4)
    assert_clashing_columns_unchanged(rows)


def test_removes_duplicate_single_lines_and_pairs_by_default(spark):
    texts = ["a\nb\nc", "own\na\nend", "b\nc\nmore", "c", "twice\nonce\ntwice"]
    result = remove_repeated_lines(documents(spark, enumerate(texts)))
    expected = ["a\nb\nc", "own\nend", "more", "", "twice\nonce"]
    assert rows_of(result, "doc_id", "text") == list(enumerate(expected))


def test_query_distinguishes_copied_blocks_from_individual_duplicate_lines(
    spark, tmp_path
):
    texts = ["a\nb\nc\nd", "d\nc\nb\nown", "d\nmore\na\nb\n\nc\nend", "a\nb"]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.line_dedup(spark, str(tmp_path)).orderBy("doc_id")
    assert result.select("text", "removed_runs", "copied_blocks").collect() == [
        (texts[0], [], []),
        ("own", [(0, 3)], []),
        ("more\nend", [(0, 1), (2, 6)], [(2, 6)]),
        ("", [(0, 2)], []),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_root):
    result = (
        queries.line_dedup(spark, str(data_root / "sf0.01")).toArrow().sort_by("doc_id")
    )
    expected = run_sql(
        data_root / "sf0.01", f"{queries_sql.LINE_DEDUP} order by doc_id"
    )
    assert result.to_pylist() == expected
    assert any(row["removed_lines"] for row in expected)
