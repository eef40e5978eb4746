"""Line deduplication by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A *gram* is the hash of a few consecutive lines. The minimum gram in each window is a fingerprint,
so two copies of a run that spans a full window are guaranteed to share one. Each fingerprint is
joined to its first occurrence in the corpus, and the match is extended line by line in both
directions, up to the bounds of the windows that contain it. Neighbouring fingerprints cover the
rest, so the overlapping matches span the whole duplicate run. If single lines are also deduplicated
(the default), the remaining lines are then joined to their own first occurrences. Everything runs
inside the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    apply_findings,
    is_repeat_occurrence,
    select_keyed_texts,
    with_first_occurrence,
)
from ledgerloom.llm.expressions import WHITE_SPACE, has_word, index_range, let
from ledgerloom.llm.runtime import Workspace, keep

_LINE_RANGES_TYPE = "array<struct<start int, end int>>"


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 1,
    gram_lines: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_lines: int = 3,
) -> DataFrame:
    """Remove duplicate runs of at least `min_lines` lines from each text, keeping all rows.

    A run is a duplicate if a copy starts earlier in the same document or in an earlier one, so the
    first occurrence of every line is kept. Lines are split on line feeds and compared after
    trimming whitespace. Blank lines are ignored when matching and removed only inside a run.
    Adds three columns: `removed_runs` (zero-based line ranges with exclusive `end`),
    `removed_lines` (their total length) and `copied_blocks` (the ranges found by winnowing, which
    have at least `min_lines` lines, or `block_lines` if `min_lines` is 1). `gram_lines` affects
    only performance.

    Texts without duplicate runs, including null and empty ones, are unchanged. A fully duplicated
    text loses all its non-blank lines. Rows with the same id and text get the same result.
    """
    min_block_lines = block_lines if min_lines == 1 else min_lines
    if gram_lines is None:
        gram_lines = min(min_block_lines, 2)
    if not 1 <= gram_lines <= min_block_lines:
        raise ValueError(
            "gram_lines must lie between 1 and the fewest lines of a block."
        )

    def remove_duplicates(df: DataFrame, doc_findings: Column) -> DataFrame:
        lines = F.split(text_col, "\n")
        runs = F.col("removed_runs")

        def to_ranges(indices: Column) -> Column:
            ranges = F.when(F.size(indices) > 0, _line_ranges(lines, indices))
            return F.coalesce(ranges, F.array().cast(_LINE_RANGES_TYPE))

        df = df.withColumn("removed_runs", to_ranges(doc_findings["repeated"]))
        removed_count = F.aggregate(
            runs, F.lit(0), lambda acc, run: acc + run["end"] - run["start"]
        )
        columns = {
            text_col: F.when(
                F.size(runs) > 0, _remove_line_ranges(lines, runs)
            ).otherwise(F.col(text_col)),
            "removed_lines": removed_count.cast("bigint"),
            "copied_blocks": to_ranges(doc_findings["copied"]),
        }
        return df.withColumns(columns)

    with Workspace(docs.sparkSession) as workspace:
        hashes = _line_hashes(F.col("text")).alias("hashes")
        hashed_docs = workspace.table(
            select_keyed_texts(docs, id_col, text_col).select(
                *DOCUMENT_KEY_COLUMNS, hashes
            )
        )
        blocks = _find_duplicate_blocks(
            hashed_docs, min_block_lines, gram_lines, workspace
        )
        if min_lines == 1:
            findings = keep(
                _with_duplicate_lines(hashed_docs, workspace.table(blocks), workspace)
            )
        else:
            findings = keep(blocks.withColumn("repeated", F.col("copied")))
    return apply_findings(docs, findings, id_col, text_col, remove_duplicates)


def _find_duplicate_blocks(
    hashed_docs: DataFrame, min_lines: int, gram_lines: int, workspace: Workspace
) -> DataFrame:
    """Return each document's duplicate block lines as `copied`, indexed among non-blank lines."""
    context_lines = min_lines - gram_lines
    position = F.col("position")
    winnowed = _winnow(F.col("hashes"), gram_lines, context_lines)
    fingerprints = workspace.table(
        hashed_docs.select(*DOCUMENT_KEY_COLUMNS, F.inline(winnowed))
    )
    matches = with_first_occurrence(fingerprints, "gram", "before", "after").filter(
        is_repeat_occurrence()
    )
    match_lengths = {
        "back": _count_matching_lines("before"),
        "ahead": _count_matching_lines("after"),
    }
    matches = workspace.table(matches.withColumns(match_lengths).drop("first"))

    start = position - F.col("back")
    end = position + gram_lines + F.col("ahead")
    runs = matches.filter(end - start >= min_lines).select(
        *DOCUMENT_KEY_COLUMNS, start, end
    )
    window_matches = with_first_occurrence(
        _unmatched_windows(matches, context_lines), "window"
    ).filter(is_repeat_occurrence())
    runs = runs.union(
        window_matches.select(*DOCUMENT_KEY_COLUMNS, position, position + min_lines)
    )
    lines = runs.toDF(*DOCUMENT_KEY_COLUMNS, "start", "end").withColumn(
        "line", F.explode(F.sequence("start", F.col("end") - 1))
    )
    return lines.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set("line")).alias("copied")
    )


def _with_duplicate_lines(
    hashed_docs: DataFrame, blocks: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return block lines (`copied`) and all duplicate lines (`repeated`) per affected document.

    A line in a duplicate block is never a first occurrence, so only the rest need to be compared.
    """
    block_indices, single_indices = (
        F.coalesce(name, F.array()) for name in ("copied", "single")
    )
    line_structs = F.transform(
        F.array_except(index_range(F.size("hashes")), block_indices),
        lambda i: F.struct(i.alias("position"), F.col("hashes")[i].alias("line")),
    )
    remaining_lines = hashed_docs.join(blocks, DOCUMENT_KEY_COLUMNS, "left").select(
        *DOCUMENT_KEY_COLUMNS, F.inline(line_structs)
    )
    remaining_lines = workspace.table(remaining_lines)
    duplicates = with_first_occurrence(remaining_lines, "line").filter(
        is_repeat_occurrence()
    )
    duplicates_by_doc = duplicates.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.collect_set("position").alias("single")
    )
    duplicate_indices = F.sort_array(F.concat(block_indices, single_indices)).alias(
        "repeated"
    )
    return blocks.join(duplicates_by_doc, DOCUMENT_KEY_COLUMNS, "full").select(
        *DOCUMENT_KEY_COLUMNS, "copied", duplicate_indices
    )


def _line_hashes(text: Column) -> Column:
    def trim_line(line: Column) -> Column:
        # Trimming a set of characters is slow, and few lines need it.
        whitespace_checks = [
            check(char)
            for char in WHITE_SPACE
            for check in (line.startswith, line.endswith)
        ]
        return F.when(
            F.greatest(*whitespace_checks), F.btrim(line, F.lit(WHITE_SPACE))
        ).otherwise(line)

    lines = F.filter(F.split(text, "\n"), has_word)
    return F.transform(lines, lambda line: F.xxhash64(trim_line(line)))


def _winnow(hashes: Column, gram_lines: int, context_lines: int) -> Column:
    """Return each window's minimum gram with `context_lines` hashes per side, nearest first."""

    def get_context(start: Column, step: int) -> Column:
        context_hashes = [F.get(hashes, start + step * i) for i in range(context_lines)]
        return F.array(*context_hashes).cast("array<bigint>")

    def select_fingerprints(grams: Column) -> Column:
        def window_argmin(start: Column) -> Column:
            window = F.slice(grams, start + 1, context_lines + 1)
            return start + F.array_position(window, F.array_min(window)).cast("int") - 1

        return F.transform(
            F.array_distinct(
                F.transform(index_range(F.size(grams) - context_lines), window_argmin)
            ),
            lambda i: F.struct(
                i.alias("position"),
                grams[i].alias("gram"),
                get_context(i - 1, -1).alias("before"),
                get_context(i + gram_lines, 1).alias("after"),
            ),
        )

    starts = index_range(F.size(hashes) - gram_lines + 1)
    grams = F.transform(
        starts, lambda i: F.xxhash64(F.slice(hashes, i + 1, gram_lines))
    )
    return let(grams, select_fingerprints)


def _count_matching_lines(context_col: str) -> Column:
    """Count consecutive lines on one side of a fingerprint that match its first occurrence."""
    is_equal = F.zip_with(
        context_col,
        f"first.{context_col}",
        lambda x, y: F.coalesce(x == y, F.lit(False)),
    )
    return F.array_position(F.array_append(is_equal, False), False).cast("int") - 1


def _unmatched_windows(matches: DataFrame, context_lines: int) -> DataFrame:
    """Return the windows around each fingerprint that do not match its first occurrence.

    Later occurrences can still match each other. Joining on the full window hash finds those
    matches without comparing all pairs of the fingerprint's occurrences.
    """

    def build_window(lines_before: int, lines_after: int) -> Column:
        context = F.concat(
            F.slice("before", 1, lines_before), F.slice("after", 1, lines_after)
        )
        is_matched = (F.col("back") >= lines_before) & (F.col("ahead") >= lines_after)
        return F.struct(
            (F.col("position") - lines_before).alias("position"),
            F.xxhash64(F.lit(lines_before), "gram", context).alias("window"),
            (F.forall(context, lambda line: line.isNotNull()) & ~is_matched).alias(
                "is_open"
            ),
        )

    windows = F.array(
        *(
            build_window(offset, context_lines - offset)
            for offset in range(context_lines + 1)
        )
    )
    return (
        matches.select(*DOCUMENT_KEY_COLUMNS, F.inline(windows))
        .filter("is_open")
        .drop("is_open")
    )


def _line_ranges(lines: Column, indices: Column) -> Column:
    """Convert sorted non-blank line indices to maximal ranges of original line numbers."""
    first_indices = F.filter(
        indices, lambda line, i: ~F.get(indices, i - 1).eqNullSafe(line - 1)
    )
    last_indices = F.filter(
        indices, lambda line, i: ~F.get(indices, i + 1).eqNullSafe(line + 1)
    )

    def to_ranges(line_numbers: Column) -> Column:
        def build_range(first: Column, last: Column) -> Column:
            return F.struct(
                line_numbers[first].alias("start"),
                (line_numbers[last] + 1).alias("end"),
            )

        return F.zip_with(first_indices, last_indices, build_range)

    non_blank_numbers = F.transform(lines, lambda line, i: F.when(has_word(line), i))
    return let(F.array_compact(non_blank_numbers), to_ranges)


def _remove_line_ranges(lines: Column, runs: Column) -> Column:
    removed_indices = F.flatten(
        F.transform(runs, lambda run: F.sequence(run["start"], run["end"] - 1))
    )

    def filter_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(index_range(F.size(lines)), removed_indices),
            lambda i: lines[i],
        )

    return F.array_join(let(lines, filter_lines), "\n")
