"""Document keys, ordering and join helpers shared by the deduplication operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.expressions import text_or_empty
from ledgerloom.llm.runtime import unique_column_name
from ledgerloom.operators.keyed import join_lookup

# Composite key: the document id, plus a hash that distinguishes different texts with the same id.
DOCUMENT_KEY_COLUMNS = ["doc", "variant"]
LOCATION_COLUMNS = [*DOCUMENT_KEY_COLUMNS, "position"]
# Replaces a null id in the key so that it sorts last.
_NULL_ID_SENTINEL = 2**63 - 1


def document_key(id_col: str, text_col: str) -> list[Column]:
    key_id = F.coalesce(F.col(id_col).cast("bigint"), F.lit(_NULL_ID_SENTINEL))
    return [key_id.alias("doc"), F.xxhash64(text_col).alias("variant")]


def document_id(key_id: Column) -> Column:
    """Recover the original id from a key's `doc` column, mapping the sentinel back to null."""
    return F.when(key_id != _NULL_ID_SENTINEL, key_id)


def select_keyed_texts(
    docs: DataFrame, id_col: str, text_col: str, text_type: str = "string"
) -> DataFrame:
    """Select the document key and a non-null `text` column, as a string or as binary UTF-8."""
    text = text_or_empty(text_col).cast(text_type).alias("text")
    return docs.select(*document_key(id_col, text_col), text)


def with_first_occurrence(
    occurrences: DataFrame, key_col: str, *extra_cols: str
) -> DataFrame:
    """Return all rows with a duplicated key, adding the key's first occurrence as `first`.

    Joining each row only to the first occurrence keeps the join linear. A hot key is reduced to
    one row per task by partial aggregation, and its skewed join partition is split.
    """
    first_occurrences = occurrences.groupBy(key_col).agg(
        F.min(F.struct(*LOCATION_COLUMNS, *extra_cols)).alias("first"),
        F.count("*").alias("occurrences"),
    )
    return join_lookup(
        occurrences,
        first_occurrences.filter("occurrences > 1").drop("occurrences"),
        key_col,
        "inner",
    )


def is_repeat_occurrence() -> Column:
    """Check whether a row from `with_first_occurrence` is a later occurrence of its key."""
    return F.struct(*LOCATION_COLUMNS) != F.struct(
        *(f"first.{name}" for name in LOCATION_COLUMNS)
    )


def apply_findings(
    docs: DataFrame,
    findings: DataFrame,
    id_col: str,
    text_col: str,
    apply_fn: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Left-join findings by document key and pass them to `apply_fn` as a struct, null if none.

    Findings scale with the corpus, so they are not broadcast. They are much smaller than the
    texts, though, so they form the build side of a shuffle hash join, which avoids sorting texts.
    """
    struct_name = unique_column_name(docs)
    doc_findings = F.col(struct_name)
    join_conditions = [
        expr == doc_findings[key]
        for key, expr in zip(DOCUMENT_KEY_COLUMNS, document_key(id_col, text_col))
    ]
    nested_findings = findings.select(F.struct("*").alias(struct_name))
    joined = docs.join(nested_findings.hint("shuffle_hash"), join_conditions, "left")
    return apply_fn(joined, doc_findings).drop(struct_name)
