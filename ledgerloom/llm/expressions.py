"""Text and array column expressions shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text_col: str) -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col), F.lit("")))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def has_word(text: Column) -> Column:
    return text.rlike(r"[^\x20\x09-\x0D]")


def index_range(size: Column) -> Column:
    """Return the array 0, 1, ..., size - 1, or an empty array if `size` is not positive."""
    return F.when(size > 0, F.sequence(F.lit(0), size - 1)).otherwise(
        F.array().cast("array<int>")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for all its uses in `body`.

    Spark re-evaluates an expression inside a higher-order function's lambda for every element,
    which would take quadratic time on a long text.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]
