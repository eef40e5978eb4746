"""Deterministic keys derived only from row values, so they are stable across task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.times import epoch_seconds


def surrogate_key(*values: Column) -> Column:
    """Hash the values into a null-safe SHA-256 surrogate key of 64 hex digits.

    Values are length-prefixed to distinguish nulls from empty strings and to keep the boundaries
    between values unambiguous.
    """
    strings = [value.try_cast("string") for value in values]
    length_prefixed = [
        F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in strings
    ]
    return F.sha2(F.concat(*length_prefixed), 256)


def document_id(created_at: Column, business_key: Column) -> Column:
    """Build an ID sortable by creation time: 8 hex digits of epoch seconds, 16 of the key hash."""
    seconds_hex = F.lower(
        F.lpad(F.hex(F.pmod(epoch_seconds(created_at), F.lit(1 << 32))), 8, "0")
    )
    return F.concat(seconds_hex, F.substring(F.sha2(business_key, 256), 1, 16))
