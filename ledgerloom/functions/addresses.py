"""Validation and normalization of Ethereum addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ADDRESS_LENGTH = 42
HASH_LENGTH = 66

# Characters with the Unicode White_Space property. Spark's default trim removes only spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def is_non_empty(text: Column) -> Column:
    """Return true if the string is neither null nor empty."""
    return text.isNotNull() & (text != "")


def has_address_length(address: Column) -> Column:
    return F.length(address) == ADDRESS_LENGTH


def looks_like_address(address: Column) -> Column:
    """Check for a 0x prefix and a length of 42, without validating the hex digits."""
    return address.startswith("0x") & has_address_length(address)


def normalize_address(address: Column) -> Column:
    """Trim and lowercase user input, returning null if the result fails `looks_like_address`."""
    normalized = F.lower(F.btrim(address, F.lit(WHITE_SPACE)))
    return F.when(looks_like_address(normalized), normalized)


def validate_address(address: Column) -> Column:
    """Return the address if it is 0x followed by 40 hex digits of either case, otherwise null."""
    return F.when(address.rlike(r"\A0x[0-9a-fA-F]{40}\z"), address)


def explode_endpoints(sender: Column, receiver: Column) -> Column:
    """Explode a transfer into sender and receiver rows. A self-transfer produces one row."""
    return F.explode(F.array_distinct(F.array(sender, receiver)))
