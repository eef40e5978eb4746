"""Arithmetic on naive UTC timestamps, independent of the session and host time zones."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.schemas import TIME

EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    return to_naive_utc(datetime.now(UTC))


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_literal(dt: datetime | None) -> Column:
    """Create a naive UTC timestamp literal. `F.lit` alone would use the host time zone."""
    return F.lit(dt and to_naive_utc(dt).isoformat()).cast(TIME)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed seconds from `start` to `end`, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, rounded down."""
    return F.floor(seconds_between(start, end)).cast("bigint")


def epoch_seconds(time: Column) -> Column:
    return whole_seconds_between(timestamp_literal(EPOCH), time)


def from_epoch_seconds(seconds: Column) -> Column:
    return F.timestamp_add("SECOND", seconds, timestamp_literal(EPOCH))


def floor_time(time: Column, interval_seconds: int) -> Column:
    """Round a timestamp down to a multiple of `interval_seconds` since the epoch."""
    elapsed = epoch_seconds(time)
    return from_epoch_seconds(elapsed - F.pmod(elapsed, F.lit(interval_seconds)))


def end_of_day(day: Column) -> Column:
    """Return midnight at the start of the next day."""
    return F.date_add(day, 1).cast(TIME)


def explode_date_range(start_date: Column, end_date: Column) -> Column:
    """Generate one row per date in the inclusive range, or no rows if either bound is null."""
    return F.explode(F.sequence(start_date, end_date))


def iso_text(time: Column) -> Column:
    """Format a timestamp as ISO 8601, with six fractional digits unless the microseconds are 0."""
    text = F.translate(time.cast("string"), " ", "T")
    dot_position = F.instr(text, ".")
    return F.when(dot_position > 0, F.rpad(text, dot_position + 6, "0")).otherwise(text)
