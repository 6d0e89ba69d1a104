"""Strict parsing of dates and timezone-naive timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    expr,
    floor,
    lit,
    lpad,
    octet_length,
    when,
)

HOUR = 3600
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_day(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if invalid."""
    return when(_matches_format(text, [10], {5: b"-", 8: b"-"}), text.try_cast("date"))


def parse_compact_day(text: Column) -> Column:
    """Parse a ``yyyyMMdd`` date, returning null if invalid."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(_matches_format(text, [8], {}), iso_date.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd H:mm:ss`` timestamp with a one- or two-digit hour, returning null if invalid."""
    separators = {5: b"-", 8: b"-", 11: b" ", -6: b":", -3: b":"}
    return when(
        _matches_format(text, [18, 19], separators), text.try_cast("timestamp_ntz")
    )


def to_second(timestamp: Column) -> Column:
    """Convert a timezone-naive timestamp to whole epoch seconds."""
    return (timestamp - expr(_EPOCH)).cast("long")


def from_second(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a timezone-naive timestamp. Inverse of :func:`to_second`."""
    return expr(_EPOCH) + epoch_seconds.cast("interval second")


def day_of(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a date."""
    return date_from_unix_date(period_index(epoch_seconds, DAY).cast("int"))


def period_index(epoch_seconds: Column, period_seconds: int) -> Column:
    """Return the index of the tumbling window of length ``period_seconds`` that contains ``epoch_seconds``."""
    return floor(epoch_seconds / period_seconds)


def hour_key(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd_HH``. ``date_format`` would shift times that fall in a daylight-saving gap."""
    hour = lpad(F.hour(timestamp).cast("string"), 2, "0")
    return concat(timestamp.cast("date").cast("string"), lit("_"), hour)


def _matches_format(
    text: Column, lengths: list[int], separators: dict[int, bytes]
) -> Column:
    """Reject input that a cast would accept: signs, padding, short fields, fractions, time zones and the year 0.

    The cast itself rejects other characters and out-of-range values. Checking individual bytes is much cheaper than
    a regex match, which matters because nearly every job parses a timestamp on every row.
    """
    raw_bytes = text.cast("binary")
    is_valid = (
        octet_length(text).isin(lengths)
        & (text > "0001")
        & raw_bytes.substr(-1, 1).between(b"0", b"9")
    )
    for position, separator in separators.items():
        is_valid &= raw_bytes.substr(position, 1) == separator
    return is_valid & (raw_bytes.substr(1, 1) <= b"9")
