"""Timestamp helpers. All timestamps are ``timestamp_ntz`` in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)

# ISO 8601 timestamp in extended or basic format, but not a mix of both. Seconds are optional; the zone is required.
_ISO_INSTANT_PATTERN = (
    r"\A(?=\d{4}-\d\d-\d\dT\d\d:\d\d(?!\d)|\d{8}T\d{4}(?!:))"
    r"(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)\z"
)


def moment(value: datetime) -> Column:
    """Convert a naive UTC datetime to a ``timestamp_ntz`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def to_utc_date(timestamp: Column | str) -> Column:
    """Return a timestamp's UTC date. Spark pushes down Parquet filters on dates, but not on ``timestamp_ntz``."""
    return (F.col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def days_since(timestamp: Column | str, run_time: datetime) -> Column:
    """Return the calendar days from a timestamp to the run time; negative if the timestamp is on a later date."""
    return F.datediff(F.lit(run_time.date()), timestamp).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp ending in Z or an offset and convert it to UTC; null if invalid."""
    extended_format = F.regexp_replace(
        text, _ISO_INSTANT_PATTERN, "$1-$2-$3T$4:$5:$6.$7$8"
    )
    with_seconds = F.replace(extended_format, F.lit(":."), F.lit(":00."))
    epoch_micros = F.unix_micros(with_seconds.try_cast("timestamp"))
    return F.when(
        text.rlike(_ISO_INSTANT_PATTERN),
        F.timestamp_add("MICROSECOND", epoch_micros, moment(EPOCH)),
    )
