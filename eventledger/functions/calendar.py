"""UTC date helpers for block timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY


def utc_day(epoch_seconds: str = "block_timestamp") -> Column:
    """Convert a Unix timestamp in seconds to a UTC date."""
    return F.expr(f"date_from_unix_date(int(floor({epoch_seconds} / {DAY})))")


def utc_week(epoch_seconds: str = "block_timestamp") -> Column:
    """Truncate a Unix timestamp in seconds to the Monday that starts its UTC week."""
    return F.trunc(utc_day(epoch_seconds), "week")


def is_indexed_within(seconds: int) -> Column:
    """Return whether an event was indexed at most ``seconds`` after its block, with microsecond precision."""
    return F.expr(f"indexed_at <= timestamp_seconds(block_timestamp + {seconds})")
