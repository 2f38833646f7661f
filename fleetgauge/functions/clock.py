"""Epoch-aligned time arithmetic in milliseconds, independent of the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    pmod,
    timestamp_millis,
    unix_millis,
    when,
)

SECOND = 1_000
MINUTE = 60 * SECOND
TEN_MINUTES = 10 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_LAST_TIMESTAMP_MS = (2**63 - 1) // 1_000


def floor_div(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform integer floor division. Exact and overflow-safe for a positive divisor."""
    dividend = col(dividend) if isinstance(dividend, str) else dividend
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "long"
    )


def period_index(epoch_ms: Column | str, width_ms: int) -> Column:
    """Return the index of the `width_ms` period containing `epoch_ms`, counted from the epoch."""
    return floor_div(epoch_ms, width_ms)


def period_start(index: Column | str, width_ms: int) -> Column:
    """Return a period's start timestamp, or null if a corrupt clock put it out of range."""
    index = col(index) if isinstance(index, str) else index
    max_index = _LAST_TIMESTAMP_MS // width_ms
    return when(
        index.between(-max_index, max_index), timestamp_millis(index * width_ms)
    )


def floor_millis(epoch_ms: Column | str, width_ms: int) -> Column:
    """Floor epoch milliseconds to the period's start timestamp. Assumes a valid clock value."""
    epoch_ms = col(epoch_ms) if isinstance(epoch_ms, str) else epoch_ms
    return timestamp_millis(epoch_ms - pmod(epoch_ms, lit(width_ms)))


def floor_time(timestamp: Column | str, width_ms: int) -> Column:
    """Floor a timestamp to the start of its period."""
    return floor_millis(unix_millis(timestamp), width_ms)


def epoch_hour(timestamp: Column | str) -> Column:
    """Return hours since the epoch, the partition key of hourly partitioned tables."""
    return period_index(unix_millis(timestamp), HOUR)


def add_millis(timestamp: Column | str, offset_ms: int) -> Column:
    """Add a fixed number of milliseconds to a timestamp."""
    return timestamp_millis(unix_millis(timestamp) + offset_ms)
