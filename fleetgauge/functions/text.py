"""Parse numbers and ids from strings, and format keys, records and alerts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    format_string,
    left,
    lit,
    lower,
    lpad,
    substring_index,
    when,
    xxhash64,
)

# Padding is the space and every control character below it. Spark's casts also trim these.
_PADDING = r"[\x00-\x20]*+"

# Numeric formats allowed in requests. Spark's casts alone also accept "1d", "0x1p3" and "inf".
_INTEGER = r"[0-9]++"
_DECIMAL = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_NON_FINITE = r"NaN|Infinity"

# Line formats expected by downstream consumers of the alert log and the export.
ALERT_FORMAT = "Device %s, measurement %.1f C, time %d"
MEASUREMENT_FORMAT = "Measurement{uuid=%s, key=%s, ts=%d, apiIngestTs=%d, reading=%.1f}"


def is_blank(text: Column) -> Column:
    """Check for empty or padding-only text. The first-character test usually avoids the regex."""
    return (text < "!") & text.rlike(rf"\A{_PADDING}\z")


def null_if_blank(text: Column) -> Column:
    """Return null for blank text, otherwise the untrimmed text."""
    return when(~is_blank(text), text)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, ignoring surrounding padding. Return null if invalid."""
    return when(_matches_number(text, _INTEGER), text.try_cast("bigint"))


def parse_decimal(text: Column, non_finite: bool = False) -> Column:
    """Like `parse_integer`, but for doubles. Accept NaN and Infinity only if `non_finite`."""
    pattern = f"{_DECIMAL}|{_NON_FINITE}" if non_finite else _DECIMAL
    return when(_matches_number(text, pattern), text.try_cast("double"))


def _matches_number(text: Column, unsigned_pattern: str) -> Column:
    return text.rlike(rf"\A{_PADDING}[+-]?+(?:{unsigned_pattern}){_PADDING}\z")


def device_key() -> Column:
    """Build the device_id@customer_id key.

    For output only: ids may contain an @, so jobs group by both columns.
    """
    return concat("device_id", lit("@"), "customer_id")


def extract_customer_id(key: Column) -> Column:
    """Return the text after the last @ of a message key, or null if there is none."""
    return when(key.contains("@") & ~key.endswith("@"), substring_index(key, "@", -1))


def extract_device_id(key: Column) -> Column:
    """Return the text before the last @ of a message key, or null if there is none."""
    length = F.length(key) - F.length(substring_index(key, "@", -1)) - 1
    return when(length > 0, left(key, length))


def format_alert_message() -> Column:
    """Format the alert for an anomalous measurement, using the device-reported timestamp."""
    return format_string(ALERT_FORMAT, device_key(), "reading", "ts")


def format_measurement() -> Column:
    """Format a measurement as a single log line."""
    return format_string(
        MEASUREMENT_FORMAT, "uuid", device_key(), "ts", "api_ingest_ts", "reading"
    )


def request_uuid() -> Column:
    """Generate a deterministic version 8 UUID for a request.

    The UUID embeds all 64 bits of request_id to guarantee uniqueness, plus bits from a hash of the
    request. Task retries and replays produce the same UUID.
    """
    id_hex = lpad(F.hex("request_id"), 16, "0")
    digest = lpad(F.hex(xxhash64("request_id", "ingest_ts")), 16, "0")
    groups = [
        digest.substr(1, 8),
        digest.substr(9, 4),
        concat(lit("8"), digest.substr(13, 2), id_hex.substr(1, 1)),
        concat(lit("8"), id_hex.substr(2, 3)),
        id_hex.substr(5, 12),
    ]
    return lower(concat_ws("-", *groups))
