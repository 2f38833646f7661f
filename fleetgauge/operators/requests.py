"""Parsing and validation of raw request bodies. All operations run in one pass with no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    create_map,
    get,
    isnan,
    lit,
    lower,
    regexp_extract_all,
    reverse,
    transform,
    unix_millis,
    when,
    zeroifnull,
)

from fleetgauge.functions import json_values
from fleetgauge.functions.text import (
    is_blank,
    parse_decimal,
    parse_integer,
    request_uuid,
    null_if_blank,
)
from fleetgauge.operators.frames import with_columns_no_pushdown
from fleetgauge.sources.tables import MEASUREMENT_FIELDS

# Gateway validation rules: the valid range in degrees Celsius, body length limits in code points,
# the regex for key-value pairs, and the rejection message for each validation error.
VALID_RANGE = (-100.0, 200.0)
BODY_LENGTHS = (10, 100)
FIELD_PATTERN = r'"(\w+)"\s*:\s*"?([^,"}]+)"?'
REJECT_REASONS = {
    "missing": "Missing required field(s)",
    "not_numeric": "ts and reading must be numeric",
    "out_of_range": "Reading out of valid range",
}
ACCEPTED_STATUS, REJECTED_STATUS = 202, 400

BODY_FIELDS = ("customerId", "deviceId", "ts", "reading")

RAW_COLUMNS = ("request_id", "ingest_ts", "body")
ACCEPTED_COLUMNS = ("request_id", *MEASUREMENT_FIELDS)
REJECTED_COLUMNS = (*RAW_COLUMNS, "status", "reject_reason")


def scan_requests(
    requests: DataFrame,
    ignore_case: bool = False,
    valid_range: tuple[float, float] = VALID_RANGE,
) -> DataFrame:
    """Parse request bodies with the lenient regex extraction that deployed devices rely on.

    Extracts key-value pairs at any depth, even from malformed JSON, and uses the last value for
    duplicate keys. Adds `customer_id`, `device_id`, `ts` and `reading` (each null if missing or
    unparseable) and `fault`, the first failed validation rule (null for a valid request).
    """
    field_names = regexp_extract_all("body", lit(FIELD_PATTERN), 1)
    if ignore_case:
        field_names = transform(field_names, lower)
    extracted_df = requests.withColumns(
        {
            "_names": reverse(field_names),
            "_values": reverse(regexp_extract_all("body", lit(FIELD_PATTERN), 2)),
        }
    )
    customer_id, device_id, ts, reading = (
        get("_values", array_position("_names", name).cast("int") - 1)
        for name in (map(str.lower, BODY_FIELDS) if ignore_case else BODY_FIELDS)
    )
    string_fields_df = extracted_df.withColumns(
        {"_customer": customer_id, "_device": device_id, "_ts": ts, "_reading": reading}
    )
    fields_df = string_fields_df.withColumns(
        {
            "_complete": ~(is_blank(col("_ts")) | is_blank(col("_reading"))),
            "_ts": parse_integer(col("_ts")),
            "_reading": parse_decimal(col("_reading"), non_finite=True),
        }
    )
    return _validate_fields(fields_df, requests.columns, valid_range)


def parse_requests(
    requests: DataFrame, valid_range: tuple[float, float] = VALID_RANGE
) -> DataFrame:
    """Parse request bodies as JSON, adding the same columns as `scan_requests`.

    Only top-level fields are read, and IDs must be strings. Numbers may be quoted.
    """
    body = json_values.tolerate_non_finite(col("body"))
    parsed_df = requests.withColumn(
        "_body", json_values.parse(body, BODY_FIELDS)
    ).withColumns(
        {
            f"_json_{name}": json_values.member(col("_body"), name)
            for name in BODY_FIELDS
        }
    )
    customer_id, device_id, ts, reading = (col(f"_json_{name}") for name in BODY_FIELDS)
    string_fields_df = parsed_df.withColumns(
        {"_ts": json_values.as_string(ts), "_reading": json_values.as_string(reading)}
    )
    has_blank_field = (is_blank(col("_ts")) | is_blank(col("_reading"))).eqNullSafe(
        True
    )
    fields_df = string_fields_df.withColumns(
        {
            "_customer": json_values.as_string(customer_id),
            "_device": json_values.as_string(device_id),
            "_complete": ts.isNotNull() & reading.isNotNull() & ~has_blank_field,
            "_ts": coalesce(json_values.as_integer(ts), parse_integer(col("_ts"))),
            "_reading": coalesce(
                json_values.as_number(reading), parse_decimal(col("_reading"))
            ),
        }
    )
    return _validate_fields(fields_df, requests.columns, valid_range)


def _validate_fields(
    fields_df: DataFrame, columns: list[str], valid_range: tuple[float, float]
) -> DataFrame:
    """Validate required fields, numeric values and the reading's range, in that order."""
    normalized_df = fields_df.withColumns(
        {key: null_if_blank(col(key)) for key in ("_customer", "_device")}
    )
    customer_id, device_id, ts, reading = map(
        col, ("_customer", "_device", "_ts", "_reading")
    )
    has_required_fields = (
        customer_id.isNotNull()
        & device_id.isNotNull()
        & col("_complete").eqNullSafe(True)
    )
    fault = (
        when(~has_required_fields, "missing")
        .when(ts.isNull() | reading.isNull(), "not_numeric")
        .when(isnan(reading) | ~reading.between(*valid_range), "out_of_range")
    )
    validated_df = with_columns_no_pushdown(
        normalized_df,
        customer_id=customer_id,
        device_id=device_id,
        ts=ts,
        reading=reading,
        fault=fault,
    )
    return validated_df.select(
        *columns, "customer_id", "device_id", "ts", "reading", "fault"
    )


def is_valid() -> Column:
    return col("fault").isNull()


def with_gateway_metadata(requests: DataFrame) -> DataFrame:
    """Add the gateway-generated measurement fields `uuid` and `api_ingest_ts`."""
    return requests.withColumns(
        {"uuid": request_uuid(), "api_ingest_ts": unix_millis("ingest_ts")}
    )


def with_response_status(requests: DataFrame) -> DataFrame:
    """Add the gateway response's `status` and `reject_reason` to validated requests."""
    reasons = create_map(
        *(lit(text) for pair in REJECT_REASONS.items() for text in pair)
    )
    return requests.withColumns(
        {
            "status": when(is_valid(), ACCEPTED_STATUS).otherwise(REJECTED_STATUS),
            "reject_reason": reasons[col("fault")],
        }
    )


def body_length() -> Column:
    """Return the body length in code points, or 0 for a null body."""
    return zeroifnull(F.length("body"))


def check_body_size(length_range: tuple[int, int] = BODY_LENGTHS) -> Column:
    """Classify the body as `too_short`, `too_long` or `pass` without parsing it."""
    min_length, max_length = length_range
    length = body_length()
    return (
        when(length < min_length, "too_short")
        .when(length > max_length, "too_long")
        .otherwise("pass")
    )
