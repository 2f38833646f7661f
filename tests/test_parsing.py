"""Tests for request bodies and topic messages. Inputs are synthetic, many deliberately malformed."""

from __future__ import annotations

import json
import random
import uuid

import pytest
from pyspark.sql.functions import col, when

from fleetgauge.functions.text import format_alert_message, format_measurement
from fleetgauge.operators.requests import (
    parse_requests,
    scan_requests,
    check_body_size,
    with_gateway_metadata,
)
from fleetgauge.sources.tables import API_REQUESTS, MEASUREMENTS
from tests import fleet, plain
from tests.support import at, create_df

VALUES = [
    *[
        "1",
        "-0",
        "+5",
        "007",
        "21.5",
        "-100",
        "200.0",
        "200.01",
        "-100.1",
        "1e2",
        "1E+2",
        "1.0",
    ],
    *[
        "1.",
        ".5",
        "1e999",
        "1e-999",
        "0x10",
        "21.5d",
        "1_0",
        "NaN",
        "-NaN",
        "nan",
        "inf",
    ],
    *["Infinity", "-Infinity", "9223372036854775807", "9223372036854775808", "1" * 60],
    *[
        "-9223372036854775808",
        "0." + "3" * 50,
        "null",
        "true",
        "[]",
        "[1]",
        "{}",
        '{"ts":2}',
    ],
    *[
        '""',
        '" "',
        '"\\t"',
        '" 12 "',
        '"\\u0001 7\\n"',
        '"\x0112\x1f"',
        '"12\x7f"',
        '"+5"',
    ],
    *[
        '"1e2"',
        '"NaN"',
        '"a,b"',
        '"a\\"b"',
        '"a}b"',
        '"\\u00e9"',
        '"\xa0"',
        '"١٢"',
        '"😀"',
    ],
    *["'x'", '"\\x"', '"null"', ""],
]
JSON_TEMPLATES = [
    *[
        "{%s}",
        " {%s}\n",
        "{%s",
        "%s}",
        "{%s,}",
        "{%s}}",
        "{%s} x",
        "{%s}{}",
        "{%s},{}",
        "{%s}]",
    ],
    *[
        "[{%s}]",
        '{"meta":{%s}}',
        '{"meta":{"x":1,%s}}',
        '{%s,"extra":NaN}',
        '{%s,"x":[1,}',
    ],
    *[
        '{%s,"meta":5}',
        '{"meta":[{"fw":"1"}],%s}',
        '{"meta":"",%s}',
        '{"meta":{"fw":{}},%s}',
    ],
    *[
        '{"_checksum":"x",%s}',
        '{"_checksum":{"a":[]},%s}',
        "{%s/* note */}",
        "\ufeff{%s}",
    ],
    *[
        '{%s,"x":"NaN \\" Infinity"}',
        '{"x":{"a":1,"a":2},%s}',
        '{%s,"x":"' + "y" * 50_000 + '"}',
    ],
]


def generate_json_variants(base_fields: dict[str, str]) -> list[str | None]:
    """Generate JSON with edge-case, missing or duplicate fields, odd wrappers or random corruption."""

    def format_fields(fields: dict[str, str]) -> str:
        return ",".join(f'"{name}":{value}' for name, value in fields.items())

    variants = [
        None,
        "",
        "null",
        "garbage",
        "[1,2]",
        "{}",
        *(template % format_fields(base_fields) for template in JSON_TEMPLATES),
    ]
    for name in base_fields:
        variants += [
            "{%s}" % format_fields(base_fields | {name: value}) for value in VALUES
        ]
        variants += [
            "{%s}"
            % format_fields(base_fields).replace(f'"{name}"', f'"{name.swapcase()}"')
        ]
        for value in ("7", "null", '"x"', '{"a":1,"a":2}'):
            duplicate_key_parts = [
                format_fields(base_fields),
                format_fields({name: value}),
            ]
            variants += [
                "{%s}" % ",".join(parts)
                for parts in (duplicate_key_parts, duplicate_key_parts[::-1])
            ]
    rng = random.Random(3)
    valid_json = "{%s}" % format_fields(base_fields)
    for _ in range(400):
        position = rng.randrange(len(valid_json))
        char = rng.choice('",:{} \t\n\x0b\\.e-')
        variants.append(
            valid_json[:position] + char + valid_json[position + rng.randrange(3) :]
        )
    return variants


def find_mismatches(parsed_df, columns, inputs, expected):
    """Return inputs where Spark and the Python reference differ, ignoring values of rejected rows."""
    error_column, *value_columns = columns
    masked_columns = (
        when(col(error_column).isNull(), col(name)) for name in value_columns
    )
    actual = {
        row[0]: tuple(row[1:])
        for row in parsed_df.select("n", error_column, *masked_columns).collect()
    }
    return [
        (inputs[n], actual[n], expected_row)
        for n, expected_row in enumerate(expected)
        if actual[n] != expected_row
    ]


@pytest.mark.parametrize(
    ("read", "by_hand"),
    [(scan_requests, plain.scanned_body), (parse_requests, plain.parsed_body)],
)
def test_body_parsing_matches_reference_implementation(spark, read, by_hand):
    bodies = generate_json_variants(
        {"customerId": '"c"', "deviceId": '"d"', "ts": "12", "reading": "21.5"}
    )
    parsed_df = read(create_df(spark, list(enumerate(bodies)), "n int, body string"))
    columns = ["fault", "customer_id", "device_id", "ts", "reading"]
    assert find_mismatches(parsed_df, columns, bodies, map(by_hand, bodies)) == []


def test_body_size_is_counted_in_code_points(spark):
    expected = {
        None: "too_short",
        "x" * 9: "too_short",
        " " * 10: "pass",
        "😀" * 100: "pass",
    }
    expected["x" * 101] = "too_long"
    bodies_df = create_df(spark, [(body,) for body in expected], "body string")
    assert dict(bodies_df.select("body", check_body_size()).collect()) == expected


def test_request_uuids_are_valid_unique_and_deterministic(spark):
    request_ids = [0, -1, -(2**63), *(2**bit for bit in range(63))]
    requests_df = create_df(
        spark, [(n, at(0), "") for n in request_ids], API_REQUESTS.schema
    )
    first_uuids, second_uuids = (
        {
            row.uuid
            for row in with_gateway_metadata(
                requests_df.repartition(num_partitions)
            ).collect()
        }
        for num_partitions in (1, 3)
    )
    assert first_uuids == second_uuids and len(first_uuids) == len(request_ids)
    assert all(
        str(uuid.UUID(text)) == text and uuid.UUID(text).version == 8
        for text in first_uuids
    )


def test_formatted_readings_round_half_away_from_zero(spark):
    expected = {
        21.25: "21.3",
        -18.25: "-18.3",
        20.0: "20.0",
        6.55: "6.6",
        199.95: "200.0",
    }
    rows = [fleet.make_delivery(1, reading=reading, ts=-5) for reading in expected]
    measurements_df = create_df(spark, rows, MEASUREMENTS.schema)
    formatted_df = measurements_df.select(
        "reading", format_alert_message(), format_measurement()
    )
    for reading, alert, line in formatted_df.collect():
        assert alert == f"Device probe@acme, measurement {expected[reading]} C, time -5"
        assert line == (
            "Measurement{uuid=u1, key=probe@acme, ts=-5, apiIngestTs=1763499600000, "
            f"reading={expected[reading]}}}"
        )
