"""Slow, row-by-row reference implementations in pure Python, used to verify the Spark results."""

from __future__ import annotations

import json
import math
import re
import statistics
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable

from fleetgauge.operators.requests import BODY_FIELDS, FIELD_PATTERN
from tests.fleet import MINUTE, Delivery, sort_by_arrival
from tests.support import to_epoch_ms

PADDING = "".join(map(chr, range(0x21)))


def group_by_key(rows: Iterable, key: Callable[..., Hashable]) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def classify_duplicates(rows: list[Delivery], ttl_ms: int = 10 * MINUTE) -> list[tuple]:
    """Return (delivery_id, verdict, duplicate_of) for each row."""
    kept_by_device, results = defaultdict(list), []
    for row in sort_by_arrival(rows):
        arrival_ms = to_epoch_ms(row.arrived_at)
        unexpired = [
            prev
            for prev in kept_by_device[row.device]
            if arrival_ms - to_epoch_ms(prev.arrived_at) < ttl_ms
        ]
        matches = [
            ("dup_uuid", prev.delivery_id)
            for prev in unexpired
            if prev.uuid == row.uuid
        ]
        matches += [
            ("dup_ts", prev.delivery_id) for prev in unexpired if prev.ts == row.ts
        ]
        results.append((row.delivery_id, *(matches[0] if matches else ("kept", None))))
        kept_by_device[row.device] = unexpired if matches else [*unexpired, row]
    return results


def deduplicate_rows(rows: list[Delivery], ttl_ms: int = 10 * MINUTE) -> list[Delivery]:
    kept_ids = {
        delivery_id
        for delivery_id, verdict, _ in classify_duplicates(rows, ttl_ms)
        if verdict == "kept"
    }
    return [row for row in sort_by_arrival(rows) if row.delivery_id in kept_ids]


def outliers(window_rows: list[Delivery]) -> list[tuple[Delivery, float]]:
    """Return the rows in a window that fail the three-sigma test, with their absolute z-scores."""
    readings = [row.reading for row in window_rows]
    if len(set(readings)) < 2:
        return []
    mean = statistics.fmean(readings)
    stddev = statistics.pstdev(readings)
    scored = [(row, abs(row.reading - mean) / stddev) for row in window_rows]
    return [(row, z) for row, z in scored if round(z, 6) > 3]


def scanned_body(body: str | None) -> tuple:
    """Return (fault, customer_id, device_id, ts, reading) using lenient regex extraction."""
    fields = dict(re.findall(FIELD_PATTERN, body or "", re.ASCII))
    return _validate_fields([fields.get(name) for name in BODY_FIELDS], "|NaN|Infinity")


class _RawJsonNumber(str):
    """The original text of a JSON number."""


def parsed_body(body: str | None) -> tuple:
    """Return the same fields as `scanned_body`, using strict JSON parsing."""
    fields = _parse_json_object(body, parse_constant=lambda _: True) or {}
    values = [fields.get(name) for name in BODY_FIELDS]
    ids = [value if type(value) is str else None for value in values[:2]]
    numbers = [
        value if isinstance(value, str | None) else "other" for value in values[2:]
    ]
    return _validate_fields(ids + numbers, "")


def decode_message(key: str | None, value: str | None) -> tuple:
    """Decode a message into (reason, customer_id, device_id, uuid, ts, api_ingest_ts, reading)."""

    def reject(reason: str) -> tuple:
        return (reason, *[None] * 6)

    device_id, _, customer_id = (key or "").rpartition("@")
    if not (device_id and customer_id):
        return reject("bad_key")
    fields = _parse_json_object(value, parse_constant=int)
    if fields is None:
        return reject("malformed")
    uuid, *numbers = (
        fields.get(name) for name in ("UUID", "TS", "APIIngestTS", "reading")
    )
    if uuid in (None, "") or None in numbers:
        return reject("missing_field")
    if type(uuid) is not str or not all(
        isinstance(number, _RawJsonNumber) for number in numbers
    ):
        return reject("wrong_type")
    timestamps = [_parse_int64(number) for number in numbers[:2]]
    if None in timestamps:
        return reject("wrong_type")
    return (None, customer_id, device_id, uuid, *timestamps, float(numbers[2]))


def cluster_by_load(loads: dict[str, int]) -> list[tuple]:
    """Return (customer_id, deliveries, tier, typical_deliveries) using Lloyd's k-means."""
    log_loads = {tenant: math.log(load) for tenant, load in loads.items()}
    low = min(log_loads.values())
    high = max(log_loads.values())
    centroids, assignments = [low, (low + high) / 2, high], None
    while True:
        prev_assignments, assignments = assignments, {}
        for tenant, log_load in log_loads.items():
            distances = [abs(log_load - centroid) for centroid in centroids]
            assignments[tenant] = [d <= min(distances) + 1e-9 for d in distances].index(
                True
            )
        if assignments == prev_assignments:
            break
        for index, tenants in group_by_key(log_loads, assignments.get).items():
            centroids[index] = statistics.fmean(log_loads[tenant] for tenant in tenants)
    tiers = ("light", "medium", "heavy")
    return [
        (t, loads[t], tiers[index], math.exp(centroids[index]))
        for t, index in assignments.items()
    ]


def _parse_json_object(text: str | None, parse_constant: Callable) -> dict | None:
    try:
        value = json.loads(
            text or "",
            parse_int=_RawJsonNumber,
            parse_float=_RawJsonNumber,
            parse_constant=parse_constant,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _parse_int64(text: str) -> int | None:
    int_match = re.fullmatch(r"[+-]?[0-9]+", text)
    return int(text) if int_match and -(2**63) <= int(text) < 2**63 else None


def _validate_fields(values: list[str | None], extra_number_pattern: str) -> tuple:
    trimmed = [(value or "").strip(PADDING) for value in values]
    number_pattern = (
        rf"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{extra_number_pattern})"
    )
    if not all(trimmed):
        fault = "missing"
    elif _parse_int64(trimmed[2]) is None or not re.fullmatch(
        number_pattern, trimmed[3]
    ):
        fault = "not_numeric"
    elif not -100 <= float(trimmed[3]) <= 200:
        fault = "out_of_range"
    else:
        return None, values[0], values[1], int(trimmed[2]), float(trimmed[3])
    return fault, None, None, None, None
