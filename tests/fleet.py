"""A small fleet dataset covering edge cases. All IDs, request bodies and messages are synthetic."""

from __future__ import annotations

import functools
import json
import random
from collections import Counter
from datetime import datetime, timedelta
from typing import NamedTuple

from tests.support import START_MS, at, to_epoch_ms

MINUTE = 60_000

# IDs that differ only in case or whitespace, collide when concatenated, or are very long.
HOT = ("acme", "probe")
FROZEN = ("Acme", "probe")
STICKY = ("acme ", "p")
WILD = ("zürich", "😀")
OTHER_DEVICES = [("b@c", "a"), ("c", "a@b"), ("x" * 300, "d"), ("acme", "null")]
DEVICES = [HOT, FROZEN, STICKY, WILD, *OTHER_DEVICES]
TOPICS = {"acme": "measurements-heavy", "c": "measurements-medium"}


class Delivery(NamedTuple):
    delivery_id: int
    uuid: str
    customer_id: str
    device_id: str
    ts: int
    api_ingest_ts: int
    reading: float
    arrived_at: datetime

    @property
    def device(self) -> tuple[str, str]:
        return self.customer_id, self.device_id


def make_delivery(
    delivery_id: int,
    offset_ms: int = 0,
    reading: float = 20.0,
    *,
    uuid: str | None = None,
    ts: int | None = None,
    arrived: int | None = None,
    device: tuple[str, str] = HOT,
) -> Delivery:
    """Build a delivery ingested at `offset_ms`. By default it is unique and has no delay."""
    return Delivery(
        *(
            delivery_id,
            uuid or f"u{delivery_id}",
            *device,
            delivery_id if ts is None else ts,
        ),
        *(START_MS + offset_ms, reading, at(offset_ms if arrived is None else arrived)),
    )


def body(device: tuple[str, str] = HOT, ts: object = 1, reading: object = 21.5) -> str:
    fields = {
        "customerId": device[0],
        "deviceId": device[1],
        "ts": ts,
        "reading": reading,
    }
    return json.dumps(fields, separators=(",", ":"), ensure_ascii=False)


@functools.cache
def measurements() -> list[Delivery]:
    """Generate four hours of bursts with spikes, late rows, duplicates, reused UUIDs and bad clocks."""
    rng = random.Random(7)
    rows: list[Delivery] = []
    for minute in [0, 1, 2, 9, 10, 11, 21, 59, 60, 61, 130, 190, 191]:
        for device in [HOT, HOT, *rng.sample(DEVICES, 4)]:
            baseline = rng.randrange(-20, 30)
            for i in range(rng.choice([1, 10, 11, 16, 35])):
                ms = minute * MINUTE + rng.randrange(240) * 250
                reading = baseline + (0 if device == STICKY else rng.randrange(4) / 4)
                ts = {FROZEN: 5, WILD: -(2**63) + ms}.get(device, START_MS + ms)
                delay = rng.choice([0] * 6 + [250, 4_000, 20_000, 30_000, 200_000])
                value = reading + {1: 70.25, 12: -9.0}.get(i, 0.0)
                row = make_delivery(
                    len(rows), ms, value, ts=ts, arrived=ms + delay, device=device
                )
                rows.append(row)
    for row in rng.sample(rows, len(rows) // 4):
        lag = timedelta(
            milliseconds=rng.choice([0, 1_000, 599_999, 600_000, 1_500_000])
        )
        updates = rng.choice([{}, {}, {"uuid": f"u{len(rows)}"}, {"ts": row.ts + 250}])
        rows.append(
            row._replace(
                delivery_id=len(rows), arrived_at=row.arrived_at + lag, **updates
            )
        )
    rng.shuffle(rows)
    return rows


@functools.cache
def api_requests() -> list[tuple]:
    """Generate measurement requests, plus malformed ones and a tenant with mostly invalid data."""
    rng = random.Random(11)
    invalid = [
        None,
        "",
        "{",
        "[]",
        body(reading="warm"),
        body(reading=200.1),
        body(("acme", " ")),
    ]
    invalid += [
        body().replace("Id", "ID"),
        body(("a,b", "d")),
        body()[:-1],
        body(ts=2**63),
    ]
    requests = [
        (row.api_ingest_ts - START_MS, body(row.device, row.ts, row.reading))
        for row in measurements()
    ]
    requests += [(rng.randrange(200 * MINUTE), payload) for payload in invalid * 3]
    for _ in range(400):
        reading = rng.choice([20] + ["ERR"] * 20)
        requests.append(
            (rng.randrange(600) * 4_000, body(("junk", "d"), reading=reading))
        )
    rng.shuffle(requests)
    return [(i - 50, at(ms), payload) for i, (ms, payload) in enumerate(requests)]


@functools.cache
def topic_records() -> list[tuple]:
    """Encode measurements in all message versions, with offset gaps, duplicates and corruption."""
    rng = random.Random(13)
    offsets: Counter = Counter()
    records = []
    for row in sorted(measurements(), key=lambda row: row.arrived_at):
        fields = {"UUID": row.uuid, "TS": row.ts, "APIIngestTS": row.api_ingest_ts}
        sensor_fields = {
            "deviceType": "humidity",
            "unit": "%",
            "meta": {"fw": "1.2", "battery": 80},
        }
        fields |= {"reading": row.reading} | (
            {"v": 2} | sensor_fields if row.device == WILD else {}
        )
        key = f"{row.device_id}@{row.customer_id}"
        value = json.dumps(fields)
        malformed = [
            (None, value),
            ("no-at", value),
            (key, None),
            (key, value[:-3]),
            (key, "{}"),
        ]
        malformed += [(key, value.replace('"reading"', '"v":3,"val"'))]
        malformed += [(key, json.dumps(fields | {"TS": "1"}))]
        key, value = rng.choice(malformed) if rng.random() < 0.12 else (key, value)
        partition = TOPICS.get(row.customer_id, "measurements-light"), rng.randrange(2)
        offsets[partition] += rng.choice([1] * 20 + [4])
        record = (*partition, offsets[partition], row.arrived_at, key, value)
        records += [record] * rng.choice([1] * 9 + [2])
    return records


@functools.cache
def checkpoint_reports() -> list[tuple]:
    """Generate reports whose offsets lag, stall, rewind and overshoot; one partition never commits."""
    rng = random.Random(17)
    partitions = sorted({record[:2] for record in topic_records()})[1:] + [
        ("retired", 0)
    ]
    reports = []
    for report_id in range(300):
        ms = rng.randrange(220) * MINUTE
        outcome = rng.choice(["completed"] * 6 + ["failed", "expired", "Completed"])
        metrics = [None if rng.random() < 0.1 else rng.randrange(400) for _ in range(3)]
        run_id = ms // (70 * MINUTE) + rng.randrange(2)
        report = (
            report_id,
            *rng.choice(partitions),
            run_id,
            at(ms),
            outcome,
            *metrics,
            None,
        )
        reports += [report] * rng.choice([1, 1, 2])
    return reports


def build_all_tables() -> dict[str, list[tuple]]:
    rng = random.Random(19)
    nan, day = float("nan"), datetime(2024, 1, 1)
    events = [
        (
            n % 90,
            day + timedelta(hours=n % 48),
            1,
            "click",
            rng.random() + 50 * (n == 7),
            None,
        )
        for n in range(100)
    ]
    events += [
        events[7],
        (1, None, 1, "click", 1.0, None),
        (2, day, 1, None, 1.0, None),
    ]
    events += [
        (3, day, 1, "click", value, None) for value in (None, nan, float("-inf"))
    ]
    first_hot_ms = (
        min(row.api_ingest_ts for row in measurements() if row.device == HOT) - START_MS
    )
    return {
        "measurements": measurements(),
        "api_requests": api_requests(),
        "topic_records": topic_records(),
        "checkpoint_reports": checkpoint_reports(),
        "tenants": [
            ("acme", None, 40),
            ("Acme", at(0), None),
            ("c", None, 0),
            ("junk", at(0), 5),
        ],
        "tier_catalog": [
            *[
                ("acme", "heavy", None),
                ("Acme", "Heavy", at(0)),
                ("b@c", "medium", None),
            ],
            *[("zürich", None, None), ("gone", "gold", None)],
        ],
        "tier_changes": [
            *[(1, "acme", "heavy", at(-MINUTE))] * 2,
            *[(3, "acme", "medium", at(90_250)), (2, "acme", "light", at(90_250))],
            *[
                (4, "acme", "medium", at(5 * MINUTE)),
                (0, "acme", None, at(10 * MINUTE + 30_000)),
            ],
            *[(5, "Acme", "heavy", at(70_000)), (6, "Acme", "Heavy", at(60 * MINUTE))],
            *[(7, "gone", "medium", at(0)), (8, "c", "gold", at(0))],
        ],
        "devices": [
            *[(2, *HOT, "freezer", at(0), {"firmware": "1", "tags": ["a"]})] * 2,
            (1, *HOT, "humidity", at(0), None),
            (3, *WILD, "HUMIDITY", at(5), {"firmware": "2", "tags": []}),
            (4, *STICKY, "humidity", at(9), {"firmware": None, "tags": None}),
            (5, *FROZEN, None, at(0), None),
        ],
        "device_profiles": [
            ("freezer", None, nan, 0.0, None),
            ("humidity", "%", -15.0, None, 2.0),
        ],
        "blocklist_changes": [
            *[(1, *HOT, True, at(first_hot_ms), None)] * 2,
            (2, *HOT, False, at(10 * MINUTE), "fixed"),
            (4, *WILD, True, at(MINUTE), None),
            (3, *WILD, False, at(MINUTE), None),
            (5, "junk", "d", True, at(30 * MINUTE), None),
            (6, "silent", "d", True, at(0), None),
        ],
        "device_inspections": [(1, *STICKY, at(0), True), (2, *HOT, at(0), None)],
        "events": events,
    }


def sort_by_arrival(rows: list[Delivery]) -> list[Delivery]:
    return sorted(rows, key=lambda row: (to_epoch_ms(row.arrived_at), row.delivery_id))
