"""Boundary tests for report thresholds, using small inputs and hand-computed expected results."""

from __future__ import annotations

import itertools
import json

import pytest

from fleetgauge.cli import discover_batch_jobs
from tests.fleet import HOT, MINUTE, body, make_delivery
from tests.support import START_MS, assert_same_rows, at, write_tables

JOBS = discover_batch_jobs()
TEN_MINUTES = 10 * MINUTE
HOUR = 60 * MINUTE
DAY = 1440 * MINUTE

_ids = itertools.count(1_000)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: JOBS[name](spark, write_tables(tmp_path, **tables))


def make_deliveries(tenant: str, ms: int, count: int, device: str = "d") -> list:
    return [
        make_delivery(next(_ids), ms, device=(tenant, device)) for _ in range(count)
    ]


def make_spike_readings(
    tenant: str, ms: int, count: int = 11, device: str = "d", **timing
) -> list:
    """Return one outlier with a z-score of `sqrt(count - 1)` and `count - 1` equal readings."""
    outlier = make_delivery(next(_ids), ms, 90.0, device=(tenant, device), **timing)
    return [outlier, *make_deliveries(tenant, ms, count - 1, device)]


def calls(tenant: str, ms: int, valid_count: int, invalid_count: int) -> list:
    readings = [20] * valid_count + ["warm"] * invalid_count
    return [
        (next(_ids), at(ms), body((tenant, "d"), reading=reading))
        for reading in readings
    ]


def make_checkpoint_report(
    ms: int, outcome="completed", *, run=0, duration=None, offset=None, partition=0
):
    return (
        next(_ids),
        "t",
        partition,
        run,
        at(ms),
        outcome,
        duration,
        offset,
        None,
        None,
    )


def make_topic_record(
    offset: int, ms: int = 0, partition: int = 0, key=None, value=None
) -> tuple:
    return "t", partition, offset, at(ms), key, value


def test_partition_audit(run):
    records = [make_topic_record(offset) for offset in (0, 1, 1, 3, 7)] + [
        make_topic_record(5, partition=1)
    ]
    assert_same_rows(
        run("topic_partition_audit", topic_records=records),
        [("t", 0, 4, 1, 0, 7, 2, 4, 3, 1.6), ("t", 1, 1, 0, 5, 5, 0, 0, 0, 0.4)],
    )


def test_resend_dedup_keeps_first_arrival_and_counts_uuids(run):
    rows = [
        make_delivery(2, 0, ts=7),
        make_delivery(1, 0, 21.0, ts=7),
        make_delivery(3, DAY, ts=7, uuid="u2"),
    ]
    rows += [make_delivery(4, 0, 0.0, ts=8), make_delivery(5, 1, -0.0, ts=8)]
    assert_same_rows(
        run("dedup_device_resends", measurements=rows),
        [(*HOT, 7, 1, "u1", 21.0, 2, True), (*HOT, 8, 4, "u4", 0.0, 2, False)],
    )


def test_dedup_keys_expire_exactly_ten_minutes_after_arrival(run):
    rows = [make_delivery(1, 0), make_delivery(2, 1), make_delivery(3, MINUTE, ts=1)]
    state_sizes = [2, *[4] * 9, 2]
    expected = [
        ("light", at(n * MINUTE), size, 1, size) for n, size in enumerate(state_sizes)
    ]
    assert_same_rows(run("dedup_state_size", measurements=rows), expected)


def test_alert_waits_for_row_five_seconds_past_window_end(run):
    rows = (
        make_spike_readings("a", 0)
        + make_spike_readings("b", 50_000, arrived=200_000)
        + make_spike_readings("never", 61_000)
    )
    rows += make_deliveries("c", 64_999, 1) + make_deliveries("c", 65_000, 1)
    assert_same_rows(
        run("alert_latency", measurements=rows), [(at(0), 2, 65_000, 150_000, 150_000)]
    )


def test_clock_skew_ignores_redeliveries(run):
    device_times = {0: 10, 1: 5, 2: 5, 3: 103}
    rows = [
        make_delivery(ms, ms, ts=START_MS + device_ms)
        for ms, device_ms in device_times.items()
    ]
    rows.append(make_delivery(9, 9, uuid="u0"))
    assert_same_rows(
        run("device_clock_skew", measurements=rows), [(*HOT, 4, 7.0, 3.0, 100.0, 1, 1)]
    )


def test_key_collisions(run):
    rows = (
        make_deliveries("c", 0, 2, "a@b")
        + make_deliveries("b@c", 0, 1, "a")
        + make_deliveries("x", 0, 1, "a")
    )
    assert_same_rows(
        run(
            "device_key_collisions", measurements=rows + make_deliveries("x", 0, 1, "A")
        ),
        [
            ("c", "a@b", "a@b@c", 1, 2, 2),
            ("b@c", "a", "a@b@c", 2, 2, 1),
            ("x", "a", "a@x", 2, 1, 1),
        ],
    )


def test_overlapping_runs_count_once_towards_uptime(run):
    spans = [(0, 40), (30, 50), (35, 36), (100, 100)]
    reports = [
        make_checkpoint_report(ms, "failed", run=run_id)
        for run_id, span in enumerate(spans)
        for ms in span
    ]
    assert_same_rows(
        run("job_uptime", checkpoint_reports=reports), [("t", 0, 3, 50, 0.5, at(100))]
    )


def test_checkpoint_health_pages_above_20_percent_failures_or_2x_duration(run):
    windows = {
        0: (4, 1, 10),
        1: (3, 1, 10),
        2: (1, 0, 20),
        3: (1, 0, 41),
        5: (1, 0, 900),
    }
    reports = []
    for window, (completed, failed, duration) in windows.items():
        outcomes = ["completed"] * completed + ["expired"] * failed
        reports += [
            make_checkpoint_report(window * 30 * MINUTE, outcome, duration=duration)
            for outcome in outcomes
        ]
    result_df = run("checkpoint_health", checkpoint_reports=reports + reports[4:5])
    expected = [(at(window * 30 * MINUTE), window in (1, 3)) for window in windows]
    assert_same_rows(result_df.select("window_start", "page"), expected)


def test_lag_is_flagged_as_rising_after_three_strict_increases(run):
    reports = [
        make_checkpoint_report(ms, offset=offset)
        for ms, offset in enumerate([0, 9, 8, 7, 7, 20])
    ]
    result_df = run(
        "consumer_lag",
        checkpoint_reports=reports,
        topic_records=[make_topic_record(9, 1)],
    )
    expected = [(at(ms), lag, ms == 3) for ms, lag in enumerate([0, 1, 2, 3, 3, 0])]
    assert_same_rows(result_df.select("started_at", "lag_offsets", "rising"), expected)


def test_tiers_change_at_exactly_one_third_and_two_thirds_of_load(run):
    loads = {"a": 4, "b": 3, "c": 3, "d": 2}
    rows = [
        row
        for tenant, count in loads.items()
        for row in make_deliveries(tenant, 0, count)
    ]
    rows += make_deliveries("d", 2 * HOUR, 2) + make_deliveries("a", 2 * HOUR, 1)
    assert_same_rows(
        run(
            "dynamic_tier_moves",
            measurements=rows,
            tier_catalog=[("b", "medium", None)],
        ),
        [
            *[
                ("a", at(HOUR), "light", "heavy", 4),
                ("c", at(HOUR), "light", "medium", 3),
            ],
            *[
                ("d", at(3 * HOUR), "light", "heavy", 2),
                ("a", at(3 * HOUR), "heavy", "light", 1),
            ],
        ],
    )


def test_elastic_tier_capacity_is_one_eighth_of_peak_hourly_load(run):
    loads = {"a": 12, "b": 2, "B": 2, "c": 1}
    rows = [
        row
        for tenant, count in loads.items()
        for row in make_deliveries(tenant, 0, count)
    ]
    expected = [
        (at(0), *load, tier, 3) for load, tier in zip(loads.items(), [1, 2, 2, 3])
    ]
    result_df = run(
        "elastic_tier_plan", measurements=rows + make_deliveries("a", HOUR, 1)
    )
    assert_same_rows(result_df, [*expected, (at(HOUR), "a", 1, 1, 1)])


def test_tier_fairness_with_tie_for_busiest_tenant(run):
    rows = (
        make_deliveries("b", 0, 2)
        + make_deliveries("B", 0, 2)
        + make_deliveries("A", TEN_MINUTES - 1, 1)
    )
    assert_same_rows(
        run("tier_fairness", measurements=rows),
        [("light", at(0), 5, 3, "B", 0.4, 25 / 27)],
    )


def test_device_profile_applies_inclusive_bounds_and_exclusive_sigma_limit(run):
    readings = {"on the bound": [0] * 9 + [50, 50.5], "on the limit": [0] * 4 + [50]}
    records = []
    for device, reading in (
        (device, value) for device, values in readings.items() for value in values
    ):
        fields = {
            "UUID": f"u{len(records)}",
            "TS": 1,
            "APIIngestTS": START_MS,
            "reading": reading,
        }
        payload = json.dumps(fields | {"deviceType": "level"})
        records.append(
            make_topic_record(len(records), key=f"{device}@c", value=payload)
        )
    profiles = [("level", None, 0.0, 50.0, 2.0)]
    assert_same_rows(
        run(
            "generic_device_anomalies", topic_records=records, device_profiles=profiles
        ),
        [("c", "on the bound", "u9", "level", at(0), 50.0, 2.0, 3.0)],
    )


def test_late_rows_cause_lost_hidden_and_spurious_alerts(run):
    rows = make_deliveries("clock", 74_999, 1) + make_deliveries("clock", 75_000, 1)
    rows += make_spike_readings("in time", 0, arrived=74_999) + make_spike_readings(
        "lost", 0, arrived=75_001
    )
    rows += [
        *make_spike_readings("hidden", 0, 10),
        make_delivery(1, 0, arrived=75_001, device=("hidden", "d")),
    ]
    rows += make_spike_readings("spurious", 0) + make_spike_readings(
        "spurious", 0, 1, arrived=75_001
    )
    result_df = run("late_data_alert_impact", measurements=rows).select(
        "customer_id", "impact"
    )
    assert_same_rows(
        result_df, [(impact, impact) for impact in ("lost", "hidden", "spurious")]
    )


def test_z_score_equal_to_sigma_limit_is_not_counted(run):
    rows = (
        make_spike_readings("a", 0, 10)
        + make_spike_readings("a", MINUTE, 17)
        + make_spike_readings("b", 0, 26)
    )
    assert_same_rows(
        run("sigma_limit_tuning", measurements=rows),
        [(2.5, 3, 2), (3.0, 2, 2), (3.5, 2, 2), (4.0, 1, 1), (5.0, 0, 0), (6.0, 0, 0)],
    )


def test_partition_is_added_only_when_capacity_is_exceeded(run):
    rows = (
        make_deliveries("a", 0, 300)
        + make_deliveries("b", MINUTE - 1, 300)
        + make_deliveries("a", MINUTE, 1)
    )
    rows += make_deliveries("big", 0, 601)
    result_df = run(
        "topic_partition_plan", measurements=rows, tier_catalog=[("big", "heavy", None)]
    )
    expected = [
        ("measurements-light", 600, 300, 1),
        ("measurements-heavy", 601, 601, 2),
    ]
    assert_same_rows(result_df.drop("device_partition_share"), expected)
