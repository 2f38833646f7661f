"""Tests for windowing, z-score outlier detection, late data and late window firings."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql.functions import lit

from fleetgauge.operators.firings import find_firing_outliers
from fleetgauge.operators.lateness import (
    window_deadlines,
    with_lateness,
    with_arrival_watermark,
)
from fleetgauge.operators.outliers import (
    clip_outliers,
    find_outliers,
    with_z_scores,
    with_window,
)
from fleetgauge.sources.tables import MEASUREMENTS
from tests import fleet, plain
from tests.fleet import MINUTE, make_delivery
from tests.support import assert_same_rows, at, create_df


def windows(spark, *readings: list[float]):
    """Build one window per list of readings. Reading n of window w has delivery ID 1000 * w + n."""
    rows = [
        make_delivery(1_000 * minute + n, minute * MINUTE + n, reading)
        for minute, values in enumerate(readings)
        for n, reading in enumerate(values)
    ]
    return with_window(create_df(spark, rows, MEASUREMENTS.schema))


def make_arrivals_with_lateness(spark, rows):
    arrivals_df = create_df(spark, rows, MEASUREMENTS.schema)
    return with_lateness(with_window(arrivals_df), window_deadlines(arrivals_df))


def test_window_needs_eleven_rows_to_flag_outlier(spark):
    df = windows(spark, [20.1] * 9 + [90.3], [20.1] * 10 + [90.3], [90.3])
    assert_same_rows(
        find_outliers(df).select("delivery_id", "z"), [(1_010, math.sqrt(10))]
    )
    assert find_outliers(df, min_count=12).isEmpty()


def test_constant_readings_have_zero_stddev_and_null_z_score(spark):
    scored_df = with_z_scores(windows(spark, [21.3] * 120, [199.9] * 7, [0.0, -0.0]))
    assert set(map(tuple, scored_df.select("stddev", "z").collect())) == {(0.0, None)}


def test_z_scores_are_shift_and_scale_invariant(spark):
    readings = [random.Random(n).randrange(100) / 4 for n in range(40)]
    original_df, transformed_df = (
        with_z_scores(windows(spark, values)).select("delivery_id", "z")
        for values in (readings, [150 - 0.1 * reading for reading in readings])
    )
    assert_same_rows(transformed_df, original_df)


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    df = create_df(
        spark,
        [make_delivery(1, MINUTE - 1), make_delivery(2, MINUTE)],
        MEASUREMENTS.schema,
    )
    tumbling_df, sliding_df = (
        with_window(df, slide_ms=slide_ms).select("delivery_id", "window_start")
        for slide_ms in (None, 30_000)
    )
    assert_same_rows(tumbling_df, [(1, at(0)), (2, at(MINUTE))])
    assert_same_rows(
        sliding_df, [(1, at(0)), (1, at(30_000)), (2, at(30_000)), (2, at(MINUTE))]
    )
    with pytest.raises(ValueError, match="multiple"):
        with_window(df, slide_ms=45_000)


def test_sigma_clipping_finds_masked_outliers_iteratively(spark):
    df = windows(spark, [200.0, 10.0, 1.0] + [0.0] * 20, [1.0, 2.0])
    outliers_df = clip_outliers(df).select("delivery_id", "clip_round")
    assert_same_rows(outliers_df, [(0, 1), (1, 2), (2, 3)])


def test_lateness_thresholds_are_five_and_fifteen_seconds(spark):
    expected = {4_999: "on_time", 5_000: "refire", 14_999: "refire", 15_000: "too_late"}
    rows = []
    for delay_ms in expected:
        arrival_ms = MINUTE + delay_ms
        rows += [
            make_delivery(-delay_ms, arrival_ms, device=fleet.WILD),
            make_delivery(delay_ms, 0, arrived=arrival_ms),
        ]
    lateness_df = make_arrivals_with_lateness(spark, rows).filter("delivery_id > 0")
    assert dict(lateness_df.select("delivery_id", "lateness").collect()) == expected


def test_corrupt_event_times_do_not_overflow(spark):
    event_times = [0, -(2**63), 2**63 - 1, 0]
    rows = [
        make_delivery(n, n)._replace(api_ingest_ts=ms)
        for n, ms in enumerate(event_times)
    ]
    lateness_df = make_arrivals_with_lateness(spark, rows).orderBy("delivery_id")
    assert [row.lateness for row in lateness_df.collect()] == [
        "on_time",
        "too_late",
    ] * 2


def test_watermark_is_max_event_time_of_earlier_arrivals(spark, any_size):
    rows = fleet.sort_by_arrival(fleet.measurements())
    arrivals_df = create_df(spark, rows, MEASUREMENTS.schema)
    expected = [
        (
            row.delivery_id,
            max((earlier.api_ingest_ts for earlier in rows[:i]), default=None),
        )
        for i, row in enumerate(rows)
    ]
    assert_same_rows(
        with_arrival_watermark(arrivals_df, arrivals_df).select("delivery_id", "mark"),
        expected,
    )


def test_each_late_row_refires_entire_window(spark, any_size):
    rng, rows, expected = random.Random(2), [], []
    for minute, (on_time_count, late_count) in enumerate(
        [(30, 0), (0, 40), (9, 3), (12, 150)]
    ):
        readings = [
            rng.choice([20.0] * 12 + [20.25, 20.5, 23.0, 60.0]) for _ in range(200)
        ]
        window_rows = [
            make_delivery(1_000 * minute + n, minute * MINUTE + n, readings[n])
            for n in range(on_time_count + late_count)
        ]
        rows += [
            (*row, "on_time" if n < on_time_count else "refire")
            for n, row in enumerate(window_rows)
        ]
        for firing in range(late_count + 1):
            outliers = plain.outliers(window_rows[: on_time_count + firing])
            expected += [(row.delivery_id, firing) for row, _ in outliers]
    lateness_df = with_window(
        create_df(spark, rows, f"{MEASUREMENTS.schema}, lateness string")
    )
    assert len(expected) > 100
    assert_same_rows(
        find_firing_outliers(lateness_df, lit(True)).select("delivery_id", "firing"),
        expected,
    )
