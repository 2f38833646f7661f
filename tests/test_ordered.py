"""Tests that running aggregates, runs and ranks match with and without hot key splitting."""

from __future__ import annotations

import itertools
import random

from pyspark.sql.functions import ceil, col, when

from fleetgauge.operators.frames import first_rows, last_rows
from fleetgauge.operators.ordered import (
    join_as_of,
    running_max,
    latest,
    total,
    values_at_ranks,
    with_running_aggregates,
    with_runs,
)
from fleetgauge.operators.skew import build_hot_key_predicate
from fleetgauge.session import configured
from tests.plain import group_by_key
from tests.support import LARGE_DATA_CONFIG, assert_same_rows, create_df

SCHEMA = "key string, at bigint, value bigint"


def make_skewed_rows(values) -> list[tuple]:
    """Generate rows ordered by `at`. One hot key and the null key each get about a third."""
    rng = random.Random(5)
    keys = ["hot"] * 20 + [None] * 20 + [f"k{n}" for n in range(20)]
    return [(rng.choice(keys), ts, rng.choice(values)) for ts in range(600)]


def test_hot_key_predicate_isolates_skewed_keys(spark):
    uniform_df = spark.range(9_000).withColumn("key", col("id") % 3_000)
    skewed_df = uniform_df.withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("key"))
    )
    assert build_hot_key_predicate(skewed_df, ["key"]) is None
    with configured(spark, LARGE_DATA_CONFIG):
        assert build_hot_key_predicate(uniform_df, ["key"]) is None
        hot_df = skewed_df.filter(build_hot_key_predicate(skewed_df, ["key"]))
    assert hot_df.filter("key = -1").count() == 3_000
    assert hot_df.count() < 3_200


def test_running_aggregates_over_preceding_rows(spark, any_size):
    rows = make_skewed_rows([None] * 30 + [-3, 0, 8])
    expected = []
    for group in group_by_key(rows, lambda row: row[0]).values():
        for i, row in enumerate(group):
            preceding = [value for _, _, value in group[:i] if value is not None]
            expected.append(
                (
                    *row,
                    sum(preceding),
                    max(preceding, default=None),
                    [None, *preceding][-1],
                )
            )
    value = col("value")
    aggregates = {"sum": total(value), "max": running_max(value), "last": latest(value)}
    actual_df = with_running_aggregates(
        create_df(spark, rows, SCHEMA), ["key"], ["at"], **aggregates
    )
    assert_same_rows(actual_df, expected)


def test_runs_continue_across_slices(spark, any_size):
    rows = make_skewed_rows([1] * 25 + [2])
    expected = []
    for group in group_by_key(rows, lambda row: row[0]).values():
        previous_run = (None, None)
        for value, run_rows in itertools.groupby(group, lambda row: row[2]):
            timestamps = [ts for _, ts, _ in run_rows]
            expected += [(timestamps[0], 1, timestamps[0], *previous_run)]
            expected += [
                (ts, position, timestamps[0], None, None)
                for position, ts in enumerate(timestamps[1:], 2)
            ]
            previous_run = (value, len(timestamps))
    runs_df = with_runs(
        create_df(spark, rows, SCHEMA), ["key"], ["at"], "value", heads=["at"]
    )
    assert_same_rows(
        runs_df.select("at", "run_position", "first_at", "ended_run.*"), expected
    )


def test_as_of_join_includes_exact_matches_and_breaks_ties(spark, any_size):
    history_df = create_df(
        spark, [("a", 10, 2), ("a", 10, 1), ("a", 20, 0), ("b", 0, 9)], SCHEMA
    )
    expected = [
        ("a", 9, None),
        *[("a", 10, 2)] * 50,
        ("a", 19, 2),
        ("a", 25, 0),
        ("c", 5, None),
    ]
    left_df = create_df(spark, expected, SCHEMA).drop("value")
    joined_df = join_as_of(
        left_df,
        col("at"),
        history_df,
        ["key"],
        ["at", "value"],
        found=latest(col("value")),
    )
    assert_same_rows(joined_df, expected)


def test_values_at_ranks_are_exact(spark, any_size):
    rows = [row for row in make_skewed_rows(range(50)) if row[0]]
    values_by_key = {
        key: sorted(row[2] for row in group)
        for key, group in group_by_key(rows, lambda r: r[0]).items()
    }
    actual_df = values_at_ranks(
        create_df(spark, rows, SCHEMA),
        ["key"],
        "value",
        half=lambda n: ceil(n / 2),
        top=lambda n: n,
    )
    expected = [
        (key, len(v), v[(len(v) - 1) // 2], v[-1]) for key, v in values_by_key.items()
    ]
    assert_same_rows(actual_df, expected)


def test_first_and_last_rows_preserve_nulls(spark):
    df = create_df(
        spark, [("a", 2, 5), ("a", 1, None), ("a", 1, None), (None, 3, 1)], SCHEMA
    )
    assert_same_rows(first_rows(df, ["key"], ["at"]), [("a", 1, None), (None, 3, 1)])
    assert_same_rows(last_rows(df, ["key"], ["at"]), [("a", 2, 5), (None, 3, 1)])
