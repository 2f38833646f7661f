"""Tests for physical plan properties that query results alone cannot verify."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rand, when

from fleetgauge.operators.frames import join_summary
from fleetgauge.operators.requests import is_valid, parse_requests, scan_requests
from fleetgauge.plans.duplicates import dedup_redeliveries
from fleetgauge.plans.tiering import tier_fairness
from fleetgauge.session import configured
from fleetgauge.sources.tables import API_REQUESTS
from tests.support import LARGE_DATA_CONFIG


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("table", "read", "passes", "call", "calls"),
    [
        (API_REQUESTS, scan_requests, is_valid, "regexp_extract_all(", 2),
        (API_REQUESTS, parse_requests, is_valid, '"whole":true', 1),
    ],
)
def test_filter_does_not_repeat_parsing(
    spark, awkward_data, plan_of, table, read, passes, call, calls
):
    plan = plan_of(
        read(spark.read.parquet(table.location(awkward_data))).filter(passes())
    )
    assert plan.count(call) == calls
    assert "Exchange" not in plan and "Python" not in plan


def test_dedup_uses_partial_aggregation_before_shuffle(spark, awkward_data, plan_of):
    plan = plan_of(dedup_redeliveries(spark, awkward_data))
    assert "partial_min" in plan and "Window" not in plan


def test_report_prunes_columns_and_does_not_force_broadcast(
    spark, awkward_data, plan_of
):
    with configured(spark, LARGE_DATA_CONFIG):
        plan = plan_of(tier_fairness(spark, awkward_data))
    assert "ReadSchema: struct<customer_id:string,arrived_at:timestamp>" in plan
    assert "In(tier, [heavy,medium])" in plan and "Broadcast" not in plan


def test_skew_join_is_optimized_despite_downstream_group_by_on_join_key(spark, plan_of):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(0, 90_000, 1, 8).select(key, rand(1).alias("value"))
    skew_config = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with configured(spark, LARGE_DATA_CONFIG | skew_config):
        joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        totals_df = (
            joined_df.groupBy("key")
            .agg(F.sum("value").alias("total"))
            .filter("total > 10")
        )
        assert len(totals_df.collect()) == 1
        assert "skew=true" in plan_of(totals_df)
