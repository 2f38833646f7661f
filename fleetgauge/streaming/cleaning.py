"""Streaming preprocessing for detection: load shedding, deduplication and stuck-sensor alerts."""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit, struct, when

from fleetgauge.operators.stuck import STUCK_AFTER
from fleetgauge.operators.tiers import with_tier
from fleetgauge.sources.logs import read_log, route_batch
from fleetgauge.sources.tables import (
    ARRIVAL_ORDER,
    DEVICE_KEY,
    MEASUREMENTS,
    TIER_CATALOG,
    Lookup,
)
from fleetgauge.streaming.replay import replay
from fleetgauge.streaming.runner import MicroBatch, StepJob
from fleetgauge.streaming.stages import (
    advance_clocks,
    with_stateful_minute_position,
    with_stateful_repeats,
    deduplicate_batch,
)

# Maximum rows per tenant per minute forwarded to the detection job, by tier.
SHEDDING_CAPS = {"heavy": 300, "medium": 100, "light": 50}


def deduplicate_measurements(
    batch: MicroBatch,
    *,
    unused: Sequence[str] = (),
    apart: Sequence[Column] | None = None,
) -> DataFrame:
    """Remove redeliveries and duplicate sends from a batch of measurements.

    The `unused` columns are dropped before the shuffle. For `apart`, see `deduplicate_batch`.
    """
    clocks = advance_clocks(batch, batch.rows, "arrived_at")
    return deduplicate_batch(
        batch, batch.rows.drop(*unused), ARRIVAL_ORDER, clocks, apart=apart
    )


def dedup_jobs(measurements: DataFrame, sink: str, checkpoint: str) -> list[StepJob]:
    """Build the job that appends deduplicated measurements, even late ones, to the `clean` log."""

    def process_batch(batch: MicroBatch) -> None:
        batch.emit(f"{sink}/clean", deduplicate_measurements(batch))

    return [
        StepJob(
            "dedup", measurements, f"{checkpoint}/dedup", process_batch, "arrived_at"
        )
    ]


def dedup_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay measurements with a ten-minute deduplication window and return the clean table."""
    sink = replay(spark, MEASUREMENTS, data_dir, output_dir, dedup_jobs)
    return read_log(spark, f"{sink}/clean")


def stuck_alert_jobs(
    measurements: DataFrame,
    sink: str,
    checkpoint: str,
    *,
    stuck_after: int = STUCK_AFTER,
) -> list[StepJob]:
    """Build the job that appends stuck-sensor and recovery alerts to the `stuck_alerts` log."""

    def process_batch(batch: MicroBatch) -> None:
        readings_df = deduplicate_measurements(batch).select(
            *DEVICE_KEY, *ARRIVAL_ORDER, "reading"
        )
        run_position = col("run_position")
        ended_run = col("ended_run")
        alert = when(
            run_position == stuck_after,
            struct(
                lit("stuck").alias("alert"),
                col("reading").alias("stuck_reading"),
                run_position.alias("run_length"),
            ),
        ).when(
            ended_run["length"] >= stuck_after,
            struct(
                lit("recovered").alias("alert"),
                ended_run["value"].alias("stuck_reading"),
                ended_run["length"].alias("run_length"),
            ),
        )
        alerts_df = with_stateful_repeats(batch, readings_df, ARRIVAL_ORDER).withColumn(
            "_alert", alert
        )
        batch.emit(
            f"{sink}/stuck_alerts",
            alerts_df.filter(col("_alert").isNotNull()).select(
                "delivery_id", *DEVICE_KEY, "_alert.*"
            ),
        )

    return [
        StepJob(
            "stuck-alerts",
            measurements,
            f"{checkpoint}/stuck-alerts",
            process_batch,
            "arrived_at",
        )
    ]


def stuck_sensor_alerts_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return alerts for the tenth consecutive identical reading and for the next value change."""
    sink = replay(spark, MEASUREMENTS, data_dir, output_dir, stuck_alert_jobs)
    return read_log(spark, f"{sink}/stuck_alerts")


def shedding_jobs(
    measurements: DataFrame,
    sink: str,
    checkpoint: str,
    *,
    catalog: Lookup,
    caps: Mapping[str, int] = SHEDDING_CAPS,
) -> list[StepJob]:
    """Build the load-shedding job.

    Rows within a tenant's per-minute cap go to the `main` log, and later rows go to `overflow`.
    """
    cap = create_map(*(lit(value) for pair in caps.items() for value in pair))[
        col("tier")
    ]
    route = when(col("position") <= cap, "main").otherwise("overflow")
    columns = dict.fromkeys(
        ["main", "overflow"], [*measurements.columns, "tier", "route"]
    )

    def process_batch(batch: MicroBatch) -> None:
        ranked_df = with_stateful_minute_position(batch, batch.rows, ARRIVAL_ORDER)
        routed_df = with_tier(ranked_df, batch.current("catalog", catalog)).withColumn(
            "route", route
        )
        batch.later(
            lambda: route_batch(routed_df, col("route"), columns, sink, batch.name)
        )

    return [
        StepJob(
            "shedding",
            measurements,
            f"{checkpoint}/shedding",
            process_batch,
            "arrived_at",
        )
    ]


def load_shedding_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each delivery's `route`. Rows over the tier's cap are diverted, not dropped."""
    build_jobs = functools.partial(
        shedding_jobs, catalog=TIER_CATALOG.lookup(spark, data_dir)
    )
    sink = replay(spark, MEASUREMENTS, data_dir, output_dir, build_jobs)
    routed_df = read_log(spark, f"{sink}/main", f"{sink}/overflow")
    return routed_df.select("delivery_id", "customer_id", "tier", "route")
