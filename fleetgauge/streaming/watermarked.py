"""Anomaly detection using Spark's native watermark and tumbling or sliding window aggregation.

Unlike the main job, this evaluates lateness per micro-batch and reports only the most extreme
reading in each window. In exchange, state per window is constant regardless of row count.
"""

from __future__ import annotations

import dataclasses
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    stddev_pop,
    struct,
    timestamp_millis,
    when,
    window,
)

from fleetgauge.functions.clock import SECOND
from fleetgauge.functions.text import format_alert_message
from fleetgauge.operators.frames import union_by_name
from fleetgauge.operators.lateness import DEFAULT_LATENESS_POLICY, Patience
from fleetgauge.operators.outliers import SIGMA_LIMIT, WINDOW_MS, exceeds_limit, z_score
from fleetgauge.sources.logs import read_log_stream
from fleetgauge.sources.tables import DEVICE_KEY, MEASUREMENTS
from fleetgauge.streaming.cleaning import dedup_jobs
from fleetgauge.streaming.replay import replay
from fleetgauge.streaming.runner import (
    ROCKSDB_STATE_CONFIG,
    MicroBatch,
    SinkJob,
    StreamJob,
)


def window_alerts(
    measurements: DataFrame,
    *,
    patience: Patience = DEFAULT_LATENESS_POLICY,
    slide_seconds: int = WINDOW_MS // SECOND,
    sigma_limit: float = SIGMA_LIMIT,
) -> DataFrame:
    """Return one alert per device and window with an outlier. Accepts streaming or batch input."""
    duration = WINDOW_MS // SECOND
    sample = struct("reading", "ts")
    high_dev = col("high.reading") - col("mean")
    low_dev = col("mean") - col("low.reading")
    extreme = when(F.round(high_dev - low_dev, 9) >= 0, col("high")).otherwise(
        col("low")
    )
    return (
        measurements.withColumn("event_time", timestamp_millis("api_ingest_ts"))
        .withWatermark("event_time", f"{patience.closing_seconds} seconds")
        .groupBy(
            window("event_time", f"{duration} seconds", f"{slide_seconds} seconds"),
            *DEVICE_KEY,
        )
        .agg(
            count("*").alias("n"),
            avg("reading").alias("mean"),
            stddev_pop("reading").alias("stddev"),
            F.min(sample).alias("low"),
            F.max(sample).alias("high"),
        )
        .filter(col("low.reading") < col("high.reading"))
        .withColumns({"reading": extreme["reading"], "ts": extreme["ts"]})
        .filter(exceeds_limit(z_score(), sigma_limit))
        .select(
            *DEVICE_KEY,
            col("window.start").alias("window_start"),
            "n",
            "reading",
            z_score().alias("z"),
            format_alert_message().alias("message"),
        )
    )


def watermarked_jobs(
    measurements: DataFrame, sink: str, checkpoint: str, **rules
) -> list[StreamJob]:
    """Build jobs that deduplicate and append one alert per anomalous window to `window_alerts`.

    `rules` are passed to `window_alerts()`. Spark's watermark only advances on newer rows, so the
    final batch emits a heartbeat: a row with no device, just far enough ahead to close all windows.
    """
    (dedup_job,) = dedup_jobs(measurements, sink, checkpoint)
    spark = measurements.sparkSession
    heartbeat_dir = f"{checkpoint}/heartbeats"
    advance_ms = (
        WINDOW_MS
        + rules.get("patience", DEFAULT_LATENESS_POLICY).closing_seconds * SECOND
    )

    def step(batch: MicroBatch) -> None:
        dedup_job.step(batch)
        if batch.final and (watermark := batch.state.notes["mark"]) is not None:
            heartbeat_ts = (
                lit(watermark + advance_ms).cast("bigint").alias("api_ingest_ts")
            )
            batch.emit(
                heartbeat_dir,
                batch.spark.range(1, numPartitions=1).select(heartbeat_ts),
            )

    streams = (
        read_log_stream(spark, path, measurements.schema)
        for path in (f"{sink}/clean", heartbeat_dir)
    )
    alert_job = SinkJob(
        "watermarked",
        window_alerts(union_by_name(*streams), **rules),
        f"{checkpoint}/watermarked",
        "parquet",
        {"path": f"{sink}/window_alerts"},
        settings=ROCKSDB_STATE_CONFIG,
        stage=1,
    )
    return [dataclasses.replace(dedup_job, step=step, holds_windows=True), alert_job]


def watermarked_alerts_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **rules
) -> DataFrame:
    """Return the most extreme reading of each anomalous window closed by Spark's watermark."""
    build_jobs = functools.partial(watermarked_jobs, **rules)
    sink = replay(spark, MEASUREMENTS, data_dir, output_dir, build_jobs)
    return spark.read.parquet(f"{sink}/window_alerts")
