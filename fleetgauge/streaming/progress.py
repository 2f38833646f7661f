"""Per-batch progress metrics for streaming jobs."""

from __future__ import annotations

import dataclasses
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, lit, timestamp_millis, try_divide
from pyspark.sql.streaming.listener import QueryProgressEvent, StreamingQueryListener

from fleetgauge.functions.clock import SECOND
from fleetgauge.sources.files import Files
from fleetgauge.sources.logs import append_batch, read_log
from fleetgauge.sources.scratch import run_concurrently
from fleetgauge.sources.tables import MEASUREMENTS
from fleetgauge.streaming.detection import detection_jobs
from fleetgauge.streaming.replay import replay
from fleetgauge.streaming.runner import MicroBatch, StepJob

# The fields of Spark's progress report that `read_progress` exposes.
_REPORT_SCHEMA = (
    "name string, runId string, batchId bigint, timestamp timestamp, numInputRows bigint, "
    "processedRowsPerSecond double, durationMs map<string, bigint>, stateOperators "
    "array<struct<numRowsTotal bigint, memoryUsedBytes bigint, numRowsDroppedByWatermark bigint>>"
)


class ProgressLog(StreamingQueryListener):
    """Listener that writes Spark's report for every micro-batch in the session to `log_path`."""

    def __init__(self, spark: SparkSession, log_path: str):
        self._log = log_path
        self._files = Files(spark, log_path)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        self._files.publish_text(
            self._files.new_path(self._log, "report"), event.progress.json
        )

    def onQueryStarted(self, event: object) -> None:
        """No-op: a query start appears in the log as a new `run_id`."""

    def onQueryTerminated(self, event: object) -> None:
        """No-op: failures propagate to the caller awaiting the query."""


def read_progress(spark: SparkSession, log_path: str) -> DataFrame:
    """Read the reports written by `ProgressLog`, one row per query and micro-batch.

    `rows_read` counts a row each time a job reads it. The last three columns cover Spark's built-in
    stateful operators; `monitored_detection_jobs` reports those metrics for the main job.
    """

    def sum_state_metric(metric: str) -> Column:
        return aggregate(
            f"stateOperators.{metric}", lit(0).cast("bigint"), lambda acc, x: acc + x
        )

    return spark.read.json(log_path, _REPORT_SCHEMA).select(
        col("name").alias("query"),
        col("runId").alias("run_id"),
        col("batchId").alias("batch_no"),
        col("timestamp").alias("started_at"),
        col("numInputRows").alias("rows_read"),
        col("processedRowsPerSecond").alias("rows_read_per_second"),
        col("durationMs.triggerExecution").alias("batch_ms"),
        sum_state_metric("numRowsTotal").alias("state_rows"),
        sum_state_metric("memoryUsedBytes").alias("state_bytes"),
        sum_state_metric("numRowsDroppedByWatermark").alias("dropped_by_watermark"),
    )


def monitored_detection_jobs(
    measurements: DataFrame, sink: str, checkpoint: str
) -> list[StepJob]:
    """Build the main job with a monitor that appends one row per micro-batch to the `progress` log.

    The backlog is input that the job has discovered but not yet processed. The input rate is per
    second of arrival time. `checkpoint_ms` is the part of `batch_ms` spent writing output and
    state.
    """

    def record_progress(batch: MicroBatch) -> None:
        elapsed_seconds = time.monotonic() - batch.started
        arrival_stats = batch.arrivals
        max_arrival_time, max_event_time = (
            timestamp_millis(lit(batch.state.notes[name]).cast("bigint"))
            for name in ("now", "mark")
        )
        (state_rows, state_bytes), unique_count, late_count = run_concurrently(
            batch.spark,
            batch.state.size,
            batch.gauges["unique"].count,
            batch.gauges["too_late"].count,
        )
        span_ms = (arrival_stats.latest or 0) - (arrival_stats.earliest or 0)
        input_rate = try_divide(lit(arrival_stats.rows), lit(span_ms / SECOND))
        metrics = {
            "duplicates_dropped": arrival_stats.rows - unique_count,
            "backlog_rows": batch.backlog,
            "late_rows_dropped": late_count,
            "state_rows": state_rows,
            "state_bytes": state_bytes,
            "batch_ms": round(elapsed_seconds * SECOND),
            "checkpoint_ms": round(batch.saving_seconds * SECOND),
        }
        progress_df = batch.spark.range(1, numPartitions=1).select(
            lit(batch.name).alias("batch"),
            max_arrival_time.alias("arrived_until"),
            max_event_time.alias("event_time_mark"),
            lit(arrival_stats.rows).cast("bigint").alias("input_rows"),
            input_rate.alias("input_rows_per_second"),
            *(lit(value).cast("bigint").alias(name) for name, value in metrics.items()),
        )
        append_batch(progress_df, f"{sink}/progress", batch.name)

    (detection_job,) = detection_jobs(measurements, sink, checkpoint)
    return [dataclasses.replace(detection_job, monitor=record_progress)]


def live_stream_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_minutes: int = 180,
) -> DataFrame:
    """Return the detection job's input rate, backlog, state size, drops and checkpoint duration."""
    sink = replay(
        spark,
        MEASUREMENTS,
        data_dir,
        output_dir,
        monitored_detection_jobs,
        batch_minutes,
    )
    return read_log(spark, f"{sink}/progress")
