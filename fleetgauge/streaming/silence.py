"""Device inactivity alerts, using Spark's keyed state and event-time timeouts.

A silent device sends no row that could trigger an alert, so each arrival resets a timeout. The
state is one small row per device. To limit skew, each task pre-aggregates its rows into a few spans
per device, so a hot device shuffles little more data than a quiet one.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_millis, unix_millis
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetgauge.functions.clock import MINUTE, period_index
from fleetgauge.sources.tables import DEVICE_KEY, MEASUREMENTS
from fleetgauge.streaming.replay import replay
from fleetgauge.streaming.runner import ROCKSDB_STATE_CONFIG, SinkJob

SILENT, RESUMED = "silent", "resumed"

_EVENT_SCHEMA_TEMPLATE = (
    "customer_id string, device_id string, event string, last_seen {0}, event_at {0}"
)


def silence_jobs(
    measurements: DataFrame,
    sink: str,
    checkpoint: str,
    *,
    silence_minutes: int = 10,
    wait_seconds: int = 15,
) -> list[SinkJob]:
    """Build a job that appends an event to `silences` when a device goes silent or resumes.

    The watermark is the fleet's latest arrival time minus `wait_seconds`, so a job that is catching
    up raises no false alerts. A timeout fires once the watermark passes it. Rows that are already
    behind the watermark when read do not count as device activity.
    """
    if silence_minutes < 1:
        raise ValueError("a silence must last at least a minute")
    silence_ms = silence_minutes * MINUTE
    events_df = (
        _build_arrival_spans(measurements, silence_ms)
        .withColumn("until", timestamp_millis("last"))
        .withWatermark("until", f"{wait_seconds} seconds")
        .groupBy(*DEVICE_KEY)
        .applyInPandasWithState(
            lambda device_key, span_pdfs, state: _emit_silence_events(
                device_key, span_pdfs, state, silence_ms
            ),
            outputStructType=_EVENT_SCHEMA_TEMPLATE.format("long"),
            stateStructType="last_seen long, reported boolean",
            outputMode="append",
            timeoutConf=GroupStateTimeout.EventTimeTimeout,
        )
        .withColumns(
            {name: timestamp_millis(name) for name in ("last_seen", "event_at")}
        )
    )
    job_checkpoint = f"{checkpoint}/silence"
    options = {"path": f"{sink}/silences"}
    return [
        SinkJob(
            "silence",
            events_df,
            job_checkpoint,
            "parquet",
            options,
            settings=ROCKSDB_STATE_CONFIG,
        )
    ]


def device_silence_alerts_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **job_options
) -> DataFrame:
    """Return an event each time a device goes silent (ten minutes by default) or resumes."""
    sink = replay(
        spark,
        MEASUREMENTS,
        data_dir,
        output_dir,
        functools.partial(silence_jobs, **job_options),
    )
    return spark.read.schema(_EVENT_SCHEMA_TEMPLATE.format("timestamp")).parquet(
        f"{sink}/silences"
    )


def _build_arrival_spans(measurements: DataFrame, silence_ms: int) -> DataFrame:
    """Return each device's `first` and `last` arrival in time buckets too short to hide a silence."""

    def aggregate_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = pa.table(batch).group_by([*DEVICE_KEY, "cell"], use_threads=False)
            spans = buckets.aggregate([("at", "min"), ("at", "max")]).drop_columns(
                "cell"
            )
            yield from spans.rename_columns(
                {"at_min": "first", "at_max": "last"}
            ).to_batches()

    arrival_ms = unix_millis("arrived_at")
    arrivals_df = measurements.select(
        *DEVICE_KEY,
        period_index(arrival_ms, silence_ms).alias("cell"),
        arrival_ms.alias("at"),
    )
    schema = "customer_id string, device_id string, first long, last long"
    return arrivals_df.dropna(subset="at").mapInArrow(aggregate_spans, schema)


def _emit_silence_events(
    device_key: tuple,
    span_pdfs: Iterator[pd.DataFrame],
    state: GroupState,
    silence_ms: int,
) -> Iterator[pd.DataFrame]:
    """Update one device's state and yield its events. Called on new spans or on timeout."""
    (last_seen, is_reported), events = state.getOption or (None, False), []
    if state.hasTimedOut:
        events.append((*device_key, SILENT, last_seen, last_seen + silence_ms))
        is_reported = True
    for span_start, span_end in sorted(
        {span for pdf in span_pdfs for span in zip(pdf["first"], pdf["last"])}
    ):
        if last_seen is not None and span_end <= last_seen:
            continue
        if last_seen is not None and (
            is_reported or span_start - last_seen >= silence_ms
        ):
            if not is_reported:
                events.append((*device_key, SILENT, last_seen, last_seen + silence_ms))
            events.append(
                (
                    *device_key,
                    RESUMED,
                    last_seen,
                    span_start if span_start > last_seen else span_end,
                )
            )
        last_seen, is_reported = span_end, False
    state.update((last_seen, is_reported))
    if not is_reported:
        state.setTimeoutTimestamp(
            max(last_seen + silence_ms, state.getCurrentWatermarkMs(), 1)
        )
    if events:
        yield pd.DataFrame(
            events, columns=[*DEVICE_KEY, "event", "last_seen", "event_at"]
        )
