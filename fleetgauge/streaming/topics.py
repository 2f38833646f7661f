"""Consumers for the tier topics. They accept any stream with the `topic_records` schema."""

from __future__ import annotations

import functools
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    struct,
    to_json,
    unix_millis,
    when,
)

from fleetgauge.functions.text import format_alert_message
from fleetgauge.operators.lateness import DEFAULT_LATENESS_POLICY, last_expired_window
from fleetgauge.operators.messages import decode_messages, is_sound
from fleetgauge.operators.outliers import find_outliers
from fleetgauge.operators.tiers import TOPICS
from fleetgauge.sources.logs import read_log_stream, read_log
from fleetgauge.sources.merged import Table
from fleetgauge.sources.outputs import read_table
from fleetgauge.sources.scratch import materialize
from fleetgauge.sources.tables import (
    DEVICE_KEY,
    MEASUREMENT_FIELDS,
    RECORD_KEY,
    TOPIC_RECORDS,
)
from fleetgauge.streaming.detection import timed_rows
from fleetgauge.streaming.replay import replay
from fleetgauge.streaming.runner import MicroBatch, SinkJob, StepJob, StreamJob
from fleetgauge.streaming.stages import close_windows

DEAD_LETTER_COLUMNS = (*RECORD_KEY, "appended_at", "reason", "msg_key", "msg_value")
VALID_RECORD_COLUMNS = (*RECORD_KEY, "appended_at", "msg_key", *MEASUREMENT_FIELDS)

OTHER_TOPICS = "*"
ALL_TOPICS = (*TOPICS, OTHER_TOPICS)

OUTPUT_TOPIC = "anomalies"
_ANOMALY_SCHEMA = (
    "topic string, partition_no bigint, offset_no bigint, msg_key string, "
    "window_start timestamp, reading double, z double, message string"
)


def dead_letter_jobs(records: DataFrame, sink: str, checkpoint: str) -> list[StepJob]:
    """Build the job that routes valid records to `sound` and invalid ones to `dead_letters`.

    Malformed messages never fail the job. Writes are idempotent, however late a record is re-read.
    """
    spark = records.sparkSession
    valid_table = Table(spark, f"{sink}/sound", timed_by="appended_at")
    dlq_table = Table(spark, f"{sink}/dead_letters", timed_by="appended_at")

    def step(batch: MicroBatch) -> None:
        valid_df = _decode_and_route_dead_letters(batch, dlq_table)
        batch.later(lambda: valid_table.insert_new(valid_df.distinct(), RECORD_KEY))

    return [
        StepJob(
            "dead-letters", records, f"{checkpoint}/dead-letters", step, "appended_at"
        )
    ]


def _decode_and_route_dead_letters(batch: MicroBatch, dlq_table: Table) -> DataFrame:
    """Return the valid decoded records and dead-letter the rest with a reason and raw payload."""
    decoded_df = decode_messages(batch.rows).select(
        *VALID_RECORD_COLUMNS,
        "reason",
        when(~is_sound(), col("msg_value")).alias("msg_value"),
    )
    if not (batch.final and dlq_table.version):
        decoded_df = materialize(decoded_df)
        invalid_df = (
            decoded_df.filter(~is_sound()).select(*DEAD_LETTER_COLUMNS).distinct()
        )
        batch.later(lambda: dlq_table.insert_new(invalid_df, RECORD_KEY))
    return decoded_df.filter(is_sound()).select(*VALID_RECORD_COLUMNS)


def topic_dead_letters_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return deduplicated invalid topic records, with the first failed rule as `reason`."""
    sink = replay(spark, TOPIC_RECORDS, data_dir, output_dir, dead_letter_jobs)
    return read_table(spark, f"{sink}/dead_letters")


def tier_topic_jobs(
    records: DataFrame,
    sink: str,
    checkpoint: str,
    *,
    topics: Sequence[str] = ALL_TOPICS,
) -> list[StepJob]:
    """Build one detection job per topic, each with its own state, watermark and progress.

    `OTHER_TOPICS` adds a single catch-all job for topics in neither `topics` nor `TOPICS`. Each
    job writes a table under `dead_letters`, a log under `too_late`, and a log under `anomalies`,
    where `msg_key` identifies the device.
    """

    def build_consumer(topic: str) -> StepJob:
        name = f"topic-{quote(topic, safe='').replace('%', '+')}"
        dlq_table = Table(
            records.sparkSession, f"{sink}/dead_letters/{name}", "appended_at"
        )

        def step(batch: MicroBatch) -> None:
            valid_df = _decode_and_route_dead_letters(batch, dlq_table)
            timed_df, watermark = timed_rows(batch, valid_df, TOPIC_RECORDS.order)
            last_closed = last_expired_window(
                watermark, DEFAULT_LATENESS_POLICY.closing_seconds
            )
            finalized_df = close_windows(
                batch, timed_df, last_closed, f"{sink}/too_late/{name}"
            )
            anomalies_df = find_outliers(finalized_df).select(
                *(*RECORD_KEY, *DEVICE_KEY, "window_start", "reading", "z"),
                *("msg_key", format_alert_message().alias("message")),
            )
            batch.emit(f"{sink}/anomalies/{name}", anomalies_df)

        is_unassigned = ~col("topic").isin(*{*TOPICS, *topics} - {OTHER_TOPICS})
        source_df = records.filter(
            is_unassigned if topic == OTHER_TOPICS else col("topic") == topic
        )
        return StepJob(
            name,
            source_df,
            f"{checkpoint}/{name}",
            step,
            "appended_at",
            holds_windows=True,
        )

    return [build_consumer(topic) for topic in topics]


def tier_topic_anomalies_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topics: Sequence[str] = ALL_TOPICS,
) -> DataFrame:
    """Return the anomalies detected by the per-tier jobs, processing each topic independently."""
    build_jobs = functools.partial(tier_topic_jobs, topics=topics)
    sink = replay(spark, TOPIC_RECORDS, data_dir, output_dir, build_jobs)
    return read_log(spark, f"{sink}/anomalies").drop("msg_key", "message")


def publishing_jobs(
    records: DataFrame,
    sink: str,
    checkpoint: str,
    *,
    topics: Sequence[str] = ALL_TOPICS,
) -> list[StreamJob]:
    """Build the per-tier jobs and a publisher that serializes their anomalies as keyed messages.

    Spark's file sink appends each message to the `outbox` directory exactly once. Messages are
    keyed by device and have a deterministic `message_id`, also included in the value. The
    downstream broker assigns partitions and offsets, and its consumers deduplicate on that ID.
    """
    message_id = concat_ws("/", *RECORD_KEY)
    payload = struct(
        message_id.alias("id"),
        unix_millis("window_start").alias("windowStart"),
        "reading",
        F.round("z", 6).alias("z"),
        "message",
    )
    messages_df = read_log_stream(
        records.sparkSession, f"{sink}/anomalies", _ANOMALY_SCHEMA
    ).select(
        lit(OUTPUT_TOPIC).alias("topic"),
        message_id.alias("message_id"),
        "msg_key",
        to_json(payload).alias("msg_value"),
    )
    checkpoint_dir = f"{checkpoint}/publisher"
    sink_options = {"path": f"{sink}/outbox"}
    publisher = SinkJob(
        "publisher", messages_df, checkpoint_dir, "parquet", sink_options, stage=1
    )
    return [*tier_topic_jobs(records, sink, checkpoint, topics=topics), publisher]


def broker_exactly_once_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topics: Sequence[str] = ALL_TOPICS,
) -> DataFrame:
    """Return the outbox messages for the anomalies topic, written exactly once despite crashes."""
    build_jobs = functools.partial(publishing_jobs, topics=topics)
    sink = replay(spark, TOPIC_RECORDS, data_dir, output_dir, build_jobs)
    return spark.read.parquet(f"{sink}/outbox")
