"""Sink jobs that tail another job's log and forward it to the console or to Kafka."""

from __future__ import annotations

from pyspark.sql import SparkSession

from fleetgauge.sources.kafka import to_kafka_rows
from fleetgauge.sources.logs import read_log_stream
from fleetgauge.streaming.runner import MicroBatch, SinkJob, StepJob

# These sink jobs run after their upstream jobs.
_LAST_STAGE = 9


def build_console_job(spark: SparkSession, log_path: str, checkpoint: str) -> StepJob:
    """Build a job that prints a log's new alerts, one partition at a time, for manual inspection."""

    def print_batch(batch: MicroBatch) -> None:
        for row in batch.rows.toLocalIterator():
            print(row.message, flush=True)

    alerts_df = read_log_stream(spark, log_path, "message string")
    return StepJob(
        "print", alerts_df, f"{checkpoint}/print", print_batch, stage=_LAST_STAGE
    )


def build_kafka_sink_job(
    spark: SparkSession, log_path: str, checkpoint: str, bootstrap_servers: str
) -> SinkJob:
    """Build a job that publishes a log's messages to their Kafka topics.

    Spark's Kafka sink is at-least-once and may resend a message after a crash. Every message has a
    stable id that consumers use to deduplicate.
    """
    messages_df = read_log_stream(
        spark, log_path, "topic string, msg_key string, msg_value string"
    )
    return SinkJob(
        "forward",
        to_kafka_rows(messages_df),
        f"{checkpoint}/forward",
        "kafka",
        {"kafka.bootstrap.servers": bootstrap_servers},
        stage=_LAST_STAGE,
    )
