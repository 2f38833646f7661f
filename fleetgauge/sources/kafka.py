"""Kafka source and sink helpers for the topic jobs. Requires the spark-sql-kafka connector."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


def to_topic_records(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the `topic_records` schema."""
    return kafka_df.select(
        "topic",
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("offset_no"),
        col("timestamp").alias("appended_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )


def to_kafka_rows(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by the Kafka sink."""
    return messages_df.select("topic", "msg_key", "msg_value").toDF(
        "topic", "key", "value"
    )


def read_topic_stream(
    spark: SparkSession, servers: str, topics: Sequence[str]
) -> DataFrame:
    """Stream committed records from `topics`, starting at the earliest offsets."""
    reader = spark.readStream.format("kafka").options(
        **{
            "kafka.bootstrap.servers": servers,
            "kafka.isolation.level": "read_committed",
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
        }
    )
    return to_topic_records(reader.load())
