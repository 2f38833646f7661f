"""Publishing, decoding and auditing of tier topics, and replay store maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    timestamp_millis,
    when,
    zeroifnull,
)

from fleetgauge.functions.clock import HOUR, floor_millis, epoch_hour
from fleetgauge.functions.text import device_key, format_measurement
from fleetgauge.operators.duplicates import get_first_deliveries
from fleetgauge.operators.frames import join_summary, union_by_name
from fleetgauge.operators.messages import (
    decode_messages,
    is_sound,
    with_message,
    with_shape,
)
from fleetgauge.operators.ordered import latest, with_running_aggregates
from fleetgauge.operators.tiers import TOPICS, tier_topic, with_tier
from fleetgauge.sources.outputs import Outputs
from fleetgauge.sources.scratch import job, materialize, report
from fleetgauge.sources.tables import (
    DEVICE_KEY,
    MEASUREMENTS,
    PARTITION_KEY,
    RECORD_KEY,
    TIER_CATALOG,
    TOPIC_RECORDS,
)

RETAINED_HOURS = 3


@job
def publish_tier_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serialize each delivery as a keyed message and append it to its tenant's tier topic.

    Writes one table per topic. Deliveries already published to any topic are skipped, so reruns
    are idempotent even if the tenant has since changed tier.
    """
    outputs = Outputs(spark, output_dir)
    unpublished = outputs.not_yet_in(
        TOPICS, MEASUREMENTS.read(spark, data_dir), ["delivery_id"]
    )
    catalog = TIER_CATALOG.read(spark, data_dir)
    routed = with_tier(unpublished, catalog).withColumn("topic", tier_topic())
    columns_by_topic = dict.fromkeys(
        TOPICS, ["delivery_id", "topic", "msg_key", "msg_value"]
    )
    return union_by_name(
        *outputs.split(
            with_message(routed), col("topic"), columns_by_topic, append=True
        )
    )


@job
def decode_topic_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode topic messages of all schema versions into one typed table.

    Columns missing from a version are null or take their default. New records are appended to the
    table `decoded`, where columns added later read as null for older rows. Records that match no
    schema version are quarantined in `unusable` with their raw key and value.
    """
    outputs = Outputs(spark, output_dir)
    records = TOPIC_RECORDS.read(spark, data_dir).distinct()
    new_records = outputs.not_yet_in(["decoded", "unusable"], records, RECORD_KEY)
    messages = decode_messages(new_records, newest_version=3)
    decoded_columns = [
        name for name in messages.columns if name not in (*records.columns, "reason")
    ]
    decoded, _ = outputs.split(
        messages,
        when(is_sound(), "decoded").otherwise("unusable"),
        {
            "decoded": [*RECORD_KEY, *decoded_columns],
            "unusable": [*records.columns, "reason"],
        },
        append=True,
    )
    return decoded


def payload_shape_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track schema drift by summarizing each topic's payload shapes (sets of field names).

    Returns record and producer counts and the first and last time each shape was seen. A new shape
    at the start of a dead-letter spike points to the producers that caused it.
    """
    return (
        with_shape(TOPIC_RECORDS.read(spark, data_dir))
        .drop("msg_value")
        .distinct()
        .groupBy("topic", "shape")
        .agg(
            count("*").alias("records"),
            count_distinct("msg_key").alias("producers"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
    )


@report
def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each topic partition for duplicate reads, offset gaps and load skew."""
    offset_counts = materialize(
        TOPIC_RECORDS.read(spark, data_dir).groupBy(*RECORD_KEY).count()
    )
    gap_size = zeroifnull(col("offset_no") - col("previous") - 1)
    partition_stats = materialize(
        with_running_aggregates(
            offset_counts,
            PARTITION_KEY,
            ["offset_no"],
            previous=latest(col("offset_no")),
        )
        .groupBy(*PARTITION_KEY)
        .agg(
            count("*").alias("records"),
            F.sum(col("count") - 1).alias("rereads"),
            F.min("offset_no").alias("first_offset"),
            F.max("offset_no").alias("last_offset"),
            count_if(gap_size > 0).alias("gaps"),
            F.sum(gap_size).alias("missing"),
            F.max(gap_size).alias("largest_gap"),
        )
    )
    topic_averages = partition_stats.groupBy("topic").agg(
        avg("records").alias("even_load")
    )
    return join_summary(partition_stats, topic_averages, ["topic"]).select(
        *partition_stats.columns,
        (col("records") / col("even_load")).alias("load_ratio"),
    )


@job
def replay_store_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    retained_hours: int = RETAINED_HOURS,
) -> DataFrame:
    """Append new records to `replay_store`, purge expired hours and return the retained rows.

    Records are deduplicated by device and uuid. Retention is relative to the latest hour in the
    store, not to wall-clock time. Records from expired hours are not reloaded.
    """
    dedup_key = [*DEVICE_KEY, "uuid"]
    store = Outputs(spark, output_dir).table("replay_store", timed_by="ingest_hour")
    ingest_hour = floor_millis("api_ingest_ts", HOUR).alias("ingest_hour")
    records = get_first_deliveries(MEASUREMENTS.read(spark, data_dir)).select(
        *dedup_key, "ts", "api_ingest_ts", "reading", ingest_hour
    )
    if store.periods:
        unexpired = records.filter(
            epoch_hour("ingest_hour") > max(store.periods) - retained_hours
        )
        records = unexpired.join(store.read(), dedup_key, "left_anti")
    latest_hour = max(store.append(records).periods, default=0)
    return store.purge(
        {hour for hour in store.periods if hour <= latest_hour - retained_hours}
    ).read()


@job
def render_measurements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every delivery as a readable log line, with its device key and event time.

    Each run overwrites the UTF-8 text files in the `lines` directory.
    """
    rendered = MEASUREMENTS.read(spark, data_dir).select(
        "delivery_id",
        device_key().alias("device_key"),
        timestamp_millis("api_ingest_ts").alias("event_time"),
        format_measurement().alias("line"),
    )
    Outputs(spark, output_dir).export_text("lines", rendered.select("line"))
    return rendered
