"""Sessionize device activity into periods separated by an inactivity gap.

Each session counts its distinct UUIDs, regardless of late or duplicate arrivals, and a late row can
merge two sessions. To avoid rescanning a session's history, the state store tracks each UUID's
*origin*: its event time when first processed. Origin counts are additive, so only *orphans*, UUIDs
seen outside their origin's session, need to be stored and counted separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    current_timestamp,
    explode,
    sequence,
    struct,
    timestamp_millis,
    unix_millis,
    when,
    zeroifnull,
)

from fleetgauge.functions.clock import HOUR, SECOND, period_index
from fleetgauge.operators.frames import join_lookup, join_summary, union_by_name
from fleetgauge.sources.merged import Table
from fleetgauge.sources.outputs import read_table
from fleetgauge.sources.scratch import materialize, create_scratch_location
from fleetgauge.sources.tables import DEVICE_KEY, MEASUREMENTS
from fleetgauge.streaming.replay import replay
from fleetgauge.streaming.runner import ROCKSDB_STATE_CONFIG, MicroBatch, StepJob

# Inactivity gap that ends a device's session.
SESSION_GAP_MS = 15 * SECOND

_UUID_KEY = ("uuid", *DEVICE_KEY)
_SESSION_KEY = [*DEVICE_KEY, "first"]


def activity_jobs(
    measurements: DataFrame,
    sink: str,
    checkpoint: str,
    *,
    idle_ms: int = SESSION_GAP_MS,
) -> list[StepJob]:
    """Build the job that incrementally updates the `stretches` session table.

    Each batch reads only sessions that end near or after its earliest event time.
    """
    spark = measurements.sparkSession
    session_table = Table(spark, f"{sink}/stretches", timed_by="ended_at")
    orphan_table = Table(spark, f"{sink}/strays", timed_by="seen_at")

    def process_batch(batch: MicroBatch) -> None:
        # A stateful query's SparkSession does not split skewed keys, so reload in the job's own.
        location = create_scratch_location(spark)
        batch.rows.write.parquet(location)
        df = spark.read.schema(batch.rows.schema).parquet(location)
        min_event_ms = df.agg(F.min("seen")).first()[0]
        if session_table.has_batch(batch.name) or (
            min_event_ms is None and session_table.version
        ):
            return
        spans_df = _build_activity_spans(df, idle_ms)
        unchanged_dfs = []
        hours = {
            hour
            for hour in session_table.periods
            if hour >= (min_event_ms - idle_ms) // HOUR
        }
        if hours:
            affected_df, unaffected_df = _split_affected_sessions(
                session_table.read(hours), spans_df, idle_ms
            )
            spans_df = union_by_name(spans_df, affected_df)
            unchanged_dfs = [unaffected_df]
        merged_df = materialize(_merge_spans(spans_df, idle_ms))
        updated_df = merged_df.join(
            _upsert_and_count_orphans(batch, df, merged_df, orphan_table),
            _SESSION_KEY,
            "left",
        ).select(
            *DEVICE_KEY,
            timestamp_millis("first").alias("started_at"),
            timestamp_millis("last").alias("ended_at"),
            (col("origins") + zeroifnull("strays")).alias("readings"),
            "origins",
        )
        session_table.replace(
            union_by_name(updated_df, *unchanged_dfs), hours, batch.name
        )

    source_df = _track_uuid_origins(measurements)
    checkpoint_dir = f"{checkpoint}/activity"
    return [
        StepJob(
            "activity",
            source_df,
            checkpoint_dir,
            process_batch,
            output_mode="update",
            settings=ROCKSDB_STATE_CONFIG,
        )
    ]


def device_activity_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each device's activity sessions, separated by gaps of at least 15 seconds."""
    sink = replay(spark, MEASUREMENTS, data_dir, output_dir, activity_jobs)
    return read_table(spark, f"{sink}/stretches").drop("origins")


def _track_uuid_origins(measurements: DataFrame) -> DataFrame:
    """Emit each row's event time (`seen`), plus an `origin` and `new` flag per UUID in the batch.

    State is keyed by UUID, so a hot device is distributed across all tasks.
    """
    events_df = measurements.select(*_UUID_KEY, col("api_ingest_ts").alias("seen"))
    # Spark evaluates this timestamp once per micro-batch and reuses it on retry.
    batch_time = current_timestamp()
    timestamped_df = events_df.withColumn("read_at", batch_time)
    origins_df = timestamped_df.groupBy(*_UUID_KEY).agg(
        F.min(struct("read_at", "seen")).alias("earliest")
    )
    is_new = (col("earliest.read_at") == batch_time).alias("new")
    return union_by_name(
        events_df,
        origins_df.select(*_UUID_KEY, col("earliest.seen").alias("origin"), is_new),
    )


def _build_activity_spans(df: DataFrame, idle_ms: int) -> DataFrame:
    """Compute the time range and count of new origins per device and `idle_ms` time bucket.

    Rows in the same bucket always belong to the same session, so only buckets need sorting. The
    number of buckets per device and minute is bounded regardless of event volume.
    """
    event_time = coalesce("seen", "origin")
    buckets = df.groupBy(*DEVICE_KEY, period_index(event_time, idle_ms).alias("cell"))
    bounds = F.min(event_time).alias("first"), F.max(event_time).alias("last")
    return buckets.agg(*bounds, count_if("new").alias("origins")).drop("cell")


def _split_affected_sessions(
    sessions_df: DataFrame, spans_df: DataFrame, idle_ms: int
) -> tuple[DataFrame, DataFrame]:
    """Return the sessions that may merge with new spans (as spans) and the rest (unchanged)."""
    bounds_df = spans_df.groupBy(*DEVICE_KEY).agg(
        F.min("first").alias("low"), F.max("last").alias("high")
    )
    start_ms = unix_millis("started_at")
    end_ms = unix_millis("ended_at")
    is_affected = (end_ms > col("low") - idle_ms) & (start_ms < col("high") + idle_ms)
    joined_df = join_summary(sessions_df, bounds_df, DEVICE_KEY, "left")
    return (
        joined_df.filter(is_affected).select(
            *DEVICE_KEY, start_ms.alias("first"), end_ms.alias("last"), "origins"
        ),
        joined_df.filter(~is_affected.eqNullSafe(True)).drop("low", "high"),
    )


def _merge_spans(spans_df: DataFrame, idle_ms: int) -> DataFrame:
    """Merge each device's spans that overlap or are less than `idle_ms` apart."""
    window = Window.partitionBy(*DEVICE_KEY).orderBy("first")
    prev_max_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    session_start = when(
        ~(col("first") - prev_max_end < idle_ms).eqNullSafe(True), col("first")
    )
    return (
        spans_df.withColumn("first", F.max(session_start).over(window))
        .groupBy(*_SESSION_KEY)
        .agg(F.max("last").alias("last"), F.sum("origins").alias("origins"))
    )


def _upsert_and_count_orphans(
    batch: MicroBatch, df: DataFrame, spans_df: DataFrame, orphan_table: Table
) -> DataFrame:
    """Append the batch's orphans to the `strays` table and count distinct orphans per session."""
    if orphan_table.version:
        start_ms = spans_df.agg(F.min("first")).first()[0] or 0
        existing_dfs = [
            orphan_table.read(
                {hour for hour in orphan_table.periods if hour >= start_ms // HOUR}
            )
        ]
    else:
        existing_dfs = []
    hours = explode(sequence(period_index("first", HOUR), period_index("last", HOUR)))
    hourly_spans_df = materialize(
        spans_df.select(*_SESSION_KEY, "last", hours.alias("hour"))
    )

    def find_orphans(events_df: DataFrame) -> DataFrame:
        """Join events to their sessions and keep those whose origin is outside the session.

        Sessions only grow, so an event in its origin's session can never become an orphan.
        """
        event_ms = unix_millis("seen_at")
        bounds = (col("first"), col("last"))
        bucketed_df = events_df.withColumn("hour", period_index(event_ms, HOUR))
        joined_df = join_lookup(bucketed_df, hourly_spans_df, ["hour", *DEVICE_KEY])
        return joined_df.filter(
            event_ms.between(*bounds) & ~col("origin").between(*bounds)
        )

    origins_df = df.select(*_UUID_KEY, "origin").filter("origin IS NOT NULL")
    candidates_df = join_lookup(
        df.select(*_UUID_KEY, "seen"), origins_df, _UUID_KEY
    ).filter("seen <> origin")
    columns = [*_UUID_KEY, "origin", timestamp_millis("seen").alias("seen_at")]
    new_orphans_df = materialize(
        find_orphans(materialize(candidates_df.select(*columns)))
    )
    if not new_orphans_df.isEmpty():
        orphan_table.append(
            new_orphans_df.select(*_UUID_KEY, "origin", "seen_at"), batch.name
        )
    all_orphans_df = union_by_name(new_orphans_df, *map(find_orphans, existing_dfs))
    return all_orphans_df.groupBy(*_SESSION_KEY).agg(
        count_distinct("uuid").alias("strays")
    )
