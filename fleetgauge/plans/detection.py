"""Batch anomaly detection: the backfill job and its variants.

An anomaly is a reading more than three population standard deviations from the mean for its
device and minute. Unlike the streaming jobs, these jobs include all late-arriving rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from fleetgauge.functions.clock import SECOND, add_millis
from fleetgauge.functions.text import format_alert_message
from fleetgauge.operators.duplicates import drop_duplicates, get_first_deliveries
from fleetgauge.operators.frames import aggregate_to_rows, union_by_name
from fleetgauge.operators.lateness import DEFAULT_LATENESS_POLICY
from fleetgauge.operators.messages import decode_messages, is_sound
from fleetgauge.operators.outliers import (
    DEVICE_WINDOW,
    SIGMA_LIMIT,
    OUTLIER_INPUT_COLUMNS,
    WINDOW_MS,
    clip_outliers,
    exceeds_limit,
    find_outliers,
    with_z_scores,
    with_window,
)
from fleetgauge.operators.profiles import with_profile
from fleetgauge.operators.stuck import is_stuck, with_repeats
from fleetgauge.sources.merged import Table
from fleetgauge.sources.outputs import Outputs
from fleetgauge.sources.scratch import job, materialize, report
from fleetgauge.sources.tables import (
    DEVICE_KEY,
    DEVICE_PROFILES,
    EVENTS,
    MEASUREMENTS,
    RECORD_KEY,
    TOPIC_RECORDS,
)

ANOMALY_KEY = (*DEVICE_KEY, "window_start", "uuid")


@job
def detect_anomalies_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    sigma_limit: float = SIGMA_LIMIT,
    window_seconds: int = WINDOW_MS // SECOND,
) -> DataFrame:
    """Run the backfill: deduplicate stored measurements and detect anomalies.

    Writes the `anomalies` table, overwriting it on each run.
    """
    deduplicated_df = _read_deduplicated_readings(
        spark, data_dir, "delivery_id", "uuid", "ts"
    )
    windowed_df = with_window(deduplicated_df, window_seconds * SECOND)
    anomalies_df = find_outliers(windowed_df, limit=sigma_limit).select(
        *("delivery_id", "uuid", *DEVICE_KEY, "window_start", "ts", "reading"),
        *("n", "mean", "stddev", "z", format_alert_message().alias("message")),
    )
    return Outputs(spark, output_dir).store("anomalies", anomalies_df)


@report
def sliding_window_anomalies(
    spark: SparkSession, data_dir: str, *, slide_seconds: int = 30
) -> DataFrame:
    """Detect anomalies in sliding windows to avoid missing those near window boundaries.

    A delivery appears once for each window in which it is an anomaly.
    """
    deduplicated_df = _read_deduplicated_readings(spark, data_dir, "delivery_id")
    return find_outliers(
        with_window(deduplicated_df, slide_ms=slide_seconds * SECOND)
    ).select("delivery_id", "window_start", *DEVICE_KEY, "reading", "n", "z")


@report
def min_count_anomalies(
    spark: SparkSession, data_dir: str, *, min_count: int = 30
) -> DataFrame:
    """Detect anomalies in windows of at least `min_count` rows to avoid startup false positives."""
    windowed_df = with_window(
        _read_deduplicated_readings(spark, data_dir, "delivery_id")
    )
    return find_outliers(windowed_df, min_count=min_count).select(
        "delivery_id", *DEVICE_KEY, "window_start", "reading", "n", "z"
    )


@job
def anomalies_after_stuck_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect anomalies after filtering out stuck readings, which would reduce a window's variance.

    Keeps the first nine readings of each run. Writes the `stuck` and `anomalies` tables.
    """
    deduplicated_df = drop_duplicates(MEASUREMENTS.read(spark, data_dir))
    run_positions_df = materialize(
        with_repeats(deduplicated_df).select(*deduplicated_df.columns, "run_position")
    )
    outputs = Outputs(spark, output_dir)
    outputs.store("stuck", run_positions_df.filter(is_stuck()))
    return outputs.store(
        "anomalies",
        find_outliers(with_window(run_positions_df.filter(~is_stuck()))).select(
            "delivery_id", *DEVICE_KEY, "window_start", "reading", "n", "z"
        ),
    )


@report
def reading_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's z-score and window statistics for threshold tuning."""
    readings_df = _read_windowed_readings(spark, data_dir)
    z = when(col("z") < 1e-9, 0.0).otherwise(col("z"))
    return with_z_scores(readings_df).select(
        "delivery_id", "window_start", "n", "mean", "stddev", z.alias("z")
    )


@report
def sigma_limit_tuning(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Sequence[float] = (2.5, 3, 3.5, 4, 5, 6),
) -> DataFrame:
    """Count the `anomalies` and affected `devices` for each candidate z-score threshold."""
    candidates_df = find_outliers(
        with_window(_read_deduplicated_readings(spark, data_dir)), limit=min(limits)
    )
    counts_per_limit = (count_if(exceeds_limit(col("z"), limit)) for limit in limits)
    device_counts_df = candidates_df.groupBy(*DEVICE_KEY).agg(
        array(*counts_per_limit).alias("anomalies")
    )
    metrics_per_limit = (
        struct(
            lit(float(limit)).alias("sigma_limit"),
            zeroifnull(F.sum(col("anomalies")[index])).alias("anomalies"),
            count_if(col("anomalies")[index] > 0).alias("devices"),
        )
        for index, limit in enumerate(limits)
    )
    return aggregate_to_rows(device_counts_df, metrics_per_limit)


@report
def sigma_clipping_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers, including those masked by larger spikes, using iterative sigma clipping."""
    return clip_outliers(_read_windowed_readings(spark, data_dir)).select(
        "delivery_id", *DEVICE_KEY, "window_start", "reading", "clip_round", "z"
    )


def _read_deduplicated_readings(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    return drop_duplicates(
        MEASUREMENTS.read(spark, data_dir), keep=[*OUTLIER_INPUT_COLUMNS, *extra_cols]
    )


def _read_windowed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    readings_df = get_first_deliveries(MEASUREMENTS.read(spark, data_dir).drop("ts"))
    return materialize(
        with_window(readings_df).select(
            "delivery_id", *DEVICE_WINDOW, "window_start", "reading"
        )
    )


@job
def anomaly_sink_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the anomalies from each window's first firing, then upsert corrections for late data.

    The final `state` in the keyed `anomalies` table is `confirmed`, `added` or `retracted`.
    """
    windowed_df = with_window(
        _read_deduplicated_readings(spark, data_dir, "uuid", "arrived_at")
    )
    watermark_delay_ms = DEFAULT_LATENESS_POLICY.out_of_order_seconds * SECOND
    first_firing = add_millis("window_start", WINDOW_MS + watermark_delay_ms)
    table = Outputs(spark, output_dir).table("anomalies", timed_by="window_start")
    early_anomalies_df = _find_keyed_anomalies(
        windowed_df.filter(col("arrived_at") < first_firing)
    )
    table.insert_new(
        early_anomalies_df.select(*ANOMALY_KEY, lit("early").alias("state"), "z"),
        ANOMALY_KEY,
    )
    return merge_corrections(table, windowed_df)


def merge_corrections(table: Table, readings_df: DataFrame) -> DataFrame:
    """Idempotently reconcile a keyed anomaly table with anomalies recomputed from `readings_df`.

    `readings_df` must contain all rows of the windows it covers. Other windows are left unchanged.
    """
    windows_df = materialize(readings_df.select(*DEVICE_KEY, "window_start").distinct())
    affected_hours = table.periods_of(windows_df)
    existing_df = table.read(affected_hours)
    affected_df = existing_df.join(windows_df, windows_df.columns, "left_semi")
    early_anomalies_df = affected_df.filter("state != 'added'").select(
        *ANOMALY_KEY, col("z").alias("early_z")
    )
    state = (
        when(col("early_z").isNull(), "added")
        .when(col("z").isNull(), "retracted")
        .otherwise("confirmed")
    )
    reconciled_df = early_anomalies_df.join(
        _find_keyed_anomalies(readings_df), list(ANOMALY_KEY), "full"
    ).select(*ANOMALY_KEY, state.alias("state"), coalesce("z", "early_z").alias("z"))
    unaffected_df = existing_df.join(windows_df, windows_df.columns, "left_anti")
    return table.replace(
        union_by_name(reconciled_df, unaffected_df), affected_hours
    ).read()


def _find_keyed_anomalies(df: DataFrame) -> DataFrame:
    return find_outliers(df).groupBy(*ANOMALY_KEY).agg(F.max("z").alias("z"))


@report
def generic_device_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers for any sensor using the valid range and threshold of its device type.

    The device type is read from each topic message. Out-of-range readings are filtered out first.
    """
    order_by = ["appended_at", *RECORD_KEY]
    messages_df = decode_messages(TOPIC_RECORDS.read(spark, data_dir)).filter(
        is_sound()
    )
    readings_df = get_first_deliveries(
        messages_df.select(
            *order_by, *DEVICE_KEY, "uuid", "device_type", "api_ingest_ts", "reading"
        ),
        order_by,
    )
    valid_df = with_profile(readings_df, DEVICE_PROFILES.read(spark, data_dir)).filter(
        col("reading").between(col("min_valid"), col("max_valid"))
    )
    # Wrap the device type in a struct to make the join null-safe.
    windowed_df = materialize(with_window(valid_df).drop(*order_by)).withColumn(
        "kind", struct("device_type")
    )
    return find_outliers(
        windowed_df, [*DEVICE_WINDOW, "kind", "sigma_limit"], col("sigma_limit")
    ).select(
        *DEVICE_KEY,
        "uuid",
        "device_type",
        "window_start",
        "reading",
        "sigma_limit",
        "z",
    )


@report
def event_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect z-score outliers in event values, grouped by event type and day."""
    events_df = materialize(
        EVENTS.read(spark, data_dir)
        .select("event_id", "event_type", "ts", col("value").alias("reading"))
        .dropna()
        .filter(F.abs("reading") < float("inf"))
        .distinct()
        .withColumn("event_day", col("ts").cast("date"))
    )
    return find_outliers(events_df, ["event_day", "event_type"]).select(
        "event_id", "event_type", "event_day", "reading", "n", "z"
    )
