"""Device-level reports: stuck sensors, out-of-range readings, clock skew and key collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    try_subtract,
    when,
)

from fleetgauge.functions.clock import floor_div
from fleetgauge.functions.text import device_key
from fleetgauge.operators.duplicates import get_first_deliveries
from fleetgauge.operators.frames import join_summary, union_by_name
from fleetgauge.operators.ordered import (
    latest,
    values_at_ranks,
    with_running_aggregates,
)
from fleetgauge.operators.profiles import get_latest_registrations, with_profile
from fleetgauge.operators.stuck import STUCK_AFTER, stuck_runs
from fleetgauge.sources.outputs import Outputs
from fleetgauge.sources.scratch import job, materialize, report, run_concurrently
from fleetgauge.sources.tables import DEVICE_KEY, DEVICE_PROFILES, DEVICES, MEASUREMENTS


@report
def stuck_sensor_runs(
    spark: SparkSession, data_dir: str, *, stuck_after: int = STUCK_AFTER
) -> DataFrame:
    """List each device's runs of identical readings, marking unfinished runs as `ongoing`."""
    readings_df = get_first_deliveries(MEASUREMENTS.read(spark, data_dir).drop("ts"))
    return stuck_runs(materialize(readings_df.drop("uuid", "arrived_at")), stuck_after)


@job
def device_profile_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each delivery against the valid range for its device's registered type.

    The `verdict` is `below`, `above` or `ok`. Out-of-range rows are written to `quarantine` with
    all their columns. For valid rows, only the validation results are written to `plausible`.
    """
    registrations_df = get_latest_registrations(DEVICES.read(spark, data_dir))
    measurements_df = MEASUREMENTS.read(spark, data_dir)
    enriched_df = join_summary(measurements_df, registrations_df, DEVICE_KEY, "left")
    reading = col("reading")
    validated_df = with_profile(
        enriched_df, DEVICE_PROFILES.read(spark, data_dir)
    ).withColumn(
        "verdict",
        when(reading < col("min_valid"), "below")
        .when(reading > col("max_valid"), "above")
        .otherwise("ok"),
    )
    result_cols = ["device_type", "firmware", "min_valid", "max_valid", "verdict"]
    tables = Outputs(spark, output_dir).split(
        validated_df,
        when(col("verdict") == "ok", "plausible").otherwise("quarantine"),
        {
            "plausible": ["delivery_id", *result_cols],
            "quarantine": [*measurements_df.columns, *result_cols],
        },
    )
    return union_by_name(*tables).select("delivery_id", *result_cols)


@report
def device_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each device's clock skew from the gateway; positive skew means the device is ahead.

    `backward_steps` counts how often the device timestamp decreased. `repeated_ts` counts readings
    that deduplication could drop because the timestamp did not advance.
    """
    readings_df = get_first_deliveries(
        MEASUREMENTS.read(spark, data_dir).drop("reading")
    )
    timestamps_df = materialize(
        readings_df.select(*DEVICE_KEY, "api_ingest_ts", "ts", "delivery_id")
    )
    # Fall back to double arithmetic because extreme clock skew can overflow a bigint.
    skew = coalesce(
        try_subtract("ts", "api_ingest_ts").cast("double"),
        col("ts").cast("double") - col("api_ingest_ts"),
    )
    skew_stats_df, lagged_df = run_concurrently(
        spark,
        lambda: values_at_ranks(
            timestamps_df.withColumn("skew", skew),
            DEVICE_KEY,
            "skew",
            lower_middle=lambda n: floor_div(n + 1, 2),
            upper_middle=lambda n: floor_div(n, 2) + 1,
            min_skew_ms=lambda n: lit(1),
            max_skew_ms=lambda n: n,
        ),
        lambda: with_running_aggregates(
            timestamps_df,
            DEVICE_KEY,
            ["api_ingest_ts", "ts", "delivery_id"],
            previous=latest(col("ts")),
        ),
    )
    clock_errors_df = lagged_df.groupBy(*DEVICE_KEY).agg(
        count_if(col("ts") < col("previous")).alias("backward_steps"),
        (count("*") - count_distinct("ts")).alias("repeated_ts"),
    )
    median = (col("lower_middle") + col("upper_middle")) / 2
    return skew_stats_df.join(clock_errors_df, list(DEVICE_KEY)).select(
        *(
            *DEVICE_KEY,
            "n",
            median.alias("median_skew_ms"),
            "min_skew_ms",
            "max_skew_ms",
        ),
        *("backward_steps", "repeated_ts"),
    )


@report
def device_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List devices that would collide if keyed by `device_id` or the concatenated `device_key`."""
    devices_df = materialize(
        MEASUREMENTS.read(spark, data_dir)
        .groupBy(*DEVICE_KEY)
        .agg(count("*").alias("deliveries"))
        .withColumn("device_key", device_key())
    )
    key_counts_df = devices_df
    for key, count_col in [("device_id", "same_id"), ("device_key", "same_key")]:
        key_counts_df = join_summary(
            key_counts_df,
            devices_df.groupBy(key).agg(count("*").alias(count_col)),
            [key],
        )
    return key_counts_df.filter(greatest("same_id", "same_key") > 1).select(
        *DEVICE_KEY, "device_key", "same_id", "same_key", "deliveries"
    )
