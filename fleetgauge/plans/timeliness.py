"""Late-arriving data, its impact on the detection job, and alert latency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    percentile_approx,
    struct,
    unix_millis,
    when,
)

from fleetgauge.functions.clock import (
    HOUR,
    SECOND,
    TEN_MINUTES,
    floor_millis,
    floor_time,
    floor_div,
)
from fleetgauge.operators.duplicates import drop_duplicates, get_first_deliveries
from fleetgauge.operators.frames import (
    first_rows,
    join_summary,
    aggregate_to_rows,
    union_by_name,
)
from fleetgauge.operators.lateness import (
    DEFAULT_LATENESS_POLICY,
    ON_TIME,
    REFIRE,
    TOO_LATE,
    deadline_column,
    is_past_deadline,
    window_deadlines,
    with_deadlines,
    with_lateness,
    with_arrival_watermark,
)
from fleetgauge.operators.ordered import values_at_ranks
from fleetgauge.operators.outliers import (
    DEVICE_WINDOW,
    OUTLIER_INPUT_COLUMNS,
    WINDOW_MS,
    find_outliers,
    with_window,
)
from fleetgauge.operators.tiers import with_tier
from fleetgauge.sources.outputs import Outputs
from fleetgauge.sources.scratch import job, materialize, report, run_concurrently
from fleetgauge.sources.tables import (
    ARRIVAL_ORDER,
    DEVICE_KEY,
    MEASUREMENTS,
    TIER_CATALOG,
)

# SLA for the delivery delay between the gateway and the detection job.
DELAY_SLA_MS = 5 * SECOND


@job
def late_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return rows that arrive after their window has fired, with their lateness in `behind_ms`.

    Writes rows within the grace period to `refire`. Rows that the detection job drops are written
    with all their columns to `too_late`, so they can be backfilled.
    """
    measurements = MEASUREMENTS.read(spark, data_dir)
    classified = _deduplicate_with_lateness(measurements, measurements.columns)
    late_arrivals = with_arrival_watermark(
        materialize(classified.filter(col("lateness") != ON_TIME)), measurements
    )
    lateness_columns = ["window_start", "behind_ms", "lateness"]
    tables = Outputs(spark, output_dir).split(
        late_arrivals.withColumn(
            "behind_ms", col("mark") - (col("window_no") + 1) * WINDOW_MS
        ),
        col("lateness"),
        dict.fromkeys([REFIRE, TOO_LATE], [*measurements.columns, *lateness_columns]),
    )
    return union_by_name(*tables).select("delivery_id", *DEVICE_KEY, *lateness_columns)


@report
def lateness_tuning(
    spark: SparkSession,
    data_dir: str,
    *,
    bounds_seconds: Sequence[int] = (0, 5, 15, 30, 60, 300),
) -> DataFrame:
    """Count on-time, late and dropped rows for each candidate out-of-order bound.

    A bound of 0 assumes strictly ordered arrivals. The grace period is the same for all bounds.
    """
    measurements = MEASUREMENTS.read(spark, data_dir).drop("ts", "reading")
    grace_seconds = DEFAULT_LATENESS_POLICY.grace_seconds
    watermark_delays = {
        bound + extra for bound in bounds_seconds for extra in (0, grace_seconds)
    }
    windowed = with_window(get_first_deliveries(measurements))
    rows_with_deadlines = with_deadlines(
        windowed, window_deadlines(measurements, watermark_delays)
    )

    def build_bound_metrics(bound: int) -> Column:
        late_count = count_if(is_past_deadline(bound))
        dropped_count = count_if(is_past_deadline(bound + grace_seconds))
        return struct(
            lit(bound).alias("bound_seconds"),
            (count("*") - late_count).alias("on_time"),
            (late_count - dropped_count).alias("refired"),
            dropped_count.alias("dropped"),
        )

    return aggregate_to_rows(
        rows_with_deadlines, map(build_bound_metrics, bounds_seconds)
    )


@report
def late_drop_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late row counts and the drop rate per tier and ten-minute arrival window."""
    classified = _deduplicate_with_lateness(
        MEASUREMENTS.read(spark, data_dir),
        [*ARRIVAL_ORDER, "customer_id", "api_ingest_ts"],
    )
    dropped_count = count_if(col("lateness") == TOO_LATE)
    return (
        with_tier(classified, TIER_CATALOG.read(spark, data_dir))
        .groupBy("tier", floor_time("arrived_at", TEN_MINUTES).alias("window_start"))
        .agg(
            count("*").alias("kept"),
            count_if(col("lateness") == REFIRE).alias("late"),
            dropped_count.alias("too_late"),
            (dropped_count / count("*")).alias("drop_rate"),
        )
    )


@report
def late_data_alert_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts that differ between the live job and a backfill due to dropped late rows.

    `impact` is "lost" if the anomalous row itself was dropped, "hidden" if it is an outlier only
    when the dropped rows are included, and "spurious" if only when they are excluded.
    """
    classified = _deduplicate_with_lateness(
        MEASUREMENTS.read(spark, data_dir), [*OUTLIER_INPUT_COLUMNS, *ARRIVAL_ORDER]
    )
    is_dropped = col("lateness") == TOO_LATE
    is_live = col("live")
    affected_windows = classified.filter(is_dropped).select(*DEVICE_WINDOW).distinct()
    live_and_backfill = materialize(
        join_summary(classified, affected_windows, DEVICE_WINDOW)
        .withColumn("live", explode(lit([True, False])))
        .filter(~(is_live & is_dropped))
    )
    outliers = find_outliers(live_and_backfill, [*DEVICE_WINDOW, "live"])
    impact = when(is_live, "spurious").when(is_dropped, "lost").otherwise("hidden")
    return (
        first_rows(outliers, ["delivery_id"], ["live"], count("*").alias("views"))
        .filter("views = 1")
        .select(
            "delivery_id",
            *DEVICE_KEY,
            "window_start",
            "reading",
            "z",
            impact.alias("impact"),
        )
    )


def _deduplicate_with_lateness(
    measurements: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate measurements, select `columns`, and add the window and `lateness` columns."""
    deduplicated, deadlines = run_concurrently(
        measurements.sparkSession,
        lambda: drop_duplicates(measurements, keep=columns),
        lambda: window_deadlines(measurements),
    )
    return with_lateness(with_window(deduplicated), deadlines)


@report
def alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact hourly percentiles of the latency from ingestion to alert.

    An alert is emitted when its window fires or when the reading arrives, whichever is later.
    Anomalies in windows that never fired are excluded.
    """
    measurements = MEASUREMENTS.read(spark, data_dir)
    watermark_delay = DEFAULT_LATENESS_POLICY.out_of_order_seconds
    deduplicated = drop_duplicates(
        measurements, keep=[*OUTLIER_INPUT_COLUMNS, "arrived_at"]
    )
    anomalies = find_outliers(with_window(deduplicated))
    reported_at = greatest("arrived_at", deadline_column(watermark_delay)["arrived_at"])
    latencies = (
        with_deadlines(anomalies, window_deadlines(measurements, [watermark_delay]))
        .filter(deadline_column(watermark_delay).isNotNull())
        .select(
            floor_millis("api_ingest_ts", HOUR).alias("hour_start"),
            (unix_millis(reported_at) - col("api_ingest_ts")).alias("latency"),
        )
    )
    return values_at_ranks(
        latencies,
        ["hour_start"],
        "latency",
        p50_ms=lambda n: floor_div(n * 50 + 99, 100),
        p95_ms=lambda n: floor_div(n * 95 + 99, 100),
        max_ms=lambda n: n,
    ).withColumnRenamed("n", "alerts")


def delivery_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact on-time rate and approximate delivery delay percentiles per tier and hour.

    Each percentile is an observed delay, with a relative rank error of at most 1/5,000.
    """
    delay_ms = unix_millis("arrived_at") - col("api_ingest_ts")
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    approx_percentiles = percentile_approx(delay_ms, list(quantiles.values()), 5_000)
    return (
        with_tier(
            MEASUREMENTS.read(spark, data_dir), TIER_CATALOG.read(spark, data_dir)
        )
        .groupBy("tier", floor_millis("api_ingest_ts", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("deliveries"),
            (count_if(delay_ms <= DELAY_SLA_MS) / count("*")).alias("on_time_share"),
            *(
                approx_percentiles[index].alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )
