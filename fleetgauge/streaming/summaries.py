"""Streaming jobs that maintain measurement summary tables, including arbitrarily late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    row_number,
    sqrt,
    stddev_pop,
    when,
    zeroifnull,
)

from fleetgauge.functions.clock import HOUR, floor_time
from fleetgauge.operators.frames import union_by_name
from fleetgauge.operators.outliers import WINDOW_MS, with_window
from fleetgauge.sources.merged import Table
from fleetgauge.sources.outputs import read_table
from fleetgauge.sources.scratch import materialize
from fleetgauge.sources.tables import DEVICE_KEY, MEASUREMENTS
from fleetgauge.streaming.cleaning import deduplicate_measurements
from fleetgauge.streaming.replay import replay
from fleetgauge.streaming.runner import MicroBatch, StepJob

# With this many counters per hour, each count is underestimated by less than 0.5% of the hour's
# rows. A 1.5% threshold therefore reports every device that sends at least 2%.
SENDER_COUNTERS = 200
HEAVY_HITTER_THRESHOLD = 0.015

_WINDOW_KEY = (*DEVICE_KEY, "window_start")


def window_stats_jobs(
    measurements: DataFrame, sink: str, checkpoint: str
) -> list[StepJob]:
    """Build the job that updates `window_stats`, rewriting only the minutes in each batch."""
    table = Table(
        measurements.sparkSession, f"{sink}/window_stats", "window_start", WINDOW_MS
    )

    def step(batch: MicroBatch) -> None:
        reading = col("reading")
        is_constant = F.min(reading) == F.max(reading)
        stats_df = (
            with_window(deduplicate_measurements(batch))
            .groupBy(*_WINDOW_KEY)
            .agg(
                count("*").alias("n"),
                F.sum(reading).alias("total"),
                F.sum(reading * reading).alias("total_squares"),
                when(is_constant, F.min(reading)).otherwise(avg(reading)).alias("mean"),
                when(is_constant, 0.0).otherwise(stddev_pop(reading)).alias("stddev"),
            )
        )
        batch.later(lambda: table.merge(stats_df, _merge_statistics, batch.name))

    return [
        StepJob(
            "window-stats",
            measurements,
            f"{checkpoint}/window-stats",
            step,
            "arrived_at",
        )
    ]


def _merge_statistics(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge at most two partial aggregates per window.

    Uses the pairwise variance formula (Chan, Golub and LeVeque, 1979) to avoid catastrophic
    cancellation.
    """
    n = F.sum("n")
    mean_delta = F.max("mean") - F.min("mean")
    ss_within = F.sum(col("n") * col("stddev") ** 2)
    ss_between = mean_delta * mean_delta * F.min("n") * F.max("n") / n
    return (
        union_by_name(stored, new)
        .groupBy(*_WINDOW_KEY)
        .agg(
            n.alias("n"),
            F.sum("total").alias("total"),
            F.sum("total_squares").alias("total_squares"),
            when(mean_delta == 0, F.min("mean"))
            .otherwise(F.sum("total") / n)
            .alias("mean"),
            sqrt((ss_within + ss_between) / n).alias("stddev"),
        )
    )


def window_stats_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally compute count, sums, mean and population stddev per device and minute."""
    sink = replay(spark, MEASUREMENTS, data_dir, output_dir, window_stats_jobs)
    return read_table(spark, f"{sink}/window_stats")


def heavy_sender_jobs(
    measurements: DataFrame, sink: str, checkpoint: str
) -> list[StepJob]:
    """Build the job that updates `heavy_senders` from a fixed-size hourly sketch in `counters`."""
    spark = measurements.sparkSession
    counters_table = Table(spark, f"{sink}/counters", timed_by="hour_start")
    senders_table = Table(spark, f"{sink}/heavy_senders", timed_by="hour_start")

    def step(batch: MicroBatch) -> None:
        # The row with a null device key holds the exact hourly total.
        counts_df = (
            batch.rows.withColumn("hour_start", floor_time("arrived_at", HOUR))
            .groupingSets(
                [["hour_start", *DEVICE_KEY], ["hour_start"]], "hour_start", *DEVICE_KEY
            )
            .count()
        )
        new_df = materialize(_trim_counters(counts_df))
        hours = counters_table.periods_of(new_df)
        counters_table.merge(
            new_df, lambda *dfs: _trim_counters(union_by_name(*dfs)), batch.name
        )
        estimates_df = counters_table.read(hours).select(
            "hour_start",
            *DEVICE_KEY,
            F.max("count")
            .over(Window.partitionBy("hour_start"))
            .alias("hour_deliveries"),
            col("count").alias("estimated_deliveries"),
        )
        is_heavy = (
            col("estimated_deliveries")
            >= col("hour_deliveries") * HEAVY_HITTER_THRESHOLD
        )
        senders_table.replace(
            estimates_df.filter(col("device_id").isNotNull() & is_heavy), hours
        )

    checkpoint_dir = f"{checkpoint}/heavy-senders"
    return [StepJob("heavy-senders", measurements, checkpoint_dir, step, "arrived_at")]


def _trim_counters(counts_df: DataFrame) -> DataFrame:
    """Keep each hour's top counters and subtract the largest evicted count (Misra-Gries sketch).

    These sketches can be merged in any order with the same error bound (Agarwal et al., 2012).
    The hourly total ranks first and stays exact.
    """
    by_hour = Window.partitionBy("hour_start")
    cutoff_rank = SENDER_COUNTERS + 2
    cutoff = zeroifnull(
        F.max(when(col("rank") == cutoff_rank, col("count"))).over(by_hour)
    )
    return (
        counts_df.groupBy("hour_start", *DEVICE_KEY)
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "rank", row_number().over(by_hour.orderBy(desc("count"), *DEVICE_KEY))
        )
        .filter(col("rank") <= cutoff_rank)
        .withColumn("count", col("count") - when(col("rank") > 1, cutoff).otherwise(0))
        .filter(col("count") > 0)
        .drop("rank")
    )


def heavy_senders_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find devices that send about 2% or more of an hour's rows, using bounded memory."""
    sink = replay(spark, MEASUREMENTS, data_dir, output_dir, heavy_sender_jobs)
    return read_table(spark, f"{sink}/heavy_senders")
