"""Lossless backpressure: split a backlog by arrival time and process the oldest slice first.

Source rate limits count files or offsets, so they can deliver a later row before an earlier one,
which then misses its window. Jobs therefore read all available input and split it here.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_millis, zeroifnull

from fleetgauge.functions.clock import period_index
from fleetgauge.sources.scratch import create_scratch_location


@dataclass(frozen=True)
class ArrivalStats:
    """Row count and arrival time range, in epoch milliseconds.

    For measurements, `mark` is the maximum event time, and `disorder_ms` is an upper bound on how
    far a row's event time can lag behind that of an earlier arrival.
    """

    rows: int = 0
    earliest: int | None = None
    latest: int | None = None
    mark: int | None = None
    disorder_ms: int | None = None

    @classmethod
    def of(cls, df: DataFrame, arrival_col: str) -> ArrivalStats:
        return cls(*df.agg(*_build_arrival_aggregates(df, arrival_col)).first())


def slice_by_arrival_time(
    df: DataFrame, arrival_col: str, slice_ms: int
) -> Iterator[tuple[DataFrame, ArrivalStats, int]]:
    """Yield each non-empty slice of `slice_ms` with its stats and the remaining row count."""
    total_stats = ArrivalStats.of(df, arrival_col)
    if not total_stats.rows:
        return
    if (total_stats.latest or 0) - (total_stats.earliest or 0) < slice_ms:
        yield df, total_stats, 0
        return

    slice_index = zeroifnull(
        period_index(unix_millis(arrival_col) - total_stats.earliest, slice_ms)
    )
    indexed_df = df.withColumn("slice", slice_index)
    scratch_dir = create_scratch_location(df.sparkSession)
    indexed_df.write.partitionBy("slice").parquet(scratch_dir)
    stats_df = indexed_df.groupBy("slice").agg(
        *_build_arrival_aggregates(df, arrival_col)
    )
    backlog = total_stats.rows
    for slice_id, *agg_values in sorted(stats_df.collect()):
        slice_stats = ArrivalStats(*agg_values)
        backlog -= slice_stats.rows
        slice_df = df.sparkSession.read.schema(df.schema).parquet(
            f"{scratch_dir}/slice={slice_id}"
        )
        yield slice_df, slice_stats, backlog


def _build_arrival_aggregates(df: DataFrame, arrival_col: str) -> list[Column]:
    arrival_ms = unix_millis(arrival_col)
    agg_exprs = [count("*"), F.min(arrival_ms), F.max(arrival_ms)]
    if "api_ingest_ts" not in df.columns:
        return agg_exprs
    # Cast to double so that a corrupt timestamp cannot overflow the delay.
    delay_ms = arrival_ms - col("api_ingest_ts").cast("double")
    return [*agg_exprs, F.max("api_ingest_ts"), F.max(delay_ms) - F.min(delay_ms)]
