"""Z-score outlier detection: flag values that are far from their group's mean.

Statistics are computed with map-side aggregation and joined back to the rows. Groups are never
buffered, so a device that sends most of the traffic costs no more than many low-volume devices.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    greatest,
    isnan,
    lit,
    sequence,
    stddev_pop,
    try_divide,
    when,
)

from fleetgauge.functions.clock import MINUTE, period_index, period_start
from fleetgauge.operators.frames import join_lookup, join_summary, union_by_name
from fleetgauge.sources.scratch import materialize
from fleetgauge.sources.tables import DEVICE_KEY

SIGMA_LIMIT = 3.0
WINDOW_MS = MINUTE
DEVICE_WINDOW = ("window_no", *DEVICE_KEY)

# The measurement columns required for outlier detection.
OUTLIER_INPUT_COLUMNS = (*DEVICE_KEY, "api_ingest_ts", "reading")

# Each value is included in its group's mean, so its z-score is at most sqrt(n - 1).
MIN_ROWS_TO_FLAG = int(SIGMA_LIMIT**2) + 2

# Z-scores are rounded before comparison so summation order cannot affect ties at the threshold.
_SCORE_DECIMALS = 6


def with_window(
    df: DataFrame, width_ms: int = WINDOW_MS, slide_ms: int | None = None
) -> DataFrame:
    """Add `window_no` and `window_start` from gateway ingest time, as device clocks are unreliable.

    With `slide_ms`, windows overlap and each row is repeated for every window that contains it.
    """
    step_ms = slide_ms or width_ms
    if width_ms % step_ms:
        raise ValueError("the window's width must be a multiple of its slide")
    window_no = period_index("api_ingest_ts", step_ms)
    if step_ms != width_ms:
        window_no = explode(sequence(window_no - (width_ms // step_ms - 1), window_no))
    windowed_df = df.withColumn("window_no", window_no)
    return windowed_df.withColumn("window_start", period_start("window_no", step_ms))


def group_statistics(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's count `n`, `mean`, population `stddev` and maximum z-score `top_z`.

    When all readings are equal, `stddev` is exactly 0, with no floating-point error.
    """
    min_reading = F.min("reading")
    max_reading = F.max("reading")
    mean = avg("reading")
    stddev = when(min_reading == max_reading, 0.0).otherwise(stddev_pop("reading"))
    return df.groupBy(*keys).agg(
        count("*").alias("n"),
        mean.alias("mean"),
        stddev.alias("stddev"),
        try_divide(greatest(max_reading - mean, mean - min_reading), stddev).alias(
            "top_z"
        ),
    )


def z_score() -> Column:
    """Return a reading's absolute z-score from `mean` and `stddev`, or null if `stddev` is 0."""
    return try_divide(F.abs(col("reading") - col("mean")), col("stddev"))


def exceeds_limit(score: Column, limit: Column | float = SIGMA_LIMIT) -> Column:
    """Check whether a score is strictly above `limit`, skipping costly rounding for most rows."""
    is_candidate = score > limit - 10.0**-_SCORE_DECIMALS
    return is_candidate & ~isnan(score) & (F.round(score, _SCORE_DECIMALS) > limit)


def with_z_scores(df: DataFrame, keys: Sequence[str] = DEVICE_WINDOW) -> DataFrame:
    """Add each row's absolute z-score `z` and its group's `n`, `mean` and `stddev`."""
    stats_df = group_statistics(df, keys).drop("top_z")
    return join_summary(df, stats_df, keys).withColumn("z", z_score())


def find_outliers(
    df: DataFrame,
    keys: Sequence[str] = DEVICE_WINDOW,
    limit: Column | float = SIGMA_LIMIT,
    min_count: int = 1,
) -> DataFrame:
    """Return rows with a z-score above `limit` in groups of at least `min_count` rows.

    Adds the same columns as `with_z_scores`. If `limit` is a column, it must be one of `keys`.
    Groups whose maximum z-score is within the limit are filtered out before the join.
    """
    outlier_groups_df = group_statistics(df, keys).filter(
        exceeds_limit(col("top_z"), limit) & (col("n") >= min_count)
    )
    scored_df = join_summary(df, outlier_groups_df.drop("top_z"), keys).withColumn(
        "z", z_score()
    )
    return scored_df.filter(exceeds_limit(col("z"), limit))


def count_outliers(df: DataFrame) -> DataFrame:
    """Return the row count `n` and the number of `anomalies` for each device and window."""
    keys = [*DEVICE_WINDOW, "window_start"]
    stats_df = materialize(group_statistics(df, keys))
    outlier_groups_df = stats_df.filter(exceeds_limit(col("top_z")))
    outliers_df = join_lookup(df, outlier_groups_df, keys).filter(
        exceeds_limit(z_score())
    )
    counts_df = outliers_df.groupBy(*keys).agg(count("*").alias("anomalies"))
    return (
        stats_df.select(*keys, "n")
        .join(counts_df, keys, "left")
        .fillna({"anomalies": 0})
    )


def clip_outliers(df: DataFrame, keys: Sequence[str] = DEVICE_WINDOW) -> DataFrame:
    """Apply iterative sigma clipping, removing outliers and rescoring until none remain.

    Returns the outliers with the iteration that flagged them (`clip_round`) and their `z` in it.
    Each iteration keeps only the groups changed by the previous one, so the input shrinks quickly.
    """
    columns, outlier_dfs = df.columns, []
    for iteration in itertools.count(1):
        outlier_groups_df = materialize(
            group_statistics(df, keys).filter(exceeds_limit(col("top_z")))
        )
        if outlier_dfs and outlier_groups_df.isEmpty():
            return union_by_name(*outlier_dfs)
        candidates_df = join_lookup(df, outlier_groups_df, keys)
        scored_df = materialize(candidates_df.select(*columns, z_score().alias("z")))
        outlier_dfs.append(
            scored_df.filter(exceeds_limit(col("z"))).withColumn(
                "clip_round", lit(iteration)
            )
        )
        df = scored_df.filter(~exceeds_limit(col("z"))).drop("z")
