"""Window firings: one for the on-time rows, then another for each late row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    log2,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from fleetgauge.operators.frames import join_lookup, join_summary
from fleetgauge.operators.lateness import REFIRE
from fleetgauge.operators.ordered import (
    earliest,
    running_max,
    apply_aggregate_passes,
    total,
)
from fleetgauge.operators.outliers import (
    DEVICE_WINDOW,
    SIGMA_LIMIT,
    exceeds_limit,
    find_outliers,
    z_score,
)
from fleetgauge.sources.scratch import materialize
from fleetgauge.sources.tables import ARRIVAL_ORDER


def find_firing_outliers(df: DataFrame, is_due: Column) -> DataFrame:
    """Return one row per outlier for each `firing` of a device's window.

    `df` must have a `lateness` column. Firing 0 covers the on-time rows, and firing k adds the
    first k late rows. A firing is emitted if `is_due` is true for the rows it adds.

    To avoid joining every row to every firing, firings are grouped into stages within which the
    row count at most doubles. Only rows outside a stage's tightest bounds are joined to its firings.
    """
    if df.filter(col("lateness") == REFIRE).isEmpty():
        return find_outliers(df.filter(is_due)).select(
            *df.columns, lit(0).alias("firing")
        )
    late_arrival = col("_late")
    tagged_df = df.withColumn(
        "_late", when(col("lateness") == REFIRE, struct(*ARRIVAL_ORDER))
    )
    firings_df = materialize(
        _find_firings_with_outliers(tagged_df, is_due).withColumn(
            "_stage", floor(log2("n"))
        )
    )
    stage_keys = [*DEVICE_WINDOW, "_stage"]
    max_deviation = col("stddev") * SIGMA_LIMIT
    bounds_df = firings_df.groupBy(*stage_keys).agg(
        F.max(col("mean") - max_deviation).alias("_low"),
        F.min(col("mean") + max_deviation).alias("_high"),
        F.max("_newest").alias("_stage_end"),
    )

    def is_covered_by(cutoff_col: str) -> Column:
        return late_arrival.isNull() | (late_arrival <= col(cutoff_col))

    candidates_df = join_summary(tagged_df, bounds_df, DEVICE_WINDOW).filter(
        is_covered_by("_stage_end") & ~col("reading").between(col("_low"), col("_high"))
    )
    return (
        join_lookup(candidates_df, firings_df, stage_keys)
        .filter(is_covered_by("_newest") & exceeds_limit(z_score()))
        .select(*df.columns, "firing")
    )


def _find_firings_with_outliers(df: DataFrame, is_due: Column) -> DataFrame:
    """Return `n`, `mean`, `stddev` and the `_newest` late arrival of each due firing with an outlier.

    The running sums use deviations from the mean of the window's first firing. Every later firing
    includes that firing's rows, which limits floating-point cancellation.
    """
    increments_df = materialize(
        df.groupBy(*DEVICE_WINDOW, col("_late").alias("_newest")).agg(
            bool_or(is_due).alias("_due"),
            count("*").alias("_rows"),
            avg("reading").alias("_mean"),
            var_pop("reading").alias("_variance"),
            F.min("reading").alias("_min"),
            F.max("reading").alias("_max"),
        )
    )
    row_count = col("_rows")
    baseline = coalesce("_origin", "_mean")
    deviation = col("_mean") - baseline
    running_aggs = {
        "firing": total(col("_newest").isNotNull().cast("int")),
        "n": total(row_count),
        "_sum": total(row_count * deviation),
        "_squares": total(row_count * (col("_variance") + deviation * deviation)),
        "_top": running_max(col("_max") - baseline),
        "_bottom": running_max(baseline - col("_min")),
    }
    passes = [{"_origin": earliest(col("_mean"))}, running_aggs]
    firings_df = apply_aggregate_passes(
        increments_df, DEVICE_WINDOW, ["_newest"], passes
    ).withColumns(
        {name: agg.combine(agg.value, col(name)) for name, agg in running_aggs.items()}
    )
    n, max_above, max_below = map(col, ("n", "_top", "_bottom"))
    mean_shift = col("_sum") / n
    stddev = sqrt(greatest(lit(0.0), col("_squares") / n - mean_shift * mean_shift))
    max_z_score = try_divide(
        greatest(max_above - mean_shift, max_below + mean_shift), stddev
    )
    return firings_df.filter(
        col("_due") & (max_above + max_below > 0) & exceeds_limit(max_z_score)
    ).select(
        *DEVICE_WINDOW,
        "_newest",
        "n",
        col("firing").cast("int").alias("firing"),
        (baseline + mean_shift).alias("mean"),
        stddev.alias("stddev"),
    )
