"""Small DataFrame helpers that stay efficient under key skew."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct

from fleetgauge.sources.scratch import materialize


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def aggregate_to_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Return one row per struct of aggregates, all computed in a single pass over `df`."""
    return df.agg(array(*agg_structs).alias("outcomes")).select(inline("outcomes"))


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that must be evaluated only once per row, such as parsed values.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. Producing the columns from a generator blocks this predicate pushdown.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a materialized table on `join_keys` without sending a hot key to one task.

    Spark broadcasts the table if it is under the size threshold, and otherwise splits skewed
    partitions, unless a later step could reuse the join's partitioning. Joining on a temporary
    copy of a key prevents that reuse. `how` must be inner or one of the left joins.
    """
    first_key, *other_keys = join_keys
    left = df.withColumn("_key", col(first_key))
    right = lookup_df.withColumnRenamed(first_key, "_key")
    return left.join(right, ["_key", *other_keys], how).drop("_key")


def join_summary(
    df: DataFrame, summary_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join an aggregate with `join_lookup`, materializing it first so Spark knows its actual size."""
    return join_lookup(df, materialize(summary_df), join_keys, how)


def first_rows(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return the first row per key by `order_cols`, with any additional per-key aggregates.

    Unlike a ranking window, this aggregates map-side, so a large duplicate group is reduced to
    one row per task before the shuffle. List the most selective key first for a faster sort.
    """
    return _select_row_per_key(F.min, df, key_cols, order_cols, aggregates)


def last_rows(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return the last row per key by `order_cols`; see `first_rows`."""
    return _select_row_per_key(F.max, df, key_cols, order_cols, aggregates)


def _select_row_per_key(agg_func, df, key_cols, order_cols, aggregates) -> DataFrame:
    fields = [
        name
        for name in dict.fromkeys([*order_cols, *df.columns])
        if name not in key_cols
    ]
    aggregated_df = df.groupBy(*key_cols).agg(
        agg_func(struct(*fields)).alias("_row"), *aggregates
    )
    return aggregated_df.select("*", "_row.*").drop("_row")
