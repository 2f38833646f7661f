"""Order-dependent calculations over groups that may be too large for one task.

A window function sorts an entire group in one task, so it is applied directly only to non-skewed
keys. Rows with hot keys are instead range-partitioned by key and sort order into evenly sized
slices. The window is evaluated within each slice, and when a group spans several slices, the
aggregate state of its preceding slices is merged into the result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    first,
    greatest,
    last,
    lead,
    least,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from fleetgauge.operators.frames import join_summary, union_by_name
from fleetgauge.operators.skew import build_hot_key_predicate
from fleetgauge.session import get_shuffle_task_count
from fleetgauge.sources.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over preceding rows, created by the factory functions below.

    `combine` merges the partial aggregates of a later and an earlier row range; either may be null.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Build a running sum over preceding rows, which is 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda later, earlier: zeroifnull(later) + zeroifnull(earlier)
    )


def running_max(value: Column) -> RunningAggregate:
    """Build a running maximum over preceding rows."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    """Build a running minimum over preceding rows."""
    return RunningAggregate(value, F.min, least)


def latest(value: Column) -> RunningAggregate:
    """Build an aggregate for the last non-null value among preceding rows."""
    return RunningAggregate(
        value, lambda values: last(values, ignorenulls=True), coalesce
    )


def earliest(value: Column) -> RunningAggregate:
    """Build an aggregate for the first non-null value among preceding rows."""
    return RunningAggregate(
        value,
        lambda values: first(values, ignorenulls=True),
        lambda later, earlier: coalesce(earlier, later),
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add aggregates over the preceding rows in each group, excluding the current row."""
    return apply_aggregate_passes(rows, keys, order_by, [columns])


def with_global_running_aggregates(
    rows: DataFrame, order_by: Sequence[str], **columns: RunningAggregate
) -> DataFrame:
    """Apply `with_running_aggregates` to all rows as one group, range-partitioned unless small."""
    materialized_df = materialize(rows.withColumn("_group", lit(0)))
    return with_running_aggregates(
        materialized_df, ["_group"], order_by, **columns
    ).drop("_group")


def with_runs(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    continues_run: Callable[
        [Column, Column], Column
    ] = lambda previous, current: previous
    == current,
    weight: Column | None = None,
    heads: Sequence[str] = (),
) -> DataFrame:
    """Number the rows within each run of consecutive values that satisfy `continues_run`.

    Adds a 1-based `run_position` and, as `first_<name>`, the `heads` columns of the run's first
    row. That row also gets `ended_run`, a struct with the previous run's last `value` and its
    `length`. Each row counts as `weight` rows, if given, which lets a stream resume a run.
    The `value_col` and `heads` columns must not contain nulls.
    """
    row_weight = lit(1) if weight is None else weight
    previous_value = col("_before")
    preceding_count = col("_earlier_rows")
    is_run_start = ~continues_run(previous_value, col(value_col)).eqNullSafe(True)
    start_markers = {"_start": when(is_run_start, preceding_count)}
    start_markers |= {f"first_{name}": when(is_run_start, col(name)) for name in heads}
    passes = [
        {"_before": latest(col(value_col)), "_earlier_rows": total(row_weight)},
        {name: latest(marker) for name, marker in start_markers.items()},
    ]
    rows_since_start = preceding_count - col("_start")
    ended_run = struct(previous_value.alias("value"), rows_since_start.alias("length"))
    return (
        apply_aggregate_passes(rows, keys, order_by, passes)
        .withColumn(
            "ended_run", when(is_run_start & previous_value.isNotNull(), ended_run)
        )
        .withColumns(
            {name: coalesce(marker, name) for name, marker in start_markers.items()}
        )
        .withColumn("run_position", rows_since_start + row_weight)
        .drop("_before", "_earlier_rows", "_start")
    )


def join_as_of(
    rows: DataFrame,
    as_of: Column,
    history_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add aggregates over the `history_df` rows with the same key, up to and including `as_of`.

    `order_by` sorts the history, and its first column is compared with `as_of`. Both sides are
    unioned and sorted together, which avoids the row explosion of a range join.
    """
    as_of_col, *tiebreakers = order_by
    tiebreaker_aliases = [f"_tie_{name}" for name in tiebreakers]
    history_values_df = history_df.select(
        *keys,
        col(as_of_col).alias("_point"),
        lit(False).alias("_asks"),
        *(
            col(name).alias(alias)
            for name, alias in zip(tiebreakers, tiebreaker_aliases)
        ),
        *(agg.value.alias(f"_of_{name}") for name, agg in columns.items()),
    )
    # Salt the sort key with a hash so rows with the same as-of value can be split across slices.
    probe_df = rows.withColumns(
        {"_point": as_of, "_asks": lit(True), "_spread": F.hash(*rows.columns)}
    )
    merged_df = with_running_aggregates(
        union_by_name(probe_df, history_values_df),
        keys,
        ["_point", "_asks", *tiebreaker_aliases, "_spread"],
        **{
            name: replace(agg, value=col(f"_of_{name}"))
            for name, agg in columns.items()
        },
    )
    return merged_df.filter("_asks").select(*rows.columns, *columns)


def values_at_ranks(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    **ranks: Callable[[Column], Column],
) -> DataFrame:
    """Compute exact order statistics: each group's size `n` and its values at the given ranks.

    Each function in `ranks` maps the group size to a 1-based rank in ascending order.
    """
    histogram_df = materialize(
        rows.groupBy(*keys, value_col).agg(count("*").alias("_copies"))
    )
    group_sizes_df = histogram_df.groupBy(*keys).agg(F.sum("_copies").alias("n"))
    ranked_df = with_running_aggregates(
        histogram_df, keys, [value_col], _below=total(col("_copies"))
    )
    min_rank = col("_below") + 1
    max_rank = col("_below") + col("_copies")
    return (
        join_summary(ranked_df, group_sizes_df, keys)
        .groupBy(*keys, "n")
        .agg(
            *(
                F.max(
                    when(rank_fn(col("n")).between(min_rank, max_rank), col(value_col))
                ).alias(name)
                for name, rank_fn in ranks.items()
            )
        )
    )


def apply_aggregate_passes(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    passes: Sequence[Mapping[str, RunningAggregate]],
) -> DataFrame:
    """Add running aggregates in sequential passes; each may use columns from earlier passes."""
    is_hot_key = build_hot_key_predicate(rows, keys)
    non_skewed_df = rows if is_hot_key is None else rows.filter(~is_hot_key)
    for columns in passes:
        non_skewed_df = non_skewed_df.withColumns(
            _aggregate_preceding_rows(
                columns, Window.partitionBy(*keys).orderBy(*order_by)
            )
        )
    if is_hot_key is None:
        return non_skewed_df

    num_slices = get_shuffle_task_count(rows.sparkSession)
    sliced_df = rows.filter(is_hot_key).repartitionByRange(num_slices, *keys, *order_by)
    sliced_df = sliced_df.withColumn("_slice", spark_partition_id())
    for columns in passes:
        sliced_df = _aggregate_across_slices(
            sliced_df.repartitionById(num_slices, "_slice"), keys, order_by, columns
        )
    return non_skewed_df.unionByName(sliced_df.drop("_slice"))


def _aggregate_across_slices(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Run one pass over sliced groups. Materializing it also pins the sampled range boundaries."""
    slice_window = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    is_last = lead(lit(False), 1, True).over(slice_window)
    partial_df = materialize(
        sliced_df.withColumns(
            {**_aggregate_preceding_rows(columns, slice_window), "_last": is_last}
        )
    )

    cross_slice_window = Window.partitionBy(*keys).orderBy("_slice")
    slice_aggs = {
        name: replace(agg, value=agg.combine(agg.value, col(name)))
        for name, agg in columns.items()
    }
    preceding_slice_aggs = _aggregate_preceding_rows(slice_aggs, cross_slice_window)
    state = struct(*(value.alias(name) for name, value in preceding_slice_aggs.items()))
    join_key = struct("_slice", *keys).alias("_place")
    preceding_state_df = (
        partial_df.filter("_last")
        .select(
            join_key,
            state.alias("_state"),
            row_number().over(cross_slice_window).alias("_nth"),
        )
        .filter("_nth > 1")
    )
    # Only a slice's first group can have earlier slices, so fewer rows than slices are broadcast.
    joined_df = partial_df.select("*", join_key).join(
        broadcast(preceding_state_df), "_place", "left"
    )
    return joined_df.withColumns(
        {
            name: agg.combine(col(name), col("_state")[name])
            for name, agg in columns.items()
        }
    ).drop("_place", "_state", "_nth", "_last")


def _aggregate_preceding_rows(
    columns: Mapping[str, RunningAggregate], window: WindowSpec
) -> dict[str, Column]:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        name: agg.combine(agg.aggregate(agg.value).over(preceding_window), lit(None))
        for name, agg in columns.items()
    }
