"""Event-time lateness, based on an exact per-row watermark.

A row's watermark is the maximum api_ingest_ts of all rows that arrived before it. A window fires
once the watermark passes its end by the out-of-order tolerance, then accepts late rows for a grace
period. Spark's built-in watermark advances once per micro-batch, which would make the result
depend on batch boundaries. Here it depends only on arrival order.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence, struct, when

from fleetgauge.functions.clock import SECOND, period_index, floor_div
from fleetgauge.operators.frames import first_rows, join_lookup, union_by_name
from fleetgauge.operators.ordered import (
    running_max,
    running_min,
    with_global_running_aggregates,
)
from fleetgauge.operators.outliers import WINDOW_MS
from fleetgauge.sources.scratch import materialize
from fleetgauge.sources.tables import ARRIVAL_ORDER

ON_TIME = "on_time"
REFIRE = "refire"
TOO_LATE = "too_late"


@dataclass(frozen=True)
class Patience:
    """A window's out-of-order tolerance before it fires, and its grace period for late rows."""

    out_of_order_seconds: int = 5
    grace_seconds: int = 10

    @property
    def closing_seconds(self) -> int:
        return self.out_of_order_seconds + self.grace_seconds

    @property
    def turning_points(self) -> tuple[int, int]:
        """The offsets from a window's end, in seconds, at which it fires and closes."""
        return self.out_of_order_seconds, self.closing_seconds


DEFAULT_LATENESS_POLICY = Patience()


def last_expired_window(
    watermark_ms: int | None, delay_seconds: int, slide_ms: int = WINDOW_MS
) -> int | None:
    """Return the latest window number ending at least `delay_seconds` before the watermark, if any."""
    return (
        None
        if watermark_ms is None
        else (watermark_ms - delay_seconds * SECOND - WINDOW_MS) // slide_ms
    )


def window_deadlines(
    arrivals_df: DataFrame,
    delays_seconds: Collection[int] = DEFAULT_LATENESS_POLICY.turning_points,
    order_cols: Sequence[str] = ARRIVAL_ORDER,
    slide_ms: int = WINDOW_MS,
) -> DataFrame:
    """For each `window_no`, find the first arrival to advance the watermark past each deadline.

    `arrivals_df` must contain every row that advances the watermark, including duplicates. For
    each delay in `delays_seconds`, `deadline_column(delay)` holds the `order_cols` of the first
    arrival at least that far past the window's end, or null if there is none.

    To avoid a large sort, arrivals are reduced to the first in each event-time bucket of a few
    seconds, and a running minimum is computed over the buckets in descending order.
    """
    bucket_ms = math.gcd(slide_ms, *(delay * SECOND for delay in delays_seconds))
    first_arrivals_df = arrivals_df.groupBy(
        period_index("api_ingest_ts", bucket_ms).alias("_step")
    ).agg(F.min(struct(*order_cols)).alias("_first"))
    # For each of its windows, a bucket emits a data row (null `_bound`) and a probe row per delay.
    delay_col = col("_bound")
    window_no = col("window_no")
    latest_window = floor_div("_step", slide_ms // bucket_ms)
    windows = sequence(latest_window - (WINDOW_MS // slide_ms - 1), latest_window)
    deadline_bucket = window_no * (slide_ms // bucket_ms) + floor_div(
        WINDOW_MS + delay_col * SECOND, bucket_ms
    )
    first_arrivals_df = first_arrivals_df.withColumn("window_no", explode(windows))
    timeline_df = first_arrivals_df.withColumn(
        "_bound", explode(lit([None, *set(delays_seconds)]))
    ).select(
        window_no,
        delay_col,
        (-coalesce(deadline_bucket, "_step")).alias("_backwards"),
        when(delay_col.isNull(), col("_first")).alias("_first"),
    )
    running_min_df = with_global_running_aggregates(
        timeline_df, ["_backwards", "_bound"], _by=running_min(col("_first"))
    )
    deadline_aggs = (
        F.min(when(delay_col == delay, col("_by"))).alias(f"_deadline_{delay}")
        for delay in set(delays_seconds)
    )
    return materialize(running_min_df.groupBy("window_no").agg(*deadline_aggs))


def with_deadlines(df: DataFrame, deadlines_df: DataFrame) -> DataFrame:
    """Join windowed rows to their `window_deadlines`."""
    return join_lookup(df, deadlines_df, ["window_no"])


def deadline_column(delay_seconds: int) -> Column:
    """Return the `window_deadlines` column for the given delay."""
    return col(f"_deadline_{delay_seconds}")


def is_past_deadline(
    delay_seconds: int, order_cols: Sequence[str] = ARRIVAL_ORDER
) -> Column:
    """Check whether a row's watermark is at least `delay_seconds` past the end of its window."""
    return coalesce(deadline_column(delay_seconds) < struct(*order_cols), lit(False))


def with_arrival_watermark(df: DataFrame, arrivals_df: DataFrame) -> DataFrame:
    """Add the exact watermark as `mark` to a subset of `arrivals_df`; null for the first arrival.

    Only the first arrival for each event time can advance the watermark, so the rest are dropped
    before sorting.
    """
    event_times_df = arrivals_df.select(
        *ARRIVAL_ORDER, col("api_ingest_ts").alias("_event_time")
    )
    first_arrivals_df = first_rows(event_times_df, ["_event_time"], ARRIVAL_ORDER)
    # Rows from `df` have a null `_event_time`, so each sorts before its own arrival record.
    watermarked_df = with_global_running_aggregates(
        union_by_name(df, first_arrivals_df),
        [*ARRIVAL_ORDER, "_event_time"],
        mark=running_max(col("_event_time")),
    )
    return watermarked_df.filter(col("_event_time").isNull()).drop("_event_time")


def with_lateness(
    df: DataFrame,
    deadlines_df: DataFrame | None,
    order_cols: Sequence[str] = ARRIVAL_ORDER,
    policy: Patience = DEFAULT_LATENESS_POLICY,
    previous_watermark_ms: int | None = None,
    slide_ms: int = WINDOW_MS,
) -> DataFrame:
    """Add `lateness` to windowed rows: on_time, refire (late but counted) or too_late (not counted).

    `deadlines_df` is the `window_deadlines` output for the same policy, or None if the rows are
    known to be ordered within its tolerance. Streaming jobs pass the watermark from earlier
    batches as `previous_watermark_ms`.
    """

    def is_overdue(delay_seconds: int) -> Column:
        past_deadline = (
            lit(False)
            if deadlines_df is None
            else is_past_deadline(delay_seconds, order_cols)
        )
        last_expired = last_expired_window(
            previous_watermark_ms, delay_seconds, slide_ms
        )
        return (
            past_deadline
            if last_expired is None
            else past_deadline | (col("window_no") <= last_expired)
        )

    fire_delay, close_delay = policy.turning_points
    lateness = (
        when(is_overdue(close_delay), TOO_LATE)
        .when(is_overdue(fire_delay), REFIRE)
        .otherwise(ON_TIME)
    )
    enriched_df = df if deadlines_df is None else with_deadlines(df, deadlines_df)
    return enriched_df.select(*df.columns, lateness.alias("lateness"))
