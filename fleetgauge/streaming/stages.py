"""Stateful stages for building streaming jobs.

Each stage prepends its stored state to the new rows, applies the batch operator, and retains only
what later batches need. Results are therefore independent of batch boundaries, provided batches
are processed in arrival order. An out-of-order row is treated as arriving when it is read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
    xxhash64,
    zeroifnull,
)

from fleetgauge.functions.clock import MINUTE, floor_time
from fleetgauge.operators.admission import TENANT_MINUTE, with_minute_position
from fleetgauge.operators.duplicates import DEDUP_TTL_MS, drop_duplicates
from fleetgauge.operators.frames import join_lookup, last_rows, union_by_name
from fleetgauge.operators.lateness import TOO_LATE
from fleetgauge.operators.stuck import with_repeats
from fleetgauge.sources.scratch import materialize, materialize_partitioned
from fleetgauge.sources.tables import DEVICE_KEY
from fleetgauge.streaming.intake import ArrivalStats
from fleetgauge.streaming.runner import MicroBatch


@dataclass(frozen=True)
class Clocks:
    """A job's clocks in epoch milliseconds, before and after a batch; None until the first row.

    `now` is the maximum arrival time and `mark` is the maximum event time.
    """

    arrivals: ArrivalStats
    earlier_now: int | None
    earlier_mark: int | None
    now: int | None
    mark: int | None


def advance_clocks(batch: MicroBatch, df: DataFrame, arrival_col: str) -> Clocks:
    """Advance the job's clocks to the maximum `arrival_col` and `api_ingest_ts` in `df`."""
    prev_times = batch.state.notes.get("now"), batch.state.notes.get("mark")
    arrival_stats = (
        batch.arrivals
        if batch.final or df is batch.rows
        else ArrivalStats.of(df, arrival_col)
    )
    new_times = [
        later(*times)
        for times in zip(prev_times, (arrival_stats.latest, arrival_stats.mark))
    ]
    batch.state.notes.update(zip(("now", "mark"), new_times))
    return Clocks(arrival_stats, *prev_times, *new_times)


def deduplicate_batch(
    batch: MicroBatch,
    df: DataFrame,
    order_cols: Sequence[str],
    clocks: Clocks,
    by_uuid: bool = True,
    *,
    annotate: Callable[[DataFrame], DataFrame] = lambda df: df,
    apart: Sequence[Column] | None = None,
) -> DataFrame:
    """Apply `drop_duplicates` across batches, storing 128-bit key hashes with a ten-minute TTL.

    `annotate` adds columns to the result. If `apart` is given, those columns are materialized too,
    and the result is partitioned so that rows from the last ten minutes, or matching one of the
    `apart` predicates, can be read without scanning the whole batch.
    """
    if not clocks.arrivals.rows:
        return annotate(df.limit(0))
    dedup_keys = ["ts", "uuid"] if by_uuid else ["ts"]
    seen_at = greatest(
        order_cols[0], timestamp_millis(lit(clocks.earlier_now).cast("bigint"))
    )
    incoming_df = df.withColumn("_seen_at", seen_at)
    seen_keys_df = batch.state.recall("keys")
    if seen_keys_df is not None:
        incoming_df = _drop_seen_rows(
            incoming_df, seen_keys_df, dedup_keys, clocks.earlier_now + DEDUP_TTL_MS
        )
    expiry_ms = unix_millis("_seen_at") + DEDUP_TTL_MS

    def annotate_and_flag_recent(unique_df: DataFrame) -> DataFrame:
        return annotate(unique_df).withColumn("_recent", expiry_ms > clocks.now)

    def materialize_result(unique_df: DataFrame) -> DataFrame:
        if apart is None:
            return annotate_and_flag_recent(materialize(unique_df))
        return materialize_partitioned(
            annotate_and_flag_recent(unique_df), col("_recent"), *apart
        )

    order_cols = ["_seen_at", *order_cols]
    deduped_df = drop_duplicates(
        incoming_df,
        order_cols,
        by_uuid=by_uuid,
        known_rows=clocks.arrivals.rows,
        store=materialize_result,
    )

    key_hashes = (_hash_key(key).alias(key) for key in dedup_keys)
    recent_keys_df = deduped_df.filter("_recent").select(
        *key_hashes, expiry_ms.alias("_until")
    )
    batch.state.remember_until(
        "keys", recent_keys_df, clocks.now + DEDUP_TTL_MS, clocks.now
    )
    return deduped_df.drop("_seen_at", "_recent")


def _hash_key(key: str) -> Column:
    hash_parts = (
        xxhash64(lit(f"{key} {part}"), *DEVICE_KEY, key).alias(part) for part in "ab"
    )
    return struct(*hash_parts)


def _drop_seen_rows(
    df: DataFrame,
    seen_keys_df: DataFrame,
    dedup_keys: Sequence[str],
    max_expiry_ms: int,
) -> DataFrame:
    """Drop rows that match an unexpired key in state.

    This runs before in-batch deduplication because a dropped row must not register its keys. The
    state is scanned once, as numeric values only, and a small batch matches very little of it.
    """
    seen_at_ms = unix_millis("_seen_at")
    probe_hash = explode(array(*(_hash_key(key)["a"] for key in dedup_keys))).alias("a")
    state_hashes_df = seen_keys_df.select(inline(array(*dedup_keys)), "_until")
    batch_hashes_df = df.filter(seen_at_ms < max_expiry_ms).select(probe_hash)
    matches_df = materialize(
        state_hashes_df.join(batch_hashes_df.distinct(), "a", "left_semi")
    )
    for key in dedup_keys:
        join_conditions = [_hash_key(key)[part] == col(part) for part in "ab"]
        df = df.join(
            matches_df, [*join_conditions, seen_at_ms < col("_until")], "left_anti"
        )
    return df


def close_windows(
    batch: MicroBatch, df: DataFrame, last_closed: int | None, late_log_path: str
) -> DataFrame:
    """Return the rows of windows up to index `last_closed`, buffering later windows in state.

    Each window closes once. Rows for an already closed window, and rows whose `lateness` is
    `TOO_LATE`, are appended to `late_log_path`. All windows close at the end of the input.
    """
    pending_df, is_closing = get_pending_windows(batch, df, last_closed, late_log_path)
    return pending_df.filter(is_closing).drop("_new")


def get_pending_windows(
    batch: MicroBatch, df: DataFrame, last_closed: int | None, late_log_path: str
) -> tuple[DataFrame, Column]:
    """Return the rows of all open windows and a predicate for those that close in this batch.

    `_new` flags the rows from this batch. See `close_windows`.
    """
    prev_last_closed = batch.state.notes.get("last_closed")
    buffered_df = batch.state.recall("windows")
    is_too_late = is_up_to_window(prev_last_closed) | (col("lateness") == TOO_LATE)
    batch.gauges["too_late"] = df.filter(is_too_late).drop("window_no", "lateness")
    batch.emit(late_log_path, batch.gauges["too_late"])
    if batch.final and buffered_df is not None:
        last_closed = buffered_df.agg(F.max("window_no")).first()[0]
    batch.state.notes["last_closed"] = later(prev_last_closed, last_closed)
    pending_df = union_with_state(buffered_df, df.filter(~is_too_late))
    is_closing = is_up_to_window(last_closed)
    batch.state.remember("windows", pending_df.filter(~is_closing).drop("_new"))
    return pending_df, is_closing


def is_up_to_window(window_no: int | None) -> Column:
    """Return a predicate for rows in or before window `window_no`; always false if it is None."""
    return lit(False) if window_no is None else col("window_no") <= window_no


def with_stateful_repeats(
    batch: MicroBatch, df: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Apply `with_repeats` across batches, storing each device's last reading and run length."""
    order_cols = ["_new", *order_cols]
    incoming_df = df.withColumn("_length", lit(1).cast("bigint"))
    combined_df = union_with_state(batch.state.recall("runs"), incoming_df)
    numbered_df = materialize(
        with_repeats(combined_df, order_cols, col("_length")).drop("_length")
    )
    run_lengths_df = numbered_df.select(
        *DEVICE_KEY, *order_cols, "reading", col("run_position").alias("_length")
    )
    batch.state.remember(
        "runs", last_rows(run_lengths_df, DEVICE_KEY, order_cols).drop("_new")
    )
    return numbered_df.filter("_new").drop("_new")


def with_stateful_minute_position(
    batch: MicroBatch, df: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Apply `with_minute_position` across batches, storing counts for the last two minutes."""
    counts_df = df.groupBy(
        floor_time(order_cols[0], MINUTE).alias("minute_start"), "customer_id"
    ).count()
    numbered_df = with_minute_position(df, order_cols)
    prev_counts_df = batch.state.recall("minutes")
    if prev_counts_df is not None:
        counts_df = (
            union_by_name(counts_df, prev_counts_df)
            .groupBy(*TENANT_MINUTE)
            .agg(F.sum("count").alias("count"))
        )
        numbered_df = (
            join_lookup(numbered_df, prev_counts_df, TENANT_MINUTE, "left")
            .withColumn("position", col("position") + zeroifnull("count"))
            .drop("count")
        )
    latest_minute_ms = counts_df.agg(unix_millis(F.max("minute_start"))).scalar()
    batch.state.remember(
        "minutes",
        counts_df.filter(unix_millis("minute_start") >= latest_minute_ms - MINUTE),
    )
    return numbered_df


def union_with_state(state_df: DataFrame | None, df: DataFrame) -> DataFrame:
    """Union incoming rows with stored state, flagging the incoming rows with `_new`."""
    incoming_df = df.withColumn("_new", lit(True))
    return (
        incoming_df
        if state_df is None
        else union_by_name(incoming_df, state_df.withColumn("_new", lit(False)))
    )


def later(*values: int | None) -> int | None:
    """Return the maximum of the non-None values, or None if there are none."""
    return max((value for value in values if value is not None), default=None)
