"""Deduplication of measurements.

Duplicates have two causes: the infrastructure redelivers a reading with the same uuid, or the
device resends it with a new uuid but the same device timestamp `ts`.

There are three steps, each in its own module: `lanes` partitions rows into independent groups,
`crowds` prunes large duplicate groups, and `memory` scans each lane with TTL-based state.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    isnull,
    struct,
    unix_millis,
    when,
)

from fleetgauge.functions.clock import TEN_MINUTES, period_index
from fleetgauge.operators.crowds import find_dedup_candidates
from fleetgauge.operators.frames import first_rows, union_by_name
from fleetgauge.operators.lanes import assign_lanes, with_device_lane
from fleetgauge.operators.memory import with_originals
from fleetgauge.session import SMALL_GROUP_ROWS
from fleetgauge.sources.scratch import materialize
from fleetgauge.sources.tables import ARRIVAL_ORDER, DEVICE_KEY

# How long a kept row stays in the deduplication state, measured from its arrival.
DEDUP_TTL_MS = TEN_MINUTES

_DEVICE_SCOPES = {"_kept": DEVICE_KEY}


def get_first_deliveries(
    measurements: DataFrame, order_cols: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the first delivery for each device and uuid, without applying a TTL."""
    return first_rows(measurements, ["uuid", *DEVICE_KEY], order_cols)


def drop_duplicates(
    df: DataFrame,
    order_cols: Sequence[str] = ARRIVAL_ORDER,
    *,
    keep: Sequence[str] | None = None,
    memory_ms: int = DEDUP_TTL_MS,
    by_uuid: bool = True,
    known_rows: int | None = None,
    scopes: Mapping[str, Sequence[str]] = _DEVICE_SCOPES,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Drop each row that shares its uuid or ts with an unexpired kept row of the same device.

    Rows are ordered by `order_cols`, whose first column is the arrival time. Only kept rows enter
    the state, with a TTL of `memory_ms`; a dropped row adds no keys and refreshes no TTL. Given
    (u1, 1), (u2, 1), (u2, 2), the first and third are therefore kept, which two chained
    `dropDuplicates` calls would get wrong. Pass `by_uuid=False` if uuids are already unique.

    The result is materialized with `store`, so it is cheap to reread; `keep` selects its columns.
    `known_rows` is an optional upper bound on the row count. It never changes the result, but
    skips hot device detection when the input is too small to contain any.

    Named `scopes` compare ways of partitioning rows across jobs in a single shuffle. Each lists
    the columns that key its state: the device key plus any others. The result then contains the
    rows kept by any scope, with a boolean column per scope indicating whether it keeps the row.
    """
    if known_rows is not None and known_rows <= SMALL_GROUP_ROWS.of(df.sparkSession):
        lanes_df = with_device_lane(df)
    else:
        lanes_df = assign_bounded_lanes(
            df, order_cols, [memory_ms], by_uuid, scopes.values()
        )
    return store(
        _kept(lanes_df, order_cols, keep or df.columns, memory_ms, by_uuid, scopes)
    )


def with_dedup_verdicts(
    measurements: DataFrame, keep: Sequence[str], memory_ms: int = DEDUP_TTL_MS
) -> DataFrame:
    """Return the `keep` columns of each delivery, along with its `drop_duplicates` outcome.

    `verdict` is kept, dup_uuid or dup_ts, and `duplicate_of` is the ID of the original delivery.
    """
    regular_df, oversized_df = assign_lanes(measurements)
    required_cols = sorted({*keep, "uuid"})
    annotated_df = with_originals(
        regular_df, ARRIVAL_ORDER, required_cols, _original=memory_ms
    )
    if oversized_df is not None:
        annotated_df = annotated_df.union(
            _join_originals(oversized_df, memory_ms).select(*annotated_df.columns)
        )
    original = col("_original")
    verdict = (
        when(original.isNull(), "kept")
        .when(original["uuid"] == col("uuid"), "dup_uuid")
        .otherwise("dup_ts")
    )
    return annotated_df.select(
        *keep, verdict.alias("verdict"), original["delivery_id"].alias("duplicate_of")
    )


def count_kept_per_uuid(
    measurements: DataFrame, ttls_ms: Mapping[str, int]
) -> DataFrame:
    """Count the rows kept per device and uuid under each named TTL.

    All TTLs share one shuffle. A uuid that is not kept under any TTL may be omitted.
    """
    key_cols = ["uuid", *DEVICE_KEY]
    lanes_df = assign_bounded_lanes(measurements, ARRIVAL_ORDER, ttls_ms.values())
    return (
        with_originals(lanes_df, ARRIVAL_ORDER, key_cols, **ttls_ms)
        .groupBy(*key_cols)
        .agg(*(count_if(col(name).isNull()).alias(name) for name in ttls_ms))
    )


def assign_bounded_lanes(
    df: DataFrame,
    order_cols: Sequence[str],
    ttls_ms: Collection[int],
    by_uuid: bool = True,
    scopes: Collection[Sequence[str]] = (DEVICE_KEY,),
) -> DataFrame:
    """Return the rows that may survive deduplication, each in a `_lane` small enough for one task.

    No scope spans multiple devices, so the same lanes are valid for all `scopes`.
    """
    if min(ttls_ms) <= 0:
        raise ValueError("the duplicate memory must be longer than zero")
    regular_df, oversized_df = assign_lanes(df, by_uuid)
    if oversized_df is None:
        return regular_df
    candidate_dfs = [
        find_dedup_candidates(oversized_df, order_cols, ttls_ms, by_uuid, scope)
        for scope in scopes
    ]
    return union_by_name(
        regular_df, functools.reduce(lambda a, b: a.union(b).distinct(), candidate_dfs)
    )


def _kept(
    df: DataFrame,
    order_cols: Sequence[str],
    keep: Sequence[str],
    memory_ms: int,
    by_uuid: bool = True,
    scopes: Mapping[str, Sequence[str]] = _DEVICE_SCOPES,
) -> DataFrame:
    annotated_df = with_originals(
        df, order_cols, keep, by_uuid, scopes, **dict.fromkeys(scopes, memory_ms)
    )
    kept_flags = {name: isnull(name) for name in scopes}
    deduped_df = annotated_df.filter(
        functools.reduce(operator.or_, kept_flags.values())
    )
    return deduped_df.withColumns(kept_flags).drop(*_DEVICE_SCOPES)


def _join_originals(oversized_df: DataFrame, memory_ms: int) -> DataFrame:
    """Add `_original` to the rows of oversized lanes by joining them to the few kept rows.

    Kept rows with the same key are at least one TTL apart. Joining on the key and the arrival
    period therefore yields at most two candidates per row, and at most one is still in the state.
    """
    candidates_df = find_dedup_candidates(oversized_df, ARRIVAL_ORDER, [memory_ms])
    deduped_df = materialize(
        _kept(
            candidates_df,
            ARRIVAL_ORDER,
            [*DEVICE_KEY, *ARRIVAL_ORDER, "uuid", "ts"],
            memory_ms,
        )
    )
    arrival_ms = unix_millis("arrived_at")
    position = struct(*ARRIVAL_ORDER)
    period = period_index(arrival_ms, memory_ms)
    deduped_df = deduped_df.withColumn("_period", explode(array(period, period + 1)))
    joined_df = oversized_df.withColumn("_period", period)
    for key in ("uuid", "ts"):
        join_key = struct("_period", key, *DEVICE_KEY)
        originals_df = deduped_df.select(
            join_key.alias("_place"),
            position.alias("_from"),
            (arrival_ms + memory_ms).alias("_until"),
            struct("delivery_id", "uuid").alias(f"_same_{key}"),
        )
        within_ttl = (col("_from") < position) & (arrival_ms < col("_until"))
        joined_df = joined_df.join(
            originals_df, (join_key == col("_place")) & within_ttl, "left"
        )
        joined_df = joined_df.drop("_place", "_from", "_until")
    return joined_df.withColumn("_original", coalesce("_same_uuid", "_same_ts"))
