"""Partitioning of measurements into lanes: groups of rows that can be deduplicated independently.

Rows affect each other only through a shared uuid or ts, so a typical device is one lane. A hot
device gets one lane per ts, and the few lanes linked by a shared uuid are merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, xxhash64

from fleetgauge.operators.frames import join_lookup, union_by_name
from fleetgauge.operators.skew import build_hot_key_predicate
from fleetgauge.session import SMALL_GROUP_ROWS
from fleetgauge.sources.scratch import materialize
from fleetgauge.sources.tables import DEVICE_KEY

# A device's linked lanes collapse into one if they are small or don't converge in this many rounds.
_MAX_MERGE_ROUNDS = 4


def with_device_lane(df: DataFrame) -> DataFrame:
    """Assign the same `_lane` to all rows of a device."""
    return df.withColumn("_lane", xxhash64(*DEVICE_KEY))


def assign_lanes(
    df: DataFrame, by_uuid: bool = True
) -> tuple[DataFrame, DataFrame | None]:
    """Add `_lane` and return (rows in lanes that fit one task, rows in oversized lanes or None).

    Lane IDs are hashes. A collision merges two lanes, which is harmless.
    """
    device_lanes_df = with_device_lane(df)
    is_hot = build_hot_key_predicate(df, DEVICE_KEY)
    if is_hot is None:
        return device_lanes_df, None

    hot_df = sizing_df = df.filter(is_hot).withColumn(
        "_lane", xxhash64(*DEVICE_KEY, "ts")
    )
    if by_uuid:
        hashed_keys = xxhash64(*DEVICE_KEY).alias("_device"), xxhash64(
            *DEVICE_KEY, "uuid"
        ).alias("_uuid")
        links_df = materialize(hot_df.select(*hashed_keys, "_lane"))
        merges_df = materialize(_find_lane_merges(links_df))
        hot_df = _apply_lane_merges(hot_df, merges_df)
        sizing_df = _apply_lane_merges(links_df, merges_df)
    is_oversized = build_hot_key_predicate(sizing_df, ["_lane"])
    if is_oversized is None:
        return union_by_name(device_lanes_df.filter(~is_hot), hot_df), None
    regular_df = union_by_name(
        device_lanes_df.filter(~is_hot), hot_df.filter(~is_oversized)
    )
    return regular_df, materialize(hot_df.filter(is_oversized))


def _find_lane_merges(links_df: DataFrame) -> DataFrame:
    """Map each linked `_lane` to a `_target` lane so that every `_uuid` ends up in a single lane."""

    def find_split_uuids(pairs_df: DataFrame) -> DataFrame:
        lane_bounds = F.min("_lane").alias("_low"), F.max("_lane").alias("_high")
        uuids_df = pairs_df.groupBy("_uuid").agg(
            *lane_bounds, count("*").alias("_rows")
        )
        return materialize(uuids_df.filter("_low != _high"))

    def build_merges(
        pairs_df: DataFrame, uuids_df: DataFrame, target: Column
    ) -> DataFrame:
        return (
            join_lookup(pairs_df, uuids_df, ["_uuid"])
            .groupBy("_lane")
            .agg(target.alias("_target"))
        )

    split_uuids_df = find_split_uuids(links_df)
    device_lane = F.min("_device")
    linked_row_count = split_uuids_df.agg(F.sum("_rows")).first()[0] or 0
    if linked_row_count <= SMALL_GROUP_ROWS.of(links_df.sparkSession):
        return build_merges(links_df, split_uuids_df, device_lane)
    cross_lane_df = join_lookup(
        links_df, split_uuids_df, ["_uuid"], "left_semi"
    ).distinct()
    cross_lane_df = materialize(cross_lane_df.withColumn("_origin", col("_lane")))
    for target in [F.min("_low")] * _MAX_MERGE_ROUNDS + [device_lane]:
        cross_lane_df = materialize(
            _apply_lane_merges(
                cross_lane_df,
                materialize(build_merges(cross_lane_df, split_uuids_df, target)),
            )
        )
        split_uuids_df = find_split_uuids(cross_lane_df)
        if split_uuids_df.isEmpty():
            break
    return cross_lane_df.select(
        col("_origin").alias("_lane"), col("_lane").alias("_target")
    ).distinct()


def _apply_lane_merges(df: DataFrame, merges_df: DataFrame) -> DataFrame:
    joined_df = join_lookup(df, merges_df, ["_lane"], "left")
    return joined_df.withColumn("_lane", coalesce("_target", "_lane")).drop("_target")
