"""Blocked all-pairs comparison within a large group, without materializing a row per pair.

The group is split into *blocks* of bounded size, and each pair of blocks forms one *tile*. A task
compares a tile's two blocks as matrices and returns only the matches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, greatest, least, lit, sequence

from fleetgauge.llm import arrays

TILE_KEY = ("low_block", "high_block")

_VALUES_PER_PRODUCT = 1024


def replicate_to_tiles(df: DataFrame, block: Column, partners: Column) -> DataFrame:
    """Replicate each row to the tiles that pair its `block` with the first `partners` blocks."""
    other_block = explode(sequence(lit(0), partners - 1))
    paired = df.withColumn("block", block).withColumn("other", other_block)
    return paired.withColumns(
        {"low_block": least("block", "other"), "high_block": greatest("block", "other")}
    ).drop("other")


def get_block_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks. They are identical for a diagonal tile."""
    blocks, (low, high) = tile["block"].to_numpy(), (
        tile[name][0].as_py() for name in TILE_KEY
    )
    return np.flatnonzero(blocks == low), np.flatnonzero(blocks == high)


def intersection_sizes(
    values: np.ndarray,
    sizes: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Return the intersection size for each pair of a left set and a different right set.

    `values` holds the concatenated sets, and `sizes` gives their lengths.
    """
    order = np.argsort(values)
    is_first = arrays.changes(values[order])
    is_repeated = ~(is_first & np.append(is_first[1:], True))
    set_indices = arrays.group_indices(sizes)[order[is_repeated]]
    columns = np.cumsum(is_first[is_repeated]) - 1
    split_points = np.flatnonzero(np.diff(columns // _VALUES_PER_PRODUCT)) + 1

    intersections = np.zeros((len(left_indices), len(right_indices)))
    for chunk_sets, chunk_columns in zip(
        np.split(set_indices, split_points), np.split(columns, split_points)
    ):
        incidence = np.zeros((len(sizes), _VALUES_PER_PRODUCT), np.float32)
        incidence[chunk_sets, chunk_columns % _VALUES_PER_PRODUCT] = 1
        intersections += incidence[left_indices] @ incidence[right_indices].T
    return intersections
