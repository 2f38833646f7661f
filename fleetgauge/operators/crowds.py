"""Pre-filtering of very large duplicate groups, such as those from mass redelivery or a stuck clock.

A dropped row never affects other rows, so guaranteed duplicates can be pruned before their lane is
sent to a single task. Among rows sharing a key, only the first to arrive after the key's TTL
expires can be kept. Those arrival times are found from per-key bitmaps, which Spark aggregates
map-side at one bit per millisecond, regardless of the number of duplicates.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Collection, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    col,
    count,
    explode,
    lit,
    pmod,
    struct,
    unix_millis,
    when,
)

from fleetgauge.functions.clock import period_index
from fleetgauge.operators.frames import first_rows, join_summary
from fleetgauge.session import SMALL_GROUP_ROWS
from fleetgauge.sources.tables import DEVICE_KEY

# The size of Spark's bitmaps, in bits.
_BITMAP_SPAN_MS = 32_768


def find_dedup_candidates(
    oversized_df: DataFrame,
    order_cols: Sequence[str],
    ttls_ms: Collection[int],
    by_uuid: bool = True,
    scope: Sequence[str] = DEVICE_KEY,
) -> DataFrame:
    """Return the rows of oversized lanes that may survive deduplication per `scope` under any TTL."""
    # Prune mid-sized groups too: with a coarse clock, thousands of them can merge into one lane.
    hot_key_threshold = SMALL_GROUP_ROWS.of(oversized_df.sparkSession) // 500
    key_pairs = {"ts": "uuid", "uuid": "ts"} if by_uuid else {"ts": "ts"}
    flagged_df = oversized_df.withColumn("_ms", unix_millis(order_cols[0]))
    for key, other_key in key_pairs.items():
        # The `_tangled` flag marks a key that occurs with multiple values of the other key.
        key_flags_df = oversized_df.groupBy(key, *scope).agg(
            (F.min(other_key) != F.max(other_key)).alias(f"_{key}_tangled"),
            (count("*") > hot_key_threshold).alias(f"_{key}_hot"),
        )
        flagged_keys_df = key_flags_df.filter(f"_{key}_tangled OR _{key}_hot")
        flagged_df = join_summary(flagged_df, flagged_keys_df, [key, *scope], "left")
        flagged_df = flagged_df.fillna(False, [f"_{key}_tangled", f"_{key}_hot"])

    candidates_df = flagged_df
    for key, other_key in key_pairs.items():
        is_hot = col(f"_{key}_hot")
        is_independent = ~col(f"_{other_key}_tangled")
        times_df = _find_candidate_times(
            flagged_df.filter(is_hot), [key, *scope], is_independent, ttls_ms
        )
        candidates_df = join_summary(
            candidates_df, times_df, [key, *scope, "_ms"], "left"
        )
        candidates_df = candidates_df.filter(~is_hot | col("_chance")).drop("_chance")

    # Among rows with the same arrival time and conflict keys, only the first can be kept.
    conflict_keys = [col("ts")]
    if by_uuid:
        conflict_keys = [
            when(col("_uuid_tangled"), col("uuid")),
            when(col("_ts_tangled") | ~col("_uuid_tangled"), col("ts")),
        ]
    keyed_df = candidates_df.select(
        *oversized_df.columns, struct(*scope, *conflict_keys).alias("_rivals")
    )
    return first_rows(keyed_df, [order_cols[0], "_rivals"], order_cols).select(
        *oversized_df.columns
    )


def _find_candidate_times(
    df: DataFrame,
    key_cols: Sequence[str],
    is_independent: Column,
    ttls_ms: Collection[int],
) -> DataFrame:
    """Return the arrival times `_ms` at which a key may be absent from the deduplication state.

    A row matching `is_independent` is always kept if its key is absent. Any other row may be
    dropped as a duplicate on its second key, so both outcomes are tracked.
    """

    def scan_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group, expiry_times = None, deque()
        for batch in batches:
            row_indices, candidate_times = [], []
            for index, row in enumerate(batch.to_pylist()):
                start_ms = row["_start"]
                if row["_trial"] != current_group:
                    current_group = row["_trial"]
                    expiry_times = deque([start_ms])
                arrival_bits = int.from_bytes(row["_all"], "little")
                independent_bits = int.from_bytes(row["_sure"], "little")
                while remaining_bits := arrival_bits >> (
                    offset := max(expiry_times[0] - start_ms, 0)
                ):
                    bit = offset + (remaining_bits & -remaining_bits).bit_length() - 1
                    arrival_ms = start_ms + bit
                    row_indices.append(index)
                    candidate_times.append(arrival_ms)
                    expiry_times.append(arrival_ms + current_group["_memory"])
                    while expiry_times[0] <= arrival_ms:
                        expiry_times.popleft()
                    if not independent_bits >> bit & 1:
                        expiry_times.appendleft(arrival_ms + 1)
            groups = batch["_trial"].take(pa.array(row_indices, pa.int64()))
            yield pa.record_batch(
                [groups, pa.array(candidate_times, pa.int64())], ["_trial", "_ms"]
            )

    bit_position = pmod("_ms", lit(_BITMAP_SPAN_MS))
    bucket_start = period_index("_ms", _BITMAP_SPAN_MS) * _BITMAP_SPAN_MS
    bitmaps_df = (
        df.groupBy(bucket_start.alias("_start"), *key_cols)
        .agg(
            bitmap_construct_agg(bit_position).alias("_all"),
            bitmap_construct_agg(when(is_independent, bit_position)).alias("_sure"),
        )
        .withColumn("_memory", explode(lit(sorted(set(ttls_ms)))))
        .select(struct(*key_cols, "_memory").alias("_trial"), "_start", "_all", "_sure")
    )
    return (
        bitmaps_df.repartition("_trial")
        .sortWithinPartitions("_trial", "_start")
        .mapInArrow(
            scan_bitmaps, bitmaps_df.selectExpr("_trial", "_start AS _ms").schema
        )
        .select("_trial.*", "_ms", lit(True).alias("_chance"))
        .drop("_memory")
        .distinct()
    )
