"""Hot key detection, which limits skew-handling overhead to keys too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from fleetgauge.session import SMALL_GROUP_ROWS, get_shuffle_task_count

_BUCKETS_PER_TASK = 16


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate that matches rows with hot keys, or None if there are none.

    A key is hot if its row count exceeds both `SMALL_GROUP_ROWS` and half the average per task.
    Rows are counted per hash bucket, so the collected result scales with cluster size rather than
    data size, and the predicate needs no join. It also matches low-volume keys that share a bucket
    with a hot key, which adds overhead but never changes results.
    """
    spark = df.sparkSession
    num_tasks = get_shuffle_task_count(spark)
    bucket = pmod(xxhash64(lit(0), *keys), lit(num_tasks * _BUCKETS_PER_TASK))
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    threshold = max(
        SMALL_GROUP_ROWS.of(spark), sum(bucket_counts.values()) // (2 * num_tasks)
    )
    hot_buckets = [
        bucket_id for bucket_id, count in bucket_counts.items() if count > threshold
    ]
    return bucket.isin(hot_buckets) if hot_buckets else None
