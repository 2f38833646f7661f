"""DataFrame helpers to select documents, materialize intermediates and join results back."""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable
from contextvars import copy_context

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from fleetgauge.session import configured
from fleetgauge.sources.scratch import materialize, scratch_scope

# Ids can be null or duplicated, so the join key combines the document id with a digest of its text.
DOCUMENT_KEY = ("doc_id", "digest")

# Shuffle files can be cleaned up as soon as a table is materialized. Small Arrow batches bound
# Python worker memory, and skew join optimization is forced so that hot keys are always split.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def store(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared scratch directory so that they survive executor loss.

    Materialize an aggregate before joining back to it. Spark then knows its actual size and can
    split skewed partitions, which it cannot do while the join reuses the aggregate's shuffle.
    """
    with configured(rows.sparkSession, _STEP_SETTINGS):
        return materialize(rows)


def stored_result(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transform to materialize its result and clean up its intermediates."""

    @functools.wraps(function)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        outer_context = copy_context()
        with scratch_scope(rows.sparkSession):
            return outer_context.run(store, function(rows, *args, **kwargs))

    return wrapper


def text_bytes(column_name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(column_name).cast("string"), lit("")).cast("binary")


def select_id_and_bytes(documents: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` as bytes."""
    return documents.select(col("doc_id").cast("long"), text_bytes().alias("text"))


def select_key_and_bytes(documents: DataFrame) -> DataFrame:
    """Select the `DOCUMENT_KEY` columns, and `text` as bytes."""
    return select_id_and_bytes(documents).select(
        "doc_id", xxhash64("text").alias("digest"), "text"
    )


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any columns of the same name."""
    temp_col = temp_column_name()
    with_struct = rows.withColumn(temp_col, struct_col)
    field_names = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: col(temp_col)[field] for field in field_names}
    ).drop(temp_col)


def with_lookup(
    rows: DataFrame,
    join_keys: dict[str, Column],
    lookup: DataFrame,
    build_fields: Callable[[Column], Column],
) -> DataFrame:
    """Left join `rows` to `lookup` and add the struct fields returned by `build_fields` as columns.

    `build_fields` receives the match's non-key columns as a struct, or null if there is no match.
    `join_keys` maps each key column of `lookup` to an expression over `rows`. The join is null-safe.
    """
    match_col, left_keys, right_keys = temp_column_name(), *(
        [temp_column_name() for _ in join_keys] for _ in range(2)
    )
    packed = lookup.select(*join_keys, struct(*lookup.drop(*join_keys).columns)).toDF(
        *right_keys, match_col
    )
    # Compute the join keys first to avoid shuffling text that is needed only for its digest.
    keyed = rows.withColumns(dict(zip(left_keys, join_keys.values())))
    conditions = [
        col(left).eqNullSafe(col(right)) for left, right in zip(left_keys, right_keys)
    ]
    joined = keyed.join(packed, conditions, "left")
    return with_struct_fields(joined, build_fields(col(match_col))).drop(
        match_col, *left_keys, *right_keys
    )


def with_document_lookup(
    documents: DataFrame, lookup: DataFrame, build_fields: Callable[[Column], Column]
) -> DataFrame:
    """Apply `with_lookup` using a lookup table with at most one row per `DOCUMENT_KEY`."""
    join_keys = {"doc_id": col("doc_id").cast("long"), "digest": xxhash64(text_bytes())}
    return with_lookup(documents, join_keys, lookup, build_fields)
