"""Materialize intermediate tables in shared storage and manage their lifecycle.

Results that are read more than once are written under `spark.checkpoint.dir`. This survives
executor loss, truncates lineage in iterative jobs, and gives Spark accurate size statistics, so
that it only broadcasts tables that are actually small.
"""

from __future__ import annotations

import atexit
import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when

from fleetgauge.session import configured
from fleetgauge.sources.files import Files

_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)

# Default Parquet row group size, which each writer buffers in memory.
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Must be set except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetgauge-"))
    return sc.getCheckpointDir()


def create_temp_location(spark: SparkSession) -> str:
    """Return a unique path in the shared directory that is deleted at process exit."""
    shared_dir = get_shared_dir(spark)
    fs = Files(spark, shared_dir)
    location = fs.new_path(shared_dir, "fleetgauge-result")

    @atexit.register
    def cleanup() -> None:
        with suppress(Py4JError, ConnectionError):
            fs.discard(location)

    return location


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Open a scope that deletes the tables written by `materialize` within it on exit."""
    shared_dir = get_shared_dir(spark)
    fs = Files(spark, shared_dir)
    scratch_dir = fs.new_path(shared_dir, "fleetgauge-scratch")
    token = _scope_dir.set(scratch_dir)
    try:
        yield
    finally:
        _scope_dir.reset(token)
        fs.discard(scratch_dir)


def create_scratch_location(spark: SparkSession) -> str:
    """Return a unique path that is deleted on scope exit, or at process exit if unscoped."""
    scratch_dir = _scope_dir.get()
    return (
        f"{scratch_dir}/{uuid.uuid4().hex}"
        if scratch_dir
        else create_temp_location(spark)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to scratch storage and read them back to avoid recomputation."""
    spark = rows.sparkSession
    location = create_scratch_location(spark)
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def materialize_partitioned(rows: DataFrame, *predicates: Column) -> DataFrame:
    """Like `materialize`, but partition the files by the results of a few `predicates`.

    Filters on a predicate's underlying columns can then skip files using Parquet statistics.
    """
    spark = rows.sparkSession
    num_partitions = 2 ** len(predicates)
    location = create_scratch_location(spark)
    bitmask = sum(
        when(predicate, 2**i).otherwise(0) for i, predicate in enumerate(predicates)
    )
    writer = rows.withColumn("_part", bitmask).write.partitionBy("_part")
    # One open writer per partition avoids a sort. They split a single writer's memory budget.
    with configured(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(num_partitions + 1)}
    ):
        writer.option("parquet.block.size", _ROW_GROUP_BYTES // num_partitions).parquet(
            location
        )
    return spark.read.schema(rows.schema).parquet(location, recursiveFileLookup=True)


def job(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function that returns its own output tables to delete intermediates on exit."""

    @functools.wraps(function)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with scratch_scope(spark):
            return function(spark, *args, **kwargs)

    return wrapper


def report(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result before deleting its intermediate tables."""

    @functools.wraps(function)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with scratch_scope(spark):
            return caller_context.run(materialize, function(spark, *args, **kwargs))

    return wrapper


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently in the caller's scope and return their results."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
