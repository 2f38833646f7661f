"""Append-only streaming sinks stored as plain Parquet, with one directory per micro-batch."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetgauge.sources.files import Files


def append_batch(df: DataFrame, log_dir: str, batch: str) -> None:
    """Atomically append a batch to a log exactly once. Retries skip a batch that already exists."""
    fs = Files(df.sparkSession, log_dir)
    if not fs.exists(f"{log_dir}/{batch}"):
        staging_dir = fs.new_path(log_dir)
        df.write.parquet(staging_dir)
        fs.publish(staging_dir, f"{log_dir}/{batch}")


def route_batch(
    df: DataFrame,
    route: Column,
    columns: Mapping[str, Sequence[str]],
    parent_dir: str,
    batch: str,
) -> None:
    """Like `append_batch`, but write each row to the log named by `route`, in a single pass."""
    fs = Files(df.sparkSession, parent_dir)
    pending_logs = [
        name for name in columns if not fs.exists(f"{parent_dir}/{name}/{batch}")
    ]
    if not pending_logs:
        return
    staging_dir = fs.new_path(parent_dir)
    try:
        route_dirs = fs.write_routes(df, route, columns, staging_dir)
        for name in pending_logs:
            fs.publish(route_dirs[name], f"{parent_dir}/{name}/{batch}")
    finally:
        fs.discard(staging_dir)


def read_log(spark: SparkSession, *log_dirs: str) -> DataFrame:
    """Read all committed batches from one or more logs with the same schema."""
    return spark.read.option("recursiveFileLookup", True).parquet(*log_dirs)


def read_log_stream(
    spark: SparkSession, log_dir: str, schema: StructType | str
) -> DataFrame:
    """Stream a log from its first batch. Safe to call before the log's writer has started."""
    Files(spark, log_dir).make_folder(log_dir)
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(log_dir)
    )
