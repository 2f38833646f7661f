"""Replay a stored table through streaming jobs in arrival order."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.session import REPLAY_MINUTES
from fleetgauge.sources.files import Files
from fleetgauge.sources.outputs import Outputs
from fleetgauge.sources.tables import InputTable
from fleetgauge.streaming.runner import (
    StreamJob,
    run_available_now,
    limit_batch_duration,
)

JobBuilder = Callable[[DataFrame, str, str], Sequence[StreamJob]]


def replay(
    spark: SparkSession,
    table: InputTable,
    data_dir: str,
    output_dir: str | None,
    build_jobs: JobBuilder,
    batch_minutes: int | None = None,
) -> str:
    """Run `build_jobs(stream, sink, checkpoint)` over a whole table and return the sink path.

    This behaves like a live job catching up on a backlog: it processes the table in arrival order,
    `batch_minutes` at a time, regardless of size or file layout. Rerunning with the same
    `output_dir` resumes from the checkpoint and picks up newly added files.
    """
    sink = Outputs(spark, output_dir).location
    jobs = build_jobs(
        read_table_stream(spark, table, data_dir), sink, f"{sink}/checkpoints"
    )
    run_available_now(
        limit_batch_duration(jobs, batch_minutes or REPLAY_MINUTES.of(spark)),
        finish=True,
    )
    return sink


def read_table_stream(
    spark: SparkSession, table: InputTable, data_dir: str
) -> DataFrame:
    """Read a table in `data_dir` as a streaming DataFrame."""
    location = table.location(data_dir)
    # The file stream source accepts a directory or a glob, but not the path of a single file.
    is_file = Files(spark, location).is_file(location)
    path_glob = f"{location[:-1]}[{location[-1]}]" if is_file else location
    return table.spread(
        spark.readStream.schema(table.schema).parquet(path_glob), location
    )
