"""Streaming queries that run each micro-batch as an ordinary, fully parallel batch plan.

Spark's keyed state sends all rows for a key to one task, so a device with a third of the traffic
would cause severe skew. These jobs run the batch operators inside `foreachBatch` instead, and
persist state between batches as Parquet tables alongside Spark's checkpoint. Spark retries a
failed batch with the same input, and every write is keyed by batch name, so a restart neither
loses nor duplicates output.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import time
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetgauge.functions.clock import DAY, MINUTE
from fleetgauge.session import configured
from fleetgauge.sources.files import Files
from fleetgauge.sources.logs import append_batch
from fleetgauge.sources.scratch import scratch_scope, run_concurrently
from fleetgauge.sources.tables import Lookup
from fleetgauge.streaming.intake import ArrivalStats, slice_by_arrival_time
from fleetgauge.streaming.state import State

CHECKPOINT_INTERVAL = "10 seconds"

# For queries whose Spark-managed state would not fit in the executor heap.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_END_SUFFIX = "-end"


class MicroBatch:
    """The context passed to a step: a micro-batch's rows and the state from the previous batch.

    `final` is true for the empty batch that marks the end of the input. If the job has an arrival
    time column, `arrivals` holds the batch's stats and `backlog` counts the pending rows. A step
    may register intermediate DataFrames in `gauges`; they cost nothing unless a monitor counts them.
    """

    def __init__(
        self,
        rows: DataFrame,
        name: str,
        state: State,
        arrival_stats: ArrivalStats,
        backlog: int,
    ):
        self.rows = rows
        self.name = name
        self.state = state
        self.arrivals = arrival_stats
        self.backlog = backlog
        self.spark = rows.sparkSession
        self.final = name.endswith(_END_SUFFIX)
        self.started = time.monotonic()
        self.saving_seconds = 0.0
        self.gauges: dict[str, DataFrame] = {}
        self._writes: list[Callable[[], object]] = []

    def emit(self, log_path: str, rows: DataFrame) -> None:
        """Queue an exactly-once append of `rows` to a log."""
        self.later(lambda: append_batch(rows, log_path, self.name))

    def current(self, name: str, lookup: Lookup) -> DataFrame:
        """Return a lookup snapshot from this batch's first attempt, so retries are deterministic."""
        return self.state.pin(f"{name}-{self.name}", lookup)

    def later(self, write_fn: Callable[[], object]) -> None:
        """Defer an idempotent write so that the batch's writes can run concurrently."""
        self._writes.append(write_fn)

    def save(self) -> None:
        """Write the batch's output and state."""
        start_time = time.monotonic()
        run_concurrently(self.spark, *self._writes, *self.state.writes)
        self.saving_seconds = time.monotonic() - start_time


@dataclass
class StreamJob:
    """A streaming query that can be started, stopped and resumed from `checkpoint`.

    A downstream job has a higher `stage` than the job it reads from. `settings` override the
    session config for this query only.
    """

    name: str
    source: DataFrame
    checkpoint: str
    stage: int = field(default=0, kw_only=True)
    settings: Mapping[str, str] = field(default_factory=dict, kw_only=True)

    def writer(self) -> DataStreamWriter:
        raise NotImplementedError

    def start(self, interval: str | None = CHECKPOINT_INTERVAL) -> StreamingQuery:
        """Trigger a batch every `interval`; if None, process the available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        instance_id = hashlib.sha256(self.checkpoint.encode()).hexdigest()[:8]
        with configured(self.source.sparkSession, self.settings):
            return (
                self.writer()
                .queryName(f"{self.name}-{instance_id}")
                .option("checkpointLocation", f"{self.checkpoint}/query")
                .trigger(**trigger)
                .start()
            )

    def finish(self) -> None:
        """Mark the input as complete. Call only after the query has caught up and stopped."""


@dataclass
class SinkJob(StreamJob):
    """A query that uses native Spark operators and writes to a built-in sink."""

    sink_format: str
    options: Mapping[str, str]

    def writer(self) -> DataStreamWriter:
        return self.source.writeStream.format(self.sink_format).options(**self.options)


@dataclass
class StepJob(StreamJob):
    """A query that calls `step` on each micro-batch.

    If `arrival` names an arrival time column, each batch spans at most `batch_ms` of it, and a
    larger backlog is split into several batches. If `holds_windows` is set, a final batch closes
    all open windows at the end of the input. `monitor` is called after each batch is saved.
    """

    step: Callable[[MicroBatch], None]
    arrival: str | None = None
    batch_ms: int = DAY
    holds_windows: bool = False
    output_mode: str = "append"
    monitor: Callable[[MicroBatch], None] | None = None

    @functools.cached_property
    def _files(self) -> Files:
        return Files(self.source.sparkSession, self.checkpoint)

    def writer(self) -> DataStreamWriter:
        return self.source.writeStream.outputMode(self.output_mode).foreachBatch(
            lambda batch_df, batch_id: self._take_in(batch_df, f"{batch_id:012d}")
        )

    def state(self, spark: SparkSession) -> State:
        """Load the job's latest committed state."""
        return State(spark, self.checkpoint, self._files)

    def finish(self) -> None:
        spark = self.source.sparkSession
        last_batch = self.state(spark).batch
        if not last_batch or (
            self.holds_windows and not last_batch.endswith(_END_SUFFIX)
        ):
            self._run(
                spark.read.schema(self.source.schema).parquet().limit(0),
                last_batch + _END_SUFFIX,
            )

    def _take_in(self, batch_df: DataFrame, batch_name: str) -> None:
        if not self.arrival:
            self._run(batch_df, batch_name)
            return
        # A retry after a crash must slice the input identically, even if `batch_ms` has changed.
        slice_ms_path = f"{self.checkpoint}/pace/{batch_name}"
        if not self._files.exists(slice_ms_path):
            self._files.publish_text(slice_ms_path, str(self.batch_ms))
        with scratch_scope(batch_df.sparkSession), ExitStack() as cleanup:
            cleanup.callback(batch_df.persist().unpersist)
            slices = slice_by_arrival_time(
                batch_df, self.arrival, int(self._files.read_text(slice_ms_path))
            )
            for slice_index, (slice_df, arrival_stats, backlog) in enumerate(slices):
                self._run(
                    slice_df, f"{batch_name}-{slice_index:06d}", arrival_stats, backlog
                )
        self._files.discard(slice_ms_path)

    def _run(
        self,
        rows: DataFrame,
        batch_name: str,
        arrival_stats: ArrivalStats = ArrivalStats(),
        backlog: int = 0,
    ) -> None:
        state = self.state(rows.sparkSession)
        if batch_name <= state.batch:
            # Spark's stateful operators commit their state only once the batch is fully consumed.
            rows.write.format("noop").mode("append").save()
            return
        with scratch_scope(rows.sparkSession):
            batch = MicroBatch(rows, batch_name, state, arrival_stats, backlog)
            self.step(batch)
            batch.save()
            if self.monitor:
                self.monitor(batch)
        state.commit(batch_name)


def limit_batch_duration(jobs: Sequence[StreamJob], minutes: int) -> list[StreamJob]:
    """Return the jobs with each `StepJob` limited to `minutes` of arrival time per batch."""
    if minutes < 1:
        raise ValueError("a batch must be allowed at least a minute of arrivals")
    return [
        replace(job, batch_ms=minutes * MINUTE) if isinstance(job, StepJob) else job
        for job in jobs
    ]


def run_live(jobs: Sequence[StreamJob], interval: str = CHECKPOINT_INTERVAL) -> None:
    """Run jobs, checkpointing every `interval`, until any query in the session terminates.

    A failure stops all jobs and propagates, so that the cluster manager restarts the application.
    """
    streams = jobs[0].source.sparkSession.streams
    streams.resetTerminated()
    with ExitStack() as cleanup:
        for job in jobs:
            cleanup.callback(job.start(interval).stop)
        streams.awaitAnyTermination()


def run_available_now(jobs: Sequence[StreamJob], finish: bool = False) -> None:
    """Run jobs over all available input, stage by stage, and then stop.

    If `finish` is set, treat the input as complete and close any open windows.
    """

    def run_job(job: StreamJob) -> None:
        job.start(interval=None).awaitTermination()
        if finish:
            job.finish()

    for _, stage_jobs in itertools.groupby(
        sorted(jobs, key=lambda j: j.stage), lambda j: j.stage
    ):
        run_concurrently(
            jobs[0].source.sparkSession,
            *(functools.partial(run_job, job) for job in stage_jobs),
        )
