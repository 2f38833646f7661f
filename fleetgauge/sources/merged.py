"""Versioned Parquet tables that support merges with concurrent readers.

A merge must delete and insert rows atomically, which plain Parquet does not support. Each write
goes to a new directory and is committed by publishing a small manifest that lists the directories
in that version. Readers see either the old or the new snapshot. Each table has a single writer.
Replace this module with a transactional table format where one is available.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, unix_millis
from pyspark.sql.types import StructType

from fleetgauge.functions.clock import HOUR, period_index
from fleetgauge.sources.files import Files
from fleetgauge.sources.scratch import materialize

# Number of versions a reader can lag behind an active writer before its files are deleted.
RETAINED_VERSIONS = 60


class Table:
    """A versioned table at `location`, optionally partitioned by the timestamp column `timed_by`.

    Each partition covers one period of `period_ms`, indexed from the Unix epoch. A merge reads and
    rewrites only the affected partitions. Write methods return `self` for chaining.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        timed_by: str | None = None,
        period_ms: int = HOUR,
    ):
        self.spark = spark
        self.location = location
        self._time, self._period_ms = timed_by, period_ms
        self._files = Files(spark, location)
        self._superseded: list[tuple[int, str]] = []
        versions = self._files.names(f"{location}/versions")
        self._head = {"version": 0, "batch": "", "schema": None, "folders": {}}
        if versions:
            self._head = json.loads(
                self._files.read_text(f"{location}/versions/{versions[-1]}")
            )

    @property
    def version(self) -> int:
        """The number of commits to the table, or 0 if it does not exist yet."""
        return self._head["version"]

    @property
    def periods(self) -> set[int]:
        """The period indexes of the non-empty partitions."""
        return set(self._head["folders"].values()) - {None}

    def periods_of(self, df: DataFrame) -> set[int]:
        """Return the period indexes of the partitions that `df` would be written to."""
        return {row[0] for row in df.select(self._period()).distinct().collect()}

    def has_batch(self, batch: str | None) -> bool:
        """Return whether a micro-batch is already committed, so that a retry can skip it."""
        return batch is not None and batch <= self._head["batch"]

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read the table, optionally pruned to the partitions in `periods`."""
        if not self.version:
            raise FileNotFoundError(f"there is no table at {self.location}")
        paths = [
            f"{self.location}/{directory}"
            for directory, period in self._head["folders"].items()
            if periods is None or period in periods
        ]
        return self.spark.read.schema(
            StructType.fromJson(self._head["schema"])
        ).parquet(*paths)

    def replace(
        self,
        df: DataFrame,
        periods: Collection[int] | None = None,
        batch: str | None = None,
    ) -> Table:
        """Overwrite the table, or only the given `periods`, with `df`. Idempotent per `batch`."""
        if not self.has_batch(batch):
            self._commit(self._write(df), periods, df.schema, batch)
        return self

    def append(self, df: DataFrame, batch: str | None = None) -> Table:
        """Append `df`. Idempotent per `batch`."""
        return self.replace(df, (), batch)

    def insert_new(self, df: DataFrame, key_cols: Sequence[str]) -> Table:
        """Insert rows whose key is not in the table. Rows sharing a key must share a timestamp."""
        if not self.version:
            return self.append(df)
        existing_df = self.read(() if self._time else None)
        if self._time:
            df = materialize(df)
            min_micros = df.agg(unix_micros(F.min(self._time))).first()[0] or 0
            is_recent = col(self._time) >= timestamp_micros(lit(min_micros))
            existing_df = self.read(self.periods_of(df)).filter(is_recent)
        new_df = materialize(
            df.join(existing_df, list(key_cols), "left_anti").select(*df.columns)
        )
        return self if new_df.isEmpty() else self.append(new_df)

    def upsert(self, df: DataFrame, key_cols: Sequence[str]) -> Table:
        """Insert `df`, replacing any existing rows with the same key."""
        return self.merge(
            df,
            lambda old, new: new.unionByName(
                old.join(new, list(key_cols), "left_anti")
            ),
        )

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: str | None = None,
    ) -> Table:
        """Overwrite the partitions affected by `df` with `merge_fn(existing_df, df)`."""
        if not self.version:
            return self.replace(df, batch=batch)
        df = materialize(df)
        if df.isEmpty():
            return self
        periods = self.periods_of(df) if self._time else None
        return self.replace(merge_fn(self.read(periods), df), periods, batch)

    def purge(self, periods: Collection[int]) -> Table:
        """Drop the given partitions and immediately delete superseded files written by this run."""
        if periods:
            self._commit({}, periods, StructType.fromJson(self._head["schema"]), None)
            self._release(self.version)
        return self

    def unused_folders(self) -> list[str]:
        """List unreferenced data directories, for cleanup while no writer is active."""
        data_dir = f"{self.location}/data"
        unreferenced = []
        for write_dir in self._files.names(data_dir):
            partitions = [
                name
                for name in self._files.names(f"{data_dir}/{write_dir}")
                if "=" in name
            ]
            paths = [f"data/{write_dir}/{name}" for name in partitions] or [
                f"data/{write_dir}"
            ]
            unreferenced += [
                path for path in paths if path not in self._head["folders"]
            ]
        return [f"{self.location}/{path}" for path in unreferenced]

    def _period(self) -> Column:
        return period_index(unix_millis(self._time), self._period_ms)

    def _write(self, df: DataFrame) -> dict[str, int | None]:
        path = self._files.new_path(f"{self.location}/data", "write")
        if not self._time:
            df.write.parquet(path)
            return {path: None}
        # Rebalance to avoid every task writing a small file to every partition.
        rebalanced_df = df.withColumn("period", self._period()).hint(
            "rebalance", "period"
        )
        rebalanced_df.write.partitionBy("period").parquet(path)
        return {
            f"{path}/{name}": int(name.split("=")[1])
            for name in self._files.names(path)
        }

    def _version_file(self, version: int) -> str:
        return f"{self.location}/versions/{version:012d}.json"

    def _commit(
        self,
        added_dirs: Mapping[str, int | None],
        replaced_periods: Collection[int] | None,
        schema: StructType,
        batch: str | None,
    ) -> None:
        old_dirs = self._head["folders"]
        dirs = {
            path.removeprefix(f"{self.location}/"): period
            for path, period in added_dirs.items()
        }
        if replaced_periods is not None:
            dirs |= {
                path: period
                for path, period in old_dirs.items()
                if period not in replaced_periods
            }
        manifest = {
            "version": self.version + 1,
            "batch": batch or self._head["batch"],
            "schema": schema.jsonValue(),
            "folders": dirs,
        }
        self._files.publish_text(
            self._version_file(manifest["version"]), json.dumps(manifest)
        )
        superseded_paths = [
            f"{self.location}/{path}" for path in old_dirs.keys() - dirs.keys()
        ]
        superseded_paths.append(self._version_file(self.version))
        self._head = manifest
        self._superseded += [(self.version, path) for path in superseded_paths]
        self._release(self.version - RETAINED_VERSIONS)

    def _release(self, version: int) -> None:
        """Delete files written by this instance that were superseded at or before `version`."""
        while self._superseded and self._superseded[0][0] <= version:
            self._files.discard(self._superseded.pop(0)[1])
