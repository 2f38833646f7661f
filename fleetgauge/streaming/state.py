"""Job state persisted between micro-batches: scalar values and Parquet tables.

After each batch, a small manifest named after the batch records the scalars and the directories
that make up each table. The previous batch's state stays current until the manifest is published.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetgauge.sources.files import Files


class State:
    """State committed by the latest `batch` under `checkpoint`, plus the next batch's changes.

    `notes` holds the scalar values. All `writes` must run before the changes are committed.
    """

    def __init__(self, spark: SparkSession, checkpoint: str, fs: Files):
        self._spark = spark
        self.checkpoint = checkpoint
        self._files = fs
        self._records = f"{checkpoint}/state"
        self._folders = f"{checkpoint}/tables"
        self._copies = f"{checkpoint}/pinned"
        self.batch = max(fs.names(self._records), default="")
        manifest = (
            json.loads(fs.read_text(f"{self._records}/{self.batch}"))
            if self.batch
            else {}
        )
        self.notes: dict[str, int | None] = manifest.get("notes", {})
        self.writes: list[Callable[[], None]] = []
        self._before: dict[str, dict] = manifest.get("tables", {})
        self._after = dict(self._before)
        self._pinned: set[str] = set()

    def recall(self, name: str) -> DataFrame | None:
        """Read a state table as of the last commit, or return None if it does not exist."""
        return self._read(self._before[name]) if name in self._before else None

    def remember(self, name: str, df: DataFrame) -> None:
        """Overwrite a state table."""
        self._add(name, df, None, {})

    def remember_until(
        self, name: str, df: DataFrame, expiry_ms: int, now_ms: int
    ) -> None:
        """Append rows that expire at `expiry_ms` to a state table, and evict its expired parts."""
        parts = self._before[name]["parts"] if name in self._before else {}
        self._add(
            name,
            df,
            expiry_ms,
            {
                part: part_expiry
                for part, part_expiry in parts.items()
                if part_expiry > now_ms
            },
        )

    def pin(self, name: str, read_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return a table snapshot that stays fixed until the next commit, even after a crash."""
        path = f"{self._copies}/{name}"
        if not self._files.exists(path):
            staging_path = self._files.new_path(self._copies)
            read_fn().write.parquet(staging_path)
            self._files.publish(staging_path, path)
        self._pinned.add(path)
        return self._spark.read.parquet(path)

    def unused_folders(self) -> list[str]:
        """List table directories the committed state does not reference, for cleanup between runs."""
        existing_paths = {
            f"{self._folders}/{name}" for name in self._files.names(self._folders)
        }
        return sorted(existing_paths - self._paths(*self._before.values()))

    def size(self) -> tuple[int, int]:
        """Return the row count and byte size of the state passed to the next batch."""
        row_count = sum(self._read(table).count() for table in self._after.values())
        return row_count, sum(map(self._files.size, self._paths(*self._after.values())))

    def commit(self, batch_name: str) -> None:
        """Commit the pending changes for `batch_name` and clean up superseded files."""
        manifest_json = json.dumps({"notes": self.notes, "tables": self._after})
        self._files.publish_text(f"{self._records}/{batch_name}", manifest_json)
        obsolete_paths = self._paths(*self._before.values()) - self._paths(
            *self._after.values()
        )
        for path in obsolete_paths | self._pinned:
            self._files.discard(path)
        if self.batch:
            self._files.discard(f"{self._records}/{self.batch}")

    def _add(
        self, name: str, df: DataFrame, expiry_ms: int | None, retained_parts: dict
    ) -> None:
        path = self._files.new_path(self._folders, name)
        self.writes.append(functools.partial(df.write.parquet, path))
        parts = retained_parts | {path.rpartition("/")[2]: expiry_ms}
        self._after[name] = {"schema": df.schema.jsonValue(), "parts": parts}

    def _paths(self, *tables: dict) -> set[str]:
        return {
            f"{self._folders}/{part}" for table in tables for part in table["parts"]
        }

    def _read(self, table: dict) -> DataFrame:
        schema = StructType.fromJson(table["schema"])
        return self._spark.read.schema(schema).parquet(*self._paths(table))
