"""File operations for publishing results on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when


class Files:
    """Hadoop file system client for `location`. Only deletes paths created by this instance."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isFile()

    def size(self, path: str) -> int:
        """Return the total size in bytes of a file or directory tree."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def names(self, directory: str) -> list[str]:
        """List a directory's entries in sorted order, excluding those Spark treats as hidden."""
        if not self.exists(directory):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def new_path(self, parent_dir: str, prefix: str = "_draft") -> str:
        """Allocate a unique path under `parent_dir`. The default prefix hides it from readers."""
        path = f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"
        self._made.add(path)
        return path

    def publish(self, staging_path: str, target: str) -> None:
        """Atomically rename `staging_path` to `target`. Never overwrites an existing path."""
        destination = self._path(target)
        self._system.mkdirs(destination.getParent())
        if self.exists(target) or not self._rename(staging_path, target):
            raise FileExistsError(
                f"could not publish {target}; is another job writing there?"
            )
        if self._is_own(staging_path):
            self._made.discard(staging_path)
            self._made.add(target)

    def _rename(self, source: str, target: str) -> bool:
        """Try to rename `source`, leaving it in place if a concurrent writer created `target`."""
        if not self._system.rename(self._path(source), self._path(target)):
            return False
        # Renaming onto an existing directory also succeeds, but nests the source inside it.
        nested_path = f"{target}/{source.rpartition('/')[2]}"
        if not self.exists(nested_path):
            return True
        self._system.rename(self._path(nested_path), self._path(source))
        return False

    def publish_text(self, target: str, text: str) -> None:
        """Write a small text file atomically."""
        staging_path = self.new_path(target.rpartition("/")[0])
        self.write_text(staging_path, text)
        self.publish(staging_path, target)

    def discard(self, path: str) -> None:
        """Delete `path` if this instance created it or its parent; otherwise do nothing."""
        if self._is_own(path):
            self._system.delete(self._path(path), True)
            self._made.discard(path)

    def _is_own(self, path: str) -> bool:
        return path in self._made or path.rpartition("/")[0] in self._made

    def write_routes(
        self,
        df: DataFrame,
        route: Column,
        columns: Mapping[str, Sequence[str]],
        output_dir: str,
    ) -> dict[str, str]:
        """Write `df` partitioned by `route` in a single pass and return each route's directory.

        `columns` maps each route to its columns. Columns used only by other routes are set to null.
        """
        routed_df = df.withColumn("_route", route)
        projection = []
        for name in dict.fromkeys(name for names in columns.values() for name in names):
            routes = [key for key, names in columns.items() if name in names]
            in_all_routes = len(routes) == len(columns)
            projection.append(
                name
                if in_all_routes
                else when(col("_route").isin(routes), col(name)).alias(name)
            )
        routed_df.select("_route", *projection).write.partitionBy("_route").parquet(
            output_dir
        )
        route_dirs = {key: f"{output_dir}/_route={key}" for key in columns}
        for path in route_dirs.values():
            if not self.exists(path):
                routed_df.select(*projection).limit(0).write.parquet(path)
        return route_dirs
