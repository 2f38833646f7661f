"""Batch job outputs, stored as plain Parquet or text directories that any reader can open.

Spark's overwrite mode deletes before it writes, so a failed job would lose the existing output.
Instead, each output is written to a hidden staging directory and then renamed into place. The
previous output is archived under `_superseded`, because jobs never delete data from earlier runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetgauge.sources.files import Files
from fleetgauge.sources.merged import Table
from fleetgauge.sources.scratch import create_temp_location

# Only directories containing this marker file are treated as job outputs and can be replaced.
_MARKER = "_FLEETGAUGE"


class Outputs:
    """Manages a job's outputs under `location`, or in a temporary directory if none is given."""

    def __init__(self, spark: SparkSession, location: str | None):
        self.spark = spark
        self.location = (
            location.rstrip("/") if location else create_temp_location(spark)
        )
        self._files = Files(spark, self.location)
        self._superseded = f"{self.location}/_superseded"

    def table(self, name: str, timed_by: str | None = None) -> Table:
        """Return the named output as a `Table`."""
        return Table(self.spark, self._folder(name), timed_by)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self._folder(name))

    def store(self, name: str, df: DataFrame, append: bool = False) -> DataFrame:
        """Write `df` to an output, overwriting or appending, and return the stored output."""
        with self._draft() as staging_dir:
            df.write.parquet(staging_dir)
            self._install(staging_dir, name, append)
        return self.spark.read.schema(df.schema).parquet(self._folder(name))

    def export_text(self, name: str, lines_df: DataFrame) -> None:
        """Overwrite an output with text files written from a single-column DataFrame."""
        with self._draft() as staging_dir:
            lines_df.write.text(staging_dir)
            self._install(staging_dir, name, append=False)

    def split(
        self,
        df: DataFrame,
        route: Column,
        columns: Mapping[str, Sequence[str]],
        append: bool = False,
    ) -> list[DataFrame]:
        """Write each row to the output named by `route`, in a single pass.

        `columns` maps output names to their columns; outputs are returned in the same order.
        On disk, each output also contains the other outputs' columns, set to null.
        """
        with self._draft() as staging_dir:
            for name, path in self._files.write_routes(
                df, route, columns, staging_dir
            ).items():
                self._install(path, name, append)
        return [
            self.spark.read.schema(df.select(*col_names).schema).parquet(
                self._folder(name)
            )
            for name, col_names in columns.items()
        ]

    def not_yet_in(
        self, names: Sequence[str], df: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        """Return rows whose key is in none of the named outputs, for idempotent appends.

        The last key column must be numeric. Files outside its min/max range in `df` are skipped.
        """
        paths = list(filter(self._files.exists, map(self._folder, names)))
        if not paths:
            return df
        low, high = df.agg(F.min(key_cols[-1]), F.max(key_cols[-1])).first()
        existing_df = self.spark.read.schema(df.select(*key_cols).schema).parquet(
            *paths
        )
        return df.join(
            existing_df.filter(col(key_cols[-1]).between(low, high)),
            list(key_cols),
            "left_anti",
        )

    def unused_folders(self) -> list[str]:
        """List archived output directories that were superseded by later runs."""
        return [
            f"{self._superseded}/{name}" for name in self._files.names(self._superseded)
        ]

    def _folder(self, name: str) -> str:
        return f"{self.location}/{name}"

    @contextmanager
    def _draft(self) -> Iterator[str]:
        staging_dir = self._files.new_path(self.location)
        try:
            yield staging_dir
        finally:
            self._files.discard(staging_dir)

    def _install(self, staging_dir: str, name: str, append: bool) -> None:
        fs, output_dir = self._files, self._folder(name)
        if fs.exists(f"{output_dir}/{_MARKER}"):
            if append:
                for part_file in fs.names(staging_dir):
                    fs.publish(
                        f"{staging_dir}/{part_file}", f"{output_dir}/{part_file}"
                    )
                return
            fs.publish(output_dir, f"{self._superseded}/{name}-{uuid.uuid4().hex}")
        fs.write_text(f"{staging_dir}/{_MARKER}", "")
        fs.publish(staging_dir, output_dir)


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the current contents of a `Table`, a log or a plain Parquet directory."""
    table = Table(spark, location)
    if table.version:
        return table.read()
    return spark.read.parquet(location, mergeSchema=True, recursiveFileLookup=True)
