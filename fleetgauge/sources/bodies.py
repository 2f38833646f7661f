"""Read raw request bodies from text files, for edge servers that only spool incoming requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    row_number,
    shiftrightunsigned,
    xxhash64,
)


def read_line_stream(spark: SparkSession, source: str) -> DataFrame:
    """Stream lines from the text files in `source`. Large files are split across tasks."""
    return spark.readStream.text(source, recursiveFileLookup=True).select(
        col("value").alias("body"),
        col("_metadata.file_modification_time").alias("ingest_ts"),
        "_metadata.file_path",
        "_metadata.file_block_start",
    )


def to_api_requests(lines_df: DataFrame) -> DataFrame:
    """Convert a micro-batch from `read_line_stream` to the `api_requests` schema.

    The ingest timestamp is the file's modification time. Request IDs are derived from the file
    path hash and increase with position in the file. A split never has more lines than bytes, so
    the ID ranges of consecutive splits cannot overlap.
    """
    split_window = Window.partitionBy("file_path", "file_block_start").orderBy("_read")
    base_id = shiftrightunsigned(xxhash64("file_path"), 2) + col("file_block_start")
    request_id = (base_id + row_number().over(split_window) - 1).alias("request_id")
    return lines_df.withColumn("_read", monotonically_increasing_id()).select(
        request_id, "ingest_ts", "body"
    )
