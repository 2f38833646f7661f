"""Schemas, keys and readers for the input tables."""

from __future__ import annotations

import functools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.sources.files import Files

# Device IDs are only unique within a tenant, so devices need a composite key.
DEVICE_KEY = ("customer_id", "device_id")
PARTITION_KEY = ("topic", "partition_no")
RECORD_KEY = (*PARTITION_KEY, "offset_no")

# Fields recorded by the gateway for each accepted request.
MEASUREMENT_FIELDS = ("uuid", *DEVICE_KEY, "ts", "api_ingest_ts", "reading")

# Reloads a table on each call, so that a running job picks up changes.
Lookup = Callable[[], DataFrame]

# Minimum input split size that Spark uses when reading files.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def spread(rows: DataFrame, location: str) -> DataFrame:
    """Repartition across all cores if the table is too small to yield one input split per core."""
    spark = rows.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if Files(spark, location).size(location) < parallelism * _MIN_SPLIT_BYTES:
        return rows.repartition(parallelism)
    return rows


@dataclass(frozen=True)
class InputTable:
    """A Parquet table in a data directory. `order` lists the columns that sort it chronologically.

    `dense` marks tables that are expensive to parse for their size; small ones are repartitioned.
    """

    name: str
    schema: str
    order: tuple[str, ...] = ()
    dense: bool = False

    def location(self, data_dir: str) -> str:
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        location = self.location(data_dir)
        return self.spread(spark.read.schema(self.schema).parquet(location), location)

    def spread(self, rows: DataFrame, location: str) -> DataFrame:
        return spread(rows, location) if self.dense else rows

    def lookup(self, spark: SparkSession, data_dir: str) -> Lookup:
        return functools.partial(self.read, spark, data_dir)

    def stream(
        self, spark: SparkSession, source: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Stream the files under `source` using this table's schema."""
        return spark.readStream.load(
            source, file_format, self.schema, recursiveFileLookup=True
        )


MEASUREMENTS = InputTable(
    "measurements",
    "delivery_id bigint, uuid string, customer_id string, device_id string, ts bigint, "
    "api_ingest_ts bigint, reading double, arrived_at timestamp",
    ("arrived_at", "delivery_id"),
)
API_REQUESTS = InputTable(
    "api_requests",
    "request_id bigint, ingest_ts timestamp, body string",
    ("ingest_ts", "request_id"),
    dense=True,
)
TOPIC_RECORDS = InputTable(
    "topic_records",
    "topic string, partition_no bigint, offset_no bigint, appended_at timestamp, "
    "msg_key string, msg_value string",
    ("appended_at", "partition_no", "offset_no"),
)
CHECKPOINT_REPORTS = InputTable(
    "checkpoint_reports",
    "report_id bigint, topic string, partition_no bigint, run_id bigint, started_at timestamp, "
    "outcome string, duration_ms bigint, next_offset bigint, state_bytes bigint, "
    "failure_text string",
    ("started_at", "report_id"),
)
TENANTS = InputTable(
    "tenants", "customer_id string, onboarded_at timestamp, rate_limit int"
)
TIER_CATALOG = InputTable(
    "tier_catalog", "customer_id string, tier string, updated_at timestamp"
)
TIER_CHANGES = InputTable(
    "tier_changes",
    "change_id bigint, customer_id string, tier string, effective_at timestamp",
    ("effective_at", "change_id"),
)
DEVICES = InputTable(
    "devices",
    "registration_id bigint, customer_id string, device_id string, device_type string, "
    "registered_at timestamp, meta struct<firmware: string, tags: array<string>>",
    ("registered_at", "registration_id"),
)
DEVICE_PROFILES = InputTable(
    "device_profiles",
    "device_type string, unit string, min_valid double, max_valid double, sigma_limit double",
)
BLOCKLIST_CHANGES = InputTable(
    "blocklist_changes",
    "change_id bigint, customer_id string, device_id string, blocked boolean, "
    "effective_at timestamp, note string",
    ("effective_at", "change_id"),
)
DEVICE_INSPECTIONS = InputTable(
    "device_inspections",
    "inspection_id bigint, customer_id string, device_id string, inspected_at timestamp, "
    "faulty boolean",
    ("inspected_at", "inspection_id"),
)
EVENTS = InputTable(
    "events",
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, "
    "props string",
)

ARRIVAL_ORDER = MEASUREMENTS.order
