"""Batch deduplication of stored measurements, with duplicate metrics and state sizing reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    unix_millis,
    zeroifnull,
)

from fleetgauge.functions.clock import (
    MINUTE,
    TEN_MINUTES,
    floor_time,
    period_index,
    period_start,
)
from fleetgauge.operators.alarms import is_storm
from fleetgauge.operators.duplicates import (
    DEDUP_TTL_MS,
    drop_duplicates,
    count_kept_per_uuid,
    with_dedup_verdicts,
)
from fleetgauge.operators.frames import first_rows, aggregate_to_rows
from fleetgauge.operators.tiers import with_tier
from fleetgauge.sources.scratch import report
from fleetgauge.sources.tables import (
    ARRIVAL_ORDER,
    DEVICE_KEY,
    MEASUREMENTS,
    TIER_CATALOG,
)

_KEYS_PER_ROW = 2


def dedup_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by device and uuid, keeping the first arrival and a count of `deliveries`."""
    delivery_count = count("*").alias("deliveries")
    first_arrivals = first_rows(
        MEASUREMENTS.read(spark, data_dir),
        ["uuid", *DEVICE_KEY],
        ARRIVAL_ORDER,
        delivery_count,
    )
    return first_arrivals.select(
        *DEVICE_KEY,
        "uuid",
        "delivery_id",
        "ts",
        "api_ingest_ts",
        "reading",
        "deliveries",
    )


def dedup_device_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by device and device timestamp (`ts`), keeping the first arrival.

    `sends` counts the distinct requests per key. `conflicting` flags keys where a different reading
    was dropped, which usually means a coarse or frozen device clock rather than a true resend.
    """
    dedup_key = ["ts", *DEVICE_KEY]
    requests = first_rows(
        MEASUREMENTS.read(spark, data_dir).drop("api_ingest_ts"),
        [*dedup_key, "uuid"],
        ARRIVAL_ORDER,
        F.min("reading").alias("low"),
        F.max("reading").alias("high"),
    )
    return first_rows(
        requests,
        dedup_key,
        ARRIVAL_ORDER,
        count("*").alias("sends"),
        (F.min("low") != F.max("high")).alias("conflicting"),
    ).select(
        *DEVICE_KEY, "ts", "delivery_id", "uuid", "reading", "sends", "conflicting"
    )


@report
def dedup_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each delivery as kept by the detection job or dropped as a uuid or ts duplicate."""
    return with_dedup_verdicts(MEASUREMENTS.read(spark, data_dir), ["delivery_id"])


@report
def dedup_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate rate and duplicate counts by cause per tier and ten-minute window.

    `page` is true for windows with a redelivery storm.
    """
    deliveries = with_dedup_verdicts(
        MEASUREMENTS.read(spark, data_dir), ["customer_id", "arrived_at"]
    )
    verdict = col("verdict")
    hit_rate = count_if(verdict != "kept") / count("*")
    return (
        with_tier(deliveries, TIER_CATALOG.read(spark, data_dir))
        .groupBy("tier", floor_time("arrived_at", TEN_MINUTES).alias("window_start"))
        .agg(
            count("*").alias("deliveries"),
            count_if(verdict == "dup_uuid").alias("uuid_hits"),
            count_if(verdict == "dup_ts").alias("ts_hits"),
            hit_rate.alias("hit_rate"),
            is_storm(count("*"), hit_rate).alias("page"),
        )
    )


@report
def dedup_state_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deduplication state entries per tier at each minute boundary.

    Each kept row holds two entries, its uuid and its ts, until the TTL expires.
    """
    deduplicated = drop_duplicates(
        MEASUREMENTS.read(spark, data_dir), keep=[*DEVICE_KEY, "arrived_at"]
    )
    first_sample_minute = period_index(unix_millis("arrived_at") + (MINUTE - 1), MINUTE)
    arrival_counts = deduplicated.groupBy(
        *DEVICE_KEY, first_sample_minute.alias("first_check")
    ).count()
    sample_minutes = sequence(
        "first_check", col("first_check") + (DEDUP_TTL_MS // MINUTE - 1)
    )
    return (
        with_tier(arrival_counts, TIER_CATALOG.read(spark, data_dir))
        .withColumn("check", explode(sample_minutes))
        .groupBy("check", "tier", *DEVICE_KEY)
        .agg((F.sum("count") * _KEYS_PER_ROW).alias("entries"))
        .groupBy("tier", period_start("check", MINUTE).alias("checked_at"))
        .agg(
            F.sum("entries").alias("entries"),
            count("*").alias("devices"),
            F.max("entries").alias("max_device_entries"),
        )
    )


@report
def dedup_ttl_sizing(
    spark: SparkSession,
    data_dir: str,
    *,
    ttl_minutes: Sequence[int] = (1, 5, 10, 30, 60),
) -> DataFrame:
    """Compare deduplication TTLs by the number of redeliveries each one misses (`escaped`)."""
    measurements = MEASUREMENTS.read(spark, data_dir)
    delivery_count = measurements.count()
    counts_by_uuid = count_kept_per_uuid(
        measurements, {f"kept_{ttl}": ttl * MINUTE for ttl in ttl_minutes}
    )

    def build_ttl_metrics(ttl: int) -> Column:
        kept_per_uuid = col(f"kept_{ttl}")
        kept_count = zeroifnull(F.sum(kept_per_uuid))
        return struct(
            lit(ttl).alias("ttl_minutes"),
            kept_count.alias("kept"),
            (delivery_count - kept_count).alias("dropped"),
            (kept_count - count_if(kept_per_uuid > 0)).alias("escaped"),
        )

    return aggregate_to_rows(counts_by_uuid, map(build_ttl_metrics, ttl_minutes))
