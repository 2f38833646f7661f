"""Historical traffic by point-in-time tier, and the impact of tier moves on deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    timestamp_millis,
    when,
)

from fleetgauge.functions.clock import HOUR, MINUTE, floor_time
from fleetgauge.operators.duplicates import drop_duplicates
from fleetgauge.operators.frames import join_summary
from fleetgauge.operators.tier_history import tier_moves, tier_periods, with_tier_at
from fleetgauge.operators.tiers import with_tier
from fleetgauge.sources.outputs import Outputs
from fleetgauge.sources.scratch import materialize, report
from fleetgauge.sources.tables import (
    DEVICE_KEY,
    MEASUREMENTS,
    TIER_CATALOG,
    TIER_CHANGES,
)


@report
def tier_history_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count hourly deliveries by the tenant's tier as of ingestion. Writes `tier_periods`.

    `restated` counts the deliveries that the current catalog would assign to a different tier.
    """
    changes = TIER_CHANGES.read(spark, data_dir)
    moves = tier_moves(changes)
    Outputs(spark, output_dir).store("tier_periods", tier_periods(changes, moves))

    # Pre-aggregate by minute before the as-of join, except in minutes with a tier move.
    ingested_at = timestamp_millis("api_ingest_ts")
    measurements = MEASUREMENTS.read(spark, data_dir).withColumn(
        "minute", floor_time(ingested_at, MINUTE)
    )
    move_minutes = moves.groupBy(
        "customer_id", floor_time("moved_at", MINUTE).alias("minute")
    ).count()
    as_of = when(isnull("count"), col("minute")).otherwise(ingested_at).alias("at")
    tenant_traffic = join_summary(
        measurements, move_minutes, ["minute", "customer_id"], "left"
    )
    tenant_traffic = tenant_traffic.groupBy("customer_id", "minute", as_of).agg(
        count("*").alias("sent")
    )
    catalog = TIER_CATALOG.read(spark, data_dir)
    with_current_tier = with_tier(tenant_traffic, catalog).withColumnRenamed(
        "tier", "listed"
    )
    tiered_traffic = with_tier_at(materialize(with_current_tier), col("at"), moves)
    tiered_traffic = materialize(
        tiered_traffic.withColumn("hour_start", floor_time("minute", HOUR))
    )

    group_key = ["tier", "hour_start"]
    minute_totals = tiered_traffic.groupBy(*group_key, "minute").agg(
        F.sum("sent").alias("sent")
    )
    hourly_peaks = minute_totals.groupBy(*group_key).agg(
        F.max("sent").alias("peak_minute_deliveries")
    )
    hourly_totals = tiered_traffic.groupBy(*group_key).agg(
        F.sum("sent").alias("deliveries"),
        count_distinct("customer_id").alias("tenants"),
        F.sum(expr("if(tier = listed, 0, sent)")).alias("restated"),
    )
    return hourly_totals.join(hourly_peaks, group_key).select(
        *group_key, "deliveries", "tenants", "peak_minute_deliveries", "restated"
    )


@report
def tier_handover_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates missed after each tier move because the new job lacks the dedup state.

    Compares the per-tier jobs with a single global job over the deliveries up to the tenant's next
    move. `duplicates` counts rows dropped by the global job, `escaped` those dropped only by the
    global job, and `extra_dropped` those dropped only by their tier's job.
    """
    moves = tier_moves(TIER_CHANGES.read(spark, data_dir))
    move_key = ["customer_id", "moved_at"]
    moved_tenants = moves.select("customer_id").distinct()
    measurements = join_summary(
        MEASUREMENTS.read(spark, data_dir), moved_tenants, ["customer_id"], "left_semi"
    )
    ingested_at = timestamp_millis("api_ingest_ts")
    routed = materialize(with_tier_at(measurements.drop("reading"), ingested_at, moves))

    # Tier jobs do not share state, so the tier is part of their deduplication key.
    dedup_scopes = {"one": DEVICE_KEY, "tiers": (*DEVICE_KEY, "tier")}
    deduplicated = drop_duplicates(routed, keep=["delivery_id"], scopes=dedup_scopes)
    kept_globally, kept_in_tier = (
        deduplicated.filter(scope).selectExpr("delivery_id", f"true AS {scope}")
        for scope in dedup_scopes
    )
    is_global_duplicate = isnull("one")
    is_tier_duplicate = isnull("tiers")
    counts_by_move = (
        routed.join(kept_globally, "delivery_id", "left")
        .join(kept_in_tier, "delivery_id", "left")
        .groupBy(*move_key)
        .agg(
            count("*").alias("deliveries"),
            count_if(is_global_duplicate).alias("duplicates"),
            count_if(is_global_duplicate & ~is_tier_duplicate).alias("escaped"),
            count_if(is_tier_duplicate & ~is_global_duplicate).alias("extra_dropped"),
        )
    )
    return moves.join(counts_by_move, move_key, "left").fillna(0)
