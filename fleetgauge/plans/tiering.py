"""Tenant tier assignment, capacity planning and tier fairness metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fleetgauge.functions.clock import (
    HOUR,
    MINUTE,
    TEN_MINUTES,
    floor_millis,
    floor_time,
    add_millis,
    floor_div,
)
from fleetgauge.operators.frames import join_summary, last_rows
from fleetgauge.operators.ordered import total, with_running_aggregates
from fleetgauge.operators.tiers import (
    count_tenant_deliveries,
    tier_topic,
    assign_tiers_by_kmeans,
    assign_tiers_by_share,
    with_tier,
)
from fleetgauge.sources.outputs import Outputs, Table
from fleetgauge.sources.scratch import job, materialize, report
from fleetgauge.sources.tables import DEVICE_KEY, MEASUREMENTS, TIER_CATALOG

# Log2 of the register count per HyperLogLog sketch; gives a standard error below 1%.
_SKETCH_BITS = 14


@job
def tier_catalog_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign tenants to tiers by traffic and upsert them into a working copy of the catalog.

    Tenants without traffic keep their entry. Writes the tables `catalog` and `changes`, and
    returns `changes`, which marks each tenant as inserted, updated or unchanged.
    """
    outputs = Outputs(spark, output_dir)
    catalog = _get_working_catalog(outputs, data_dir)
    tenant_traffic = materialize(
        MEASUREMENTS.read(spark, data_dir)
        .groupBy("customer_id")
        .agg(count("*").alias("deliveries"), F.max("arrived_at").alias("updated_at"))
    )
    existing_tiers = catalog.read().select(
        "customer_id", col("tier").alias("old_tier"), lit(True).alias("listed")
    )
    new_tier = coalesce("tier", "old_tier")
    change_kind = (
        when(col("listed").isNull(), "inserted")
        .when(new_tier.eqNullSafe(col("old_tier")), "unchanged")
        .otherwise("updated")
    )
    changes = outputs.store(
        "changes",
        assign_tiers_by_share(tenant_traffic)
        .join(existing_tiers, "customer_id", "full")
        .select(
            "customer_id",
            zeroifnull("deliveries").alias("deliveries"),
            "old_tier",
            new_tier.alias("tier"),
            change_kind.alias("change_kind"),
            "updated_at",
        ),
    )
    upserts = changes.filter(col("change_kind") != "unchanged")
    catalog.upsert(upserts.select("customer_id", "tier", "updated_at"), ["customer_id"])
    return changes.drop("updated_at")


@job
def dynamic_tier_moves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reassign tenant tiers at the end of each hour by that hour's traffic and return the moves.

    A tenant starts from its tier in the input catalog and does not move in hours without traffic.
    Appends new moves to the table `moves` and upserts each tenant's latest tier into `catalog`.
    """
    hour_end = add_millis(floor_millis("api_ingest_ts", HOUR), HOUR).alias(
        "effective_at"
    )
    tenant_traffic = materialize(
        count_tenant_deliveries(MEASUREMENTS.read(spark, data_dir), hour_end)
    )
    hourly_tiers = assign_tiers_by_share(
        tenant_traffic, ["effective_at"]
    ).withColumnRenamed("tier", "to_tier")
    # Each tenant has at most one row per hour, so high-volume tenants do not skew this window.
    previous_tier = lag("to_tier").over(
        Window.partitionBy("customer_id").orderBy("effective_at")
    )
    transitions = materialize(
        with_tier(hourly_tiers, TIER_CATALOG.read(spark, data_dir)).select(
            *(
                "customer_id",
                "effective_at",
                coalesce(previous_tier, "tier").alias("from_tier"),
            ),
            *("to_tier", "deliveries"),
        )
    )
    outputs = Outputs(spark, output_dir)
    move_history = outputs.table("moves").insert_new(
        transitions.filter(col("from_tier") != col("to_tier")),
        ["customer_id", "effective_at"],
    )
    latest_tiers = last_rows(transitions, ["customer_id"], ["effective_at"]).select(
        "customer_id",
        col("to_tier").alias("tier"),
        col("effective_at").alias("updated_at"),
    )
    _get_working_catalog(outputs, data_dir).upsert(latest_tiers, ["customer_id"])
    return move_history.read()


def _get_working_catalog(outputs: Outputs, data_dir: str) -> Table:
    """Get or create the job's copy of the tier catalog. The input catalog is never modified."""
    catalog = outputs.table("catalog")
    if not catalog.version:
        catalog.replace(TIER_CATALOG.read(outputs.spark, data_dir))
    return catalog


@report
def elastic_tier_plan(
    spark: SparkSession, data_dir: str, *, peak_tiers: int = 8
) -> DataFrame:
    """Scale the number of tiers to each hour's traffic and assign every tenant to a tier.

    Tier capacity is set so that `peak_tiers` tiers can handle the busiest hour. Tenants are
    assigned in descending order of traffic and are never split across tiers.
    """
    if not 0 < peak_tiers < 63:
        raise ValueError("peak_tiers must be between 1 and 62")
    hour_start = floor_millis("api_ingest_ts", HOUR).alias("hour_start")
    tenant_traffic = materialize(
        count_tenant_deliveries(MEASUREMENTS.read(spark, data_dir), hour_start)
    )
    peak_load = (
        tenant_traffic.groupBy("hour_start")
        .agg(F.sum("deliveries").alias("load"))
        .agg(F.max("load"))
    )
    tier_capacity = -(-(peak_load.first()[0] or 1) // peak_tiers)
    cumulative_traffic = with_running_aggregates(
        tenant_traffic.withColumn("rank", -col("deliveries")),
        ["hour_start"],
        ["rank", "customer_id"],
        ahead=total(col("deliveries")),
    )
    # Encode each hour's occupied slots as a bitmask, so a bit count gives each slot's dense rank.
    slot = floor_div("ahead", tier_capacity).cast("int")
    assignments = cumulative_traffic.withColumn(
        "bit", call_function("shiftleft", lit(1).cast("bigint"), slot)
    )
    occupancy_masks = assignments.groupBy("hour_start").agg(
        bit_or("bit").alias("occupied")
    )
    return join_summary(assignments, occupancy_masks, ["hour_start"]).select(
        "hour_start",
        "customer_id",
        "deliveries",
        bit_count(col("occupied").bitwiseAND(col("bit") * 2 - 1)).alias("tier_no"),
        bit_count("occupied").alias("tiers_in_use"),
    )


@report
def tenant_load_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive tier boundaries by clustering tenants into three load classes with k-means."""
    return assign_tiers_by_kmeans(
        materialize(count_tenant_deliveries(MEASUREMENTS.read(spark, data_dir)))
    )


def topic_partition_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    growth: int = 100,
    partition_per_minute: int = 60_000,
) -> DataFrame:
    """Estimate the partition count per tier topic for a fleet `growth` times the current size.

    Adding partitions later would remap device keys and break per-device ordering, so topics are
    sized for the projected peak. A device cannot span partitions, so the plan also reports the
    share of one partition's capacity that the busiest device currently uses.
    """
    minute_start = floor_millis("api_ingest_ts", MINUTE).alias("minute")
    device_traffic = (
        MEASUREMENTS.read(spark, data_dir).groupBy(*DEVICE_KEY, minute_start).count()
    )
    topic_peak = F.max("sent")
    device_peak = F.max("by_one_device")
    return (
        with_tier(device_traffic, TIER_CATALOG.read(spark, data_dir))
        .groupBy("tier", "minute")
        .agg(F.sum("count").alias("sent"), F.max("count").alias("by_one_device"))
        .groupBy(tier_topic().alias("topic"))
        .agg(
            topic_peak.alias("peak_per_minute"),
            device_peak.alias("device_peak_per_minute"),
            ceil(topic_peak * growth / partition_per_minute).alias("partitions"),
            (device_peak / partition_per_minute).alias("device_partition_share"),
        )
    )


def tier_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load fairness and the busiest tenant per tier and ten-minute window.

    Tiers do not isolate tenants from others in the same tier. `fairness` is Jain's index: 1 when
    all n tenants send equally, and 1/n when one sends everything.
    """
    window_start = floor_time("arrived_at", TEN_MINUTES).alias("window_start")
    tenant_traffic = count_tenant_deliveries(
        MEASUREMENTS.read(spark, data_dir), window_start
    )
    load = col("deliveries")
    return (
        with_tier(tenant_traffic, TIER_CATALOG.read(spark, data_dir))
        .groupBy("tier", "window_start")
        .agg(
            F.sum(load).alias("deliveries"),
            count("*").alias("tenants"),
            min_by("customer_id", struct(-load, "customer_id")).alias(
                "top_customer_id"
            ),
            (F.max(load) / F.sum(load)).alias("top_share"),
            (F.sum(load) ** 2 / (count("*") * F.sum(load**2))).alias("fairness"),
        )
    )


def active_devices_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active devices and distinct messages per tier and hour, for capacity planning.

    Totals have the tier "all" or a null hour. They are unions of the hourly HyperLogLog
    sketches, so the rows are read once and only sketches are shuffled.
    """
    sketch_keys = {"devices": xxhash64(*DEVICE_KEY), "messages": xxhash64("uuid")}
    return (
        with_tier(
            MEASUREMENTS.read(spark, data_dir), TIER_CATALOG.read(spark, data_dir)
        )
        .groupBy("tier", floor_millis("api_ingest_ts", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("deliveries"),
            *(
                hll_sketch_agg(key, _SKETCH_BITS).alias(name)
                for name, key in sketch_keys.items()
            ),
        )
        .cube("tier", "hour_start")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_keys
            ),
        )
        .fillna({"tier": "all"})
    )
