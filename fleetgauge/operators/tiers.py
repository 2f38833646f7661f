"""Load tiers, which isolate high-volume tenants so they do not slow down low-volume tenants."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    exp,
    explode,
    least,
    lit,
    log,
    regexp_replace,
    struct,
    unix_millis,
    when,
    zeroifnull,
)

from fleetgauge.functions.clock import MINUTE, SECOND, period_index, period_start
from fleetgauge.operators.frames import join_lookup, join_summary
from fleetgauge.operators.ordered import total, with_running_aggregates
from fleetgauge.sources.scratch import materialize

TIERS = ("heavy", "medium", "light")
DEFAULT_TIER = "light"
TOPIC_PREFIX = "measurements-"
TOPICS = tuple(TOPIC_PREFIX + tier for tier in TIERS)

_TIE_TOLERANCE = 1e-9


def with_tier(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the tenant's `tier`, defaulting to light for missing, null or unknown catalog entries."""
    overrides_df = catalog.filter(col("tier").isin("heavy", "medium")).select(
        "customer_id", "tier"
    )
    return join_lookup(df, overrides_df, ["customer_id"], "left").fillna(
        {"tier": DEFAULT_TIER}
    )


def tier_topic() -> Column:
    """Return the topic name for a row's `tier`."""
    return concat(lit(TOPIC_PREFIX), "tier")


def topic_tier() -> Column:
    """Extract the tier name from a row's `topic`."""
    return regexp_replace("topic", f"^{TOPIC_PREFIX}", "")


def count_tenant_deliveries(measurements_df: DataFrame, *periods: Column) -> DataFrame:
    """Count `deliveries` per tenant, overall or per period. Duplicates count, as they add load."""
    return measurements_df.groupBy("customer_id", *periods).agg(
        count("*").alias("deliveries")
    )


def minutely_throughput(
    measurements_df: DataFrame, catalog: DataFrame, start_by: datetime | None = None
) -> DataFrame:
    """Count `deliveries` per tier and arrival minute (`minute_start`), filling gaps with zeros.

    The series runs from the first arrival, or `start_by` if that is earlier, to the last arrival.
    """
    minute = period_index(unix_millis("arrived_at"), MINUTE).alias("minute")
    counts_df = materialize(
        with_tier(count_tenant_deliveries(measurements_df, minute), catalog)
        .groupBy("tier", "minute")
        .agg(F.sum("deliveries").alias("deliveries"))
    )
    first_minute, last_minute = counts_df.agg(F.min("minute"), F.max("minute")).first()
    if first_minute is None:
        first_minute, last_minute = 0, -1
    elif start_by:
        first_minute = min(first_minute, int(start_by.timestamp()) * SECOND // MINUTE)
    time_spine_df = measurements_df.sparkSession.range(
        first_minute, last_minute + 1
    ).select(explode(lit(list(TIERS))).alias("tier"), col("id").alias("minute"))
    return time_spine_df.join(counts_df, ["tier", "minute"], "left").select(
        "tier",
        period_start("minute", MINUTE).alias("minute_start"),
        zeroifnull("deliveries").alias("deliveries"),
    )


def assign_tiers_by_share(
    loads_df: DataFrame, period_cols: Sequence[str] = ()
) -> DataFrame:
    """Assign each tenant a `tier` so that each tier handles about a third of the traffic.

    The tier depends on the cumulative traffic of tenants with strictly higher loads, so equal
    loads share a tier. Only distinct loads need ranking: fewer than sqrt(2N) for N deliveries.
    """
    distinct_loads_df = materialize(
        loads_df.groupBy(*period_cols, "deliveries")
        .agg(F.sum("deliveries").alias("_traffic"))
        .withColumns(
            {"_period": struct(lit(0), *period_cols), "_rank": -col("deliveries")}
        )
    )
    totals_df = distinct_loads_df.groupBy("_period").agg(
        F.sum("_traffic").alias("_total")
    )
    ranked_df = with_running_aggregates(
        distinct_loads_df, ["_period"], ["_rank"], _busier=total(col("_traffic"))
    )
    scaled_cumulative_traffic = col("_busier") * 3
    total_traffic = col("_total")
    tier = (
        when(scaled_cumulative_traffic < total_traffic, "heavy")
        .when(scaled_cumulative_traffic < total_traffic * 2, "medium")
        .otherwise("light")
        .alias("tier")
    )
    tiers_df = join_summary(ranked_df, totals_df, ["_period"]).select(
        *period_cols, "deliveries", tier
    )
    return join_summary(loads_df, tiers_df, [*period_cols, "deliveries"])


def assign_tiers_by_kmeans(loads_df: DataFrame) -> DataFrame:
    """Add `tier` and `typical_deliveries` using k-means clustering on log-transformed loads.

    The three centroids are initialized to the minimum, midpoint and maximum, so the result is
    deterministic. Each iteration aggregates the distinct loads once and collects up to three rows.
    """
    log_load = log("deliveries")
    distinct_loads_df = materialize(
        loads_df.groupBy("deliveries").agg(count("*").alias("tenants"))
    )
    min_log_load, max_log_load = distinct_loads_df.agg(
        zeroifnull(F.min(log_load)), zeroifnull(F.max(log_load))
    ).first()
    centroids = [min_log_load, (min_log_load + max_log_load) / 2, max_log_load]
    cluster_sizes = None
    while True:
        clusters = (
            distinct_loads_df.groupBy(_nearest_centroid(log_load, centroids))
            .agg(F.sum("tenants"), F.sum(log_load * col("tenants")) / F.sum("tenants"))
            .collect()
        )
        # Clusters are 1-D intervals, so unchanged sizes mean that the assignments have converged.
        previous_sizes = cluster_sizes
        cluster_sizes = {index: size for index, size, _ in clusters}
        if cluster_sizes == previous_sizes:
            break
        for index, _, mean in clusters:
            centroids[index] = mean
    cluster_index = _nearest_centroid(log_load, centroids)
    return loads_df.withColumns(
        {
            "tier": lit(list(reversed(TIERS)))[cluster_index],
            "typical_deliveries": exp(lit(centroids)[cluster_index]),
        }
    )


def _nearest_centroid(value: Column, centroids: Sequence[float]) -> Column:
    """Return the index of the nearest of three centroids, breaking ties toward the lighter tier."""
    light_dist, medium_dist, heavy_dist = (
        F.abs(value - centroid) for centroid in centroids
    )
    tie_threshold = least(light_dist, medium_dist, heavy_dist) + _TIE_TOLERANCE
    return (
        when(light_dist <= tie_threshold, 0)
        .when(medium_dist <= tie_threshold, 1)
        .otherwise(2)
    )
