"""The on-call feed: many alarms folded into few incidents."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bool_or,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    flatten,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    unix_millis,
    when,
)

from fleetgauge.functions.clock import (
    TEN_MINUTES,
    period_index,
    period_start,
    add_millis,
)
from fleetgauge.operators.alarms import HEALTH_WINDOW_MS
from fleetgauge.operators.frames import union_by_name
from fleetgauge.operators.tiers import topic_tier, with_tier
from fleetgauge.plans.consumers import checkpoint_health, consumer_lag
from fleetgauge.plans.duplicates import dedup_hit_rate
from fleetgauge.plans.health import dead_letter_rate_alerts, reject_alert_severity
from fleetgauge.sources.scratch import materialize, report, run_concurrently
from fleetgauge.sources.tables import (
    API_REQUESTS,
    CHECKPOINT_REPORTS,
    MEASUREMENTS,
    TIER_CATALOG,
    TOPIC_RECORDS,
)

# In ten-minute slots: the calm that closes an incident, and the alarms that escalate a warning.
QUIET_SLOTS = 2
ESCALATE_AFTER_SLOTS = 3


@report
def oncall_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge reject, duplicate, dead-letter, lag and checkpoint alarms into incidents per tier.

    See `fold_into_incidents` for when an incident opens, escalates and closes.
    """

    def paging(
        windows: DataFrame, tier: Column, width_ms: int = TEN_MINUTES
    ) -> DataFrame:
        end = add_millis("window_start", width_ms)
        return windows.filter("page").select(tier, "window_start", end, "page")

    def rejects() -> DataFrame:
        spells = reject_alert_severity(spark, data_dir)
        return with_tier(spells, TIER_CATALOG.read(spark, data_dir)).select(
            "tier", "started_at", "ended_at", col("severity") == "page"
        )

    def duplicates() -> DataFrame:
        return paging(dedup_hit_rate(spark, data_dir), col("tier"))

    def dead_letters() -> DataFrame:
        return paging(dead_letter_rate_alerts(spark, data_dir), topic_tier())

    def lag() -> DataFrame:
        rising = consumer_lag(spark, data_dir).filter("rising")
        return rising.select(
            topic_tier(), "started_at", add_millis("started_at", 1), lit(False)
        )

    def checkpoints() -> DataFrame:
        return paging(
            checkpoint_health(spark, data_dir), topic_tier(), HEALTH_WINDOW_MS
        )

    def raised_by(source: Callable[[], DataFrame]) -> DataFrame:
        alarms = source().toDF("tier", "raised_at", "cleared_at", "pages")
        return materialize(alarms.withColumn("source", lit(source.__name__)))

    sources = (rejects, duplicates, dead_letters, lag, checkpoints)
    now_ms, *alarms = run_concurrently(
        spark,
        functools.partial(_newest_ms, spark, data_dir),
        *(functools.partial(raised_by, source) for source in sources),
    )
    return group_into_incidents(union_by_name(*alarms), now_ms)


def _newest_ms(spark: SparkSession, data_dir: str) -> int:
    """The present, as far as the stored tables know it."""
    times = (
        table.read(spark, data_dir).select(unix_millis(table.order[0]).alias("at"))
        for table in (API_REQUESTS, MEASUREMENTS, TOPIC_RECORDS, CHECKPOINT_REPORTS)
    )
    return union_by_name(*times).agg(F.max("at")).first()[0] or 0


def group_into_incidents(alarms: DataFrame, now_ms: int) -> DataFrame:
    """One row per incident, from alarms with `tier`, `source`, `raised_at`, `cleared_at`, `pages`.

    Time is cut into ten-minute slots. An incident opens with a tier's first alarm and closes
    after two slots without any; until `now_ms` has reached that point, its `status` is open. It
    escalates from warning to page in the first slot that has a paging alarm, or alarms from two
    sources, or is the third with alarms.
    """
    first_slot = period_index(unix_millis("raised_at"), TEN_MINUTES)
    last_slot = period_index(unix_millis("cleared_at") - 1, TEN_MINUTES)
    slots = (
        alarms.withColumn("slot", explode(sequence(first_slot, last_slot)))
        .groupBy("tier", "slot")
        .agg(
            collect_set("source").alias("sources"),
            bool_or("pages").alias("pages"),
            count_if(col("slot") == first_slot).alias("alarms"),
        )
    )
    timeline = Window.partitionBy("tier").orderBy("slot")
    follows_on = col("slot") - F.lag("slot").over(timeline) <= QUIET_SLOTS
    opening = F.max(when(~follows_on.eqNullSafe(True), col("slot"))).over(timeline)
    age = row_number().over(Window.partitionBy("tier", "opening").orderBy("slot"))
    urgent = col("pages") | (size("sources") > 1) | (age >= ESCALATE_AFTER_SLOTS)
    escalated_at = period_start(F.min(when(col("urgent"), col("slot"))), TEN_MINUTES)
    closing = F.max("slot") + (1 + QUIET_SLOTS)
    is_closed = closing * TEN_MINUTES <= now_ms
    sources = sort_array(array_distinct(flatten(collect_set(sort_array("sources")))))
    return (
        slots.withColumn("opening", opening)
        .withColumn("urgent", urgent)
        .groupBy("tier", "opening")
        .agg(
            concat_ws("-", "tier", "opening").alias("incident_id"),
            period_start("opening", TEN_MINUTES).alias("opened_at"),
            escalated_at.alias("escalated_at"),
            when(is_closed, period_start(closing, TEN_MINUTES)).alias("closed_at"),
            when(is_closed, "closed").otherwise("open").alias("status"),
            when(escalated_at.isNull(), "warning").otherwise("page").alias("severity"),
            array_join(sources, ",").alias("sources"),
            F.sum("alarms").alias("alarms"),
        )
        .drop("opening")
    )
