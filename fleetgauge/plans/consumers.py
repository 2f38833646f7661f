"""Jobs and reports for topic consumers: lag, checkpoints, uptime and crash recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    lit,
    row_number,
    timestamp_millis,
    try_divide,
    unix_millis,
    zeroifnull,
)

from fleetgauge.functions.text import extract_customer_id
from fleetgauge.operators.alarms import checkpoint_checks
from fleetgauge.operators.consumers import (
    commits,
    with_backlog,
    with_lag_offsets,
    with_rising,
)
from fleetgauge.operators.frames import first_rows, join_summary, last_rows
from fleetgauge.operators.ordered import running_max, with_running_aggregates
from fleetgauge.sources.outputs import Outputs
from fleetgauge.sources.scratch import job, materialize, report
from fleetgauge.sources.tables import (
    CHECKPOINT_REPORTS,
    PARTITION_KEY,
    RECORD_KEY,
    TOPIC_RECORDS,
)


@job
def resume_from_checkpoint(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the records to replay after a crash, starting at each partition's last committed offset.

    Partitions without a commit are replayed in full. Writes the `replay` table sorted by
    partition and offset, both within files and across files in file name order.
    """
    commits_df = commits(CHECKPOINT_REPORTS.read(spark, data_dir))
    resume_offsets_df = last_rows(
        commits_df, PARTITION_KEY, CHECKPOINT_REPORTS.order
    ).select(*PARTITION_KEY, col("next_offset").alias("resume_offset"))
    replay_df = (
        join_summary(
            TOPIC_RECORDS.read(spark, data_dir),
            resume_offsets_df,
            PARTITION_KEY,
            "left",
        )
        .filter(
            col("resume_offset").isNull() | (col("offset_no") >= col("resume_offset"))
        )
        .select(*RECORD_KEY, "resume_offset", "msg_key", "msg_value")
        .distinct()
    )
    return Outputs(spark, output_dir).store("replay", replay_df.orderBy(*RECORD_KEY))


@report
def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer's offset lag at every commit and whether the lag keeps `rising`."""
    commits_df = commits(CHECKPOINT_REPORTS.read(spark, data_dir))
    lag_df = materialize(
        with_lag_offsets(commits_df, TOPIC_RECORDS.read(spark, data_dir))
    )
    return with_rising(lag_df).select(
        "report_id", *PARTITION_KEY, "started_at", "end_offset", "lag_offsets", "rising"
    )


@report
def lag_culprit_tenants(
    spark: SparkSession, data_dir: str, *, places: int = 3
) -> DataFrame:
    """Return the top `places` tenants by record count in each partition's peak commit backlog."""
    records_df = materialize(
        TOPIC_RECORDS.read(spark, data_dir)
        .select(
            *RECORD_KEY,
            "appended_at",
            extract_customer_id(col("msg_key")).alias("customer_id"),
        )
        .distinct()
    )
    backlog_df = with_backlog(
        commits(CHECKPOINT_REPORTS.read(spark, data_dir)), records_df
    )
    ranked_df = backlog_df.withColumn("_rank", -col("backlog"))
    peak_backlog_df = first_rows(
        ranked_df, PARTITION_KEY, ["_rank", *CHECKPOINT_REPORTS.order]
    )
    is_in_backlog = (col("offset_no") >= col("next_offset")) & (
        col("appended_at") <= col("started_at")
    )
    # Spark also applies the rank limit before the shuffle, so no task receives all tenants.
    rank_window = Window.partitionBy(*PARTITION_KEY).orderBy(
        desc("records"), "customer_id"
    )
    return (
        join_summary(records_df, peak_backlog_df, PARTITION_KEY)
        .filter(is_in_backlog & col("customer_id").isNotNull())
        .groupBy(*PARTITION_KEY, "report_id", "backlog", "customer_id")
        .agg(count("*").alias("records"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select(
            *PARTITION_KEY, "place", "report_id", "customer_id", "records", "backlog"
        )
    )


def checkpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report checkpoint success, duration and state size per topic and 30-minute window.

    A paging alert fires when over 20% of attempts fail or their duration more than doubles from
    the previous window. Both conditions often precede an outage.
    """
    return checkpoint_checks(CHECKPOINT_REPORTS.read(spark, data_dir))


@report
def job_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report restarts and uptime per consumer, measuring each run from its first to last report."""
    started_ms = unix_millis("started_at")
    runs_df = materialize(
        CHECKPOINT_REPORTS.read(spark, data_dir)
        .groupBy(*PARTITION_KEY, "run_id")
        .agg(F.min(started_ms).alias("up"), F.max(started_ms).alias("down"))
    )
    observed_ms = runs_df.agg(zeroifnull(F.max("down") - F.min("up"))).first()[0]
    # Count only the time after all earlier runs have ended, to avoid double-counting overlaps.
    uptime = F.sum(greatest(col("down") - greatest("up", "covered"), lit(0)))
    return (
        with_running_aggregates(
            runs_df, PARTITION_KEY, ["up", "run_id"], covered=running_max(col("down"))
        )
        .groupBy(*PARTITION_KEY)
        .agg(
            (count("*") - 1).alias("restarts"),
            uptime.alias("uptime_ms"),
            try_divide(uptime, lit(observed_ms)).alias("uptime_share"),
            timestamp_millis(F.max("down")).alias("last_seen"),
        )
    )
