"""Streaming health monitor that pages once per incident and logs its resolution.

Four jobs monitor duplicates, dead letters, checkpoints and consumer lag. Each evaluates a check as
soon as its input advances past the check time, so pages are independent of the input rate.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    unix_millis,
    when,
)

from fleetgauge.functions.clock import TEN_MINUTES, floor_time, add_millis
from fleetgauge.operators import alarms
from fleetgauge.operators.consumers import commits, with_lag_offsets, with_rising
from fleetgauge.operators.frames import last_rows, union_by_name
from fleetgauge.operators.ordered import latest, with_running_aggregates
from fleetgauge.operators.tiers import tier_topic, with_tier
from fleetgauge.sources.logs import read_log
from fleetgauge.sources.scratch import materialize
from fleetgauge.sources.tables import (
    CHECKPOINT_REPORTS,
    MEASUREMENTS,
    PARTITION_KEY,
    RECORD_KEY,
    TIER_CATALOG,
    TOPIC_RECORDS,
    Lookup,
)
from fleetgauge.streaming.cleaning import deduplicate_measurements
from fleetgauge.streaming.replay import replay, read_table_stream
from fleetgauge.streaming.runner import MicroBatch, StepJob
from fleetgauge.streaming.stages import union_with_state, later

_PAGE_COLUMNS = (
    "signal",
    *PARTITION_KEY,
    "checked_at",
    "report_id",
    "action",
    "metric",
)


def paging_jobs(
    measurements: DataFrame,
    sink: str,
    checkpoint: str,
    *,
    records: DataFrame,
    reports: DataFrame,
    catalog: Lookup,
) -> list[StepJob]:
    """Build one job per signal, each appending its pages and resolutions to a log under `pages`.

    `records` is a stream of topic records and `reports` is a stream of checkpoint reports.
    """

    def build_monitor_job(
        signal: str,
        source_df: DataFrame,
        time_col: str,
        check_fn: Callable[[MicroBatch], DataFrame],
    ) -> StepJob:
        def process_batch(batch: MicroBatch) -> None:
            pages_df = _detect_state_changes(batch, check_fn(batch)).withColumn(
                "signal", lit(signal)
            )
            batch.emit(f"{sink}/pages/{signal}", pages_df.select(*_PAGE_COLUMNS))

        name = f"paging-{signal}"
        return StepJob(
            name,
            source_df,
            f"{checkpoint}/{name}",
            process_batch,
            time_col,
            holds_windows=True,
        )

    offsets_df = union_by_name(
        records.select(*RECORD_KEY, "appended_at"), reports.drop("failure_text")
    )
    offsets_df = offsets_df.withColumn("at", coalesce("appended_at", "started_at"))
    check_duplicates = functools.partial(_check_duplicate_rate, catalog=catalog)
    return [
        build_monitor_job("duplicates", measurements, "arrived_at", check_duplicates),
        build_monitor_job(
            "dead_letters",
            alarms.record_verdicts(records),
            "appended_at",
            _check_dead_letter_rate,
        ),
        build_monitor_job(
            "checkpoints",
            reports.select(*alarms.ATTEMPT_COLUMNS),
            "started_at",
            _check_checkpoint_success_rate,
        ),
        build_monitor_job("lag", offsets_df, "at", _check_consumer_lag),
    ]


def live_paging_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the paging log: a page when a signal turns unhealthy and a resolution on recovery."""
    build_jobs = functools.partial(
        paging_jobs,
        records=read_table_stream(spark, TOPIC_RECORDS, data_dir),
        reports=read_table_stream(spark, CHECKPOINT_REPORTS, data_dir),
        catalog=TIER_CATALOG.lookup(spark, data_dir),
    )
    return read_log(
        spark, f"{replay(spark, MEASUREMENTS, data_dir, output_dir, build_jobs)}/pages"
    )


def _detect_state_changes(batch: MicroBatch, checks_df: DataFrame) -> DataFrame:
    """Return the checks whose `bad` flag changed, and store the latest check per key in state."""
    order_cols = ["checked_at", "report_id"]
    history_df = materialize(
        union_with_state(batch.state.recall("latest_checks"), checks_df)
    )
    batch.state.remember(
        "latest_checks", last_rows(history_df, PARTITION_KEY, order_cols).drop("_new")
    )
    with_previous_df = with_running_aggregates(
        history_df, PARTITION_KEY, order_cols, was_bad=latest(col("bad"))
    )
    changed_df = with_previous_df.filter(
        col("_new") & (col("bad") != col("was_bad").eqNullSafe(True))
    )
    return changed_df.withColumn(
        "action", when(col("bad"), "page").otherwise("resolve")
    )


def _is_due(batch: MicroBatch, timestamp: Column, cutoff_ms: int | None) -> Column:
    """Return a predicate for unchecked timestamps up to `cutoff_ms`; advance the stored cutoff."""
    prev_cutoff_ms = batch.state.notes.get("checked_until")
    batch.state.notes["checked_until"] = later(prev_cutoff_ms, cutoff_ms)
    # A literal lets Spark skip the state scan in the many batches that have no checks due.
    return (
        lit(False)
        if cutoff_ms == prev_cutoff_ms
        else _is_at_or_before(timestamp, cutoff_ms)
        & ~_is_at_or_before(timestamp, prev_cutoff_ms)
    )


def _is_at_or_before(timestamp: Column, cutoff_ms: int | None) -> Column:
    return lit(False) if cutoff_ms is None else unix_millis(timestamp) <= cutoff_ms


def _evaluate_window_checks(
    batch: MicroBatch,
    df: DataFrame,
    time_col: str,
    window_ms: int,
    check_fn: Callable[[DataFrame], DataFrame],
    metric_col: str,
    windows_needed: int = 1,
) -> DataFrame:
    """Evaluate the windows that end in this batch, keeping rows in state while checks need them."""
    now_ms = batch.state.notes["now"] = later(
        batch.state.notes.get("now"), batch.arrivals.latest
    )
    windows_df = check_fn(
        union_with_state(batch.state.recall("recent"), df).drop("_new")
    )
    if batch.arrivals.rows:
        expiry_ms = (now_ms // window_ms + windows_needed) * window_ms
        # Later batches need nothing older than the open window and its lookback windows.
        is_needed = (
            unix_millis(time_col)
            >= (now_ms // window_ms + 1 - windows_needed) * window_ms
        )
        batch.state.remember_until("recent", df.filter(is_needed), expiry_ms, now_ms)
    elif now_ms is not None:
        now_ms += window_ms
    window_end = add_millis("window_start", window_ms)
    null_bigint = lit(None).cast("bigint")
    last_end_ms = None if now_ms is None else now_ms // window_ms * window_ms
    return windows_df.filter(_is_due(batch, window_end, last_end_ms)).select(
        "topic",
        null_bigint.alias("partition_no"),
        window_end.alias("checked_at"),
        null_bigint.alias("report_id"),
        col("page").alias("bad"),
        col(metric_col).alias("metric"),
    )


def _check_duplicate_rate(batch: MicroBatch, catalog: Lookup) -> DataFrame:
    def check_windows(counts_df: DataFrame) -> DataFrame:
        deliveries = F.sum("deliveries")
        duplicate_rate = (deliveries - F.sum("kept")) / deliveries
        agg_exprs = duplicate_rate.alias("hit_rate"), alarms.is_storm(
            deliveries, duplicate_rate
        ).alias("page")
        return counts_df.groupBy("topic", "window_start").agg(*agg_exprs)

    deduped_df = deduplicate_measurements(
        batch, unused=["api_ingest_ts", "reading"], apart=[]
    )
    combined_df = union_by_name(batch.rows, deduped_df.withColumn("kept", lit(True)))
    counts_df = (
        with_tier(combined_df, batch.current("catalog", catalog))
        .groupBy(tier_topic().alias("topic"), floor_time("arrived_at", TEN_MINUTES))
        .agg(count_if(isnull("kept")), count("kept"))
        .toDF("topic", "window_start", "deliveries", "kept")
    )
    counts_df = materialize(counts_df)
    return _evaluate_window_checks(
        batch, counts_df, "window_start", TEN_MINUTES, check_windows, "hit_rate"
    )


def _check_dead_letter_rate(batch: MicroBatch) -> DataFrame:
    check_fn = alarms.dead_letter_checks
    return _evaluate_window_checks(
        batch, batch.rows, "appended_at", TEN_MINUTES, check_fn, "dead_letter_rate"
    )


def _check_checkpoint_success_rate(batch: MicroBatch) -> DataFrame:
    window_ms = alarms.HEALTH_WINDOW_MS
    check_fn = alarms.checkpoint_checks
    return _evaluate_window_checks(
        batch,
        batch.rows,
        "started_at",
        window_ms,
        check_fn,
        "success_rate",
        windows_needed=2,
    )


def _check_consumer_lag(batch: MicroBatch) -> DataFrame:
    """Check lag for commits that both streams have advanced past, buffering later rows in state."""
    state = batch.state
    time_cols = ("appended_at", "started_at")
    batch_max_times = batch.rows.agg(
        *(unix_millis(F.max(name)) for name in time_cols)
    ).first()
    watermarks = [
        later(state.notes.get(name), max_ms)
        for name, max_ms in zip(time_cols, batch_max_times)
    ]
    state.notes.update(zip(time_cols, watermarks))
    cutoff_ms = (
        later(*watermarks)
        if batch.final
        else None if None in watermarks else min(watermarks) - 1
    )

    started_at = col("started_at")
    appended_at = col("appended_at")
    commits_df = (
        union_with_state(state.recall("commits"), commits(batch.rows))
        .drop("_new")
        .distinct()
    )
    state.remember(
        "commits", commits_df.filter(~_is_at_or_before(started_at, cutoff_ms))
    )
    records_df = batch.rows.filter(appended_at.isNotNull()).select(
        *RECORD_KEY, appended_at
    )
    records_df = union_with_state(state.recall("records"), records_df).drop("_new")
    # For records older than all pending commits, only the maximum offset per partition is needed.
    grouped_records = records_df.groupBy(
        *PARTITION_KEY,
        when(~_is_at_or_before(appended_at, cutoff_ms), appended_at).alias("own"),
    )
    agg_exprs = F.max("offset_no").alias("offset_no"), F.max(appended_at).alias(
        "appended_at"
    )
    state.remember("records", grouped_records.agg(*agg_exprs).drop("own"))

    lag_df = with_lag_offsets(
        commits_df.filter(_is_due(batch, started_at, cutoff_ms)), records_df
    )
    lag_df = union_with_state(
        state.recall("climbs"), lag_df.withColumn("steps", lit(1).cast("bigint"))
    )
    trend_df = materialize(with_rising(materialize(lag_df), col("steps")))
    trend_state_df = trend_df.withColumn("steps", col("run_position")).select(
        *lag_df.drop("_new").columns
    )
    state.remember(
        "climbs", last_rows(trend_state_df, PARTITION_KEY, CHECKPOINT_REPORTS.order)
    )
    return trend_df.filter("_new").select(
        *PARTITION_KEY,
        started_at.alias("checked_at"),
        "report_id",
        col("rising").alias("bad"),
        col("lag_offsets").cast("double").alias("metric"),
    )
