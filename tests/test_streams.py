"""Tests that streaming output is unaffected by micro-batch boundaries, restarts and crashes."""

from __future__ import annotations

import dataclasses
import functools
import itertools
import json
import random
import time
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fleetgauge.cli import main, discover_batch_jobs
from fleetgauge.definitions import has_definition, sql_definition
from fleetgauge.operators.tiers import TOPICS
from fleetgauge.session import REPLAY_MINUTES, configured
from fleetgauge.sources.logs import read_log
from fleetgauge.sources.outputs import read_table
from fleetgauge.sources.tables import (
    CHECKPOINT_REPORTS,
    MEASUREMENTS,
    TIER_CATALOG,
    TOPIC_RECORDS,
)
from fleetgauge.streaming import activity, cleaning, progress, summaries, topics
from fleetgauge.streaming.paging import paging_jobs
from fleetgauge.streaming.replay import read_table_stream
from fleetgauge.streaming.runner import (
    StepJob,
    run_available_now,
    limit_batch_duration,
    run_live,
)
from fleetgauge.streaming.silence import silence_jobs
from fleetgauge.streaming.state import State
from fleetgauge.streaming.watermarked import watermarked_alerts_stream, watermarked_jobs
from tests import fleet, plain
from tests.fleet import MINUTE, make_delivery
from tests.support import (
    START_MS,
    assert_matches_reference_sql,
    assert_same_rows,
    at,
    to_sorted_rows,
    rows_read,
    run_all,
    run_sql,
    write_file,
    write_tables,
)

JOBS = {
    name: job
    for name, job in discover_batch_jobs().items()
    if ".streaming." in job.__module__
}

# Splits the four hours of fleet data into four batches, with the first boundary in a traffic burst.
BATCH_MINUTES = 60

# These jobs track progress only in Spark's checkpoint, so their only crash is a lost last commit.
WITHOUT_OWN_STATE = {"device_silence_alerts_stream"}


class StreamHarness:
    """Manage a streaming job's directories and test input. Each run resumes from the checkpoint."""

    def __init__(self, spark, folder: Path, build, table=MEASUREMENTS):
        self.spark = spark
        self.folder = folder
        self.build = build
        self.table = table
        self.sink = str(folder / "sink")
        self.source = folder / "source"
        self.source.mkdir(parents=True)

    def add(self, rows) -> StreamHarness:
        file_index = len(list(self.source.iterdir()))
        write_file(self.source / f"{file_index}.parquet", rows, self.table.schema)
        return self

    def jobs(self, **options):
        stream_df = self.table.stream(self.spark, str(self.source))
        return self.build(
            stream_df, self.sink, str(self.folder / "checkpoint"), **options
        )

    def run(self, finish=False, **options) -> None:
        run_available_now(self.jobs(**options), finish)

    def crash(self) -> None:
        """Fail each stage in turn, after it writes its output but before it commits its state."""
        for stage in sorted({job.stage for job in self.jobs()}):
            jobs = [doomed(job) if job.stage == stage else job for job in self.jobs()]
            with pytest.raises(StreamingQueryException, match="power cut"):
                run_available_now(jobs)

    def state(self, table_name: str):
        return self.jobs()[0].state(self.spark).recall(table_name)


def doomed(job: StepJob) -> StepJob:
    def fail(_):
        raise OSError("power cut")

    return dataclasses.replace(job, monitor=fail)


def delete_last_commits(checkpoint_root: Path) -> None:
    for commits_dir in checkpoint_root.glob("*/query/commits"):
        last_commit = max(commits_dir.glob("[0-9]*")).name
        (commits_dir / last_commit).unlink()
        (commits_dir / f".{last_commit}.crc").unlink()


def wait_for(condition, timeout_seconds: int = 90) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def make_minute_with_anomaly(minute: int, device=fleet.HOT) -> list:
    """Return twelve readings in the given minute, the first of which is an anomaly."""
    start = minute * MINUTE
    return [
        make_delivery(start + n, start + n, 20.0 if n else 90.0, device=device)
        for n in range(12)
    ]


@pytest.fixture(scope="module")
def after_crashes(spark, awkward_data, tmp_path_factory):
    """Return each stream's result after a multi-batch replay in which every job crashes once.

    Each job fails in its second batch, after writing its output but before committing its state.
    Finally, every query's last Spark checkpoint commit is deleted and the stream is rerun.
    """
    root = tmp_path_factory.mktemp("streams")
    attempts = Counter()
    original_commit = State.commit

    def commit_or_crash(state: State, batch: str) -> None:
        attempts[state.checkpoint] += 1
        if attempts[state.checkpoint] == (2 if "-" in batch else 1):
            raise OSError("power cut")
        original_commit(state, batch)

    def run_with_restarts(name: str):
        run_job = functools.partial(JOBS[name], spark, awkward_data, str(root / name))
        for crash_count in itertools.count():
            try:
                run_job()
                break
            except (StreamingQueryException, OSError) as exc:
                assert "power cut" in str(exc)
        assert bool(crash_count) != (name in WITHOUT_OWN_STATE)
        delete_last_commits(root / name / "checkpoints")
        return run_job()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(State, "commit", commit_or_crash)
        with configured(spark, {REPLAY_MINUTES.key: str(BATCH_MINUTES)}):
            return run_all(run_with_restarts, JOBS)


@pytest.mark.parametrize("name", sorted(filter(has_definition, JOBS)))
def test_output_matches_reference_sql_after_crash_recovery(
    after_crashes, awkward_data, name
):
    result_df = after_crashes[name].result()
    assert not result_df.isEmpty()
    assert_matches_reference_sql(result_df, name, awkward_data)


def test_output_topic_contains_each_anomaly_exactly_once(after_crashes, awkward_data):
    records = to_sorted_rows(after_crashes["broker_exactly_once_delivery"].result())
    anomalies = to_sorted_rows(
        run_sql(awkward_data, sql_definition("tier_topic_anomalies_stream"))
    )
    expected = [("{}/{}/{}".format(*row), f"{row[4]}@{row[3]}") for row in anomalies]
    assert sorted(record[1:3] for record in records) == sorted(expected) != []
    assert all(
        json.loads(value)["id"] == message_id for _, message_id, _, value in records
    )


def test_progress_metrics_account_for_every_row(after_crashes, awkward_data):
    metrics = (
        after_crashes["live_stream_progress"]
        .result()
        .orderBy("batch")
        .toArrow()
        .to_pydict()
    )
    rows = fleet.measurements()
    lateness = run_sql(awkward_data, sql_definition("late_rows"))[
        "lateness"
    ].to_pylist()
    assert len(metrics["batch"]) == 3
    assert sum(metrics["duplicates_dropped"]) == len(rows) - len(
        plain.deduplicate_rows(rows)
    )
    assert sum(metrics["late_rows_dropped"]) == lateness.count("too_late")
    for batch_number, backlog in enumerate(metrics["backlog_rows"], 1):
        arrival_cutoff = metrics["arrived_until"][batch_number - 1]
        assert backlog == sum(row.arrived_at > arrival_cutoff for row in rows)
    assert sum(metrics["input_rows"]) == len(rows) and min(metrics["state_rows"]) > 0


def test_rerun_ingests_newly_appended_rows(spark, tmp_path):
    table_dir = tmp_path / "measurements.parquet"
    expected = []
    for minute in (0, 2):
        new_rows = [
            *make_minute_with_anomaly(minute),
            *make_minute_with_anomaly(minute + 1),
        ]
        write_file(table_dir / f"{minute}.parquet", new_rows, MEASUREMENTS.schema)
        with configured(spark, {REPLAY_MINUTES.key: "1"}):
            deduplicated_df = cleaning.dedup_stream(
                spark, str(tmp_path), str(tmp_path / "out")
            )
        expected += new_rows
        assert_same_rows(deduplicated_df, expected)


def test_batch_limit_loses_no_rows_with_one_file_per_partition(
    spark, awkward_data, tmp_path
):
    harness = StreamHarness(spark, tmp_path, topics.tier_topic_jobs, TOPIC_RECORDS)
    for records in plain.group_by_key(
        fleet.topic_records(), lambda record: record[:2]
    ).values():
        harness.add(records)
    run_available_now(limit_batch_duration(harness.jobs(), 120), finish=True)
    anomalies_df = read_log(spark, f"{harness.sink}/anomalies").drop(
        "msg_key", "message"
    )
    assert_matches_reference_sql(
        anomalies_df, "tier_topic_anomalies_stream", awkward_data
    )


def test_records_from_unknown_topic_are_not_dropped(spark, tmp_path):
    unknown_topic_records = [
        ("elsewhere", *record[1:])
        for record in fleet.topic_records()
        if record[0] == TOPICS[0]
    ]
    data_dir = write_tables(tmp_path, topic_records=unknown_topic_records)
    anomalies_df = topics.tier_topic_anomalies_stream(spark, data_dir)
    assert_matches_reference_sql(anomalies_df, "tier_topic_anomalies_stream", data_dir)


def test_silence_timer_alerts_once_across_restarts_and_crash(spark, tmp_path):
    def make_row(ms: int, device):
        return make_delivery(ms, ms, arrived=ms, device=device)

    idle = fleet.WILD
    active = fleet.HOT
    timeout = 10 * MINUTE
    harness = StreamHarness(spark, tmp_path, silence_jobs)
    harness.add(
        [
            make_row(1, idle),
            make_row(15_002, active),
            make_row(timeout + 15_001, active),
        ]
    ).run()
    assert spark.read.parquet(f"{harness.sink}/silences").isEmpty()

    harness.add([make_row(timeout + 15_002, active)]).run()
    expected = [(*idle, "silent", at(1), at(timeout + 1))]
    assert_same_rows(spark.read.parquet(f"{harness.sink}/silences"), expected)

    delete_last_commits(tmp_path / "checkpoint")
    last_seen = timeout + 15_002
    resumed_at = 2 * timeout + 15_002
    harness.add([make_row(resumed_at - 1, idle), make_row(resumed_at, active)]).run()
    expected += [(*idle, "resumed", at(1), at(resumed_at - 1))]
    expected += [
        (*active, event, at(last_seen), at(resumed_at))
        for event in ("silent", "resumed")
    ]
    assert_same_rows(spark.read.parquet(f"{harness.sink}/silences"), expected)


def test_small_batch_does_not_read_or_rewrite_old_partitions(spark, tmp_path):
    continuous_rows = [make_delivery(n, n * 10_000) for n in range(6 * 360 - 1)]
    hourly_rows = [
        make_delivery(-1 - n, n * 60 * MINUTE, device=fleet.WILD) for n in range(6)
    ]
    for build_jobs, table_name, file_count in (
        (activity.activity_jobs, "stretches", 6),
        (summaries.window_stats_jobs, "window_stats", 360),
    ):
        harness = StreamHarness(spark, tmp_path / table_name, build_jobs)
        harness.add(continuous_rows + hourly_rows).run()
        before = set(read_table(spark, f"{harness.sink}/{table_name}").inputFiles())
        # Corrupt all but the latest file so that any attempt to read them fails.
        for path in sorted(
            Path(harness.sink).rglob("*.parquet"), key=lambda p: p.parent.name
        )[:-1]:
            path.write_text("spoiled for the test")
        harness.add([make_delivery(9_999, 360 * MINUTE - 10_000)]).run()
        after = set(read_table(spark, f"{harness.sink}/{table_name}").inputFiles())
        assert (len(before), len(after), len(after - before)) == (
            file_count,
            file_count,
            1,
        )


def test_lag_pages_wait_for_slower_stream(spark, awkward_data, tmp_path):
    records = StreamHarness(spark, tmp_path / "records", None, TOPIC_RECORDS)
    reports = StreamHarness(spark, tmp_path / "reports", None, CHECKPOINT_REPORTS)
    harness = StreamHarness(spark, tmp_path, paging_jobs)
    pages_dir = f"{tmp_path}/sink/pages"
    *_, lag_job = harness.jobs(
        records=TOPIC_RECORDS.stream(spark, str(records.source)),
        reports=CHECKPOINT_REPORTS.stream(spark, str(reports.source)),
        catalog=TIER_CATALOG.lookup(spark, awkward_data),
    )
    reports.add(
        [(n, "t", 0, 0, at(n), "completed", 1, 9 * (n == 5), 1, None) for n in range(6)]
    )
    run_available_now([lag_job])
    assert read_log(spark, pages_dir).isEmpty()
    records.add([("t", 0, n, at(n), None, None) for n in range(5)])
    run_available_now([lag_job])
    page = ("lag", "t", 0, at(3), 3, "page", 4.0)
    assert_same_rows(read_log(spark, pages_dir), [page])
    run_available_now([lag_job], finish=True)
    assert_same_rows(
        read_log(spark, pages_dir), [page, ("lag", "t", 0, at(5), 5, "resolve", 0.0)]
    )


def make_paging_harness(spark, folder: Path, signal: str, table) -> StreamHarness:
    """Return a harness for one signal's paging job, reading `table` with an empty tier catalog."""
    empty_data_dir = write_tables(folder / "empty")

    def build_jobs(stream_df, sink: str, checkpoint: str) -> list[StepJob]:
        measurements, records, reports = (
            (
                stream_df
                if source is table
                else read_table_stream(spark, source, empty_data_dir)
            )
            for source in (MEASUREMENTS, TOPIC_RECORDS, CHECKPOINT_REPORTS)
        )
        catalog = TIER_CATALOG.lookup(spark, empty_data_dir)
        jobs = paging_jobs(
            measurements,
            sink,
            checkpoint,
            records=records,
            reports=reports,
            catalog=catalog,
        )
        return [job for job in jobs if job.name == f"paging-{signal}"]

    return StreamHarness(spark, folder, build_jobs, table)


def test_monitor_saves_keys_without_rescanning_large_batch(spark, tmp_path):
    rows = [make_delivery(n, n * 1_000) for n in range(7_200)]
    harness = make_paging_harness(spark, tmp_path, "duplicates", MEASUREMENTS).add(rows)
    # One scan ingests the batch, and another counts the rows left after deduplication.
    assert rows_read(spark, harness.run) // len(rows) == 2
    assert harness.state("keys").count() == 600


def test_monitor_state_retains_only_open_window_records(spark, tmp_path):
    # Synthetic records with null keys and values, each read twice. One has a null timestamp.
    timestamps = [None, at(0), at(10 * MINUTE - 1), *[at(10 * MINUTE)] * 5]
    *earlier, last = [
        ("t", 0, offset, ts, None, None) for offset, ts in enumerate(timestamps)
    ]
    harness = make_paging_harness(spark, tmp_path, "dead_letters", TOPIC_RECORDS)
    harness.add(earlier * 2).run()
    harness.add([last] * 2).run(finish=True)
    page = ("dead_letters", "t", None, at(20 * MINUTE), None, "page", 1.0)
    assert_same_rows(read_log(spark, f"{harness.sink}/pages"), [page])
    assert {row.offset_no for row in harness.state("recent").collect()} == {
        3,
        4,
        5,
        6,
        7,
    }


def test_monitor_state_retains_half_hour_checkpoint_baseline(spark, tmp_path):
    *earlier_reports, slow_report = [
        (n, "t", 0, 0, at(minute * MINUTE), "completed", duration, None, None, None)
        for n, (minute, duration) in enumerate(
            [(29, 10), (30, 10), (60, None), (61, 21)]
        )
    ]
    harness = make_paging_harness(spark, tmp_path, "checkpoints", CHECKPOINT_REPORTS)
    harness.add(earlier_reports * 2).run()
    harness.add([slow_report]).run(finish=True)
    page = ("checkpoints", "t", None, at(90 * MINUTE), None, "page", 1.0)
    assert_same_rows(read_log(spark, f"{harness.sink}/pages"), [page])
    assert {row.report_id for row in harness.state("recent").collect()} == {1, 2, 3}


def test_replayed_batch_is_skipped(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, summaries.window_stats_jobs)
    harness.add([make_delivery(1, 0, 21.3)]).run()
    harness.add([make_delivery(2, 1, 21.3), make_delivery(3, 2, 21.3)]).run()
    for commit_file in tmp_path.glob("checkpoint/*/query/commits/*1*"):
        commit_file.unlink()
    harness.run()
    assert to_sorted_rows(
        read_table(spark, f"{harness.sink}/window_stats").select("n", "stddev")
    ) == [(3, 0)]


def test_dedup_state_persists_across_many_small_batches(spark, tmp_path):
    rng = random.Random(12)
    rows = [
        make_delivery(
            n, n * 5_000, uuid=f"u{rng.randrange(250)}", ts=rng.randrange(250)
        )
        for n in range(240)
    ]
    harness = StreamHarness(spark, tmp_path, cleaning.dedup_jobs)
    jobs = harness.jobs()
    for start in range(0, len(rows), 24):
        harness.add(rows[start : start + 24])
        run_available_now(jobs)
    assert_same_rows(
        read_log(spark, f"{harness.sink}/clean"), plain.deduplicate_rows(rows)
    )
    assert len(list(tmp_path.glob("checkpoint/dedup/tables/*"))) == 5


def test_job_failure_stops_all_live_queries(spark, tmp_path):
    healthy = StreamHarness(spark, tmp_path / "a", cleaning.dedup_jobs).jobs()
    failing = (
        StreamHarness(spark, tmp_path / "b", cleaning.dedup_jobs)
        .add([make_delivery(1)])
        .jobs()
    )
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_live([*healthy, *map(doomed, failing)])
    assert not spark.streams.active


def test_late_row_merges_two_activity_sessions(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, activity.activity_jobs)
    start = 60 * MINUTE - 5_000
    end = 60 * MINUTE + 10_000
    harness.add(
        [make_delivery(1, start, uuid="same"), make_delivery(2, end, uuid="same")]
    ).run()
    assert to_sorted_rows(
        read_table(spark, f"{harness.sink}/stretches").select("readings")
    ) == [(1,), (1,)]
    harness.add([make_delivery(3, start + 1, arrived=300 * MINUTE)]).run()
    sessions_df = read_table(spark, f"{harness.sink}/stretches").drop("origins")
    assert_same_rows(sessions_df, [(*fleet.HOT, at(start), at(end), 2)])


def test_heavy_senders_stay_within_error_and_state_bounds(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, summaries.heavy_sender_jobs)
    exact_counts = Counter()
    for batch in range(3):
        counts = Counter({f"quiet-{batch}-{n}": 12 for n in range(300)})
        counts.update({"steady": 84, "middling": 40, f"burst-{batch}": 400})
        harness.add(
            [
                make_delivery(0, batch, device=("acme", name))
                for name in counts.elements()
            ]
        )
        if batch == 1:
            harness.crash()
        harness.run()
        exact_counts += counts
    rows = to_sorted_rows(read_table(spark, f"{harness.sink}/heavy_senders"))
    assert {row[2] for row in rows} == {"steady", "burst-0", "burst-1", "burst-2"}
    for _, _, name, total, estimate in rows:
        assert (
            total == exact_counts.total()
            and abs(estimate - exact_counts[name]) <= total / 100
        )
    assert (
        read_table(spark, f"{harness.sink}/counters").count()
        <= summaries.SENDER_COUNTERS + 1
    )


def test_redelivered_records_are_deduplicated_across_batches(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, topics.dead_letter_jobs, TOPIC_RECORDS)
    records = fleet.topic_records()
    harness.add(records[::2]).run()
    harness.add(records).run()
    tables = (
        read_table(spark, f"{harness.sink}/{name}")
        for name in ("sound", "dead_letters")
    )
    assert sum(table.count() for table in tables) == len(set(records))


def test_tier_can_run_independently(spark, awkward_data, tmp_path):
    harness = StreamHarness(spark, tmp_path, topics.tier_topic_jobs, TOPIC_RECORDS).add(
        fleet.topic_records()
    )
    harness.run(finish=True, topics=TOPICS[:1])
    assert set(
        to_sorted_rows(read_log(spark, f"{harness.sink}/anomalies").select("topic"))
    ) == {TOPICS[:1]}
    harness.run(finish=True)
    anomalies_df = read_log(spark, f"{harness.sink}/anomalies").drop(
        "msg_key", "message"
    )
    assert_matches_reference_sql(
        anomalies_df, "tier_topic_anomalies_stream", awkward_data
    )


def get_expected_worst_readings(slide_ms: int) -> list[tuple]:
    records = plain.deduplicate_rows(fleet.measurements())
    expected = []
    for start in range(
        START_MS - MINUTE, max(row.api_ingest_ts for row in records) + 1, slide_ms
    ):
        window_rows = [
            row for row in records if start <= row.api_ingest_ts < start + MINUTE
        ]
        for device, device_rows in plain.group_by_key(
            window_rows, lambda row: row.device
        ).items():
            for row, z in sorted(plain.outliers(device_rows), key=lambda pair: pair[1])[
                -1:
            ]:
                expected.append(
                    (*device, at(start - START_MS), len(device_rows), row.reading, z)
                )
    assert expected
    return expected


def test_watermarked_alerts_report_top_outlier_per_window(
    spark, awkward_data, after_crashes
):
    tumbling_df = after_crashes["watermarked_alerts_stream"].result()
    assert_same_rows(tumbling_df.drop("message"), get_expected_worst_readings(MINUTE))
    sliding_df = watermarked_alerts_stream(spark, awkward_data, slide_seconds=30)
    assert_same_rows(sliding_df.drop("message"), get_expected_worst_readings(30_000))


def test_rows_behind_watermark_are_dropped_and_logged(spark, tmp_path, capsys):
    harness = StreamHarness(spark, tmp_path, watermarked_jobs)
    log_dir = tmp_path / "query_progress"
    listener = progress.ProgressLog(spark, str(log_dir))
    spark.streams.addListener(listener)
    try:
        harness.add(
            make_minute_with_anomaly(0) * 2 + [make_delivery(-1, 5 * MINUTE)]
        ).run()
        harness.add(make_minute_with_anomaly(1) + [make_delivery(-2, 9 * MINUTE)]).run()
        wait_for(lambda: len(list(log_dir.glob("report-*"))) == 6)
    finally:
        spark.streams.removeListener(listener)
    alerts_df = spark.read.parquet(f"{harness.sink}/window_alerts")
    assert_same_rows(alerts_df.select("window_start", "n"), [(at(0), 12)])
    progress_df = progress.read_progress(spark, str(log_dir)).filter(
        "query LIKE 'watermarked%'"
    )
    # The query reads deduplicated rows, and Spark counts each late window as a single drop.
    assert to_sorted_rows(
        progress_df.groupBy().sum("rows_read", "dropped_by_watermark")
    ) == [(26, 1)]
    main(["progress", str(tmp_path)])
    assert capsys.readouterr().out.count("|watermarked-") == 4
