"""Tests for batch job outputs and idempotency."""

from __future__ import annotations

import inspect
import json

import pyarrow.parquet as pq
import pytest

from fleetgauge.cli import discover_batch_jobs
from fleetgauge.plans.topics import replay_store_retention
from fleetgauge.sources.outputs import read_table
from fleetgauge.sources.tables import RECORD_KEY
from tests import fleet
from tests.fleet import MINUTE, make_delivery
from tests.support import assert_same_rows, at, to_sorted_rows, run_all, write_tables

HOUR = 60 * MINUTE
JOBS = {
    name: job
    for name, job in discover_batch_jobs().items()
    if ".plans." in job.__module__ and "output_dir" in inspect.signature(job).parameters
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("jobs")


@pytest.fixture(scope="module")
def runs(spark, awkward_data, folder):
    """Run each job twice and capture its output tables after each run."""

    def run_job(name):
        JOBS[name](spark, awkward_data, str(folder / name))
        table_paths = (
            path
            for path in (folder / name).glob("[a-z]*")
            if any(path.rglob("*.parquet"))
        )
        return {
            path.name: read_table(spark, str(path)).toArrow() for path in table_paths
        }

    return run_all(lambda name: (run_job(name), run_job(name)), JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_is_idempotent(runs, name):
    first_run, second_run = runs[name].result()
    assert first_run.keys() == second_run.keys()
    for table in first_run.keys() - {"changes"}:
        assert_same_rows(second_run[table], first_run[table])


def test_published_messages_contain_measurement_fields(runs):
    rows_by_id = {row.delivery_id: row for row in fleet.measurements()}
    for topic, table in runs["publish_tier_topics"].result()[0].items():
        for message in table.to_pylist():
            row = rows_by_id[message["delivery_id"]]
            assert message["topic"] == topic
            assert json.loads(message["msg_value"]) == {
                "UUID": row.uuid,
                "TS": row.ts,
                "APIIngestTS": row.api_ingest_ts,
                "reading": row.reading,
            }


def test_catalog_update_applies_tier_changes_once(runs):
    first_run, second_run = runs["tier_catalog_update"].result()
    columns = ["customer_id", "tier"]
    assert_same_rows(
        first_run["catalog"].select(columns), first_run["changes"].select(columns)
    )
    assert set(second_run["changes"]["change_kind"].to_pylist()) == {"unchanged"}


def test_replay_records_are_stored_in_offset_order(runs, folder):
    runs["resume_from_checkpoint"].result()
    files = sorted((folder / "resume_from_checkpoint" / "replay").glob("*.parquet"))
    rows = [row for path in files for row in pq.read_table(path).to_pylist()]
    record_keys = [[row[name] for name in RECORD_KEY] for row in rows]
    assert record_keys and record_keys == sorted(record_keys)


def test_export_has_one_line_per_delivery_after_two_runs(runs, folder):
    runs["render_measurements"].result()
    files = (folder / "render_measurements" / "lines").rglob("*.txt")
    text = "".join(path.read_text(encoding="utf-8") for path in files)
    assert text.count("\n") == len(fleet.measurements()) and "key=😀@zürich" in text


def test_expired_records_are_evicted_and_not_reinserted(spark, tmp_path):
    def run_retention(name, rows):
        data_dir = write_tables(tmp_path / name, measurements=rows)
        retained_df = replay_store_retention(spark, data_dir, str(tmp_path / "out"))
        return to_sorted_rows(retained_df.select("uuid"))

    assert run_retention("a", [make_delivery(n, n * HOUR) for n in range(4)]) == [
        ("u1",),
        ("u2",),
        ("u3",),
    ]
    assert len(list(tmp_path.glob("out/replay_store/data/*/period=*"))) == 3
    redelivered = [make_delivery(n, n * HOUR, arrived=5 * HOUR) for n in (0, 3, 4)]
    assert run_retention("b", redelivered) == [("u2",), ("u3",), ("u4",)]
