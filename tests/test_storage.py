"""Tests for failure recovery and cleanup of output tables, logs and scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from fleetgauge.sources.files import Files
from fleetgauge.sources.logs import append_batch, read_log
from fleetgauge.sources.merged import Table
from fleetgauge.sources.outputs import Outputs, read_table
from fleetgauge.sources.scratch import materialize, report, get_shared_dir
from tests.support import assert_same_rows, at, create_df

HOUR = 3_600_000
SCHEMA = "key int, at timestamp, value string"
ROWS = [(1, at(0), "a"), (2, at(HOUR), "b")]


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), timed_by="at").replace(
        create_df(spark, ROWS, SCHEMA)
    )


def test_upsert_rewrites_only_affected_hourly_partitions(spark, table):
    before_df = table.read()
    updates = [(2, at(HOUR), "changed"), (3, at(HOUR + 1), None)]
    after_df = table.upsert(create_df(spark, updates, SCHEMA), ["key"]).read()
    assert_same_rows(after_df, [ROWS[0], *updates])
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 1
    assert_same_rows(before_df, ROWS)


def test_publish_conflict_raises_and_preserves_staged_files(
    spark, tmp_path, monkeypatch
):
    fs = Files(spark, str(tmp_path))
    target = str(tmp_path / "result")
    staging_dir = fs.new_path(str(tmp_path))
    original_exists = fs.exists
    fs.write_text(f"{staging_dir}/part", "loser")

    def exists_with_concurrent_write(path: str) -> bool:
        found = original_exists(path)
        if path == target and not found:
            fs.write_text(f"{target}/part", "winner")
        return found

    monkeypatch.setattr(fs, "exists", exists_with_concurrent_write)
    with pytest.raises(FileExistsError):
        fs.publish(staging_dir, target)
    fs.discard(target)
    assert [path.read_text() for path in Path(target).rglob("part")] == ["winner"]
    assert fs.read_text(f"{staging_dir}/part") == "loser"


def test_failed_merge_leaves_table_unchanged(spark, table):
    def failing_merge(existing_df, _):
        return existing_df.withColumn(
            "value", raise_error(lit("power cut")).cast("string")
        )

    with pytest.raises(PySparkException, match="power cut"):
        table.merge(create_df(spark, ROWS, SCHEMA), failing_merge)
    assert_same_rows(read_table(spark, table.location), ROWS)


def test_concurrent_writer_is_rejected(spark, table):
    concurrent_writer = Table(spark, table.location, timed_by="at")
    table.replace(create_df(spark, ROWS[:1], SCHEMA))
    with pytest.raises(FileExistsError):
        concurrent_writer.replace(create_df(spark, ROWS[1:], SCHEMA))
    assert_same_rows(read_table(spark, table.location), ROWS[:1])


def test_added_column_is_null_for_existing_rows(spark, table):
    table.append(create_df(spark, [(3, at(0), "c", 7)], f"{SCHEMA}, added int"))
    expected = [(3, at(0), "c", 7), *((*row, None) for row in ROWS)]
    assert_same_rows(read_table(spark, table.location), expected)


def test_rerun_replaces_parquet_output_without_deleting_files(spark, tmp_path):
    (tmp_path / "theirs.txt").write_text("not written by a job")
    for rows in (ROWS, ROWS[:1]):
        outputs = Outputs(spark, str(tmp_path))
        outputs.store("result", create_df(spark, rows, SCHEMA))
    assert_same_rows(spark.read.parquet(str(tmp_path / "result")), ROWS[:1])
    assert_same_rows(spark.read.parquet(*outputs.unused_folders()), ROWS)
    assert (tmp_path / "theirs.txt").exists()


def test_unmanaged_directory_is_not_overwritten(spark, tmp_path):
    (tmp_path / "result").mkdir()
    with pytest.raises(FileExistsError):
        Outputs(spark, str(tmp_path)).store("result", create_df(spark, ROWS, SCHEMA))
    assert [path.name for path in tmp_path.rglob("*")] == ["result"]


def test_append_adds_new_keys_and_columns(spark, tmp_path):
    Outputs(spark, str(tmp_path)).store("result", create_df(spark, ROWS[:1], SCHEMA))
    outputs = Outputs(spark, str(tmp_path))
    new_df = create_df(spark, ROWS, SCHEMA).withColumn("n", lit(7))
    outputs.store(
        "result", outputs.not_yet_in(["result", "absent"], new_df, ["key"]), append=True
    )
    assert_same_rows(outputs.read("result"), [(*ROWS[0], None), (*ROWS[1], 7)])


def test_batch_append_is_idempotent(spark, tmp_path):
    df = create_df(spark, ROWS, SCHEMA)
    log_dir = str(tmp_path / "log")
    for batch_id in ("0", "1", "1"):
        append_batch(df, log_dir, batch_id)
        table = Table(spark, str(tmp_path / "table")).append(df, batch_id)
    assert_same_rows(read_log(spark, log_dir), ROWS * 2)
    assert_same_rows(table.read(), ROWS * 2)


def test_split_returns_empty_table_for_route_without_rows(spark, tmp_path):
    columns_by_route = {"a": ["key"], "b": ["at"], "c": ["value"]}
    outputs = Outputs(spark, str(tmp_path))
    route_dfs = outputs.split(
        create_df(spark, ROWS, SCHEMA), col("value"), columns_by_route
    )
    for df, expected in zip(route_dfs, [[(1,)], [(at(HOUR),)], []], strict=True):
        assert_same_rows(df, expected)


def test_unused_files_from_previous_run_are_listed_but_not_deleted(spark, table):
    reopened_table = Table(spark, table.location, timed_by="at")
    assert_same_rows(
        reopened_table.purge({min(reopened_table.periods)}).read(), ROWS[1:]
    )
    (unused_dir,) = reopened_table.unused_folders()
    Files(spark, unused_dir).discard(unused_dir)
    assert list(Path(unused_dir).glob("*.parquet"))


def test_report_preserves_result_and_deletes_intermediate_files(spark):
    temp_files = []

    @report
    def double_ids(session):
        ids_df = materialize(session.range(3))
        temp_files.extend(ids_df.inputFiles())
        return ids_df.select(col("id") * 2)

    assert_same_rows(double_ids(spark), [(0,), (2,), (4,)])
    assert temp_files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in temp_files
    )
    assert not any(map(Files(spark, temp_files[0]).exists, temp_files))


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
