"""Tests for the CLI and the sources and sinks it configures."""

from __future__ import annotations

import os

import pytest

from fleetgauge.cli import STREAMS, main, discover_batch_jobs
from fleetgauge.session import configured
from fleetgauge.sources.kafka import to_kafka_rows, to_topic_records
from fleetgauge.sources.logs import read_log
from fleetgauge.sources.outputs import read_table
from fleetgauge.sources.tables import MEASUREMENTS, TOPIC_RECORDS
from tests import fleet
from tests.support import (
    START_MS,
    assert_same_rows,
    at,
    create_df,
    to_sorted_rows,
    run_all,
    write_file,
)


def stream(name, base_dir, *options):
    path_args = [
        f"--{option}={base_dir / option}" for option in ("source", "sink", "checkpoint")
    ]
    main(["stream", name, *path_args, *options])


def test_list_shows_all_jobs_and_streams_with_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == 2 * (len(discover_batch_jobs()) + len(STREAMS))
    assert "run detect_anomalies_batch" in lines and "stream detection" in lines


def test_job_accepts_options_and_rerun_overwrites_output(
    spark, awkward_data, tmp_path, capsys
):
    command = [
        "run",
        "detect_anomalies_batch",
        f"--input={awkward_data}",
        f"--output={tmp_path}",
    ]
    table_path = str(tmp_path / "anomalies")
    min_z_scores = []
    for options in ([], ["--set", "sigma_limit=5"]):
        main(command + options)
        min_z_scores += min(to_sorted_rows(read_table(spark, table_path).select("z")))
    assert 3 < min_z_scores[0] < 5 < min_z_scores[1]
    main(["show", table_path])
    assert "Device probe@acme, measurement" in capsys.readouterr().out
    main(["unused", str(tmp_path)])
    assert len(capsys.readouterr().out.splitlines()) == 1


def test_report_is_written_under_job_name(spark, awkward_data, tmp_path):
    command = [
        "run",
        "lateness_tuning",
        f"--input={awkward_data}",
        f"--output={tmp_path}",
    ]
    main([*command, "--set", "bounds_seconds=[1,7]"])
    report_df = read_table(spark, str(tmp_path / "lateness_tuning"))
    assert to_sorted_rows(report_df.select("bound_seconds")) == [(1,), (7,)]


def test_all_streams_start_from_cli(spark, awkward_data, tmp_path):
    (tmp_path / "quiet").mkdir()
    path_args = [
        f"--lookups={awkward_data}",
        f"--records={tmp_path}/quiet",
        f"--reports={tmp_path}/quiet",
    ]

    def run_stream(name):
        table, _ = STREAMS[name]
        rows = fleet.build_all_tables()[table.name][:50]
        write_file(tmp_path / name / "source" / "rows.parquet", rows, table.schema)
        stream(name, tmp_path / name, "--once", "--batch-minutes=600", *path_args)
        return list((tmp_path / name / "sink").rglob("*.parquet"))

    assert all(future.result() for future in run_all(run_stream, STREAMS).values())


def test_alerting_stream_prints_alerts_from_spooled_bodies(spark, tmp_path, capsys):
    bodies = [fleet.body(ts=n, reading=20 if n else 95.25) for n in range(12)]
    spool_file = tmp_path / "source" / "edge.txt"
    spool_file.parent.mkdir()
    spool_file.write_text(
        "\n".join([*bodies, "", "garbage", fleet.body(ts=0)]) + "\n", encoding="utf-8"
    )
    os.utime(spool_file, (START_MS / 1000, START_MS / 1000))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        stream("alerting", tmp_path, "--format=bodies", "--finish", "--print=anomalies")

    alerts_df = read_log(spark, str(tmp_path / "sink" / "anomalies")).select(
        "window_start", "message"
    )
    assert_same_rows(
        alerts_df, [(at(0), "Device probe@acme, measurement 95.3 C, time 0")]
    )
    rejected_df = read_log(spark, str(tmp_path / "sink" / "rejected"))
    assert_same_rows(rejected_df.select("body"), [("",), ("garbage",)])
    assert capsys.readouterr().out == "Device probe@acme, measurement 95.3 C, time 0\n"
    requests = (
        read_log(spark, str(tmp_path / "sink" / "requests"))
        .orderBy("request_id")
        .collect()
    )
    assert [row.body for row in requests] == spool_file.read_text(
        encoding="utf-8"
    ).splitlines()


def test_batch_minutes_splits_by_arrival_time_not_by_file(spark, tmp_path):
    for n in range(2):
        rows = [
            fleet.make_delivery(m, m * fleet.MINUTE, ts=m // 2)
            for m in range(1 - n, 4, 2)
        ]
        write_file(tmp_path / "source" / f"{n}.parquet", rows, MEASUREMENTS.schema)
    stream("dedup", tmp_path, "--once", "--batch-minutes=1")
    log_dir = tmp_path / "sink" / "clean"
    assert len(list(log_dir.iterdir())) == 4
    assert to_sorted_rows(read_log(spark, str(log_dir)).select("delivery_id")) == [
        (0,),
        (2,),
    ]


def test_expired_state_is_listed_as_unused(spark, tmp_path, capsys):
    for n in range(2):
        rows = [fleet.make_delivery(n, n * 30 * fleet.MINUTE)]
        write_file(tmp_path / "source" / f"{n}.parquet", rows, MEASUREMENTS.schema)
        expired_paths = list(map(str, tmp_path.glob("checkpoint/dedup/tables/*")))
        stream("dedup", tmp_path, "--once")
    main(["unused", str(tmp_path / "checkpoint")])
    assert capsys.readouterr().out.splitlines() == expired_paths != []


def test_invalid_arguments_exit_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="--lookups"):
        stream("shedding", tmp_path)
    with pytest.raises(SystemExit, match="cannot come as bodies"):
        stream("detection", tmp_path, "--format=bodies")


def test_kafka_rows_round_trip_through_topic_records(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    records_df = to_topic_records(
        create_df(spark, [("é@c".encode(), None, "t", 1, 2, at(3))], schema)
    )
    assert records_df.schema == create_df(spark, [], TOPIC_RECORDS.schema).schema
    assert_same_rows(records_df, [("t", 1, 2, at(3), "é@c", None)])
    assert to_kafka_rows(records_df).first().asDict() == {
        "topic": "t",
        "key": "é@c",
        "value": None,
    }
