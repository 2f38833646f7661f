"""Helpers for building small test inputs and comparing actual and expected results."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetgauge.definitions import sql_definition
from fleetgauge.sources import tables

START = datetime(2025, 11, 18, 21, tzinfo=UTC)
START_MS = int(START.timestamp()) * 1000

# Force small inputs through the large-data code paths: key splitting and shuffle joins.
LARGE_DATA_CONFIG = {
    "spark.fleetgauge.smallGroupRows": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

INPUT_TABLES = [
    table for table in vars(tables).values() if isinstance(table, tables.InputTable)
]


def get_data_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def at(offset_ms: int) -> datetime:
    """Return the timestamp `offset_ms` milliseconds after the start of the test traffic."""
    return START + timedelta(milliseconds=offset_ms)


def to_epoch_ms(ts: datetime) -> int:
    return round(ts.timestamp() * 1000)


def create_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def write_file(path: Path, rows: Sequence[tuple], schema: str) -> None:
    """Write a Parquet file atomically so that a running stream never reads a partial file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f"_{path.name}")
    pq.write_table(_to_arrow_table(rows, schema), temp_path)
    temp_path.rename(path)


def write_tables(folder: Path, **rows: Sequence[tuple]) -> str:
    """Write all input tables to `folder`; tables not given in `rows` are written empty."""
    for table in INPUT_TABLES:
        write_file(
            Path(table.location(str(folder))), rows.pop(table.name, []), table.schema
        )
    assert not rows
    return str(folder)


def _to_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def run_all(action: Callable[[str], object], names: Iterable[str]) -> dict[str, Future]:
    """Run jobs concurrently, since they spend most of their time waiting when inputs are small."""
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(action, name) for name in names}


def rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the rows Spark tasks read from files during `action`, including intermediate files."""
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    action()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
    tracked_ids = filter(spark.sparkContext.statusTracker().getStageInfo, stage_ids)
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in tracked_ids
    )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as sorted tuples, with timestamps in UTC regardless of the system time zone."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(zip(*map(_values, table.columns)), key=_sort_key)


def _values(column: pa.ChunkedArray) -> list:
    if not pa.types.is_timestamp(column.type):
        return column.to_pylist()
    timestamps = column.cast(pa.timestamp("us")).to_pylist()
    return [ts and ts.replace(tzinfo=UTC) for ts in timestamps]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list
) -> None:
    actual_rows = to_sorted_rows(actual)
    expected_rows = (
        sorted(expected, key=_sort_key)
        if isinstance(expected, list)
        else to_sorted_rows(expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_reference_sql(result: DataFrame, name: str, data_dir: str) -> None:
    """Compare a job's result with its reference SQL, which omits generated IDs and JSON strings."""
    expected = run_sql(data_dir, sql_definition(name))
    assert len(
        expected
    ), f"{name} has no rows here, so the comparison would prove nothing"
    common_columns = [
        column for column in result.columns if column in expected.column_names
    ]
    assert common_columns == expected.column_names
    assert set(result.columns) - set(common_columns) <= {"uuid", "msg_value"}
    assert_same_rows(result.select(*common_columns), expected)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (value is None, value) for value in row if not isinstance(value, float | None)
    ]
    return repr(exact_values), [
        round(value, 6) for value in row if isinstance(value, float)
    ]
