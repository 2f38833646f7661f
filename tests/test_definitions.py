"""Tests that each job with a reference SQL definition returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from fleetgauge.cli import discover_batch_jobs
from fleetgauge.definitions import has_definition
from fleetgauge.session import configured
from tests.support import (
    LARGE_DATA_CONFIG,
    assert_matches_reference_sql,
    get_data_dir,
    run_all,
    write_tables,
)

JOBS = discover_batch_jobs()
JOBS_WITH_SQL = sorted(filter(has_definition, JOBS))

# Jobs that compare settings return one row per setting, even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "dedup_ttl_sizing": 5,
    "lateness_tuning": 6,
    "sigma_limit_tuning": 6,
    "live_stream_progress": 1,
}


def compare_all(spark, data_dir):
    def compare_job(name):
        assert_matches_reference_sql(JOBS[name](spark, data_dir), name, data_dir)

    return run_all(compare_job, JOBS_WITH_SQL)


@pytest.fixture(scope="module")
def on_sample_data(spark):
    return compare_all(spark, get_data_dir("sf0.01"))


@pytest.fixture(scope="module")
def on_awkward_data(spark, awkward_data):
    with configured(
        spark, LARGE_DATA_CONFIG | {"spark.sql.session.timeZone": "Asia/Kathmandu"}
    ):
        return compare_all(spark, awkward_data)


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return run_all(lambda name: JOBS[name](spark, data_dir).count(), JOBS)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_data(on_sample_data, name):
    on_sample_data[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_split_keys_in_non_utc_time_zone(
    on_awkward_data, name
):
    on_awkward_data[name].result()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_row_count_on_empty_tables(on_empty_tables, name):
    assert on_empty_tables[name].result() == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
