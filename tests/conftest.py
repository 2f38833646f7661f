from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from fleetgauge.session import build_session, configured
from tests import fleet
from tests.support import LARGE_DATA_CONFIG, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # Test jobs are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(params=["as it is", "as if large"])
def any_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with both the default plans and the skew-handling plans that split hot keys."""
    with configured(spark, LARGE_DATA_CONFIG if request.param == "as if large" else {}):
        yield


@pytest.fixture(scope="session")
def awkward_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case tables from `tests.fleet` and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **fleet.build_all_tables())
