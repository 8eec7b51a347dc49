import os
from pathlib import Path

import pytest

from siftline.session import build_session
from siftline.sources.tables import create_literal_table
from siftline.workspace import BROADCAST_BYTES_CONFIG_KEY, TASK_ROWS_CONFIG_KEY
from tests.sample_tables import write_empty_tables, write_edge_case_tables

SPARK_CONFIG = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    # Tests are too short to benefit from the optimizing (C2) JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark():
    """Provide a local SparkSession that retries a failed task once, to mimic cluster behavior."""
    session = build_session("local[*, 2]", SPARK_CONFIG)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a schema and literal rows."""
    return lambda schema, *rows: create_literal_table(spark, rows, schema)


@pytest.fixture
def large_plans(spark):
    """Lower the per-task and broadcast thresholds so that nearly every table uses the large-table plans."""
    spark.conf.set(TASK_ROWS_CONFIG_KEY, 100)
    spark.conf.set(BROADCAST_BYTES_CONFIG_KEY, 0)
    yield
    spark.conf.unset(TASK_ROWS_CONFIG_KEY)
    spark.conf.unset(BROADCAST_BYTES_CONFIG_KEY)


@pytest.fixture(params=["small plans", "large plans"])
def either_plan(request):
    if request.param == "large plans":
        request.getfixturevalue("large_plans")


@pytest.fixture(scope="session")
def data_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(data_folder, tmp_path_factory) -> str:
    """Write the smallest sample tables with duplicate rows, extra nulls and handcrafted edge cases."""
    return write_edge_case_tables(
        data_folder / "sf0.001", tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def empty_tables(data_folder, tmp_path_factory) -> str:
    return write_empty_tables(data_folder / "sf0.001", tmp_path_factory.mktemp("empty"))
