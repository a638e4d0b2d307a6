import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gaugeflow.operators.series import MIN_SLICE_ROWS_SETTING
from gaugeflow.session import build_session, temporary_defaults
from gaugeflow.sources.tables import TABLE_SCHEMAS
from tests import awkward
from tests.support import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so test with a fractional-hour UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("gaugeflow-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tiny_limits(spark: SparkSession) -> Iterator[None]:
    """Lower the minimum slice size so that a series of a few hundred rows gets split."""
    with temporary_defaults(spark, {MIN_SLICE_ROWS_SETTING: "5"}):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory, spark: SparkSession) -> str:
    tables_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward.tables().items():
        for part in range(3):
            write_table(
                tables_dir / f"{name}.parquet" / f"part-{part}.parquet",
                rows[part::3],
                TABLE_SCHEMAS[name],
            )
    return str(tables_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory, spark: SparkSession) -> str:
    tables_dir = tmp_path_factory.mktemp("empty")
    for name, schema in TABLE_SCHEMAS.items():
        write_table(tables_dir / f"{name}.parquet", [], schema)
    return str(tables_dir)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Return each test data directory. The edge-case data uses `tiny_limits` so that its skewed groups get split."""
    if request.param == "awkward":
        request.getfixturevalue("tiny_limits")
    return request.getfixturevalue(f"{request.param}_dir")
