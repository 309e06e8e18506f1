"""Fixtures shared by all tests."""

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from larder.lakehouse import Lakehouse
from larder.session import build_session
from larder.warehouse.settings import Warehouse
from tests.odd_extracts import generate_edge_case_extracts, write_extracts

settings.register_profile(
    "spark", max_examples=8, deadline=None, derandomize=True, database=None
)
settings.load_profile("spark")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "larder tests",
        "local[*]",
        {
            "spark.driver.memory": "3g",
            # The tests run thousands of tiny jobs, which need no large memory pages or UI history.
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Use an unusual time zone to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample extracts at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dirs(
    spark: SparkSession, data_root: Path, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Return the extract directories for the smallest sample, edge-case and empty datasets."""
    return {
        "sample": str(data_root / "sf0.001"),
        "odd": write_extracts(
            tmp_path_factory.mktemp("odd"), generate_edge_case_extracts()
        ),
        "empty": write_extracts(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lakehouse:
    return Lakehouse(
        spark, str(tmp_path / "lake house"), environment="test", named=False
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(
        spark, str(tmp_path / "ware house"), f"test_{uuid.uuid4().hex[:8]}"
    )
