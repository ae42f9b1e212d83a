"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from tests.odd_tables import generate_edge_case_tables
from tests.support import write_dataset
from tickflow.schemas import TableSpec
from tickflow.session import build_session
from tickflow.sources.tables import ParquetTable
from tickflow.sources.workspace import Workspace

settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.master": "local[4,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    with build_session("tests", spark_conf) as session:
        yield session


@pytest.fixture(scope="session")
def sample_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def workspace(spark: SparkSession) -> Workspace:
    return Workspace(spark, "test")


@pytest.fixture
def new_table(
    spark: SparkSession, tmp_path: Path
) -> Callable[[TableSpec], ParquetTable]:
    return lambda spec: ParquetTable(spark, str(tmp_path / spec.name), spec).create()
