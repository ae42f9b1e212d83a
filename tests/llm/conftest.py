"""Shared corpus fixtures for the text operator tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    """Edge cases: nulls in every column, empty and long texts, duplicates, conflicting columns."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return documents(spark, [])
