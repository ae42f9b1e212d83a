"""The serving store: the six tables that dashboards read."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.config import STAGING_ORDER
from tickflow.operators.keyed import has_key
from tickflow.schemas import SERVING_TABLES, STAGING_TABLES, TableSpec
from tickflow.sources.tables import ParquetTable, create_empty_df


class ServingTable(Protocol):
    """The table interface that an analytics run requires, independent of the storage backend."""

    def read(self) -> DataFrame: ...

    def count(self, since: datetime | None = None) -> int: ...

    def insert_new(
        self,
        df: DataFrame,
        order: Sequence[str] | None = (),
        since: datetime | None = None,
    ) -> None: ...

    def replace(self, df: DataFrame) -> None: ...


class ServingStore(Protocol):
    """Provides access to the serving tables by name."""

    def create(self) -> ServingStore: ...

    def promote(self, name: str) -> None: ...

    def __getitem__(self, name: str) -> ServingTable: ...


class ParquetStore:
    """Stores the serving tables and their staging tables as directories under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._specs = {spec.name: spec for spec in (*SERVING_TABLES, *STAGING_TABLES)}

    def __getitem__(self, name: str) -> ParquetTable:
        return self.table(self._specs[name])

    def table(self, spec: TableSpec) -> ParquetTable:
        """Return the table for an arbitrary spec, located under the store's root."""
        return ParquetTable(self.spark, f"{self.root}/{spec.name}", spec)

    def create(self) -> ParquetStore:
        """Create any missing tables."""
        for name in self._specs:
            self[name].create()
        return self

    def describe(self) -> DataFrame:
        """Return each table's stored columns, key columns and row count."""

        def summarize_table(name: str) -> DataFrame:
            table = self[name]
            definition = table.definition()
            return table.read().agg(
                F.lit(name).alias("table_name"),
                F.lit(",".join(definition["columns"])).alias("column_names"),
                F.lit(",".join(definition["keys"])).alias("key_columns"),
                F.count("*").alias("n_rows"),
            )

        return reduce(DataFrame.unionByName, map(summarize_table, self._specs))

    def rejected(self, name: str) -> ParquetTable:
        """Return the table where `promote` quarantines staged rows with a missing key."""
        return self.table(self._specs[name].unkeyed("rejected"))

    def promote(self, name: str) -> None:
        """Move staged rows into the target table, keeping the first staged row for each new key.

        The staging table is truncated last, so a failed promotion can be retried.
        """
        target = self[name]
        staging = self[f"{name}_staging"]
        rejected = self.rejected(name)
        staged = staging.read()
        rejected.append(
            staged.filter(~has_key(target.spec.keys)).subtract(rejected.read())
        )
        target.insert_new(staged, STAGING_ORDER.get(name, ()))
        staging.replace(create_empty_df(self.spark, staging.spec))


def count_rows_per_table(store: ServingStore) -> DataFrame:
    """Return the row count of each serving table."""
    counts = (
        store[spec.name].read().agg(F.lit(spec.name), F.count("*"))
        for spec in SERVING_TABLES
    )
    return reduce(DataFrame.union, counts).toDF("table_name", "n_rows")
