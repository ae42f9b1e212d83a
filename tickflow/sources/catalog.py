"""Spark catalog tables, for SQL access and for table formats with native MERGE support."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tickflow.schemas import DATE, INT, TEXT, TableSpec
from tickflow.session import configure_session
from tickflow.sources.tables import BUCKET, ParquetTable


class CatalogTable:
    """An external table in a format such as `delta` or `iceberg`.

    These formats merge atomically and rewrite individual files, whereas `ParquetTable` rewrites
    whole partitions. The format's connector must be on the classpath.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        spec: TableSpec,
        location: str,
        provider: str,
    ):
        if not provider.isidentifier():
            raise ValueError(f"{provider!r} is not the name of a table format")
        self.spark = configure_session(spark)
        self.name = name
        self.spec = spec
        self.location = location
        self.provider = provider

    def create(self) -> CatalogTable:
        """Create the table if it doesn't exist, preserving any existing data."""
        fields = list(self.spec.schema)
        partition_by = self.spec.partition_column
        if self.spec.time_column:
            fields.append(
                StructField(partition_by, TEXT if self.spec.is_hourly else DATE)
            )
        if self.spec.n_buckets and self.provider == "parquet":
            fields.append(StructField(BUCKET, INT))
            partition_by = f"{partition_by}, {BUCKET}"
        partition_clause = f"PARTITIONED BY ({partition_by})" if partition_by else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({StructType(fields).toDDL()}) "
            f"USING {self.provider} {partition_clause} LOCATION :location",
            {"name": self.name, "location": self.location},
        )
        return self

    def read(self) -> DataFrame:
        """Read the table, selecting the columns in its spec."""
        return self.spark.table(self.name).select(self.spec.columns)

    def merge(self, updates: DataFrame) -> None:
        """Upsert `updates`, overwriting all columns of matched rows. Expects one row per key."""
        conditions = (
            F.col(f"{self.name}.{key}") == F.col(f"u.{key}") for key in self.spec.keys
        )
        writer = updates.alias("u").mergeInto(self.name, reduce(and_, conditions))
        writer.whenMatched().updateAll().whenNotMatched().insertAll().merge()


def register_table(table: ParquetTable, name: str) -> CatalogTable:
    """Register a Parquet table and its existing partitions in the Spark catalog as `name`."""
    is_partitioned = table.spec.partition_column is not None
    location = (
        table.create().path if is_partitioned else table.folder_of(ParquetTable.WHOLE)
    )
    catalog_table = CatalogTable(
        table.spark, name, table.spec, location, "parquet"
    ).create()
    if is_partitioned:
        table.spark.catalog.recoverPartitions(name)
    return catalog_table
