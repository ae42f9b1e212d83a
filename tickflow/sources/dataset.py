"""Readers for a directory of exported platform tables, each stored as `<name>.parquet`."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickflow import schemas
from tickflow.session import configure_session, run_concurrently
from tickflow.sources.store import ParquetStore
from tickflow.sources.workspace import create_session_workspace

EXPORTED_TABLES = {
    "poll_responses": schemas.POLL_RESPONSES,
    "tick_records": schemas.TICK_RECORDS,
    "raw_ticks": schemas.RAW_TICKS,
    "served_events": schemas.EVENTS,
    "served_metadata": schemas.METADATA,
    "staged_events": schemas.EVENTS,
    "stream_progress": schemas.STREAM_PROGRESS,
    "metric_samples": schemas.METRIC_SAMPLES,
    "metric_archive": schemas.METRIC_SAMPLES,
}

# Maps serving store tables to their names in the export.
STORE_EXPORTS = {
    "events": "served_events",
    "metadata": "served_metadata",
    "events_staging": "staged_events",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an exported table, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an exported table with its declared schema."""
    schema = EXPORTED_TABLES[name].schema
    return (
        configure_session(spark).read.schema(schema).parquet(table_path(data_dir, name))
    )


def stream_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported topic as a stream, with all records in the first micro-batch."""
    # The streaming file source needs a directory or a glob, but the table may be a single file.
    glob = table_path(data_dir, "{tick_records}")
    return (
        configure_session(spark)
        .readStream.schema(schemas.TICK_RECORDS.schema)
        .parquet(glob)
    )


def create_working_store(
    spark: SparkSession, data_dir: str, *table_names: str
) -> ParquetStore:
    """Create a serving store in a new workspace, seeding only `table_names` from the export."""
    store = ParquetStore(spark, create_session_workspace(spark, "store").root)
    copy_tasks = [
        partial(store[name].append, read_table(spark, data_dir, STORE_EXPORTS[name]))
        for name in table_names
    ]
    run_concurrently(spark, [store.create, *copy_tasks])
    return store
