"""Batch loads of the bronze table: one row per event, which later records may update."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.operators.audits import merge_changes
from tickflow.operators.key_filter import (
    build_duplicate_key_filter,
    split_by_bloom_filter,
)
from tickflow.operators.keyed import first_per_key, has_key
from tickflow.operators.records import flatten_ticks
from tickflow.schemas import (
    BRONZE,
    DATE,
    DOUBLE,
    RECORD_KEY,
    TEXT,
    TableSpec,
    build_schema,
)
from tickflow.sources.tables import ParquetTable
from tickflow.sources.workspace import Workspace

MERGE_CHANGES = TableSpec(
    "merge_changes",
    build_schema(
        event_id=TEXT,
        action=TEXT,
        old_price=DOUBLE,
        new_price=DOUBLE,
        old_date=DATE,
        new_date=DATE,
    ),
)


def load_from_lake(ticks: DataFrame, bronze: ParquetTable) -> None:
    """Create the table if needed and insert the first record for each new key.

    Only records with potentially duplicate keys are shuffled for deduplication. `ticks` is
    scanned several times, so it should be materialised.
    """
    bronze.create()
    ticks = ticks.filter(has_key(BRONZE.keys))
    with Workspace(bronze.spark, "load") as workspace:
        candidates_df, unique_df = split_by_bloom_filter(
            ticks,
            BRONZE.keys,
            workspace.keep(build_duplicate_key_filter(ticks, BRONZE.keys)),
        )
        deduped_df = first_per_key(candidates_df, BRONZE.keys, RECORD_KEY)
        bronze.insert_new(unique_df.unionByName(deduped_df), order=None)


def merge_backlog(
    records: DataFrame, bronze: ParquetTable, change_log: ParquetTable
) -> None:
    """Upsert the latest topic record per key in one batch and log changes to `MERGE_CHANGES`."""
    ticks = flatten_ticks(records).filter(has_key(BRONZE.keys))
    latest_first = [F.desc(name) for name in ("kafka_timestamp", *RECORD_KEY)]
    bronze.merge(
        first_per_key(ticks, BRONZE.keys, latest_first),
        audit=lambda existing, updates: change_log.append(
            merge_changes(existing, updates)
        ),
    )
