"""Data lake maintenance: small-file compaction and partition retention."""

from __future__ import annotations

import logging
import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tickflow.schemas import RECORD_KEY
from tickflow.sources.tables import ParquetTable, Partition, is_before
from tickflow.sources.workspace import Workspace

logger = logging.getLogger(__name__)

# Matches Spark's default input split size for a scan task.
TARGET_FILE_BYTES = 128 * 1024 * 1024
# Duplicate rows compress to almost nothing, but the write task still processes every row.
MAX_FILE_ROWS = 4_000_000
# Each date partition adds a union branch to the rewrite, so this limits the query plan size.
DAYS_PER_REWRITE = 64


@dataclass(frozen=True)
class _CompactionPlan:
    """A partition's target file count, and whether its files are balanced enough to coalesce."""

    n_files: int
    is_even: bool


def file_inventory(
    lake: ParquetTable, days: Collection[Partition] | None = None
) -> DataFrame:
    """Return file statistics for each date partition without reading any data columns.

    `n_files`, `n_bytes` and `n_rows` are totals; `most_bytes` and `most_rows` are per-file maxima.
    """
    grouped_by_file = lake.read(days).groupBy(
        "event_date", "_metadata.file_name", "_metadata.file_size"
    )
    return (
        grouped_by_file.count()
        .groupBy("event_date")
        .agg(
            F.count("*").alias("n_files"),
            F.sum("file_size").alias("n_bytes"),
            F.sum("count").alias("n_rows"),
            F.max("file_size").alias("most_bytes"),
            F.max("count").alias("most_rows"),
        )
    )


def summarise_days(ticks_df: DataFrame) -> DataFrame:
    """Return each day's row count, distinct record and asset counts, and Kafka timestamp range."""
    return ticks_df.groupBy("event_date").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(*RECORD_KEY).alias("n_records"),
        F.count_distinct("id").alias("n_assets"),
        F.min("kafka_timestamp").alias("first_logged"),
        F.max("kafka_timestamp").alias("last_logged"),
    )


def compact(
    lake: ParquetTable,
    before: date | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> list[Partition]:
    """Compact each date partition that would fit into fewer files, and return those partitions.

    A partition is replaced only after a count check on its new files, and the next run recovers
    an interrupted compaction. The old files are retained in the lake's `replaced_folders`.

    Args:
        before: Skip partitions on or after this date, and the null-date partition. Use it while
            ingestion is running, because a partition does not support concurrent writers.
    """
    lake = lake.as_stored()
    lake.restore_interrupted()
    candidates = [
        day for day in lake.partitions() if before is None or is_before(day, before)
    ]
    if not candidates:
        return []
    event_date_str = F.col("event_date").cast("string")
    inventory = (
        file_inventory(lake, candidates).withColumn("day", event_date_str).collect()
    )
    plans = {row.day: _plan_compaction(row, target_bytes) for row in inventory}
    days_to_compact = [
        row.day for row in inventory if plans[row.day].n_files < row.n_files
    ]
    if not days_to_compact:
        return []

    for batch in batched(days_to_compact, DAYS_PER_REWRITE):
        batch_plans = {day: plans[day] for day in batch}
        lake.rewrite(
            batch,
            lambda df, batch_plans=batch_plans: _one_task_per_file(df, batch_plans),
        )
    logger.info("compacted %d days of %s", len(days_to_compact), lake.path)
    return days_to_compact


def _plan_compaction(day: Row, target_bytes: int) -> _CompactionPlan:
    """Build the compaction plan for one `file_inventory` row.

    Files count as balanced if there is a single output file, or if grouping them evenly keeps
    each output file within twice the byte and row targets.
    """
    n_files = math.ceil(max(day.n_bytes / target_bytes, day.n_rows / MAX_FILE_ROWS))
    max_fill_ratio = max(day.most_bytes / target_bytes, day.most_rows / MAX_FILE_ROWS)
    return _CompactionPlan(
        n_files, n_files == 1 or math.ceil(day.n_files / n_files) * max_fill_ratio <= 2
    )


def _one_task_per_file(
    ticks_df: DataFrame, plans: Mapping[Partition, _CompactionPlan]
) -> DataFrame:
    """Create one Spark partition per output file, coalescing where possible to avoid a shuffle.

    A day is repartitioned only if its files can't be distributed evenly across tasks, such as
    when a burst of records skews one file.
    """
    event_date_str = F.coalesce(F.col("event_date").cast("string"), F.lit(""))
    # This branch also prevents Spark from merging a union of single partitions into one task.
    result_df = ticks_df.filter(~event_date_str.isin([day or "" for day in plans]))
    for day, plan in plans.items():
        day_df = ticks_df.filter(event_date_str == (day or ""))
        if plan.is_even and day_df.rdd.getNumPartitions() >= plan.n_files:
            result_df = result_df.union(day_df.coalesce(plan.n_files))
        else:
            result_df = result_df.union(day_df.repartition(plan.n_files))
    return result_df


def expired_folders(lake: ParquetTable, today: date, retention: timedelta) -> list[str]:
    """Return the directories of partitions older than `retention`. Null dates never expire."""
    return [
        lake.folder_of(day)
        for day in lake.partitions()
        if is_before(day, today - retention)
    ]


def drop_expired_partitions(
    lake: ParquetTable, today: date, retention: timedelta, workspace: Workspace
) -> list[str]:
    """Delete expired partition directories without reading any files, and return their paths.

    The library only deletes data it created, so the lake must be inside `workspace`.
    For any other lake, pass `expired_folders` to the storage system's lifecycle tooling.
    """
    expired_paths = expired_folders(lake, today, retention)
    for path in expired_paths:
        workspace.remove(path)
        logger.info("removed %s", path)
    return expired_paths
