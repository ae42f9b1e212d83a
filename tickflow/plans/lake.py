"""Data lake maintenance and audit plans."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.times import DAY
from tickflow.jobs import maintenance, rebuild
from tickflow.operators import audits, sketches
from tickflow.plans.defaults import DEFAULT_AS_OF
from tickflow.schemas import RAW_TICKS
from tickflow.sources.dataset import read_table
from tickflow.sources.tables import get_workspace_table
from tickflow.sources.workspace import create_session_workspace

# Scale write tasks with the row count so that files stay small, like micro-batch output.
ROWS_PER_WRITER = 250_000


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ticks as small files, compact them, and summarise each partition before and after.

    A 30-second micro-batch interval produces thousands of files a day, which slows down scans.
    """
    workspace = create_session_workspace(spark, "compaction")
    lake = get_workspace_table(workspace, RAW_TICKS)
    ticks = read_table(spark, data_dir, "raw_ticks")
    n_writers = math.ceil(ticks.count() / ROWS_PER_WRITER)
    lake.append(
        ticks.repartition(max(8, spark.sparkContext.defaultParallelism, n_writers))
    )
    inventory = maintenance.file_inventory(lake)
    before = workspace.keep(
        inventory.select("event_date", F.col("n_files").alias("files_before"))
    )
    maintenance.compact(lake)
    inventory = maintenance.file_inventory(lake)
    after = inventory.select("event_date", F.col("n_files").alias("files_after"))
    return _left_join_by_day(
        _left_join_by_day(maintenance.summarise_days(lake.read()), before), after
    )


def lake_retention(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    retention: timedelta = 2 * DAY,
) -> DataFrame:
    """Write ticks to a lake, drop expired partitions, and return daily row counts before and after.

    Whole partition directories are deleted, so no files are rewritten. Rows with a null
    `event_date` never expire.
    """
    workspace = create_session_workspace(spark, "retention")
    lake = get_workspace_table(workspace, RAW_TICKS)
    lake.append(read_table(spark, data_dir, "raw_ticks"))

    def count_rows_by_day(count_col: str) -> DataFrame:
        return lake.read().groupBy("event_date").agg(F.count("*").alias(count_col))

    before = workspace.keep(count_rows_by_day("rows_before"))
    maintenance.drop_expired_partitions(lake, as_of.date(), retention, workspace)
    counts = _left_join_by_day(before, count_rows_by_day("rows_after")).fillna(0)
    is_expired = F.col("event_date") < as_of.date() - retention
    action = F.when(is_expired, "removed").otherwise("kept").alias("action")
    return counts.select("event_date", action, "rows_before", "rows_after")


def lake_serving_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the lake with the served events by asset and day.

    Observations found only in the lake were missed by the analytics runs or arrived too late.
    """
    ticks, events = (
        read_table(spark, data_dir, name) for name in ("raw_ticks", "served_events")
    )
    return audits.reconcile(ticks, events)


def source_liveness(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report the liveness of each producer and Kafka partition at `as_of`.

    The overall feed can look healthy even when one source has been inactive for hours.
    """
    return audits.source_liveness(read_table(spark, data_dir, "raw_ticks"), as_of)


def producer_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily clock skew and flag producers whose clocks run ahead of Kafka's."""
    return audits.measure_clock_skew(read_table(spark, data_dir, "raw_ticks"))


def asset_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case and whitespace variants of an id that split an asset's time series."""
    return audits.find_id_variants(read_table(spark, data_dir, "raw_ticks"))


def duplicate_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate observations in the lake, with counts that identify the cause.

    Replays, transport retries and repeated polls each need a different fix.
    """
    return audits.duplicate_storms(read_table(spark, data_dir, "raw_ticks"))


def watermark_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that each candidate watermark delay would drop.

    A longer delay drops fewer records but needs more state. Only the data loss is measured here.
    """
    return audits.watermark_loss(read_table(spark, data_dir, "raw_ticks"))


def tick_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each asset's time series and classify them as stale quotes or feed outages.

    Indicators use row-based windows, so a five-minute window spans much longer across a gap.
    """
    return audits.find_tick_gaps(read_table(spark, data_dir, "raw_ticks"))


def delivery_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the delay between a quote update and its Kafka timestamp.

    Lateness thresholds must allow for the tail latency, both per producer and overall.
    """
    return sketches.estimate_delay_quantiles(read_table(spark, data_dir, "raw_ticks"))


def distinct_counts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly sketches and roll them up into approximate distinct counts.

    Distinct counts aren't additive, but sketches can be merged, so daily and overall counts need
    no second scan.
    """
    summaries = get_workspace_table(
        create_session_workspace(spark, "summaries"), rebuild.HOURLY_SUMMARIES
    )
    rebuild.summarise_hours(read_table(spark, data_dir, "raw_ticks"), summaries)
    return sketches.roll_up_summaries(summaries.read())


def heavy_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: assets that account for at least 1% of a day's rows.

    These hot keys cause data skew in every job. Counts are estimated from a fixed-size sketch.
    """
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "raw_ticks"))


def _left_join_by_day(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on `event_date`, using null-safe equality so that null dates also match."""
    right_renamed = right.withColumnRenamed("event_date", "other_date")
    return left.join(
        right_renamed, F.col("event_date").eqNullSafe(F.col("other_date")), "left"
    ).drop("other_date")
