"""Plans that set up and load the serving store, and the dashboard queries that read it."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickflow.config import VERSION_ORDER
from tickflow.functions.times import DAY
from tickflow.operators import keyed, reports
from tickflow.operators.analysis import events_table
from tickflow.operators.observations import dedup_observations, add_run_metadata
from tickflow.plans.defaults import DEFAULT_AS_OF, DEFAULT_ASSET, LAKE_START
from tickflow.schemas import OBSERVATION_KEY
from tickflow.session import run_concurrently
from tickflow.sources.database import DatabaseStore, embedded_database_url
from tickflow.sources.dataset import STORE_EXPORTS, read_table, create_working_store
from tickflow.sources.store import ParquetStore
from tickflow.sources.workspace import create_session_workspace

# Spark config key for the serving database URL.
DATABASE_URL = "spark.tickflow.database.url"


def serving_store_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the store, load the existing history, rerun setup, and describe the tables.

    Setup runs on every deployment, so it must be idempotent and preserve existing tables and rows.
    """
    store = ParquetStore(spark, create_session_workspace(spark, "setup").root).create()
    load_tasks = [
        partial(store[name].load, read_table(spark, data_dir, export_name))
        for name, export_name in STORE_EXPORTS.items()
    ]
    run_concurrently(spark, load_tasks)
    return store.create().describe()


def staging_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged keys that would violate the events table's primary key, with the reason.

    This is a dry run of promotion that reports null, duplicate and already stored keys.
    """
    staged, served = (
        read_table(spark, data_dir, f"{s}_events") for s in ("staged", "served")
    )
    return keyed.find_primary_key_violations(staged, OBSERVATION_KEY, served)


def staging_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote rows left in staging by failed runs and return the updated event history.

    For each new key, the row from the earliest run is inserted. Rows with a null key are excluded.
    """
    store = create_working_store(spark, data_dir, "events", "events_staging")
    store.promote("events")
    return store["events"].read()


def newest_processed_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently processed version of each staged observation.

    This is a last-write-wins view of the history, with the number of runs that wrote each key.
    """
    staged = read_table(spark, data_dir, "staged_events")
    return keyed.get_latest_version(
        staged, OBSERVATION_KEY, "ingestion_time", VERSION_ORDER
    )


def serving_database_sync(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Sync all lake observations to a database and summarize its events by asset and day.

    Connects to `url`, falling back to the session config and then to a new embedded database.
    """
    url = url or spark.conf.get(DATABASE_URL, None)
    url = url or embedded_database_url(
        spark, create_session_workspace(spark, "database").root
    )
    events = DatabaseStore(spark, url)["events"].create()
    served = read_table(spark, data_dir, "served_events")
    observations = dedup_observations(read_table(spark, data_dir, "raw_ticks"))
    events.insert_new(served, order=None)
    events.synchronise(events_table(add_run_metadata(observations, as_of)))
    return reports.daily_growth(events.read(), served)


def price_history(
    spark: SparkSession,
    data_dir: str,
    asset: str = DEFAULT_ASSET,
    start: datetime = LAKE_START,
    end: datetime = LAKE_START + 3 * DAY,
) -> DataFrame:
    """Return an asset's stored prices over a time range.

    Points are numbered in time order so that charts don't need to sort them.
    """
    return reports.price_history(
        read_table(spark, data_dir, "served_events"), asset, start, end
    )


def price_trend_panel(
    spark: SparkSession, data_dir: str, asset: str = DEFAULT_ASSET
) -> DataFrame:
    """Return an asset's stored prices with their moving average and volatility.

    Both are computed over the full history, so they don't reset with each run's lookback window.
    """
    return reports.price_trend(read_table(spark, data_dir, "served_events"), asset)


def serving_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the stored event count and the last run that wrote to the store.

    If this row stops changing, the analytics job has stopped.
    """
    return reports.health_summary(*_read_serving_tables(spark, data_dir))


def ingestion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events ingested per minute.

    Events are grouped by ingestion time, so this reflects job activity rather than market activity.
    """
    return reports.ingestion_rate(read_table(spark, data_dir, "served_events"))


def event_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored events in five-minute event-time buckets, with a running total.

    A dip indicates sparse history for that period, regardless of when the rows were ingested.
    """
    return reports.event_volume(read_table(spark, data_dir, "served_events"))


def run_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's mean and maximum latency from producer time to processing time.

    This measures how old a quote is when it reaches the dashboards.
    """
    return reports.pipeline_latency(read_table(spark, data_dir, "served_metadata"))


def freshness_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stored events by freshness status.

    A growing share of `late` warns that observations are about to be dropped as too late.
    """
    return reports.freshness_breakdown(read_table(spark, data_dir, "served_metadata"))


def producer_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the freshness and latency of stored events by producer and day.

    The metadata table has no producer ID, so it is joined to events to identify slow producers.
    """
    return reports.producer_freshness(*_read_serving_tables(spark, data_dir))


def _read_serving_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    events = read_table(spark, data_dir, "served_events")
    return events, read_table(spark, data_dir, "served_metadata")
