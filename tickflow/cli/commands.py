"""CLI command handlers. Each handler's name and docstring become the command name and help text."""

from __future__ import annotations

import os
from argparse import Namespace
from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickflow import schemas
from tickflow.functions.times import DAY
from tickflow.jobs import feed, maintenance, rebuild, recovery, recurring
from tickflow.jobs.flow import run_flow
from tickflow.jobs.refresh import read_recent
from tickflow.jobs.refresh import refresh as refresh_store
from tickflow.operators.history import Schedule
from tickflow.operators.reports import trend_panels
from tickflow.plans import PLANS
from tickflow.schemas import METRIC_SAMPLES, RAW_TICKS, TableSpec
from tickflow.sources.catalog import CatalogTable
from tickflow.sources.database import DatabaseStore
from tickflow.sources.store import ParquetStore, ServingStore
from tickflow.sources.tables import ParquetTable
from tickflow.sources.topics import open_topic, stream_folder
from tickflow.sources.workspace import Workspace
from tickflow.streaming import alerts, prices, traffic
from tickflow.streaming.batch_log import BATCH_LOG
from tickflow.streaming.ingest import start_bronze_upsert, start_ingest
from tickflow.streaming.progress import recording_progress, start_gauges
from tickflow.streaming.runtime import StreamRun

# Read serving database credentials from the environment to keep them out of the process list.
_CREDENTIAL_ENV_VARS = {"user": "TICKFLOW_DB_USER", "password": "TICKFLOW_DB_PASSWORD"}

# Live view name -> (query start function, source table spec, target table spec).
LIVE_VIEWS = {
    "latest": (prices.start_latest_indicators, RAW_TICKS, schemas.LATEST),
    "candles": (prices.start_candles, RAW_TICKS, prices.CANDLES),
    "events": (prices.start_event_history, RAW_TICKS, schemas.EVENTS),
    "volume": (traffic.start_sliding_volume, RAW_TICKS, traffic.VOLUME_WINDOWS),
    "sessions": (traffic.start_feed_sessions, RAW_TICKS, traffic.FEED_SESSIONS),
    "alerts": (alerts.start_lag_alerts, METRIC_SAMPLES, alerts.LAG_ALERTS),
    "gauges": (start_gauges, schemas.STREAM_PROGRESS, schemas.GAUGE_SAMPLES),
}


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a tick message for every quote in the provider's responses."""
    feed.publish(_read_responses(spark, args), open_topic(args.topic), args.failure_log)


def screen(spark: SparkSession, args: Namespace) -> None:
    """Split a topic's records into clean and quarantine tables."""
    feed.screen(open_topic(args.topic).read(spark), args.output)


def flow(spark: SparkSession, args: Namespace) -> None:
    """Run the end-to-end pipeline on provider responses and show the top gainers and losers."""
    leaderboards_df = run_flow(_read_responses(spark, args), args.output, args.clock)
    leaderboards_df.orderBy("board", "rank").show(truncate=False)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream a topic into the lake, deduplicating deliveries."""
    records_df = open_topic(args.topic, args.batch_limit, args.group).stream(spark)
    lake = _open_lake(spark, args)
    batch_log = (
        ParquetTable(spark, args.batch_log, BATCH_LOG) if args.batch_log else None
    )
    options = (args.lateness, args.writers, batch_log)
    _run_stream(spark, args, lambda run: start_ingest(records_df, lake, run, *options))


def bronze(spark: SparkSession, args: Namespace) -> None:
    """Stream a topic into the bronze table, upserting by event_id."""
    records_df = open_topic(args.topic, args.batch_limit, args.group).stream(spark)
    if args.format == "parquet":
        table = ParquetTable(spark, args.output, schemas.BRONZE)
    else:
        table = CatalogTable(
            spark, schemas.BRONZE.name, schemas.BRONZE, args.output, args.format
        )
    _run_stream(spark, args, lambda run: start_bronze_upsert(records_df, table, run))


def live(spark: SparkSession, args: Namespace) -> None:
    """Maintain a live view from the lake, metric samples (alerts) or progress reports (gauges)."""
    start_query, source_spec, target_spec = LIVE_VIEWS[args.view]
    stream_df = _read_stream(spark, args, args.input, source_spec)
    table = _create_output_table(spark, args, target_spec)
    _run_stream(spark, args, lambda run: start_query(stream_df, table, run))


def serving_delay(spark: SparkSession, args: Namespace) -> None:
    """Measure serving delay with a streaming join of the lake and the metadata table in --input."""
    ticks_df = _read_stream(spark, args, args.lake, RAW_TICKS)
    metadata_df = _read_stream(spark, args, args.input, schemas.METADATA)
    table = _create_output_table(spark, args, traffic.SERVING_DELAYS)
    _run_stream(
        spark,
        args,
        lambda run: traffic.start_serving_delay(ticks_df, metadata_df, table, run),
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh the six serving tables once from recent lake data."""
    refresh_store(_open_lake(spark, args), _store(spark, args), args.clock)


def scheduled_run(spark: SparkSession, args: Namespace) -> None:
    """Run the analytics job if the feed is active, retry once on failure, and log the run."""
    run_log = ParquetTable(spark, args.run_log, recurring.RUN_LOG).create()
    schedule = Schedule(args.since or args.clock, args.clock)
    lake = _open_lake(spark, args).require()
    store = _store(spark, args)
    recurring.backfill_runs(
        lake, store, run_log, schedule, retry_delay=args.retry_delay
    )


def panels(spark: SparkSession, args: Namespace) -> None:
    """Show the latest stored data points for the moving-average and volatility panels."""
    points_df = trend_panels(
        _store(spark, args)["metrics"].read(), args.asset, args.start, args.end
    )
    points_df.orderBy(points_df["event_time"].desc(), "id").show(truncate=False)


def repair(spark: SparkSession, args: Namespace) -> None:
    """Backfill the event history for missed runs in a single pass."""
    ticks_df = read_recent(_open_lake(spark, args), args.since)
    events_table = _store(spark, args)["events"]
    rebuild.repair_history(ticks_df, events_table, Schedule(args.since, args.clock))


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute price indicators for every observation in the lake."""
    table = _create_output_table(spark, args, schemas.BACKFILLED_METRICS)
    rebuild.backfill_indicators(_open_lake(spark, args).require().read(), table)


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a directory of exported tables."""
    options = {"as_of": args.clock, "asset": args.asset}
    plan_kwargs = {name: value for name, value in options.items() if value is not None}
    result = PLANS[args.name](spark, args.data, **plan_kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def setup(spark: SparkSession, args: Namespace) -> None:
    """Create the serving and staging tables if they do not exist."""
    _store(spark, args)


def promote(spark: SparkSession, args: Namespace) -> None:
    """Promote rows left in staging by failed runs to their serving table."""
    _store(spark, args).promote(args.table)


def widen(spark: SparkSession, args: Namespace) -> None:
    """Evolve the lake schema with new message fields and backfill missing deliveries."""
    records_df = open_topic(args.topic).read(spark)
    new_fields = StructType.fromDDL(args.fields)
    recovery.evolve_lake_schema(records_df, _open_lake(spark, args), new_fields)


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Backfill late deliveries dropped during ingestion and show a topic reconciliation report."""
    records_df = open_topic(args.topic).read(spark)
    lake = _open_lake(spark, args).require()
    with Workspace(spark, "reconcile") as workspace:
        report_df = recovery.reconcile_topic(records_df, lake, workspace)
        report_df.orderBy(report_df["log_date"].desc(), "kafka_partition").show(1000)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the lake's small files into larger ones."""
    maintenance.compact(_open_lake(spark, args).require(), args.before)


def expired(spark: SparkSession, args: Namespace) -> None:
    """List lake directories past retention or superseded by compaction, without deleting them."""
    lake = _open_lake(spark, args).require()
    expired_partitions = maintenance.expired_folders(
        lake, args.clock.date(), args.days * DAY
    )
    for path in (*expired_partitions, *lake.replaced_folders()):
        print(path)


def _run_stream(
    spark: SparkSession,
    args: Namespace,
    start_query: Callable[[StreamRun], StreamingQuery],
) -> None:
    """Start a streaming query and block until it terminates or fails."""
    recorder = nullcontext()
    if args.progress_log:
        progress_table = ParquetTable(spark, args.progress_log, schemas.STREAM_PROGRESS)
        recorder = recording_progress(progress_table, consumer=args.command)
    with recorder:
        start_query(
            StreamRun(args.checkpoint, None if args.once else args.trigger)
        ).awaitTermination()


def _read_responses(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.POLL_RESPONSES.schema).parquet(args.responses)


def _read_stream(
    spark: SparkSession, args: Namespace, path: str, spec: TableSpec
) -> DataFrame:
    return stream_folder(spark, path, spec.schema, args.batch_limit)


def _open_lake(spark: SparkSession, args: Namespace) -> ParquetTable:
    return ParquetTable(spark, args.lake, RAW_TICKS).as_stored()


def _create_output_table(
    spark: SparkSession, args: Namespace, spec: TableSpec
) -> ParquetTable:
    return ParquetTable(spark, args.output, spec).create()


def _store(spark: SparkSession, args: Namespace) -> ServingStore:
    if not args.store.startswith("jdbc:"):
        return ParquetStore(spark, args.store).create()
    credentials = {
        key: os.environ[name]
        for key, name in _CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    driver_options = {"driver": args.jdbc_class} if args.jdbc_class else {}
    return DatabaseStore(spark, args.store, credentials | driver_options).create()
