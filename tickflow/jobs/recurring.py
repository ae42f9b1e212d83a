"""Scheduled analytics runs with a feed liveness check, a single retry, and a run log.

Any scheduler can call `refresh_if_feed_active` at each interval. `backfill_runs` covers past runs.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import functions as F

from tickflow.config import DEFAULT_POLICY, RUN_INTERVAL, RefreshPolicy
from tickflow.functions.times import MINUTE
from tickflow.jobs.refresh import refresh
from tickflow.operators.history import Schedule
from tickflow.schemas import BIGINT, TEXT, TIME, TableSpec, build_schema
from tickflow.session import run_concurrently
from tickflow.sources.heartbeats import get_heartbeats_table
from tickflow.sources.store import ServingStore, ServingTable
from tickflow.sources.tables import ParquetTable

logger = logging.getLogger(__name__)

RETRY_DELAY = MINUTE

RUN_LOG = TableSpec(
    "run_log",
    build_schema(
        processing_time=TIME,
        status=TEXT,
        events_added=BIGINT,
        events_total=BIGINT,
        n_assets=BIGINT,
    ),
    ("processing_time",),
    partition_column="run_date",
    time_column="processing_time",
)


def feed_is_alive(
    lake: ParquetTable, as_of: datetime, idle_timeout: timedelta = RUN_INTERVAL
) -> bool:
    """Return whether any producer wrote to the topic recently, which implies both are up.

    Checks the ingestion heartbeats first, as they don't depend on quote age. For lakes populated
    by other writers, falls back to the latest date partitions. Older partitions are never read.
    """
    since = as_of - idle_timeout
    is_recent = F.col("kafka_timestamp").between(since, as_of)
    if not get_heartbeats_table(lake).read_since(since).filter(is_recent).isEmpty():
        return True
    return (
        not lake.read_since(since)
        .filter(is_recent & F.col("producer_id").isNotNull())
        .isEmpty()
    )


def events_before(events: ServingTable, run_log: ParquetTable, as_of: datetime) -> int:
    """Return the event count before a run, using the total logged by the previous run.

    A full table count is needed only on the first run of a day and after a missed or failed run.
    That count picks up any rows added by backfills and incomplete runs in the meantime.
    """
    same_day_runs = run_log.read([as_of.astimezone(UTC).date().isoformat()])
    run_time = F.col("processing_time")
    recent_runs = same_day_runs.filter(
        (run_time > as_of - 1.5 * RUN_INTERVAL) & (run_time < as_of)
    )
    previous_run = recent_runs.orderBy(run_time.desc()).first()
    return events.count() if previous_run is None else previous_run.events_total


def retry_once[T](func: Callable[[], T], delay: timedelta = RETRY_DELAY) -> T:
    """Call `func`; on failure, log it and retry once after `delay`. A second failure propagates."""
    try:
        return func()
    except Exception as error:
        logger.error("the run failed and is retried in %s: %r", delay, error)
    time.sleep(delay.total_seconds())
    return func()


def refresh_if_feed_active(
    lake: ParquetTable,
    store: ServingStore,
    run_log: ParquetTable,
    as_of: datetime,
    policy: RefreshPolicy = DEFAULT_POLICY,
    retry_delay: timedelta = RETRY_DELAY,
) -> None:
    """Run the analytics on records logged by `as_of` if the feed is active, and log the outcome."""
    events = store["events"]
    count_recent = partial(events.count, as_of - policy.lookback)
    count_stored = partial(events_before, events, run_log, as_of)
    checks = [partial(feed_is_alive, lake, as_of), count_stored, count_recent]
    is_alive, n_stored, n_recent = run_concurrently(lake.spark, checks)
    if is_alive:
        run_refresh = partial(refresh, lake, store, as_of, policy, as_logged=True)
        counts = retry_once(run_refresh, retry_delay)
        n_added = count_recent() - n_recent
        entry = (as_of, "done", n_added, n_stored + n_added, counts.get("latest", 0))
    else:
        logger.warning(
            "run %s: the feed is silent, so the run is skipped", as_of.isoformat()
        )
        entry = (as_of, "skipped", 0, n_stored, 0)
    entry_df = lake.spark.range(1, numPartitions=1).select(*map(F.lit, entry))
    run_log.insert_new(entry_df.toDF(*RUN_LOG.columns), order=None, since=as_of)


def backfill_runs(
    lake: ParquetTable,
    store: ServingStore,
    run_log: ParquetTable,
    schedule: Schedule,
    policy: RefreshPolicy = DEFAULT_POLICY,
    retry_delay: timedelta = RETRY_DELAY,
) -> None:
    """Execute every run in the schedule sequentially, in chronological order."""
    for run_time in schedule.clocks():
        refresh_if_feed_active(lake, store, run_log, run_time, policy, retry_delay)
