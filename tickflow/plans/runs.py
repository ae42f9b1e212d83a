"""Plans that run the analytics job or replay a schedule of runs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickflow.config import RUN_INTERVAL
from tickflow.jobs.drills import FailOnceStore
from tickflow.jobs.rebuild import backfill_indicators, repair_history
from tickflow.jobs.recurring import RUN_LOG, backfill_runs, retry_once
from tickflow.jobs.refresh import log_stage_counts, read_recent, refresh
from tickflow.operators import analysis, history, reports
from tickflow.operators.history import Schedule
from tickflow.operators.indicators import compute_latest_indicators
from tickflow.operators.leaderboards import union_leaderboards, mark_current
from tickflow.plans.defaults import DEFAULT_AS_OF, LAKE_START
from tickflow.schemas import BACKFILLED_METRICS, METRICS, OBSERVATION_KEY, RAW_TICKS
from tickflow.sources.dataset import read_table, table_path, create_working_store
from tickflow.sources.store import count_rows_per_table
from tickflow.sources.tables import ParquetTable, get_workspace_table
from tickflow.sources.workspace import create_session_workspace


def top_movers(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the top five gainers and top five losers directly from the lake.

    Assets are ranked by the `change_5min` of their latest observation, regardless of its sign.
    """
    observations = analysis.graded_observations(
        read_recent(_open_lake(spark, data_dir), as_of), as_of
    )
    results = analysis.snapshot_rows(compute_latest_indicators(observations), as_of)
    return union_leaderboards(results["gainers"], results["losers"])


def recent_ticks_enriched(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return a run's retained observations with freshness and indicators, without writing them.

    This exposes the run's intermediate DataFrame for debugging values in the serving tables.
    """
    enriched = analysis.enrich(read_recent(_open_lake(spark, data_dir), as_of), as_of)
    freshness_cols = ["lateness_sec", "ingestion_delay_sec", "data_status"]
    indicator_cols = [
        name for name in METRICS.columns if name not in (*OBSERVATION_KEY, "price")
    ]
    return enriched.select(
        *OBSERVATION_KEY,
        "event_id",
        "symbol",
        "price",
        *freshness_cols,
        *indicator_cols,
        "is_latest",
    )


def analytics_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the analytics job against an empty store and return the metrics table.

    The run reads the last 20 minutes, drops rows past the lateness threshold, and writes all six
    serving tables.
    """
    store = create_working_store(spark, data_dir)
    refresh(_open_lake(spark, data_dir), store, as_of)
    return store["metrics"].read()


def refresh_event_history(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Insert one run's new observations into the events table and return the full table.

    Runs overlap, so most observations are processed many times. Existing rows are never updated.
    """
    store = create_working_store(spark, data_dir, "events")
    refresh(_open_lake(spark, data_dir), store, as_of, tables=["events"])
    return store["events"].read()


def refresh_event_metadata(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Insert one run's new health records into the metadata table and return the full table.

    Each record holds a delivery's lateness at the first run that retained it, and feeds the
    latency panels.
    """
    store = create_working_store(spark, data_dir, "metadata")
    refresh(_open_lake(spark, data_dir), store, as_of, tables=["metadata"])
    return store["metadata"].read()


def refresh_latest_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Execute the last two runs up to `as_of` and return the resulting snapshot.

    Each run overwrites the whole snapshot so that inactive assets don't leave stale prices.
    """
    store = create_working_store(spark, data_dir)
    for run_time in Schedule(as_of - RUN_INTERVAL, as_of).clocks():
        refresh(
            _open_lake(spark, data_dir),
            store,
            run_time,
            tables=["latest"],
            as_logged=True,
        )
    return store["latest"].read()


def refresh_top_movers(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Execute the last three runs up to `as_of` and return their leaderboards, flagging the latest.

    Leaderboards are appended so that the tables hold both historical and current rankings.
    """
    store = create_working_store(spark, data_dir)
    leaderboards = ["gainers", "losers"]
    for run_time in Schedule(as_of - 2 * RUN_INTERVAL, as_of).clocks():
        refresh(
            _open_lake(spark, data_dir),
            store,
            run_time,
            tables=leaderboards,
            as_logged=True,
        )
    return union_leaderboards(
        *(mark_current(store[name].read()) for name in leaderboards)
    )


def stored_trend_panels(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    asset: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Execute the last three runs up to `as_of` and build trend panels from the stored metrics.

    Each point comes from the first run that retained it, matching what a dashboard displayed.
    """
    store = create_working_store(spark, data_dir)
    for run_time in Schedule(as_of - 2 * RUN_INTERVAL, as_of).clocks():
        refresh(_open_lake(spark, data_dir), store, run_time, as_logged=True)
    return reports.trend_panels(store["metrics"].read(), asset, start, end)


def refresh_stage_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Log and return the output row count of each stage of a run.

    An unusual drop between two stages indicates duplicates or late data in the feed.
    """
    ticks = read_recent(_open_lake(spark, data_dir), as_of)
    counts = analysis.stage_counts(ticks, analysis.enrich(ticks, as_of), as_of)
    counts = create_session_workspace(spark, "counts").keep(counts)
    log_stage_counts(counts, as_of)
    return counts


def scheduled_refresh_runs(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Attempt five scheduled runs, ending one interval after `as_of`, and return the run log.

    Runs are skipped while the feed is inactive, since they would only make the snapshot staler.
    """
    store = create_working_store(spark, data_dir, "events")
    run_log = store.table(RUN_LOG)
    schedule = Schedule(as_of - 3 * RUN_INTERVAL, as_of + RUN_INTERVAL)
    backfill_runs(_open_lake(spark, data_dir), store, run_log, schedule)
    return run_log.read()


def refresh_retry_after_failure(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Inject a failure before a run's last write, retry, and return row counts per serving table.

    The six writes don't share a transaction. This shows that retries are idempotent: the result
    matches that of an uninterrupted run.
    """
    store = create_working_store(spark, data_dir, "events", "metadata")
    failing_store = FailOnceStore(store, "losers")
    retry_once(
        lambda: refresh(_open_lake(spark, data_dir), failing_store, as_of), timedelta(0)
    )
    return count_rows_per_table(store)


def indicator_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill indicators for every observation in the lake and return the output table.

    Use this after changing the indicator logic. No lookback window or lateness threshold applies.
    """
    table = get_workspace_table(
        create_session_workspace(spark, "backfill"), BACKFILLED_METRICS
    )
    backfill_indicators(read_table(spark, data_dir, "raw_ticks"), table)
    return table.read()


def schedule_replay_metrics(
    spark: SparkSession,
    data_dir: str,
    first: datetime = LAKE_START,
    last: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the metrics table that an uninterrupted schedule would have produced.

    This differs from a backfill: each run sees only 17 minutes of data and its rows are never
    updated.
    """
    return history.replay_metrics(
        read_table(spark, data_dir, "raw_ticks"), Schedule(first, last)
    )


def leaderboard_history(
    spark: SparkSession,
    data_dir: str,
    first: datetime = LAKE_START,
    last: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the gainers and losers for every scheduled run, with their streaks.

    `streak` counts consecutive runs on a leaderboard, which distinguishes trends from noise.
    """
    ticks = read_table(spark, data_dir, "raw_ticks")
    return history.replay_leaderboards(ticks, Schedule(first, last))


def lake_freshness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each observation's freshness at the first run that could have read it.

    Serving tables exclude observations past the lateness threshold, so only this audit counts them.
    """
    return history.audit_freshness(read_table(spark, data_dir, "raw_ticks"))


def missed_runs(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report past and ongoing schedule outages and how much event time each left unprocessed."""
    return history.missed_runs(read_table(spark, data_dir, "served_metadata"), as_of)


def event_history_repair(
    spark: SparkSession,
    data_dir: str,
    first: datetime = LAKE_START,
    last: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Backfill the events that missed runs would have written and return the events table."""
    events = create_working_store(spark, data_dir, "events")["events"]
    repair_history(
        read_table(spark, data_dir, "raw_ticks"), events, Schedule(first, last)
    )
    return events.read()


def _open_lake(spark: SparkSession, data_dir: str) -> ParquetTable:
    return ParquetTable(spark, table_path(data_dir, "raw_ticks"), RAW_TICKS)
