"""Idempotent jobs that populate a table from a full scan of its source table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickflow.config import LOOKBACK
from tickflow.operators.history import Schedule, replay_events
from tickflow.operators.indicators import with_indicators
from tickflow.operators.observations import dedup_observations
from tickflow.operators.progress import build_health_gauges
from tickflow.operators.sketches import hourly_summaries
from tickflow.schemas import BIGINT, BYTES, TIME, TableSpec, build_schema
from tickflow.sources.store import ServingTable
from tickflow.sources.tables import ParquetTable

HOURLY_SUMMARIES = TableSpec(
    "hourly_summaries",
    build_schema(
        hour_start=TIME,
        n_rows=BIGINT,
        deliveries=BYTES,
        observations=BYTES,
        assets=BYTES,
    ),
    ("hour_start",),
)


def backfill_indicators(ticks: DataFrame, metrics: ParquetTable) -> None:
    """Overwrite a `BACKFILLED_METRICS` table with indicators for the full observation history.

    Unlike a scheduled run, which has a 17-minute lookback, this looks back across any gap.
    """
    metrics.replace(with_indicators(dedup_observations(ticks)))


def repair_history(ticks: DataFrame, events: ServingTable, schedule: Schedule) -> None:
    """Backfill the events that missed runs of the schedule would have written.

    This makes a single pass over the ticks, regardless of the number of runs.
    """
    events.insert_new(
        replay_events(ticks, schedule), order=None, since=schedule.first - LOOKBACK
    )


def summarise_hours(ticks: DataFrame, summaries: ParquetTable) -> None:
    """Upsert `HOURLY_SUMMARIES` for the hours of the Kafka log that `ticks` fully covers."""
    summaries.merge(hourly_summaries(ticks))


def record_gauges(progress: DataFrame, gauges: ParquetTable) -> None:
    """Insert new gauge samples from progress reports into a `GAUGE_SAMPLES` table."""
    gauges.insert_new(build_health_gauges(progress), order=None)
