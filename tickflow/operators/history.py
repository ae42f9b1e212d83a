"""What an uninterrupted schedule of runs would have computed, for all runs in one job.

Stepping a clock through the lake would take one job for each run. Here every observation is sent
to the few runs that would have kept it, and all runs are evaluated side by side. A run holds 17
minutes of an asset, which also spreads a dominant asset over as many tasks as there are runs.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickflow.config import LEADERBOARD_SIZE, DELIVERY_ORDER, LATE_SEC, RUN_INTERVAL
from tickflow.functions.times import (
    DAY,
    SECOND,
    ceil_to,
    floor_multiple,
    duration_micros,
    whole_seconds_between,
)
from tickflow.operators.indicators import (
    required_history_rows,
    indicator_columns,
    compute_latest_indicators,
    with_changes,
)
from tickflow.operators.keyed import first_per_key
from tickflow.operators.leaderboards import build_leaderboards_by_run, with_streaks
from tickflow.operators.observations import (
    classify_freshness,
    clean_ticks,
    filter_logged_as_of,
)
from tickflow.operators.series import SLICE, Series, asset_series, before
from tickflow.schemas import EVENTS, METRICS, OBSERVATION_KEY


@dataclass(frozen=True)
class Schedule:
    """Runs at a fixed interval, from the first clock up to and including the last."""

    first: datetime
    last: datetime
    interval: timedelta = RUN_INTERVAL

    def clocks(self) -> list[datetime]:
        """The clock of every run, in order."""
        n_runs = (self.last - self.first) // self.interval + 1
        return [self.first + number * self.interval for number in range(n_runs)]

    def run_up_to(self, instant: Column) -> Column:
        """The last run at or before an instant, both in microseconds."""
        first = F.unix_micros(F.lit(self.first))
        elapsed = F.least(instant, F.unix_micros(F.lit(self.last))) - first
        return first + floor_multiple(elapsed, duration_micros(self.interval))

    def run_from(self, instant: Column) -> Column:
        """The first run at or after an instant, both in microseconds."""
        first = F.unix_micros(F.lit(self.first))
        return first - floor_multiple(
            first - F.greatest(instant, first), duration_micros(self.interval)
        )


def get_observations_by_run(
    ticks: DataFrame, schedule: Schedule, late_sec: int = LATE_SEC
) -> DataFrame:
    """One row for each run and observation that it needs, with the price that the run saw.

    That price can change from run to run, when a delivery that was sent earlier is logged later.
    `is_new` marks the first run that keeps the observation. A run needs its new observations, its
    newest ones, and those that their indicators look back on.
    """
    step = duration_micros(schedule.interval)
    series = asset_series()
    deliveries = _filter_timely_deliveries(ticks, schedule, late_sec)
    arrivals = first_per_key(
        deliveries, ["event_time", "id", "seen_from"], DELIVERY_ORDER
    )

    # A delivery stands for its observation until the first of the preferred ones is seen.
    preferred = Window.partitionBy(SLICE, "id", "event_time").orderBy(
        *map(F.asc_nulls_last, DELIVERY_ORDER)
    )
    everyone = preferred.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    replaced_at = F.min("seen_from").over(before(preferred))
    terms = (
        series.sliced(arrivals)
        .repartition(SLICE, "id")
        .withColumns(
            {
                "used_to": F.least("kept_to", replaced_at - step),
                "first_run": F.min("seen_from").over(everyone),
            }
        )
        .filter(F.col("seen_from") <= F.col("used_to"))
        .withColumn(
            "used_to", F.least("used_to", _last_dependent_run(series.within_slice))
        )
        .filter(F.col("seen_from") <= F.col("used_to"))
    )
    by_run = terms.withColumn(
        "run", F.explode(F.sequence("seen_from", "used_to", F.lit(step)))
    )
    return by_run.select(
        F.timestamp_micros("run").alias("processing_time"),
        *OBSERVATION_KEY,
        "price",
        (F.col("run") == F.col("first_run")).alias("is_new"),
    )


def _last_dependent_run(window: WindowSpec) -> Column:
    """The run by which so many successors are seen that no later one looks back on this row.

    It is null where the rows that follow in the window aren't that many different observations.
    """
    n = required_history_rows() + 1
    number = F.dense_rank().over(window)
    has_successors = F.lead(number, n).over(window) - number == n
    return F.when(has_successors, F.max("first_run").over(window.rowsBetween(0, n)))


def _filter_timely_deliveries(
    ticks: DataFrame, schedule: Schedule, late_sec: int
) -> DataFrame:
    """The deliveries that some run keeps, with the first and the last such run in microseconds."""
    too_late_from = (F.unix_seconds("event_time") + late_sec + 1) * duration_micros(
        SECOND
    )
    return (
        clean_ticks(filter_logged_as_of(ticks, schedule.last))
        .withColumn("seen_from", schedule.run_from(F.unix_micros("kafka_timestamp")))
        .withColumn("kept_to", schedule.run_up_to(too_late_from - 1))
        .filter(F.col("seen_from") <= F.col("kept_to"))
    )


def replay_events(
    ticks: DataFrame, schedule: Schedule, late_sec: int = LATE_SEC
) -> DataFrame:
    """The event history that the schedule leaves: each observation as its first run stored it."""
    deliveries = _filter_timely_deliveries(ticks, schedule, late_sec)
    first = first_per_key(
        deliveries, ["event_time", "id"], ["seen_from", *DELIVERY_ORDER]
    )
    stamped = first.withColumn("ingestion_time", F.timestamp_micros("seen_from"))
    return stamped.select(EVENTS.columns)


def replay_metrics(ticks: DataFrame, schedule: Schedule) -> DataFrame:
    """The metrics table that the schedule leaves: each observation as its first run saw it."""
    in_run = Window.partitionBy("processing_time", "id").orderBy("event_time")
    enriched = get_observations_by_run(ticks, schedule).withColumns(
        indicator_columns(in_run)
    )
    return with_changes(enriched.filter("is_new")).select(
        *METRICS.columns, "processing_time"
    )


def replay_leaderboards(
    ticks: DataFrame, schedule: Schedule, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Both boards of every run, with each asset's streak."""
    latest = compute_latest_indicators(
        get_observations_by_run(ticks, schedule), ["processing_time", "id"]
    )
    return with_streaks(build_leaderboards_by_run(latest, k), schedule.interval)


def audit_freshness(ticks: DataFrame, interval: timedelta = RUN_INTERVAL) -> DataFrame:
    """Grade every observation at the first run after it was logged, too-late ones included."""
    first_runs = (
        clean_ticks(ticks)
        .groupBy(*OBSERVATION_KEY)
        .agg(ceil_to(F.min("kafka_timestamp"), interval).alias("processing_time"))
    )
    lateness = whole_seconds_between("processing_time", "event_time")
    return classify_freshness(first_runs.withColumn("lateness_sec", lateness))


def missed_runs(
    metadata: DataFrame,
    as_of: datetime,
    interval: timedelta = RUN_INTERVAL,
    late_sec: int = LATE_SEC,
) -> DataFrame:
    """The stretches up to the clock in which runs were due but none stored a record.

    The run after a short stretch still picks everything up. `unserved_sec` is the span of event
    time that had become too late by then, and that only a repair can store. A stretch that is
    still going on has no `next_run`, and is measured up to the clock.
    """
    past = metadata.filter(F.col("processing_time") <= as_of)
    clocks = past.select(F.col("processing_time").alias("last_run")).distinct()
    neighbours = Series.over_time([], "last_run", DAY).windowed(
        clocks, lambda window: {"next_run": F.lead("last_run").over(window)}, ahead=1
    )
    gap_sec = whole_seconds_between(F.coalesce("next_run", F.lit(as_of)), "last_run")
    losses = {
        "n_missed": F.floor(gap_sec / interval.total_seconds() - 0.5),
        "unserved_sec": F.greatest(gap_sec - late_sec, F.lit(0)),
    }
    return neighbours.withColumns(losses).filter(F.col("n_missed") > 0)
