"""Tests for the analytics job against the Parquet and database serving stores."""

from __future__ import annotations

import logging
import math
from datetime import timedelta

import pytest

from tests.support import at, create_df, rows_of, tick, unreadable
from tickflow.jobs.recurring import RUN_LOG, backfill_runs, retry_once
from tickflow.jobs.refresh import ALL_TABLES, refresh
from tickflow.operators.history import Schedule
from tickflow.schemas import EVENTS, RAW_TICKS
from tickflow.sources.store import ParquetStore
from tickflow.sources.tables import ParquetTable

NO_DELAY = timedelta(0)
DAY = 86_400


@pytest.fixture
def folders(spark, tmp_path):
    return ParquetStore(spark, f"{tmp_path}/store").create()


@pytest.fixture(params=["folders", "database"])
def store(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, new_table):
    """Create a lake with six minutes of ticks for one asset and one initial tick for another."""
    table = new_table(RAW_TICKS)
    ticks = [tick(step, "a", 30 * step, 100 + step) for step in range(12)]
    table.append(create_df(spark, RAW_TICKS, [*ticks, tick(99, "b", 0, 1)]))
    return table


def snapshot_store(store):
    return {name: rows_of(store[name].read()) for name in ALL_TABLES}


def test_reused_event_id_is_deduplicated_regardless_of_age(spark, lake, folders):
    reuse_time_sec = 3 * DAY
    lake.append(
        create_df(spark, RAW_TICKS, [tick(100, "a", reuse_time_sec, 1, event_id="e-0")])
    )
    for seconds in (360, 480, reuse_time_sec + 60):
        refresh(lake, folders, at(seconds), tables=["metadata"], as_logged=True)
    assert folders["metadata"].count() == 13


def test_scheduled_runs_skip_old_and_null_date_partitions(
    spark, lake, folders, new_table
):
    lake.append(
        create_df(
            spark, RAW_TICKS, [tick(100, "a", -3 * DAY, 1), tick(101, "a", None, 1)]
        )
    )
    events = folders["events"]
    run_log = new_table(RUN_LOG)
    events.append(create_df(spark, EVENTS, [{"id": "a", "event_time": at(-3 * DAY)}]))
    backfill_runs(lake, folders, run_log, Schedule(at(240), at(240)))
    with unreadable(
        lake.folder_of(None),
        *(table.folder_of("2023-12-29") for table in (lake, events)),
    ):
        backfill_runs(
            lake, folders, run_log, Schedule(at(360), at(480)), retry_delay=NO_DELAY
        )
    totals = rows_of(run_log.read(), "status", "events_total")
    assert totals == [("done", 10), ("done", 14), ("skipped", 14)]


def test_refresh_raises_if_lake_is_missing(spark, tmp_path, folders):
    with pytest.raises(FileNotFoundError):
        refresh(ParquetTable(spark, f"{tmp_path}/typo", RAW_TICKS), folders, at(0))


def test_retry_once_propagates_second_failure():
    errors = iter([OSError("first"), OSError("second")])

    def raise_next_error():
        raise next(errors)

    with pytest.raises(OSError, match="second"):
        retry_once(raise_next_error, NO_DELAY)
