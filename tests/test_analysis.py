"""Test the analytics operators on small inputs with hand-computed expected values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.support import at, collect_column, create_df, rows_of, tick
from tickflow.operators.leaderboards import get_current_leaderboard
from tickflow.operators.observations import dedup_observations, filter_recent
from tickflow.operators.progress import (
    compute_consumer_lag,
    add_lag_alert_levels,
    total_lag,
)
from tickflow.operators.samples import add_counter_rate
from tickflow.schemas import GAINERS, RAW_TICKS, STREAM_PROGRESS

SAMPLE_PRICES = [100, 102, 101, 105, 110, 108, 104, 106, 112, 115, 120, 90]


def create_raw_ticks_df(spark, **prices_by_asset):
    rows = [
        tick(100 * asset_index + step, asset, 30 * step, price)
        for asset_index, (asset, prices) in enumerate(prices_by_asset.items())
        for step, price in enumerate(prices)
    ]
    return create_df(spark, RAW_TICKS, rows)


def test_lookback_is_inclusive_and_has_no_upper_bound(spark):
    ticks = [
        tick(n, "a", seconds, 1)
        for n, seconds in enumerate([-1200, -1200.001, 9e6, None])
    ]
    assert rows_of(
        filter_recent(create_df(spark, RAW_TICKS, ticks), at(0)), "kafka_offset"
    ) == [(0,), (2,)]


def test_dedup_keeps_tick_with_earliest_producer_time(spark):
    duplicates = [tick(n, "a", 0, n, producer_time=at(1000 - n)) for n in range(1000)]
    tick_without_producer_time = tick(1000, "a", 0, -1, producer_time=None)
    deduped_df = dedup_observations(
        create_df(spark, RAW_TICKS, [tick_without_producer_time, *duplicates])
    )
    assert rows_of(deduped_df, "price") == [(999.0,)]


def test_current_leaderboard_uses_latest_run(spark):
    history_df = create_df(
        spark, GAINERS, [(at(0), 1, "old"), (at(0), 2, "old"), (at(120), 1, "new")]
    )
    assert rows_of(get_current_leaderboard(history_df), "id") == [("new",)]


def test_computes_per_partition_and_total_consumer_lag(spark):
    source = {
        "latest_offset": {"t": {"0": 120, "1": 90, "2": 5}},
        "end_offset": {"t": {"0": 100, "1": 10}},
    }
    report = {"consumer": "c", "batch_time": at(0), "sources": [source]}
    lag_df = compute_consumer_lag(create_df(spark, STREAM_PROGRESS, [report, report]))
    levels = rows_of(
        add_lag_alert_levels(lag_df), "partition_id", "lag", "level", "total_level"
    )
    assert levels == [
        ("0", 20, "green", "red"),
        ("1", 80, "red", "red"),
        ("2", None, None, "red"),
    ]
    assert rows_of(total_lag(lag_df), "total_lag") == [(100,)]


def compute_counter_rates(spark, values_by_second):
    rows = [(at(second), value) for second, value in values_by_second.items()]
    samples_df = create_df(spark, "ts timestamp, value double", rows)
    return collect_column(
        add_counter_rate(samples_df.withColumn("series", F.lit("s"))), "ts", "rate"
    )


def test_counter_decrease_is_treated_as_reset(spark):
    assert compute_counter_rates(spark, {0: 100, 20: 130, 40: 10}) == [None, 1.5, 1.0]


def test_infinite_sample_affects_only_rate_windows_containing_it(spark):
    assert compute_counter_rates(spark, {0: 1, 60: math.inf, 120: 30, 180: 90}) == [
        None,
        math.inf,
        0.5,
        1.0,
    ]


def test_huge_sample_affects_only_rate_windows_containing_it(spark):
    assert compute_counter_rates(spark, {0: 1, 60: 1.8e19, 120: 30, 180: 120})[2:] == [
        0.5,
        1.5,
    ]
