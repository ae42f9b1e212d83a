"""Test dashboard panels and audits against hand-computed results for ties, nulls and boundaries."""

from __future__ import annotations

import json
import math
from datetime import date, timedelta

import pytest

from tests.support import (
    assert_same_rows,
    at,
    message,
    rows_of,
    tick,
    make_topic_records,
    write_dataset,
)
from tickflow.jobs import maintenance
from tickflow.operators import samples
from tickflow.operators.samples import CPU_SECONDS, MEMORY_BYTES
from tickflow.plans import PLANS
from tickflow.schemas import MESSAGE_FIELDS

EPSILON = 0.000001
SIX_HOURS = 21_600
DAY = 86_400


@pytest.fixture
def report(spark, tmp_path):
    """Provide a function that runs a plan on the given tables and returns its sorted rows.

    Extra positional arguments are forwarded to the plan.
    """

    def run_report(name, *args, **tables):
        return rows_of(PLANS[name](spark, write_dataset(tmp_path, tables), *args))

    return run_report


def event(asset, seconds, **fields):
    return {
        "id": asset,
        "event_time": None if seconds is None else at(seconds),
        **fields,
    }


def records(*rows):
    return [{"event_id": str(n), **row} for n, row in enumerate(rows)]


def series(metric, name, values):
    return [
        (metric, {"name": name, "job": None}, at(second), value)
        for second, value in values
    ]


def test_deduplication_keeps_latest_version_and_breaks_ties_by_earliest_producer_time(
    report,
):
    staged = [
        event("a", 0, price=1, ingestion_time=at(60), producer_time=at(0)),
        event("a", 0, price=2, ingestion_time=at(120), producer_time=None),
        *[event("a", 0, price=3, ingestion_time=at(120), producer_time=at(5))] * 2,
        event("a", 0, price=4, ingestion_time=None, producer_time=at(0)),
        event("A", 0, price=5),
        event(None, 0, price=6),
        event("a", None, price=7),
    ]
    rows = report("newest_processed_version", staged_events=staged)
    assert [(asset, price, n) for *_, asset, _, price, _, n in rows] == [
        ("A", 5, 0),
        ("a", 3, 2),
    ]


def test_top_quotes_rank_by_market_cap_then_id_and_limit_to_twenty(report):
    fillers = [{"id": f"x{n:02}", "market_cap": 1} for n in range(16)]
    quotes = [
        {"id": "text", "market_cap": "99"},
        {"id": "unranked"},
        {"id": "none"},
        {"id": "b", "market_cap": 5},
        {"id": "a", "market_cap": 5},
        {"id": "b", "market_cap": 9},
        *fillers,
    ]
    watchlist = [None, *(quote["id"] for quote in quotes)]
    body = json.dumps([{"id": "unasked", "market_cap": 100}, *quotes])
    polls = [(1, "p", at(0), watchlist, 200, body)] * 2 + [
        (2, "p", at(30), watchlist, 500, body)
    ]
    rows = report("watchlist_top_quotes", poll_responses=polls)
    ranked = [(rank, asset, cap) for _, rank, asset, _, _, cap in rows]
    assert ranked[:3] == [(1, "a", 5), (2, "b", 5), (3, "x00", 1)]
    assert ranked[18:] == [(19, "none", None), (20, "text", None)]


def test_price_history_includes_start_and_excludes_end(report):
    prices = {-EPSILON: 1, 0: None, 60 - EPSILON: 0, 60: 4}
    events = [
        event(asset, sec, price=prices[sec])
        for sec in prices
        for asset in ("a", "A", "a ")
    ]
    rows = report("price_history", "a", at(0), at(60), served_events=events)
    assert rows == [(at(0), 1, None, None), (at(60 - EPSILON), 2, None, 0)]


def test_latest_run_is_selected_by_run_id_not_processing_time(report):
    events = [event("a", 0), event("a", 9), event("A", 3)]
    runs = [(7, at(10)), (7, at(20)), (7, None), (6, at(99)), (None, at(100))]
    metadata = records(
        *({"run_id": run_id, "processing_time": ts} for run_id, ts in runs)
    )
    rows = report(
        "serving_health_summary", served_events=events, served_metadata=metadata
    )
    assert rows == [(3, 2, at(9), 7, at(20), 3)]
    assert report("serving_health_summary") == [(0, 0, None, None, None, 0)]


def test_ingestion_rate_buckets_include_start_and_exclude_end(report):
    arrivals = [
        (at(0), "p"),
        (at(30), "P"),
        (at(60 - EPSILON), "p"),
        (at(60), None),
        (None, "p"),
    ]
    events = [
        event("a", n, ingestion_time=t, producer_id=p)
        for n, (t, p) in enumerate(arrivals)
    ]
    assert report("ingestion_rate", served_events=events) == [
        (at(0), 3, 2),
        (at(60), 1, 0),
    ]


def test_event_volume_running_total_carries_across_empty_buckets_and_days(report):
    events = [
        event("A", 300 - EPSILON),
        *(event("a", second) for second in (0, 1, 300, DAY)),
    ]
    rows = report("event_volume", served_events=events)
    assert rows == [(at(0), 3, 2, 3), (at(300), 1, 1, 4), (at(DAY), 1, 1, 5)]


def test_latency_includes_negative_delays_and_ignores_nulls(report):
    delays = [(at(0), -4), (at(0), 9), (at(0), None), (at(120), None), (None, 5)]
    metadata = records(
        *({"processing_time": t, "ingestion_delay_sec": d} for t, d in delays)
    )
    rows = report("run_latency", served_metadata=metadata)
    assert rows == [(at(0), 3, 2, 2.5, 9), (at(120), 1, 0, None, None)]


def test_freshness_breakdown_is_case_sensitive_and_keeps_null_status(report):
    statuses = [("late", 500), ("late", None), ("Late", -3), (None, None)]
    metadata = records(
        *({"data_status": status, "lateness_sec": sec} for status, sec in statuses)
    )
    rows = report("freshness_breakdown", served_metadata=metadata)
    assert rows == [(None, 1, 0.25, None), ("Late", 1, 0.25, -3), ("late", 2, 0.5, 500)]


def test_missing_gauges_default_to_zero_but_missing_offset_gives_null_lag(report):
    source = {"latest_offset": {"t": {"0": 5, "1": 9}}, "end_offset": {"t": {"0": 7}}}
    progress = {
        "consumer": "c",
        "batch_time": at(0),
        "processed_rows_per_second": math.nan,
        "duration_ms": {"addBatch": 5},
        "sources": [source, {"latest_offset": {"other": {"0": 1}}}],
    }
    rows = report("stream_health_gauges", stream_progress=[progress] * 2)
    assert_same_rows(
        [row[2:] for row in rows],
        [
            (samples.BATCH_DURATION, "", "", 0.0),
            (samples.INPUT_RATE, "", "", 0.0),
            (samples.PROCESSED_RATE, "", "", math.nan),
            (samples.LAG, "t", "0", -2.0),
            (samples.LAG, "t", "1", None),
        ],
    )


def test_first_cpu_rate_uses_samples_before_range_start(report):
    values = [
        (-120, 0),
        (-60, 6000),
        (0, 6120),
        (SIX_HOURS - 20, 9000),
        (SIX_HOURS, 10),
    ]
    cpu = [*values, (SIX_HOURS, 4), (SIX_HOURS + EPSILON, 99)]
    scraped = series(CPU_SECONDS, "a-spark", cpu) + series(CPU_SECONDS, "Spark", cpu)
    rows = report("container_cpu_usage", at(SIX_HOURS), metric_samples=scraped)
    assert rows == [("name=a-spark", "a-spark", at(SIX_HOURS), 0.5, 2)]


def test_memory_usage_keeps_max_value_per_timestamp(report):
    values = [
        (0, 8),
        (0, 8),
        (0, 1),
        (30, math.nan),
        (60 - EPSILON, 2),
        (60, 5),
        (70, None),
    ]
    scraped = series(MEMORY_BYTES, "spark", values) + series(MEMORY_BYTES, None, values)
    assert report("container_memory_usage", metric_samples=scraped) == [
        ("name=spark", at(0), "spark", 2, 5, 8, 2),
        ("name=spark", at(60), "spark", 1, 5, 5, 5),
    ]


def test_last_readings_returns_latest_valid_sample_in_range(report):
    scraped = [
        *series("m", "edge", [(0, 1), (5, None), (9, math.nan)]),
        *series("m", "gone", [(-EPSILON, 1)]),
        *series("m", "now", [(SIX_HOURS, 2), (SIX_HOURS, 3), (SIX_HOURS + EPSILON, 4)]),
    ]
    assert report("last_readings", at(SIX_HOURS), metric_samples=scraped) == [
        ("m", "name=edge", at(0), 1, SIX_HOURS),
        ("m", "name=now", at(SIX_HOURS), 3, 0),
    ]


def test_source_is_alive_when_idle_for_exactly_two_minutes(report):
    arrivals = [
        ("edge", 0, 0),
        ("edge", 0, -5),
        ("dead", 1, -EPSILON),
        (None, 2, 120),
        ("dead", 1, 121),
    ]
    ticks = [
        tick(
            n,
            None,
            None,
            None,
            producer_id=producer,
            kafka_partition=part,
            kafka_timestamp=at(s),
        )
        for n, (producer, part, s) in enumerate(arrivals)
    ]
    assert report("source_liveness", at(120), raw_ticks=ticks * 2) == [
        ("partition", "0", at(0), 120, True, 2),
        ("partition", "1", at(-EPSILON), 121, False, 1),
        ("partition", "2", at(120), 0, True, 1),
        ("producer", "dead", at(-EPSILON), 121, False, 1),
        ("producer", "edge", at(0), 120, True, 2),
    ]


def test_schema_drift_uses_last_duplicate_key_and_ignores_nested_keys(report):
    # The edge-case payloads are synthetic.
    drifted = b'{"producer_id": "p", "id": 1, "ID": {"symbol": "x"}, "id": null}'
    payloads = [drifted, b'{"producer_id": 5}', drifted, b"[]", b'{"id": "cut"']
    rows = report("message_schema_drift", tick_records=make_topic_records(payloads))
    assert [row for row in rows if row[2] != "missing"] == [
        (None, "producer_id", "number", 1, at(1), at(1), True),
        ("p", "ID", "object", 2, at(0), at(2), False),
        ("p", "id", "null", 2, at(0), at(2), True),
        ("p", "producer_id", "string", 2, at(0), at(2), True),
    ]
    missing = {
        field
        for producer, field, kind, *_ in rows
        if (producer, kind) == ("p", "missing")
    }
    assert missing == set(MESSAGE_FIELDS) - {"producer_id", "id"}


def test_duplicate_storms_distinguishes_replays_retries_and_polls(report):
    ticks = [
        *[tick(0, "a", 0, 1)] * 2,
        tick(1, "a", 0, 1, event_id="e-0", kafka_timestamp=at(9)),
        tick(2, "a", 0, 2, producer_id="Feed"),
        tick(3, "a", 0, None, event_id=None, producer_id=None),
        tick(4, "A", 0, 1),
        *[tick(5, None, 0, 1), tick(6, "a", None, 1)] * 2,
    ]
    rows = report("duplicate_storms", raw_ticks=ticks)
    assert rows == [("a", at(0), 5, 4, 2, 2, 2, at(2), at(9))]


def test_missed_runs_include_ongoing_outage(report):
    run_times = [at(0), at(0), at(179), at(359), at(1559), None, at(9999)]
    metadata = records(*({"processing_time": ts} for ts in run_times))
    assert report("missed_runs", at(2023), served_metadata=metadata) == [
        (at(179), at(359), 1, 0),
        (at(359), at(1559), 9, 180),
        (at(1559), None, 3, 0),
    ]


def test_repair_backfills_events_as_of_first_eligible_run(report):
    ticks = [
        tick(0, "stored", 0, 1),
        tick(1, "a", 0, 2, kafka_timestamp=at(120)),
        tick(2, "a", 0, 3, kafka_timestamp=at(121), producer_time=at(0)),
        tick(3, "too late", -781, 4, kafka_timestamp=at(121)),
        tick(4, "in time", -780, 5, kafka_timestamp=at(121)),
    ]
    tables = {"raw_ticks": ticks, "served_events": [event("stored", 0, price=9)]}
    rows = report("event_history_repair", at(0), at(240), **tables)
    repaired = sorted(
        (asset, price, run_time) for *_, asset, _, price, run_time in rows
    )
    assert repaired == [("a", 2, at(120)), ("in time", 5, at(240)), ("stored", 9, None)]


def test_clock_skew_is_flagged_when_most_kafka_timestamps_precede_producer_time(report):
    send_times = [
        ("fast", 3),
        ("fast", 4),
        ("fast", 1),
        ("exact", 2),
        ("exact", None),
        (None, 9),
    ]
    ticks = [
        tick(n, "a", 0, 1, producer_id=producer, producer_time=second and at(second))
        for n, (producer, second) in enumerate(send_times)
    ]
    assert report("producer_clock_skew", raw_ticks=ticks * 2) == [
        ("exact", date(2024, 1, 1), 1, 0, 0, False),
        ("fast", date(2024, 1, 1), 3, 2, -1000, True),
    ]


def test_canonical_asset_id_is_most_frequent_variant_with_lexicographic_tiebreak(
    report,
):
    ticks = [
        tick(n, asset, n, 1)
        for n, asset in enumerate(["a", "a", "A ", "b", "B", "c", None])
    ]
    rows = report("asset_id_variants", raw_ticks=ticks)
    assert rows == [("A ", "a", 1, at(4)), ("b", "B", 1, at(5))]


def test_minute_return_requires_price_in_previous_minute(report):
    prices = {0: 1, 60 - EPSILON: 2, 60: 9, 90: 3, 100: 0, 110: None, 180: 6}
    ticks = [
        tick(n, "a", second, price) for n, (second, price) in enumerate(prices.items())
    ]
    assert report("minute_returns", raw_ticks=ticks) == [("a", at(60), 0.5)]


def test_top_movers_break_ties_by_id_on_both_leaderboards(report):
    final_prices = {"up": 110, "b": 100, "a": 100}
    quotes = [(asset, step, 100) for asset in final_prices for step in range(10)]
    quotes += [(asset, 10, price) for asset, price in final_prices.items()]
    ticks = [
        tick(n, asset, 30 * step, price)
        for n, (asset, step, price) in enumerate(quotes)
    ]
    rows = report("top_movers", at(400), raw_ticks=ticks)
    assert [asset for _, _, _, asset, _, _ in rows] == ["up", "a", "b", "a", "b", "up"]


def test_invalid_value_parses_as_null_without_affecting_other_fields(report):
    # The invalid payloads are synthetic.
    payloads = [
        message(current_price="1", event_time="2024-01-01T00:30:00+01:00"),
        b"{",
    ]
    rows = report("parsed_ticks", tick_records=make_topic_records(payloads))
    assert [(row[0], row[6], row[-1]) for row in rows] == [
        (None, None, None),
        ("e", None, date(2023, 12, 31)),
    ]


def test_accidentally_dropped_partition_is_not_reported_as_expired(report, monkeypatch):
    def list_all_partition_dirs(lake, *_):
        return [lake.folder_of(day) for day in lake.partitions()]

    monkeypatch.setattr(maintenance, "expired_folders", list_all_partition_dirs)
    ticks = [tick(0, "a", 0, 1), tick(1, "a", DAY, 1)]
    rows = report("lake_retention", at(2 * DAY), timedelta(days=1), raw_ticks=ticks)
    assert [row[1:] for row in rows] == [("removed", 1, 0), ("kept", 1, 0)]
