"""Edge-case tests for column expressions."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from tests.support import at, collect_column, create_df
from tickflow.config import PARTITION_LAG_THRESHOLDS, TOTAL_LAG_THRESHOLDS
from tickflow.functions import times
from tickflow.functions.labels import label_matches, series_name
from tickflow.functions.levels import freshness, threshold_level
from tickflow.functions.messages import encode_tick, event_id, parse_tick
from tickflow.functions.numbers import pct_change

X, Y = "x", "y"
BEFORE_EPOCH = datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC)


def evaluate(spark, ddl, cases, expression):
    """Evaluate the expression for each case, in order. A case is a value or a tuple of values."""
    rows = [
        (n, *case) if isinstance(case, tuple) else (n, case)
        for n, case in enumerate(cases)
    ]
    results = (
        create_df(spark, f"n int, {ddl}", rows)
        .select("n", expression.alias("result"))
        .toArrow()
    )
    return results.sort_by("n")["result"].to_pylist()


def assert_evaluates_to(spark, ddl, expression, expected: dict):
    assert dict(zip(expected, evaluate(spark, ddl, expected, expression))) == expected


def test_freshness_bounds_are_inclusive(spark):
    statuses = {-5: "fresh", 420: "fresh", 421: "late", 1020: "late", 1021: "too_late"}
    assert_evaluates_to(
        spark, "x long", freshness(F.col(X)), statuses | {None: "too_late"}
    )


def test_alert_levels(spark):
    partition_levels = {-1: "green", 79: "green", 80: "red", None: None}
    assert_evaluates_to(
        spark,
        "x long",
        threshold_level(F.col(X), PARTITION_LAG_THRESHOLDS),
        partition_levels,
    )
    total_levels = {98: "green", 99: "amber", 100: "red"}
    assert_evaluates_to(
        spark, "x long", threshold_level(F.col(X), TOTAL_LAG_THRESHOLDS), total_levels
    )


def test_pct_change_rounds_half_away_from_zero_and_is_null_when_undefined(spark):
    changes = {
        (801, 800): 0.13,
        (799, 800): -0.13,
        (1, 0): None,
        (1, None): None,
        (None, 1): None,
    }
    assert_evaluates_to(
        spark, "x double, y double", pct_change(F.col(X), F.col(Y)), changes
    )


def test_parse_timestamp_accepts_only_complete_iso_timestamps(spark):
    valid = {
        "2024-01-01T00:00:00.123Z": at(0.123),
        "2024-01-01T00:00:00+00:00": at(0),
        "2024-01-01T05:30:00.5+05:30": at(0.5),
        "2023-12-31T23:00:00.000001-01:00": at(0.000001),
    }
    invalid = [
        "nope",
        "2024",
        "2024-01-01T00:00:00",
        "2024-01-01T00:00Z",
        "2024-01-01 00:00:00Z",
        "2024-02-30T00:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T00:00:00.1234567Z",
        "2024-01-01T00:00:00Z\n",
        None,
    ]
    assert_evaluates_to(
        spark,
        "x string",
        times.parse_timestamp(F.col(X)),
        valid | dict.fromkeys(invalid),
    )


def test_format_iso_utc_matches_python_isoformat(spark):
    timestamps = [at(9), at(9.25), at(0.000001), BEFORE_EPOCH]
    assert_evaluates_to(
        spark,
        "x timestamp",
        times.format_iso_utc(X),
        {ts: ts.isoformat() for ts in timestamps},
    )


def test_whole_seconds_between_truncates_before_subtracting(spark):
    differences = {(at(1.1), at(0.9)): 1, (at(0.9), at(0.1)): 0, (at(0), None): None}
    assert_evaluates_to(
        spark,
        "x timestamp, y timestamp",
        times.whole_seconds_between(X, Y),
        differences,
    )


def test_time_buckets_are_start_inclusive_and_handle_pre_epoch_timestamps(spark):
    minute_before = BEFORE_EPOCH.replace(second=0, microsecond=0)
    floors = {at(60): at(60), at(119.999999): at(60), BEFORE_EPOCH: minute_before}
    assert_evaluates_to(spark, "x timestamp", times.floor_to(X, times.MINUTE), floors)
    ceilings = {at(60): at(60), at(60.000001): at(120)}
    assert_evaluates_to(spark, "x timestamp", times.ceil_to(X, times.MINUTE), ceilings)
    dates = {BEFORE_EPOCH: date(1969, 12, 31), at(0): date(2024, 1, 1), None: None}
    assert_evaluates_to(spark, "x timestamp", times.event_date(X), dates)


def test_parse_tick_requires_exactly_one_json_object(spark):
    # The malformed payloads are synthetic.
    malformed = [
        b'{"id": "a", "symbol": "cut',
        b'{"id": "a"} trailing',
        b'{"id": "a"}{"id": "b"}',
        b'{"id": "a"}, "more": {}',
        b'{"id": "a"}}}',
        b"{'id': 'a'}",
        b'{"id": "a", "market_cap": NaN}',
        b'{"id": "a", "symbol": "\xff"}',
        b'[{"id": "a"}]',
        b"",
        None,
    ]
    valid = {b' {"id": "a", "extra": [1]}\n': "a", b'{"id": "b", "id": "a"}': "a"}
    valid[b'{"ID": "a"}'] = None
    assert_evaluates_to(
        spark, "x binary", parse_tick(F.col(X))["id"], valid | dict.fromkeys(malformed)
    )


def test_parse_tick_nulls_only_the_invalid_numeric_field(spark):
    prices = {"1e-8": 1e-8, "12345678901234567890123": 1.2345678901234568e22}
    prices |= dict.fromkeys(['"1.5"', '"NaN"', '""', "true", "[1]", "{}", "null"])
    payloads = [
        f'{{"current_price": {text}, "low_24h": 2}}'.encode() for text in prices
    ]
    parsed = evaluate(spark, "x binary", payloads, parse_tick(F.col(X)))
    assert [tick["current_price"] for tick in parsed] == list(prices.values())
    assert {tick["low_24h"] for tick in parsed} == {2.0}


def test_encode_tick_serializes_null_fields(spark):
    [payload] = evaluate(spark, "x string, y double", [("é", None)], encode_tick(X, Y))
    assert json.loads(payload) == {"x": "é", "y": None}


def test_event_id_is_deterministic_and_distinct_per_seed_tuple(spark):
    seeds = [("a", "bc"), ("ab", "c"), ("a", None), (None, "a"), ("a", "bc")]
    ids = evaluate(spark, "x string, y string", seeds, event_id(X, Y))
    assert len(set(ids)) == 4 and ids[0] == ids[-1]


def test_series_name_is_built_from_sorted_labels(spark):
    labels = [
        (1, {"b": "2", "a-b": "3", "a": "1", "c": None}),
        (2, {}),
        (3, {"name": "a\nspark"}),
    ]
    df = create_df(spark, "n int, labels map<string,string>", labels).withColumns(
        {"series": series_name(), "matches": label_matches("name", ".*spark.*")}
    )
    assert collect_column(df, "n", "series") == ["a=1,a-b=3,b=2", "", "name=a\nspark"]
    assert collect_column(df, "n", "matches") == [None, None, True]
