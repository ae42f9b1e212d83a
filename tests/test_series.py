"""Tests that sliced operators match a single pass over the full series for any slice width."""

from __future__ import annotations

from itertools import accumulate
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, create_df, rows_of
from tickflow.functions.times import SECOND, floor_multiple
from tickflow.operators.backtests import backtest_trend_strategy
from tickflow.operators.components import summarise_components
from tickflow.operators.intervals import summarise_intervals
from tickflow.operators.prices import max_drawdown, add_trailing_range
from tickflow.operators.series import Series
from tickflow.operators.smoothing import add_exponential_averages

PRICES_SCHEMA = "id string, event_time timestamp, price double"

widths = st.sampled_from([7, 1, 25, 1000])
points = st.dictionaries(
    st.tuples(st.sampled_from("ab"), st.integers(-50, 50)),
    st.sampled_from([1, 1, 2, None]),
    min_size=30,
).map(
    lambda values: sorted((key, time, value) for (key, time), value in values.items())
)


def create_series(spark, rows, width):
    series = Series(["key"], ["t"], floor_multiple(F.col("t"), width))
    return series, create_df(spark, "key string, t long, value long", rows)


def generate_random_prices(n: int, duration_sec: int) -> list[tuple[int, float]]:
    rng = Random(n)
    seconds = sorted(rng.sample(range(duration_sec), n))
    return [(second, float(rng.randrange(1, 30))) for second in seconds]


def create_prices_df(spark, ticks):
    return create_df(
        spark, PRICES_SCHEMA, [("a", at(second), price) for second, price in ticks]
    )


@given(points, widths)
def test_windowed_matches_unsliced_window(spark, rows, width):
    def build_columns(window):
        return {
            "back": F.lag("t", 3).over(window),
            "around": F.sum("value").over(window.rowsBetween(-2, 1)),
        }

    series, df = create_series(spark, rows, width)
    expected_df = df.withColumns(build_columns(Window.partitionBy("key").orderBy("t")))
    assert rows_of(series.windowed(df, build_columns, back=3, ahead=1)) == rows_of(
        expected_df
    )


@given(points, widths)
def test_running_sum(spark, rows, width):
    series, df = create_series(spark, rows, width)
    expected = [
        (k, t, sum(u for j, u, _ in rows if j == k and u <= t)) for k, t, _ in rows
    ]
    assert (
        rows_of(series.running_sum(df, "sum", F.col("t")), "key", "t", "sum")
        == expected
    )


@given(points, widths)
def test_runs_split_on_value_change_or_gap(spark, rows, width):
    expected = []
    for key, time, value in rows:
        run = expected[-1] if expected and expected[-1]["key"] == key else None
        if run and run["value"] == value and time - run["last"] <= 10:
            run.update(last=time, n=run["n"] + 1)
            continue
        if run:
            run["next"] = time
        expected.append(
            dict(key=key, first=time, last=time, next=None, value=value, n=1)
        )

    series, df = create_series(spark, rows, width)
    runs_df = series.runs(
        df, "value", apart=lambda prev, curr: curr["t"] - prev["t"] > 10
    )
    boundary_cols = (
        F.col(f"{name}.t").alias(name) for name in ("first", "last", "next")
    )
    actual = rows_of(runs_df.select("key", *boundary_cols, "value", "n_rows"))
    assert actual == [tuple(run.values()) for run in expected]


@pytest.mark.parametrize("n_slices", [2, 12])
def test_trailing_range_bounds_are_inclusive(spark, n_slices):
    ticks = generate_random_prices(150, 400)
    windows = [
        [price for t, price in ticks if now - 60 <= t <= now] for now, _ in ticks
    ]
    result = add_trailing_range(create_prices_df(spark, ticks), 60 * SECOND, n_slices)
    actual = [
        row[1:]
        for row in rows_of(result, "event_time", "seen_high", "seen_low", "n_ticks")
    ]
    assert actual == [(max(prices), min(prices), len(prices)) for prices in windows]


def test_ema_matches_recurrence_across_blocks(spark):
    ticks = generate_random_prices(6000, 50_000)

    def compute_reference_ema(span):
        alpha = 2 / (span + 1)
        return accumulate(
            (price for _, price in ticks),
            lambda ema, price: alpha * price + (1 - alpha) * ema,
        )

    result = add_exponential_averages(create_prices_df(spark, ticks))
    expected = zip(
        (at(second) for second, _ in ticks),
        compute_reference_ema(5),
        compute_reference_ema(120),
    )
    assert_same_rows(
        rows_of(result, "event_time", "ema_fast", "ema_slow"), list(expected)
    )


@pytest.mark.parametrize(
    ("usual", "extreme"), [(0.1, 0.1), (1.0, 1e300), (1e-250, 1.7e308)]
)
def test_ema_stays_within_price_range_at_extreme_magnitudes(spark, usual, extreme):
    values = [usual] * 900 + [extreme] + [usual] * 4000
    result = add_exponential_averages(
        create_prices_df(spark, enumerate(values)), {"ema": 5}
    )
    averages = [average for _, average in rows_of(result, "event_time", "ema")]
    expected = list(accumulate(values, lambda ema, price: price / 3 + 2 / 3 * ema))
    assert averages == pytest.approx(expected, rel=1e-9, abs=0)
    assert (
        set(averages[:900]) == {usual}
        and usual <= min(averages) <= max(averages) <= extreme
    )


@pytest.mark.parametrize("width_sec", [1, 3, 100])
def test_trend_strategy_trades_one_observation_after_signal(spark, width_sec):
    # Buy at 5 and sell at 8, then buy at 20 and close the position at the final price.
    ticks = enumerate([2.0, 4.0, 5.0, 1.0, 8.0, 20.0, 30.0, 10.0])
    result = backtest_trend_strategy(
        create_prices_df(spark, ticks), slice_width=width_sec * SECOND
    )
    assert_same_rows(rows_of(result), [("a", 2, 1, 0.8, 5.0, 4.0)])
    no_trades_df = backtest_trend_strategy(
        create_prices_df(spark, enumerate([1.0, 1.0, 2.0, 3.0]))
    )
    assert rows_of(no_trades_df) == [("a", 0, 0, 1, 3, 0)]


@pytest.mark.parametrize("width_sec", [1, 3, 100])
def test_max_drawdown_breaks_ties_by_earliest_peak_and_trough(spark, width_sec):
    ticks = enumerate([8.0, 10.0, 10.0, 5.0, 9.0, 5.0, 10.0, 20.0, 10.0])
    result = max_drawdown(create_prices_df(spark, ticks), width_sec * SECOND)
    assert rows_of(result) == [("a", 50.0, at(1), 10.0, at(3), 5.0, at(6))]


@pytest.mark.parametrize("cell_width", [3, 40])
def test_intervals_include_start_and_exclude_end(spark, cell_width):
    rng = Random(0)
    ticks = generate_random_prices(60, 100)
    intervals = {
        ("k", start, start + rng.randrange(-3, 50)) for start in range(-10, 110, 3)
    }
    expected = []
    for key, start, end in intervals:
        values = [value for time, value in ticks if start <= time < end]
        mean = sum(values) / len(values) if values else None
        expected.append((key, start, end, len(values), max(values, default=None), mean))
    result = summarise_intervals(
        create_df(spark, "key string, opens long, closes long", intervals),
        F.col("opens"),
        F.col("closes"),
        create_df(
            spark,
            "key string, at long, value double",
            [("k", *point) for point in ticks],
        ),
        "key",
        cell_width,
    )
    assert_same_rows(rows_of(result), expected)


def test_long_chain_forms_one_connected_component(spark, workspace):
    chain = [f"c{i:03}" for i in range(120)]
    edges_df = create_df(
        spark, "id_a string, id_b string", [*zip(chain, chain[1:]), ("x", "y")]
    )
    nodes_df = create_df(
        spark, "id string", [(node,) for node in (*chain, "x", "y", "z")]
    )
    components = {
        node: rest
        for node, *rest in rows_of(
            summarise_components(nodes_df, edges_df, workspace.keep)
        )
    }
    assert {tuple(components[node][:2]) for node in chain} == {("c000", 120)}
    assert [components["c050"][2], components["y"], components["z"]] == [
        2,
        ["x", 2, 1],
        ["z", 1, 0],
    ]


def test_star_graph_forms_one_connected_component(spark, workspace):
    edges_df = spark.range(1, 5000).select(
        F.lit(5000).alias("id_a"), F.col("id").alias("id_b")
    )
    components_df = summarise_components(spark.range(1, 5001), edges_df, workspace.keep)
    assert set(rows_of(components_df.drop("id"))) == {(1, 5000, 1), (1, 5000, 4999)}
