"""Tests that approximate statistics match exact results within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tests.support import rows_of, run_sql
from tickflow.plans import lake, lake_sql


@pytest.fixture(params=["large_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def collect_by_key(result):
    return {row[:2]: row[2:] for row in rows_of(result)}


def test_quantiles_are_observed_delays_within_rank_tolerance(spark, data_dir):
    exact = collect_by_key(run_sql(lake_sql.EXACT_DELAYS, data_dir))
    approximate = collect_by_key(lake.delivery_delay_quantiles(spark, data_dir))
    assert approximate.keys() == exact.keys()
    for key, (n_rows, *quantiles, max_delay) in approximate.items():
        [delays] = exact[key]
        assert (n_rows, max_delay) == (len(delays), delays[-1])
        for probability, value in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            min_rank = bisect_left(delays, value) + 1
            max_rank = bisect_right(delays, value)
            tolerance = 0.001 * n_rows + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * n_rows <= max_rank + tolerance
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = collect_by_key(run_sql(lake_sql.EXACT_DISTINCT_COUNTS, data_dir))
    approximate = collect_by_key(lake.distinct_counts_rollup(spark, data_dir))
    assert approximate.keys() == exact.keys()
    for key, (n_rows, *estimates) in approximate.items():
        assert n_rows == exact[key][0]
        assert estimates == pytest.approx(exact[key][1:], rel=0.05, abs=2)


def test_heavy_hitters_include_frequent_and_exclude_rare_assets(spark, data_dir):
    exact = collect_by_key(run_sql(lake_sql.EXACT_ASSET_ROWS, data_dir))
    approximate = collect_by_key(lake.heavy_assets(spark, data_dir))
    assert {
        key for key, (n_rows, total) in exact.items() if n_rows >= 0.01 * total
    } <= approximate.keys()
    for key, (estimate, day_rows) in approximate.items():
        n_rows, total = exact[key]
        assert day_rows == total and n_rows >= 0.008 * total
        assert abs(estimate - n_rows) <= 0.002 * total
