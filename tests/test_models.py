"""Test that models recover known structure in synthetic data and beat baselines on held-out data."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, create_df, rows_of
from tickflow.models import anomalies, clusters, direction, factors, garch, volatility
from tickflow.models.splits import split_by_time
from tickflow.operators.market import nullify_implausible_returns
from tickflow.operators.samples import LAG, MEMORY_BYTES
from tickflow.plans import PLANS
from tickflow.schemas import METRIC_SAMPLES

RETURNS_SCHEMA = "id string, minute_start timestamp, ret double"


def create_returns_df(spark, **series):
    """Build one-minute returns per asset from a common start time, skipping NaN minutes."""
    rows = [
        (asset, at(60 * minute), float(ret))
        for asset, returns in series.items()
        for minute, ret in enumerate(returns)
        if not math.isnan(ret)
    ]
    return create_df(spark, RETURNS_SCHEMA, rows)


def area_under_roc(scores: pd.Series, is_positive: pd.Series) -> float:
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    rank_sum = scores.rank()[is_positive].sum()
    return (rank_sum - n_positive * (n_positive + 1) / 2) / (n_positive * n_negative)


@pytest.mark.parametrize("train_pct", [0, 9, 10, 40, 50, 79, 100])
def test_split_by_time_counts_distinct_timestamps_across_days(spark, train_pct):
    rows = [
        (asset, at(6 * 3600 * step), 0)
        for step in range(10)
        for asset in "ab"[: 1 + step % 2]
    ]
    train_df, test_df = split_by_time(
        create_df(spark, RETURNS_SCHEMA, rows), "minute_start", train_pct
    )
    cutoff = at(6 * 3600 * (train_pct // 10))
    assert rows_of(train_df) == sorted(row for row in rows if row[1] < cutoff)
    assert rows_of(test_df) == sorted(row for row in rows if row[1] >= cutoff)


def test_classifier_auc_meets_last_return_baseline(spark, large_data, tmp_path):
    path = f"{tmp_path}/model"
    scored = PLANS["next_move_classifier"](spark, large_data, path)
    features = direction.build_direction_features(
        PLANS["minute_returns"](spark, large_data)
    )
    rescored = direction.score(PipelineModel.load(path), features.drop("went_up"))
    joined = rescored.withColumnRenamed("prob_up", "again").join(
        scored, ["id", "minute_start"]
    )
    pdf = joined.toPandas()
    assert len(pdf) > 1000 and pdf.prob_up.between(0, 1).all()
    assert np.allclose(pdf.prob_up, pdf.again)
    baseline = area_under_roc(pdf.ret, pdf.went_up)
    assert area_under_roc(pdf.prob_up, pdf.went_up) >= baseline - 0.01


def test_volatility_forecast_beats_current_volatility_baseline(
    spark, large_data, tmp_path
):
    holdout = PLANS["volatility_forecast"](
        spark, large_data, f"{tmp_path}/model"
    ).toPandas()
    mae = (
        holdout[["forecast_vol", "current_vol"]]
        .sub(holdout.next_vol, axis=0)
        .abs()
        .mean()
    )
    assert len(holdout) > 500 and (holdout.forecast_vol >= 0).all()
    assert mae.forecast_vol < mae.current_vol
    assert PipelineModel.load(f"{tmp_path}/model").stages


@pytest.mark.parametrize(
    ("model", "time", "forecast"),
    [
        (direction, "minute_start", "prob_up"),
        (volatility, "bucket_start", "forecast_vol"),
    ],
)
def test_forecast_has_no_lookahead_bias(spark, workspace, model, time, forecast):
    history = np.random.default_rng(0).normal(0, 0.002, 350)

    def run_backtest(future_return):
        returns = create_returns_df(spark, a=[*history, *[future_return] * 50])
        scored = model.backtest(
            returns, workspace, workspace.path(f"model{future_return}")
        )
        return rows_of(
            scored.where(F.col(time) < at(60 * len(history))), time, forecast
        )

    baseline_forecasts = run_backtest(0.0001)
    shocked_forecasts = run_backtest(-0.05)
    assert baseline_forecasts
    assert_same_rows(baseline_forecasts, shocked_forecasts)


def test_forecast_falls_back_to_current_volatility_without_training_data(
    spark, workspace
):
    returns = create_returns_df(spark, a=[0.01] * 10 + [0.02] * 10)
    scored = volatility.backtest(returns, workspace, workspace.path("model"))
    assert_same_rows(rows_of(scored), [("a", at(0), 0.01, 0.02, 0.01)])


def test_classifier_trained_on_single_class_returns_valid_probabilities(
    spark, workspace
):
    scored = direction.backtest(
        create_returns_df(spark, a=[0.01] * 21), workspace, workspace.path("model")
    )
    assert [0 <= prob <= 1 for (prob,) in rows_of(scored, "prob_up")] == [True] * 6


def test_garch_recovers_true_parameters(spark, workspace):
    alpha = 0.15
    beta = 0.8
    variance = 1e-6
    simulated = []
    shocks = np.random.default_rng(1).normal(size=8000)
    for shock in shocks:
        simulated.append(shock * math.sqrt(variance))
        variance = (
            1e-6 * (1 - alpha - beta) + alpha * simulated[-1] ** 2 + beta * variance
        )
    returns = create_returns_df(
        spark, a=simulated, even=shocks / 1000, flat=[0] * 99, short=[0.01, -0.01]
    )
    fits = garch.fit_garch(returns, workspace).toPandas().set_index("id")
    assert [fits.alpha["a"], fits.beta["a"]] == pytest.approx([alpha, beta], abs=0.03)
    assert fits.next_volatility["a"] == pytest.approx(math.sqrt(variance), rel=0.1)
    assert fits.likelihood_gain["a"] > 100 and fits.alpha["even"] < 0.03
    assert not fits.is_fitted[["flat", "short"]].any()
    assert list(fits.next_volatility[["flat", "short"]]) == pytest.approx([0, 0.01])


def test_garch_carries_variance_across_day_boundaries(spark, workspace):
    rng = np.random.default_rng(3)
    variance = 1e-6
    returns = []
    for shock in rng.normal(size=2 * 1440 + 8):
        returns.append(shock * math.sqrt(variance))
        variance = 1e-8 + 0.04 * returns[-1] ** 2 + 0.95 * variance
    returns[1500] = 0.5
    fit = garch.fit_garch(
        nullify_implausible_returns(create_returns_df(spark, a=returns)), workspace
    ).first()
    variance = fit.long_run_volatility**2
    likelihood_gain = 0
    for ret in np.delete(returns, 1500):
        likelihood_gain += (
            1 - math.log(variance / fit.long_run_volatility**2) - ret**2 / variance
        ) / 2
        variance = fit.omega + fit.alpha * ret**2 + fit.beta * variance
    assert fit.beta > 0.9 and (fit.n_returns, fit.n_excluded) == (len(returns) - 1, 1)
    assert fit.next_volatility == pytest.approx(math.sqrt(variance), rel=1e-9)
    assert fit.likelihood_gain == pytest.approx(likelihood_gain, rel=1e-9)


@pytest.mark.parametrize("others", [{}, {"a": [0.01, -0.01] * 9}])
def test_factor_loadings_include_unfitted_assets(spark, workspace, others):
    returns = nullify_implausible_returns(
        create_returns_df(spark, short=[0.01, 0.5, 0.02], **others)
    )
    unfitted_df = factors.compute_factor_loadings(returns, workspace, 1).where(
        "id = 'short'"
    )
    rows = rows_of(unfitted_df, "n_minutes", "n_excluded", "is_fitted", "loading")
    assert rows == [(2, 1, False, None)]


def test_factor_model_recovers_market_and_sector_with_missing_data(spark, workspace):
    rng = np.random.default_rng(2)
    market, sector = rng.normal(size=(2, 500))
    series = {}
    for n in range(20):
        returns = market + 0.6 * sector * (-1) ** n + 0.3 * rng.normal(size=500)
        series[f"a{n:02}"] = np.where(rng.random(500) < 0.3, np.nan, returns / 1000)
    result = factors.compute_factor_loadings(
        create_returns_df(spark, **series), workspace, 2
    ).toPandas()
    loadings = result.pivot(index="id", columns="factor", values="loading")
    assert loadings[1].between(0.6, 1).all() and (result.r_squared > 0.8).all()
    assert abs(np.corrcoef(loadings[2], [(-1) ** n for n in range(20)])[0, 1]) > 0.95


def test_assets_are_assigned_to_nearest_centroid(spark, large_data):
    assets = PLANS["asset_clusters"](spark, large_data).toPandas()
    features = assets[list(clusters.FEATURES)]
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(assets.cluster).mean()
    distances = np.linalg.norm(
        standardized.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == assets.cluster).mean() >= 0.98


def test_four_distinct_profiles_use_all_four_clusters(spark, workspace):
    rows = [(f"a{n}", 0.1, 2.0, float(max(n - 96, 0))) for n in range(100)]
    profiles = create_df(
        spark, "id string, log_cap double, log_volume double, move_pct double", rows
    )
    assignments = set(
        rows_of(clusters.cluster_assets(profiles, workspace), "cluster", "move_pct")
    )
    assert sorted(cluster for cluster, _ in assignments) == [0, 1, 2, 3]


def test_lag_below_alert_threshold_is_anomalous_only_for_stable_consumer(spark):
    rows = [("new", "lag", at(0), 0), ("new", "lag", at(60), 70)]
    for minute in range(200):
        rows.append(
            ("calm", "lag", at(60 * minute), 40 if 50 <= minute < 53 else minute % 3)
        )
        rows.append(("busy", "lag", at(60 * minute), minute * 7 % 60))
    schema = "consumer string, signal string, minute_start timestamp, value double"
    signals = create_df(spark, schema, rows)
    periods = anomalies.detect_anomalous_periods(
        signals, anomalies.compute_baselines(signals)
    )
    actual = rows_of(periods, "consumer", "period_start", "period_end", "direction")
    assert actual == [
        ("calm", at(3000), at(3180), "high"),
        ("new", at(0), at(120), "unjudged"),
    ]
    assert rows_of(periods, "missed_by_thresholds") == [(True,)] * 2


def test_signals_sum_lag_across_partitions_and_ignore_non_consumer_containers(spark):
    lags = [
        (LAG, {"instance": "c", "partition": p}, at(s), s)
        for p, s in zip("001", (10, 30, 5))
    ]
    memory = [(MEMORY_BYTES, {"name": name}, at(0), 7) for name in ("c", "database")]
    signals = anomalies.compute_signals_from_samples(
        create_df(spark, METRIC_SAMPLES, lags * 2 + memory)
    )
    assert rows_of(signals, "consumer", "signal", "value") == [
        ("c", "lag", 25),
        ("c", "memory_bytes", 7),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "garch_volatility",
        "market_factors",
        "next_move_classifier",
        "volatility_forecast",
        "asset_clusters",
        "health_anomalies",
    ],
)
def test_estimates_are_finite_on_edge_case_data(spark, odd_data, name):
    pdf = PLANS[name](spark, odd_data).toPandas()
    scored = pdf[pdf.direction != "unjudged"] if "direction" in pdf else pdf
    estimates = scored.select_dtypes("number")
    assert len(estimates) and np.isfinite(estimates).all(axis=None)
