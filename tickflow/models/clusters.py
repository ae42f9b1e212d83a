"""Cluster assets by market cap, trading volume and mean absolute price change."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.numbers import is_positive_finite, pct_change
from tickflow.operators.series import asset_series
from tickflow.sources.workspace import Workspace

FEATURES = ("log_cap", "log_volume", "move_pct")

_MAX_INIT_ATTEMPTS = 8
# Variation below this fraction of a feature's mean is treated as floating-point error.
_EPSILON = 1e-12


def build_asset_profiles(
    observations: DataFrame, min_observations: int = 10
) -> DataFrame:
    """Compute `FEATURES` for each asset with at least `min_observations` valid observations.

    An observation is valid if its price, market cap and volume are all positive and finite.
    """
    valid_observations = observations.filter(
        is_positive_finite("price")
        & is_positive_finite("market_cap")
        & is_positive_finite("total_volume")
    ).select("id", "event_time", "price", "market_cap", "total_volume")
    with_previous_price = asset_series().windowed(
        valid_observations,
        lambda window: {"previous": F.lag("price").over(window)},
        back=1,
    )
    return (
        with_previous_price.groupBy("id")
        .agg(
            F.count("*").alias("n"),
            F.avg(F.log10("market_cap")).alias("log_cap"),
            F.avg(F.log10("total_volume")).alias("log_volume"),
            F.avg(F.abs(pct_change(F.col("price"), F.col("previous"), None))).alias(
                "move_pct"
            ),
        )
        .filter(F.col("n") >= min_observations)
        .drop("n")
    )


def cluster_assets(profiles: DataFrame, workspace: Workspace, k: int = 4) -> DataFrame:
    """Assign each asset a `cluster` by running k-means to convergence on standardised features.

    Retries with a different seed if a run produces an empty cluster.
    """
    profiles = workspace.keep(profiles)
    stats = profiles.agg(
        F.count_distinct(*FEATURES).alias("n_points"),
        *(F.array(F.avg(name), F.stddev_pop(name)).alias(name) for name in FEATURES),
    ).first()
    k = min(k, stats["n_points"])
    if k < 2:
        return profiles.withColumn("cluster", F.lit(0))

    scaled = {}
    for name in FEATURES:
        mean, stddev = stats[name]
        is_constant = stddev <= _EPSILON * abs(mean)
        scaled[f"z_{name}"] = (
            F.lit(0.0) if is_constant else (F.col(name) - mean) / stddev
        )
    assembler = VectorAssembler(inputCols=list(scaled), outputCol="features")
    features_df = assembler.transform(profiles.withColumns(scaled))
    for seed in range(_MAX_INIT_ATTEMPTS):
        model = KMeans(
            k=k, seed=seed, maxIter=200, tol=1e-4, predictionCol="cluster"
        ).fit(features_df)
        if all(model.summary.clusterSizes):
            break
    return model.transform(features_df).select(*profiles.columns, "cluster")
