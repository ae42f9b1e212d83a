"""Latent factor model of one-minute returns across all assets.

Most assets are tracked only part of the time, so the asset-by-minute matrix is sparse, and there
are too many assets for a covariance matrix. Alternating least squares (ALS) factorises only the
observed returns. The factors are then rotated so they can be interpreted like principal components.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.numbers import has_multiple_values
from tickflow.functions.times import MINUTE
from tickflow.operators.market import MIN_MINUTES
from tickflow.operators.series import Series
from tickflow.sources.workspace import Workspace

_INDEX_BUCKETS = 4096
# Assets map to ALS users and minutes to items. ALS ids are 32-bit, enough for 4,000 years.
_ITEM_ID_LIMIT = 2**31


def compute_factor_loadings(
    returns: DataFrame,
    workspace: Workspace,
    n_factors: int = 3,
    min_minutes: int = MIN_MINUTES,
    reg_param: float = 0.1,
    max_iter: int = 10,
) -> DataFrame:
    """Compute factor loadings, with one row per asset and factor.

    Returns are standardised, and the factors are uncorrelated with unit variance, so `loading`
    approximates the asset's correlation with the factor. Factors are ordered by descending
    `factor_share`, the mean squared loading. `r_squared` is the fraction of the asset's variance
    explained by all factors. For assets with too few or constant returns, these metrics are null
    and `is_fitted` is false. Null returns (bad quotes) are skipped and counted in `n_excluded`.
    """
    returns = workspace.keep(returns)
    asset_stats = returns.groupBy("id").agg(
        F.count("ret").alias("n_minutes"),
        F.count_if(F.isnull("ret")).alias("n_excluded"),
        F.avg("ret").alias("mean"),
        F.when(has_multiple_values("ret"), F.stddev_pop("ret")).alias("spread"),
    )
    is_eligible = (F.col("n_minutes") >= min_minutes) & (F.col("spread") > 0)
    assets = _add_dense_index(asset_stats.filter(is_eligible), "id")
    epoch_minute = F.floor(F.unix_seconds("minute_start") / MINUTE.total_seconds())
    ratings = workspace.keep(
        returns.dropna(subset="ret")
        .join(assets, "id")
        .select(
            "id",
            F.col("index").alias("user"),
            (epoch_minute % _ITEM_ID_LIMIT).alias("item"),
            ((F.col("ret") - F.col("mean")) / F.col("spread")).alias("z"),
        )
    )
    loadings = _factorise(ratings, n_factors, reg_param, max_iter)
    asset_factors = asset_stats.withColumn(
        "factor", F.explode(F.sequence(F.lit(1), F.lit(n_factors)))
    )
    return asset_factors.join(loadings, ["id", "factor"], "left").select(
        *loadings.columns,
        "n_minutes",
        "n_excluded",
        F.isnotnull("loading").alias("is_fitted"),
    )


def _factorise(
    ratings: DataFrame, n_factors: int, reg_param: float, max_iter: int
) -> DataFrame:
    """Fit ALS and return `loading`, `factor_share` and `r_squared` per fitted asset and factor."""
    metric_cols = ("loading", "factor_share", "r_squared")
    if ratings.isEmpty():
        return ratings.select("id", F.lit(0), "z", "z", "z").toDF(
            "id", "factor", *metric_cols
        )

    als = ALS(
        rank=n_factors, maxIter=max_iter, regParam=reg_param, ratingCol="z", seed=0
    )
    model = als.setNumBlocks(ratings.sparkSession.sparkContext.defaultParallelism).fit(
        ratings
    )
    exposures = model.userFactors.toDF("user", "exposure")
    factor_returns = model.itemFactors.toDF("item", "move")
    rotation, factor_shares = _compute_principal_rotation(
        _compute_moments(exposures, "exposure", n_factors),
        _compute_moments(factor_returns, "move", n_factors),
    )

    def dot_exposure(weights: list[Column | float]) -> Column:
        return sum(
            F.col("exposure")[i].cast("double") * w for i, w in enumerate(weights)
        )

    residual = F.col("z") - dot_exposure([F.col("move")[i] for i in range(n_factors)])
    fit_stats = (
        ratings.join(exposures, "user")
        .join(factor_returns, "item")
        .groupBy("id", "exposure")
        .agg((1 - F.avg(residual * residual)).alias("r_squared"))
    )
    factor_structs = (
        F.struct(
            F.lit(i + 1).alias("factor"),
            dot_exposure(rotation[:, i].tolist()).alias("loading"),
            F.lit(float(factor_shares[i])).alias("factor_share"),
        )
        for i in range(n_factors)
    )
    return fit_stats.select("*", F.inline(F.array(*factor_structs))).select(
        "id", "factor", *metric_cols
    )


def _add_dense_index(df: DataFrame, key: str) -> DataFrame:
    """Add a dense integer `index` for a unique key, without sorting all keys in one task."""
    bucket = F.pmod(F.hash(key), F.lit(_INDEX_BUCKETS))
    return Series([], [bucket, key], bucket).numbered(df, "index")


def _compute_moments(
    df: DataFrame, vector_col: str, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean vector and mean outer product of a column of short vectors."""
    elements = [F.col(vector_col)[i].cast("double") for i in range(size)]
    means, second_moments = df.agg(
        F.array(*map(F.avg, elements)),
        F.array(*(F.avg(a * b) for a in elements for b in elements)),
    ).first()
    return np.array(means), np.reshape(second_moments, (size, size))


def _compute_principal_rotation(
    exposure_moments: tuple[np.ndarray, np.ndarray],
    factor_moments: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matrix that maps exposures to loadings, and each factor's mean squared loading.

    The matrix whitens the factors, sorts them by descending mean squared loading, and flips signs
    so that each factor's mean loading is non-negative.
    """
    (mean_exposure, exposure_gram), (_, factor_gram) = exposure_moments, factor_moments
    variances, axes = np.linalg.eigh(factor_gram)
    whitening = axes * np.sqrt(variances.clip(min=0))
    eigenvalues, eigenvectors = np.linalg.eigh(whitening.T @ exposure_gram @ whitening)
    rotation = whitening @ eigenvectors[:, ::-1]
    return rotation * np.where(mean_exposure @ rotation < 0, -1, 1), eigenvalues[
        ::-1
    ].clip(min=0)
