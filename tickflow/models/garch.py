"""Per-asset GARCH(1,1): variance = omega + alpha * last return^2 + beta * last variance.

The long-run variance is fixed at the asset's mean squared return (variance targeting). The
conditional variance is then a weighted average of that and an exponential moving average (EMA) of
squared returns. This leaves two bounded parameters: the EMA's `weight`, alpha / (1 - beta), and
its `memory`, -ln(1 - beta).

Both are fitted by maximising the Gaussian likelihood with a coarse-to-fine grid search. The EMA is
linear, so each day's contribution is computed first and used to derive every day's initial EMA.
The log-likelihood is then a sum over days. Tasks score asset-days independently, without loading
an asset's full history, and the result matches a single recursion over the whole series.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.times import DAY, MINUTE, floor_to
from tickflow.session import ship_package
from tickflow.sources.workspace import Workspace

MIN_RETURNS = 30

_MAX_WEIGHT = 0.99
_MAX_MEMORY = 5.0
_GRID = np.linspace(-1, 1, 7)
_N_REFINEMENTS = 4
# Each refinement narrows the grid to a third. These are all the reachable `memory` values.
_MEMORY_GRID = np.linspace(0, _MAX_MEMORY, 2 * 3**_N_REFINEMENTS + 1)
_DECAYS = 1 - np.exp(-_MEMORY_GRID)
_SCORE_SCHEMA = "id string, day long, point int, weight double, memory double, loss double, next double"


def fit_garch(
    returns: DataFrame, workspace: Workspace, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Estimate each asset's GARCH parameters, long-run volatility and next-minute volatility.

    Assets with too few or all-zero returns get a constant variance and `is_fitted` set to false.
    `likelihood_gain` is the log-likelihood improvement over a constant-variance model. Null
    returns (bad quotes) are skipped and counted in `n_excluded`.
    """
    ship_package(workspace.spark)
    ordered_returns = F.sort_array(F.collect_list(F.struct("minute_start", "ret")))[
        "ret"
    ]
    squared_return = F.col("ret") * F.col("ret")
    asset_days = workspace.keep(
        returns.groupBy(
            "id", F.unix_seconds(floor_to("minute_start", DAY)).alias("day")
        ).agg(
            F.array_compact(ordered_returns).alias("returns"),
            F.count("ret").alias("n"),
            F.count_if(F.isnull("ret")).alias("n_excluded"),
            F.sum(squared_return).alias("squares"),
            F.max("minute_start").alias("last_minute"),
        )
    )
    asset_stats = asset_days.groupBy("id").agg(
        F.sum("n").alias("n_returns"),
        F.sum("n_excluded").alias("n_excluded"),
        F.max("last_minute").alias("last_minute"),
        (F.sum("squares") / F.sum("n")).alias("variance"),
    )
    eligible_assets = asset_stats.where(
        (F.col("n_returns") >= min_returns) & (F.col("variance") > 0)
    )
    # Scoring is CPU-heavy for its input size, so fix the partition count rather than rely on AQE.
    n_partitions = workspace.spark.sparkContext.defaultParallelism
    nonempty_days = asset_days.where(F.col("n") > 0).select("id", "day", "n", "returns")
    samples = workspace.keep(
        _with_initial_averages(
            nonempty_days.join(eligible_assets.select("id", "variance"), "id")
        )
    )

    best_params = eligible_assets.select(
        "id",
        F.lit(_MAX_WEIGHT / 2).alias("weight"),
        F.lit(_MAX_MEMORY / 2).alias("memory"),
    )
    for refinement in range(_N_REFINEMENTS):
        radius = 0.5 * (_GRID[1] - _GRID[0]) ** refinement
        best_params = (
            samples.join(best_params.select("id", "weight", "memory"), "id")
            .repartition(n_partitions, "id", "day")
            .mapInPandas(partial(_score_days, radius=radius), _SCORE_SCHEMA)
            .repartition("id")
            .groupBy("id", "point", "weight", "memory")
            .agg(F.sum("loss").alias("loss"), F.max_by("next", "day").alias("next"))
            .groupBy("id")
            .agg(F.min(F.struct("loss", "weight", "memory", "next")).alias("best"))
            .select("id", "best.*")
        )

    weight = F.coalesce("weight", F.lit(0.0))
    variance = F.col("variance")
    beta = F.when(weight > 0, 1 - F.exp(-F.col("memory"))).otherwise(0.0)
    return asset_stats.join(best_params, "id", "left").select(
        "id",
        "n_returns",
        "n_excluded",
        "last_minute",
        F.col("loss").isNotNull().alias("is_fitted"),
        (variance * (1 - weight) * (1 - beta)).alias("omega"),
        (weight * (1 - beta)).alias("alpha"),
        beta.alias("beta"),
        F.sqrt(variance).alias("long_run_volatility"),
        F.sqrt(variance * F.coalesce("next", F.lit(1.0))).alias("next_volatility"),
        F.coalesce((F.col("n_returns") - F.col("loss")) / 2, F.lit(0.0)).alias(
            "likelihood_gain"
        ),
    )


def _with_initial_averages(asset_days: DataFrame) -> DataFrame:
    """Add `starts`, the EMA carried over from earlier days for each value in `_MEMORY_GRID`."""

    def compute_contributions(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        lag_weights = (1 - _DECAYS) * _DECAYS ** np.arange(DAY // MINUTE)[:, None]
        for batch in batches:
            contributions = [
                returns[::-1] ** 2 @ lag_weights[: len(returns)]
                for returns in batch["returns"]
            ]
            yield batch.drop(columns="returns").assign(
                added=pd.Series(contributions, dtype=object)
            )

    def propagate_ema(summaries: pd.DataFrame) -> pd.DataFrame:
        sorted_days = summaries.sort_values("day")
        emas = [np.ones(len(_DECAYS))]
        for day in sorted_days.itertuples():
            emas.append(emas[-1] * _DECAYS**day.n + day.added / day.variance)
        return sorted_days[["id", "day"]].assign(starts=emas[:-1])

    initial_emas = (
        asset_days.mapInPandas(
            compute_contributions,
            "id string, day long, n long, variance double, added array<double>",
        )
        .groupBy("id")
        .applyInPandas(propagate_ema, "id string, day long, starts array<double>")
    )
    return asset_days.join(initial_emas, ["id", "day"])


def _score_days(
    batches: Iterator[pd.DataFrame], radius: float
) -> Iterator[pd.DataFrame]:
    """Yield `_SCORE_SCHEMA` rows for each day and grid point around the asset's current best fit."""
    for batch in batches:
        scores = list(_score_grid(batch, radius))
        yield pd.DataFrame(
            {
                "id": np.tile(batch["id"], len(scores)),
                "day": np.tile(batch["day"], len(scores)),
                "point": np.repeat(range(len(scores)), len(batch)),
                **{
                    name: np.concatenate([score[name] for score in scores])
                    for name in scores[0]
                },
            }
        )


def _score_grid(batch: pd.DataFrame, radius: float) -> Iterator[dict[str, np.ndarray]]:
    """Yield the parameters, loss and variance forecast for all days, one grid point at a time.

    Variances are normalised by the long-run variance, and the days are concatenated into one array.
    """
    lengths = batch["returns"].map(len).to_numpy()
    offsets = np.cumsum(lengths) - lengths
    squared_returns = np.concatenate(batch["returns"].to_list()) ** 2
    squared_returns /= np.repeat(batch["variance"].to_numpy(), lengths)
    initial_ema_grid = np.stack(batch["starts"])
    for memory_step in _GRID * radius * _MAX_MEMORY:
        memory = np.clip(batch["memory"].to_numpy() + memory_step, 0, _MAX_MEMORY)
        initial_ema = initial_ema_grid[
            np.arange(len(batch)), np.rint(memory / _MEMORY_GRID[1]).astype(int)
        ]
        ema = _exponential_moving_average(
            squared_returns,
            np.repeat(1 - np.exp(-memory), lengths),
            offsets,
            initial_ema,
        )
        lagged_ema = np.roll(ema, 1)
        lagged_ema[offsets] = initial_ema
        for weight_step in _GRID * radius * _MAX_WEIGHT:
            weight = np.clip(batch["weight"].to_numpy() + weight_step, 0, _MAX_WEIGHT)
            variance = 1 + np.repeat(weight, lengths) * (lagged_ema - 1)
            yield {
                "weight": weight,
                "memory": memory,
                "loss": np.add.reduceat(
                    np.log(variance) + squared_returns / variance, offsets
                ),
                "next": 1 + weight * (ema[offsets + lengths - 1] - 1),
            }


def _exponential_moving_average(
    values: np.ndarray, decay: np.ndarray, offsets: np.ndarray, initial: np.ndarray
) -> np.ndarray:
    """Return `m = decay * m + (1 - decay) * value` per value, resetting to `initial` at `offsets`.

    Uses a prefix scan that doubles its stride on each pass, so a full day takes eleven passes.
    """
    ema, carry = (1 - decay) * values, decay.copy()
    ema[offsets] += carry[offsets] * initial
    carry[offsets] = 0
    stride = 1
    while carry.any():
        ema[stride:] += carry[stride:] * ema[:-stride]
        carry[stride:] = carry[stride:] * carry[:-stride]
        stride *= 2
    return ema
