"""Cross-asset analyses and models over the data lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.models import clusters, direction, factors, garch, volatility
from tickflow.operators import market
from tickflow.operators.components import summarise_components
from tickflow.operators.observations import dedup_observations, get_priced_observations
from tickflow.plans.defaults import DEFAULT_ASSET
from tickflow.sources.dataset import read_table
from tickflow.sources.workspace import Workspace, create_session_workspace


def minute_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-minute returns per asset, the input to the analyses and models below."""
    return _returns(spark, data_dir)


def market_cap_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's hourly market cap share and rank.

    `rank_change` is the number of places gained since the previous hour.
    """
    return market.compute_market_cap_shares(
        dedup_observations(read_table(spark, data_dir, "raw_ticks"))
    )


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cap-weighted market index for each minute.

    The base value is 100. Counts of advancing and declining assets measure market breadth.
    """
    return market.compute_cap_weighted_index(
        market.filter_plausible_returns(_returns(spark, data_dir, "market_cap"))
    )


def market_beta(
    spark: SparkSession, data_dir: str, benchmark: str = DEFAULT_ASSET
) -> DataFrame:
    """Compute each asset's beta against the benchmark asset.

    A high beta with a high R-squared means that the market drives the asset's leaderboard rank.
    """
    return market.compute_betas(
        market.filter_plausible_returns(_returns(spark, data_dir)), benchmark
    )


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of one-minute returns.

    Only assets that share a watchlist are paired, which avoids an all-pairs comparison.
    """
    watchlists = market.derive_watchlists(read_table(spark, data_dir, "raw_ticks"))
    return market.compute_correlations(
        market.filter_plausible_returns(_returns(spark, data_dir)), watchlists
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group assets into the connected components of their co-movement graph.

    Two assets on a watchlist share an edge if at least 80% of their moves match in direction.
    """
    workspace = create_session_workspace(spark, "groups")
    ticks = read_table(spark, data_dir, "raw_ticks")
    prices = workspace.keep(get_priced_observations(ticks))
    edges = market.find_comovement_links(
        market.minute_returns(prices), market.derive_watchlists(ticks)
    )
    return summarise_components(prices.select("id").distinct(), edges, workspace.keep)


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit GARCH(1,1) parameters per asset and forecast the next minute's volatility.

    GARCH captures volatility clustering, which a five-tick rolling volatility can't forecast.
    Absolute returns above 10% are treated as bad quotes, excluded and counted.
    """
    returns = market.nullify_implausible_returns(_returns(spark, data_dir))
    return garch.fit_garch(returns, create_session_workspace(spark, "garch"))


def market_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's loadings on three common factors of one-minute returns.

    The first factor represents the overall market. Unexplained variance is idiosyncratic.
    Absolute returns above 10% are treated as bad quotes, excluded and counted.
    """
    returns = market.nullify_implausible_returns(_returns(spark, data_dir))
    return factors.compute_factor_loadings(
        returns, create_session_workspace(spark, "factors")
    )


def next_move_classifier(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Predict the probability of a price rise in the next minute, on a chronological holdout set.

    The model is saved to `model_path` if given, otherwise to a new directory whose path is logged.
    """
    workspace = create_session_workspace(spark, "direction")
    model_path = model_path or Workspace(spark, "model").root
    return direction.backtest(_returns(spark, data_dir), workspace, model_path)


def volatility_forecast(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Forecast volatility for the next ten-minute bucket, on a chronological holdout set.

    The model is saved to `model_path` if given, otherwise to a new directory whose path is logged.
    """
    workspace = create_session_workspace(spark, "volatility")
    model_path = model_path or Workspace(spark, "model").root
    return volatility.backtest(_returns(spark, data_dir), workspace, model_path)


def asset_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group assets into four clusters by market cap, volume and mean absolute price change.

    A move that is normal in one cluster can be an outlier in another. Cluster ids are arbitrary.
    """
    profiles = clusters.build_asset_profiles(
        dedup_observations(read_table(spark, data_dir, "raw_ticks"))
    )
    return clusters.cluster_assets(
        profiles, create_session_workspace(spark, "clusters")
    )


def _returns(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    prices = get_priced_observations(
        read_table(spark, data_dir, "raw_ticks"), *extra_cols
    )
    return market.minute_returns(prices, *extra_cols)
