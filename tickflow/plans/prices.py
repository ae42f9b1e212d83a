"""Per-asset price analyses over the full data lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.functions.numbers import is_finite
from tickflow.operators import prices
from tickflow.operators.backtests import backtest_trend_strategy
from tickflow.operators.observations import dedup_observations, get_priced_observations
from tickflow.operators.smoothing import add_exponential_averages
from tickflow.sources.dataset import read_table


def clock_based_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one- and five-minute price changes using event-time offsets.

    The serving tables use row offsets, which are accurate only if a tick arrives every 30 seconds.
    """
    return prices.compute_time_based_changes(_read_prices(spark, data_dir))


def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices into five-minute, hourly and daily OHLC candles.

    Candles let a chart cover a long time range without reading every tick.
    """
    return prices.candles(_read_prices(spark, data_dir))


def price_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample prices to a 30-second grid, forward-filling each price until it is stale.

    This aligns timestamps across assets and makes row offsets correspond to fixed time intervals.
    """
    return prices.forward_fill_grid(_read_prices(spark, data_dir))


def sma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect where a price crosses its simple moving average.

    A crossover is a basic signal of a short-term trend reversal. Directions alternate.
    """
    return prices.detect_crossovers(_read_prices(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's maximum drawdown and recovery time.

    Maximum drawdown is the largest peak-to-trough loss that a holder could have incurred.
    """
    return prices.max_drawdown(_read_prices(spark, data_dir))


def rolling_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the rolling 24-hour high and low against the provider's quoted range.

    A tick outside the quoted range means that either the tick or the provider's range is wrong.
    """
    return prices.check_quoted_range(
        _read_prices(spark, data_dir, "high_24h", "low_24h")
    )


def price_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages over each asset's full history.

    The spans are 5 and 120 ticks. EMAs avoid the jump in an SMA when a tick leaves its window.
    """
    return add_exponential_averages(_read_prices(spark, data_dir))


def trend_strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding each asset only while its price is above its moving average.

    Buy-and-hold growth is included as a baseline for evaluating the signal.
    """
    return backtest_trend_strategy(_read_prices(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect quotes that deviate sharply from their rolling median.

    One bad quote is enough to put an asset at the top of a leaderboard.
    """
    observations = dedup_observations(read_table(spark, data_dir, "raw_ticks"))
    return prices.detect_spikes(
        observations.filter(is_finite("price")).select("id", "event_time", "price")
    )


def symbol_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each asset's symbol.

    Tickers get renamed and reused, so historical reports need a point-in-time lookup.
    """
    return prices.build_symbol_periods(
        dedup_observations(read_table(spark, data_dir, "raw_ticks"))
    )


def _read_prices(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    return get_priced_observations(read_table(spark, data_dir, "raw_ticks"), *extra)
