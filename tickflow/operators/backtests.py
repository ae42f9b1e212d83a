"""Backtests of trading strategies based on the dashboard's signals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickflow.config import WINDOW_FRAME_ROWS
from tickflow.functions.times import HOUR, SECOND, duration_micros
from tickflow.operators.series import asset_series


def backtest_trend_strategy(
    prices: DataFrame,
    window_size: int = WINDOW_FRAME_ROWS,
    tolerance: float = 1e-9,
    slice_width: timedelta = HOUR,
) -> DataFrame:
    """Backtest holding each asset while its price is above its moving average.

    Signals are executed at the next observation to avoid look-ahead bias. Open positions are
    closed at the last observation, and transaction costs are ignored. `strategy_growth` and
    `hold_growth` are the growth multiples of the strategy and of buy-and-hold, respectively.

    Args:
        prices: One positive finite `price` for each `id` and `event_time`.
        window_size: Number of observations in the moving average.
        tolerance: Relative margin by which the price must exceed the moving average.
    """

    def compute_position(window: WindowSpec) -> dict[str, Column]:
        moving_avg = F.avg("price").over(window.rowsBetween(-window_size, -1))
        was_above = F.lag("price").over(window) - moving_avg > moving_avg * tolerance
        return {
            "is_held": was_above.eqNullSafe(True)
            & F.lead("price").over(window).isNotNull()
        }

    series = asset_series(slice_width)
    positions = series.windowed(prices, compute_position, back=window_size, ahead=1)
    position_runs = series.runs(positions, "is_held", details=["price"])
    is_trade = F.col("is_held")
    entry_price = F.col("first.price")
    exit_price = F.col("next.price")
    holding_micros = F.unix_micros("next.event_time") - F.unix_micros(
        "first.event_time"
    )
    initial_price = F.min_by(entry_price, "first.event_time")
    return position_runs.groupBy("id").agg(
        F.count_if(is_trade).alias("n_trades"),
        F.count_if(is_trade & (exit_price > entry_price)).alias("n_wins"),
        F.product(F.when(is_trade, exit_price / entry_price).otherwise(1.0)).alias(
            "strategy_growth"
        ),
        (F.max_by("last.price", "last.event_time") / initial_price).alias(
            "hold_growth"
        ),
        (
            F.sum(F.when(is_trade, holding_micros).otherwise(0))
            / duration_micros(SECOND)
        ).alias("invested_sec"),
    )
