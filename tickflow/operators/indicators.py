"""Price changes, moving average and volatility.

All indicators use row-based windows: "5min" is a lag of ten observations, regardless of elapsed
time. See `prices.compute_time_based_changes` for time-based changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickflow.config import WINDOW_FRAME_ROWS, HORIZONS
from tickflow.functions.numbers import pct_change
from tickflow.operators.keyed import first_per_key
from tickflow.operators.series import Series, asset_series

Horizons = Sequence[tuple[str, int]]


def required_history_rows(
    horizons: Horizons = HORIZONS, n: int = WINDOW_FRAME_ROWS
) -> int:
    """Return the number of preceding rows needed to compute an observation's indicators."""
    return max(n - 1, *(offset for _, offset in horizons))


def lagged_prices(
    window: WindowSpec, horizons: Horizons = HORIZONS
) -> dict[str, Column]:
    """Return a lagged price column per horizon, null where there is too little history."""
    return {
        f"price_{name}_ago": F.lag("price", offset).over(window)
        for name, offset in horizons
    }


def moving_average(window: WindowSpec, n: int = WINDOW_FRAME_ROWS) -> Column:
    """Return the mean of the non-null prices in the last `n` rows."""
    return F.avg("price").over(window.rowsBetween(1 - n, 0))


def rolling_volatility(window: WindowSpec, n: int = WINDOW_FRAME_ROWS) -> Column:
    """Return the sample standard deviation of the last `n` prices, null with under two values."""
    return F.stddev_samp("price").over(window.rowsBetween(1 - n, 0))


def trend_columns(window: WindowSpec, n: int = WINDOW_FRAME_ROWS) -> dict[str, Column]:
    """Return the `sma` and `volatility` column expressions."""
    return {
        "sma": moving_average(window, n),
        "volatility": rolling_volatility(window, n),
    }


def indicator_columns(
    window: WindowSpec, horizons: Horizons = HORIZONS, n: int = WINDOW_FRAME_ROWS
) -> dict[str, Column]:
    """Return the lagged price, trend and `is_latest` columns, which share a single sort."""
    return {
        **lagged_prices(window, horizons),
        **trend_columns(window, n),
        "is_latest": F.lead("event_time").over(window).isNull(),
    }


def with_changes(df: DataFrame, horizons: Horizons = HORIZONS) -> DataFrame:
    """Add the percent change from each of the `lagged_prices`."""
    return df.withColumns(
        {
            f"change_{name}": pct_change(F.col("price"), F.col(f"price_{name}_ago"))
            for name, _ in horizons
        }
    )


def with_indicators(
    observations: DataFrame,
    horizons: Horizons = HORIZONS,
    n: int = WINDOW_FRAME_ROWS,
    series: Series | None = None,
) -> DataFrame:
    """Add all indicators to every observation, partitioning by asset and hour by default."""
    windowed = (series or asset_series()).windowed(
        observations,
        lambda window: indicator_columns(window, horizons, n),
        back=required_history_rows(horizons, n),
        ahead=1,
    )
    return with_changes(windowed, horizons)


def get_latest_per_key(
    observations: DataFrame, keys: Sequence[str] = ("id",), n: int = 1
) -> DataFrame:
    """Return the latest `n` observations for each key."""
    return first_per_key(observations, keys, [F.desc("event_time")], n)


def compute_latest_indicators(
    observations: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Return each key's latest observation with indicators, shuffling only the required rows."""
    recent = get_latest_per_key(observations, keys, required_history_rows() + 1)
    window = Window.partitionBy(*keys).orderBy("event_time")
    return with_changes(
        recent.withColumns(indicator_columns(window)).filter("is_latest")
    )
