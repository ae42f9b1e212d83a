"""Full-history exponential moving averages (EMAs), parallelized within each asset's history.

The recurrence `ema = alpha * price + (1 - alpha) * ema` is linear, so each asset's rows can be
split into fixed-size blocks. Each block computes the contribution of its own prices, then adds the
decayed carry-in EMA. The carry-in is a weighted sum of the final contributions of earlier blocks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.times import HOUR
from tickflow.operators.series import asset_series, alias_columns, cumulative_frame

EMA_SPANS = {"ema_fast": 5, "ema_slow": 120}

_BLOCK_DOUBLINGS = 11
_BLOCK_ROWS = 2**_BLOCK_DOUBLINGS
# A decay of e^-1455 underflows even the largest double to 0, so older blocks contribute nothing.
_LOG_DOUBLE_RANGE = 1455


def add_exponential_averages(
    prices: DataFrame,
    spans: Mapping[str, int] = EMA_SPANS,
    slice_width: timedelta = HOUR,
) -> DataFrame:
    """Add an EMA column per span, seeded with the first price and using `alpha = 2 / (span + 1)`.

    Weights never exceed 1, so prices of any magnitude are supported. Each EMA is clamped to the
    running minimum and maximum price so that rounding error cannot push it out of range.
    """
    if min(spans.values()) < 2:
        raise ValueError("an exponential average needs a span of at least 2")
    decays = {name: 1 - 2 / (span + 1) for name, span in spans.items()}
    max_blocks_ahead = math.ceil(
        _LOG_DOUBLE_RANGE / (_BLOCK_ROWS * -math.log(max(decays.values())))
    )
    contributions = _compute_block_contributions(
        asset_series(slice_width).numbered(prices, "_number"), decays
    )

    rows_between = (F.col("_ahead") - 1) * _BLOCK_ROWS
    carry_in_exprs = {
        f"_start_{name}": F.sum(_apply_decay(F.col(name), decay, rows_between))
        for name, decay in decays.items()
    }
    carry_ins = (
        contributions.filter(F.col("_place") == _BLOCK_ROWS - 1)
        .withColumn("_ahead", F.explode(F.sequence(F.lit(1), F.lit(max_blocks_ahead))))
        .groupBy((F.col("_block") + F.col("_ahead")).alias("_block"), "id")
        .agg(
            *alias_columns(
                {
                    **carry_in_exprs,
                    "_low_before": F.min("_low"),
                    "_high_before": F.max("_high"),
                }
            )
        )
    )

    def compute_ema(name: str) -> Column:
        carry_in = F.coalesce(f"_start_{name}", F.lit(0.0))
        ema = F.col(name) + _apply_decay(carry_in, decays[name], F.col("_place") + 1)
        low = F.least("_low", "_low_before")
        high = F.greatest("_high", "_high_before")
        return F.least(F.greatest(ema, low), high).alias(name)

    with_carry_in = contributions.join(carry_ins, ["_block", "id"], "left")
    return with_carry_in.select(*prices.columns, *map(compute_ema, spans))


def _compute_block_contributions(
    numbered_prices: DataFrame, decays: Mapping[str, float]
) -> DataFrame:
    """Compute the partial EMAs and the running minimum and maximum price within each block.

    Uses a prefix scan that doubles the lookback at each step. All steps share one shuffle and sort.
    """
    row_index = F.col("_number") - 1
    window = Window.partitionBy("_block", "id").orderBy("_place")
    weighted_prices = {
        name: F.col("price") * F.when(row_index == 0, 1.0).otherwise(1 - decay)
        for name, decay in decays.items()
    }
    df = numbered_prices.withColumns(
        {
            "_block": F.floor(row_index / _BLOCK_ROWS),
            "_place": row_index % _BLOCK_ROWS,
            **weighted_prices,
        }
    ).withColumns(
        {
            "_low": F.min("price").over(cumulative_frame(window)),
            "_high": F.max("price").over(cumulative_frame(window)),
        }
    )
    for offset in (2**step for step in range(_BLOCK_DOUBLINGS)):
        df = df.withColumns(
            {
                name: F.col(name)
                + _apply_decay(
                    F.lag(name, offset, 0.0).over(window), decay, F.lit(offset)
                )
                for name, decay in decays.items()
            }
        )
    return df


def _apply_decay(value: Column, decay: float, n_rows: Column) -> Column:
    """Multiply `value` by `decay ** n_rows`.

    The weight is applied in two steps because it can underflow a double when the result would not.
    """
    sqrt_weight = F.pow(F.lit(decay), n_rows / 2)
    return value * sqrt_weight * sqrt_weight
