"""Per-asset price series analytics.

Unless stated otherwise, the input has one row per `id` and `event_time`, with a positive
finite `price`; see `observations.get_priced_observations`.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.config import WINDOW_FRAME_ROWS, FRESH_SEC, LATE_SEC, TRIGGER_INTERVAL
from tickflow.functions.evaluation import prevent_inlining
from tickflow.functions.numbers import pct_change
from tickflow.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    ceil_to,
    floor_to,
    duration_micros,
)
from tickflow.operators.indicators import moving_average
from tickflow.operators.series import (
    SLICE,
    Series,
    asset_series,
    before,
    slice_with_overlap,
    drop_overlap_rows,
    cumulative_frame,
)

TIME_HORIZONS = {"1min": MINUTE, "5min": 5 * MINUTE}


def compute_time_based_changes(
    prices: DataFrame,
    horizons: Mapping[str, timedelta] = TIME_HORIZONS,
    max_age: timedelta = LATE_SEC * SECOND,
    slice_width: timedelta = HOUR,
) -> DataFrame:
    """Add each horizon's percent change from the latest price aged between it and `max_age`."""
    sliced_df, window = slice_with_overlap(
        prices, ["id"], "event_time", slice_width, back=max_age
    )
    base_cols, change_cols = {}, {}
    for name, horizon in horizons.items():
        base_frame = window.rangeBetween(
            Window.unboundedPreceding, -duration_micros(horizon)
        )
        base_cols[f"_time_{name}"] = F.last("event_time").over(base_frame)
        base_cols[f"_price_{name}"] = F.last("price").over(base_frame)
        base_time = F.col(f"_time_{name}")
        base_price = F.col(f"_price_{name}")
        is_recent = F.unix_micros("event_time") - F.unix_micros(
            base_time
        ) <= duration_micros(max_age)
        change_cols[f"base_time_{name}"] = F.when(is_recent, base_time)
        change_cols[f"change_{name}"] = F.when(
            is_recent, pct_change(F.col("price"), base_price, None)
        )
    return (
        drop_overlap_rows(sliced_df.withColumns(base_cols))
        .withColumns(change_cols)
        .drop(*base_cols)
    )


def candles(prices: DataFrame, widths_min: Sequence[int] = (5, 60, 1440)) -> DataFrame:
    """Build OHLC candles at each width by rolling up one shared set of fine-grained candles."""
    base_bucket = floor_to("event_time", math.gcd(*widths_min) * MINUTE).alias("cell")
    base_candles_df = prices.groupBy("id", base_bucket).agg(
        F.min_by("price", "event_time").alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", "event_time").alias("close_price"),
        F.sum("price").alias("total"),
        F.count("*").alias("n_ticks"),
    )
    buckets = (
        F.struct(
            F.lit(width).alias("width_min"),
            floor_to("cell", width * MINUTE).alias("bucket_start"),
        )
        for width in widths_min
    )
    return (
        base_candles_df.select("*", F.inline(F.array(*buckets)))
        .groupBy("id", "width_min", "bucket_start")
        .agg(
            F.min_by("open_price", "cell").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", "cell").alias("close_price"),
            (F.sum("total") / F.sum("n_ticks")).alias("avg_price"),
            F.sum("n_ticks").alias("n_ticks"),
        )
    )


def forward_fill_grid(
    prices: DataFrame,
    step: timedelta = TRIGGER_INTERVAL,
    max_age: timedelta = FRESH_SEC * SECOND,
) -> DataFrame:
    """Resample to a regular time grid, forward-filling the latest price for up to `max_age`."""
    latest_df = prices.groupBy(
        "id", ceil_to("event_time", step).alias("first_point")
    ).agg(
        F.max("event_time").alias("event_time"),
        F.max_by("price", "event_time").alias("price"),
    )
    sliced_df, window = slice_with_overlap(
        latest_df, ["id"], "first_point", DAY, ahead=max_age
    )
    fill_start = F.unix_micros("first_point")
    fill_end = F.least(
        F.unix_micros("event_time") + duration_micros(max_age),
        F.lead(fill_start).over(window) - 1,
    )
    return (
        drop_overlap_rows(sliced_df.withColumn("last", fill_end))
        .filter(fill_start <= F.col("last"))
        .withColumn(
            "point",
            F.explode(F.sequence(fill_start, "last", F.lit(duration_micros(step)))),
        )
        .select(
            "id",
            F.timestamp_micros("point").alias("grid_time"),
            "price",
            "event_time",
            (
                F.col("point") - F.unix_micros("event_time") >= duration_micros(step)
            ).alias("is_carried"),
        )
    )


def detect_crossovers(
    prices: DataFrame,
    n: int = WINDOW_FRAME_ROWS,
    tolerance: float = 1e-9,
    slice_width: timedelta = HOUR,
) -> DataFrame:
    """Return the observations where the price crosses its moving average.

    Prices within a relative `tolerance` of the average are ignored, so rounding error alone
    cannot trigger a crossover.
    """
    series = asset_series(slice_width)
    sma_df = series.windowed(
        prices, lambda w: {"sma": moving_average(w, n)}, back=n - 1
    )
    deviation = F.col("price") - F.col("sma")
    flagged_df = sma_df.filter(F.abs(deviation) > F.col("sma") * tolerance).withColumn(
        "up", deviation > 0
    )
    runs_df = series.runs(flagged_df, "up", details=["price", "sma"])
    return runs_df.filter(F.col("next").isNotNull()).select(
        "id",
        "next.*",
        F.when(F.col("up"), "down").otherwise("up").alias("direction"),
        F.when(~F.col("is_opening"), F.col("first.event_time")).alias("previous_cross"),
    )


def max_drawdown(prices: DataFrame, slice_width: timedelta = HOUR) -> DataFrame:
    """Compute each asset's maximum drawdown and when the price recovered to the prior peak."""
    series = asset_series(slice_width)
    tiebreaker = (-F.unix_micros("event_time")).alias("earliest")
    running_peak_df = series.sliced(
        series.running_max(prices, "peak", F.struct("price", tiebreaker, "event_time"))
    )

    # A drawdown recovers at the next observation whose price equals its running peak. That
    # observation is either in the same slice or the first such observation in a later slice.
    time_at_peak = F.when(F.col("price") == F.col("peak.price"), F.col("event_time"))
    reverse_window = Window.partitionBy(SLICE, "id").orderBy(F.desc("event_time"))
    recovery_df = running_peak_df.withColumn(
        "recovered_at", F.min(time_at_peak).over(before(reverse_window))
    )
    drawdown = F.struct(
        ((F.col("peak.price") - F.col("price")) / F.col("peak.price") * 100).alias(
            "drawdown_pct"
        ),
        tiebreaker,
        F.col("peak.event_time").alias("peak_time"),
        F.col("peak.price").alias("peak_price"),
        F.col("event_time").alias("trough_time"),
        F.col("price").alias("trough_price"),
        "recovered_at",
    )
    slice_summary_df = recovery_df.groupBy(SLICE, "id").agg(
        F.max(drawdown).alias("fall"), F.min(time_at_peak).alias("first_at_peak")
    )
    later_slices = before(Window.partitionBy("id").orderBy(F.desc(SLICE)))
    recovery_time = F.coalesce(
        "fall.recovered_at", F.min("first_at_peak").over(later_slices)
    )
    return (
        slice_summary_df.withColumn(
            "fall", F.col("fall").withField("recovered_at", recovery_time)
        )
        .groupBy("id")
        .agg(F.max("fall").alias("fall"))
        .select("id", "fall.*")
        .drop("earliest")
    )


def add_trailing_range(
    prices: DataFrame, span: timedelta = DAY, n_slices: int = 48
) -> DataFrame:
    """Add the rolling high, low and tick count over the trailing `span`, bounds inclusive.

    A sliding frame would rescan a day of rows for every row. Instead, slices divide the span
    evenly, so each range is a suffix of one slice, some full slices, and a prefix of the current
    slice. Each row is duplicated one span later to put the suffix and prefix in the same partition.
    """
    slice_width = span / n_slices
    if slice_width * n_slices != span:
        raise ValueError(f"{span} can't be cut into {n_slices} equal slices")
    is_shifted = F.col("_is_echo")
    time_micros = F.unix_micros("event_time") + F.when(
        is_shifted, duration_micros(span)
    ).otherwise(0)
    series = Series.over_time(["id"], "_at", slice_width)
    sliced_df = series.sliced(
        prices.withColumn("_is_echo", F.explode(F.lit([False, True]))).withColumn(
            "_at", F.timestamp_micros(time_micros)
        )
    )
    original_price = F.when(~is_shifted, F.col("price"))
    shifted_price = F.when(is_shifted, F.col("price"))
    prefix_frame = cumulative_frame(series.within_slice)
    suffix_frame = cumulative_frame(
        Window.partitionBy(SLICE, "id").orderBy(F.desc("_at"), F.desc("_is_echo"))
    )
    middle_frame = series.across_slices.rangeBetween(
        duration_micros(slice_width - span), -1
    )
    partial_aggs_df = series.with_carry(
        sliced_df.withColumns(
            {
                f"_{side}_{name}": agg_fn(price).over(frame)
                for side, price, frame in (
                    ("new", original_price, prefix_frame),
                    ("old", shifted_price, suffix_frame),
                )
                for name, agg_fn in (("high", F.max), ("low", F.min), ("n", F.count))
            }
        ),
        {
            "high": F.max(original_price),
            "low": F.min(original_price),
            "n": F.count(original_price),
        },
        {
            "_mid_high": F.max("high").over(middle_frame),
            "_mid_low": F.min("low").over(middle_frame),
            "_mid_n": F.coalesce(F.sum("n").over(middle_frame), F.lit(0)),
        },
    )
    return partial_aggs_df.filter(~is_shifted).select(
        *prices.columns,
        F.greatest("_old_high", "_mid_high", "_new_high").alias("seen_high"),
        F.least("_old_low", "_mid_low", "_new_low").alias("seen_low"),
        (F.col("_old_n") + F.col("_mid_n") + F.col("_new_n")).alias("n_ticks"),
    )


def check_quoted_range(prices: DataFrame) -> DataFrame:
    """Compare the range of the last 24 hours of ticks with the quoted `high_24h` and `low_24h`."""
    breach_flags = {
        "above_quoted": F.col("seen_high") > F.col("high_24h"),
        "below_quoted": F.col("seen_low") < F.col("low_24h"),
    }
    return (
        add_trailing_range(prices).withColumns(breach_flags).drop("high_24h", "low_24h")
    )


def detect_spikes(
    prices: DataFrame,
    threshold_pct: float = 10,
    n: int = 10,
    min_periods: int = 5,
    max_age: timedelta = LATE_SEC * SECOND,
    slice_width: timedelta = HOUR,
) -> DataFrame:
    """Return prices more than `threshold_pct` from the median of up to `n` recent prior prices.

    Prices only need to be finite here, because a price of zero is the most common spike.
    """
    sliced_df, window = slice_with_overlap(
        prices, ["id"], "event_time", slice_width, back=max_age
    )
    stale_frame = window.rangeBetween(
        Window.unboundedPreceding, -duration_micros(max_age) - 1
    )
    n_recent = F.row_number().over(window) - 1 - F.count("*").over(stale_frame)
    lag_cols = {
        f"_earlier_{offset}": F.lag("price", offset).over(window)
        for offset in range(1, n + 1)
    }
    lagged_df = drop_overlap_rows(
        sliced_df.withColumns(
            {**lag_cols, "_n": F.least(n_recent, F.lit(n)).cast("int")}
        )
    )

    # Prefilter to avoid sorting: a price close to all prior prices is also close to their median.
    price = F.col("price")
    count = F.col("_n")
    median = F.col("median_price")
    min_price = F.least(price, *lag_cols)
    max_price = F.greatest(price, *lag_cols)
    candidates_df = lagged_df.filter(
        (count >= min_periods)
        & (max_price - min_price > min_price * threshold_pct / 200)
    )
    sorted_prices = prevent_inlining(
        F.sort_array(F.slice(F.array(*lag_cols), 1, count))
    )
    lower, upper = (
        F.get("_ranked", F.shiftright(position, 1)) for position in (count - 1, count)
    )
    return (
        candidates_df.withColumn("_ranked", sorted_prices)
        .select(*prices.columns, ((lower + upper) / 2).alias("median_price"))
        .withColumn("deviation_pct", pct_change(price, median, None))
        .filter((median > 0) & (F.abs("deviation_pct") > threshold_pct))
    )


def build_symbol_periods(
    observations: DataFrame, slice_width: timedelta = HOUR
) -> DataFrame:
    """Build the SCD Type 2 history of each asset's symbol. A null symbol does not end a period."""
    symbols_df = observations.filter(F.col("symbol").isNotNull()).select(
        "id", "event_time", "symbol"
    )
    periods_df = (
        asset_series(slice_width)
        .runs(symbols_df, "symbol")
        .select(
            "id",
            "symbol",
            F.col("first.event_time").alias("valid_from"),
            F.col("next.event_time").alias("valid_to"),
            F.col("n_rows").alias("n_observations"),
        )
    )
    versioned_df = Series.over_time(["id"], "valid_from", slice_width).numbered(
        periods_df, "version"
    )
    return versioned_df.select(
        "id", F.col("version").cast("int"), *periods_df.columns[1:]
    )
