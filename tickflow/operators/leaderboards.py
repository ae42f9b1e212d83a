"""Leaderboards of the top gaining and losing assets."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.config import LEADERBOARD_SIZE, RUN_INTERVAL
from tickflow.functions.times import duration_micros
from tickflow.schemas import GAINERS


def filter_rankable(latest: DataFrame, change_col: str = "change_5min") -> DataFrame:
    """Keep assets whose latest change is non-null, with no fallback to older observations."""
    return latest.filter(F.col(change_col).isNotNull())


def top_gainers(
    latest: DataFrame, as_of: datetime, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the `k` assets with the highest change, even if negative, breaking ties by id."""
    return _build_leaderboard(latest, as_of, k, F.desc("change_5min"))


def top_losers(
    latest: DataFrame, as_of: datetime, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the `k` assets with the lowest change, even if positive, breaking ties by id."""
    return _build_leaderboard(latest, as_of, k, F.asc("change_5min"))


def _build_leaderboard(
    latest: DataFrame, as_of: datetime, k: int, sort_order: Column
) -> DataFrame:
    top_k = filter_rankable(latest).orderBy(sort_order, "id").limit(k)
    rank = F.row_number().over(Window.orderBy(sort_order, "id"))
    ranked = top_k.withColumns({"processing_time": F.lit(as_of), "rank": rank})
    return ranked.select(GAINERS.columns)


def union_leaderboards(gainers: DataFrame, losers: DataFrame) -> DataFrame:
    """Union the gainers and losers, adding a `board` column to identify the source."""
    return gainers.select(F.lit("gainers").alias("board"), "*").unionByName(
        losers.select(F.lit("losers").alias("board"), "*")
    )


def mark_current(leaderboard: DataFrame) -> DataFrame:
    """Add `is_current`, which is true for rows with the latest `processing_time`."""
    latest_time = leaderboard.agg(F.max("processing_time")).scalar()
    return leaderboard.withColumn("is_current", F.col("processing_time") == latest_time)


def get_current_leaderboard(leaderboard: DataFrame) -> DataFrame:
    """Return the leaderboard rows from the latest run."""
    return mark_current(leaderboard).filter("is_current").drop("is_current")


def build_leaderboards_by_run(
    latest: DataFrame, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Build both leaderboards per `processing_time`. A task shuffles at most `k` rows of each."""
    is_gainers = F.col("board") == "gainers"
    rank_window = Window.partitionBy("processing_time", "board").orderBy(
        F.when(is_gainers, F.col("change_5min")).desc(), "change_5min", "id"
    )
    return (
        filter_rankable(latest)
        .withColumn("board", F.explode(F.lit(["gainers", "losers"])))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .select("processing_time", "board", "rank", "id", "change_5min")
    )


def with_streaks(
    leaderboards: DataFrame, interval: timedelta = RUN_INTERVAL
) -> DataFrame:
    """Add `streak`, the number of consecutive runs an asset has been on its leaderboard."""
    asset_window = Window.partitionBy("board", "id").orderBy("processing_time")
    # Gaps and islands: processing_time - row_number * interval is constant within a streak.
    offset = F.unix_micros("processing_time") - (
        F.row_number().over(asset_window).cast("long") * duration_micros(interval)
    )
    streak_window = Window.partitionBy("board", "id", "_offset").orderBy(
        "processing_time"
    )
    with_offset = leaderboards.withColumn("_offset", offset)
    return with_offset.withColumn("streak", F.row_number().over(streak_window)).drop(
        "_offset"
    )
