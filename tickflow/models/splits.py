"""Chronological train/test splits that prevent look-ahead bias."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.times import DAY, floor_multiple, duration_micros

TRAIN_PCT = 70


def split_by_time(
    examples: DataFrame, time_col: str, train_pct: int = TRAIN_PCT
) -> tuple[DataFrame, DataFrame]:
    """Split examples chronologically into training and test sets.

    The training set covers the earliest `train_pct` percent of distinct timestamps, rounded down.
    Timestamps are whole minutes, so their daily cardinality is low regardless of the row count.
    """
    time_micros = F.unix_micros(time_col)
    cutoff = _find_split_cutoff(examples, time_micros, train_pct)
    is_train = F.lit(False) if cutoff is None else time_micros <= cutoff
    return examples.filter(is_train), examples.filter(~is_train)


def _find_split_cutoff(
    df: DataFrame, time_micros: Column, train_pct: int
) -> int | None:
    """Find the last training timestamp, if any, by locating its day and then its rank in that day."""
    day = floor_multiple(time_micros, duration_micros(DAY))
    counts_by_day = dict(df.groupBy(day).agg(F.count_distinct(time_micros)).collect())
    rank = sum(counts_by_day.values()) * train_pct // 100
    for day_start, n_timestamps in sorted(counts_by_day.items()):
        if 0 < rank <= n_timestamps:
            sorted_timestamps = F.sort_array(F.collect_set(time_micros))
            return (
                df.filter(day == day_start).agg(sorted_timestamps[rank - 1]).first()[0]
            )
        rank -= n_timestamps
    return None
