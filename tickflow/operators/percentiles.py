"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.operators.series import alias_columns, cumulative_frame


def compute_group_percentile(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    percent: int,
    additive_aggs: Mapping[str, Column],
) -> DataFrame:
    """Compute each group's exact nearest-rank `percentile`, `greatest` value and `n_values`.

    Rows are pre-aggregated into a histogram, so only each group's distinct values are sorted.
    `additive_aggs` are extra output aggregates, which must be summable across histogram bins.
    """
    histogram = df.groupBy(*keys, value.alias("_value")).agg(
        F.count(value).alias("n_values"), *alias_columns(additive_aggs)
    )
    group_window = Window.partitionBy(*keys)
    cumulative_count = F.sum("n_values").over(
        cumulative_frame(group_window.orderBy("_value"))
    )
    reaches_rank = (
        cumulative_count * 100 >= F.sum("n_values").over(group_window) * percent
    )
    return (
        histogram.withColumn("_candidate", F.when(reaches_rank, F.col("_value")))
        .groupBy(*keys)
        .agg(
            F.min("_candidate").alias("percentile"),
            F.max("_value").alias("greatest"),
            *(F.sum(name).alias(name) for name in ("n_values", *additive_aggs)),
        )
    )
