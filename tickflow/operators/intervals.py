"""Aggregate points over intervals without a full range join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.times import floor_multiple
from tickflow.operators.keyed import joinable
from tickflow.operators.series import alias_columns, cumulative_frame

_PARTIAL_AGGREGATES = {"n": F.count, "total": F.sum, "peak": F.max}


def summarise_intervals(
    intervals: DataFrame,
    start: Column,
    end: Column,
    points: DataFrame,
    key: str,
    cell_width: int,
) -> DataFrame:
    """Add `n_points`, `peak` and `mean` for the points in each interval `[start, end)`.

    On dense data, a range join scales with intervals times points. Instead, the axis is bucketed
    into fixed-width cells, and each interval is split into two boundary cells and the full cells
    between them. Boundary cells use cumulative aggregates and full cells use per-cell totals.
    Only an interval within a single cell is joined to that cell's points, so `cell_width` should
    not exceed the typical interval length.

    Args:
        intervals: Distinct rows with a non-null `key` column.
        points: Rows with `key`, an integer `at` on the same axis as the bounds, and a `value`.
    """
    points = points.withColumn("cell", floor_multiple(F.col("at"), cell_width))
    points = joinable(points, ["cell", key])
    intervals = joinable(intervals, [key])
    spans = intervals.select(
        key,
        F.struct(*intervals.columns).alias("interval"),
        start.alias("start"),
        end.alias("end"),
        floor_multiple(start, cell_width).alias("first_cell"),
        floor_multiple(end, cell_width).alias("last_cell"),
    )
    crosses_cells = F.col("first_cell") < F.col("last_cell")
    partial_aggs = (
        _aggregate_boundary_cells(spans.filter(crosses_cells), points, key)
        .unionByName(_aggregate_full_cells(spans, points, key, cell_width))
        .unionByName(
            _aggregate_single_cell_intervals(spans.filter(~crosses_cells), points, key)
        )
    )
    final_aggs = {
        "n_points": F.sum("n"),
        "peak": F.max("peak"),
        "mean": F.try_divide(F.sum("total"), F.sum("n")),
    }
    return (
        partial_aggs.groupBy("interval")
        .agg(*alias_columns(final_aggs))
        .select("interval.*", *final_aggs)
    )


def _aggregate_boundary_cells(
    spans: DataFrame, points: DataFrame, key: str
) -> DataFrame:
    def build_bound(is_start: bool, position_col: str, cell_col: str) -> Column:
        return F.struct(
            F.lit(is_start).alias("is_start"),
            F.col(position_col).alias("at"),
            F.col(cell_col).alias("cell"),
        )

    bounds = F.array(
        build_bound(True, "start", "first_cell"), build_bound(False, "end", "last_cell")
    )
    bounds_and_points = spans.select(key, "interval", F.inline(bounds)).unionByName(
        points, allowMissingColumns=True
    )
    # Bounds precede points at the same position, making the start inclusive and the end exclusive.
    is_start = F.col("is_start")
    is_point = is_start.isNull()
    cell_window = Window.partitionBy("cell", key)
    prefix_frame = cumulative_frame(cell_window.orderBy("at", is_point))
    suffix_frame = cumulative_frame(cell_window.orderBy(F.desc("at"), is_point.desc()))
    partial_aggs = {
        name: F.when(is_start, agg_fn("value").over(suffix_frame)).otherwise(
            agg_fn("value").over(prefix_frame)
        )
        for name, agg_fn in _PARTIAL_AGGREGATES.items()
    }
    return (
        bounds_and_points.withColumns(partial_aggs)
        .filter(~is_point)
        .select("interval", *partial_aggs)
    )


def _aggregate_full_cells(
    spans: DataFrame, points: DataFrame, key: str, cell_width: int
) -> DataFrame:
    cell_aggs = points.groupBy("cell", key).agg(
        *(agg_fn("value").alias(name) for name, agg_fn in _PARTIAL_AGGREGATES.items())
    )
    # Cap the range at the last populated cell to limit the explode for very long intervals.
    first_full_cell = F.col("first_cell") + cell_width
    last_full_cell = F.least(F.col("last_cell") - cell_width, F.col("horizon"))
    return (
        spans.withColumn("horizon", cell_aggs.agg(F.max("cell")).scalar())
        .filter(F.col("horizon").isNotNull() & (first_full_cell <= last_full_cell))
        .withColumn(
            "cell",
            F.explode(F.sequence(first_full_cell, last_full_cell, F.lit(cell_width))),
        )
        .join(cell_aggs, ["cell", key])
        .select("interval", *_PARTIAL_AGGREGATES)
    )


def _aggregate_single_cell_intervals(
    spans: DataFrame, points: DataFrame, key: str
) -> DataFrame:
    joined = spans.withColumnRenamed("first_cell", "cell").join(
        points, ["cell", key], "left"
    )
    value = F.when(
        (F.col("at") >= F.col("start")) & (F.col("at") < F.col("end")), F.col("value")
    )
    return joined.select(
        "interval",
        value.isNotNull().cast("long").alias("n"),
        value.alias("total"),
        value.alias("peak"),
    )
