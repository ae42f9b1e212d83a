"""Skew-resistant window functions for series that are too large for one task.

`Window.partitionBy("id")` sends all of an asset's rows to one task, and one asset can account for
a third of the data lake. These helpers split each series into ordered slices, process the slices
in parallel, and combine only a few rows per slice in a single partition. Results are identical to
a plain window; the slice width only affects performance.

Choose a helper based on which rows the calculation depends on:

- a fixed number of adjacent rows, regardless of time gaps: `Series.windowed`;
- all preceding rows: `Series.running_sum`, `running_max`, `numbered` and `with_carry`;
- a run of consecutive equal values (gaps and islands): `Series.runs`;
- rows within a bounded time range: `slice_with_overlap`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickflow.functions.times import HOUR, floor_multiple, duration_micros
from tickflow.operators.keyed import first_per_key, joinable

SLICE = "_slice"
_IS_ORIGINAL = "_is_own"

Aggregate = Callable[[str], Column]


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column in a mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]


@dataclass(frozen=True, eq=False)
class Series:
    """Specification for grouping rows into ordered series and splitting them into slices.

    Attributes:
        keys: Non-null columns that identify a series. If empty, all rows form one series.
        order: Columns that define a strict ordering within a series.
        slice_of: A non-null slice ID expression that is non-decreasing in that order.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    slice_of: Column

    @classmethod
    def over_time(
        cls,
        keys: Sequence[str],
        time_col: str,
        width: timedelta = HOUR,
        ties: Sequence[str] = (),
    ) -> Series:
        """Create a time-ordered `Series` with fixed-duration slices."""
        return cls(
            keys,
            [time_col, *ties],
            floor_multiple(F.unix_micros(time_col), duration_micros(width)),
        )

    @property
    def within_slice(self) -> WindowSpec:
        """Ordered window over the rows of one slice."""
        return Window.partitionBy(SLICE, *self.keys).orderBy(*self.order)

    @property
    def across_slices(self) -> WindowSpec:
        """Ordered window over the slice summaries of one series."""
        return Window.partitionBy(*self.keys).orderBy(SLICE)

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice ID column."""
        return df.withColumn(SLICE, self.slice_of)

    def without_ties(
        self, df: DataFrame, tiebreakers: Sequence[str]
    ) -> tuple[DataFrame, Series]:
        """Deduplicate on the keys and order, keeping the lowest row by `tiebreakers`, nulls last.

        Also returns a `Series` for the result, whose windows need no additional shuffle or sort.
        Duplicates are shuffled to their slice's task before being dropped, so use this for narrow
        slices over a short time range, and `keyed.first_per_key` for a full history.
        """
        slice_key = [SLICE, *self.keys]
        repartitioned_df = self.sliced(df).repartition(*slice_key)
        deduplicated_df = first_per_key(
            repartitioned_df, [*slice_key, *self.order], tiebreakers
        )
        return deduplicated_df, Series(self.keys, self.order, F.col(SLICE))

    def windowed(
        self,
        df: DataFrame,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        back: int = 0,
        ahead: int = 0,
    ) -> DataFrame:
        """Add window columns that use at most `back` preceding and `ahead` following rows.

        Rows whose frame fits inside their slice are computed within it. The remaining rows, and
        all rows in their frames, are near a slice boundary, so a second window over only the
        series' boundary rows computes them. Both branches reuse the same shuffle, and a slice too
        short to contain a full frame goes through the second branch only.
        """
        margin = back + ahead
        full_frame = self.within_slice.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        flag_cols = {
            "_looks_out": self._near_edge(back, ahead),
            "_is_edge": self._near_edge(margin, margin),
            "_is_long": F.count("*").over(full_frame) > margin,
        }
        flagged_df = self.sliced(df).withColumns(flag_cols)
        series_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        interior_df = flagged_df.filter("_is_long").withColumns(
            build_columns(self.within_slice)
        )
        boundary_df = (
            flagged_df.filter("_is_edge")
            .withColumns(build_columns(series_window))
            .filter("_looks_out")
        )
        return (
            interior_df.filter(~F.col("_looks_out"))
            .unionByName(boundary_df)
            .drop(SLICE, *flag_cols)
        )

    def _near_edge(self, head: int, tail: int) -> Column:
        """Return whether a row is among the first `head` or last `tail` rows of its slice."""
        window = self.within_slice
        return (
            F.lag(SLICE, head).over(window).isNull()
            | F.lead(SLICE, tail).over(window).isNull()
        )

    def with_carry(
        self,
        sliced_df: DataFrame,
        slice_aggs: Mapping[str, Column],
        carry_cols: Mapping[str, Column],
    ) -> DataFrame:
        """Join cross-slice aggregates onto sliced rows.

        Each slice is summarised with `slice_aggs`. The `carry_cols` are window expressions over
        those summaries, usually using `across_slices`, and are joined back to the slice's rows.
        """
        slice_key = [SLICE, *self.keys]
        sliced_df = joinable(sliced_df, slice_key)
        carry_df = (
            sliced_df.groupBy(*slice_key)
            .agg(*alias_columns(slice_aggs))
            .select(*slice_key, *alias_columns(carry_cols))
        )
        return sliced_df.join(carry_df, slice_key, "left")

    def running_sum(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the cumulative sum of a non-null value, including the current row."""
        return self._running(
            df,
            output_col,
            value,
            F.sum,
            lambda slice_sum, prior_sum: slice_sum + F.coalesce(prior_sum, F.lit(0)),
        )

    def running_max(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the cumulative maximum of a value, including the current row."""
        return self._running(df, output_col, value, F.max, F.greatest)

    def numbered(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each series."""
        return self.running_sum(df, output_col, F.lit(1))

    def _running(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        agg_fn: Callable[[Column], Column],
        combine_fn: Callable[[Column, Column], Column],
    ) -> DataFrame:
        partial_df = self.sliced(df).withColumn(
            output_col, agg_fn(value).over(cumulative_frame(self.within_slice))
        )
        with_carry_df = self.with_carry(
            partial_df,
            {"_total": agg_fn(value)},
            {"_earlier": agg_fn(F.col("_total")).over(before(self.across_slices))},
        )
        return with_carry_df.select(
            *df.columns,
            combine_fn(F.col(output_col), F.col("_earlier")).alias(output_col),
        )

    def runs(
        self,
        df: DataFrame,
        label_col: str,
        measures: Mapping[str, Aggregate] | None = None,
        details: Sequence[str] = (),
        apart: Callable[[Column, Column], Column] | None = None,
    ) -> DataFrame:
        """Return one row per maximal run of consecutive rows with the same `label_col` value.

        The output has the keys, the label, `n_rows`, and three structs of the order and `details`
        columns: the run's `first` and `last` rows, and the `next` row after it, if any.
        `is_opening` flags the first run of a series.

        Args:
            measures: Columns to aggregate per run, each mapped to a function that can also merge
                its own partial results, such as `F.sum` or `F.max`.
            apart: A predicate on two adjacent rows, passed as structs, that starts a new run
                between them regardless of the label.
        """
        measures = {"n_rows": F.sum, **(measures or {})}
        agg_cols = [agg_fn(name).alias(name) for name, agg_fn in measures.items()]
        fields = [*self.order, *details]

        def assign_run_ids(
            segments_df: DataFrame, window: WindowSpec, first: Column, last: Column
        ) -> DataFrame:
            """Assign run IDs to consecutive segments, each a single row or a partial run."""
            previous = F.lag(last).over(window)
            is_same_run = previous.isNotNull() & F.lag(label_col).over(
                window
            ).eqNullSafe(F.col(label_col))
            if apart is not None:
                is_same_run &= ~apart(previous, first)
            helper_cols = {
                "_starts": ~is_same_run,
                "_place": F.row_number().over(window),
            }
            run_id = F.count_if("_starts").over(cumulative_frame(window))
            return segments_df.withColumns(helper_cols).withColumn("_run", run_id)

        def select_endpoint(selector: Callable[[str, str], Column]) -> Column:
            """Select a run's first or last row field by field, so Spark can use hash aggregation."""
            return F.struct(*(selector(name, "_place").alias(name) for name in fields))

        # First find the runs within each slice. These may be parts of runs that span slices.
        sliced_df = self.sliced(df).withColumn("n_rows", F.lit(1))
        row_struct = F.struct(*fields)
        slice_window = Window.partitionBy(SLICE, *self.keys).orderBy("_run")
        partial_runs_df = (
            assign_run_ids(sliced_df, self.within_slice, row_struct, row_struct)
            .groupBy(SLICE, *self.keys, "_run", label_col)
            .agg(
                select_endpoint(F.min_by).alias("first"),
                select_endpoint(F.max_by).alias("last"),
                *agg_cols,
            )
            .withColumn("next", F.lead("first").over(slice_window))
        )

        # Only a slice's first and last runs can cross a boundary. Move them to the null slice and
        # merge them per series; interior runs pass through in their original slice.
        is_boundary_run = (F.col("_run") == 1) | F.col("next").isNull()
        regrouped_df = partial_runs_df.withColumn(
            SLICE, F.when(~is_boundary_run, F.col(SLICE))
        )
        merge_window = Window.partitionBy(SLICE, *self.keys).orderBy("first")
        slice_last_row = F.when(F.col("next").isNull(), F.col("last"))
        return (
            assign_run_ids(regrouped_df, merge_window, F.col("first"), slice_last_row)
            .withColumn("next", F.coalesce("next", F.lead("first").over(merge_window)))
            .groupBy(SLICE, *self.keys, "_run", label_col)
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.max_by("next", "_place").alias("next"),
                *agg_cols,
            )
            .withColumn("is_opening", F.isnull(SLICE) & (F.col("_run") == 1))
            .drop(SLICE, "_run")
        )


def slice_with_overlap(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    width: timedelta,
    back: timedelta = timedelta(0),
    ahead: timedelta = timedelta(0),
) -> tuple[DataFrame, WindowSpec]:
    """Split series into overlapping time slices by replicating rows near slice boundaries.

    Returns the sliced DataFrame and a per-slice window ordered by `time_col` in microseconds.
    Window functions whose lookback is at most `back` and whose lookahead is at most `ahead` give
    exact results for the rows that `drop_overlap_rows` retains.
    """
    time_micros = F.unix_micros(time_col)
    width_micros = duration_micros(width)
    slice_ids = F.sequence(
        floor_multiple(time_micros - duration_micros(ahead), width_micros),
        floor_multiple(time_micros + duration_micros(back), width_micros),
        F.lit(width_micros),
    )
    replicated_df = df.withColumn(SLICE, F.explode(slice_ids))
    flagged_df = replicated_df.withColumn(
        _IS_ORIGINAL, F.col(SLICE) == floor_multiple(time_micros, width_micros)
    )
    return flagged_df, Window.partitionBy(SLICE, *keys).orderBy(time_micros)


def drop_overlap_rows(df: DataFrame) -> DataFrame:
    """Drop the replicated rows and helper columns added by `slice_with_overlap`."""
    return df.filter(_IS_ORIGINAL).drop(SLICE, _IS_ORIGINAL)


def asset_series(width: timedelta = HOUR) -> Series:
    """Return a `Series` of observations keyed by asset and ordered by event time."""
    return Series.over_time(["id"], "event_time", width)
