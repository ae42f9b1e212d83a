"""Monitoring dashboard queries over scraped metric samples.

A series is identified by a metric name and a label set. Its reading at a timestamp is the maximum
sample value, ignoring null and NaN, so duplicate scrapes do not affect the results.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.config import (
    COMPUTE_CONTAINERS,
    DASHBOARD_RANGE,
    RATE_WINDOW,
    TOTAL_LAG_THRESHOLDS,
)
from tickflow.functions.labels import label, label_matches, label_set, series_name
from tickflow.functions.levels import threshold_level
from tickflow.functions.numbers import is_finite
from tickflow.functions.times import (
    MINUTE,
    ceil_to,
    floor_to,
    duration_micros,
    seconds_between,
)
from tickflow.operators.series import (
    Series,
    alias_columns,
    slice_with_overlap,
    drop_overlap_rows,
)

# Metric names exposed by the streaming consumers, the topic exporter and the containers.
LAG = "spark_kafka_lag"
INPUT_RATE = "spark_input_rows_per_second"
PROCESSED_RATE = "spark_processed_rows_per_second"
BATCH_DURATION = "spark_batch_duration_ms"
TOPIC_OFFSET = "kafka_topic_partition_current_offset"
CPU_SECONDS = "container_cpu_usage_seconds_total"
MEMORY_BYTES = "container_memory_usage_bytes"

_SLICE_WIDTH = 10 * MINUTE


def gauge_series() -> Series:
    """Return a `Series` of gauge readings keyed by `series` and ordered by timestamp."""
    return Series.over_time(["series"], "ts", _SLICE_WIDTH)


def filter_valid_samples(samples: DataFrame, metric: str | None = None) -> DataFrame:
    """Drop samples with null or NaN values, optionally filtering to a single metric."""
    valid_df = samples.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    return valid_df if metric is None else valid_df.filter(F.col("metric") == metric)


def readings(samples: DataFrame, metric: str, **label_cols: Column) -> DataFrame:
    """Return one `value` per `series` and `ts` for a metric, plus the given label columns."""
    return _aggregate_readings(samples, metric, series=series_name(), **label_cols)


def get_container_readings(samples: DataFrame, metric: str) -> DataFrame:
    """Return one `value` per named `container` and `ts`, ignoring all other labels."""
    return _aggregate_readings(
        samples.filter(label("name").isNotNull()), metric, container=label("name")
    )


def _aggregate_readings(samples: DataFrame, metric: str, **keys: Column) -> DataFrame:
    return (
        filter_valid_samples(samples, metric)
        .groupBy(*alias_columns(keys), "ts")
        .agg(F.max("value").alias("value"))
    )


def add_counter_rate(
    counters: DataFrame, lookback: timedelta = RATE_WINDOW
) -> DataFrame:
    """Add `rate`, the counter's per-second increase over the trailing `lookback` window.

    A decrease is treated as a counter reset to zero. The rate is null with fewer than two
    readings and isn't extrapolated.
    """
    sliced_df, window = slice_with_overlap(
        counters, ["series"], "ts", max(_SLICE_WIDTH, 10 * lookback), back=lookback
    )
    value = F.col("value")
    next_value = F.lead("value").over(window)
    delta = F.when(next_value < value, next_value).otherwise(next_value - value)
    # Each row stores the delta to the next reading, so the frame excludes the current row.
    preceding_frame = window.rangeBetween(-duration_micros(lookback), -1)
    increase = F.sum(
        F.when(is_finite("_step"), F.col("_step")).otherwise(math.inf)
    ).over(preceding_frame)
    rate = F.try_divide(
        increase, seconds_between("ts", F.min("ts").over(preceding_frame))
    )
    rates_df = sliced_df.withColumn("_step", delta).withColumn("rate", rate)
    return drop_overlap_rows(rates_df).select(*counters.columns, "rate")


def topic_throughput(
    samples: DataFrame, lookback: timedelta = RATE_WINDOW
) -> DataFrame:
    """Compute records per second for each topic partition from its offset counter."""
    offsets_df = readings(
        samples, TOPIC_OFFSET, topic=label("topic"), partition_id=label("partition")
    )
    return add_counter_rate(offsets_df, lookback).select(
        "series", "ts", "topic", "partition_id", "rate"
    )


def compute_cpu_usage(
    samples: DataFrame, name_pattern: str = COMPUTE_CONTAINERS
) -> DataFrame:
    """Compute CPU cores in use, as `rate`, per reading for containers matching `name_pattern`."""
    matching_df = samples.filter(label_matches("name", name_pattern))
    return add_counter_rate(readings(matching_df, CPU_SECONDS, container=label("name")))


def summarise_cpu_usage(
    samples: DataFrame,
    as_of: datetime,
    lookback: timedelta = DASHBOARD_RANGE,
    name_pattern: str = COMPUTE_CONTAINERS,
) -> DataFrame:
    """Return each container's latest and peak CPU rate in the time range."""
    start_time = as_of - lookback
    rate_input_df = samples.filter(F.col("ts").between(start_time - RATE_WINDOW, as_of))
    return (
        compute_cpu_usage(rate_input_df, name_pattern)
        .filter((F.col("ts") >= F.lit(start_time)) & F.col("rate").isNotNull())
        .groupBy("series", "container")
        .agg(
            F.max("ts").alias("last_ts"),
            F.max_by("rate", "ts").alias("last_rate"),
            F.max("rate").alias("peak_rate"),
        )
    )


def compute_memory_usage(
    samples: DataFrame, name_pattern: str = COMPUTE_CONTAINERS
) -> DataFrame:
    """Aggregate memory usage per minute for containers matching `name_pattern`."""
    matching_df = samples.filter(label_matches("name", name_pattern))
    return (
        readings(matching_df, MEMORY_BYTES, container=label("name"))
        .groupBy("series", floor_to("ts", MINUTE).alias("minute_start"), "container")
        .agg(
            F.count("*").alias("n_readings"),
            F.avg("value").alias("avg_bytes"),
            F.max("value").alias("peak_bytes"),
            F.max_by("value", "ts").alias("last_bytes"),
        )
    )


def get_latest_readings(
    samples: DataFrame, as_of: datetime, lookback: timedelta = DASHBOARD_RANGE
) -> DataFrame:
    """Return the latest reading and its age for each series in the time range."""
    return (
        filter_valid_samples(samples)
        .filter(F.col("ts").between(as_of - lookback, as_of))
        .groupBy("metric", series_name().alias("series"))
        .agg(F.max(F.struct("ts", "value")).alias("newest"))
        .select("metric", "series", "newest.*")
        .withColumn("age_sec", seconds_between(F.lit(as_of), "ts"))
    )


def compute_fleet_lag(
    samples: DataFrame, step: timedelta = MINUTE, stale_after: timedelta = 5 * MINUTE
) -> DataFrame:
    """Aggregate lag across all consumers at each step, forward-filling each series until stale."""
    latest_df = (
        filter_valid_samples(samples, LAG)
        .groupBy(label_set().alias("series"), ceil_to("ts", step).alias("first_step"))
        .agg(F.max(F.struct("ts", "value")).alias("newest"))
        .select("series", "first_step", "newest.*")
    )
    fill_start = F.unix_micros("first_step")
    fill_end = F.unix_micros("ts") + duration_micros(stale_after) - 1
    filled_df = (
        latest_df.filter(fill_start <= fill_end)
        .withColumn(
            "step",
            F.explode(F.sequence(fill_start, fill_end, F.lit(duration_micros(step)))),
        )
        .groupBy("series", "step")
        .agg(F.max_by("value", "ts").alias("value"))
    )
    return filled_df.groupBy(F.timestamp_micros("step").alias("eval_time")).agg(
        F.count("*").alias("n_series"),
        F.sum("value").alias("total_lag"),
        F.max("value").alias("max_lag"),
        threshold_level(F.sum("value"), TOTAL_LAG_THRESHOLDS).alias("level"),
    )


def find_frozen_periods(
    gauge: DataFrame, min_duration: timedelta = 2 * MINUTE, max_gap: timedelta = MINUTE
) -> DataFrame:
    """Find periods where a gauge that is expected to vary reported a constant value."""

    def elapsed_micros(earlier: Column, later: Column) -> Column:
        return F.unix_micros(later["ts"]) - F.unix_micros(earlier["ts"])

    runs_df = gauge_series().runs(
        gauge,
        "value",
        apart=lambda earlier, later: elapsed_micros(earlier, later)
        > duration_micros(max_gap),
    )
    return runs_df.filter(
        elapsed_micros(F.col("first"), F.col("last")) >= duration_micros(min_duration)
    ).select(
        "series",
        F.col("first.ts").alias("frozen_from"),
        F.col("last.ts").alias("frozen_to"),
        "value",
        F.col("n_rows").alias("n_readings"),
        F.col("next").isNull().alias("is_ongoing"),
    )
