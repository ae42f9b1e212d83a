"""Streaming consumer health metrics, derived from micro-batch progress reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.config import (
    PARTITION_LAG_THRESHOLDS,
    TOTAL_LAG_THRESHOLDS,
    TRIGGER_INTERVAL,
)
from tickflow.functions.levels import threshold_level
from tickflow.functions.numbers import correlation, slope
from tickflow.functions.times import (
    HOUR,
    SECOND,
    floor_to,
    duration_micros,
    seconds_between,
)
from tickflow.operators.intervals import summarise_intervals
from tickflow.operators.percentiles import compute_group_percentile
from tickflow.operators.samples import BATCH_DURATION, INPUT_RATE, LAG, PROCESSED_RATE
from tickflow.operators.series import Series

REPORT_KEY = ("consumer", "batch_time")

_MILLISECOND = timedelta(milliseconds=1)


def batch_duration() -> Column:
    """Return the total batch duration in milliseconds, or null if it wasn't reported."""
    return F.try_element_at("duration_ms", F.lit("triggerExecution"))


def extract_batches(progress: DataFrame) -> DataFrame:
    """Deduplicate reports, drop source offsets and set `duration_ms` to the total duration."""
    flattened_df = progress.withColumn("duration_ms", batch_duration()).drop("sources")
    return flattened_df.dropDuplicates(list(REPORT_KEY))


def compute_consumer_lag(progress: DataFrame) -> DataFrame:
    """Compute per-partition consumer lag, in records, for each report's first source."""
    source = F.get("sources", 0)
    offsets_df = progress.select(
        *REPORT_KEY,
        source["latest_offset"].alias("latest"),
        source["end_offset"].alias("read"),
    ).dropDuplicates(list(REPORT_KEY))
    end_offset = F.try_element_at(
        F.try_element_at("read", F.col("topic")), F.col("partition_id")
    )
    return (
        offsets_df.select("*", F.explode("latest").alias("topic", "partitions"))
        .select("*", F.explode("partitions").alias("partition_id", "newest"))
        .select(
            *REPORT_KEY,
            "topic",
            "partition_id",
            (F.col("newest") - end_offset).alias("lag"),
        )
    )


def total_lag(lag: DataFrame) -> DataFrame:
    """Sum the lag across partitions for each report."""
    return lag.groupBy(*REPORT_KEY).agg(F.sum("lag").alias("total_lag"))


def add_lag_alert_levels(lag: DataFrame) -> DataFrame:
    """Add the per-partition alert level, plus each report's total lag and its alert level."""
    report_lag = F.sum("lag").over(Window.partitionBy(*REPORT_KEY))
    levels_df = lag.withColumns(
        {
            "level": threshold_level(F.col("lag"), PARTITION_LAG_THRESHOLDS),
            "total_lag": report_lag,
        }
    )
    return levels_df.withColumn(
        "total_level", threshold_level(F.col("total_lag"), TOTAL_LAG_THRESHOLDS)
    )


def extract_throughput(progress: DataFrame) -> DataFrame:
    """Unpivot each report's input rate, processing rate and duration to gauges. Nulls become 0."""
    metric_sources = {
        INPUT_RATE: "input_rows_per_second",
        PROCESSED_RATE: "processed_rows_per_second",
        BATCH_DURATION: "duration_ms",
    }
    gauge_cols = (
        F.coalesce(source, F.lit(0.0)).alias(metric)
        for metric, source in metric_sources.items()
    )
    return (
        extract_batches(progress)
        .select(*REPORT_KEY, *gauge_cols)
        .unpivot(list(REPORT_KEY), None, "metric", "value")
    )


def build_health_gauges(progress: DataFrame) -> DataFrame:
    """Build all gauge samples for each report. Topic and partition are only populated for lag."""
    throughput_df = extract_throughput(progress).withColumns(
        {"topic": F.lit(""), "partition_id": F.lit("")}
    )
    lag_df = compute_consumer_lag(progress).withColumns(
        {"metric": F.lit(LAG), "value": F.col("lag").cast("double")}
    )
    return throughput_df.unionByName(lag_df.drop("lag")).withColumnRenamed(
        "batch_time", "ts"
    )


def join_batch_gauges(progress: DataFrame, gauges: DataFrame) -> DataFrame:
    """Number each consumer's non-empty batches and join them to their stored gauges."""
    metric_to_column = {
        INPUT_RATE: "input_rate",
        PROCESSED_RATE: "processed_rate",
        BATCH_DURATION: "duration_ms",
    }
    pivoted_df = (
        gauges.groupBy("consumer", F.col("ts").alias("batch_time"))
        .pivot("metric", list(metric_to_column))
        .max("value")
        .withColumnsRenamed(metric_to_column)
    )
    non_empty_df = (
        extract_batches(progress)
        .select(*REPORT_KEY, "num_input_rows")
        .filter("num_input_rows > 0")
    )
    numbered_df = Series.over_time(["consumer"], "batch_time").numbered(
        non_empty_df, "batch_no"
    )
    return numbered_df.join(pivoted_df, list(REPORT_KEY))


def summarise_hourly_throughput(
    progress: DataFrame, trigger: timedelta = TRIGGER_INTERVAL
) -> DataFrame:
    """Aggregate row counts, rates, batch durations and trigger overruns by consumer and hour."""
    batches_df = (
        extract_batches(progress)
        .fillna(0)
        .withColumn("hour_start", floor_to("batch_time", HOUR))
    )
    duration = F.col("duration_ms")
    sums = {
        "input_rows": F.sum("num_input_rows"),
        "input_rates": F.sum("input_rows_per_second"),
        "processed_rates": F.sum("processed_rows_per_second"),
        "n_overruns": F.count_if(duration > trigger // _MILLISECOND),
    }
    return compute_group_percentile(
        batches_df, ["consumer", "hour_start"], duration, 95, sums
    ).select(
        "consumer",
        "hour_start",
        F.col("n_values").alias("n_batches"),
        "input_rows",
        (F.col("input_rates") / F.col("n_values")).alias("avg_input_rate"),
        (F.col("processed_rates") / F.col("n_values")).alias("avg_processed_rate"),
        F.col("percentile").alias("p95_duration_ms"),
        F.col("greatest").alias("max_duration_ms"),
        "n_overruns",
    )


def detect_restarts(progress: DataFrame) -> DataFrame:
    """Detect consumer restarts, with downtime and whether batch IDs resumed, repeated or reset."""
    with_previous_df = Series.over_time(["consumer"], "batch_time").windowed(
        progress.select(
            *REPORT_KEY, "run_uuid", "batch_id", "num_input_rows"
        ).distinct(),
        lambda window: {
            "run_before": F.lag("run_uuid").over(window),
            "previous_batch_time": F.lag("batch_time").over(window),
            "batch_before": F.lag("batch_id").over(window),
        },
        back=1,
    )
    outcome = (
        F.when(F.col("batch_id") > F.col("batch_before"), "resumed")
        .when(F.col("batch_id") == F.col("batch_before"), "redone")
        .otherwise("reset")
    )
    return with_previous_df.filter(F.col("run_uuid") != F.col("run_before")).select(
        "consumer",
        F.col("batch_time").alias("restarted_at"),
        "previous_batch_time",
        seconds_between("batch_time", "previous_batch_time").alias("gap_sec"),
        "batch_before",
        F.col("batch_id").alias("batch_after"),
        F.col("num_input_rows").alias("backlog_rows"),
        outcome.alias("outcome"),
    )


def profile_batch_memory(
    progress: DataFrame, memory: DataFrame, scrape_interval: timedelta = 5 * SECOND
) -> DataFrame:
    """Summarise container memory usage during each batch.

    `memory` has one `value` per `container` and `ts`. Each batch's time range is extended by one
    scrape interval, so that short batches can still match a reading.
    """
    start = F.unix_micros("batch_time")
    end = (
        start
        + F.col("duration_ms") * duration_micros(_MILLISECOND)
        + duration_micros(scrape_interval)
    )
    batches_df = extract_batches(progress).select(
        *REPORT_KEY, "num_input_rows", "duration_ms"
    )
    readings_df = memory.select(
        F.col("container").alias("consumer"), F.unix_micros("ts").alias("at"), "value"
    )
    summary_df = summarise_intervals(
        batches_df.fillna({"duration_ms": 0}),
        start,
        end,
        readings_df,
        "consumer",
        duration_micros(scrape_interval),
    )
    return summary_df.withColumnsRenamed(
        {"n_points": "n_readings", "peak": "peak_bytes", "mean": "avg_bytes"}
    )


def fit_duration_model(
    progress: DataFrame, trigger: timedelta = TRIGGER_INTERVAL
) -> DataFrame:
    """Estimate each consumer's overhead, per-row cost and trigger capacity by least squares."""
    rows_col = "num_input_rows"
    duration_col = "duration_ms"
    duration_slope = slope(duration_col, rows_col)
    regression_df = (
        extract_batches(progress)
        .dropna(subset=[rows_col, duration_col])
        .groupBy("consumer")
        .agg(
            F.count("*").alias("n_batches"),
            (F.avg(duration_col) - duration_slope * F.avg(rows_col)).alias(
                "overhead_ms"
            ),
            duration_slope.alias("ms_per_row"),
            (correlation(duration_col, rows_col) ** 2).alias("r_squared"),
        )
    )
    ms_per_row = F.col("ms_per_row")
    capacity = F.when(
        ms_per_row > 0, (trigger // _MILLISECOND - F.col("overhead_ms")) / ms_per_row
    )
    return regression_df.filter(ms_per_row.isNotNull()).withColumn(
        "rows_per_trigger", capacity
    )
