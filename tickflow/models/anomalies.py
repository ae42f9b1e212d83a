"""Anomaly detection on consumer health signals, using per-consumer baselines.

Static thresholds can't detect that a lag of 40 is anomalous for a consumer that never falls behind,
and they don't cover CPU, memory or drops in throughput.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.config import TOTAL_LAG_THRESHOLDS, TRIGGER_INTERVAL
from tickflow.functions.labels import label
from tickflow.functions.numbers import is_finite
from tickflow.functions.times import DAY, MINUTE, floor_to
from tickflow.operators.progress import extract_batches, compute_consumer_lag, total_lag
from tickflow.operators.samples import (
    LAG,
    MEMORY_BYTES,
    PROCESSED_RATE,
    get_container_readings,
    compute_cpu_usage,
    readings,
)
from tickflow.operators.series import Series

# Lower bound on each signal's baseline spread. Without it, any fluctuation in a normally
# constant signal would get an infinite anomaly score.
_MIN_SPREAD = {
    "lag": 2.0,
    "input_rate": 0.05,
    "processed_rate": 0.5,
    "batch_duration_ms": 100.0,
    "cpu_cores": 0.02,
    "memory_bytes": 8.0 * 1024 * 1024,
}
# Thresholds at which the dashboards already flag a signal.
_STATIC_THRESHOLDS = {
    "lag": float(min(lower_bound for lower_bound, _ in TOTAL_LAG_THRESHOLDS)),
    "batch_duration_ms": TRIGGER_INTERVAL / timedelta(milliseconds=1),
}
# Distance between the 10th and 90th percentiles of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.5631


def compute_health_signals(progress: DataFrame, samples: DataFrame) -> DataFrame:
    """Compute the mean `value` of each `signal` per `consumer` and minute."""
    batch_metrics = extract_batches(progress).select(
        "consumer",
        F.col("batch_time").alias("ts"),
        F.col("input_rows_per_second").alias("input_rate"),
        F.col("processed_rows_per_second").alias("processed_rate"),
        F.col("duration_ms").cast("double").alias("batch_duration_ms"),
    )
    lag = total_lag(compute_consumer_lag(progress))
    return _average_by_minute(
        batch_metrics.unpivot(["consumer", "ts"], None, "signal", "value"),
        lag.select(
            "consumer", "batch_time", F.lit("lag"), F.col("total_lag").cast("double")
        ),
        *_compute_container_signals(samples),
    ).join(progress.select("consumer").distinct(), "consumer")


def compute_signals_from_samples(samples: DataFrame) -> DataFrame:
    """Compute health signals from samples only, using the gauges' `instance` label as the consumer.

    Partitions are sampled at different times, so per-minute lag is the sum of per-partition means.
    """
    consumer = label("instance").alias("consumer")
    lag, rate = (
        readings(samples, metric, consumer=consumer) for metric in (LAG, PROCESSED_RATE)
    )
    lag_signal = (
        lag.groupBy("consumer", floor_to("ts", MINUTE).alias("ts"), "series")
        .agg(F.avg("value").alias("value"))
        .groupBy("consumer", "ts")
        .agg(F.lit("lag").alias("signal"), F.sum("value").alias("value"))
    )
    rate_signal = rate.select("consumer", "ts", F.lit("processed_rate"), "value")
    gauges = samples.filter(F.col("metric").isin(LAG, PROCESSED_RATE))
    consumers = gauges.select(consumer).distinct()
    return _average_by_minute(
        lag_signal, rate_signal, *_compute_container_signals(samples)
    ).join(consumers, "consumer")


def _compute_container_signals(samples: DataFrame) -> list[DataFrame]:
    cpu = compute_cpu_usage(samples, ".*")
    memory = get_container_readings(samples, MEMORY_BYTES)
    return [
        cpu.select("container", "ts", F.lit("cpu_cores"), "rate"),
        memory.select("container", "ts", F.lit("memory_bytes"), "value"),
    ]


def _average_by_minute(*dfs: DataFrame) -> DataFrame:
    """Union (consumer, time, signal, value) DataFrames by position and average per minute."""
    return (
        reduce(DataFrame.union, dfs)
        .filter(is_finite("value"))
        .groupBy("consumer", "signal", floor_to("ts", MINUTE).alias("minute_start"))
        .agg(F.avg("value").alias("value"))
    )


def compute_baselines(signals: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Compute the median (`normal`) and `spread` per consumer and signal.

    Both use percentiles for robustness to outliers. `spread` is null for signals with fewer than
    `min_minutes` minutes of data.
    """
    p10, median, p90 = (
        F.percentile_approx("value", [0.1, 0.5, 0.9])[i] for i in range(3)
    )
    spread = F.greatest(
        (p90 - p10) / _NORMAL_INTERDECILE_RANGE, _lookup_by_signal(_MIN_SPREAD)
    )
    return signals.groupBy("consumer", "signal").agg(
        median.alias("normal"),
        F.when(F.count("*") >= min_minutes, spread).alias("spread"),
    )


def detect_anomalous_periods(
    signals: DataFrame,
    baselines: DataFrame,
    z_threshold: float = 4,
    max_gap: timedelta = 2 * MINUTE,
) -> DataFrame:
    """Find runs of minutes in which a signal's absolute robust z-score is at least `z_threshold`.

    `missed_by_thresholds` marks periods that no static threshold would have flagged. Signals with
    a null spread are not assumed healthy: their minutes are reported as `unjudged` with no score.
    """
    z_score = (F.col("value") - F.col("normal")) / F.col("spread")
    when_unscored = F.when(z_score.isNull(), "unjudged")
    scored = signals.join(baselines, ["consumer", "signal"]).withColumns(
        {
            "direction": when_unscored.when(z_score >= z_threshold, "high").when(
                z_score <= -z_threshold, "low"
            ),
            "worst": F.struct(F.abs(z_score).alias("score"), "value", "normal"),
            "is_over_limit": F.coalesce(
                F.col("value") >= _lookup_by_signal(_STATIC_THRESHOLDS), F.lit(False)
            ),
        }
    )
    periods = Series.over_time(["consumer", "signal"], "minute_start", DAY).runs(
        scored,
        "direction",
        {"worst": F.max, "is_over_limit": F.max},
        apart=lambda prev, curr: curr["minute_start"] - prev["minute_start"] > max_gap,
    )
    return periods.filter(F.col("direction").isNotNull()).select(
        "consumer",
        "signal",
        F.col("first.minute_start").alias("period_start"),
        (F.col("last.minute_start") + F.lit(MINUTE)).alias("period_end"),
        F.col("n_rows").alias("n_minutes"),
        "direction",
        F.col("worst.value").alias("worst_value"),
        F.col("worst.normal").alias("normal_value"),
        F.col("worst.score").alias("score"),
        (~F.col("is_over_limit")).alias("missed_by_thresholds"),
    )


def _lookup_by_signal(values: dict[str, float]) -> Column:
    lookup_map = F.create_map(
        *(F.lit(item) for pair in values.items() for item in pair)
    )
    return F.try_element_at(lookup_map, F.col("signal"))
