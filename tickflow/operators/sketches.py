"""Approximate traffic statistics computed from mergeable, bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.times import DAY, HOUR, event_date, floor_to
from tickflow.operators.keyed import has_key
from tickflow.schemas import OBSERVATION_KEY

_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
_DISTINCT_COUNT_KEYS = {
    "deliveries": ("event_id",),
    "observations": OBSERVATION_KEY,
    "assets": ("id",),
}


def estimate_delay_quantiles(ticks: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Estimate p50, p95 and p99 latency from quote update to Kafka, per producer and overall.

    Each quantile is an observed delay, with a rank error of at most about `n_rows / accuracy`.
    """
    delay = F.unix_millis("kafka_timestamp") - F.unix_millis("event_time")
    delays = ticks.filter(F.col("event_time").isNotNull()).select(
        "producer_id", delay.alias("ms")
    )
    quantiles = F.percentile_approx("ms", list(_QUANTILES.values()), accuracy)
    agg_exprs = [
        F.count("*").alias("n_rows"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        F.max("ms").alias("max_ms"),
    ]
    by_producer = (
        delays.filter(has_key(["producer_id"])).groupBy("producer_id").agg(*agg_exprs)
    )
    overall = delays.agg(
        F.lit("all").alias("scope"), F.lit("").alias("producer_id"), *agg_exprs
    )
    return overall.unionByName(by_producer.withColumn("scope", F.lit("producer")))


def hourly_summaries(ticks: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Compute the row count and HyperLogLog sketches for each hour of `kafka_timestamp`.

    With 2^14 buckets, a sketch uses at most 16 KB and has a standard error of 0.8 percent.
    """

    def build_sketch(columns: tuple[str, ...]) -> Column:
        # Hash first to support composite keys and to count empty strings, which HLL skips.
        return F.hll_sketch_agg(
            F.when(has_key(columns), F.xxhash64(*columns)), lg_config_k
        )

    return ticks.groupBy(floor_to("kafka_timestamp", HOUR).alias("hour_start")).agg(
        F.count("*").alias("n_rows"),
        *(
            build_sketch(columns).alias(name)
            for name, columns in _DISTINCT_COUNT_KEYS.items()
        ),
    )


def roll_up_summaries(summaries: DataFrame) -> DataFrame:
    """Estimate hourly, daily and overall distinct counts by merging the hourly sketches."""
    grain = F.get(F.lit(["hour", "day", "all"]), F.grouping("day") + F.grouping("hour"))
    return (
        summaries.withColumns(
            {"day": floor_to("hour_start", DAY), "hour": F.col("hour_start")}
        )
        .rollup("day", "hour")
        .agg(
            grain.alias("grain"),
            F.coalesce("hour", "day", F.min("hour_start")).alias("period_start"),
            F.sum("n_rows").alias("n_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in _DISTINCT_COUNT_KEYS
            ),
        )
        .drop("day", "hour")
    )


def find_heavy_hitters(
    ticks: DataFrame, min_share: float = 0.01, tolerance: float = 0.001
) -> DataFrame:
    """Find assets with at least `min_share` of a day's rows, using a daily frequent-items sketch.

    The count error is at most `tolerance` times the day's row count. Every asset that reaches
    `min_share` is returned, and none whose share is below `min_share - 2 * tolerance`.
    """
    threshold = min_share - tolerance
    max_items_tracked = math.ceil(4 / tolerance)
    top_k = F.expr(
        f"approx_top_k(id, {math.ceil(1 / (threshold - tolerance))}, {max_items_tracked})"
    )
    return (
        ticks.filter(F.col("id").isNotNull())
        .groupBy(event_date("kafka_timestamp").alias("log_date"))
        .agg(F.count("*").alias("day_rows"), top_k.alias("leaders"))
        .select("log_date", F.inline("leaders").alias("id", "est_rows"), "day_rows")
        .filter(F.col("est_rows") >= F.col("day_rows") * threshold)
    )
