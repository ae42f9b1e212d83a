"""Topic and lake audits: liveness, duplicates, gaps, data loss and reconciliation with serving."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.config import FRESH_SEC, RUN_INTERVAL, TRIGGER_INTERVAL
from tickflow.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    event_date,
    floor_multiple,
    floor_to,
    duration_micros,
    seconds_between,
    whole_seconds_between,
)
from tickflow.operators.observations import clean_ticks, filter_logged_as_of
from tickflow.operators.percentiles import compute_group_percentile
from tickflow.operators.series import Series, asset_series, before
from tickflow.schemas import MESSAGE_FIELDS, OBSERVATION_KEY, RECORD_KEY


def source_liveness(
    ticks: DataFrame, as_of: datetime, idle_timeout: timedelta = RUN_INTERVAL
) -> DataFrame:
    """Return the last-seen time and liveness status of each producer and topic partition."""
    producer_partitions = (
        filter_logged_as_of(ticks, as_of)
        .groupBy("producer_id", "kafka_partition")
        .agg(
            F.max("kafka_timestamp").alias("last_seen"),
            F.count_distinct("kafka_offset").alias("n_records"),
        )
    )
    sources = producer_partitions.select(
        "last_seen",
        "n_records",
        F.col("producer_id").alias("producer"),
        F.col("kafka_partition").cast("string").alias("partition"),
    ).unpivot(["last_seen", "n_records"], None, "kind", "source")
    idle_sec = whole_seconds_between(F.lit(as_of), F.max("last_seen"))
    return (
        sources.filter(F.col("source").isNotNull())
        .groupBy("kind", "source")
        .agg(
            F.max("last_seen").alias("last_seen"),
            idle_sec.alias("silence_sec"),
            (idle_sec <= idle_timeout // SECOND).alias("is_live"),
            F.sum("n_records").alias("n_records"),
        )
    )


def measure_clock_skew(ticks: DataFrame) -> DataFrame:
    """Compute each producer's daily median latency from `producer_time` to `kafka_timestamp`.

    A record cannot be logged before it is sent, so a negative median means the producer's clock
    runs ahead. The delays served for that producer are then understated by at least that amount.
    """
    transit_ms = F.col("transit_ms")
    records = ticks.dropna(subset=["producer_id", "producer_time"]).select(
        *RECORD_KEY,
        "producer_id",
        event_date("kafka_timestamp").alias("log_date"),
        (F.unix_millis("kafka_timestamp") - F.unix_millis("producer_time")).alias(
            "transit_ms"
        ),
    )
    group_keys = ["producer_id", "log_date"]
    extra_aggs = {"n_early": F.count_if(transit_ms < 0)}
    return compute_group_percentile(
        records.distinct(), group_keys, transit_ms, 50, extra_aggs
    ).select(
        *group_keys,
        F.col("n_values").alias("n_records"),
        "n_early",
        F.col("percentile").alias("median_transit_ms"),
        (F.col("percentile") < 0).alias("runs_ahead"),
    )


def find_id_variants(ticks: DataFrame) -> DataFrame:
    """Find ids that differ from a more common id only in case or surrounding spaces.

    Ids are matched exactly everywhere, so a variant's ticks are missing from its asset's series.
    """
    id_stats = (
        ticks.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count("*").alias("n_rows"), F.max("kafka_timestamp").alias("last_logged")
        )
    )
    variant_window = Window.partitionBy(F.lower(F.trim("id"))).orderBy(
        F.desc("n_rows"), "id"
    )
    canonical_id = F.first("id").over(variant_window).alias("usual_id")
    return id_stats.select("id", canonical_id, "n_rows", "last_logged").filter(
        "id <> usual_id"
    )


def duplicate_storms(ticks: DataFrame) -> DataFrame:
    """Find duplicated observations, with distinct counts that identify the cause.

    More rows than records indicates a replay into the lake. More records than deliveries indicates
    transport retries. Multiple deliveries mean the quote was polled again or by several producers.
    """
    valid_ticks = clean_ticks(ticks)
    duplicate_keys = (
        valid_ticks.groupBy(*OBSERVATION_KEY).count().filter(F.col("count") > 1)
    )
    # Multiple distinct counts multiply the shuffled rows, so filter to duplicate keys first.
    return (
        valid_ticks.join(duplicate_keys, list(OBSERVATION_KEY), "left_semi")
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(*RECORD_KEY).alias("n_records"),
            F.count_distinct("event_id").alias("n_deliveries"),
            F.count_distinct("producer_id").alias("n_producers"),
            F.count_distinct("price").alias("n_prices"),
            F.min("kafka_timestamp").alias("first_logged"),
            F.max("kafka_timestamp").alias("last_logged"),
        )
    )


def find_offset_gaps(records: DataFrame, offsets_per_slice: int = 1 << 16) -> DataFrame:
    """Find missing offset ranges between consecutive records in each Kafka partition."""
    offset = F.col("kafka_offset")
    offset_series = Series(
        ["kafka_partition"], ["kafka_offset"], floor_multiple(offset, offsets_per_slice)
    )
    with_next_offset = offset_series.windowed(
        records.select(*RECORD_KEY, "kafka_timestamp"),
        lambda window: {
            "next_offset": F.lead(offset).over(window),
            "logged_after": F.lead("kafka_timestamp").over(window),
        },
        ahead=1,
    )
    last_missing = F.col("next_offset") - 1
    return with_next_offset.filter(last_missing > offset).select(
        "kafka_partition",
        (offset + 1).alias("first_missing"),
        last_missing.alias("last_missing"),
        (last_missing - offset).alias("n_missing"),
        F.col("kafka_timestamp").alias("logged_before"),
        "logged_after",
    )


def find_tick_gaps(ticks: DataFrame, max_gap_sec: int = FRESH_SEC) -> DataFrame:
    """Find gaps longer than `max_gap_sec` in each asset's series and classify their cause.

    If the last quote before a gap was still being sent more than `max_gap_sec` into it, the quote
    was frozen at the provider. Otherwise, no producer was polling.
    """
    observations = (
        clean_ticks(ticks)
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.count_distinct("event_id").alias("n_deliveries"),
            F.max("producer_time").alias("last_sent"),
        )
    )
    with_gap_end = asset_series().windowed(
        observations,
        lambda window: {"gap_end": F.lead("event_time").over(window)},
        ahead=1,
    )
    was_frozen = seconds_between("last_sent", "event_time") > max_gap_sec
    return with_gap_end.select(
        "id",
        F.col("event_time").alias("gap_start"),
        "gap_end",
        seconds_between("gap_end", "event_time").alias("gap_sec"),
        F.greatest(F.col("n_deliveries") - 1, F.lit(0)).alias("n_repolls"),
        F.when(was_frozen, "frozen_quote").otherwise("feed_silent").alias("cause"),
    ).filter(F.col("gap_sec") > max_gap_sec)


def watermark_loss(
    ticks: DataFrame,
    delays_min: Sequence[int] = (1, 2, 5, 10, 20, 60),
    trigger_interval: timedelta = TRIGGER_INTERVAL,
) -> DataFrame:
    """Count the records each watermark delay would drop per day, and the assets affected.

    As with a watermark, lateness is relative to the maximum event time of all earlier micro-batches.
    """
    batched_ticks = ticks.withColumn(
        "batch", floor_to("kafka_timestamp", trigger_interval)
    )
    batch_series = Series.over_time([], "batch", DAY)
    batches = batch_series.sliced(
        batched_ticks.groupBy("batch").agg(F.max("event_time").alias("newest"))
    )
    max_event_times = batch_series.with_carry(
        batches.withColumn(
            "today", F.max("newest").over(before(batch_series.within_slice))
        ),
        {"newest": F.max("newest")},
        {"earlier": F.max("newest").over(before(batch_series.across_slices))},
    ).select("batch", F.greatest("today", "earlier").alias("front"))

    lateness = F.unix_micros("front") - F.unix_micros("event_time")
    loss_cols = {delay: f"lost_{delay}" for delay in delays_min}
    asset_counts = (
        batched_ticks.select(*RECORD_KEY, "batch", *OBSERVATION_KEY)
        .distinct()
        .join(max_event_times, "batch")
        .groupBy(event_date("batch").alias("log_date"), "id")
        .agg(
            F.count("*").alias("n_records"),
            *(
                F.count_if(lateness >= duration_micros(delay * MINUTE)).alias(
                    loss_cols[delay]
                )
                for delay in loss_cols
            ),
        )
    )
    loss_structs = (
        F.struct(F.lit(delay).alias("limit_min"), F.col(name).alias("n_lost"))
        for delay, name in loss_cols.items()
    )
    return (
        asset_counts.select("*", F.inline(F.array(*loss_structs)))
        .groupBy("limit_min", "log_date")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.sum("n_lost").alias("n_lost"),
            F.count_if(F.col("id").isNotNull() & (F.col("n_lost") > 0)).alias(
                "n_assets_hit"
            ),
        )
    )


def reconcile(ticks: DataFrame, events: DataFrame) -> DataFrame:
    """Count lake-only, served-only, matched and price-mismatched observations per asset and day.

    A served price matches if any delivery of that observation in the lake has the same price. Uses
    a union and aggregations instead of a join, so duplicates are combined before the shuffle.
    """
    quote_cols = (*OBSERVATION_KEY, "price")
    combined = (
        clean_ticks(ticks)
        .select(*quote_cols, F.lit(True).alias("from_lake"))
        .unionByName(events.select(*quote_cols, F.lit(False).alias("from_lake")))
    )
    in_lake = F.col("in_lake")
    is_served = F.col("is_served")
    observations = (
        combined.groupBy(*quote_cols)
        .agg(
            F.max("from_lake").alias("in_lake"),
            (~F.min("from_lake")).alias("is_served"),
        )
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.max(in_lake).alias("in_lake"),
            F.max(is_served).alias("is_served"),
            F.max(in_lake & is_served).alias("agrees"),
        )
    )
    return observations.groupBy(event_date("event_time").alias("event_date"), "id").agg(
        F.count_if(~is_served).alias("lake_only"),
        F.count_if(~in_lake).alias("served_only"),
        F.count_if("agrees").alias("matched"),
        F.count_if(in_lake & is_served & ~F.col("agrees")).alias("price_differs"),
    )


def merge_changes(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Classify each bronze upsert as inserted, updated or unchanged, with old/new price and date."""
    existing = target.select("event_id", F.struct(*MESSAGE_FIELDS).alias("old"))
    is_unchanged = reduce(
        and_, (F.col(name).eqNullSafe(F.col("old")[name]) for name in MESSAGE_FIELDS)
    )
    action = F.when(F.col("old").isNull(), "inserted").when(is_unchanged, "unchanged")
    return updates.join(existing, "event_id", "left").select(
        "event_id",
        action.otherwise("updated").alias("action"),
        F.col("old.current_price").alias("old_price"),
        F.col("current_price").alias("new_price"),
        event_date("old.event_time").alias("old_date"),
        event_date("event_time").alias("new_date"),
    )
