"""Deduplicate data lake deliveries into observations and classify freshness at processing time.

`event_id` identifies a delivery and `(id, event_time)` identifies an observation. An observation
is delivered repeatedly when several producers watch an asset or a quote is unchanged between polls.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.config import DELIVERY_ORDER, FRESH_SEC, LATE_SEC, LOOKBACK
from tickflow.functions.levels import freshness
from tickflow.functions.numbers import is_positive_finite
from tickflow.functions.times import event_date, whole_seconds_between
from tickflow.operators.keyed import first_per_key, has_key
from tickflow.schemas import OBSERVATION_KEY


def filter_recent(
    ticks: DataFrame, as_of: datetime, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Keep ticks at or after `as_of - lookback`, including future-dated ones.

    Also filters on `event_date`, if present, to enable partition pruning.
    """
    cutoff = F.lit(as_of - lookback)
    recent = ticks.filter(F.col("event_time") >= cutoff)
    if "event_date" not in ticks.columns:
        return recent
    return recent.filter(
        (F.col("event_date") >= event_date(cutoff)) | F.col("event_date").isNull()
    )


def filter_logged_as_of(ticks: DataFrame, as_of: datetime) -> DataFrame:
    """Keep ticks logged to Kafka by `as_of`, giving a point-in-time view for a past run."""
    return ticks.filter(F.col("kafka_timestamp") <= F.lit(as_of))


def clean_ticks(ticks: DataFrame) -> DataFrame:
    """Drop ticks with a null key and rename `current_price` to `price`. Null prices are kept."""
    return ticks.filter(has_key(OBSERVATION_KEY)).withColumnRenamed(
        "current_price", "price"
    )


def dedup_observations(
    ticks: DataFrame, order: Sequence[str] = DELIVERY_ORDER
) -> DataFrame:
    """Return one row per observation, keeping the first delivery by `order`."""
    # Sort by event_time first: it is nearly unique, which avoids most string comparisons.
    return first_per_key(clean_ticks(ticks), ["event_time", "id"], order)


def get_priced_observations(ticks: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the key, `price` and `extra_cols` of observations with a positive finite price."""
    priced = dedup_observations(ticks).filter(is_positive_finite("price"))
    return priced.select(*OBSERVATION_KEY, "price", *extra_cols)


def add_run_metadata(observations: DataFrame, as_of: datetime) -> DataFrame:
    """Add the processing time, run id, and seconds since `event_time` and `producer_time`."""
    processing_time = F.lit(as_of)
    return observations.withColumns(
        {
            "processing_time": processing_time,
            "run_id": F.unix_seconds(processing_time),
            "lateness_sec": whole_seconds_between(processing_time, "event_time"),
            "ingestion_delay_sec": whole_seconds_between(
                processing_time, "producer_time"
            ),
        }
    )


def classify_freshness(
    observations: DataFrame, fresh_sec: int = FRESH_SEC, late_sec: int = LATE_SEC
) -> DataFrame:
    """Add `data_status` based on `lateness_sec`."""
    return observations.withColumn(
        "data_status", freshness(F.col("lateness_sec"), fresh_sec, late_sec)
    )


def drop_too_late(classified: DataFrame) -> DataFrame:
    """Drop observations classified as `too_late`, keeping fresh and late ones."""
    return classified.filter(F.col("data_status") != "too_late")
