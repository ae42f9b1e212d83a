"""Streaming jobs that update serving tables directly from ticks."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from tickflow.config import LATE_SEC
from tickflow.functions.numbers import is_positive_finite
from tickflow.functions.times import MINUTE, floor_to, whole_seconds_between
from tickflow.operators.indicators import (
    required_history_rows,
    compute_latest_indicators,
    get_latest_per_key,
)
from tickflow.operators.observations import clean_ticks, dedup_observations
from tickflow.schemas import (
    BIGINT,
    DOUBLE,
    LATEST,
    RECORD_KEY,
    TEXT,
    TIME,
    TableSpec,
    build_schema,
)
from tickflow.session import run_concurrently
from tickflow.sources.store import ServingTable
from tickflow.sources.tables import ParquetTable
from tickflow.sources.workspace import Workspace
from tickflow.streaming.runtime import StreamRun

CANDLES = TableSpec(
    "candles",
    build_schema(
        id=TEXT,
        minute_start=TIME,
        **dict.fromkeys(
            ("open_price", "high_price", "low_price", "close_price"), DOUBLE
        ),
        first_time=TIME,
        last_time=TIME,
    ),
    ("id", "minute_start"),
    partition_column="event_hour",
    time_column="minute_start",
    is_hourly=True,
)

_OBSERVATION_SCHEMA = build_schema(
    event_time=TIME,
    symbol=TEXT,
    price=DOUBLE,
    producer_time=TIME,
    event_id=TEXT,
    kafka_partition=BIGINT,
    kafka_offset=BIGINT,
)
# Each asset's latest observations, partitioned by the date of the most recent one. Inactive assets
# stay in older partitions, outside those that batches keep rewriting.
SERIES_TAILS = TableSpec(
    "series_tails",
    build_schema(
        id=TEXT, newest_time=TIME, observations=ArrayType(_OBSERVATION_SCHEMA)
    ),
    ("id",),
    partition_column="event_date",
    time_column="newest_time",
)


def start_latest_indicators(
    ticks: DataFrame, latest: ParquetTable, run: StreamRun
) -> StreamingQuery:
    """Maintain a snapshot of each asset's latest price and indicators.

    The indicators need an asset's latest eleven observations, so only those are kept in state. An
    older one can never re-enter that window, so the result is unaffected by arrival order or
    replayed batches. Each batch recomputes only the assets that it has ticks for.
    """
    spark = ticks.sparkSession
    state = ParquetTable(
        spark, f"{run.checkpoint}/{SERIES_TAILS.name}", SERIES_TAILS
    ).create()
    state.restore_interrupted()

    def process_batch(batch: DataFrame, _: int) -> None:
        previous_state = state.read().join(batch.select("id").distinct(), "id", "semi")
        observations = previous_state.select(
            "id", F.inline("observations")
        ).unionByName(batch)
        with Workspace(spark, "latest") as scratch:
            recent = scratch.keep(
                get_latest_per_key(
                    dedup_observations(observations), n=required_history_rows() + 1
                )
            )
            new_state = recent.groupBy("id").agg(
                F.max("event_time").alias("newest_time"),
                F.collect_list(F.struct(*_OBSERVATION_SCHEMA.names)).alias(
                    "observations"
                ),
            )
            snapshot = compute_latest_indicators(recent).select(LATEST.columns)
            run_concurrently(
                spark,
                [partial(state.merge, new_state), partial(latest.merge, snapshot)],
            )

    return run.start(
        clean_ticks(ticks).select("id", *_OBSERVATION_SCHEMA.names), process_batch
    )


def combine_candles(candles: DataFrame) -> DataFrame:
    """Aggregate candles into one per asset and minute. Duplicates don't affect the result."""
    return candles.groupBy("minute_start", "id").agg(
        F.min(F.struct("first_time", "open_price"))["open_price"].alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max(F.struct("last_time", "close_price"))["close_price"].alias("close_price"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )


def start_candles(
    ticks: DataFrame, candles: ParquetTable, run: StreamRun, width: timedelta = MINUTE
) -> StreamingQuery:
    """Maintain OHLC candles (one minute by default), updating them however late a tick arrives.

    The table is the only state: each batch's candles are merged with the existing ones, and only
    the hourly partitions that the batch has ticks for are rewritten.
    """
    price, time = F.col("price"), F.col("event_time")
    tick_candles = (
        clean_ticks(ticks)
        .filter(is_positive_finite("price"))
        .select(
            "id",
            floor_to(time, width).alias("minute_start"),
            *(
                price.alias(f"{prefix}_price")
                for prefix in ("open", "high", "low", "close")
            ),
            time.alias("first_time"),
            time.alias("last_time"),
        )
    )
    candles.create()
    return run.start(
        tick_candles,
        lambda batch, _: candles.merge(combine_candles(batch), combine_candles),
    )


def start_event_history(
    ticks: DataFrame, events: ServingTable, run: StreamRun, late_sec: int = LATE_SEC
) -> StreamingQuery:
    """Insert each new observation once, using the first record that arrives within `late_sec`."""
    is_on_time = whole_seconds_between("kafka_timestamp", "event_time") <= late_sec
    on_time_ticks = clean_ticks(ticks).filter(is_on_time)
    observations = on_time_ticks.withColumnRenamed("kafka_timestamp", "ingestion_time")
    return run.start(
        observations,
        lambda batch, _: events.insert_new(batch, ["ingestion_time", *RECORD_KEY]),
    )
