"""Streaming ingestion from the topic into the data lake and the bronze table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow.config import WATERMARK_DELAY
from tickflow.operators.records import flatten_ticks
from tickflow.schemas import RECORD_KEY
from tickflow.sources.catalog import CatalogTable
from tickflow.sources.heartbeats import get_heartbeats_table, record_heartbeats
from tickflow.sources.tables import ParquetTable
from tickflow.streaming.batch_log import with_batch_logging, with_offset_rows
from tickflow.streaming.runtime import BatchHandler, StreamRun, format_interval

# Number of buckets that duplicates of one message are spread across before the final deduplication.
NUM_SALT_BUCKETS = 256

# By default Spark applies a watermark one batch late, and runs an empty batch to catch up. With
# these settings each batch uses the watermark of all prior batches, so empty ones aren't needed.
_EAGER_WATERMARK_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

_WATERMARK = "_watermark"
_SALTED_KEY = ["event_id", "_salt"]


def with_watermark(ticks: DataFrame, delay: timedelta = WATERMARK_DELAY) -> DataFrame:
    """Add a watermark so stateful operators drop ticks `delay` or more behind the latest event."""
    # The initial watermark is the epoch, so clamp older events to avoid dropping them immediately.
    time = F.col("event_time")
    after_epoch = F.timestamp_millis(F.lit(1))
    clamped = ticks.withColumn(
        _WATERMARK, F.when(time < after_epoch, after_epoch).otherwise(time)
    )
    return clamped.withWatermark(_WATERMARK, format_interval(delay))


def dedup_deliveries(ticks: DataFrame, delay: timedelta = WATERMARK_DELAY) -> DataFrame:
    """Deduplicate by `event_id` across micro-batches, dropping null IDs and late ticks.

    IDs stay in state indefinitely, since a duplicate may have a later or null event time.
    """
    return _dedup_by_event_id(with_watermark(ticks, delay))


def dedup_without_watermark(ticks: DataFrame) -> DataFrame:
    """Deduplicate by `event_id`, dropping null IDs but keeping late ticks."""
    # A processing-time watermark never marks a row as late; it only expires the salted state.
    timestamped = ticks.withColumn(_WATERMARK, F.current_timestamp())
    return _dedup_by_event_id(
        timestamped.withWatermark(_WATERMARK, format_interval(WATERMARK_DELAY))
    )


def _dedup_by_event_id(watermarked: DataFrame) -> DataFrame:
    """Deduplicate by salted key within the watermark, then by `event_id` with unbounded state.

    Streaming deduplication has no map-side combine, so without the salted stage a burst of
    duplicates of one message would be shuffled to a single task.
    """
    pre_deduped = (
        _add_salt(watermarked)
        .dropDuplicatesWithinWatermark(_SALTED_KEY)
        .drop("_salt", _WATERMARK)
    )
    return pre_deduped.filter(F.col("event_id").isNotNull()).dropDuplicates(
        ["event_id"]
    )


def _add_salt(ticks: DataFrame) -> DataFrame:
    record_hash = F.hash("kafka_timestamp", *RECORD_KEY)
    return ticks.withColumn("_salt", F.pmod(record_hash, F.lit(NUM_SALT_BUCKETS)))


def append_new_ticks(ticks: DataFrame, lake: ParquetTable) -> None:
    """Append ticks whose `event_id` isn't already in the lake partitions being written to."""
    if lake.partitions():
        existing = lake.read(lake.count_by_partition(ticks)).join(
            ticks, "event_id", "semi"
        )
        ticks = ticks.join(existing, "event_id", "left_anti")
    lake.append(ticks)


def make_lake_writer(
    lake: ParquetTable, run: StreamRun, n_writers: int | None = None
) -> BatchHandler:
    """Return a handler that appends each batch to the lake exactly once and records heartbeats.

    Spark's built-in file sink would tie the lake to a metadata log of file names, which compaction
    and retention would break, so batches are appended as plain Parquet. Only the first batch after
    a failure or from a new checkpoint can be a replay, and it is deduplicated against the lake.

    Args:
        n_writers: Number of write tasks per batch, and therefore of files per daily partition.
    """
    may_be_replay = not run.stopped_cleanly(lake.spark)

    def write_batch(ticks: DataFrame, _: int) -> None:
        nonlocal may_be_replay
        if n_writers is not None:
            ticks = ticks.repartition(n_writers, "event_id")
        ticks.persist()
        try:
            if may_be_replay:
                append_new_ticks(ticks, lake)
            else:
                lake.append(ticks)
            record_heartbeats(ticks, get_heartbeats_table(lake))
        finally:
            ticks.unpersist()
        may_be_replay = False

    return write_batch


def start_ingest(
    records: DataFrame,
    lake: ParquetTable,
    run: StreamRun,
    delay: timedelta = WATERMARK_DELAY,
    n_writers: int | None = None,
    log: ParquetTable | None = None,
) -> StreamingQuery:
    """Parse topic records, deduplicate them and append them to the lake.

    Args:
        log: Optional `BATCH_LOG` table in which each micro-batch records what it read.
    """
    ticks = dedup_deliveries(flatten_ticks(records, lake.spec.schema), delay)
    handler = make_lake_writer(lake.create(), run, n_writers)
    if log is not None:
        ticks = with_offset_rows(ticks, records)
        handler = with_batch_logging(handler, log.create(), run)
    return run.start(ticks, handler, settings=_EAGER_WATERMARK_SETTINGS)


def start_bronze_upsert(
    records: DataFrame, bronze: ParquetTable | CatalogTable, run: StreamRun
) -> StreamingQuery:
    """Upsert deduplicated ticks into the bronze table by `event_id`, including late arrivals."""
    bronze.create()
    ticks = dedup_without_watermark(flatten_ticks(records))
    return run.start(
        ticks, lambda batch, _: bronze.merge(batch), settings=_EAGER_WATERMARK_SETTINGS
    )
