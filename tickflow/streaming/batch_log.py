"""A log of micro-batch metrics: duration, plus record counts and end offsets per partition.

Spark reports per-partition offsets only for Kafka sources, and record counts can't be derived from
offsets that have gaps. This log counts the records directly, regardless of the source.
"""

from __future__ import annotations

import time
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tickflow.schemas import BIGINT, DOUBLE, RECORD_KEY, TIME, TableSpec, build_schema
from tickflow.sources.tables import ParquetTable
from tickflow.sources.workspace import Workspace
from tickflow.streaming.runtime import BatchHandler, StreamRun

BATCH_LOG = TableSpec(
    "batch_log",
    build_schema(
        batch_id=BIGINT,
        started_at=TIME,
        duration_ms=BIGINT,
        rows_per_second=DOUBLE,
        partitions=ArrayType(
            build_schema(kafka_partition=BIGINT, n_records=BIGINT, end_offset=BIGINT)
        ),
    ),
    ("batch_id",),
)

_IS_OFFSET_ROW = "_is_tally"


def with_offset_rows(results: DataFrame, records: DataFrame) -> DataFrame:
    """Union a stream's results with the partition and offset of every source record.

    Deduplication drops duplicate and malformed records before the sink, so the offset rows bypass
    it, at the cost of reading the source twice.
    """
    offsets = records.select(*RECORD_KEY, F.lit(True).alias(_IS_OFFSET_ROW))
    flagged = results.withColumn(_IS_OFFSET_ROW, F.lit(False))
    return flagged.unionByName(offsets, allowMissingColumns=True)


def with_batch_logging(
    handler: BatchHandler, log: ParquetTable, run: StreamRun
) -> BatchHandler:
    """Wrap `handler` to log each batch of a `with_offset_rows` stream and forward only the results.

    A batch that is replayed after a restart keeps its original log entry.
    """
    may_be_replay = not run.stopped_cleanly(log.spark)

    def handle_and_log(batch: DataFrame, batch_id: int) -> None:
        nonlocal may_be_replay
        started_at, timer_start = datetime.now(UTC), time.perf_counter()
        with Workspace(log.spark, "batch") as scratch:
            df = scratch.keep(batch)
            handler(df.filter(~F.col(_IS_OFFSET_ROW)).drop(_IS_OFFSET_ROW), batch_id)
            duration_sec = time.perf_counter() - timer_start
            if (
                not may_be_replay
                or log.read().filter(F.col("batch_id") == batch_id).isEmpty()
            ):
                log.append(
                    _build_log_entry(
                        df.filter(_IS_OFFSET_ROW), batch_id, started_at, duration_sec
                    )
                )
        may_be_replay = False

    return handle_and_log


def _build_log_entry(
    offsets: DataFrame, batch_id: int, started_at: datetime, duration_sec: float
) -> DataFrame:
    partition_stats = offsets.groupBy("kafka_partition").agg(
        F.count("*").alias("n_records"), (F.max("kafka_offset") + 1).alias("end_offset")
    )
    return partition_stats.agg(
        F.lit(batch_id).alias("batch_id"),
        F.lit(started_at).alias("started_at"),
        F.lit(round(duration_sec * 1000)).alias("duration_ms"),
        (F.coalesce(F.sum("n_records"), F.lit(0)) / duration_sec).alias(
            "rows_per_second"
        ),
        F.sort_array(F.collect_list(F.struct(*partition_stats.columns))).alias(
            "partitions"
        ),
    )


def summarize_partitions(log: DataFrame) -> DataFrame:
    """Return the record count, end offset and batch count for each topic partition."""
    return (
        log.select(F.inline("partitions"))
        .groupBy("kafka_partition")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.max("end_offset").alias("end_offset"),
            F.count("*").alias("n_batches"),
        )
    )
