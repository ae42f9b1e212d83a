"""Record Spark streaming progress reports in a table that the health operators can query."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Condition
from uuid import UUID

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)
from pyspark.sql.types import ArrayType, MapType

from tickflow.jobs.rebuild import record_gauges
from tickflow.schemas import BIGINT, DOUBLE, OFFSETS, TEXT, TIME, build_schema
from tickflow.sources.tables import ParquetTable
from tickflow.streaming.runtime import StreamRun

_DRAIN_TIMEOUT_SECONDS = 60

# Fields of Spark's progress JSON that are stored in `STREAM_PROGRESS`. Offsets are read as strings
# first because their schema depends on the source type.
_OFFSET_FIELDS = {
    "startOffset": "start_offset",
    "endOffset": "end_offset",
    "latestOffset": "latest_offset",
}
_PROGRESS_JSON_SCHEMA = build_schema(
    runId=TEXT,
    batchId=BIGINT,
    timestamp=TIME,
    numInputRows=BIGINT,
    inputRowsPerSecond=DOUBLE,
    processedRowsPerSecond=DOUBLE,
    durationMs=MapType(TEXT, BIGINT),
    sources=ArrayType(build_schema(**dict.fromkeys(_OFFSET_FIELDS, TEXT))),
)


def parse_progress_reports(
    spark: SparkSession, consumer: str, reports: Sequence[str]
) -> DataFrame:
    """Parse Spark's JSON progress reports into `STREAM_PROGRESS` rows for the health operators.

    Only a Kafka source reports offsets by topic and partition; other sources get null offsets.
    """
    json_col = F.explode(F.lit(list(reports)).cast("array<string>")).alias("text")
    parsed_df = (
        spark.range(1)
        .select(json_col)
        .select(F.from_json("text", _PROGRESS_JSON_SCHEMA).alias("p"))
    )
    return parsed_df.select(
        F.lit(consumer).alias("consumer"),
        F.col("p.runId").alias("run_uuid"),
        F.col("p.batchId").alias("batch_id"),
        F.col("p.timestamp").alias("batch_time"),
        F.col("p.numInputRows").alias("num_input_rows"),
        F.col("p.inputRowsPerSecond").alias("input_rows_per_second"),
        F.col("p.processedRowsPerSecond").alias("processed_rows_per_second"),
        F.col("p.durationMs").alias("duration_ms"),
        F.transform("p.sources", _parse_offsets).alias("sources"),
    )


def _parse_offsets(source: Column) -> Column:
    def parse_offset_field(field: str) -> Column:
        return F.try_variant_get(
            F.try_parse_json(source[field]), "$", OFFSETS.simpleString()
        )

    return F.struct(
        *(
            parse_offset_field(field).alias(name)
            for field, name in _OFFSET_FIELDS.items()
        )
    )


def progress_log(
    spark: SparkSession, consumer: str, query: StreamingQuery
) -> DataFrame:
    """Return the progress reports for a query's recent micro-batches."""
    return parse_progress_reports(
        spark, consumer, [report.json for report in query.recentProgress]
    )


def start_gauges(
    progress_df: DataFrame, gauges: ParquetTable, run: StreamRun
) -> StreamingQuery:
    """Start a query that writes deduplicated gauge samples from a `STREAM_PROGRESS` stream."""
    gauges.create()
    return run.start(progress_df, lambda batch_df, _: record_gauges(batch_df, gauges))


class _ProgressListener(StreamingQueryListener):
    def __init__(self, table: ParquetTable, consumer: str):
        self._table = table.create()
        self._consumer = consumer
        self._running: set[UUID] = set()
        self._changed = Condition()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        with self._changed:
            self._running.add(event.runId)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        table = self._table
        table.append(
            parse_progress_reports(table.spark, self._consumer, [event.progress.json])
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._changed:
            self._running.discard(event.runId)
            self._changed.notify_all()

    def drain(self) -> None:
        """Wait for each query's termination event, which follows its last progress report."""
        with self._changed:
            self._changed.wait_for(lambda: not self._running, _DRAIN_TIMEOUT_SECONDS)


@contextmanager
def recording_progress(table: ParquetTable, consumer: str) -> Iterator[None]:
    """Append progress reports from queries run in this context to a `STREAM_PROGRESS` table."""
    listener = _ProgressListener(table, consumer)
    table.spark.streams.addListener(listener)
    try:
        yield
        listener.drain()
    finally:
        table.spark.streams.removeListener(listener)
