"""Upstream jobs that publish polled quotes and validate topic records."""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.operators.polls import failed_polls, build_tick_messages
from tickflow.operators.records import check_messages
from tickflow.schemas import (
    BIGINT,
    INT,
    RAW_TICKS,
    RECORD_KEY,
    TEXT,
    TICK_RECORDS,
    TIME,
    TableSpec,
    build_schema,
)
from tickflow.session import run_concurrently
from tickflow.sources.tables import ParquetTable
from tickflow.sources.topics import Topic
from tickflow.sources.workspace import Workspace

logger = logging.getLogger(__name__)

# A record's Kafka position determines its timestamp, as does a poll's ID. Including the timestamp
# in the key lets a rerun check only the matching date partitions for existing rows.
_RECORD_TABLE_OPTIONS = {
    "keys": (*RECORD_KEY, "kafka_timestamp"),
    "partition_column": "log_date",
    "time_column": "kafka_timestamp",
}
CLEAN = TableSpec("clean", RAW_TICKS.schema, **_RECORD_TABLE_OPTIONS)
QUARANTINE = TableSpec(
    "quarantine",
    build_schema(
        **{field.name: field.dataType for field in TICK_RECORDS.schema}, reason=TEXT
    ),
    **_RECORD_TABLE_OPTIONS,
)
FAILED_POLLS = TableSpec(
    "failed_polls",
    build_schema(
        poll_id=BIGINT, producer_id=TEXT, fetched_at=TIME, status_code=INT, body=TEXT
    ),
    ("poll_id", "fetched_at"),
    partition_column="poll_date",
    time_column="fetched_at",
)


def publish(responses: DataFrame, topic: Topic, failure_path: str) -> None:
    """Publish a message for each quote, and log each failed poll once in a `FAILED_POLLS` table."""
    topic.publish(build_tick_messages(responses))
    failures = failed_polls(responses)
    n_failed = failures.count()
    if n_failed:
        failure_table = ParquetTable(responses.sparkSession, failure_path, FAILED_POLLS)
        failure_table.create().insert_new(failures, order=None)
        logger.warning(
            "%d polls failed; statuses and bodies are in %s", n_failed, failure_path
        )


class ValidationTables(NamedTuple):
    """The output tables of the validation job."""

    clean: ParquetTable
    quarantine: ParquetTable


def screen(records: DataFrame, output_dir: str) -> ValidationTables:
    """Write parsed valid records to the clean table and raw invalid records to quarantine.

    Records already in either table are skipped, so the job is idempotent: after a rerun over the
    same topic, even following a failure, each record is in exactly one table.
    """
    spark = records.sparkSession
    is_valid = F.col("reason").isNull()
    clean, quarantine = (
        ParquetTable(spark, f"{output_dir}/{spec.name}", spec).create()
        for spec in (CLEAN, QUARANTINE)
    )
    validated_df = check_messages(records).withColumn(
        "payload", F.when(~is_valid, F.col("payload"))
    )
    with Workspace(spark, "screen") as workspace:
        staged_df = workspace.keep(validated_df)
        outputs = (
            (clean, staged_df.filter(is_valid)),
            (quarantine, staged_df.filter(~is_valid)),
        )
        run_concurrently(
            spark, [partial(table.insert_new, df, order=None) for table, df in outputs]
        )
    return ValidationTables(clean, quarantine)
