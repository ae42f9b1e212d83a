"""Plans for ingesting the topic into the lake and bronze table, and validating its messages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.times import epoch_micros
from tickflow.jobs.bronze import MERGE_CHANGES, load_from_lake, merge_backlog
from tickflow.jobs.feed import screen
from tickflow.jobs.rebuild import record_gauges
from tickflow.jobs.recovery import reconcile_topic, evolve_lake_schema
from tickflow.operators import audits, progress, records
from tickflow.plans.defaults import RESTART_AT
from tickflow.schemas import (
    BRONZE,
    GAUGE_SAMPLES,
    EVOLVED_MESSAGE_FIELDS,
    RAW_TICKS,
    RECORD_KEY,
    STREAM_PROGRESS,
)
from tickflow.sources.dataset import read_table, stream_topic
from tickflow.sources.tables import ParquetTable, get_workspace_table
from tickflow.sources.workspace import Workspace, create_session_workspace
from tickflow.streaming.batch_log import BATCH_LOG, summarize_partitions
from tickflow.streaming.ingest import start_bronze_upsert, start_ingest
from tickflow.streaming.progress import recording_progress
from tickflow.streaming.replay import Replay, daily_cuts
from tickflow.streaming.runtime import StreamRun


def ingest_ticks_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a new lake, deduplicating on `event_id`, and return the lake.

    Each day of records is one batch. Malformed payloads and missing offsets don't stop the stream.
    The lake is partitioned by event date.
    """
    replay, topic = _replay_topic(spark, data_dir)
    lake = get_workspace_table(replay.workspace, RAW_TICKS)
    replay.play_through(lambda run: start_ingest(topic, lake, run))
    return lake.read()


def ingest_live_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic in daily batches, and derive health gauges from Spark's progress reports.

    This exercises the path from a running stream to its dashboard, with measured rates and durations.
    """
    replay, topic = _replay_topic(spark, data_dir)
    lake, reports, gauges = (
        get_workspace_table(replay.workspace, spec)
        for spec in (RAW_TICKS, STREAM_PROGRESS, GAUGE_SAMPLES)
    )
    with recording_progress(reports, consumer="ingest"):
        replay.play_through(lambda run: start_ingest(topic, lake, run))
    record_gauges(reports.read(), gauges.create())
    metric_columns = (
        "num_input_rows",
        "batch_time",
        "input_rate",
        "processed_rate",
        "duration_ms",
    )
    batches = progress.join_batch_gauges(reports.read(), gauges.read())
    return batches.select(F.col("batch_no").cast("int"), *metric_columns)


def topic_lake_reconciliation(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Ingest the topic in two backlogs, backfill dropped late records, and reconcile the counts.

    Ingestion silently drops late records. This adds them to the lake and accounts for every record
    by topic partition and day.
    """
    replay, topic = _replay_topic(spark, data_dir, [epoch_micros(restart_at)])
    lake = get_workspace_table(replay.workspace, RAW_TICKS)
    replay.play_through(lambda run: start_ingest(topic, lake, run))
    return reconcile_topic(_read_topic(spark, data_dir), lake, replay.workspace)


def lake_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the new message fields to a copy of the lake, append the topic, and report field usage.

    Existing files are not rewritten. The counts show when each producer began sending each field.
    """
    lake = get_workspace_table(
        create_session_workspace(spark, "evolution"), RAW_TICKS
    ).create()
    lake.append(read_table(spark, data_dir, "raw_ticks"))
    evolved_lake = evolve_lake_schema(
        _read_topic(spark, data_dir), lake, EVOLVED_MESSAGE_FIELDS
    )
    return records.summarise_new_field_usage(evolved_lake.read())


def ingest_resume_after_stop(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Ingest up to `restart_at`, restart for the remaining records, then restart with no new data.

    The checkpoint preserves the offsets, deduplication state and watermark across restarts.
    `backlog` indicates whether an event was written before (1) or after (2) the first restart.
    """
    replay = Replay(spark, "resume", n_backlogs=3)
    topic_records = _read_topic(spark, data_dir)
    topic = replay.stream(topic_records, "kafka_timestamp", [epoch_micros(restart_at)])
    lake = get_workspace_table(replay.workspace, RAW_TICKS)
    replay.play(lambda run: start_ingest(topic, lake, run))
    backlog = F.when(F.col("kafka_timestamp") < F.lit(restart_at), 1).otherwise(2)
    columns = ("event_id", "id", "event_time", "current_price", "event_date")
    return lake.read().select(*columns, backlog.alias("backlog"))


def ingest_progress_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic in three batches, and aggregate the stream's batch log by topic partition.

    The totals come only from the batch log, so they show whether monitoring can account for every
    record.
    """
    replay = Replay(spark, "progress", n_backlogs=3)
    topic = replay.stream(_read_topic(spark, data_dir), "kafka_timestamp")
    lake = get_workspace_table(replay.workspace, RAW_TICKS)
    batch_log = get_workspace_table(replay.workspace, BATCH_LOG)
    replay.play(lambda run: start_ingest(topic, lake, run, log=batch_log))
    return summarize_partitions(batch_log.read())


def bronze_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic stream into a bronze table seeded from the lake, and return the table.

    Unlike the lake, bronze accepts corrections: an incoming event replaces the entire stored row.
    """
    workspace = create_session_workspace(spark, "bronze")
    bronze = _create_bronze_from_lake(workspace, data_dir)
    topic = stream_topic(spark, data_dir)
    run = StreamRun(workspace.path("checkpoint"), trigger=None)
    start_bronze_upsert(topic, bronze, run).awaitTermination()
    return bronze.read()


def bronze_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic's latest record per event into bronze in one batch, and return the change log.

    Each event is marked `inserted`, `updated` or `unchanged`, so a replay's effect can be audited.
    """
    workspace = create_session_workspace(spark, "backlog")
    bronze = _create_bronze_from_lake(workspace, data_dir)
    changes = get_workspace_table(workspace, MERGE_CHANGES)
    merge_backlog(_read_topic(spark, data_dir), bronze, changes)
    return changes.read()


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the topic's records, and return the quarantined ones with their rejection reason.

    Ingestion parses invalid messages to nulls. The quarantine table retains the raw payload so
    that the producer can be fixed.
    """
    validation_result = screen(
        _read_topic(spark, data_dir), create_session_workspace(spark, "screen").root
    )
    payload_size = records.payload_bytes().alias("payload_bytes")
    return validation_result.quarantine.read().select(
        *RECORD_KEY, "kafka_timestamp", "reason", payload_size
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types each producer sent, with first-seen and last-seen times.

    A new field, missing field or type change signals a release that may not match the schema.
    """
    return records.detect_schema_drift(_read_topic(spark, data_dir))


def log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the topic.

    Ingestion skips these gaps without failing, so this is the only place the data loss is reported.
    """
    return audits.find_offset_gaps(read_table(spark, data_dir, "tick_records"))


def parsed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every topic record into the lake schema, including duplicates and late records."""
    return records.flatten_ticks(_read_topic(spark, data_dir))


def _read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tick_records")


def _replay_topic(
    spark: SparkSession, data_dir: str, boundaries: list[int] | None = None
) -> tuple[Replay, DataFrame]:
    """Return a topic replay and its stream, split into backlogs at `boundaries` (default: daily)."""
    topic_records = _read_topic(spark, data_dir)
    boundaries = (
        daily_cuts(topic_records, "kafka_timestamp")
        if boundaries is None
        else boundaries
    )
    replay = Replay(spark, "ingest", n_backlogs=len(boundaries) + 1)
    # Read each backlog with one partition per core to mimic a partitioned Kafka topic.
    repartitioned = topic_records.repartition(
        spark.sparkContext.defaultParallelism, *RECORD_KEY
    )
    return replay, replay.stream(repartitioned, "kafka_timestamp", boundaries)


def _create_bronze_from_lake(workspace: Workspace, data_dir: str) -> ParquetTable:
    bronze = get_workspace_table(workspace, BRONZE)
    load_from_lake(read_table(workspace.spark, data_dir, "raw_ticks"), bronze)
    return bronze
