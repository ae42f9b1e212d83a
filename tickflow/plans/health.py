"""Health monitoring plans for the streaming consumers, the topic and the containers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickflow.jobs.rebuild import record_gauges
from tickflow.models import anomalies
from tickflow.operators import progress, samples
from tickflow.plans.defaults import DEFAULT_AS_OF
from tickflow.schemas import GAUGE_SAMPLES
from tickflow.sources.dataset import read_table
from tickflow.sources.tables import get_workspace_table
from tickflow.sources.workspace import create_session_workspace


def stream_health_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gauge samples for every progress report, and return the gauge table.

    The gauges are per-partition lag, input rate, processing rate and batch duration.
    """
    gauges = get_workspace_table(
        create_session_workspace(spark, "gauges"), GAUGE_SAMPLES
    )
    record_gauges(_read_progress_reports(spark, data_dir), gauges)
    return gauges.read()


def consumer_lag_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-partition and total consumer lag for each micro-batch, with alert levels.

    Lag is the number of records available in the topic that the batch left unconsumed.
    """
    return progress.add_lag_alert_levels(
        progress.compute_consumer_lag(_read_progress_reports(spark, data_dir))
    )


def batch_throughput_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each consumer's throughput and batch durations by hour.

    Batches that overrun the trigger interval are the first sign that a consumer is falling behind.
    """
    return progress.summarise_hourly_throughput(_read_progress_reports(spark, data_dir))


def consumer_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect consumer restarts and whether each one resumed from its checkpoint.

    A decrease in batch ID means the checkpoint was lost and records were reprocessed.
    """
    return progress.detect_restarts(_read_progress_reports(spark, data_dir))


def batch_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each consumer's fixed batch overhead and per-row cost.

    Together they determine its capacity: the number of rows it can process per trigger interval.
    """
    return progress.fit_duration_model(_read_progress_reports(spark, data_dir))


def batch_memory_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile container memory usage during each micro-batch.

    This distinguishes batches slowed by memory pressure from those slowed by input volume.
    """
    memory = samples.get_container_readings(
        _read_metric_samples(spark, data_dir), samples.MEMORY_BYTES
    )
    return progress.profile_batch_memory(
        _read_progress_reports(spark, data_dir), memory
    )


def fleet_lag_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total lag across all consumers for each minute.

    Series are sampled at different times, so each reading is forward-filled until it goes stale.
    """
    return samples.compute_fleet_lag(_read_metric_samples(spark, data_dir))


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute records per second for each topic partition.

    The rate uses the offset counter's increase over the last minute, adjusted for counter resets.
    """
    return samples.topic_throughput(_read_metric_samples(spark, data_dir))


def container_cpu_usage(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each compute container's latest and peak CPU usage in the six hours up to `as_of`.

    Containers expose CPU seconds as a counter, whose rate is the number of cores in use.
    """
    return samples.summarise_cpu_usage(_read_metric_samples(spark, data_dir), as_of)


def container_memory_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each compute container's memory usage by minute.

    The peak matters as much as the mean, since a single spike can get a container OOM-killed.
    """
    return samples.compute_memory_usage(_read_metric_samples(spark, data_dir))


def last_readings(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the latest reading of each series in the six hours up to `as_of`.

    Use `age_sec` to identify stale values from series that have stopped reporting.
    """
    return samples.get_latest_readings(_read_metric_samples(spark, data_dir), as_of)


def frozen_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a stalled stream kept reporting its last batch duration.

    Gauges keep their last value when a stream hangs, so threshold alerts never fire.
    """
    durations = samples.readings(
        _read_metric_samples(spark, data_dir), samples.BATCH_DURATION
    )
    return samples.find_frozen_periods(durations)


def health_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods when a consumer's lag, throughput, CPU or memory was far from its baseline."""
    signals = anomalies.compute_health_signals(
        _read_progress_reports(spark, data_dir), _read_metric_samples(spark, data_dir)
    )
    signals = create_session_workspace(spark, "anomalies").keep(signals)
    return anomalies.detect_anomalous_periods(
        signals, anomalies.compute_baselines(signals)
    )


def archive_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect backlogs, stalls, high-load periods and memory leaks in the archived metric samples.

    The archive has no progress reports, so each consumer's baseline comes from its samples alone.
    """
    signals = anomalies.compute_signals_from_samples(
        read_table(spark, data_dir, "metric_archive")
    )
    signals = create_session_workspace(spark, "incidents").keep(signals)
    return anomalies.detect_anomalous_periods(
        signals, anomalies.compute_baselines(signals)
    )


def _read_progress_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stream_progress")


def _read_metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")
