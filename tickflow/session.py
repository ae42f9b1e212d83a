"""Spark session configuration and logging."""

from __future__ import annotations

import logging
import time
import zipfile
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no min/max statistics, so time filters can't skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # JSON allows duplicate keys. Keep the last value instead of losing the whole message.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_SETTINGS = {
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The state row count is only a metric, and tracking it costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # With version 3, stream-stream joins use one state store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# Static settings for job sessions. These can't be changed after the session starts.
JOB_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One analytics run generates more classes than the default of 100, so none would be reused.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's required settings to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    _configure_logging()
    return spark


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session for a job. Master and resources are left to `spark-submit`."""
    builder = SparkSession.builder.appName(name).config(
        map={**JOB_SETTINGS, **(settings or {})}
    )
    return configure_session(builder.getOrCreate())


def ship_package(spark: SparkSession) -> SparkSession:
    """Distribute this package to the Python workers once, so they don't need it installed.

    Skipped if the package was imported from an archive, as it was already submitted with the job.
    """
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    archive_name = f"{package_dir.name}-modules.zip"
    if package_dir.is_dir() and not any(
        path.endswith(archive_name) for path in sc.listFiles
    ):
        staging_dir = Path(
            SparkFiles.getRootDirectory(), f"{package_dir.name}-outgoing"
        )
        staging_dir.mkdir(exist_ok=True)
        with zipfile.ZipFile(
            staging_dir / archive_name, "w", strict_timestamps=False
        ) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        sc.addPyFile(archive.filename)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def object_store_settings(endpoint: str) -> dict[str, str]:
    """Return the settings for `s3a://` paths on an S3-compatible store.

    Credentials come from Hadoop's provider chain, which keeps them out of code and arguments.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": "true",
    }


def run_concurrently[T](
    spark: SparkSession, tasks: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish, then raises the first error in submission order, if any.
    """
    with ThreadPoolExecutor(max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


def _configure_logging() -> None:
    """Log to stderr with UTC timestamps, unless the application has already configured logging."""
    logger = logging.getLogger(__package__)
    if logger.hasHandlers():
        return
    formatter = logging.Formatter(
        "%(asctime)s %(levelname)s %(message)s", "%Y-%m-%dT%H:%M:%SZ"
    )
    formatter.converter = time.gmtime
    handler = logging.StreamHandler()
    handler.setFormatter(formatter)
    logger.addHandler(handler)
    if logger.level == logging.NOTSET:
        logger.setLevel(logging.INFO)
