"""Utilities for starting streaming queries and persisting a small table between micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickflow.config import TRIGGER_INTERVAL
from tickflow.schemas import TableSpec
from tickflow.session import ROCKSDB_STATE_SETTINGS, STATE_STORE_PROVIDER_KEY, is_local
from tickflow.sources.files import FileSystem
from tickflow.sources.tables import create_empty_df

BatchHandler = Callable[[DataFrame, int], None]

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger configuration for a streaming query.

    Attributes:
        trigger: The interval between micro-batches. If None, the query processes the data
            available at startup and then stops.
    """

    checkpoint: str
    trigger: timedelta | None = TRIGGER_INTERVAL

    def start(
        self,
        stream_df: DataFrame,
        batch_handler: BatchHandler,
        mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start the streaming query and pass each micro-batch to `batch_handler`.

        Unless the session is configured otherwise, state uses RocksDB, so it can exceed the heap
        size, with one partition per core. Both settings are fixed for the life of the checkpoint.

        Args:
            settings: Spark settings for this query, which override the session configuration.
        """
        spark = stream_df.sparkSession
        writer = stream_df.writeStream.outputMode(mode).option(
            "checkpointLocation", self.checkpoint
        )
        if self.trigger is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=format_interval(self.trigger))
        with _override_session_settings(
            spark, {**_get_unset_state_defaults(spark), **(settings or {})}
        ):
            return writer.foreachBatch(batch_handler).start()

    def stopped_cleanly(self, spark: SparkSession) -> bool:
        """Return whether the query has run before and committed the last batch it started."""
        fs = FileSystem(spark, self.checkpoint)
        batch_ids = fs.names(f"{self.checkpoint}/offsets", "[0-9]*")
        return bool(batch_ids) and fs.exists(
            f"{self.checkpoint}/commits/{max(batch_ids, key=int)}"
        )


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for triggers, watermarks and windows."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


class BatchStateTable:
    """State passed between micro-batches, stored as a table under the checkpoint directory.

    Spark's per-key state sends all rows for a key to one task. Storing state in a table lets a
    batch use regular DataFrame operators, which can spread a skewed key across tasks. Writes
    alternate between two directories so a retried batch can still read the previous batch's state.
    """

    def __init__(self, spark: SparkSession, run: StreamRun, spec: TableSpec):
        self._spark = spark
        self._folder = f"{run.checkpoint}/{spec.name}"
        self._spec = spec

    def left_for(self, batch_id: int) -> DataFrame:
        """Return the previous batch's state, or an empty DataFrame for the first batch."""
        return (
            self._read(batch_id - 1)
            if batch_id
            else create_empty_df(self._spark, self._spec)
        )

    def save(self, state_df: DataFrame, batch_id: int) -> DataFrame:
        """Write this batch's state and return a DataFrame that reads it back from storage."""
        state_df.select(self._spec.columns).write.mode("overwrite").parquet(
            self._slot(batch_id)
        )
        return self._read(batch_id)

    def _read(self, batch_id: int) -> DataFrame:
        return self._spark.read.schema(self._spec.schema).parquet(self._slot(batch_id))

    def _slot(self, batch_id: int) -> str:
        return f"{self._folder}/{batch_id % 2}"


def _get_unset_state_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for the streaming state settings that are not set in the session."""
    num_partitions = spark.sparkContext.defaultParallelism
    if not is_local(spark):
        # The cluster may still be scaling up, so use at least Spark's default partition count.
        num_partitions = max(
            num_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
        )
    defaults = {_SHUFFLE_PARTITIONS_KEY: str(num_partitions)}
    if spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None:
        defaults |= ROCKSDB_STATE_SETTINGS
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Queries started in this context keep the overrides."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
