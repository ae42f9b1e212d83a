"""The end-to-end pipeline: provider responses, topic, lake, serving tables, leaderboards."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tickflow.config import RefreshPolicy
from tickflow.jobs.feed import publish
from tickflow.jobs.refresh import refresh
from tickflow.operators.leaderboards import union_leaderboards, get_current_leaderboard
from tickflow.schemas import RAW_TICKS
from tickflow.sources.store import ParquetStore, ServingStore
from tickflow.sources.tables import ParquetTable
from tickflow.sources.topics import FolderTopic
from tickflow.streaming.ingest import start_ingest
from tickflow.streaming.runtime import StreamRun

# IDs and offsets are arbitrary here, so ties on producer time are broken by message content.
_POLICY = RefreshPolicy(delivery_order=("producer_time", "price", "symbol", "event_id"))


def get_latest_leaderboards(store: ServingStore) -> DataFrame:
    """Return the gainers and losers from the latest run."""
    return union_leaderboards(
        *(get_current_leaderboard(store[name].read()) for name in ("gainers", "losers"))
    )


def run_flow(responses: DataFrame, root: str, as_of: datetime) -> DataFrame:
    """Publish the responses, ingest them, run the analytics, and return the latest leaderboards.

    The topic, lake, checkpoint and store are directories under `root`. Messages are ingested as a
    single backlog, so none are dropped as late data when `root` is new.
    """
    spark = responses.sparkSession
    topic = FolderTopic(f"{root}/topic")
    lake = ParquetTable(spark, f"{root}/lake", RAW_TICKS)
    store = ParquetStore(spark, f"{root}/store").create()

    publish(responses, topic, f"{root}/failed_polls")
    backlog_run = StreamRun(f"{root}/checkpoint", trigger=None)
    start_ingest(topic.stream(spark), lake, backlog_run).awaitTermination()
    refresh(lake, store, as_of, _POLICY)
    return get_latest_leaderboards(store)
