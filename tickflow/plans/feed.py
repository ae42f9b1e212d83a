"""Plans for processing the provider's poll responses and publishing its quotes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickflow.jobs.feed import publish
from tickflow.jobs.flow import run_flow
from tickflow.operators import polls
from tickflow.operators.records import parse_message_fields
from tickflow.plans.defaults import POLLS_END
from tickflow.sources.dataset import read_table
from tickflow.sources.topics import FolderTopic
from tickflow.sources.workspace import create_session_workspace


def publish_poll_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a tick message for every polled quote, and read the messages back.

    Event IDs depend only on the poll and the quote's position in it, so messages from a rerun are
    deduplicated on ingestion. Failed polls are logged with their status and body.
    """
    workspace = create_session_workspace(spark, "publish")
    topic = FolderTopic(workspace.path("topic"))
    publish(
        read_table(spark, data_dir, "poll_responses"),
        topic,
        workspace.path("failed_polls"),
    )
    return parse_message_fields(topic.read(spark))


def polls_to_leaderboard(
    spark: SparkSession, data_dir: str, as_of: datetime = POLLS_END
) -> DataFrame:
    """Run polls through the topic, lake and serving tables, and return current gainers and losers.

    Every stage writes the same output as in production, so this serves as an end-to-end check.
    """
    responses = read_table(spark, data_dir, "poll_responses")
    return run_flow(responses, create_session_workspace(spark, "flow").root, as_of)


def watchlist_top_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 watchlist assets by market cap for each poll.

    Responses may be unordered and include unrequested assets, so quotes are filtered to the
    producer's watchlist and then ranked.
    """
    quotes = polls.extract_quotes(read_table(spark, data_dir, "poll_responses"))
    return polls.select_universe(quotes)


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the provider returns a quote for each asset on a producer's watchlist.

    An asset that is rarely or never returned is misspelled or delisted, and otherwise fails silently.
    """
    return polls.compute_watchlist_coverage(
        read_table(spark, data_dir, "poll_responses")
    )


def poll_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive failed polls for each producer.

    Returns one row per outage, showing whether rate limiting caused it and when polling recovered.
    """
    return polls.find_failure_streaks(read_table(spark, data_dir, "poll_responses"))
