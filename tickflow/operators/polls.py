"""Parse provider responses into quotes and tick messages, and report on polling health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.config import UNIVERSE_SIZE
from tickflow.functions.evaluation import prevent_inlining
from tickflow.functions.json_values import json_number, object_ddl, parse_json_strict
from tickflow.functions.messages import encode_tick, event_id
from tickflow.functions.times import format_iso_utc
from tickflow.operators.keyed import first_per_key
from tickflow.operators.series import Series
from tickflow.schemas import MESSAGE_FIELDS, NUMBER_FIELDS, QUOTE_FIELDS

HTTP_OK = 200
HTTP_RATE_LIMITED = 429


def deduplicate_polls(responses: DataFrame) -> DataFrame:
    """Deduplicate by `poll_id`. A poll ingested more than once has identical rows."""
    return responses.dropDuplicates(["poll_id"])


def failed_polls(responses: DataFrame) -> DataFrame:
    """Return polls that timed out or got an error status, with the provider's response."""
    failed = responses.filter(~F.col("status_code").eqNullSafe(HTTP_OK))
    return deduplicate_polls(failed.drop("requested_ids"))


def parse_successful_polls(responses: DataFrame) -> DataFrame:
    """Parse successful poll bodies into `elements`, dropping any that are not JSON arrays."""
    polls = deduplicate_polls(responses.filter(F.col("status_code") == HTTP_OK))
    elements = prevent_inlining(parse_json_strict(F.col("body"), "array<variant>"))
    return (
        polls.withColumn("elements", elements)
        .filter(F.col("elements").isNotNull())
        .drop("body")
    )


def extract_quotes(responses: DataFrame) -> DataFrame:
    """Return one row per JSON object, with poll metadata, `position` and the eight quote fields.

    Numeric fields remain variants so that producers forward the provider's values unchanged.
    """
    elements = parse_successful_polls(responses).select(
        "*", F.posexplode("elements").alias("position", "element")
    )
    quote_schema = object_ddl(QUOTE_FIELDS, dict.fromkeys(NUMBER_FIELDS, "variant"))
    quote = F.try_variant_get("element", "$", quote_schema)
    return (
        elements.withColumn("quote", prevent_inlining(quote))
        .filter(F.col("quote").isNotNull())
        .select(
            "poll_id",
            "producer_id",
            "fetched_at",
            "requested_ids",
            "position",
            "quote.*",
        )
    )


def add_envelope(quotes: DataFrame) -> DataFrame:
    """Add the delivery's id, the provider's update time and the send time."""
    return quotes.withColumns(
        {
            "event_id": event_id("producer_id", "poll_id", "position"),
            "event_time": F.col("last_updated"),
            "producer_time": format_iso_utc("fetched_at"),
        }
    )


def build_tick_messages(responses: DataFrame) -> DataFrame:
    """Build one message per quote, with a `payload` and a `sent_at` timestamp."""
    return add_envelope(extract_quotes(responses)).select(
        encode_tick(*MESSAGE_FIELDS).alias("payload"),
        F.col("fetched_at").alias("sent_at"),
    )


def select_universe(quotes: DataFrame, k: int = UNIVERSE_SIZE) -> DataFrame:
    """Select each poll's top `k` watchlist assets by market cap, using each asset's first quote."""
    watchlist_quotes = quotes.filter(
        F.array_contains("requested_ids", F.col("id"))
    ).withColumns(
        {name: json_number(F.col(name)) for name in ("current_price", "market_cap")}
    )
    rank_window = Window.partitionBy("poll_id").orderBy(
        F.desc_nulls_last("market_cap"), "id"
    )
    return (
        first_per_key(watchlist_quotes, ["poll_id", "id"], ["position"])
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .select("poll_id", "rank", "id", "symbol", "current_price", "market_cap")
    )


def compute_watchlist_coverage(responses: DataFrame) -> DataFrame:
    """Count, per producer and asset, the successful polls that requested and that returned it."""
    quoted_ids = F.transform(
        "elements", lambda quote: F.try_variant_get(quote, "$.id", "string")
    )
    requests = (
        parse_successful_polls(responses)
        .withColumn("quoted_ids", quoted_ids)
        .withColumn("id", F.explode(F.array_distinct("requested_ids")))
        .filter(F.col("id").isNotNull())
    )
    has_quote = F.array_contains("quoted_ids", F.col("id"))
    return requests.groupBy("producer_id", "id").agg(
        F.count("*").alias("n_requested"),
        F.count_if(has_quote).alias("n_answered"),
        F.max(F.when(has_quote, F.col("fetched_at"))).alias("last_answered"),
    )


def find_failure_streaks(responses: DataFrame) -> DataFrame:
    """Find each producer's streaks of consecutive failed polls and their recovery times."""
    status = F.col("status_code")
    polls = deduplicate_polls(responses).select(
        "poll_id",
        "producer_id",
        "fetched_at",
        (~status.eqNullSafe(HTTP_OK)).alias("has_failed"),
        status.eqNullSafe(HTTP_RATE_LIMITED).cast("long").alias("n_rate_limited"),
    )
    series = Series.over_time(["producer_id"], "fetched_at", ties=["poll_id"])
    return (
        series.runs(polls, "has_failed", {"n_rate_limited": F.sum})
        .filter("has_failed")
        .select(
            F.col("first.poll_id").alias("first_poll_id"),
            "producer_id",
            F.col("first.fetched_at").alias("started_at"),
            F.col("last.fetched_at").alias("last_failed_at"),
            F.col("n_rows").alias("n_failed"),
            "n_rate_limited",
            F.col("next.fetched_at").alias("recovered_at"),
        )
    )
