"""Tests for streaming queries across micro-batch boundaries, restarts and failures."""

from __future__ import annotations

import json
from dataclasses import dataclass

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    at,
    message,
    rows_of,
    tick,
)
from tickflow.jobs.recovery import reconcile_topic
from tickflow.operators.progress import compute_consumer_lag
from tickflow.schemas import (
    BRONZE,
    EVENTS,
    LATEST,
    RAW_TICKS,
    STREAM_PROGRESS,
    TICK_RECORDS,
)
from tickflow.sources.dataset import read_table
from tickflow.streaming import alerts, prices
from tickflow.streaming.progress import progress_log, parse_progress_reports
from tickflow.streaming.runtime import StreamRun

HOUR = 3600
MESSAGES_SCHEMA = "payload binary, sent_at timestamp"

# "a" is duplicated immediately and hours later; "edge" lags the max event time by exactly 10 min.
BACKLOGS = [
    [
        message("a", 0),
        message("a", 0),
        message("b", HOUR),
        message("undated", event_time=None),
    ],
    [
        message("edge", HOUR - 600),
        message("close", HOUR - 599),
        message("c", 2 * HOUR),
        b"{",
    ],
    [message("a", 2 * HOUR), message("undated", event_time=None), message("b", HOUR)],
]


@dataclass(frozen=True)
class CrashingRun(StreamRun):
    """A stream run that fails after writing a batch but before committing it to the checkpoint."""

    def start(self, stream, batch_handler, *args, **options):
        def process_batch_and_fail(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            raise OSError("the application was killed")

        return super().start(stream, process_batch_and_fail, *args, **options)


def run_until_crash(start_query, run):
    with pytest.raises(StreamingQueryException, match="was killed"):
        start_query(CrashingRun(run.checkpoint, None)).awaitTermination()


@pytest.fixture
def run(tmp_path):
    return StreamRun(f"{tmp_path}/checkpoint", trigger=None)


def read_event_ids(table):
    return [event_id for (event_id,) in rows_of(table.read(), "event_id")]


TICK_TIME_COLUMNS = {"raw_ticks": "kafka_timestamp"}
INPUT_TIME_COLUMNS = {
    "delays": TICK_TIME_COLUMNS | {"served_metadata": "processing_time"},
    "alerts": {"metric_samples": "ts"},
}


def test_computes_consumer_lag_from_kafka_progress_report(spark):
    source = {"endOffset": {"prices": {"0": 7}}, "latestOffset": {"prices": {"0": 10}}}
    report = {"timestamp": "2024-01-01T00:00:00.000Z", "sources": [source]}
    lag_df = compute_consumer_lag(
        parse_progress_reports(spark, "c", [json.dumps(report)])
    )
    assert rows_of(lag_df) == [("c", at(0), "prices", "0", 3)]
