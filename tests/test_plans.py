"""Compare each plan with its DuckDB reference SQL on sample, edge-case and empty datasets."""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module

import pytest

from tests.support import assert_matches_sql, rows_of, run_sql
from tickflow.plans import PLANS, feed_sql, ingest_sql, lake_sql, market_sql
from tickflow.schemas import RECORD_KEY

_LOG_POSITION_COLUMNS = ("kafka_timestamp", *RECORD_KEY)

# Plans with columns that have no single correct value: (SQL for the rest, excluded columns).
PARTIAL_SQL_REFERENCES = {
    "publish_poll_ticks": (feed_sql.PUBLISHED_MESSAGES_WITHOUT_IDS, ["event_id"]),
    "ingest_ticks_to_lake": (ingest_sql.DELIVERED_MESSAGES, _LOG_POSITION_COLUMNS),
    "bronze_upsert_stream": (ingest_sql.MERGED_BRONZE_MESSAGES, _LOG_POSITION_COLUMNS),
    "ingest_progress_log": (ingest_sql.LOGGED_PARTITION_TOTALS, ["n_batches"]),
    "lake_compaction": (lake_sql.LAKE_DAY_SUMMARY, ["files_before", "files_after"]),
    "next_move_classifier": (market_sql.HELD_OUT_MOVES, ["prob_up"]),
    "volatility_forecast": (market_sql.HELD_OUT_VOLATILITIES, ["forecast_vol"]),
    "asset_clusters": (market_sql.ASSET_PROFILES, ["cluster"]),
}


def get_reference_sql(plan: Callable) -> str | None:
    return getattr(import_module(f"{plan.__module__}_sql"), plan.__name__.upper(), None)


SQL_REFERENCES = {
    name: (get_reference_sql(plan), [])
    for name, plan in PLANS.items()
    if get_reference_sql(plan)
} | PARTIAL_SQL_REFERENCES


@pytest.mark.parametrize("dataset", ["sample_data", "odd_data", "empty_data"])
@pytest.mark.parametrize("name", SQL_REFERENCES)
def test_plan_matches_reference_sql(spark, request, name, dataset):
    data_dir = request.getfixturevalue(dataset)
    sql, excluded_columns = SQL_REFERENCES[name]
    n_rows = assert_matches_sql(
        PLANS[name](spark, data_dir).drop(*excluded_columns), sql, data_dir
    )
    assert n_rows or dataset == "empty_data", "a comparison of no rows shows nothing"


@pytest.mark.parametrize("name", [name for name in PLANS if name not in SQL_REFERENCES])
def test_ml_and_approximate_plans_handle_empty_tables(spark, empty_data, name):
    assert PLANS[name](spark, empty_data).count() <= 1


def test_ingested_event_keeps_kafka_position_of_a_source_record(spark, odd_data):
    lake = PLANS["ingest_ticks_to_lake"](spark, odd_data)
    records = run_sql(ingest_sql.PARSED_TICKS, odd_data)
    columns = ("event_id", *_LOG_POSITION_COLUMNS)
    assert set(rows_of(lake, *columns)) <= set(rows_of(records, *columns))


def test_ingest_reports_one_batch_per_day(spark, sample_data):
    daily_counts_sql = (
        "SELECT CAST(kafka_timestamp AS DATE), count(*) FROM tick_records GROUP BY 1"
    )
    counts = [count for _, count in rows_of(run_sql(daily_counts_sql, sample_data))]
    batches = (
        PLANS["ingest_live_gauges"](spark, sample_data).orderBy("batch_time").toPandas()
    )
    assert list(zip(batches.batch_no, batches.num_input_rows)) == list(
        enumerate(counts, 1)
    )
    assert (batches.input_rate >= 0).all() and (batches.duration_ms > 0).all()
    processing_ms = 1000 * batches.num_input_rows / batches.processed_rate
    assert list(processing_ms) == pytest.approx(list(batches.duration_ms), abs=1000)
