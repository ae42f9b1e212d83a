"""Physical plan checks for scalability on a large, skewed data lake."""

from __future__ import annotations

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, at, create_df, tick
from tickflow.jobs.refresh import read_recent
from tickflow.operators import market
from tickflow.operators.observations import dedup_observations, filter_recent
from tickflow.operators.records import check_messages, flatten_ticks
from tickflow.operators.series import asset_series
from tickflow.plans import PLANS, market_sql
from tickflow.schemas import LATEST, RAW_TICKS
from tickflow.sources.dataset import read_table

DAY = 86_400

WINDOWED_PLANS = (
    "recent_ticks_enriched",
    "leaderboard_history",
    "price_history",
    "event_volume",
    "watermark_loss",
    "log_offset_gaps",
    "rolling_day_range",
    "price_ema",
    "max_drawdown",
    "market_cap_share",
    "market_index",
    "return_correlations",
    "batch_memory_profile",
    "topic_throughput",
)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", WINDOWED_PLANS)
def test_plan_avoids_cross_joins_udfs_and_unaggregated_single_partitions(
    spark, sample_data, plan_of, name
):
    plan = plan_of(PLANS[name](spark, sample_data))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)
    for exchange_child in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert re.search(r"Aggregate\(keys=\[(_slice#\w+)?\]", exchange_child)


def test_recent_reads_prune_partitions_and_push_down_time_filter(
    spark, new_table, plan_of
):
    lake = new_table(RAW_TICKS)
    lake.append(
        create_df(
            spark, RAW_TICKS, [tick(day, "a", day * DAY + 7000, 1) for day in range(3)]
        )
    )
    ticks_df = read_recent(lake, at(2 * DAY + 7200))
    assert {path.split("/")[-2] for path in ticks_df.inputFiles()} == {
        "event_date=2024-01-03"
    }
    assert "GreaterThanOrEqual(event_time" in plan_of(ticks_df, "formatted")
    lake_plan = plan_of(filter_recent(lake.read(), at(2 * DAY)), "formatted")
    assert re.search(r"PartitionFilters: \[.*event_date", lake_plan)


def test_partial_dedup_and_column_pruning_precede_shuffle(spark, sample_data, plan_of):
    observations_df = dedup_observations(
        read_table(spark, sample_data, "raw_ticks")
    ).select("price")
    _, before_shuffle = plan_of(observations_df).split("Exchange")
    assert re.search("WindowGroupLimit.*Partial", before_shuffle)
    assert "market_cap" not in before_shuffle


@pytest.mark.parametrize("parse", [flatten_ticks, check_messages])
def test_filter_does_not_reparse_payload(spark, sample_data, plan_of, parse):
    parsed_df = parse(read_table(spark, sample_data, "tick_records"))
    filtered_df = parsed_df.where("id IS NOT NULL AND current_price > 0")
    assert plan_of(filtered_df).count("from_json") == plan_of(parsed_df).count(
        "from_json"
    )


def test_window_partition_size_is_bounded_for_hot_key(spark):
    event_time = F.timestamp_seconds("id").alias("event_time")
    skewed_df = spark.range(2 * DAY).select(F.lit("hot").alias("id"), event_time)
    numbered_df = asset_series().windowed(
        skewed_df, lambda w: {"n": F.row_number().over(w)}, back=10
    )
    assert tuple(numbered_df.agg(F.count("*"), F.max("n")).first()) == (2 * DAY, 3600)


def test_enrichment_shuffles_once_by_asset_slice_and_once_by_asset(
    spark, sample_data, plan_of
):
    enriched_df = PLANS["recent_ticks_enriched"](spark, sample_data)
    enriched_df.collect()
    executed_plan = plan_of(enriched_df).partition("Initial Plan")[0]
    exchanges = re.findall(
        r" Exchange hashpartitioning\(((?:\w+#\w+, )+).*_id=(\d+)", executed_plan
    )
    keys_by_plan_id = {
        plan_id: re.sub(r"#\w+,", "", key).split() for key, plan_id in exchanges
    }
    assert sorted(keys_by_plan_id.values()) == [["_slice", "id"], ["id"]]


def test_splitting_skewed_keys_preserves_return_correlations(
    spark, sample_data, monkeypatch
):
    monkeypatch.setattr(market, "PARTNERS_PER_KEY", 3)
    result = PLANS["return_correlations"](spark, sample_data)
    assert assert_matches_sql(result, market_sql.RETURN_CORRELATIONS, sample_data)


def test_retried_write_tasks_do_not_duplicate_rows(spark, new_table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor was lost")

    df = create_df(spark, LATEST, [{"id": str(i)} for i in range(100)]).repartition(
        2, "id"
    )
    table = new_table(LATEST)
    table.replace(df.mapInArrow(fail_first_attempt, LATEST.schema))
    assert table.read().count() == 100
