"""Tests for the key Bloom filter and for reducing shuffled rows in bronze table writes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, rows_of, tick
from tickflow.jobs import bronze
from tickflow.operators import key_filter
from tickflow.schemas import BRONZE
from tickflow.sources import tables

DAY = 86_400


def spy_on_input_ids(monkeypatch, module, name):
    """Patch a module's function to record the event IDs in its input DataFrame."""
    original_fn, seen_ids = getattr(module, name), []

    def spy(df, *args, **kwargs):
        seen_ids.extend(event_id for (event_id,) in rows_of(df, "event_id"))
        return original_fn(df, *args, **kwargs)

    monkeypatch.setattr(module, name, spy)
    return seen_ids


@pytest.mark.parametrize("word_bits", [2, key_filter.WORD_BITS])
def test_bloom_filter_has_bounded_size_and_no_false_negatives(
    spark, monkeypatch, word_bits
):
    monkeypatch.setattr(key_filter, "WORD_BITS", word_bits)
    bloom = key_filter.build_bloom_filter(
        spark.range(100).select(key_filter.key_hash(["id"]))
    )
    candidates, unmatched = map(
        rows_of, key_filter.split_by_bloom_filter(spark.range(1000), ["id"], bloom)
    )
    assert bloom.count() <= 2**word_bits
    assert candidates[:100] == [(n,) for n in range(100)] and unmatched
    assert sorted(candidates + unmatched) == [(n,) for n in range(1000)]


def test_merge_joins_only_candidate_target_rows(spark, new_table, monkeypatch):
    joined_ids = spy_on_input_ids(monkeypatch, tables, "merge_rows")
    table = new_table(BRONZE)
    table.append(create_df(spark, BRONZE, [tick(n, "a", n, 1) for n in range(400)]))
    table.merge(create_df(spark, BRONZE, [tick(7, "a", 7, 2), tick(400, "a", 7, 2)]))
    assert joined_ids == ["e-7"]
    assert rows_of(table.read().groupBy("current_price").count()) == [(1, 399), (2, 2)]


def test_merge_is_correct_with_saturated_bloom_filter(spark, new_table, monkeypatch):
    monkeypatch.setattr(key_filter, "WORD_BITS", 1)
    table, match_counts = new_table(BRONZE), []
    table.append(create_df(spark, BRONZE, [tick(n, "a", 0, 1) for n in range(200)]))
    updates = create_df(spark, BRONZE, [tick(n, "a", DAY, 2) for n in range(150, 210)])
    table.merge(
        updates, audit=lambda matched_df, _: match_counts.append(matched_df.count())
    )
    by_price = (
        table.read().groupBy("current_price").agg(F.count("*"), F.max("kafka_offset"))
    )
    assert match_counts == [50] and rows_of(by_price) == [(1, 150, 149), (2, 60, 209)]


def test_bronze_load_ranks_only_rows_with_duplicate_event_ids(
    spark, new_table, monkeypatch
):
    ranked_ids = spy_on_input_ids(monkeypatch, bronze, "first_per_key")
    ticks = [tick(n, "a", 0, 1) for n in range(50)]
    extra_ticks = [
        ticks[3],
        tick(60, "a", DAY, 2, event_id="e-4"),
        tick(61, "a", 0, 2, event_id=None),
    ]
    table = new_table(BRONZE)
    bronze.load_from_lake(create_df(spark, BRONZE, extra_ticks + ticks), table)
    assert ranked_ids == ["e-3", "e-3", "e-4", "e-4"]
    assert rows_of(table.read()) == rows_of(create_df(spark, BRONZE, ticks))
