"""Shards are balanced and ordered, have contiguous slots, and contain every row exactly once."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENT_COLUMNS,
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    documents,
    read_exported_rows,
)
from tests.support import assert_same_rows, rows_of
from tickflow.llm import plans
from tickflow.llm.sharding import assign_shards, grouped_key, write_shards


def boundary_errors(sharded_pdf, n_shards):
    """Assert that slots are contiguous and return each boundary's byte distance from an even split."""
    for _, slots in sharded_pdf.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    cumulative_bytes = np.bincount(
        sharded_pdf.shard, sharded_pdf["size"], n_shards
    ).cumsum()
    return abs(
        cumulative_bytes - cumulative_bytes[-1] * np.arange(1, n_shards + 1) / n_shards
    )


@pytest.fixture(scope="module")
def uneven(spark):
    rng = Random(0)
    return documents(spark, ["é" * int(rng.expovariate(1 / 60)) for _ in range(5000)])


@pytest.mark.parametrize("tolerance", [0, 0.02])
def test_boundaries_are_within_tolerance_for_skewed_key(uneven, tolerance):
    # Nearly all keys fall in a tiny part of the key space, so the boundary search must narrow to it.
    key = F.when(F.col("doc_id") < 4990, F.col("doc_id")).otherwise(
        2**62 + F.col("doc_id")
    )
    sharded_pdf = assign_shards(
        uneven, 7, key, tolerance, range_bytes=20_000
    ).toPandas()
    max_error = max(
        tolerance * sharded_pdf["size"].sum() / 7, sharded_pdf["size"].max() / 2
    )
    assert boundary_errors(sharded_pdf, 7).max() <= max_error
    assert list(sharded_pdf.sort_values(["shard", "slot"]).doc_id) == list(range(5000))


def test_splits_only_groups_that_span_a_boundary(spark):
    texts = ["a third of all rows"] * 1000 + [
        f"a small group {n // 4:04}" for n in range(2000)
    ]
    sharded_pdf = assign_shards(
        documents(spark, texts), 12, grouped_key("text"), 0.02
    ).toPandas()
    assert (
        boundary_errors(sharded_pdf, 12).max() <= 0.02 * sharded_pdf["size"].sum() / 12
    )
    shards_per_text = sharded_pdf.groupby("text").shard.nunique()
    assert list(shards_per_text[shards_per_text > 1].index) == ["a third of all rows"]


def test_shuffles_once_and_round_trips_through_parquet(spark, uneven, tmp_path, capsys):
    sharded_df = assign_shards(uneven, 4, range_bytes=50_000)
    sharded_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    write_shards(sharded_df, f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert rows_of(written_df, *DOCUMENT_COLUMNS) == rows_of(uneven)
    rerun_df = assign_shards(uneven.repartition(5), 4, range_bytes=50_000)
    assert rows_of(written_df, "doc_id", "shard", "slot") == rows_of(
        rerun_df, "doc_id", "shard", "slot"
    )


def test_random_order_separates_duplicate_documents(spark):
    duplicated_df = documents(
        spark, [(doc_id, f"text {doc_id}") for doc_id in range(600)] * 3
    )
    sharded_df, rerun_df = (
        assign_shards(df, 3) for df in (duplicated_df, duplicated_df.repartition(5))
    )
    sharded_pdf = sharded_df.toPandas().sort_values(["shard", "slot"])
    assert boundary_errors(sharded_pdf, 3).max() <= 3 * sharded_pdf["size"].max() / 2
    assert (sharded_pdf.doc_id.diff() == 0).mean() < 0.02
    assert rows_of(sharded_df) == rows_of(rerun_df)


def test_handles_edge_case_rows(odd_docs, no_docs):
    for key in (None, F.col("doc_id"), F.lit(None)):
        sharded_df = assign_shards(odd_docs, 24, key)
        expected = [
            (doc_id, len((text or "").encode()) + 8)
            for doc_id, text, *_ in EDGE_CASE_ROWS
        ]
        assert_same_rows(rows_of(sharded_df, "doc_id", "size"), expected)
        assert (
            len(
                boundary_errors(
                    sharded_df.select("shard", "slot", "size").toPandas(), 24
                )
            )
            == 24
        )
    assert_preserves_columns(sharded_df, "size", "shard", "slot")
    assert assign_shards(no_docs, 24).collect() == []


def test_plan_produces_balanced_shards(spark, sample_data):
    result_df = plans.balanced_shards(spark, sample_data)
    texts = (
        (doc["doc_id"], doc["text"].encode())
        for doc in read_exported_rows(sample_data, "documents")
    )
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    ]
    assert_same_rows(rows_of(result_df.drop("shard", "slot")), expected)
    sharded_pdf = result_df.toPandas()
    assert boundary_errors(sharded_pdf, 24).max() <= sharded_pdf["size"].max() / 2
