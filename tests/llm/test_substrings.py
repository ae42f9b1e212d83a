"""Test substring deduplication against a brute-force count of sliding word windows."""

from __future__ import annotations

from collections import Counter
from random import Random

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    documents,
    generate_text,
    split,
)
from tests.support import assert_same_rows, rows_of
from tickflow.llm import plans, plans_sql, substrings
from tickflow.llm.substrings import remove_repeated_passages
from tickflow.sources.dataset import table_path


def brute_force_remove_passages(rows, width):
    tokenized_docs = [(row[0], split(row[1])) for row in rows]

    def get_windows(words):
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    window_counts = Counter(
        window for _, words in tokenized_docs for window in get_windows(words)
    )
    for doc_id, words in tokenized_docs:
        starts = [
            start
            for start, window in enumerate(get_windows(words))
            if window_counts[window] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), remaining_words


def outcome(result_df):
    rows = rows_of(result_df, "doc_id", "n_words", "n_removed", "text")
    return [(*fields, split(text)) for *fields, text in rows]


@pytest.mark.parametrize(
    ("width", "block_bytes"), [(1, 1 << 20), (7, 1 << 20), (7, 40)]
)
def test_matches_brute_force_regardless_of_block_size(spark, width, block_bytes):
    rng = Random(width)
    texts = (" ".join(rng.choices("abc", k=rng.randrange(30))) for _ in range(120))
    rows = list(enumerate(texts))
    result_df = remove_repeated_passages(documents(spark, rows), width, block_bytes)
    assert_same_rows(outcome(result_df), list(brute_force_remove_passages(rows, width)))


def test_merges_windows_into_maximal_intervals_and_preserves_remaining_whitespace(
    spark,
):
    other_texts = ["a b c", "d e f", "x y z", "A b c", "p q", "r p q"]
    docs_df = documents(spark, ["keep\n\na b c  d e f\tthis  x y z", *other_texts])
    rows_by_id = {
        row.doc_id: row for row in remove_repeated_passages(docs_df, 3).collect()
    }
    assert rows_by_id[0].text == "keep\n\nthis  "
    assert [tuple(interval) for interval in rows_by_id[0].removed] == [(1, 7), (8, 11)]
    assert [rows_by_id[doc_id].text for doc_id in range(1, 7)] == [
        "",
        "",
        "",
        "A b c",
        "p q",
        "r p q",
    ]


def test_detects_repeats_within_a_document_but_not_spanning_document_boundaries(spark):
    result_df = remove_repeated_passages(
        documents(spark, ["a a a a b", "c d", "e", "c d e"]), 3
    )
    assert rows_of(result_df, "doc_id", "text") == [
        (0, "b"),
        (1, "c d"),
        (2, "e"),
        (3, "c d e"),
    ]


def test_removes_common_passage_from_every_document(spark):
    texts = [
        f"own{doc_id} {generate_text(0, 60)} end{doc_id}" for doc_id in range(2000)
    ]
    result_df = remove_repeated_passages(documents(spark, texts), block_bytes=50_000)
    assert rows_of(result_df, "doc_id", "text") == [
        (n, f"own{n} end{n}") for n in range(2000)
    ]


def test_heavily_duplicated_rows_bypass_blocks_but_their_windows_are_counted(
    spark, monkeypatch
):
    def send_with_row_limit(
        width, n_buckets, block, send_hashes=substrings._send_hashes
    ):
        if len(block) > 50:
            raise MemoryError("too many rows met in one block")
        return send_hashes(width, n_buckets, block)

    monkeypatch.setattr(substrings, "_send_hashes", send_with_row_limit)
    duplicate_text = f"\n {generate_text(0, 60)} "
    rows = [(None, duplicate_text), (7, "too short"), (8, None)] * 500
    rows += [(1, f"own {duplicate_text} end"), (2, generate_text(1, 2000))]
    result_df = remove_repeated_passages(documents(spark, rows), block_bytes=10_000)
    assert_same_rows(outcome(result_df), list(brute_force_remove_passages(rows, 35)))
    baseline_df = remove_repeated_passages(documents(spark, rows[-8:]))
    assert rows_of(result_df.distinct()) == rows_of(baseline_df.distinct())


def test_preserves_extra_columns_of_any_type(spark):
    extra_columns = {
        "seen": F.timestamp_micros("doc_id"),
        "price": F.col("doc_id").cast("decimal(20, 2)"),
        "tags": F.create_map(
            "lang", F.array(F.struct("source", F.lit(b"\xff").alias("mark")))
        ),
    }
    docs_df = documents(spark, ["a b c", "a b d"]).withColumns(extra_columns)
    result_df = remove_repeated_passages(docs_df, 2)
    assert result_df.dtypes[: len(docs_df.columns)] == docs_df.dtypes
    assert sorted(result_df.select(*extra_columns).collect()) == sorted(
        docs_df.select(*extra_columns).collect()
    )


def test_handles_edge_case_rows(odd_docs, no_docs):
    result_df = remove_repeated_passages(odd_docs)
    assert_same_rows(
        outcome(result_df), list(brute_force_remove_passages(EDGE_CASE_ROWS, 35))
    )
    assert_preserves_columns(result_df, "n_words", "n_removed", "removed")
    assert remove_repeated_passages(no_docs).isEmpty()


def test_plan_matches_reference_sql(spark, sample_data):
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(sample_data, "documents")).create_view("documents")
        expected = conn.sql(plans_sql.REPEATED_PASSAGES).fetchall()
    assert any(n_removed for _, _, n_removed, _ in expected)
    assert_same_rows(rows_of(plans.repeated_passages(spark, sample_data)), expected)
