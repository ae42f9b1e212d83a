"""Test benchmark matching against a dynamic programming edit distance reference."""

from __future__ import annotations

import tracemalloc
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    documents,
    read_exported_rows,
    generate_text,
)
from tests.support import create_df, rows_of
from tickflow.llm import decontamination, plans
from tickflow.llm.corpus import SCHEMAS
from tickflow.llm.decontamination import (
    PieceIndex,
    find_closest_substring,
    drop_contaminated,
    find_benchmark_items,
)


def benchmark(spark, items):
    return create_df(spark, SCHEMAS["benchmark"], items)


def build_piece_index(items, max_error_rate):
    return PieceIndex(
        pa.table({"item_id": range(len(items)), "text": items}), max_error_rate
    )


def reference_substring_distance(pattern, text):
    """Return the minimum edit distance to any substring of `text` and its earliest end offset."""
    column = list(range(len(pattern) + 1))
    best = (column[-1], 0)
    for end, symbol in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            gap_cost = min(prev_column[row + 1], column[-1]) + 1
            column.append(min(prev_column[row] + (pattern_symbol != symbol), gap_cost))
        best = min(best, (column[-1], end))
    return best


@settings(max_examples=300)
@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert find_closest_substring(pattern, text) == reference_substring_distance(
        pattern, text
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 700])
def test_finds_exactly_the_items_within_max_edit_distance(spark, block_bytes):
    rng = Random(0)
    items = [rng.choices("abcd", k=rng.randrange(1, 18)) for _ in range(25)]
    texts = [rng.choices("abcde", k=rng.randrange(60)) for _ in range(80)]
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := reference_substring_distance(item, text)[0])
        <= len(item) * 3 // 10
    ]
    docs = documents(spark, map(" ".join, texts))
    benchmark_rows = enumerate(map(" ".join, items))
    result_df = find_benchmark_items(
        docs, benchmark(spark, benchmark_rows), 0.3, block_bytes
    )
    matches_df = result_df.selectExpr("doc_id", "inline(matches)")
    assert {distance for _, _, distance in expected} >= {0, 1, 2, 3}
    assert rows_of(matches_df, "doc_id", "item_id", "distance") == expected


@pytest.mark.parametrize("at_once", [1, 7, 100])
def test_matches_are_independent_of_candidate_batch_size(monkeypatch, at_once):
    rng = Random(at_once)
    items = [" ".join(rng.choices("abc", k=rng.randrange(1, 15))) for _ in range(10)]
    texts = pa.array(
        [" ".join(rng.choices("abcd", k=rng.randrange(40))) for _ in range(20)]
    )
    expected = build_piece_index(items, 0.3).search(texts)
    monkeypatch.setattr(decontamination, "CANDIDATES_AT_ONCE", at_once)
    assert (
        len(expected.flatten()) > 20
        and build_piece_index(items, 0.3).search(texts) == expected
    )


def test_memory_is_bounded_when_items_and_texts_share_a_prefix():
    prefix = "which of the following is true"
    items = [f"{prefix} {generate_text(seed, 14)}" for seed in range(1000)]
    texts = [f"{prefix} {generate_text(seed, 30)}" for seed in range(1000, 1400)] + [
        items[7]
    ]
    index = build_piece_index(items, 0.2)
    tracemalloc.start()
    matches = index.search(pa.array(texts))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert matches.value_parent_indices().to_pylist() == [400]
    assert matches.flatten().field("item_id").to_pylist() == [7]
    assert peak_bytes < 30 << 20


def test_multi_block_search_matches_single_block_without_persisting_text(
    spark, odd_docs
):
    items = [
        (None, generate_text(3, 50)),
        (4, generate_text(3, 50)),
        (4, generate_text(3, 50).upper()),
        (5, generate_text(2, 60)),
    ]
    single_block_df, multi_block_df = (
        find_benchmark_items(odd_docs, benchmark(spark, items), block_bytes=n_bytes)
        for n_bytes in (1 << 20, 400)
    )
    assert sorted(multi_block_df.collect(), key=repr) == sorted(
        single_block_df.collect(), key=repr
    )
    assert "text" not in spark.read.parquet(*multi_block_df.inputFiles()).columns


def test_matching_ignores_case_punctuation_and_whitespace(spark):
    item = "Which river flows through the old town of Straßburg today?"
    leaks = [
        "WHICH!! RIVER!! FLOWS!! THROUGH!! THE!! OLD!! TOWN!! OF!! STRASSBURG!! TODAY!!",
        "“which” | river | flows\nthrough the | very old town off straßburg today",
    ]
    texts = [f"Ü | quiz: {leak} and more" for leak in leaks] + [
        "Which river flows through hills"
    ]
    result_df = find_benchmark_items(
        documents(spark, texts), benchmark(spark, [(7, item)])
    )
    matched_spans = [
        [
            (match.item_id, match.distance, row.text[match.start : match.end])
            for match in row.matches
        ]
        for row in result_df.orderBy("doc_id").collect()
    ]
    assert matched_spans == [[(7, 0, leaks[0])], [(7, 2, leaks[1])], []]


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    suffix = " ".join(LONG_TEXT.split()[-30:])
    empty_items = [(1, None), (2, ""), (3, "?!")]
    benchmark_df = benchmark(
        spark, [*empty_items, (None, suffix), *[(4, generate_text(3, 50))] * 2]
    )
    result_df = find_benchmark_items(odd_docs, benchmark_df)
    matches = rows_of(
        result_df.selectExpr("doc_id", "inline(matches)"), "doc_id", "item_id", "end"
    )
    n_chars = len(generate_text(3, 50))
    assert matches == [
        (-(2**63), None, len(LONG_TEXT)),
        *[(5, 4, n_chars)] * 2,
        (6, 4, n_chars),
    ]
    clean_df = drop_contaminated(odd_docs, benchmark_df)
    assert clean_df.count() == len(EDGE_CASE_ROWS) - 4
    assert_preserves_columns(clean_df)
    assert drop_contaminated(odd_docs, benchmark(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )
    assert find_benchmark_items(no_docs, benchmark_df).isEmpty()


def test_plan_flags_documents_containing_benchmark_items(spark, sample_data):
    items = [
        item["text"].casefold() for item in read_exported_rows(sample_data, "benchmark")
    ]
    docs = (
        (doc["doc_id"], doc["text"].casefold())
        for doc in read_exported_rows(sample_data, "documents")
    )
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in docs]
    assert any(is_contaminated for _, is_contaminated in expected)
    result_df = plans.benchmark_overlap(spark, sample_data)
    assert rows_of(result_df, "doc_id", "contaminated") == sorted(expected)
