"""Test that each stage removes exactly the documents injected for it. All text is synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCUMENT_COLUMNS,
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    documents,
    generate_text,
    split,
)
from tests.support import create_df, rows_of
from tickflow.llm.corpus import SCHEMAS, read_corpus_table
from tickflow.sources.dataset import table_path

CLEAN = range(150)
TOXIC = range(150, 180)
COPIES = range(180, 190)
LEAKS = range(190, 195)
BENCHMARK_ITEM = generate_text(999, 25)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    texts = [generate_text(doc_id, 80) for doc_id in CLEAN]
    texts += [
        f"{generate_text(doc_id, 40)} grubnik {generate_text(-doc_id - 500, 40)} zarf"
        for doc_id in TOXIC
    ]
    texts += [texts[doc_id % 3].upper() for doc_id in COPIES]
    texts += [
        f"{generate_text(doc_id, 60)} {BENCHMARK_ITEM.replace(' ', ' an edit ', 1)}"
        for doc_id in LEAKS
    ]
    rows = [(i, text, "en", "abc"[i % 3], len(text)) for i, text in enumerate(texts)]
    tables = {
        "documents": documents(spark, rows),
        "labels": create_df(
            spark, SCHEMAS["labels"], [(i, 1, int(i in TOXIC)) for i in range(170)]
        ),
        "benchmark": create_df(spark, SCHEMAS["benchmark"], [(0, BENCHMARK_ITEM)]),
    }
    data_dir = str(tmp_path_factory.mktemp("planted"))
    for name, df in tables.items():
        df.write.parquet(table_path(data_dir, name))
    return data_dir


def run_stages(spark, workspace, docs, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        docs = workspace.keep(stage(spark, docs, data_dir))
        yield docs


def test_each_stage_produces_expected_output(spark, workspace, planted):
    docs = read_corpus_table(spark, planted, "documents")
    *filtered_dfs, mixed_df, sharded_df = run_stages(spark, workspace, docs, planted)
    assert all(df.dtypes == docs.dtypes for df in (*filtered_dfs, mixed_df))
    retained_ids = [
        [doc_id for (doc_id,) in rows_of(df, "doc_id")] for df in filtered_dfs
    ]
    assert retained_ids == [[*CLEAN, *COPIES, *LEAKS], [*CLEAN, *LEAKS], [*CLEAN]]
    word_counts = Counter()
    for source, text, n_chars in rows_of(mixed_df, "source", "text", "n_chars"):
        word_counts[source] += len(split(text))
        assert n_chars == len(text)
    assert word_counts == {"a": 7500, "b": 3000, "c": 1500}
    assert rows_of(sharded_df, *DOCUMENT_COLUMNS) == rows_of(mixed_df)
    assert {shard for (shard,) in rows_of(sharded_df, "shard")} == set(range(24))
    assert rows_of(corpus_pipeline.run(spark, planted)) == rows_of(sharded_df)


def test_all_stages_handle_edge_case_rows(spark, workspace, odd_docs, planted):
    *stage_dfs, sharded_df = run_stages(spark, workspace, odd_docs, planted)
    assert [df.count() for df in stage_dfs[:3]] == [len(EDGE_CASE_ROWS), 7, 7]
    for df in stage_dfs:
        assert_preserves_columns(df)
    assert rows_of(sharded_df, *DOCUMENT_COLUMNS) == rows_of(
        stage_dfs[-1], *DOCUMENT_COLUMNS
    )


def test_all_stages_handle_empty_input(spark, workspace, no_docs, planted):
    assert all(df.isEmpty() for df in run_stages(spark, workspace, no_docs, planted))
