"""Test that every corpus plan returns one row per document for empty tables and blank texts."""

from __future__ import annotations

import pytest

from tests.support import create_df, rows_of
from tickflow.llm import plans
from tickflow.llm.corpus import SCHEMAS
from tickflow.sources.dataset import table_path

PLANS = [
    plans.repeated_passages,
    plans.benchmark_overlap,
    plans.toxicity_scores,
    plans.balanced_shards,
    plans.source_mix,
    plans.quality_verdicts,
    plans.near_duplicates,
    plans.token_lengths,
    plans.pseudonymised_texts,
]
EMPTY_TEXT_TABLES = {
    "documents": [(1, None), (2, ""), (3, " \n")],
    "labels": [(1, 1, 1), (2, 1, 0), (3, None, 1), (4, 0, None)],
    "benchmark": [(None, None)],
}


@pytest.fixture(
    scope="module", params=[{}, EMPTY_TEXT_TABLES], ids=["no rows", "no words"]
)
def export(request, spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("export"))
    for name, schema in SCHEMAS.items():
        create_df(spark, schema, request.param.get(name, [])).write.parquet(
            table_path(data_dir, name)
        )
    return data_dir, [row[:1] for row in request.param.get("documents", [])]


@pytest.mark.parametrize("plan", PLANS)
def test_returns_one_row_per_document(spark, export, plan):
    data_dir, doc_ids = export
    assert rows_of(plan(spark, data_dir), "doc_id") == doc_ids
