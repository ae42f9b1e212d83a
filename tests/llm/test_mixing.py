"""Test that each source meets its word budget exactly, taking documents in a fixed random order."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from random import Random

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    documents,
    read_exported_rows,
    generate_text,
    split,
)
from tests.support import create_df, rows_of
from tickflow.llm import plans
from tickflow.llm.mixing import (
    capped_targets,
    mix_sources,
    named_weights,
    plan_mix,
    round_robin_weights,
)

WEIGHTS = {"hot": 1, "rare": 5, "plain": 2}
WEIGHT_BY_NAME = named_weights(WEIGHTS)


def reference_capped_targets(caps, weights, budget):
    """Cap oversized targets and redistribute the remaining budget until none exceeds its cap."""
    capped = {}
    while len(capped) < len(caps):
        uncapped = {source: weights[source] for source in caps if source not in capped}
        scale = Fraction(budget - sum(capped.values()), sum(uncapped.values()))
        newly_capped = {
            source: caps[source]
            for source in uncapped
            if scale * uncapped[source] > caps[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped
    return capped


def count_words_by_source(rows):
    counts = Counter()
    for source, text in rows:
        counts[source] += len(split(text))
    return counts


def expected_source_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    return reference_capped_targets(
        {source: 3 * size for source, size in sizes.items()}, weights, sizes.total()
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rng = Random(0)
    sources = ["hot"] * 600 + ["plain"] * 200 + ["rare"] * 9 + ["unweighted"] * 5
    rows = (
        (i, generate_text(i, rng.randrange(40)), "en", source)
        for i, source in enumerate(sources)
    )
    return documents(spark, rows)


@given(
    st.lists(st.tuples(st.integers(0, 50), st.integers(1, 5))),
    st.sampled_from([1, 2, 3, 4]),
)
@example([(1, 5), (6, 5), (40, 5), (200, 1)], 1)
def test_capped_targets_match_reference(spark, sources, budget_share):
    sizes, weights = (dict(enumerate(source[i] for source in sources)) for i in (0, 1))
    caps = {name: 3 * size for name, size in sizes.items()}
    sources_df = create_df(
        spark, "source long, source_size long, weight long", zip(sizes, *zip(*sources))
    )
    targets = dict(
        rows_of(capped_targets(sources_df, budget_share, 3), "source", "target")
    )
    assert targets == pytest.approx(
        reference_capped_targets(caps, weights, budget_share * sum(sizes.values()))
    )


@pytest.mark.parametrize("range_bits", [1, 12])
def test_cutoff_matches_cumulative_sum_per_source(corpus, range_bits):
    sort_key = F.xxhash64(F.lit(0), "doc_id", "text")
    plan_pdf = (
        plan_mix(corpus, WEIGHT_BY_NAME, range_bits=range_bits)
        .orderBy(sort_key)
        .toPandas()
    )
    sizes = plan_pdf.groupby("source")["size"].sum()
    targets = reference_capped_targets(
        {name: 3 * int(sizes[name]) for name in WEIGHTS}, WEIGHTS, int(sizes.sum())
    )
    assert targets["hot"] < sizes["hot"] and targets["rare"] == 3 * sizes["rare"]
    for source, rows in plan_pdf.groupby("source"):
        remaining = round(targets.get(source, 0))
        expected_taken = [0] * len(rows)
        while remaining:
            for i, size in enumerate(rows["size"]):
                expected_taken[i] += min(size, remaining)
                remaining -= min(size, remaining)
        assert list(rows.taken) == expected_taken and set(rows.source_size) == {
            sizes[source]
        }


def test_mix_matches_planned_word_counts_and_truncates_at_most_one_text_per_source(
    corpus,
):
    original_texts = dict(rows_of(corpus, "doc_id", "text"))
    mixed_rows = rows_of(
        mix_sources(corpus.repartition(7), WEIGHT_BY_NAME), "doc_id", "text"
    )
    planned_counts = dict(
        rows_of(plan_mix(corpus, WEIGHT_BY_NAME).where("taken > 0"), "doc_id", "taken")
    )
    assert count_words_by_source(mixed_rows) == planned_counts
    assert all(original_texts[doc_id].startswith(text) for doc_id, text in mixed_rows)
    assert 1 <= sum(original_texts[doc_id] != text for doc_id, text in mixed_rows) <= 2


def test_handles_edge_case_rows(odd_docs, no_docs):
    targets = expected_source_targets(
        count_words_by_source((row[3], row[1]) for row in EDGE_CASE_ROWS)
    )
    plan_df = plan_mix(odd_docs, round_robin_weights(5, 2, 1))
    assert plan_df.count() == len(EDGE_CASE_ROWS)
    assert dict(rows_of(plan_df, "source", "target")) == pytest.approx(targets)
    assert_preserves_columns(plan_df, "size", "source_size", "target", "taken")
    mixed_df = mix_sources(odd_docs, round_robin_weights(5, 2, 1))
    assert count_words_by_source(rows_of(mixed_df, "source", "text")) == targets
    assert_preserves_columns(mixed_df)
    assert mix_sources(no_docs, WEIGHT_BY_NAME).collect() == []


def test_source_without_words_gets_zero_budget(spark):
    docs = documents(spark, [(0, None, None, "hot"), (1, "a b", None, "rare")])
    assert rows_of(plan_mix(docs, WEIGHT_BY_NAME), "doc_id", "target", "taken") == [
        (0, 0, 0),
        (1, 2, 2),
    ]


def test_high_cardinality_sources_are_weighted_in_code_point_order(spark):
    # The last two sources sort in opposite orders by code point and by UTF-16 code unit.
    sources = [None, "", *(f"{i * 7919:x}" for i in range(3000)), "～", "\U0001f600"]
    docs = documents(
        spark, [(i, "a b c d", "en", source) for i, source in enumerate(sources)]
    )
    targets = dict(
        rows_of(plan_mix(docs, round_robin_weights(5, 2, 1)), "source", "target")
    )
    assert targets == pytest.approx(
        expected_source_targets(Counter(dict.fromkeys(sources, 4)))
    )


def test_plan_assigns_source_weights_round_robin(spark, sample_data):
    rows = read_exported_rows(sample_data, "documents")
    docs = {doc["doc_id"]: (doc["source"], doc["text"]) for doc in rows}
    targets = expected_source_targets(count_words_by_source(docs.values()))
    sampled_words = Counter()
    for row in plans.source_mix(spark, sample_data).collect():
        source, text = docs.pop(row.doc_id)
        sampled_words[source] += row.taken
        assert row.size == len(split(text)) and row.taken <= 3 * row.size
        assert row.target == pytest.approx(float(targets[source]), rel=1e-14)
    assert not docs and sampled_words == {
        source: round(target) for source, target in targets.items()
    }
