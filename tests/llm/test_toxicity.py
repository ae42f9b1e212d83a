"""Test CRF inference against brute-force enumeration, and toxicity predictions on unseen text.

The insults are nonsense words made up for these tests.
"""

from __future__ import annotations

import zlib
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    documents,
    generate_text,
)
from tests.support import collect_column, create_df, rows_of
from tickflow.llm import plans
from tickflow.llm.batches import TokenizedBatch
from tickflow.llm.corpus import SCHEMAS, is_held_out, read_corpus_table
from tickflow.llm.crf import ChainCrf, forward_backward
from tickflow.llm.toxicity import THRESHOLD, drop_toxic, fit_toxicity, score_toxicity
from tickflow.sources.dataset import table_path

INSULTS = ["grubnik", "zarf", "wuzzlehead", "wuzzleface", "wuzzlebrain"]
LABELS_SCHEMA = "doc_id long, toxic int"


def insulting(seed):
    rng = Random(seed)
    words = generate_text(seed, 60).split()
    for insult in rng.choices(INSULTS, k=2):
        words.insert(rng.randrange(60), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def tagger(spark):
    # A third of the toxic examples are near duplicates, whose benign rare words must not be flagged.
    near_duplicates = [f"{insulting(0)} harmless hobby copy{i}" for i in range(30)]
    texts = [
        *near_duplicates,
        *map(insulting, range(60)),
        *(generate_text(seed, 60) for seed in range(100, 400)),
    ]
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id < 90)) for doc_id in range(len(texts))],
    )
    return fit_toxicity(documents(spark, texts), labels_df)


@pytest.mark.parametrize("n_places", [1, 2, 9, 12])
def test_forward_backward_matches_brute_force(n_places):
    rng = np.random.default_rng(n_places)
    unary_potentials, pairwise_potentials = np.exp(3 * rng.normal(size=(2, n_places)))
    pairwise_potentials[[0, n_places // 2]] = 1
    tag_sequences = np.array(list(product((0, 1), repeat=n_places)))
    both_tagged = tag_sequences[:, 1:] * tag_sequences[:, :-1]
    weights = (unary_potentials**tag_sequences).prod(axis=1) * (
        pairwise_potentials[1:] ** both_tagged
    ).prod(axis=1)
    log_z, unary_marginals, pairwise_marginals = forward_backward(
        unary_potentials, pairwise_potentials
    )
    assert log_z == pytest.approx(np.log(weights.sum()))
    assert unary_marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert pairwise_marginals == pytest.approx(weights @ both_tagged / weights.sum())


def test_word_toxicity_can_depend_on_adjacent_word():
    texts = [
        "you big zarf there",
        "a big house there",
        "a big tree there",
        "you zarf there",
    ] * 30
    batch = TokenizedBatch.of(pa.array(texts))
    word_labels = [[0, 1, 1, 0], [0] * 4, [0] * 4, [0, 1, 0]] * 30
    crf = ChainCrf.fit(batch, np.concatenate(word_labels).astype(bool))
    toxic_context_prob, _, benign_context_prob, _ = crf.marginals(
        TokenizedBatch.of(pa.array(["big zarf", "big house"]))
    )
    assert crf.coupling > 0 and benign_context_prob < THRESHOLD < toxic_context_prob


def test_spans_cover_toxic_words_in_unseen_text(spark, tagger):
    texts = [
        "Ü ta  GRUBNIK, zarf! ro\nwuzzlenose",
        "harmless",
        LONG_TEXT,
        f"{LONG_TEXT} zarf",
    ]
    scored_rows = (
        score_toxicity(documents(spark, texts), tagger).orderBy("doc_id").collect()
    )
    span_texts = [
        [row.text[span.start : span.end] for span in row.spans] for row in scored_rows
    ]
    assert span_texts == [["GRUBNIK, zarf!", "wuzzlenose"], [], [], ["zarf"]]
    assert [round(row.score) for row in scored_rows] == [1, 0, 0, 1]


def test_learns_insult_that_only_co_occurs_with_another(spark):
    rare_insults = ["snorkle", ""] * 20
    texts = [
        f"{generate_text(n, 20)} zarf {generate_text(n + 50, 20)} {rare_insults[n]} {generate_text(n, 9)}"
        for n in range(40)
    ]
    texts += [generate_text(seed, 50) for seed in range(100, 400)]
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id < 40)) for doc_id in range(len(texts))],
    )
    model = fit_toxicity(documents(spark, texts), labels_df)
    scored_df = score_toxicity(
        documents(spark, ["ta zarf ro", "ta snorkle ro", LONG_TEXT]), model
    )
    assert list(map(round, collect_column(scored_df, "doc_id", "score"))) == [1, 1, 0]


def test_borderline_words_are_toxic_only_when_they_co_occur():
    texts = ["ta mild ro rude ne", "ta mild ro", "ta rude ro", "ta zarf ro"]
    word_labels = [[0, 1, 0, 1, 0], [0] * 3, [0] * 3, [0, 1, 0]]
    crf = ChainCrf.fit(
        TokenizedBatch.of(pa.array(texts * 30)),
        np.concatenate(word_labels * 30).astype(bool),
    )
    marginals = crf.marginals(TokenizedBatch.of(pa.array([*texts, ""])))
    assert marginals == pytest.approx(np.concatenate(word_labels), abs=0.2)


def test_uses_explicit_word_labels_when_provided(spark):
    docs_df = documents(
        spark, [f"{generate_text(seed, 5)} zarf grubnik" for seed in range(40)]
    )
    label_rows = [
        (doc_id, 1, [5, None, 99] if doc_id else None) for doc_id in range(40)
    ]
    model = fit_toxicity(
        docs_df, create_df(spark, f"{LABELS_SCHEMA}, bad array<int>", label_rows), "bad"
    )
    scored_df = score_toxicity(documents(spark, ["zarf", "grubnik"]), model)
    assert list(map(round, collect_column(scored_df, "doc_id", "score"))) == [1, 0]


def test_handles_edge_case_rows(spark, odd_docs, no_docs, tagger):
    scored_df = score_toxicity(odd_docs, tagger)
    scores = collect_column(scored_df, "doc_id", "score")
    assert (
        len(scores) == len(EDGE_CASE_ROWS)
        and scores.count(0) == 4
        and max(scores) < 0.5
    )
    assert_preserves_columns(scored_df, "score", "spans")
    assert_preserves_columns(drop_toxic(odd_docs, tagger))
    assert score_toxicity(no_docs, tagger).collect() == []


@pytest.mark.parametrize(
    "labels",
    [[], [(0, 1), (1, 0)], [(5, 0), (None, 1), (3, None)], [(5, 1), (5, 1), (6, 0)]],
)
def test_model_with_too_few_labels_does_not_flag_unrelated_text(
    spark, odd_docs, labels
):
    model = fit_toxicity(odd_docs, create_df(spark, LABELS_SCHEMA, labels))
    assert (
        drop_toxic(documents(spark, ["quite another text", None]), model).count() == 2
    )


def test_plan_detects_held_out_toxic_documents(spark, large_data):
    labels_df = read_corpus_table(spark, large_data, "labels")
    scores_pdf = (
        plans.toxicity_scores(spark, large_data)
        .drop("spans")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert list(scores_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores_pdf.doc_id
    ]
    assert (
        scores_pdf.score.between(0, 1).all()
        and (scores_pdf.predicted == (scores_pdf.score >= 0.5)).all()
    )
    positive_rate_by_label = (
        scores_pdf[scores_pdf.held_out].groupby("toxic").predicted.mean()
    )
    assert positive_rate_by_label[1] >= 0.85 and positive_rate_by_label[0] <= 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, sample_data, tmp_path):
    tables = {name: read_corpus_table(spark, sample_data, name) for name in SCHEMAS}
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    tables["labels"] = tables["labels"].withColumn("toxic", flipped_label)
    for name, df in tables.items():
        df.repartition(3).write.parquet(table_path(str(tmp_path), name))
    baseline_df, flipped_df = (
        plans.toxicity_scores(spark, data_dir)
        for data_dir in (sample_data, str(tmp_path))
    )
    assert rows_of(baseline_df, "doc_id", "score") == rows_of(
        flipped_df, "doc_id", "score"
    )
