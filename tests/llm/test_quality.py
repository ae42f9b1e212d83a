"""Test text statistics against a Python reference and the likelihood ratio on held-out labels."""

from __future__ import annotations

import math
import re
from collections import Counter
from random import Random

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    documents,
    read_exported_rows,
    generate_text,
    split,
)
from tests.support import assert_same_rows, collect_column, create_df, rows_of
from tickflow.llm import plans
from tickflow.llm.corpus import is_held_out, read_corpus_table
from tickflow.llm.quality import NgramRatio, fit_ngram_ratio, score_quality

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
NEUTRAL_MODEL = NgramRatio([0])


def reference_statistics(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeat_starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    repeat_positions = {
        start + offset for start in repeat_starts for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeat_positions),
        len(words) < 10 or 100 * len(repeat_positions) > 20 * len(words),
    )


def create_doc_ids_df(spark, *doc_ids):
    return create_df(spark, "doc_id long", [(doc_id,) for doc_id in doc_ids])


def test_statistics_match_reference_on_random_texts(spark):
    fragments = ["a", "b", "a ", "b ", "\n", " \n", "é#", "\U0001f600|", "\r", "\x0b"]
    rng = Random(0)
    weights = [1, 1, 9, 9, 3, 1, 1, 1, 1, 1]
    texts = [
        "".join(rng.choices(fragments, weights, k=rng.randrange(90)))
        for _ in range(400)
    ]
    scored_df = score_quality(documents(spark, texts), NEUTRAL_MODEL)
    expected = [
        (doc_id, *reference_statistics(text)) for doc_id, text in enumerate(texts)
    ]
    assert rows_of(scored_df, "doc_id", *STATISTIC_COLUMNS) == expected


def test_thresholds_are_inclusive(spark):
    def make_text(n_words, repeated_phrase=""):
        return " ".join(
            [repeated_phrase, *(f"w{i}" for i in range(n_words)), repeated_phrase]
        )

    texts = [
        make_text(9),
        make_text(10),
        make_text(40, "a b c d e"),
        make_text(39, "a b c d e"),
    ]
    scored_df = score_quality(documents(spark, texts), NEUTRAL_MODEL, min_log_ratio=0)
    assert collect_column(scored_df, "doc_id", "kept") == [False, True, True, False]


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    docs = documents(spark, ["a b", "a!"])
    model = fit_ngram_ratio(
        docs, create_doc_ids_df(spark, 0), n_buckets=1000, prior_per_bucket=0.003
    )
    # "a" is 2 of the 6 n-grams. The 3 trusted ones are smoothed with 3 pseudocounts from all 6.
    shared, trusted, untrusted = (math.log(ratio) for ratio in (1, 1.5, 0.5))
    expected = [(shared + 2 * trusted) / 3, (shared + 2 * untrusted) / 3]
    scores = collect_column(score_quality(docs, model), "doc_id", "log_ratio")
    assert scores == pytest.approx(expected, abs=1e-6)


def test_classification_is_independent_of_text_length(spark):
    clean_texts = [generate_text(seed, 200) for seed in range(60)] + [
        generate_text(60, 12),
        generate_text(61, 5000),
    ]
    noisy_texts = [
        generate_text(100 + n, n).replace(" ", "$$$ | ") for n in (12, 200, 300, 1000)
    ]
    docs = documents(spark, clean_texts + noisy_texts)
    scored_df = score_quality(
        docs, fit_ngram_ratio(docs, create_doc_ids_df(spark, *range(30)), n_buckets=512)
    )
    assert collect_column(scored_df, "doc_id", "kept") == [True] * len(clean_texts) + [
        False
    ] * len(noisy_texts)


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    scored_df = score_quality(
        odd_docs, fit_ngram_ratio(odd_docs, create_doc_ids_df(spark, None, 5, 5, 404))
    )
    expected = [
        (doc_id, *reference_statistics(text)) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_same_rows(rows_of(scored_df, "doc_id", *STATISTIC_COLUMNS), expected)
    assert_preserves_columns(scored_df, *STATISTIC_COLUMNS, "kept", "log_ratio")
    assert not any(fit_ngram_ratio(odd_docs, create_doc_ids_df(spark)).log_ratios)
    assert (
        score_quality(
            no_docs, fit_ngram_ratio(no_docs, create_doc_ids_df(spark, 1))
        ).collect()
        == []
    )


def test_plan_keeps_high_quality_held_out_docs_without_python_udfs_or_shuffles(
    spark, sample_data, capsys
):
    scored_df = plans.quality_verdicts(spark, sample_data)
    scored_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
    docs = read_exported_rows(sample_data, "documents")
    expected = [(doc["doc_id"], *reference_statistics(doc["text"])) for doc in docs]
    assert_same_rows(rows_of(scored_df, "doc_id", *STATISTIC_COLUMNS), expected)
    labels_df = read_corpus_table(spark, sample_data, "labels").where(is_held_out())
    held_out_pdf = (
        scored_df.where("NOT base_failed").join(labels_df, "doc_id").toPandas()
    )
    retention_rates = held_out_pdf.groupby("quality").kept.mean()
    assert retention_rates[1] >= 0.98 and retention_rates[0] <= 0.2
