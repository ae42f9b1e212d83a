"""Toxicity detection: tag toxic words and score each text from its tags.

A conditional random field (CRF) is trained on word labels from a bounded sample, then applied to
every full text in a single pass with no shuffle. If only document labels are available, word labels
are first inferred by attributing each document's label to its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tickflow.llm.batches import (
    TokenizedBatch,
    map_text_batches,
    sanitised_text,
    word_spans,
)
from tickflow.llm.columns import bounded_sample
from tickflow.llm.crf import ChainCrf
from tickflow.llm.word_labels import infer_word_labels
from tickflow.session import ship_package

THRESHOLD = 0.5

_SPAN_TYPE = pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]
)
_PREDICTION_TYPE = pa.struct([("score", pa.float64()), ("spans", pa.list_(_SPAN_TYPE))])
_TAGGER_SCHEMA = (
    "features array<string>, weights array<double>, shared_weights array<double>"
)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    toxic_words: str | None = None,
    max_documents: int = 4000,
    max_bytes: int = 8 << 20,
) -> ChainCrf:
    """Fit a toxicity tagger on a sample of the labelled documents.

    Null labels and labels with no matching document are ignored, and texts are deduplicated.
    If there are no toxic examples, the tagger flags nothing.

    Args:
        docs: Documents; `doc_id` is only a join key, and `text` is the only model input.
        labels: DataFrame with `doc_id` and `toxic` (0 or 1).
        toxic_words: Column of `labels` holding the zero-based positions of the toxic words in each
            text. If omitted, they are inferred from `toxic`.
        max_documents: Maximum number of documents sampled per label.
        max_bytes: Maximum bytes of text sampled per label.
    """
    positions = F.col(toxic_words) if toxic_words else F.array()
    annotations = labels.select(
        "doc_id", "toxic", positions.cast("array<int>").alias("places")
    )
    # The sample is bounded, so train in a single task and collect only the fitted model.
    sample = _sample_training_texts(
        docs, annotations, max_documents, max_bytes
    ).repartition(1)
    ship_package(docs.sparkSession)
    model_rows = sample.mapInArrow(
        partial(_train_tagger, toxic_words is None), _TAGGER_SCHEMA
    ).collect()
    if not model_rows:
        return ChainCrf.blank()
    features, weights, shared_weights = model_rows[0]
    return ChainCrf(pa.array(features, pa.string()), np.array(weights), *shared_weights)


def score_toxicity(docs: DataFrame, tagger: ChainCrf) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 and the toxic `spans` of each full text.

    The score is the maximum marginal probability over the words, so length alone doesn't raise it.
    A span is a run of words with marginals of at least `THRESHOLD`, with `start` and `end` as
    zero-based code point offsets and its own `score`. Null texts and texts without words score 0.
    All rows are preserved, including duplicates. Existing `score` and `spans` columns are replaced.
    """
    prediction = _prediction_column(docs, tagger)
    return docs.withColumns(
        {"score": prediction["score"], "spans": prediction["spans"]}
    )


def drop_toxic(
    docs: DataFrame, tagger: ChainCrf, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the unmodified rows of `docs` that `score_toxicity` scores below `threshold`."""
    return docs.where(_prediction_column(docs, tagger)["score"] < threshold)


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Deterministically sample distinct labelled texts within per-label count and byte limits."""
    clean, toxic = (
        bounded_sample(labels.where(F.col("toxic") == label), max_documents)
        for label in (0, 1)
    )
    text_bytes = F.octet_length("text")
    cumulative_window = Window.partitionBy("toxic").orderBy(F.xxhash64("text"))
    return (
        docs.select("doc_id", sanitised_text().alias("text"))
        .join(F.broadcast(clean.unionByName(toxic)), "doc_id")
        .where(text_bytes <= max_bytes)
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"), F.max("places").alias("places"))
        .withColumn("n_bytes", F.sum(text_bytes).over(cumulative_window))
        .where(F.col("n_bytes") <= max_bytes)
    )


def _train_tagger(
    infer_labels: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    examples = [row for batch in batches for row in batch.to_pylist()]
    examples.sort(key=itemgetter("text"))
    words = TokenizedBatch.of(
        pa.array([row.pop("text") for row in examples], pa.string())
    ).folded()
    if infer_labels:
        tags = infer_word_labels(
            words, np.array([row["toxic"] for row in examples], bool)
        )
    else:
        tags = np.zeros(len(words.codes), bool)
        for doc_tags, row in zip(
            np.split(tags, words.bounds[1:]), examples, strict=False
        ):
            doc_tags[
                [pos for pos in row["places"] or [] if pos in range(len(doc_tags))]
            ] = True
    tagger = ChainCrf.fit(words, tags)
    yield pa.record_batch(
        {
            "features": pa.array([tagger.features], pa.list_(pa.string())),
            "weights": pa.array([tagger.weights], pa.list_(pa.float64())),
            "shared_weights": [[tagger.bias, tagger.coupling, tagger.solitude]],
        }
    )


def _prediction_column(docs: DataFrame, tagger: ChainCrf) -> Column:
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)
    return_type = from_arrow_type(_PREDICTION_TYPE)
    return map_text_batches(
        docs.sparkSession,
        lambda texts: _predict_batch(broadcast_tagger.value, texts),
        return_type,
    )


def _predict_batch(tagger: ChainCrf, texts: pa.Array) -> pa.Array:
    words = TokenizedBatch.of(texts).folded()
    marginals = tagger.marginals(words)
    scores = np.zeros(len(texts))
    has_words = np.diff(words.bounds) > 0
    scores[has_words] = np.maximum.reduceat(marginals, words.bounds[:-1][has_words])
    spans: list[list[tuple]] = [[] for _ in scores]
    for doc_index in np.flatnonzero(scores >= THRESHOLD):
        doc_marginals = marginals[words.bounds[doc_index] : words.bounds[doc_index + 1]]
        offsets = word_spans(texts[doc_index].as_py())
        boundaries = np.flatnonzero(
            np.diff(doc_marginals >= THRESHOLD, prepend=False, append=False)
        )
        for start, end in boundaries.reshape(-1, 2):
            spans[doc_index].append(
                (offsets[start][0], offsets[end - 1][1], doc_marginals[start:end].max())
            )
    return pa.array(zip(scores, spans, strict=True), _PREDICTION_TYPE)
