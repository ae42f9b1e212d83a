"""Infer word-level toxicity labels from document-level labels.

Candidate features occur in toxic documents but rarely in clean ones. Most are simply rare or come
from a group of near-duplicates. An attribution test and a significance test identify the rest.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np

from tickflow.llm.batches import TokenizedBatch
from tickflow.llm.crf import word_features

# Minimum ratio of toxic to clean document frequency for a candidate feature.
MIN_LIFT = 20
# A word is labelled toxic if more than this many documents are attributed to its features.
MIN_ATTRIBUTION = 1.5
ATTRIBUTION_ITERATIONS = 100


def infer_word_labels(words: TokenizedBatch, is_toxic: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the words that contribute to their document's toxic label.

    A word is flagged if its features are needed to explain some document labels. This finds a
    minimal set of words, so it misses an insult that always co-occurs with a more common one. A
    word is therefore also flagged if one of its features occurs in more unrelated toxic documents
    than any feature would by chance.
    """
    if not len(words.codes):
        return np.zeros(0, bool)
    encoded = word_features(words.distinct).dictionary_encode()
    features = (
        encoded.indices.to_numpy().astype(np.int64).reshape(-1, len(words.distinct))
    )
    doc_indices = np.repeat(np.arange(len(is_toxic)), np.diff(words.bounds))
    n_features = len(encoded.dictionary)
    count = partial(np.bincount, minlength=n_features)
    log_ratios, candidates = np.zeros(n_features), []
    for feature_row in features:
        _, positions = np.unique(
            feature_row[words.codes] * len(is_toxic) + doc_indices, return_index=True
        )
        feature_ids = feature_row[words.codes[positions]]
        in_toxic = is_toxic[doc_indices[positions]]
        n_toxic = count(feature_ids[in_toxic])
        n_clean = count(feature_ids[~in_toxic])
        has_lift = n_toxic * (~is_toxic).sum() >= MIN_LIFT * n_clean * is_toxic.sum()
        candidates.append(
            np.stack([feature_ids, positions])[:, in_toxic & has_lift[feature_ids]]
        )
        log_ratios += has_lift * _lift_log_likelihood_ratio(
            n_toxic, n_clean, in_toxic.mean()
        )
    feature_ids, positions = np.hstack(candidates)
    attribution = _estimate_feature_attribution(
        feature_ids, doc_indices[positions], n_features
    )
    is_significant = log_ratios / _near_duplicate_group_sizes(
        words, feature_ids, positions, n_features
    ) > math.log(n_features)
    is_toxic_word = (
        attribution[features].sum(axis=0) > MIN_ATTRIBUTION
    ) | is_significant[features].any(axis=0)
    return is_toxic_word[words.codes] & is_toxic[doc_indices]


def _estimate_feature_attribution(
    feature_ids: np.ndarray, doc_indices: np.ndarray, n_features: int
) -> np.ndarray:
    """Estimate how many documents each feature explains, using expectation maximisation.

    Each document splits a unit weight among its candidate features in proportion to their total
    attribution. Iterating concentrates the attribution on a few recurring features.
    """
    attribution = np.bincount(feature_ids, minlength=n_features)
    for _ in range(ATTRIBUTION_ITERATIONS):
        weights = attribution[feature_ids]
        attribution = np.bincount(
            feature_ids,
            weights / np.bincount(doc_indices, weights)[doc_indices],
            n_features,
        )
    return attribution


def _lift_log_likelihood_ratio(
    n_toxic: np.ndarray, n_clean: np.ndarray, toxic_fraction: float
) -> np.ndarray:
    """Compute the log-likelihood ratio of `MIN_LIFT` versus no lift.

    Under the null hypothesis, it exceeds ln(n) with probability at most 1/n.
    """
    mean_lift = 1 + (MIN_LIFT - 1) * toxic_fraction
    return n_toxic * math.log(MIN_LIFT) - (n_toxic + n_clean) * math.log(mean_lift)


def _near_duplicate_group_sizes(
    words: TokenizedBatch,
    feature_ids: np.ndarray,
    positions: np.ndarray,
    n_features: int,
) -> np.ndarray:
    """Estimate, per feature, how many documents typically share the same adjacent word.

    Near-duplicates share this context, and each group should count as a single observation.
    """
    doc_counts = np.maximum(np.bincount(feature_ids, minlength=n_features), 1)
    group_sizes = np.ones(n_features)
    for offset in (-1, 1):
        neighbours = words.codes.take(positions + offset, mode="clip")
        contexts, counts = np.unique_counts(
            feature_ids * len(words.distinct) + neighbours
        )
        sum_squares = np.bincount(
            contexts // len(words.distinct), counts**2, n_features
        )
        group_sizes = np.maximum(group_sizes, sum_squares / doc_counts)
    return group_sizes
