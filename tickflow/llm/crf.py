"""A linear-chain conditional random field (CRF) for binary word tagging.

The score of a tag sequence is the sum of its positive words' scores, plus `coupling` for each
adjacent positive pair. With two tags, this is equivalent to a full transition matrix within a
chain. A word's score is the bias plus the weights of its features: the whole word and its prefixes.
`solitude` is added if no other word in the text was ever tagged positive in training, since an
ambiguous word may be harmless in isolation.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickflow.llm.batches import TokenizedBatch

STEM_LENGTHS = (4, 5, 6)
# Clip scores so products of a few potentials stay finite. Odds of e ** 40 are effectively certain.
_MAX_SCORE = 40.0
# Context words included in the training chain on each side of a word that has a feature.
_CONTEXT_RADIUS = 2


def word_features(vocabulary: pa.Array) -> pa.Array:
    """Return the whole-word and prefix feature names of each word, grouped by feature type."""
    stems = {n: pc.utf8_slice_codeunits(vocabulary, 0, n) for n in STEM_LENGTHS}
    groups = {"word": vocabulary, **stems}.items()
    return pa.concat_arrays(
        [pc.binary_replace_slice(values, 0, 0, f"{kind}:") for kind, values in groups]
    )


@dataclass(frozen=True)
class ChainCrf:
    """A fitted CRF. Features never seen on a positive word in training have zero weight."""

    features: pa.Array
    weights: np.ndarray
    bias: float
    coupling: float
    solitude: float

    @classmethod
    def blank(cls) -> ChainCrf:
        """Return an empty model that tags no words as positive."""
        return cls(pa.array([], pa.string()), np.zeros(0), -_MAX_SCORE, 0.0, 0.0)

    @classmethod
    def fit(
        cls, batch: TokenizedBatch, tags: np.ndarray, l2: float = 0.1, n_steps: int = 60
    ) -> ChainCrf:
        """Fit per-word tags by maximising log-likelihood minus `l2` / 2 times the squared weights.

        Most words have no features and are far from any word that does. They only inform the bias,
        so they are counted as independent words and excluded from the forward-backward pass.
        """
        positive_counts = np.bincount(batch.codes[tags], minlength=len(batch.distinct))
        features = word_features(batch.distinct.filter(positive_counts > 0)).unique()
        if not len(features):
            return cls.blank()
        feature_ids = _feature_indices(batch, features)
        has_previous = _has_previous_word(batch)
        positions = _context_indices(
            (feature_ids < len(features)).any(axis=0)[batch.codes]
        )
        codes = batch.codes[positions]
        n_excluded = len(batch.codes) - len(positions)
        has_transition = has_previous[positions] & (np.diff(positions, prepend=-2) == 1)
        is_isolated = _is_isolated_feature(batch, feature_ids < len(features))[
            positions
        ]

        def compute_sufficient_stats(
            unary_probs: np.ndarray, pair_probs: np.ndarray, n_excluded_positive: float
        ) -> np.ndarray:
            word_counts = np.bincount(codes, unary_probs, len(positive_counts))
            feature_counts = np.bincount(
                feature_ids.ravel(), np.tile(word_counts, len(feature_ids))
            )
            global_stats = (
                unary_probs.sum() + n_excluded_positive,
                pair_probs @ has_transition[1:],
                unary_probs @ is_isolated,
            )
            return np.append(feature_counts[: len(features)], global_stats)

        labels = tags[positions].astype(float)
        observed = compute_sufficient_stats(labels, labels[1:] * labels[:-1], 0)
        penalty = np.append(np.full(len(features), l2), [0, 1, 1])

        def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = cls(features, params[:-3], *params[-3:])
            potentials = model._potentials(
                codes, feature_ids, has_transition, is_isolated
            )
            log_z, unary_probs, pair_probs = forward_backward(*potentials)
            bias_log_z = np.logaddexp(0, model.bias)
            expected = compute_sufficient_stats(
                unary_probs, pair_probs, n_excluded * math.exp(model.bias - bias_log_z)
            )
            penalty_grad = penalty * params
            loss = (
                log_z + n_excluded * bias_log_z - params @ (observed - penalty_grad / 2)
            )
            return loss, expected - observed + penalty_grad

        initial_params = np.append(
            np.zeros(len(features)), [math.log(tags.mean()), 0, 0]
        )
        best_params = _minimise_lbfgs(
            compute_loss, initial_params, 1 / (observed + 1), n_steps
        )
        return cls(features, best_params[:-3], *best_params[-3:])

    def marginals(self, batch: TokenizedBatch) -> np.ndarray:
        """Return each word's marginal probability of a positive tag, given its full text."""
        feature_ids = _feature_indices(batch, self.features)
        is_isolated = _is_isolated_feature(batch, feature_ids < len(self.features))
        return forward_backward(
            *self._potentials(
                batch.codes, feature_ids, _has_previous_word(batch), is_isolated
            )
        )[1]

    def _potentials(
        self,
        codes: np.ndarray,
        feature_ids: np.ndarray,
        has_transition: np.ndarray,
        is_isolated: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = self.bias + np.append(self.weights, 0)[feature_ids].sum(axis=0)
        unary, isolated_unary, pairwise = (
            np.exp(np.clip(score, -_MAX_SCORE, _MAX_SCORE))
            for score in (scores, scores + self.solitude, self.coupling)
        )
        return np.where(is_isolated, isolated_unary[codes], unary[codes]), np.where(
            has_transition, pairwise, 1.0
        )


def forward_backward(
    unary: np.ndarray, pairwise: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the log partition function and the marginals of each position and adjacent pair.

    Args:
        unary: Potential for a positive tag at each position.
        pairwise: Potential for positive tags at both a position and its predecessor. A value of 1
            marks a chain boundary, so multiple chains can be concatenated.
    """
    forward = _forward_odds(unary, pairwise)
    backward = _forward_odds(unary[::-1], np.roll(pairwise, -1)[::-1])[::-1]
    marginal_odds = forward * backward / unary
    pair_weights = forward[:-1] * backward[1:] * pairwise[1:]
    pair_probs = pair_weights / (1 + forward[:-1] + backward[1:] + pair_weights)
    return np.log1p(forward).sum(), marginal_odds / (1 + marginal_odds), pair_probs


def _forward_odds(unary: np.ndarray, pairwise: np.ndarray) -> np.ndarray:
    """Compute the forward odds of a positive tag at each position, given the positions up to it.

    The chain is reshaped into columns for vectorised processing. The first pass computes the linear
    map each column applies to its incoming message, which determines those messages. The second
    pass starts from them. The result is exact, and one long text costs no more than many short ones.
    """
    size = math.isqrt(len(unary)) + 1
    rows = list(
        zip(
            _to_square_matrix(unary, size),
            _to_square_matrix(pairwise, size),
            strict=True,
        )
    )
    negative, positive = np.repeat(np.eye(2)[:, :, None], size, axis=2)
    for unary_row, pairwise_row in rows:
        negative, positive = negative + positive, unary_row * (
            negative + pairwise_row * positive
        )
        scale = 1 / (negative[0] + negative[1])
        negative *= scale
        positive *= scale
    incoming = [0.0]
    for (a, b), (c, d) in zip(negative.T.tolist(), positive.T.tolist(), strict=True):
        incoming.append((c + d * incoming[-1]) / (a + b * incoming[-1]))
    result = np.empty((size, size))
    message = np.array(incoming[:-1])
    for row, (unary_row, pairwise_row) in enumerate(rows):
        result[row] = message = unary_row * (1 + pairwise_row * message) / (1 + message)
    return result.T.ravel()[: len(unary)]


def _to_square_matrix(values: np.ndarray, size: int) -> np.ndarray:
    padded = np.pad(values, (0, size * size - len(values)), constant_values=1)
    return np.ascontiguousarray(padded.reshape(size, size).T)


def _feature_indices(batch: TokenizedBatch, features: pa.Array) -> np.ndarray:
    """Return feature indices by feature type and distinct word, or `len(features)` if unknown."""
    indices = pc.index_in(word_features(batch.distinct).cast(features.type), features)
    return (
        indices.fill_null(len(features)).to_numpy().reshape(len(STEM_LENGTHS) + 1, -1)
    )


def _has_previous_word(batch: TokenizedBatch) -> np.ndarray:
    """Flag words that have a preceding word in the same text."""
    has_previous = np.ones(len(batch.codes) + 1, bool)
    has_previous[batch.bounds] = False
    return has_previous[:-1]


def _is_isolated_feature(batch: TokenizedBatch, has_feature: np.ndarray) -> np.ndarray:
    """Flag words that have a feature when no other word in their text has a whole-word feature."""
    is_known = has_feature[0][batch.codes]
    n_known = np.diff(np.flatnonzero(is_known).searchsorted(batch.bounds))
    has_other_known = n_known.repeat(np.diff(batch.bounds)) > is_known
    return has_feature.any(axis=0)[batch.codes] & ~has_other_known


def _context_indices(mask: np.ndarray) -> np.ndarray:
    dilated_mask = np.convolve(mask, np.ones(2 * _CONTEXT_RADIUS + 1, bool))
    return np.flatnonzero(dilated_mask[_CONTEXT_RADIUS:-_CONTEXT_RADIUS])


def _minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    scales: np.ndarray,
    n_steps: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search; `scales` is the initial inverse Hessian diagonal."""
    loss, gradient = loss_fn(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=n_steps)
    for _ in range(n_steps):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        direction = direction * scales
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ (scales * grad_diff))
        for step, grad_diff in history:
            direction += (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            ) * step
        while (trial := loss_fn(params + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        if direction @ (trial[1] - gradient) <= 1e-12:
            break
        history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
    return params
