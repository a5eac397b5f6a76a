"""A linear-chain conditional random field for BIO (begin, inside, outside) tagging.

Tokens are represented by a matrix of feature ids, with one row per feature template and one column per
token. Sequence ``i`` spans the tokens from ``bounds[i]`` up to ``bounds[i + 1]``, and is implicitly
padded with an ``OUTSIDE`` tag at each end.
"""

from dataclasses import dataclass

import numpy as np

from spotgrid.llm.texts import concat_ranges

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)
_LEARNING_RATE, _RIDGE = 0.4, 0.05


@dataclass(frozen=True)
class LinearChainCrf:
    """A CRF where ``weights[f, y]`` scores tag ``y`` for feature ``f`` and ``transitions[x, y]`` scores it after ``x``."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        return sum(
            self.weights.take(feature_ids, axis=0) for feature_ids in features
        ).astype(float)

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tags. Viterbi decoding skips tokens that are provably ``OUTSIDE``."""
        emissions = self.emissions(features)
        tags = np.full(features.shape[1], OUTSIDE, np.int8)
        candidates = np.flatnonzero(self._may_leave_outside(emissions))
        split_points = (
            np.flatnonzero((np.diff(candidates) > 1) | np.isin(candidates[1:], bounds))
            + 1
        )
        for span in np.split(candidates, split_points):
            tags[span] = _viterbi(emissions[span].tolist(), self.transitions.T.tolist())
        return tags

    def _may_leave_outside(self, emissions: np.ndarray) -> np.ndarray:
        """Flag tokens in any span whose score upper bound is at least the score of tagging it all ``OUTSIDE``."""
        relative_transitions = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        max_inner = relative_transitions[BEGIN:, BEGIN:].max()
        gains = (
            np.maximum(emissions[:, BEGIN], emissions[:, INSIDE])
            - emissions[:, OUTSIDE]
            + max_inner
        )
        prefix_sums = np.r_[0, np.cumsum(gains)]
        max_gains = np.maximum.accumulate(prefix_sums[:0:-1])[
            ::-1
        ] - np.minimum.accumulate(prefix_sums[:-1])
        return (
            max_gains
            + relative_transitions[OUTSIDE, BEGIN:].max()
            + relative_transitions[BEGIN:, OUTSIDE].max()
            - max_inner
            >= 0
        )


def _viterbi(
    emissions: list[list[float]], incoming_transitions: list[list[float]]
) -> list[int]:
    scores, backpointers = [0.0, -np.inf, -np.inf], []
    for emission in [*emissions, [0.0] * len(TAGS)]:
        path_scores = [
            [score + transition for score, transition in zip(scores, row)]
            for row in incoming_transitions
        ]
        best_scores = list(map(max, path_scores))
        backpointers.append(tuple(map(list.index, path_scores, best_scores)))
        scores = [
            score + emission_score
            for score, emission_score in zip(best_scores, emission)
        ]
    tags = [OUTSIDE]
    for previous_tags in backpointers[:0:-1]:
        tags.append(previous_tags[tags[-1]])
    return tags[:0:-1]


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    bounds: np.ndarray,
    n_features: int,
    steps: int,
) -> LinearChainCrf:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood with adaptive gradient ascent."""
    seen_ids, dense_ids = np.unique(features, return_inverse=True)
    bounds = np.unique(bounds)
    observed = np.eye(len(TAGS))[tags]
    padded_tags = np.insert(tags, bounds, OUTSIDE)
    observed_transitions = (
        np.eye(len(TAGS))[padded_tags[:-1]].T @ np.eye(len(TAGS))[padded_tags[1:]]
    )

    parameters, squared_gradients = np.zeros((2, len(seen_ids) + len(TAGS), len(TAGS)))
    model = LinearChainCrf(parameters[: len(seen_ids)], parameters[len(seen_ids) :])
    for _ in range(steps):
        expected, expected_transitions = compute_marginals(
            model.emissions(dense_ids), model.transitions, bounds
        )
        errors = np.tile((observed - expected).T, len(dense_ids))
        weight_gradient = np.column_stack(
            [np.bincount(dense_ids.ravel(), tag_errors) for tag_errors in errors]
        )
        gradient = (
            np.vstack([weight_gradient, observed_transitions - expected_transitions])
            - _RIDGE * parameters
        )
        squared_gradients = 0.8 * squared_gradients + gradient**2
        parameters += _LEARNING_RATE * gradient / np.sqrt(squared_gradients + 1.0)

    weights = np.zeros((n_features, len(TAGS)), np.float32)
    weights[seen_ids] = model.weights
    return LinearChainCrf(weights, model.transitions.copy())


def compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token tag probabilities and expected transition counts with the forward-backward algorithm.

    Each step is vectorised across all sequences. Sequences must not be empty.
    """
    potentials = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    first_idx = bounds[:-1]
    last_idx = bounds[1:] - 1
    lengths = np.diff(bounds)
    forward, backward = np.empty((2, *potentials.shape))
    forward[first_idx], backward[last_idx] = (
        _normalise_rows(exp_transitions[OUTSIDE] * potentials[first_idx]),
        exp_transitions[:, OUTSIDE],
    )
    for step in range(1, lengths.max()):
        fwd_idx = first_idx[lengths > step] + step
        bwd_idx = last_idx[lengths > step] - step
        forward[fwd_idx] = _normalise_rows(
            forward[fwd_idx - 1] @ exp_transitions * potentials[fwd_idx]
        )
        backward[bwd_idx] = _normalise_rows(
            (backward[bwd_idx + 1] * potentials[bwd_idx + 1]) @ exp_transitions.T
        )

    marginals = _normalise_rows(forward * backward)
    target_idx = concat_ranges(first_idx + 1, lengths - 1)
    source = forward[target_idx - 1]
    target = (backward * potentials)[target_idx]
    counts = exp_transitions * (
        source.T
        @ (target / (source @ exp_transitions * target).sum(axis=1, keepdims=True))
    )
    counts[OUTSIDE] += marginals[first_idx].sum(axis=0)
    counts[:, OUTSIDE] += marginals[last_idx].sum(axis=0)
    return marginals, counts


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
