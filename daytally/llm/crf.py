"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) token tagging."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession

from daytally.errors import ModelError
from daytally.llm.texts import runs
from daytally.sources.files import create_json, exists, read_json

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

_CHAIN_TOKENS = 32
_LEARNING_RATE = 0.4
_REGULARISATION = 0.05


class Crf(NamedTuple):
    """CRF parameters: a weight per (tag, feature) pair and a transition score per tag pair."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Score each token's tags relative to ``OUTSIDE``, given one row per feature type."""
        scores = np.zeros((len(TAGS), features.shape[1]))
        for tag in (BEGIN, INSIDE):
            for feature_ids in features:
                scores[tag] += self.weights[tag].take(feature_ids)
        return scores.T

    def decode(self, emissions: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tag sequence, assuming ``OUTSIDE`` before and after it.

        A span of other tags is on the best path only if it outscores staying ``OUTSIDE``. Prefix
        sums give an upper bound on that gain for all spans at once, so Viterbi runs only on the few
        tokens in spans with a positive bound. The result is the same as decoding the full sequence.
        """
        relative_transitions = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        max_incoming = relative_transitions.max(axis=0)
        gains = np.maximum(
            *(emissions[:, tag] + max_incoming[tag] for tag in (BEGIN, INSIDE))
        )
        prefix_sums = np.concatenate([[0.0], np.cumsum(gains)])
        best_end = np.maximum.accumulate(prefix_sums[::-1])[::-1][1:]
        best_start = np.minimum.accumulate(prefix_sums)[:-1]
        is_candidate = (
            best_end - best_start + relative_transitions[BEGIN:, OUTSIDE].max() > 0
        )

        tags = np.full(len(emissions), OUTSIDE, np.int8)
        for start, end in zip(*runs(is_candidate)):
            tags[start:end] = viterbi(emissions[start:end], self.transitions)
        return tags


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> list[int]:
    """Return the highest-scoring tag sequence for tokens between two ``OUTSIDE`` tags."""
    incoming = transitions.T.tolist()
    scores, backpointers = [0.0, -np.inf, -np.inf], []
    for token_emissions in [*emissions.tolist(), [0.0] * len(TAGS)]:
        path_scores = [
            [score + weight for score, weight in zip(scores, row)] for row in incoming
        ]
        backpointers.append([row.index(max(row)) for row in path_scores])
        scores = [
            max(row) + emission for row, emission in zip(path_scores, token_emissions)
        ]
    path = [OUTSIDE]
    for pointers in backpointers[:0:-1]:
        path.append(pointers[path[-1]])
    return path[:0:-1]


def fit_crf(
    features: np.ndarray, tags: np.ndarray, feature_count: int, epochs: int = 40
) -> Crf:
    """Fit a CRF by maximising L2-regularised log-likelihood with AdaGrad on fixed-length chains."""
    num_chains = len(tags) // _CHAIN_TOKENS
    tags = tags[: num_chains * _CHAIN_TOKENS]
    used_features, feature_ids = np.unique(
        features[:, : len(tags)], return_inverse=True
    )
    observed = np.eye(len(TAGS))[tags]
    by_chain = observed.reshape(num_chains, _CHAIN_TOKENS, len(TAGS))
    observed_transitions = np.einsum("cti,ctj->ij", by_chain[:, :-1], by_chain[:, 1:])

    model = Crf(
        np.zeros((len(TAGS), len(used_features))), np.zeros((len(TAGS), len(TAGS)))
    )
    accumulators = [np.ones_like(param) for param in model]
    for _ in range(epochs):
        emissions = model.emissions(feature_ids).reshape(by_chain.shape)
        expected, expected_transitions = compute_marginals(emissions, model.transitions)
        errors = expected.reshape(observed.shape) - observed
        weight_grad = np.zeros_like(model.weights)
        for tag in (BEGIN, INSIDE):
            weight_grad[tag] = sum(
                np.bincount(row, errors[:, tag], len(used_features))
                for row in feature_ids
            )
        grads = weight_grad, expected_transitions - observed_transitions
        for param, grad, accumulator in zip(model, grads, accumulators):
            grad += _REGULARISATION * param
            accumulator += grad**2
            param -= _LEARNING_RATE * grad / np.sqrt(accumulator)

    weights = np.zeros((len(TAGS), feature_count), np.float32)
    weights[:, used_features] = model.weights
    return Crf(weights, model.transitions)


def save_crf(spark: SparkSession, model: Crf, path: str) -> None:
    """Save a model to a new JSON file, omitting features that were not seen in training."""
    used = np.flatnonzero(model.weights.any(axis=0))
    arrays = {
        "used": used,
        "weights": model.weights[:, used],
        "transitions": model.transitions,
    }
    payload = {name: array.tolist() for name, array in arrays.items()}
    create_json(spark, path, payload | {"feature_count": model.weights.shape[1]})


def load_crf(spark: SparkSession, path: str) -> Crf:
    """Load a saved model. Its predictions are identical to those of the original."""
    if not exists(spark, path):
        raise ModelError(f"there is no tagger at {path}")
    payload = read_json(spark, path)
    weights = np.zeros((len(TAGS), payload["feature_count"]), np.float32)
    weights[:, payload["used"]] = payload["weights"]
    return Crf(weights, np.array(payload["transitions"]))


def compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute tag marginals and expected transition counts with batched forward-backward."""
    potentials = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    exp_transitions = np.exp(transitions)
    forward = np.empty_like(potentials)
    backward = np.ones_like(potentials)
    incoming = np.ones_like(potentials[:, 0])
    for step in range(potentials.shape[1]):
        potentials[:, step] /= (incoming * potentials[:, step]).sum(
            axis=1, keepdims=True
        )
        forward[:, step] = incoming * potentials[:, step]
        incoming = forward[:, step] @ exp_transitions

    expected_transitions = np.zeros_like(exp_transitions)
    for step in range(potentials.shape[1] - 1, 0, -1):
        outgoing = potentials[:, step] * backward[:, step]
        backward[:, step - 1] = outgoing @ exp_transitions.T
        expected_transitions += forward[:, step - 1].T @ outgoing
    return forward * backward, expected_transitions * exp_transitions
