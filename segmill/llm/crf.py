"""A binary linear-chain conditional random field (CRF), vectorised over many chains."""

from dataclasses import dataclass

import numpy as np

from segmill.llm.batches import ragged_arange
from segmill.llm.fitting import minimise, sigmoid


class ChainLayout:
    """Indices and boundary masks for chains of the given sizes, concatenated into a flat array."""

    def __init__(self, sizes: np.ndarray) -> None:
        self.sizes = sizes
        self.owners = np.repeat(np.arange(len(sizes)), sizes)
        positions = ragged_arange(sizes)
        self.is_first = positions == 0
        self.is_last = positions == sizes[self.owners] - 1
        self.followers = np.flatnonzero(~self.is_first)

    def totals(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, values, minlength=len(self.sizes))


@dataclass(frozen=True)
class ChainCRF:
    """A CRF with emission score ``features @ weights`` for label 1 and zero for label 0.

    ``transitions[i, j]`` is the transition score from label i to label j.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        chains: ChainLayout,
        ridge: float = 1.0,
    ) -> "ChainCRF":
        """Fit the model by maximising the L2-regularised conditional log-likelihood of the labels."""
        transition_ids = 2 * labels[chains.followers - 1] + labels[chains.followers]
        observed = np.concatenate(
            (labels @ features, np.bincount(transition_ids, minlength=4))
        )

        def build_model(params: np.ndarray) -> "ChainCRF":
            return cls(params[:-4], params[-4:].reshape(2, 2))

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_partition, expected = build_model(params).expectations(features, chains)
            return (
                log_partition - observed @ params + ridge * params @ params / 2,
                expected - observed + ridge * params,
            )

        return build_model(minimise(objective, np.zeros(len(observed)), tolerance=1e-4))

    def marginals(self, features: np.ndarray, chains: ChainLayout) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its whole chain."""
        forward, backward = self._forward_backward(features @ self.weights, chains)
        return sigmoid(forward + backward)

    def expectations(
        self, features: np.ndarray, chains: ChainLayout
    ) -> tuple[float, np.ndarray]:
        """Return the log partition function and its gradient: the expected feature totals and transition counts."""
        emissions = features @ self.weights
        forward, backward = self._forward_backward(emissions, chains)
        prefix_log_odds = forward[chains.followers - 1]
        suffix_log_odds = (emissions + backward)[chains.followers]
        joint = np.stack(
            (
                np.zeros(len(suffix_log_odds)),
                suffix_log_odds,
                prefix_log_odds,
                prefix_log_odds + suffix_log_odds,
            )
        ) + self.transitions.reshape(4, 1)
        transition_counts = np.exp(joint - np.logaddexp.reduce(joint)).sum(axis=1)
        log_partition = (
            np.logaddexp(joint[0], joint[2]).sum()
            + np.logaddexp(0, forward[chains.is_last]).sum()
        )
        return log_partition, np.concatenate(
            (sigmoid(forward + backward) @ features, transition_counts)
        )

    def _forward_backward(
        self, emissions: np.ndarray, chains: ChainLayout
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward and backward log-odds of label 1. Only the forward term includes the item's emission."""
        forward = _forward_pass(emissions, self.transitions, chains.sizes)
        backward = _forward_pass(
            emissions[::-1], self.transitions.T, chains.sizes[::-1]
        )[::-1]
        return forward, backward - emissions


def _forward_pass(
    emissions: np.ndarray, transitions: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return each item's log-odds of label 1, given its chain up to and including that item."""
    log_potentials = transitions[:, :, None] * (ragged_arange(sizes) > 0).astype(float)
    log_potentials[:, 1] += emissions
    return _scan_log_odds(log_potentials, sizes)


def _scan_log_odds(log_potentials: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the log-odds after each step with a parallel prefix scan.

    ``log_potentials[i, j, item]`` scores the transition from label i to label j at that item. Merging adjacent
    steps halves every chain, so a million items take twenty passes. Steps are paired from the start of their
    own chain, so even its floating-point rounding is independent of the other chains in the batch.
    """
    positions = ragged_arange(sizes)
    even_indices = np.flatnonzero(positions % 2 == 0)
    odd_indices = np.flatnonzero(positions % 2)
    log_odds = np.zeros(len(positions))
    if len(odd_indices):
        left = log_potentials.take(odd_indices - 1, axis=2)
        right = log_potentials.take(odd_indices, axis=2)
        merged = np.logaddexp(left[:, :1] + right[:1], left[:, 1:] + right[1:])
        log_odds[odd_indices] = _scan_log_odds(
            merged - merged[0, 0], sizes[sizes > 1] // 2
        )
    (score_00, score_01), (score_10, score_11) = log_potentials.take(
        even_indices, axis=2
    )
    prev_log_odds = np.where(
        positions[even_indices] > 0, log_odds[even_indices - 1], 0.0
    )
    log_odds[even_indices] = np.logaddexp(
        score_01, prev_log_odds + score_11
    ) - np.logaddexp(score_00, prev_log_odds + score_10)
    return log_odds
