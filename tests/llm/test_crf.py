import numpy as np
import pytest

from segmill.llm.crf import ChainCRF, ChainLayout

CRF_MODEL = ChainCRF(np.array([1.0]), np.array([[0.7, -1.1], [-0.4, 1.6]]))


def reference_forward_backward(scores: np.ndarray) -> np.ndarray:
    """Compute marginals for a single chain using the standard forward-backward algorithm."""
    transitions = np.exp(CRF_MODEL.transitions)
    emissions = np.column_stack((np.ones(len(scores)), np.exp(scores)))
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for step in range(1, len(scores)):
        forward[step] *= forward[step - 1] @ transitions / forward[step - 1].sum()
        backward[-step - 1] = (
            transitions @ (emissions[-step] * backward[-step]) / backward[-step].sum()
        )
    return (forward * backward)[:, 1] / (forward * backward).sum(axis=1)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 8, 9, 5001])
def test_marginals_match_reference_implementation(size):
    scores = np.random.default_rng(size).normal(0, 4, size)
    assert CRF_MODEL.marginals(
        scores[:, None], ChainLayout(np.array([size]))
    ) == pytest.approx(reference_forward_backward(scores), abs=1e-12)


def test_batched_marginals_exactly_match_unbatched():
    sizes = np.array([3, 0, 1, 40, 0, 7, 2, 129])
    chains = [np.random.default_rng(size).normal(0, 4, (size, 1)) for size in sizes]
    unbatched = [
        CRF_MODEL.marginals(chain, ChainLayout(np.array([len(chain)])))
        for chain in chains
    ]
    assert np.array_equal(
        CRF_MODEL.marginals(np.concatenate(chains), ChainLayout(sizes)),
        np.concatenate(unbatched),
    )


def test_marginals_are_numerically_stable_at_end_of_long_chain():
    scores = np.random.default_rng(0).normal(3, 4, 500_000)
    marginals = CRF_MODEL.marginals(
        scores[:, None], ChainLayout(np.array([len(scores)]))
    )
    assert marginals[-100:] == pytest.approx(
        reference_forward_backward(scores[-1000:])[-100:], abs=1e-12
    )
