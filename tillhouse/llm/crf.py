"""A linear-chain conditional random field with two tags (Lafferty et al., 2001).

Sequences are concatenated into one chain, with transitions masked at each sequence start.
Forward-backward runs as a tree of 2x2 matrix products, which avoids a per-token loop on long texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

FEATURE_BITS = 22

_MAX_LOG_ODDS = 30.0


@dataclass(frozen=True)
class TokenSequences:
    """Concatenated token sequences.

    ``features[k, i]`` is feature k of token i. ``opens[i]`` is true if token i starts a sequence.
    """

    features: np.ndarray
    opens: np.ndarray


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF. Feature ``weights`` score tag 1; ``transitions[a, b]`` scores tag b after a."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, sequences: TokenSequences) -> np.ndarray:
        """Return the probability of tag 1 for each token, given its whole sequence."""
        return self.pair_marginals(sequences)[:, 1].sum(axis=0)

    def pair_marginals(self, sequences: TokenSequences) -> np.ndarray:
        """Return the probability of tag a at token i - 1 and tag b at token i, as ``[a, b, i]``."""
        scores = self.weights[sequences.features].sum(axis=0, dtype=float)
        potentials = np.where(
            sequences.opens, 1.0, np.exp(self.transitions)[:, :, None]
        )
        potentials[:, 1] *= np.exp(scores.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        forward, backward = _forward_backward(potentials)
        potentials[1] *= forward
        potentials[:, 1] *= backward
        return potentials / potentials.sum(axis=(0, 1))


def _forward_backward(potentials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward message before each step and the backward one after, as odds of tag 1."""
    num_steps = potentials.shape[2]
    if num_steps <= 1:
        return np.ones(num_steps), np.ones(num_steps)
    if num_steps % 2:
        potentials = np.dstack([potentials, np.ones((2, 2, 1))])
    left = potentials[:, :, 0::2]
    right = potentials[:, :, 1::2]
    products = left[:, :1] * right[0] + left[:, 1:] * right[1]
    alpha, beta = _forward_backward(products / products[0, 0])
    forward = np.repeat(alpha, 2)
    backward = np.repeat(beta, 2)
    forward[1::2] = (left[0, 1] + alpha * left[1, 1]) / (
        left[0, 0] + alpha * left[1, 0]
    )
    backward[0::2] = (right[1, 0] + beta * right[1, 1]) / (
        right[0, 0] + beta * right[0, 1]
    )
    return forward[:num_steps], backward[:num_steps]


def fit_crf(
    batches: Sequence[tuple[TokenSequences, np.ndarray]],
    epochs: int = 2,
    min_steps: int = 200,
    learning_rate: float = 0.5,
) -> LinearChainCRF:
    """Fit a CRF to 0/1 tags by maximum likelihood, taking one AdaGrad step per batch."""
    model = LinearChainCRF(np.zeros(2**FEATURE_BITS, np.float32), np.zeros((2, 2)))
    gradient_buffer = np.zeros_like(model.weights)
    weight_scale = np.full_like(model.weights, 0.1)
    transition_scale = np.full((2, 2), 0.1)
    for step in range(max(epochs * len(batches), min_steps) if batches else 0):
        sequences, tags = batches[step % len(batches)]
        residuals = model.pair_marginals(sequences)
        residuals[np.roll(tags, 1), tags, np.arange(len(tags))] -= 1

        features = sequences.features.ravel().astype(np.intp)
        token_gradients = residuals[:, 1].sum(axis=0).astype(np.float32)
        np.add.at(
            gradient_buffer, features, np.tile(token_gradients, len(sequences.features))
        )
        gradient, gradient_buffer[features] = gradient_buffer[features], 0
        weight_scale[features] += gradient**2
        model.weights[features] -= (
            learning_rate * gradient / np.sqrt(weight_scale[features])
        )

        gradient = residuals.sum(axis=2, where=~sequences.opens)
        transition_scale += gradient**2
        model.transitions[:] -= learning_rate * gradient / np.sqrt(transition_scale)
    return model
