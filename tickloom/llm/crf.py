"""A linear-chain conditional random field with two tags, 0 and 1 (Lafferty, McCallum and Pereira, 2001).

The texts in a batch are concatenated into one chain. Forward and backward messages are computed by multiplying adjacent
potential matrices pairwise, so the number of array operations is logarithmic in the batch length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tickloom.llm.words import Words, runs

_BATCH_WORDS = 8192
_MAX_SCORE = 50


@dataclass(frozen=True)
class Crf:
    """Binary CRF in which ``weights[f]`` scores tag 1 for feature ``f`` and ``transitions[i, j]`` scores ``i -> j``.

    Features are an array of feature ids indexed by slot and distinct word, where 0 is padding. Each text is implicitly
    preceded and followed by tag 0, so a span at a text boundary needs as much evidence as any other.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, words: Words, features: np.ndarray) -> np.ndarray:
        """Return each word's marginal probability of tag 1, given its full text."""
        scores = self.weights[features].sum(axis=0)[words.codes]
        return self.pair_marginals(scores, _first_word_indices(words))[:, 1].sum(axis=0)

    def pair_marginals(self, scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return P(previous tag, current tag) for each word. ``starts`` holds the index of each text's first word."""
        exp_transitions = np.exp(self.transitions)
        potentials = np.repeat(exp_transitions[:, :, None], len(scores), axis=2)
        potentials[1][:, starts] = exp_transitions[0][:, None]
        potentials[:, 1] *= np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
        potentials[:, :, _last_word_indices(starts)] *= exp_transitions[:, :1]
        forward, backward = _forward_backward(potentials)
        joint = forward[:, None] * potentials * backward[None]
        joint /= joint.sum(axis=(0, 1))
        joint[0][:, starts] += joint[1][:, starts]
        joint[1][:, starts] = 0
        return joint


def fit_crf(
    words: Words,
    features: np.ndarray,
    tags: np.ndarray,
    steps: int,
    rate: float,
    ridge: float,
    seed: int,
) -> Crf:
    """Fit a CRF to per-word tags by maximum likelihood, using AdaGrad on shuffled mini-batches of complete texts."""
    prior = (tags.sum() + 0.5) / (len(tags) + 100)
    crf = Crf(np.zeros(features.max(initial=0) + 1), np.log([[1 - prior, prior]] * 2))
    batches = list(runs(words.counts, _BATCH_WORDS))
    accumulators = [np.ones_like(crf.weights), np.ones_like(crf.transitions)]
    for batch_index in np.random.default_rng(seed).permutation(
        max(steps, len(batches))
    ) % len(batches):
        text_range = batches[batch_index]
        batch = words.select(np.arange(text_range.start, text_range.stop))
        batch_tags = tags[
            words.bounds[text_range.start] : words.bounds[text_range.stop]
        ].astype(np.intp)
        weight_grad, transition_grad = _gradients(
            crf, features[:, batch.codes], _first_word_indices(batch), batch_tags
        )
        gradients = (weight_grad - ridge / len(batches) * crf.weights, transition_grad)
        for params, gradient, accumulator in zip(
            (crf.weights, crf.transitions), gradients, accumulators
        ):
            accumulator += gradient**2
            params += rate * gradient / np.sqrt(accumulator)
    return crf


def _gradients(
    crf: Crf, features: np.ndarray, starts: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradients: observed minus expected feature and transition counts."""
    expected = crf.pair_marginals(crf.weights[features].sum(axis=0), starts)
    residuals = tags - expected[:, 1].sum(axis=0)
    weight_grad = np.bincount(
        features.ravel(), np.tile(residuals, len(features)), len(crf.weights)
    )
    weight_grad[0] = 0
    prev_tags = np.roll(tags, 1)
    prev_tags[starts] = 0
    transition_grad = np.bincount(2 * prev_tags + tags, minlength=4).reshape(
        2, 2
    ) - expected.sum(axis=2)
    transition_grad[:, 0] += residuals[_last_word_indices(starts)].sum() * np.array(
        [-1, 1]
    )
    return weight_grad, transition_grad


def _first_word_indices(words: Words) -> np.ndarray:
    return words.bounds[:-1][words.counts > 0]


def _last_word_indices(starts: np.ndarray) -> np.ndarray:
    """Return the index of each text's last word. The first start maps to -1, the end of the last text."""
    return starts - 1


def _forward_backward(potentials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the incoming forward and backward messages, up to scale, for each 2 x 2 matrix in a chain."""
    length = potentials.shape[2]
    if length <= 1:
        return np.ones((2, length)), np.ones((2, length))
    if length % 2:
        potentials = np.concatenate([potentials, np.eye(2)[:, :, None]], axis=2)
    left = potentials[:, :, 0::2]
    right = potentials[:, :, 1::2]
    products = left[:, :1] * right[None, 0] + left[:, 1:] * right[None, 1]
    outer_forward, outer_backward = _forward_backward(
        products / products.sum(axis=(0, 1))
    )
    inner_forward = outer_forward[0] * left[0] + outer_forward[1] * left[1]
    inner_backward = right[:, 0] * outer_backward[0] + right[:, 1] * outer_backward[1]
    forward, backward = np.empty((2, 2, potentials.shape[2]))
    forward[:, 0::2], forward[:, 1::2] = (
        outer_forward,
        inner_forward / inner_forward.sum(axis=0),
    )
    backward[:, 0::2], backward[:, 1::2] = (
        inner_backward / inner_backward.sum(axis=0),
        outer_backward,
    )
    return forward[:, :length], backward[:, :length]
