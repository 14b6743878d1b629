"""A linear-chain conditional random field with two tags: 1 inside a span, 0 outside.

A path's score is the sum of the feature weights of its tokens tagged 1, plus ``coupling`` for each 1-to-1
transition. With two tags, and texts that begin and end outside a span, any transition matrix reduces to this form.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rulewatch.llm.batches import Words, sizes_to_offsets, offsets_to_segment_ids

# Each feature template is (token offset, slice start, slice end), applied to the lowercased word.
MAX_SLICE_END = 1 << 30
FEATURE_TEMPLATES = (
    (0, 0, MAX_SLICE_END),
    *[(0, 0, length) for length in (3, 4, 5, 6, 7)],
    (0, -4, MAX_SLICE_END),
    (-1, 0, MAX_SLICE_END),
    (1, 0, MAX_SLICE_END),
)
# L2 penalties for current-token features, context features, the bias and the coupling weight.
OWN_PENALTY = 0.05
CONTEXT_PENALTY = 5.0
BIAS_PENALTY = 0.001
COUPLING_PENALTY = 1.0
# Scores are clipped to +/-MAX_SCORE to prevent overflow. Weights with magnitude below LEAST_WEIGHT are pruned.
MAX_SCORE, LEAST_WEIGHT = 40.0, 0.01


class _LinearChain:
    """Concatenated texts, kept independent by separator positions fixed to tag 0."""

    def __init__(self, words: Words) -> None:
        self.places = (
            np.arange(len(words.codes)) + offsets_to_segment_ids(words.offsets) + 1
        )
        self.codes = np.full(len(words.codes) + len(words.offsets), len(words.distinct))
        self.codes[self.places] = words.codes
        self.is_token = self.codes < len(words.distinct)
        lowercased = pc.utf8_lower(words.distinct)
        self.features = [
            pc.utf8_slice_codeunits(lowercased, start, stop)
            for _, start, stop in FEATURE_TEMPLATES
        ]

    def odds(self, word_weights: list[np.ndarray], bias: float) -> np.ndarray:
        """Compute each position's unary odds of tag 1 from the per-template weights of each distinct word."""
        scores = np.full(len(self.codes), bias)
        for offset in (-1, 0, 1):
            total = sum(
                weights
                for weights, template in zip(word_weights, FEATURE_TEMPLATES)
                if template[0] == offset
            )
            scores += np.append(total, 0.0)[np.roll(self.codes, -offset)]
        return np.exp(scores.clip(-MAX_SCORE, MAX_SCORE)) * self.is_token


@dataclass(frozen=True)
class Tagger:
    """A trained CRF, with the retained features and their weights for each template."""

    features: list[pa.Array]
    weights: list[np.ndarray]
    bias: float
    coupling: float

    def marginals(self, words: Words) -> np.ndarray:
        """Return each token's marginal probability of tag 1, conditioned on its full text."""
        chain = _LinearChain(words)
        word_weights = [
            np.append(weights, 0.0)[
                pc.index_in(features, vocabulary).fill_null(-1).to_numpy()
            ]
            for features, vocabulary, weights in zip(
                chain.features, self.features, self.weights
            )
        ]
        return forward_backward(chain.odds(word_weights, self.bias), self.coupling)[0][
            chain.places
        ]


def fit_tagger(words: Words, tags: np.ndarray, steps: int = 40) -> Tagger:
    """Fit a tagger by maximising the likelihood of ``tags``: 1, 0, or -1 (unknown, marginalised out)."""
    chain = _LinearChain(words)
    encoded = [features.dictionary_encode() for features in chain.features]
    indices = [array.indices.to_numpy() for array in encoded]
    sizes = [len(array.dictionary) for array in encoded]
    split_points = sizes_to_offsets(sizes)[1:]
    template_penalties = [
        CONTEXT_PENALTY if offset else OWN_PENALTY for offset, _, _ in FEATURE_TEMPLATES
    ]
    penalties = np.append(
        np.repeat(template_penalties, sizes), [BIAS_PENALTY, COUPLING_PENALTY]
    )
    labels = np.zeros(len(chain.codes), np.int8)
    labels[chain.places] = tags
    # A known 0 splits the chain, so the constrained pass only needs the other positions and one 0 after each run.
    active_idx = np.flatnonzero((labels != 0) | (np.roll(labels, 1) != 0))

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        *weights, (bias, coupling) = np.split(parameters, split_points)
        odds = chain.odds([w[index] for w, index in zip(weights, indices)], bias)
        constrained_odds = np.where(
            labels[active_idx] < 0,
            odds[active_idx],
            labels[active_idx] * np.exp(MAX_SCORE),
        )
        residuals, pairs = forward_backward(odds, coupling)
        observed, observed_pairs = forward_backward(constrained_odds, coupling)
        residuals[active_idx] -= observed
        word_grads = {
            offset: np.bincount(np.roll(chain.codes, -offset), residuals)[:-1]
            for offset in (-1, 0, 1)
        }
        grads = [
            np.bincount(index, word_grads[offset])
            for index, (offset, _, _) in zip(indices, FEATURE_TEMPLATES)
        ]
        return (
            np.concatenate([*grads, [residuals.sum(), pairs - observed_pairs]])
            + penalties * parameters
        )

    initial_params = np.zeros(len(penalties))
    initial_params[-2] = np.log((np.sum(tags == 1) + 0.01) / (len(tags) + 1))
    *weights, (bias, coupling) = np.split(
        minimise_rprop(compute_gradient, initial_params, steps), split_points
    )
    keep_masks = [np.abs(w) >= LEAST_WEIGHT for w in weights]
    features = [
        array.dictionary.filter(mask) for array, mask in zip(encoded, keep_masks)
    ]
    return Tagger(
        features, [w[mask] for w, mask in zip(weights, keep_masks)], bias, coupling
    )


def minimise_rprop(
    grad_fn: Callable[[np.ndarray], np.ndarray], initial_params: np.ndarray, steps: int
) -> np.ndarray:
    """Minimise with Rprop: each step size grows while its gradient keeps its sign, and halves when the sign flips."""
    params = initial_params.copy()
    deltas = np.full(len(initial_params), 0.1)
    prev_signs = np.zeros(len(initial_params))
    for _ in range(steps):
        signs = np.sign(grad_fn(params))
        sign_product = signs * prev_signs
        deltas = np.minimum(
            deltas * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1.0),
            1.0,
        )
        prev_signs = np.where(sign_product < 0, 0, signs)
        params -= deltas * prev_signs
    return params


def forward_backward(odds: np.ndarray, coupling: float) -> tuple[np.ndarray, float]:
    """Return each position's marginal probability of tag 1 and the expected number of 1-to-1 transitions."""
    transition = np.exp(coupling)
    forward = _forward_odds(odds, transition)
    backward = _forward_odds(odds[::-1], transition)[::-1]
    posterior_odds = (
        odds
        * (1 + transition * forward)
        / (1 + forward)
        * (1 + transition * backward)
        / (1 + backward)
    )
    marginals = posterior_odds / (1 + posterior_odds)
    return marginals, float(
        np.sum(marginals * transition * forward / (1 + transition * forward))
    )


def _forward_odds(odds: np.ndarray, transition: float) -> np.ndarray:
    """Run the forward pass: for each position ``i``, return the odds of tag 1 at ``i - 1`` given the input up to it.

    The chain is split into blocks for vectorized processing. A first scan computes each block's transfer
    matrix, which gives the exact odds at the start of each block. A second scan fills in the blocks.
    """
    block_size = isqrt(len(odds)) + 1
    rows = np.pad(odds, (0, -len(odds) % block_size)).reshape(-1, block_size).T.copy()
    outside, inside = np.eye(2)[:, :, None] * np.ones(rows.shape[1])
    for row in rows:
        total = outside + inside
        outside, inside = total / total[0], (outside + transition * inside) * (
            row / total[0]
        )
    start_odds = [0.0]
    for out_0, out_1, in_0, in_1 in np.vstack([outside, inside]).T.tolist():
        start_odds.append(
            (in_0 + in_1 * start_odds[-1]) / (out_0 + out_1 * start_odds[-1])
        )
    current = np.array(start_odds[:-1])
    for row in rows:
        row[:], current = current, row * (1 + transition * current) / (1 + current)
    return rows.T.ravel()[: len(odds)]
