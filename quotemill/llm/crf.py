"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001).

The score of a label sequence is the sum of ``features @ emission`` over positions labelled 1, plus ``transition[a, b]``
for each adjacent pair of labels ``a`` and ``b``. Sequences are concatenated into one array, delimited by offsets, and
must be non-empty.
"""

import numpy as np

from quotemill.llm.adam import Weights
from quotemill.llm.arrays import concat_ranges

# Clip log-odds to this magnitude: larger values do not affect the probabilities and could overflow.
MAX_EVIDENCE = 100.0


def forward_backward(
    weights: Weights, features: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability of label 1 at each position and the expected counts of the four transitions."""
    lengths = np.diff(offsets)
    positions = concat_ranges(0, lengths)
    reverse_positions = np.repeat(lengths, lengths) - 1 - positions
    odds = np.exp(np.clip(features @ weights["emission"], -MAX_EVIDENCE, MAX_EVIDENCE))
    emission = np.stack([np.ones_like(odds), odds])
    transition = np.exp(weights["transition"])

    forward = _forward_scan(emission, transition, positions)
    backward = _forward_scan(emission[:, ::-1], transition.T, reverse_positions[::-1])[
        :, ::-1
    ]
    beliefs = forward * backward / emission
    non_initial = np.flatnonzero(positions)
    pair_beliefs = (
        forward[:, None, non_initial - 1]
        * transition[:, :, None]
        * backward[None, :, non_initial]
    )
    return beliefs[1] / beliefs.sum(axis=0), (
        pair_beliefs / pair_beliefs.sum(axis=(0, 1))
    ).sum(axis=2)


def compute_gradients(
    weights: Weights, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
) -> Weights:
    """Compute the gradient of the labels' negative log-likelihood, averaged over positions."""
    marginals, expected = forward_backward(weights, features, offsets)
    non_initial = np.flatnonzero(concat_ranges(0, np.diff(offsets)))
    observed = np.bincount(
        2 * labels[non_initial - 1] + labels[non_initial], minlength=4
    ).reshape(2, 2)
    totals = {
        "emission": (marginals - labels) @ features,
        "transition": expected - observed,
    }
    return {name: total / len(labels) for name, total in totals.items()}


def _forward_scan(
    emission: np.ndarray, transition: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Compute the scaled forward variables: the total weight of all prefixes ending at each position and label.

    This is a prefix product of 2 x 2 matrices. Doubling the stride at each step takes log2(n) steps for n positions.
    """
    products = np.where(positions > 0, transition[:, :, None], 1.0) * emission
    stride = 1
    while len(active := np.flatnonzero(positions >= stride)):
        left = products[:, :, active - stride]
        right = products[:, :, active]
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        products[:, :, active] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return products[0]
