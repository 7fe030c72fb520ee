"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

A key with count ``c`` is inserted once for each level from 1 to ``1 + floor(log2(c))``. A lookup probes successive
levels until the first miss. Most n-grams are rare, so they take about two bytes each. Apart from quantisation error,
counts can only be overestimated, with a false positive rate of about 1% for each additional level.

All bits of an insertion are in the same 64-bit word, so each probe takes one memory access.
"""

import numpy as np

from quotemill.llm.arrays import GOLDEN_GAMMA, concat_ranges, hash_to_range, mix64

BITS_PER_INSERTION = 12
NUM_HASHES = 5
MAX_LEVEL = 63

LEVEL_SALTS = np.arange(MAX_LEVEL + 1, dtype=np.uint64) * GOLDEN_GAMMA
# Each level decodes to the geometric mean of its minimum and maximum counts.
LEVEL_COUNTS = np.sqrt(
    2.0 ** (np.arange(MAX_LEVEL + 1) - 1) * (2.0 ** np.arange(MAX_LEVEL + 1) - 1)
)


def quantise(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1]


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter for distinct 64-bit keys, sized according to their counts."""
    levels = quantise(counts)
    words = np.zeros(int(levels.sum()) * BITS_PER_INSERTION // 64 + 1, np.uint64)
    word_indices, mask = _probe(
        np.repeat(keys, levels), concat_ranges(1, levels), len(words)
    )
    np.bitwise_or.at(words, word_indices, mask)
    return words


def lookup_levels(
    words: np.ndarray, keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return each key's level, or 0 if absent. Filters may be concatenated; ``starts`` and ``sizes`` select one per key."""
    levels = np.zeros(len(keys), np.int8)
    active = np.arange(len(keys))
    for level in range(1, MAX_LEVEL + 1):
        word_indices, mask = _probe(keys[active], level, sizes[active])
        active = active[words[starts[active] + word_indices] & mask == mask]
        if not len(active):
            break
        levels[active] = level
    return levels


def _probe(keys: np.ndarray, level, num_words) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(keys + LEVEL_SALTS[level])
    mask = np.zeros_like(hashes)
    for bit in range(NUM_HASHES):
        mask |= np.uint64(1) << ((hashes >> 6 * bit) & 63)
    return hash_to_range(hashes, num_words), mask
