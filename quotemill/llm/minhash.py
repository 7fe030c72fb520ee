"""Compute MinHash signatures of character shingles using one-permutation hashing (Li, Owen and Zhang, 2012).

Each shingle is hashed once. The hash selects a signature bin and each bin keeps its minimum value, so the hashing cost
is independent of the signature length. Densification fills empty bins from other bins in the same order for all texts,
which keeps the per-bin collision probability of two texts equal to their Jaccard similarity (Shrivastava, 2017).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    hash_to_range,
    mix64,
    text_bytes,
    iter_text_slices,
    window_hashes,
)

# A bin holds a 16-bit value. Higher bits record the densification steps that filled it; the top bits mark it as empty.
VALUE_BITS = 16
DENSIFICATION_STEPS = 11
EMPTY_BIN = 1 << 30
# Limit both bytes and text count so that the shingle arrays and the fixed-size signatures fit in a core's cache.
CACHE_BLOCK_BYTES = 1 << 16
TEXTS_PER_BATCH = 512


def character_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles of ``width`` code points, and text offsets. A shorter text is one shingle."""
    code_points = np.frombuffer(
        str(text_bytes(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    return window_hashes(
        code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy()), width
    )


@dataclass(frozen=True)
class Banding:
    """LSH banding scheme. Two texts are a candidate pair if all ``rows`` bins match in any of the ``bands``."""

    shingle_chars: int
    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, shingle_chars: int, threshold: float, recall: float, max_bands: int = 24
    ) -> "Banding":
        """Return the most selective banding that achieves ``recall`` at ``threshold``. Recall rises with similarity."""
        if not 0 < recall < 1:
            raise ValueError(f"The recall must lie between 0 and 1, not {recall}.")
        for rows in range(16, 0, -1):
            bands = math.ceil(
                math.log1p(-recall) / math.log1p(-min(threshold, 0.999) ** rows)
            )
            if bands <= max_bands:
                break
        return cls(shingle_chars, bands, rows)

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Return the signature matrix, with one column of ``bands * rows`` values per text."""
        n_bins = self.bands * self.rows
        min_hashes = np.full((len(texts), n_bins), EMPTY_BIN, np.uint32)
        for text_slice in iter_text_slices(texts, CACHE_BLOCK_BYTES):
            hashes, offsets = character_shingles(texts[text_slice], self.shingle_chars)
            bin_indices = hash_to_range(hashes, n_bins) + np.repeat(
                np.arange(text_slice.start, text_slice.stop) * n_bins, np.diff(offsets)
            )
            np.minimum.at(
                min_hashes.ravel(),
                bin_indices,
                hashes.astype(np.uint16).astype(np.uint32),
            )

        signatures = min_hashes.T.copy()
        rng = np.random.RandomState(0)
        for step in range(DENSIFICATION_STEPS):
            fill_values = signatures[rng.permutation(n_bins)]
            fill_values += 1 << (VALUE_BITS + step)
            np.minimum(signatures, fill_values, out=signatures)
        return signatures

    def keys(self, texts: pa.Array) -> np.ndarray:
        """Return one row of 64-bit band keys per text."""
        keys = np.empty((len(texts), self.bands), np.uint64)
        for start in range(0, len(texts), TEXTS_PER_BATCH):
            band_hashes = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))[:, None]
            for row in self.signatures(texts[start : start + TEXTS_PER_BATCH]).reshape(
                self.rows, self.bands, -1
            ):
                band_hashes = band_hashes * GOLDEN_GAMMA + row
            keys[start : start + TEXTS_PER_BATCH] = mix64(band_hashes).T
        return keys
