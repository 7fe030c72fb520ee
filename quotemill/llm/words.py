"""Vectorized word tokenization and hashing."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm.arrays import (
    GOLDEN_GAMMA,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    text_bytes,
)

# Spark regex for a word: a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def in_ascii_range(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | in_ascii_range(data, "\t", "\r")


def word_spans(
    word_mask: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end byte positions of each word, and the per-text offsets into those arrays."""
    is_continuation = np.zeros(len(word_mask) + 1, bool)
    np.logical_and(word_mask[1:], word_mask[:-1], out=is_continuation[1:-1])
    is_continuation[text_offsets] = False
    starts = np.flatnonzero(word_mask > is_continuation[:-1])
    return (
        starts,
        np.flatnonzero(word_mask > is_continuation[1:]) + 1,
        np.searchsorted(starts, text_offsets),
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word, and the per-text offsets into the hashes."""
    data, text_offsets = text_bytes(pc.ascii_lower(texts))
    starts, ends, word_offsets = word_spans(~is_space(data), text_offsets)
    lengths = ends - starts
    # Overlapping 64-bit views read eight bytes at a time, so most words need only one read.
    chunks = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )

    def hash_chunk(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (chunks[pos] & LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_chunk(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_words] - 1) // 8
    pos = np.repeat(starts[long_words], n_tail_chunks) + 8 * concat_ranges(
        1, n_tail_chunks
    )
    tail_hashes = list_sums(
        hash_chunk(pos, np.repeat(ends[long_words], n_tail_chunks) - pos),
        lengths_to_offsets(n_tail_chunks),
        np.uint64,
    )
    hashes[long_words] = mix64(hashes[long_words] + tail_hashes)
    return hashes, word_offsets
