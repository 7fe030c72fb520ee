"""NumPy and Arrow utilities for code that runs inside a Spark task.

Ragged arrays are stored as one flat array plus ``offsets``: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Kernels process this much text at a time, which bounds their memory use regardless of Spark's batch size.
SLICE_BYTES = 1 << 20
CHUNK_BYTES = 16 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= FIRST_MULTIPLIER
    values ^= values >> 27
    values *= SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def hash_to_range(hashes: np.ndarray, size) -> np.ndarray:
    """Map 64-bit hashes uniformly to ``range(size)``, preserving order."""
    return (((hashes >> 32) * np.asarray(size, np.uint64)) >> 32).view(np.int64)


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sum each list along the first axis. Empty lists sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that split equal-length arrays into runs in which every array is constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def deduplicate_within_lists(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each list. Reorders ``values`` in place as a side effect."""
    bounds = offsets.tolist()
    for start, stop in zip(bounds, bounds[1:]):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:-1])
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, offsets)


def window_hashes(
    symbols: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every sliding window of ``width`` symbols in each list. A shorter, non-empty list counts as one window."""
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    padded = np.concatenate([symbols, np.zeros(width, symbols.dtype)], dtype=np.uint64)
    short_lists = np.flatnonzero((lengths > 0) & (lengths < width))
    hashes = padded[: len(symbols)].copy()
    for step in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[step : step + len(symbols)]
        overrun = offsets[short_lists[lengths[short_lists] <= step]]
        hashes[overrun] -= padded[overrun + step] + np.uint64(1)
    is_window_start = np.ones(len(symbols), bool)
    is_window_start[concat_ranges(offsets[:-1] + counts, lengths - counts)] = False
    return mix64(hashes[is_window_start]), lengths_to_offsets(counts)


def list_array(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_by_bucket(bucket: np.ndarray, **columns: np.ndarray) -> dict:
    """Pack values into list columns with one row per bucket, which Spark shuffles much faster than one row per value."""
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(bucket[order])
    lists = {
        name: list_array(values[order], offsets) for name, values in columns.items()
    }
    return {"bucket": bucket[order[offsets[:-1]]], **lists}


def iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Table]:
    """Buffer a group's batches into tables of about ``chunk_bytes`` bytes, so the whole group need not fit in memory."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        if buffered_bytes >= chunk_bytes:
            yield pa.Table.from_batches(buffered)
            buffered, buffered_bytes = [], 0
        buffered.append(batch)
        buffered_bytes += batch.nbytes
    if buffered:
        yield pa.Table.from_batches(buffered)


def flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' UTF-8 bytes, and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Iterate over consecutive slices of whole texts, each exceeding ``slice_bytes`` by at most one text."""
    bounds = run_offsets(text_bytes(texts)[1][:-1] // slice_bytes).tolist()
    return map(slice, bounds, bounds[1:])
