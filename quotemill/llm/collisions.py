"""Detect duplicate hash keys in a large collection of mostly unique keys.

Most text has no near-duplicates, so most keys in a similarity search are unique. Keys are shuffled once, packed into
arrays without their texts, and only documents with duplicate keys proceed to the expensive stages.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, xxhash64

from quotemill.llm.arrays import (
    pack_by_bucket,
    flatten_to_numpy,
    list_sums,
    iter_chunks,
    concat_ranges,
    run_offsets,
    hash_to_range,
    mix64,
    iter_text_slices,
)

KEYS_PER_BUCKET = 2_000_000
MIN_BUCKETS = 256

# Maps texts to 64-bit keys, along with each key's text index and its part index within that text.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


def document_owner_key() -> Column:
    """Return the key that identifies a document in the result. Documents with the same key are aggregated together."""
    return coalesce(col("doc_id").try_cast("long"), xxhash64("text"))


def count_duplicate_keys(
    documents: DataFrame, extract_keys: KeyExtractor, expected_keys: float
) -> DataFrame:
    """Return the ``count`` of duplicate keys per ``owner`` (:func:`document_owner_key`) and ``part``, omitting zeros.

    There are no false negatives. Only 32 bits are compared within a bucket, so up to 1 in 2,000 unique keys is a false
    positive.
    """
    num_buckets = max(MIN_BUCKETS, math.ceil(expected_keys / KEYS_PER_BUCKET))

    def partition_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                keys, rows, parts = extract_keys(batch["text"][row_slice])
                yield _pack_buckets(
                    keys, batch["owner"][row_slice].to_numpy()[rows], parts, num_buckets
                )

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for owners, parts, counts in _count_bucket_duplicates(iter_chunks(batches)):
            owner_buckets = hash_to_range(mix64(owners.view(np.uint64)), num_buckets)
            yield pa.record_batch(
                pack_by_bucket(owner_buckets, owners=owners, parts=parts, counts=counts)
            )

    def merge_counts(bucket: pa.Table) -> pa.Table:
        columns = _sum_counts(
            *(flatten_to_numpy(bucket[name]) for name in ("owners", "parts", "counts"))
        )
        return pa.table(list(columns), ["owner", "part", "count"])

    # Sort for determinism: a retried task must produce the same slices so that it assigns keys to the same buckets.
    sorted_docs = documents.select(
        document_owner_key().alias("owner"), "text"
    ).sortWithinPartitions("owner", "text")
    packed = sorted_docs.mapInArrow(
        partition_keys,
        "bucket long, keys array<int>, owners array<long>, parts array<int>",
    )
    partial_counts = packed.groupBy("bucket").applyInArrow(
        find_duplicates,
        "bucket long, owners array<long>, parts array<int>, counts array<long>",
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        merge_counts, "owner long, part int, count long"
    )


def _pack_buckets(
    keys: np.ndarray, owners: np.ndarray, parts: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Hash-partition the keys and pack them into one row per bucket."""
    bucket = hash_to_range(keys, num_buckets)
    # Salt hot keys to avoid skew. Two occurrences stay so the duplicate is still detected; the rest share a salted bucket.
    order = np.argsort(keys)
    runs = run_offsets(keys[order])
    hot_runs = np.flatnonzero(np.diff(runs) >= 4)
    first_indices = order[runs[hot_runs]]
    excess_counts = runs[hot_runs + 1] - runs[hot_runs] - 2
    salted_buckets = hash_to_range(
        mix64(keys[first_indices] + owners[first_indices].view(np.uint64)), num_buckets
    )
    bucket[order[concat_ranges(runs[hot_runs] + 2, excess_counts)]] = np.repeat(
        salted_buckets, excess_counts
    )
    return pa.record_batch(
        pack_by_bucket(
            bucket,
            keys=keys.astype(np.int32),
            owners=owners,
            parts=parts.astype(np.int32),
        )
    )


def _count_bucket_duplicates(
    chunks: Iterator[pa.Table],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Count occurrences of duplicate keys in a bucket, keeping one state entry per distinct key between chunks."""
    duplicate_keys, singletons = np.empty(0, np.int32), dict.fromkeys(
        ["keys", "owners", "parts"], np.empty(0, np.int32)
    )
    for chunk in chunks:
        seen = {
            name: np.concatenate([previous, flatten_to_numpy(chunk[name])])
            for name, previous in singletons.items()
        }
        keys = np.concatenate([seen["keys"], duplicate_keys, duplicate_keys])
        distinct_keys, inverse, counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        is_duplicate = counts[inverse[: len(seen["keys"])]] > 1
        duplicate_keys, singletons = distinct_keys[counts > 1], {
            name: values[~is_duplicate] for name, values in seen.items()
        }
        yield _sum_counts(seen["owners"][is_duplicate], seen["parts"][is_duplicate], 1)


def _sum_counts(
    owners: np.ndarray, parts: np.ndarray, counts: np.ndarray | int
) -> tuple[np.ndarray, ...]:
    """Group by (owner, part) and sum the counts."""
    order = np.lexsort([parts, owners])
    runs = run_offsets(owners[order], parts[order])
    first_indices = order[runs[:-1]]
    return (
        owners[first_indices],
        parts[first_indices],
        list_sums(np.broadcast_to(counts, order.shape)[order], runs),
    )
