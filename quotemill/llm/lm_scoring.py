"""Score texts with an n-gram language model backed by a log-frequency Bloom filter.

Training counts every n-gram in every text. Tasks pre-aggregate their counts, and the filter is sharded by ranges of the
64-bit n-gram hash, so the model grows with the corpus at a constant error rate. Small models are broadcast. Larger
models stay distributed and the lookup keys are shuffled to their shards. Both strategies give identical results.

Within a shard, multi-token n-grams are keyed by the low 32 bits of their hash, which halves the shuffled key size.
Shards are small enough that collisions are far rarer than the filter's false positives. Unigrams keep all 64 bits.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from quotemill.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_to_numpy,
    list_array,
    list_sums,
    lengths_to_offsets,
    iter_chunks,
    concat_ranges,
    run_offsets,
    hash_to_range,
    mix64,
    iter_text_slices,
)
from quotemill.llm.bloom import LEVEL_COUNTS, build_filter, lookup_levels
from quotemill.llm.frames import (
    digest,
    store,
    make_text_udf,
    collect_sum,
    temp_column_name,
    with_expensive_column,
)
from quotemill.llm.words import word_hashes

# End-of-text token, also used as the context for the first word.
END_TOKEN = np.uint64(0)
# The lowest bit of a key is set for unigrams.
UNIGRAM_FLAG = np.uint64(1)
LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)

TEXT_BYTES_PER_SHARD = 8 << 20
MIN_SHARDS = 256
COUNT_BATCH_SIZE = 4 << 20
BLOCK_BYTES = 4 << 20
MAX_BROADCAST_BYTES = 192 << 20

KEYS_SCHEMA = "shard long, lower array<int>, upper array<int>"
SHARD_SCHEMA = "shard long, filter binary, tokens binary, token_counts binary, n_tokens long, n_distinct long"
SCORES_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)

# Maps sorted keys to their Bloom filter levels and, for unigrams, their exact counts.
Lookup = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Estimator:
    """Estimates probabilities from n-gram counts. This part of the model is sent to every task."""

    order: int
    smoothing: float
    n_shards: int
    n_tokens: int
    n_distinct: int

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.5) / (self.n_tokens + 0.5 * (self.n_distinct + 1))

    def score(self, texts: pa.Array, lookup: Lookup) -> pa.StructArray:
        keys_by_length, positions, offsets = ngram_keys(texts, self.order)
        levels, exact_counts = _lookup_counts(keys_by_length[0], lookup)
        probabilities = self.unigram(LEVEL_COUNTS[levels])
        heaps_exponent = math.log(max(self.n_distinct, 2), max(self.n_tokens, 2))
        successor_counts = np.maximum(LEVEL_COUNTS, 1) ** heaps_exponent
        for length, keys in enumerate(keys_by_length[1:], start=2):
            context_levels = np.where(positions >= length - 1, np.roll(levels, 1), 0)
            # An n-gram cannot be more frequent than its prefix or suffix, so this cap removes most false positives.
            levels = np.minimum(
                _lookup_counts(keys, lookup)[0], np.minimum(context_levels, levels)
            )
            weight = self.smoothing * successor_counts[context_levels]
            probabilities = (LEVEL_COUNTS[levels] + weight * probabilities) / (
                LEVEL_COUNTS[context_levels] + weight
            )

        def sum_per_text(values: np.ndarray, dtype=np.float64) -> np.ndarray:
            return list_sums(
                values[positions > 0], offsets - np.arange(len(offsets)), dtype
            )

        n_tokens = np.diff(offsets) - 1
        score = sum_per_text(np.log10(probabilities))
        columns = {
            "n_tokens": n_tokens,
            "n_known": sum_per_text(exact_counts > 0, np.int64),
            "base_score": sum_per_text(np.log10(self.unigram(exact_counts))),
            "score": score,
            "perplexity": 10 ** (-score / n_tokens),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))


class NgramModel(NamedTuple):
    shards: DataFrame
    size_bytes: int
    estimator: Estimator


class Shards(NamedTuple):
    """Some or all of a model's shards, concatenated in memory."""

    numbers: np.ndarray
    filters: np.ndarray
    filter_offsets: np.ndarray
    tokens: np.ndarray
    token_counts: np.ndarray

    @classmethod
    def gather(cls, rows: Iterable) -> "Shards":
        """Build from model rows sorted by shard ID. A trailing empty sentinel handles lookups for missing shards."""
        shard_ids = []
        sizes = []
        filters = bytearray()
        tokens = bytearray()
        counts = bytearray()
        for row in rows:
            shard_ids.append(row["shard"])
            sizes.append(len(row["filter"]) // 8)
            filters += row["filter"]
            tokens += row["tokens"]
            counts += row["token_counts"]
        filters += bytes(8)
        tokens += b"\xff" * 8
        counts += bytes(8)
        filters = np.frombuffer(filters, np.uint64)
        tokens = np.frombuffer(tokens, np.uint64)
        counts = np.frombuffer(counts, np.int64)
        return cls(
            np.array([*shard_ids, 2**62]),
            filters,
            lengths_to_offsets([*sizes, 1]),
            tokens,
            counts,
        )

    def look_up(
        self, shard_ids: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the filter level and exact count of each truncated key in its corresponding shard."""
        indices = _find_index_or_last(self.numbers, shard_ids)
        levels = lookup_levels(
            self.filters,
            keys,
            self.filter_offsets[indices],
            np.diff(self.filter_offsets)[indices],
        )
        exact_counts = np.zeros(len(keys), np.int64)
        unigram_indices = np.flatnonzero(keys & UNIGRAM_FLAG)
        exact_counts[unigram_indices] = self.token_counts[
            _find_index_or_last(self.tokens, keys[unigram_indices])
        ]
        return levels, exact_counts


def train_ngram_model(
    documents: DataFrame, order: int = 2, smoothing: float = 2.0
) -> NgramModel:
    """Count all n-grams of up to ``order`` tokens in ``text`` and write the model to a table in shared storage.

    Tokens are the ASCII-lowercased words plus one end token; a null or empty text has only the end token. Duplicate
    rows are all counted. The model stores exact unigram counts alongside the Bloom filter.

    The probability of a token given a context is ``(count(context, token) + w * p) / (count(context) + w)``, where
    ``p`` is its probability given the next shorter context and ``w`` is ``smoothing`` times the number of distinct
    tokens that follow the context (Witten and Bell, 1991). That number is estimated from the context count using Heaps'
    law, with the exponent derived from the corpus's vocabulary size and token count. Unigram probabilities use additive
    smoothing: 0.5 is added to the count of every known token and of a single out-of-vocabulary token.
    """
    n_shards = max(
        MIN_SHARDS,
        math.ceil(collect_sum(documents, octet_length("text")) / TEXT_BYTES_PER_SHARD),
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"], COUNT_BATCH_SIZE):
                keys_by_length, positions, _ = ngram_keys(
                    batch["text"][text_slice], order
                )
                valid_keys = np.concatenate(
                    [
                        keys[positions >= max(1, context_len)]
                        for context_len, keys in enumerate(keys_by_length)
                    ]
                )
                keys, counts = np.unique(valid_keys, return_counts=True)
                yield pa.record_batch(
                    _pack_by_shard(keys, n_shards, counts=counts.astype(np.int32))
                )

    partial_counts = documents.select("text").mapInArrow(
        count_ngrams, f"{KEYS_SCHEMA}, counts array<int>"
    )
    shards = store(
        partial_counts.groupBy("shard").applyInArrow(_build_shard, SHARD_SCHEMA),
        "ngram-model",
    )
    totals = shards.agg(
        F.sum(octet_length("filter")), F.sum("n_tokens"), F.sum("n_distinct")
    ).first()
    filter_bytes, n_tokens, n_distinct = (value or 0 for value in totals)
    estimator = Estimator(order, smoothing, n_shards, n_tokens, n_distinct)
    return NgramModel(shards, filter_bytes + 16 * n_distinct, estimator)


def score_texts(
    documents: DataFrame,
    model: NgramModel,
    output: str = "lm",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add an ``output`` struct with each full text's log10 probability (``score``) and per-token ``perplexity``.

    The struct also contains ``n_tokens``, ``n_known`` (the number of tokens seen in training) and ``base_score`` (the
    unigram log10 probability from exact counts). Null texts are scored as empty, and identical texts get identical
    scores. A model trained on an empty corpus assigns probability 1 to every token.
    """
    estimator = model.estimator
    if model.size_bytes > max_broadcast_bytes:
        return _score_in_blocks(documents, model.shards, estimator, output)
    local_shards = Shards.gather(
        model.shards.orderBy("shard").toLocalIterator(prefetchPartitions=True)
    )
    broadcast_shards = documents.sparkSession.sparkContext.broadcast(
        tuple(local_shards)
    )

    def lookup(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return Shards(*broadcast_shards.value).look_up(
            hash_to_range(keys, estimator.n_shards), _truncate_keys(keys)
        )

    return with_expensive_column(
        documents,
        output,
        make_text_udf(partial(estimator.score, lookup=lookup), SCORES_SCHEMA)("text"),
    )


def ngram_keys(
    texts: pa.Array, order: int
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the keys of the n-grams ending at each token (one array per length), token positions and text offsets.

    Position 0 holds an end token used only as context. Keys of n-grams that would start before it are invalid.
    """
    words, word_offsets = word_hashes(texts)
    lengths = np.diff(word_offsets)
    offsets = lengths_to_offsets(lengths + 2)
    tokens = np.full(offsets[-1], END_TOKEN)
    tokens[concat_ranges(offsets[:-1] + 1, lengths)] = words
    keys_by_length = [tokens | UNIGRAM_FLAG]
    while len(keys_by_length) < order:
        keys_by_length.append(
            mix64(np.roll(keys_by_length[-1], 1) * GOLDEN_GAMMA + tokens)
            & ~UNIGRAM_FLAG
        )
    return keys_by_length, concat_ranges(0, lengths + 2), offsets


def _lookup_counts(keys: np.ndarray, lookup: Lookup) -> tuple[np.ndarray, np.ndarray]:
    distinct_keys, inverse = np.unique(keys, return_inverse=True)
    levels, exact_counts = lookup(distinct_keys)
    return levels[inverse], exact_counts[inverse]


def _find_index_or_last(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    indices = np.searchsorted(sorted_values[:-1], targets)
    return np.where(sorted_values[indices] == targets, indices, len(sorted_values) - 1)


def _truncate_keys(keys: np.ndarray) -> np.ndarray:
    return np.where(keys & UNIGRAM_FLAG, keys, keys & LOW_32_BITS_MASK)


def _pack_by_shard(keys: np.ndarray, n_shards: int, **values: np.ndarray) -> dict:
    """Pack sorted keys into :data:`KEYS_SCHEMA` columns, one row per shard, along with any per-key ``values``."""
    shard_ids = hash_to_range(keys, n_shards)
    unigram_indices = np.flatnonzero(keys & UNIGRAM_FLAG)
    offsets = run_offsets(shard_ids)
    return {
        "shard": shard_ids[offsets[:-1]],
        "lower": list_array(keys.astype(np.int32), offsets),
        "upper": list_array(
            (keys[unigram_indices] >> 32).astype(np.int32),
            np.searchsorted(unigram_indices, offsets),
        ),
        **{name: list_array(column, offsets) for name, column in values.items()},
    }


def _unpack_keys(table: pa.Table) -> np.ndarray:
    """Return the truncated keys from rows packed by :func:`_pack_by_shard`."""
    keys = flatten_to_numpy(table["lower"]).view(np.uint32).astype(np.uint64)
    keys[np.flatnonzero(keys & UNIGRAM_FLAG)] |= (
        flatten_to_numpy(table["upper"]).astype(np.uint64) << 32
    )
    return keys


def _build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build one shard. Partial counts are merged in chunks because every task emits the most frequent words."""
    keys = np.empty(0, np.uint64)
    counts = np.empty(0, np.int64)
    for chunk in iter_chunks(batches):
        keys = np.concatenate([keys, _unpack_keys(chunk)])
        sort_order = np.argsort(keys)
        key_offsets = run_offsets(keys[sort_order])
        counts = list_sums(
            np.concatenate([counts, flatten_to_numpy(chunk["counts"])])[sort_order],
            key_offsets,
        )
        keys = keys[sort_order[key_offsets[:-1]]]
    unigram_indices = np.flatnonzero(keys & UNIGRAM_FLAG)
    row = {
        "shard": chunk["shard"][0].as_py(),
        "filter": build_filter(keys, counts).tobytes(),
        "tokens": keys[unigram_indices].tobytes(),
        "token_counts": counts[unigram_indices].tobytes(),
        "n_tokens": int(counts[unigram_indices].sum()),
        "n_distinct": len(unigram_indices),
    }
    yield pa.RecordBatch.from_pylist([row])


def _score_in_blocks(
    documents: DataFrame, shards: DataFrame, estimator: Estimator, output: str
) -> DataFrame:
    """Score deduplicated texts in blocks, looking up each block's distinct n-grams in the distributed shards."""

    def get_distinct_keys(block: pa.Table) -> np.ndarray:
        keys = np.sort(
            np.concatenate(
                ngram_keys(block["text"].combine_chunks(), estimator.order)[0]
            )
        )
        return keys[run_offsets(keys)[:-1]]

    def build_requests(block: pa.Table) -> pa.Table:
        requests = _pack_by_shard(get_distinct_keys(block), estimator.n_shards)
        return pa.table(
            {"block": pa.repeat(block["block"][0], len(requests["shard"])), **requests}
        )

    def probe_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
        keys = _unpack_keys(requests)
        n_keys, n_unigrams = (
            pc.list_value_length(requests[column]).to_numpy()
            for column in ("lower", "upper")
        )
        levels, exact_counts = Shards.gather(shard.to_pylist()).look_up(
            np.repeat(requests["shard"].to_numpy(), n_keys), keys
        )
        result_columns = {
            "levels": list_array(levels, lengths_to_offsets(n_keys)),
            "exact": list_array(
                exact_counts[np.flatnonzero(keys & UNIGRAM_FLAG)],
                lengths_to_offsets(n_unigrams),
            ),
        }
        return pa.table(
            {"asker": requests["block"], "shard": requests["shard"], **result_columns}
        )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        # Responses sorted by shard align with the sorted keys, so the keys do not need to be shuffled back.
        requested_keys = get_distinct_keys(block)
        sorted_responses = responses.sort_by("shard")
        levels = flatten_to_numpy(sorted_responses["levels"])
        exact_counts = np.zeros(len(requested_keys), np.int64)
        exact_counts[np.flatnonzero(requested_keys & UNIGRAM_FLAG)] = flatten_to_numpy(
            sorted_responses["exact"]
        )

        def lookup(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            indices = np.searchsorted(requested_keys, keys)
            return levels[indices], exact_counts[indices]

        scores = estimator.score(block["text"].combine_chunks(), lookup)
        return pa.table({"high": block["high"], "low": block["low"], "scores": scores})

    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        parallelism,
        math.ceil(collect_sum(documents, octet_length("text")) / BLOCK_BYTES),
    )
    text = coalesce("text", lit(""))
    # collect_set deduplicates on the map and reduce sides of a single shuffle, which also partitions texts by block.
    text_sets = documents.groupBy(
        pmod(xxhash64(text), lit(n_blocks)).alias("block")
    ).agg(collect_set(text))
    distinct_texts = text_sets.toDF("block", "texts").select(
        "block", explode("texts").alias("text")
    )
    blocks = distinct_texts.select("*", inline(array(digest("text")))).groupBy("block")
    requests = blocks.applyInArrow(
        build_requests, f"block long, {KEYS_SCHEMA}"
    ).groupBy("shard")
    responses = requests.cogroup(shards.groupBy("shard")).applyInArrow(
        probe_shard, "asker long, shard long, levels array<byte>, exact array<long>"
    )
    blocks_with_responses = blocks.cogroup(responses.groupBy("asker"))
    scored = blocks_with_responses.applyInArrow(
        score_block, f"high long, low long, scores struct<{SCORES_SCHEMA}>"
    )
    scores_by_digest = store(
        scored.select(struct("high", "low").alias("digest"), "scores"), "lm-scores"
    )
    join_key = temp_column_name()
    scores_col = temp_column_name()
    joined = documents.withColumn(join_key, digest(text)).join(
        scores_by_digest.toDF(join_key, scores_col), join_key
    )
    return joined.withColumn(output, col(scores_col)).drop(join_key, scores_col)
