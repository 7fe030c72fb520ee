"""An exact Jaccard self-join on word shingles, using R-trees over count vectors.

Every link between distinct texts is found by a tree search (:mod:`count_tree`) and verified on the shingle sets. A
single tree over the whole corpus would not fit in a task and would prune poorly, so each tile of texts gets its own.
Two filters determine the tiles, and neither causes false negatives. Both rely on the same bound: of a text's ``n``
shingles, a similar text lacks at most ``max_unshared = n - ceil(threshold * n)``.

1. Unique-shingle filter: a text with more than ``max_unshared`` shingles that occur nowhere else has no links.
2. Prefix filter: with shingles ordered by ascending frequency, similar texts share one of their first
   ``max_unshared + 1``.

Shingles are compared by 64-bit hashes and whole texts by 128-bit hashes.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    count,
    desc,
    explode_outer,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
)

from quotemill.llm.arrays import (
    deduplicate_within_lists,
    list_array,
    parent_indices,
    hash_to_range,
    window_hashes,
)
from quotemill.llm.collisions import document_owner_key, count_duplicate_keys
from quotemill.llm.count_tree import find_candidate_pairs
from quotemill.llm.frames import (
    Scratch,
    digest,
    store,
    make_text_udf,
    collect_sum,
    temp_column_name,
)
from quotemill.llm.tiles import (
    TileSets,
    threshold_to_fraction,
    find_similar_components,
    find_similar_pairs,
)
from quotemill.llm.union_find import with_roots
from quotemill.llm.words import word_hashes
from quotemill.operators.groups import broadcast_if_small, join_lookup

THRESHOLD = 0.8
SHINGLE_WORDS = 5
GROUPS = 128
BLOCK_BYTES = 4 << 20


def find_jaccard_clusters(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    groups: int = GROUPS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster documents that are connected by a Jaccard similarity of at least ``threshold``.

    A document's shingles are its distinct n-grams of ``shingle_words`` words, after ASCII lower-casing; a shorter text
    is one shingle. ``groups`` (the count vector dimension) and ``block_bytes`` affect only performance.

    Returns one row per input row, ignoring other input columns: ``doc_id``, ``text_digest``, ``n_shingles``,
    ``component_id`` (the cluster's minimum id), ``component_size`` (its row count) and ``kept``, which marks the
    document with that id. Null, empty and blank texts have no shingles and form singleton clusters. Null ids sort last,
    and the digest breaks ties between texts that share an id. Rows with the same id and text get the same result.
    """
    share = threshold_to_fraction(threshold)
    profiles = store(_profile_documents(documents, shingle_words), "shingle-counts")
    with Scratch(documents.sparkSession, "jaccard-join") as scratch:
        nodes, distinct_texts, cells = _assign_candidate_cells(
            documents, profiles, share, shingle_words, scratch
        )
        screen_tile = partial(_screen_with_count_tree, share, shingle_words, groups)
        roots = find_similar_components(
            distinct_texts, cells, screen_tile, share, block_bytes, scratch
        )
        clusters = store(
            _summarise_clusters(profiles, with_roots(nodes, roots)), "jaccard-classes"
        )

    is_first = col("doc_id").eqNullSafe(col("first.doc_id")) & (
        col("text_digest") == col("first.text_digest")
    )
    return profiles.join(clusters, "text_digest", "left").select(
        "doc_id",
        "text_digest",
        "n_shingles",
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        coalesce("rows", lit(1)).alias("component_size"),
        (col("first").isNull() | is_first).alias("kept"),
    )


def find_jaccard_pairs(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    groups: int = GROUPS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each similar pair of distinct texts once, as ``doc_id``, ``other_id`` and their Jaccard ``similarity``.

    A text is identified by the minimum id of its exact duplicates, which share a ``text_digest`` in
    :func:`find_jaccard_clusters`; edge cases are handled as in that function. The number of pairs is quadratic in the
    size of a group of near-duplicates, so prefer clusters when individual pairs are not needed.
    """
    share = threshold_to_fraction(threshold)
    with Scratch(documents.sparkSession, "jaccard-join") as scratch:
        profiles = scratch.store(_profile_documents(documents, shingle_words))
        nodes, distinct_texts, cells = _assign_candidate_cells(
            documents, profiles, share, shingle_words, scratch
        )
        screen_tile = partial(_screen_with_count_tree, share, shingle_words, groups)
        node_pairs = find_similar_pairs(
            distinct_texts, cells, screen_tile, share, block_bytes, scratch
        )
        id_lookup = (
            profiles.groupBy("text_digest")
            .agg(F.min("doc_id"))
            .join(nodes, "text_digest")
            .drop("text_digest")
        )
        doc_pairs = node_pairs.join(id_lookup.toDF("one_id", "node"), "node").join(
            id_lookup.toDF("another_id", "other"), "other"
        )
        ids = array_sort(array("one_id", "another_id"))
        return store(
            doc_pairs.select(
                ids[0].alias("doc_id"), ids[1].alias("other_id"), "similarity"
            ),
            "jaccard-links",
        )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep exactly one full row per :func:`find_jaccard_clusters` cluster, even if that row has exact duplicates."""
    clusters = find_jaccard_clusters(documents, threshold, shingle_words).filter(
        "component_size > 1"
    )
    join_key = temp_column_name()
    keep_col = temp_column_name()
    key_counts = clusters.groupBy(
        struct("doc_id", "text_digest").alias(join_key), "kept"
    ).count()
    duplicate_keys = key_counts.filter("NOT kept OR count > 1").select(
        join_key, col("kept").alias(keep_col)
    )
    keep_flags = store(duplicate_keys, "near-duplicates")

    keyed_df = documents.withColumn(
        join_key, struct("doc_id", digest("text").alias("text_digest"))
    )
    result = keyed_df.join(keep_flags, join_key, "left_anti")
    keys_to_dedup = keep_flags.filter(keep_col)
    if not keys_to_dedup.isEmpty():
        result = result.union(
            keyed_df.join(keys_to_dedup, join_key, "left_semi").dropDuplicates(
                [join_key]
            )
        )
    return result.drop(join_key)


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    return deduplicate_within_lists(*window_hashes(*word_hashes(texts), shingle_words))


def count_vectors(sets: TileSets, groups: int) -> np.ndarray:
    """Count how many of each set's elements hash into each group."""
    flat_indices = parent_indices(sets.offsets) * groups + hash_to_range(
        sets.hashes, groups
    )
    counts = np.bincount(flat_indices, minlength=len(sets.sizes) * groups).reshape(
        -1, groups
    )
    return counts.astype(np.min_scalar_type(counts.max()))


def _screen_with_count_tree(
    share: Fraction, shingle_words: int, groups: int, tile: pa.Table
) -> tuple[TileSets, np.ndarray]:
    sets = _drop_unshared_shingles(
        *shingle_sets(tile["text"].combine_chunks(), shingle_words)
    )
    return sets, find_candidate_pairs(count_vectors(sets, groups), sets.sizes, share)


def _assign_candidate_cells(
    documents: DataFrame,
    profiles: DataFrame,
    share: Fraction,
    shingle_words: int,
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Assign a ``node`` id to each distinct candidate text, and return their digests, texts and cells."""
    candidates = _find_candidate_texts(documents, profiles, share, shingle_words)
    nodes = scratch.store(candidates.withColumn("node", monotonically_increasing_id()))
    texts = documents.select("text", digest("text").alias("text_digest"))
    distinct_texts = scratch.store(
        texts.join(broadcast_if_small(nodes), "text_digest")
        .select("node", "text")
        .distinct()
    )
    return (
        nodes,
        distinct_texts,
        scratch.store(_select_prefix_shingles(distinct_texts, share, shingle_words)),
    )


def _drop_unshared_shingles(hashes: np.ndarray, offsets: np.ndarray) -> TileSets:
    """Drop shingles unique to one text in the tile. They are in no intersection, so this tightens the overlap bound."""
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    shared_indices = np.flatnonzero(counts[inverse] > 1)
    return TileSets(
        np.diff(offsets),
        hashes[shared_indices],
        np.searchsorted(shared_indices, offsets),
    )


def _max_unshared_shingles(size_col: str, share: Fraction) -> Column:
    return expr(
        f"bigint({size_col}) * {share.denominator - share.numerator} div {share.denominator}"
    )


def _profile_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    count_shingles = make_text_udf(
        lambda texts: pa.array(np.diff(shingle_sets(texts, shingle_words)[1])), "long"
    )
    profiles = documents.select(
        "doc_id", digest("text"), document_owner_key(), count_shingles("text")
    )
    return profiles.toDF("doc_id", "text_digest", "owner", "n_shingles")


def _find_candidate_texts(
    documents: DataFrame, profiles: DataFrame, share: Fraction, shingle_words: int
) -> DataFrame:
    """Return the digests of texts that pass the unique-shingle filter. Exact duplicates always pass."""

    def extract_shingle_keys(
        texts: pa.Array,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, offsets = shingle_sets(texts, shingle_words)
        return hashes, parent_indices(offsets), np.zeros(len(hashes), np.int32)

    duplicate_counts = count_duplicate_keys(
        documents, extract_shingle_keys, collect_sum(profiles, "n_shingles")
    )
    joined_df = profiles.filter("n_shingles > 0").join(
        duplicate_counts, "owner", "left"
    )
    n_unique = col("n_shingles") - coalesce("count", lit(0))
    return (
        joined_df.filter(n_unique <= _max_unshared_shingles("n_shingles", share))
        .select("text_digest")
        .distinct()
    )


def _select_prefix_shingles(
    distinct_texts: DataFrame, share: Fraction, shingle_words: int
) -> DataFrame:
    """Select each text's ``max_unshared + 1`` rarest shingles as its cells, omitting those unique to that text."""
    shingles_udf = make_text_udf(
        lambda texts: list_array(*shingle_sets(texts, shingle_words)).view(
            pa.list_(pa.int64())
        ),
        "array<long>",
    )
    shingle_arrays = distinct_texts.select(
        "node", shingles_udf("text").alias("shingles")
    )
    shingles = shingle_arrays.select(
        "node", size("shingles").alias("size"), explode_outer("shingles").alias("cell")
    )
    shared_shingles = join_lookup(
        shingles, shingles.groupBy("cell").count().filter("count > 1"), ["cell"]
    )
    rarity_rank = col("size") - row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "cell")
    )
    return (
        shared_shingles.withColumn("place", rarity_rank)
        .filter(col("place") <= _max_unshared_shingles("size", share))
        .select("cell", "node")
    )


def _summarise_clusters(profiles: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each text in a multi-row cluster, return the cluster's size (``rows``) and canonical document (``first``)."""
    text_roots = nodes.select("text_digest", "root")
    first_document = F.min(
        struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_digest")
    ).alias("first")
    summaries = (
        profiles.join(text_roots, "text_digest")
        .groupBy("root")
        .agg(first_document, count("*").alias("rows"))
    )
    return join_lookup(text_roots, summaries.filter("rows > 1"), ["root"]).drop("root")
