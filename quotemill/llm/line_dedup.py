"""Exact and near-duplicate line removal across a corpus.

1. Compute MinHash band keys for every line. Lines that share no key with another line need no further processing.
2. Deduplicate the remaining lines by text, so a line that occurs a billion times is compared once.
3. Verify texts that share a key on their shingle sets, and merge the matches into components with union-find.
4. Keep the first line of each component, and join only the line numbers of the others back to their documents.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    inline_outer,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from quotemill.llm.arrays import (
    deduplicate_within_lists,
    flatten_to_numpy,
    list_array,
    parent_indices,
)
from quotemill.llm.collisions import document_owner_key, count_duplicate_keys
from quotemill.llm.frames import (
    Scratch,
    digest,
    let,
    store,
    make_text_udf,
    collect_sum,
    temp_column_name,
)
from quotemill.llm.minhash import Banding, character_shingles
from quotemill.llm.tiles import TileSets, threshold_to_fraction, find_similar_components
from quotemill.llm.union_find import with_roots
from quotemill.llm.words import WORD_PATTERN
from quotemill.operators.groups import join_lookup

WHITESPACE_CHARS = " \t\x0b\x0c\r"
BLOCK_BYTES = 1 << 20


def deduplicate_lines(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_chars: int = 5,
    recall: float = 0.995,
    output: str = "lines",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Rewrite ``text`` so that the corpus keeps one line from each connected component of similar lines.

    Lines are split on line feeds, then lower-cased and trimmed for comparison. Two lines are similar if their sets of
    ``shingle_chars``-character shingles have a Jaccard similarity of at least ``threshold``; a shorter line is one
    shingle. Identical lines always match, pairs at the threshold match with probability ``recall``, and pairs below it
    never match. The first occurrence in the document with the minimum ``doc_id`` is kept, with null ids sorted last.

    Every row is returned. The ``output`` struct contains ``n_lines`` (the original line count) and ``removed`` (the
    zero-based numbers of the removed lines). Blank lines are always kept, a null text stays null and has no lines, and
    a text with all lines removed becomes empty. Rows with the same id and text are treated as one document and get the
    same result.
    """
    threshold_fraction = threshold_to_fraction(threshold)
    banding = Banding.for_recall(shingle_chars, threshold, recall)

    def screen_by_band_keys(tile: pa.Table) -> tuple[TileSets, np.ndarray]:
        candidates = np.zeros((len(tile), len(tile)), bool)
        for keys in flatten_to_numpy(tile["keys"]).reshape(len(tile), -1).T:
            bucket_ids = np.unique(keys, return_inverse=True)[1].astype(
                np.min_scalar_type(len(tile))
            )
            candidates |= bucket_ids[:, None] == bucket_ids
        hashes, offsets = deduplicate_within_lists(
            *character_shingles(
                _normalise_lines(tile["text"].combine_chunks()), shingle_chars
            )
        )
        return TileSets(np.diff(offsets), hashes, offsets), candidates

    with Scratch(documents.sparkSession, "line-dedup") as scratch:
        lines = scratch.store(
            _extract_lines_at(
                documents, scratch.store(_find_candidate_positions(documents, banding))
            )
        )
        distinct_lines = scratch.store(_distinct_lines(lines, banding))
        cells = distinct_lines.select("node", explode("keys").alias("cell"))
        roots = find_similar_components(
            distinct_lines,
            cells,
            screen_by_band_keys,
            threshold_fraction,
            block_bytes,
            scratch,
        )
        removals = store(
            _find_duplicate_line_numbers(lines, distinct_lines, roots), "line-removals"
        )

    join_key = temp_column_name()
    removed_col = temp_column_name()
    joined_df = documents.withColumn(join_key, _document_key()).join(
        removals.toDF(join_key, removed_col), join_key, "left"
    )
    original_lines = split("text", "\n")
    removed_numbers = coalesce(removed_col, array().cast("array<int>"))
    report = struct(
        coalesce(array_size(original_lines), lit(0)).alias("n_lines"),
        removed_numbers.alias("removed"),
    )
    deduplicated_text = when(isnull(removed_col), col("text")).otherwise(
        _remove_lines(original_lines, removed_numbers)
    )
    return joined_df.withColumns({output: report, "text": deduplicated_text}).drop(
        join_key, removed_col
    )


def _document_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _normalise_lines(lines: pa.Array) -> pa.Array:
    return pc.ascii_trim(pc.ascii_lower(lines), WHITESPACE_CHARS)


def _find_candidate_positions(documents: DataFrame, banding: Banding) -> DataFrame:
    """Return the document key (``owner``) and line number (``part``) of each line sharing a band key with another."""

    def compute_band_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        line_lists = pc.split_pattern(texts.fill_null(""), "\n")
        lines = _normalise_lines(line_lists.flatten())
        offsets = line_lists.offsets.to_numpy()
        nonempty_indices = np.flatnonzero(pc.binary_length(lines))
        doc_indices = parent_indices(offsets)[nonempty_indices]
        keys = banding.keys(lines.take(nonempty_indices)).ravel()
        return (
            keys,
            np.repeat(doc_indices, banding.bands),
            np.repeat(nonempty_indices - offsets[doc_indices], banding.bands),
        )

    line_count = octet_length("text") - octet_length(replace("text", lit("\n"))) + 1
    return count_duplicate_keys(
        documents, compute_band_keys, banding.bands * collect_sum(documents, line_count)
    )


def _extract_lines_at(documents: DataFrame, positions: DataFrame) -> DataFrame:
    line_numbers = positions.groupBy("owner").agg(collect_list("part").alias("numbers"))
    matched_df = join_lookup(
        documents.select(document_owner_key().alias("owner"), "doc_id", "text"),
        line_numbers,
        ["owner"],
    )
    numbered_lines = arrays_zip(
        "numbers", _select_lines(split("text", "\n"), col("numbers"))
    ).alias("picked")
    lines = matched_df.select(_document_key().alias("document"), numbered_lines).select(
        "document", inline_outer("picked")
    )
    return lines.toDF("document", "number", "text").filter(
        col("text").rlike(WORD_PATTERN)
    )


def _distinct_lines(lines: DataFrame, banding: Banding) -> DataFrame:
    def compute_band_keys(texts: pa.Array) -> pa.ListArray:
        keys = banding.keys(_normalise_lines(texts)).ravel().view(np.int64)
        return list_array(keys, np.arange(len(texts) + 1) * banding.bands)

    keys = make_text_udf(compute_band_keys, "array<long>")("text")
    return (
        lines.select("text")
        .distinct()
        .withColumns({"node": monotonically_increasing_id(), "keys": keys})
    )


def _find_duplicate_line_numbers(
    lines: DataFrame, distinct_lines: DataFrame, roots: DataFrame
) -> DataFrame:
    """For each ``document``, return the ``numbers`` of its lines that are not the first in their component."""
    line_roots = with_roots(
        distinct_lines.select(digest("text").alias("line"), "node"), roots
    ).select("line", "root")
    position = struct(isnull("document.doc_id").alias("unnamed"), "document", "number")
    occurrences = lines.select(
        digest("text").alias("line"), position.alias("place")
    ).join(line_roots, "line")
    first_occurrences = occurrences.groupBy("root").agg(F.min("place").alias("first"))
    duplicates = join_lookup(occurrences, first_occurrences, ["root"]).filter(
        "place != first"
    )
    return duplicates.groupBy("place.document").agg(
        sort_array(collect_set("place.number")).alias("numbers")
    )


def _select_lines(lines: Column, line_numbers: Column) -> Column:
    return let(
        lines,
        lambda line_array: transform(
            line_numbers, lambda index: get(line_array, index)
        ),
    )


def _remove_lines(lines: Column, line_numbers: Column) -> Column:
    return array_join(
        _select_lines(
            lines, array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        ),
        "\n",
    )
