"""Detect benchmark contamination in a corpus using an Aho-Corasick automaton (Aho and Corasick, 1975).

Texts are normalised to words, so matching ignores case, punctuation and line breaks. The automaton contains every
word n-gram (window) of every item and scans each document once, with no shuffle. Each word is encoded as two symbols,
the digits of its id in the benchmark vocabulary, which reduces both the automaton and the scan to a third of their
character-level size.
"""

import math
from collections.abc import Sequence
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    xxhash64,
)

from quotemill.llm.arrays import lengths_to_offsets, text_bytes
from quotemill.llm.frames import (
    Scratch,
    digest,
    store,
    make_text_udf,
    temp_column_name,
    with_expensive_column,
)
from quotemill.llm.words import in_ascii_range, word_spans

WINDOW_WORDS = 10
# Each window uses about 1.2 KB of memory per Python worker.
WINDOWS_PER_AUTOMATON = 250_000

# After lower-casing, a word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

MATCH_FIELDS = {
    "first_word": "long",
    "end_word": "long",
    "start": "long",
    "end": "long",
    "item_id": "string",
}
MATCH_TYPE = pa.struct(
    {
        name: pa.int64() if dtype == "long" else pa.string()
        for name, dtype in MATCH_FIELDS.items()
    }
)
SCAN_TYPE = f"n_words long, matches array<struct<{', '.join(map(' '.join, MATCH_FIELDS.items()))}>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    item_columns: Sequence[str] = ("text",),
    output: str = "contamination",
    windows_per_automaton: int = WINDOWS_PER_AUTOMATON,
) -> DataFrame:
    """Report where each document matches ``window_words`` consecutive words of a benchmark item.

    ``benchmark`` must contain ``item_id`` and the ``item_columns``, such as a question and an answer. Shorter values
    produce a single window, and values with no words produce none. The ``output`` struct contains:

    * ``n_words``, the total word count, and ``n_hit``, the number of words covered by a matching window;
    * ``item_ids``, the matched item ids as sorted strings; items with a null id count as hits but are not listed;
    * ``matches``, each item's spans of overlapping windows: word offsets ``first_word`` and ``end_word``, and
      character offsets ``start`` and ``end`` in the original text. All offsets are zero-based and end-exclusive.

    Null or empty texts have zero words. Each row is evaluated independently, regardless of length or duplicates. At most
    about ``windows_per_automaton`` windows are collected and broadcast at once. Set it as high as worker memory allows,
    because larger benchmarks are sharded and each shard requires another pass over the corpus.
    """
    scan_col = temp_column_name()
    with Scratch(documents.sparkSession, "benchmark") as scratch:
        windows = scratch.store(
            build_benchmark_windows(benchmark, window_words, item_columns)
        )
        num_shards = max(1, math.ceil(windows.count() / windows_per_automaton))
        shard = pmod(xxhash64("window", "item_id"), lit(num_shards))
        scanned = with_expensive_column(
            documents, scan_col, _build_scan_column(windows.filter(shard == 0))
        )
        if num_shards > 1:
            shard_matches = [
                scratch.store(_find_matches(documents, windows.filter(shard == n)))
                for n in range(1, num_shards)
            ]
            scanned = _merge_matches(
                scanned, scan_col, reduce(DataFrame.union, shard_matches)
            )
    return scanned.withColumn(output, _summarise_scan(col(scan_col))).drop(scan_col)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return only the documents for which :func:`find_contamination` reports no matches."""
    report_col = temp_column_name()
    scanned = find_contamination(documents, benchmark, window_words, output=report_col)
    return scanned.filter(col(f"{report_col}.n_hit") == 0).drop(report_col)


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int, item_columns: Sequence[str]
) -> DataFrame:
    """Return the distinct (``item_id``, ``window``) pairs, where each window is an array of normalised words."""
    texts = benchmark.select(
        col("item_id").cast("string"), explode(array(*item_columns)).alias("text")
    )
    words = regexp_extract_all(
        translate("text", UPPER_CASE, UPPER_CASE.lower()), lit(WORD_PATTERN), 0
    )
    items = texts.select("item_id", words.alias("words")).filter(
        array_size("words") > 0
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("words", start, window_words))
    return items.select("item_id", explode(windows).alias("window")).distinct()


def _find_matches(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each distinct ``match`` of the windows with the ``digest`` of the document's text."""
    scanned = with_expensive_column(
        documents.select("text"), "scan", _build_scan_column(windows)
    )
    return scanned.select(
        digest("text").alias("digest"), explode("scan.matches").alias("match")
    ).distinct()


def _merge_matches(scanned: DataFrame, scan_col: str, matches: DataFrame) -> DataFrame:
    key = temp_column_name()
    extra_col = temp_column_name()
    by_digest = store(
        matches.groupBy("digest").agg(collect_list("match")).toDF(key, extra_col),
        "benchmark-matches",
    )
    merged = col(scan_col).withField(
        "matches", concat(f"{scan_col}.matches", coalesce(extra_col, array()))
    )
    return (
        scanned.withColumn(key, digest("text"))
        .join(by_digest, key, "left")
        .withColumn(scan_col, merged)
        .drop(key, extra_col)
    )


def _encode_word_ids(word_ids: np.ndarray, vocabulary_size: int) -> str:
    """Encode each word id as two symbols from disjoint ranges, so a match cannot start in the middle of a word."""
    base = math.isqrt(vocabulary_size) + 1
    symbols = np.stack([1 + word_ids // base, 1 + base + word_ids % base], axis=1)
    return symbols.astype("<u4").tobytes().decode("utf-32-le")


def _build_scan_column(windows: DataFrame) -> Column:
    """Build and broadcast an automaton for the given windows, and return a column that applies it to ``text``."""
    patterns = (
        windows.groupBy("window")
        .agg(collect_list(struct("item_id")).alias("items"))
        .collect()
    )
    word_to_id = {
        word: word_id
        for word_id, word in enumerate(
            {word for row in patterns for word in row.window}
        )
    }
    automaton = ahocorasick.Automaton()
    for window, items in patterns:
        encoded_window = _encode_word_ids(
            np.array([word_to_id[word] for word in window]), len(word_to_id)
        )
        automaton.add_word(
            encoded_window, (len(window), [item.item_id for item in items])
        )
    automaton.make_automaton()
    matcher_bc = windows.sparkSession.sparkContext.broadcast(
        (automaton, pa.array(list(word_to_id), pa.large_binary()))
    )
    return make_text_udf(
        lambda texts: _scan_texts(texts, *matcher_bc.value), SCAN_TYPE
    )("text")


def _scan_texts(
    texts: pa.Array, automaton: ahocorasick.Automaton, vocabulary: pa.Array
) -> pa.StructArray:
    data, bounds = text_bytes(pc.ascii_lower(texts))
    is_word_byte = (
        in_ascii_range(data, "a", "z") | in_ascii_range(data, "0", "9") | (data >= 0x80)
    )
    starts, ends, offsets = word_spans(is_word_byte, bounds)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(data[is_word_byte]),
    ]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    symbols = _encode_word_ids(
        pc.index_in(words, vocabulary).fill_null(len(vocabulary)).to_numpy(),
        len(vocabulary),
    )

    def find_row_matches(row: int) -> list[tuple]:
        spans = _find_match_spans(
            automaton, symbols[2 * offsets[row] : 2 * offsets[row + 1]]
        )
        if not spans:
            return []
        byte_to_char = lengths_to_offsets(
            data[bounds[row] : bounds[row + 1]] & 0xC0 != 0x80
        )
        word_slice = slice(offsets[row], offsets[row + 1])
        char_starts = byte_to_char[starts[word_slice] - bounds[row]]
        char_ends = byte_to_char[ends[word_slice] - bounds[row]]
        return [
            (start, end, char_starts[start], char_ends[end - 1], item_id)
            for start, end, item_id in spans
        ]

    matches = pa.array(
        [find_row_matches(row) for row in range(len(texts))], pa.list_(MATCH_TYPE)
    )
    return pa.StructArray.from_arrays(
        [np.diff(offsets), matches], ["n_words", "matches"]
    )


def _find_match_spans(
    automaton: ahocorasick.Automaton, symbols: str
) -> list[tuple[int, int, str | None]]:
    """Merge each item's matching windows into (start, end, item_id) word spans. Matches arrive sorted by end offset."""
    spans_by_item: dict[str | None, list[tuple[int, int]]] = {}
    for last_symbol, (length, item_ids) in (
        automaton.iter(symbols) if len(automaton) else ()
    ):
        end = last_symbol // 2 + 1
        for item_id in item_ids:
            spans, start = spans_by_item.setdefault(item_id, []), end - length
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append((start, end))
    return [
        (start, end, item_id)
        for item_id, spans in spans_by_item.items()
        for start, end in spans
    ]


def _summarise_scan(scan: Column) -> Column:
    def accumulate_coverage(acc: Column, match: Column) -> Column:
        max_end = greatest(acc["reached"], match["end_word"])
        new_word_count = max_end - greatest(acc["reached"], match["first_word"])
        return struct(
            (acc["words"] + new_word_count).alias("words"), max_end.alias("reached")
        )

    matches = sort_array(scan["matches"])
    return struct(
        scan["n_words"].alias("n_words"),
        aggregate(
            matches, expr("struct(0L AS words, 0L AS reached)"), accumulate_coverage
        )["words"].alias("n_hit"),
        sort_array(array_distinct(array_compact(matches["item_id"]))).alias("item_ids"),
        matches.alias("matches"),
    )
