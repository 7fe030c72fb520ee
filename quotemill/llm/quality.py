"""Score document quality with a conditional random field (CRF) that labels each line as good or bad.

A line's label depends on its own features and on the features and labels of the adjacent lines. The document score is
the length-weighted mean of each line's probability of being good. Scoring does not require a shuffle.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from quotemill.llm.adam import Weights, minimise
from quotemill.llm.arrays import (
    deduplicate_within_lists,
    list_array,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    text_bytes,
)
from quotemill.llm.crf import forward_backward, compute_gradients
from quotemill.llm.frames import balanced_sample, make_text_udf, with_expensive_column
from quotemill.llm.words import is_space, in_ascii_range, word_hashes

# Punctuation expected in ordinary prose, and characters that end a sentence.
PUNCTUATION = b".,;:'\"()-"
SENTENCE_ENDS = b'.?!"'

FEATURES = (
    "log_length",
    "log_word_length",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "blanks",
    "repeated_words",
    "doubled_words",
    "ends_sentence",
    "repeated_line",
)


@dataclass(frozen=True)
class TrainingSettings:
    """Training uses up to ``sample_lines`` consecutive lines from each of up to ``sample_documents`` documents."""

    sample_documents: int = 4000
    sample_lines: int = 32
    steps: int = 120
    learning_rate: float = 0.1
    weight_decay: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    weights: Weights

    def inputs(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the standardised features of each line and its two neighbours, plus a bias term.

        At sequence boundaries, the line's own features replace those of the missing neighbour.
        """
        scaled = (features - self.centre) / self.spread
        line_idx = np.arange(len(features))
        sequence_idx = parent_indices(offsets)
        prev_idx = np.maximum(line_idx - 1, offsets[sequence_idx])
        next_idx = np.minimum(line_idx + 1, offsets[sequence_idx + 1] - 1)
        return np.column_stack(
            [scaled, scaled[prev_idx], scaled[next_idx], np.ones(len(scaled))]
        )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> QualityModel:
    """Train the CRF on a bounded, class-balanced sample of the documents that have a ``quality`` in ``labels``.

    Each line inherits its document's label (1 or 0). Documents are concatenated in random pairs so that the CRF also
    learns label transitions within a text. Null or conflicting labels, null IDs and texts without words are ignored.
    If several texts share an ID, the lexicographically smallest is used. With no examples, every line scores 0.5.
    """
    valid_labels = labels.select("doc_id", col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    label_bounds = valid_labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("best")
    )
    consistent_labels = (
        label_bounds.filter("quality = best")
        .drop("best")
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = broadcast(
        balanced_sample(
            consistent_labels, "quality", settings.sample_documents, settings.seed
        )
    )
    examples = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    texts = examples.groupBy("doc_id", "quality").agg(F.min("text").alias("text"))

    def sample_line_features(text_batch: pa.Array) -> pa.ListArray:
        features, _, offsets = extract_line_features(text_batch)
        counts = np.minimum(np.diff(offsets), settings.sample_lines)
        middle_indices = concat_ranges(
            offsets[:-1] + (np.diff(offsets) - counts) // 2, counts
        )
        return list_array(
            features[middle_indices].ravel(), lengths_to_offsets(counts) * len(FEATURES)
        )

    line_features = make_text_udf(sample_line_features, "array<double>")("text")
    training_data = texts.select("doc_id", "quality", line_features.alias("lines"))
    sample = training_data.toArrow().sort_by("doc_id")
    return _fit(
        sample.take(np.random.default_rng(settings.seed).permutation(len(sample))),
        settings,
    )


def score_quality(
    documents: DataFrame, model: QualityModel, output: str = "quality"
) -> DataFrame:
    """Add an ``output`` struct with each full text's ``score`` (0 to 1) and ``line_scores`` for its non-blank lines.

    Null, empty and blank texts have no such lines and score 0. Scores depend only on the text, so identical texts get
    identical scores.
    """

    def score_batch(texts: pa.Array) -> pa.StructArray:
        features, lengths, offsets = extract_line_features(texts)
        line_scores, _ = forward_backward(
            model.weights, model.inputs(features, offsets), np.unique(offsets)
        )
        doc_scores = list_sums(line_scores * lengths, offsets, np.float64) / np.maximum(
            list_sums(lengths, offsets), 1
        )
        return pa.StructArray.from_arrays(
            [doc_scores, list_array(line_scores, offsets)], ["score", "line_scores"]
        )

    return with_expensive_column(
        documents,
        output,
        make_text_udf(score_batch, "score double, line_scores array<double>")("text"),
    )


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the :data:`FEATURES` and length of every non-blank line, and each text's offsets."""
    lines_by_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = pc.ascii_trim_whitespace(lines_by_text.flatten())
    non_blank_indices = np.flatnonzero(pc.binary_length(lines))
    lines = lines.take(non_blank_indices)
    offsets = np.searchsorted(non_blank_indices, lines_by_text.offsets.to_numpy())

    data, byte_offsets = text_bytes(lines)
    lengths = pc.utf8_length(lines).to_numpy()
    is_upper = in_ascii_range(data, "A", "Z")
    is_digit = in_ascii_range(data, "0", "9")
    is_whitespace = is_space(data)
    is_punct = np.logical_or.reduce([data == char for char in PUNCTUATION])
    is_symbol = ~(
        is_upper
        | is_digit
        | is_punct
        | is_whitespace
        | in_ascii_range(data, "a", "z")
        | (data >= 0x80)
    )
    char_ratios = [
        list_sums(mask, byte_offsets, np.int32) / lengths
        for mask in (is_upper, is_digit, is_punct, is_symbol, is_whitespace)
    ]

    words, word_offsets = word_hashes(lines)
    n_words = np.diff(word_offsets)
    repeats_previous = words == np.roll(words, 1)
    repeats_previous[word_offsets[:-1]] = False
    n_distinct = np.diff(deduplicate_within_lists(words, word_offsets)[1])

    line_keys = (
        parent_indices(offsets) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    _, inverse, occurrences = np.unique(
        line_keys, return_inverse=True, return_counts=True
    )
    columns = [
        np.log(lengths),
        np.log(lengths / n_words),
        *char_ratios,
        1 - n_distinct / n_words,
        list_sums(repeats_previous, word_offsets) / n_words,
        np.isin(data[byte_offsets[1:] - 1], list(SENTENCE_ENDS)),
        occurrences[inverse] > 1,
    ]
    return np.column_stack(columns), lengths, offsets


def _fit(sample: pa.Table, settings: TrainingSettings) -> QualityModel:
    initial_weights = {
        "emission": np.zeros(3 * len(FEATURES) + 1),
        "transition": np.zeros((2, 2)),
    }
    features_by_doc = sample["lines"].combine_chunks()
    features = features_by_doc.flatten().to_numpy().reshape(-1, len(FEATURES))
    if not len(features):
        return QualityModel(
            np.zeros(len(FEATURES)), np.ones(len(FEATURES)), initial_weights
        )

    line_counts = features_by_doc.value_lengths().to_numpy() // len(FEATURES)
    labels = np.repeat(sample["quality"].to_numpy(), line_counts)
    pair_offsets = np.unique([*lengths_to_offsets(line_counts)[::2], len(features)])
    # Floor the standard deviation so that features with near-zero variance in the sample cannot dominate at inference.
    initial_model = QualityModel(
        features.mean(axis=0), np.maximum(features.std(axis=0), 0.05), initial_weights
    )
    inputs = initial_model.inputs(features, pair_offsets)

    def compute_regularised_gradients(weights: Weights) -> Weights:
        gradients = compute_gradients(weights, inputs, labels, pair_offsets)
        return {
            name: gradient + settings.weight_decay * weights[name]
            for name, gradient in gradients.items()
        }

    return replace(
        initial_model,
        weights=minimise(
            initial_weights,
            compute_regularised_gradients,
            settings.steps,
            settings.learning_rate,
        ),
    )
