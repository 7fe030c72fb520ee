"""Language identification with a byte-level bidirectional recurrent network (after Kocmi and Bojar, 2017).

Each text is split into consecutive windows, the network labels every byte of every window, and a document's
probabilities are the mean over its letters. Thousands of windows are processed in vectorised batches, so a very long
text costs no more per byte than a short one, and prediction needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, length, lit, substring

from quotemill.llm.adam import Weights, minimise
from quotemill.llm.arrays import list_sums, lengths_to_offsets, text_bytes
from quotemill.llm.frames import (
    balanced_sample,
    make_text_udf,
    deterministic_uniform,
    temp_column_name,
    with_expensive_column,
)
from quotemill.llm.gru import (
    compute_loss_and_gradients,
    init_weights,
    predict_position_probabilities,
)
from quotemill.llm.words import in_ascii_range

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
# Sized so that a batch's hidden states fit in one core's CPU cache.
WINDOWS_PER_BATCH = 768


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters.

    Training uses one excerpt of ``excerpt_chars`` characters from each of at most ``sample_documents`` documents. The
    default ``units`` per direction is enough for a handful of languages; increase ``units`` and ``steps`` for more.
    """

    sample_documents: int = 8000
    excerpt_chars: int = 512
    window_bytes: int = 96
    units: int = 8
    batch_windows: int = 64
    steps: int = 200
    learning_rate: float = 0.04
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: Weights
    window_bytes: int

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities averaged over its letters, or zeros if it has no letters."""
        data, byte_offsets = text_bytes(pc.ascii_lower(texts))
        window_offsets = lengths_to_offsets(
            -(-np.diff(byte_offsets) // self.window_bytes)
        )
        padded = np.full(window_offsets[-1] * self.window_bytes, ord(" "), np.uint8)
        for dest, start, stop in zip(
            (window_offsets * self.window_bytes).tolist(),
            byte_offsets.tolist(),
            byte_offsets[1:].tolist(),
        ):
            padded[dest : dest + stop - start] = data[start:stop]

        windows = padded.reshape(-1, self.window_bytes)
        window_sums = np.empty((len(windows), len(self.languages)))
        for batch_start in range(0, len(windows), WINDOWS_PER_BATCH):
            batch = windows[batch_start : batch_start + WINDOWS_PER_BATCH]
            byte_probs = predict_position_probabilities(self.weights, batch)
            byte_probs *= np.ascontiguousarray(_is_letter_byte(batch).T, np.float32)[
                :, None
            ]
            window_sums[batch_start : batch_start + len(batch)] = byte_probs.sum(
                axis=0
            ).T
        text_sums = list_sums(window_sums, window_offsets, np.float64)
        return text_sums / np.maximum(text_sums.sum(axis=1, keepdims=True), 1e-30)


def train_language_model(
    documents: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Train the network on a bounded sample of ``text`` and ``lang`` that is balanced across languages.

    Rows with a null language or no letters are ignored, and duplicate texts count once. The model does not depend on
    other columns or on row order. With no training examples, the model has no languages.
    """
    labelled_df = documents.filter(
        col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN)
    )
    max_offset = greatest(length("text") - settings.excerpt_chars, lit(0))
    excerpt = substring(
        "text",
        (deterministic_uniform("text") * max_offset).cast("int") + 1,
        settings.excerpt_chars,
    )
    examples = labelled_df.select(col("lang").cast("string"), excerpt.alias("text"))
    sample = balanced_sample(
        examples, "lang", settings.sample_documents, settings.seed
    ).toArrow()
    return fit_language_model(
        sample["text"].combine_chunks(), sample["lang"].to_pylist(), settings
    )


def fit_language_model(
    texts: pa.Array, labels: list[str], settings: TrainingSettings
) -> LanguageModel:
    """Train on random windows of the texts, sampling every language with equal probability."""
    if not labels:
        return LanguageModel((), {}, settings.window_bytes)
    languages, label_ids, counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    data, byte_offsets = text_bytes(pc.ascii_lower(texts))
    rng = np.random.default_rng(settings.seed)
    sampling_probs = 1 / (len(languages) * counts[label_ids])

    def compute_batch_gradients(weights: Weights) -> Weights:
        rows = rng.choice(len(labels), settings.batch_windows, p=sampling_probs)
        starts = rng.integers(
            byte_offsets[rows],
            np.maximum(
                byte_offsets[rows], byte_offsets[rows + 1] - settings.window_bytes
            )
            + 1,
        )
        positions = starts[:, None] + np.arange(settings.window_bytes)
        mask = positions < byte_offsets[rows + 1, None]
        windows = np.where(mask, data.take(positions, mode="clip"), ord(" "))
        return compute_loss_and_gradients(
            weights,
            windows,
            np.broadcast_to(label_ids[rows, None], positions.shape),
            mask,
        )[1]

    weights = init_weights(settings.units, len(languages), rng)
    weights = minimise(
        weights, compute_batch_gradients, settings.steps, settings.learning_rate
    )
    return LanguageModel(tuple(languages.tolist()), weights, settings.window_bytes)


def identify_languages(
    documents: DataFrame, model: LanguageModel, output: str = "language"
) -> DataFrame:
    """Add a struct with each full text's most likely ``lang``, its probability as ``score``, and all ``probabilities``.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages. Ties go
    to the language that sorts first. Only ``text`` is read, so duplicate texts get the same result.
    """

    def predict(texts: pa.Array) -> pa.StructArray:
        n_languages = len(model.languages)
        probs = model.probabilities(texts) if n_languages else np.zeros((len(texts), 0))
        probs *= (
            pc.match_substring_regex(texts, LETTER_PATTERN)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)[:, None]
        )
        scores = np.column_stack([np.zeros(len(texts)), probs])
        labels = pa.array([UNDETERMINED, *model.languages])
        keys = labels.take(np.tile(np.arange(1, n_languages + 1), len(texts)))
        prob_maps = pa.MapArray.from_arrays(
            pa.array(np.arange(len(texts) + 1) * n_languages, pa.int32()),
            keys,
            probs.ravel(),
        )
        columns = [labels.take(scores.argmax(axis=1)), scores.max(axis=1), prob_maps]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "probabilities"])

    predict_udf = make_text_udf(
        predict, "lang string, score double, probabilities map<string, double>"
    )
    return with_expensive_column(documents, output, predict_udf("text"))


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep documents whose predicted language is in ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages.
    """
    prediction_col = temp_column_name()
    is_allowed = col(f"{prediction_col}.lang").isin(
        list(model.languages) if languages is None else languages
    )
    predictions = identify_languages(documents, model, prediction_col)
    return predictions.filter(
        is_allowed & (col(f"{prediction_col}.score") >= min_score)
    ).drop(prediction_col)


def _is_letter_byte(data: np.ndarray) -> np.ndarray:
    """Flag a-z and non-ASCII bytes. ASCII digits, whitespace and symbols are language-neutral, so are not scored."""
    return in_ascii_range(data, "a", "z") | (data >= 0x80)
