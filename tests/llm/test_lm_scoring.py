"""Tests that check language model scores against reference n-gram counts, with and without broadcasting."""

import math
import random
from collections import Counter
from functools import partial

import pytest

from quotemill.llm.lm_scoring import MAX_BROADCAST_BYTES, score_texts, train_ngram_model
from tests.llm.corpus import (
    collect_and_check_passthrough,
    make_df,
    generate_random_words,
    tokenize,
)

END_TOKEN = "<the end>"
ORDER, SMOOTHING = 3, 2.0


def generate_sentences(seed: int, count: int) -> list[str]:
    """Generate synthetic texts in which each word has two possible successors."""
    rng = random.Random(seed)
    vocabulary = generate_random_words(random.Random(0), 50)
    texts = []
    for _ in range(count):
        word_ids = [rng.randrange(50)]
        for _ in range(30):
            word_ids.append((7 * word_ids[-1] + rng.randint(1, 2)) % 50)
        texts.append(" ".join(vocabulary[word_id] for word_id in word_ids))
    return texts


def ngrams(text: str | None):
    """Return the n-grams ending at each token, shortest first."""
    tokens = [END_TOKEN, *tokenize(text), END_TOKEN]
    return [
        [tuple(tokens[end - n : end]) for n in range(1, min(ORDER, end) + 1)]
        for end in range(2, len(tokens) + 1)
    ]


TRAINING_TEXTS = [
    *generate_sentences(1, 200),
    None,
    "",
    "Twice\tSEEN É",
    "twice seen é",
    "twice seen é",
]
FLUENT_TEXTS = generate_sentences(2, 20)
REVERSED_TEXTS = [" ".join(text.split()[::-1]) for text in FLUENT_TEXTS]
TEXTS_TO_SCORE = [
    *FLUENT_TEXTS,
    *REVERSED_TEXTS,
    None,
    "",
    "never met",
    "TWICE seen É",
    "TWICE seen É",
    " ".join(FLUENT_TEXTS * 300),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_ngram_model(
        make_df(spark, [(None, text) for text in TRAINING_TEXTS]), ORDER, SMOOTHING
    )


@pytest.fixture(scope="module")
def scores(spark, model):
    scored_df = score_texts(
        make_df(spark, [(1, text) for text in TEXTS_TO_SCORE]), model
    )
    return {row.text: row.lm for row in collect_and_check_passthrough(scored_df)}


def test_scores_match_count_based_reference(scores):
    counts = Counter(
        gram for text in TRAINING_TEXTS for grams in ngrams(text) for gram in grams
    )
    unigram_counts = [count for gram, count in counts.items() if len(gram) == 1]
    smoothed_total = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)

    def get_quantised_count(gram: tuple) -> float:
        level = counts[gram].bit_length()
        return math.sqrt(2 ** (level - 1) * (2**level - 1))

    def compute_log_probability(unigram: tuple, *higher_order_grams: tuple) -> float:
        probability = (get_quantised_count(unigram) + 0.5) / smoothed_total
        for gram in higher_order_grams:
            weight = SMOOTHING * max(get_quantised_count(gram[:-1]), 1) ** math.log(
                len(unigram_counts), sum(unigram_counts)
            )
            probability = (get_quantised_count(gram) + weight * probability) / (
                get_quantised_count(gram[:-1]) + weight
            )
        return math.log10(probability)

    for text, actual in scores.items():
        token_ngrams = ngrams(text)
        assert (actual.n_tokens, actual.n_known) == (
            len(token_ngrams),
            sum(grams[0] in counts for grams in token_ngrams),
        )
        assert actual.base_score == pytest.approx(
            sum(
                math.log10((counts[grams[0]] + 0.5) / smoothed_total)
                for grams in token_ngrams
            )
        )
        assert actual.score == pytest.approx(
            sum(compute_log_probability(*grams) for grams in token_ngrams),
            rel=0.05,
            abs=0.7,
        )


def test_unseen_fluent_text_has_lower_perplexity_than_reversed_text(scores):
    assert (
        max(scores[text].perplexity for text in FLUENT_TEXTS)
        < 5
        < 50
        < min(scores[text].perplexity for text in REVERSED_TEXTS)
    )
    assert all(scores[text].score > scores[text].base_score for text in FLUENT_TEXTS)


def test_model_too_large_to_broadcast_gives_same_scores(spark, model, scores):
    actual = collect_and_check_passthrough(
        score_texts(
            make_df(spark, [(1, text) for text in TEXTS_TO_SCORE]),
            model,
            max_broadcast_bytes=0,
        )
    )
    assert (
        len(actual) == len(TEXTS_TO_SCORE)
        and {row.text: row.lm for row in actual} == scores
    )


@pytest.mark.parametrize("max_broadcast_bytes", [MAX_BROADCAST_BYTES, -1])
def test_empty_tables(spark, model, max_broadcast_bytes):
    score = partial(score_texts, max_broadcast_bytes=max_broadcast_bytes)
    assert score(make_df(spark, []), model).count() == 0
    (row,) = score(
        make_df(spark, [(1, "any text")]), train_ngram_model(make_df(spark, []))
    ).collect()
    assert tuple(row.lm) == (3, 0, 0.0, 0.0, 1.0)
