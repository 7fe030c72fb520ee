"""Tests for the language and quality classifiers on unseen synthetic texts."""

import random

import numpy as np
import pytest

from quotemill.llm import language_id, quality
from quotemill.llm.frames import balanced_sample
from tests.llm.corpus import collect_and_check_passthrough, make_df, get_physical_plan

# Two of these synthetic languages use the same letters, so only letter order distinguishes them.
SYLLABLES_BY_LANGUAGE = {
    "ka": ["kan", "kor", "tis"],
    "na": ["nak", "rok", "sit"],
    "ру": ["ру", "да", "но"],
}
LABELLED_DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
QUALITY_LABELS_SCHEMA = "doc_id long, quality int"
FAST_TRAINING_SETTINGS = language_id.TrainingSettings(window_bytes=32, steps=80)


def sentence(draw: random.Random, lang: str = "ka", words: int = 20) -> str:
    text = " ".join(
        "".join(draw.choices(SYLLABLES_BY_LANGUAGE[lang], k=draw.randint(1, 4)))
        for _ in range(words)
    )
    return text.capitalize() + "."


def junk(draw: random.Random) -> str:
    words = sentence(draw).split()
    return draw.choice(
        ["!! ".join(words).upper(), " | ".join(words), " ".join(words[:1] * 30)]
    )


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(1)
    rows = [
        (None, sentence(rng, lang), lang)
        for lang in ["ka"] * 200 + ["na"] * 20 + ["ру"] * 20
    ]
    rows += [(1, None, "xx"), (2, "123", "xx"), (3, sentence(rng), None), rows[0]]
    return language_id.train_language_model(
        make_df(spark, rows, LABELLED_DOCUMENTS_SCHEMA), FAST_TRAINING_SETTINGS
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    rng = random.Random(1)
    texts = [
        "\n".join((sentence if n % 4 else junk)(rng) for _ in range(rng.randint(1, 6)))
        for n in range(200)
    ]
    documents_df = make_df(
        spark,
        [*enumerate(texts), (200, None), (201, ""), (None, "no id"), (1, texts[1])],
    )
    labels = [(n, int(n % 4 > 0)) for n in range(210)] + [
        (None, 1),
        (5, None),
        (6, 0),
        (7, 1),
    ]
    return quality.train_quality_model(
        documents_df, make_df(spark, labels, QUALITY_LABELS_SCHEMA)
    )


def test_identifies_languages_of_unseen_texts(spark, language_model):
    rng = random.Random(2)
    documents_df = make_df(
        spark,
        [
            (n, sentence(rng, lang, 8), lang)
            for n in range(30)
            for lang in SYLLABLES_BY_LANGUAGE
        ],
        LABELLED_DOCUMENTS_SCHEMA,
    )
    identified_df = language_id.identify_languages(documents_df, language_model)
    assert language_model.languages == tuple(
        SYLLABLES_BY_LANGUAGE
    ) and "Exchange" not in get_physical_plan(identified_df)
    for row in collect_and_check_passthrough(identified_df):
        assert (
            row.language.lang == row.lang
            and row.language.score == row.language.probabilities[row.lang] > 0.6
        )
        assert sum(row.language.probabilities.values()) == pytest.approx(1)


def test_language_id_uses_full_text_and_rejects_texts_without_letters(
    spark, language_model
):
    rng = random.Random(3)
    mixed_text = sentence(rng, "ka", 30_000) + sentence(rng, "na", 120_000)
    documents_df = make_df(
        spark,
        [(1, mixed_text), (2, None), (3, ""), (None, "12 + 3 — 😀"), (1, mixed_text)],
    )
    predictions = [
        row.language
        for row in language_id.identify_languages(
            documents_df, language_model
        ).collect()
    ]
    assert predictions[0] == predictions[4] and predictions[0].probabilities[
        "na"
    ] == pytest.approx(0.8, abs=0.05)
    assert [language[:2] for language in predictions[1:4]] == [("und", 0.0)] * 3
    assert [
        row.doc_id
        for row in collect_and_check_passthrough(
            language_id.filter_by_language(documents_df, language_model)
        )
    ] == [1, 1]


def test_scores_quality_of_unseen_texts(spark, quality_model):
    rng = random.Random(2)
    texts = [
        "\n".join((sentence if n % 2 else junk)(rng) for _ in range(rng.randint(1, 6)))
        for n in range(60)
    ]
    scored_df = quality.score_quality(
        make_df(spark, list(enumerate(texts))), quality_model
    )
    assert "Exchange" not in get_physical_plan(scored_df)
    assert all(
        abs(row.quality.score - row.doc_id % 2) < 0.2
        for row in collect_and_check_passthrough(scored_df)
    )


def test_quality_score_is_weighted_by_line_length(spark, quality_model):
    rng = random.Random(3)
    lines = [sentence(rng) for _ in range(2000)] + [junk(rng) for _ in range(4000)]
    documents_df = make_df(
        spark, [(1, "\n\n".join(lines)), (None, None), (2, ""), (2, " \n")]
    )
    mixed_result, *blank_results = (
        row.quality
        for row in quality.score_quality(documents_df, quality_model).collect()
    )
    assert (
        np.mean(mixed_result.line_scores[:2000])
        > 0.95
        > 0.05
        > np.mean(mixed_result.line_scores[2000:])
    )
    assert mixed_result.score == pytest.approx(
        np.average(mixed_result.line_scores, weights=list(map(len, lines)))
    )
    assert list(map(tuple, blank_results)) == [(0.0, [])] * 3


def test_handles_empty_training_data_and_empty_input(spark):
    empty_df = make_df(spark, [], LABELLED_DOCUMENTS_SCHEMA)
    documents_df = make_df(spark, [(1, "Some text.")])
    empty_language_model = language_id.train_language_model(empty_df)
    empty_quality_model = quality.train_quality_model(
        empty_df, make_df(spark, [], QUALITY_LABELS_SCHEMA)
    )
    assert language_id.identify_languages(
        documents_df, empty_language_model
    ).first().language[:2] == ("und", 0.0)
    assert (
        quality.score_quality(documents_df, empty_quality_model).first().quality.score
        == 0.5
    )
    assert (
        quality.score_quality(
            language_id.filter_by_language(empty_df, empty_language_model),
            empty_quality_model,
        ).count()
        == 0
    )


def test_samples_are_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(6000).selectExpr(
        "IF(id < 5000, id, id % 300 + 5000) AS value", "id < 5000 AS common"
    )
    sample = balanced_sample(df, "common", 200, seed=1).collect()
    assert len(set(sample)) == 200 and 70 < sum(row.common for row in sample) < 130
    assert sample == balanced_sample(df.repartition(5), "common", 200, seed=1).collect()
