"""Tests that each corpus pipeline stage removes exactly the content it targets."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    collect_and_check_passthrough,
    make_df,
    generate_random_words,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def corpus(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [
        "\n".join(" ".join(generate_random_words(rng, 30)) for _ in range(4))
        for _ in range(30)
    ]
    benchmark_item = " ".join(generate_random_words(rng, 15))
    footer = "all rights reserved by the made-up company"
    edge_cases = {
        30: None,
        31: "",
        32: "404 !!!",
        33: clean_texts[0],
        34: f"{' '.join(generate_random_words(rng, 30))}\n{footer}",
        35: f"{' '.join(generate_random_words(rng, 30))}\n{footer}.",
        36: clean_texts[1].replace("\n", " "),
        37: f"{' '.join(generate_random_words(rng, 60))} {benchmark_item.title()}!",
        None: " ".join(generate_random_words(rng, 20_000)),
    }
    texts = [*enumerate(clean_texts), *edge_cases.items(), (2, clean_texts[2])]
    rows = [
        (
            doc_id,
            text,
            "xx" if doc_id else None,
            ["a", "b", None][(doc_id or 0) % 3],
            len(text or ""),
        )
        for doc_id, text in texts
    ]
    make_df(
        spark, [(1, benchmark_item.title())], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return make_df(spark, rows, DOCUMENTS_SCHEMA)


def test_each_stage_produces_expected_output(spark, corpus, tmp_path):
    documents_df, dropped_ids_by_stage = corpus, {}
    for name, stage in corpus_pipeline.STAGES:
        input_id_counts = Counter(row.doc_id for row in documents_df.collect())
        assert documents_df.dtypes == corpus.dtypes
        stage(spark, documents_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        documents_df = spark.read.parquet(f"{tmp_path}/{name}")
        dropped_ids_by_stage[name] = set(
            input_id_counts
            - Counter(row.doc_id for row in collect_and_check_passthrough(documents_df))
        )

    assert list(dropped_ids_by_stage.values())[:4] == [
        {30, 31, 32},
        {33},
        {2, 36},
        {37},
    ]
    mix_rows = documents_df.collect()
    assert all(
        row.n_chars == len(row.text) and ("reserved" in row.text) == (row.doc_id == 34)
        for row in mix_rows
    )
    assert {row.epoch for row in mix_rows} == {1, 2} and len(
        {(row.doc_id, row.epoch) for row in mix_rows}
    ) == len(mix_rows)


def test_empty_corpus_produces_empty_training_mix(spark, corpus, tmp_path):
    corpus.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    mix_df = corpus_pipeline.run(spark, str(tmp_path))
    assert mix_df.count() == 0 and mix_df.columns == [*corpus.columns, "epoch"]
