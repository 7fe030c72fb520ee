"""Tests that check the built-in queries on sample tables against reference SQL or held-out labels."""

import re
import zlib

import duckdb
import pyarrow as pa
import pytest

from quotemill.llm import queries, queries_sql
from quotemill.sources.tables import table_path
from tests.helpers import assert_same_rows, load, collect_dicts
from tests.llm.corpus import is_luhn_valid


@pytest.fixture(scope="module")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def run_reference_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(sql)).to_pylist()


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_documents, queries.benchmark_contamination]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    expected = run_reference_sql(
        sample_dir, getattr(queries_sql, query.__name__.upper())
    )
    assert_same_rows(collect_dicts(query(spark, sample_dir)), expected)


def test_language_model_beats_baseline_and_baseline_matches_reference_sql(
    spark, sample_dir
):
    actual = collect_dicts(
        queries.language_model_scores(spark, sample_dir).drop("perplexity")
    )
    gains = [(row.pop("score") - row["base_score"]) * row["held_out"] for row in actual]
    assert sum(gains) > 0
    assert_same_rows(
        actual,
        run_reference_sql(sample_dir, queries_sql.UNIGRAM_BASELINE),
        tolerance=1e-9,
    )


def test_pseudonymization_replaces_all_pii_and_preserves_other_text(spark, sample_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b|\b\d{16}\b"
    )
    original_texts = {
        row["doc_id"]: row["text"] for row in load(sample_dir, "documents")
    }
    with pytest.warns(UserWarning, match=queries.PSEUDONYM_KEY_SETTING):
        pseudonymized_rows = collect_dicts(
            queries.pseudonymized_documents(spark, sample_dir)
        )
    for row in pseudonymized_rows:
        original_text = original_texts[row["doc_id"]]
        pii_values = [
            value
            for value in pii_pattern.findall(original_text)
            if not value.isdigit() or is_luhn_valid(value)
        ]
        assert row["n_replaced"] == len(pii_values) and not any(
            value in row["text"] for value in pii_values
        )
        assert pii_pattern.sub("", row["text"]) == pii_pattern.sub("", original_text)
    assert any(row["n_replaced"] for row in pseudonymized_rows)


@pytest.mark.parametrize(
    ("query", "predicted", "table", "label"),
    [
        (queries.document_languages, "lang_pred", "documents", "lang"),
        (queries.document_quality, "predicted", "labels", "quality"),
    ],
)
def test_classifier_accuracy_on_held_out_documents(
    spark, sample_dir, query, predicted, table, label
):
    true_labels = {row["doc_id"]: row[label] for row in load(sample_dir, table)}
    rows = collect_dicts(query(spark, sample_dir))
    assert len(rows) == len(load(sample_dir, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    matches = [
        row[predicted] == true_labels[row["doc_id"]]
        for row in rows
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert sum(matches) >= 0.97 * len(matches) > 0
