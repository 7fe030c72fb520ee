"""Tests that compare benchmark decontamination with a brute-force n-gram search."""

import random

import pytest

from quotemill.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    collect_and_check_passthrough,
    make_df,
    get_physical_plan,
    shingles,
    tokenize,
)

WORD_PATTERN = r"[0-9a-z\x80-\U0010ffff]+"
BENCHMARK_ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("windows_per_automaton", [10_000, 25])
def test_hits_and_item_ids_match_brute_force(spark, windows_per_automaton):
    rng = random.Random(1)

    def generate_text(n_words: int) -> str:
        vocabulary = ["a", "A", "ab", "b", "é", "É", "7"]
        separators = [" ", ", ", "\n", "_"]
        return "".join(
            rng.choice(vocabulary) + rng.choice(separators) for _ in range(n_words)
        )

    items = [
        (item_id, generate_text(length))
        for item_id, length in enumerate([0, 2, 3, 4, 5, 9, 12, 12, 20, 20, 3])
    ]
    texts = [generate_text(rng.randint(0, 60)) for _ in range(80)]
    result_df = find_contamination(
        make_df(spark, list(enumerate(texts))),
        make_df(spark, items, BENCHMARK_ITEMS_SCHEMA),
        4,
        windows_per_automaton=windows_per_automaton,
    )
    for row in collect_and_check_passthrough(result_df):
        words = tokenize(row.text, WORD_PATTERN)
        expected_hits = {
            (str(item_id), start + offset)
            for item_id, item in items
            for window in shingles(tokenize(item, WORD_PATTERN), 4)
            for start in range(len(words))
            if tuple(words[start : start + len(window)]) == window
            for offset in range(len(window))
        }
        report = row.contamination
        assert (report.n_words, report.n_hit) == (
            len(words),
            len({position for _, position in expected_hits}),
        )
        assert report.item_ids == sorted({item_id for item_id, _ in expected_hits})
        for match in report.matches:
            assert (
                tokenize(row.text[match.start : match.end], WORD_PATTERN)
                == words[match.first_word : match.end_word]
            )


def test_question_and_answer_matches_use_original_text_offsets(spark):
    # Synthetic benchmark item.
    items = [("q1", "What colour is the café's door?", "Deep blue")]
    benchmark_df = spark.createDataFrame(
        items, "item_id string, question string, answer string"
    )
    text = (
        "😀 Über... WHAT colour -- is the\ncafé's door?! "
        + "filler " * 300_000
        + "(deep, BLUE)"
    )
    result_df = find_contamination(
        make_df(spark, [(1, text)]), benchmark_df, item_columns=["question", "answer"]
    )
    spans = [
        text[match.start : match.end]
        for match in result_df.first().contamination.matches
    ]
    assert spans == ["WHAT colour -- is the\ncafé's door", "deep, BLUE"]
    assert "Exchange" not in get_physical_plan(result_df)


def test_handles_edge_case_rows_and_benchmark_items(spark):
    benchmark_df = make_df(
        spark,
        [(1, None), (2, "?!"), (None, "nameless item"), (3, "leak"), (3, "leak")],
        BENCHMARK_ITEMS_SCHEMA,
    )
    rows = [
        (1, None),
        (2, ""),
        (None, "a leak"),
        (3, "leaks"),
        (3, "leaks"),
        (4, "Nameless item."),
    ]
    reports = {
        row.text: row.contamination[:3]
        for row in find_contamination(make_df(spark, rows), benchmark_df).collect()
    }
    assert reports == {
        None: (0, 0, []),
        "": (0, 0, []),
        "a leak": (2, 1, ["3"]),
        "leaks": (1, 0, []),
        "Nameless item.": (2, 2, []),
    }
    clean_df = drop_contaminated(make_df(spark, rows), benchmark_df)
    assert get_physical_plan(clean_df).count("ArrowEvalPython") == 1
    assert sorted(row.doc_id for row in collect_and_check_passthrough(clean_df)) == [
        1,
        2,
        3,
        3,
    ]


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            make_df(spark, [(1, "some text")]),
            make_df(spark, [], BENCHMARK_ITEMS_SCHEMA),
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            make_df(spark, []),
            make_df(spark, [(1, "some text")], BENCHMARK_ITEMS_SCHEMA),
        ).count()
        == 0
    )
