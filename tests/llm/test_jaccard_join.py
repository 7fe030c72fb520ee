"""Tests that check the Jaccard join and its connected components against an all-pairs comparison."""

import random
from itertools import combinations

import pytest

from quotemill.llm.frames import Scratch
from quotemill.llm.jaccard_join import (
    drop_near_duplicates,
    find_jaccard_clusters,
    find_jaccard_pairs,
)
from quotemill.llm.union_find import find_components
from quotemill.session import temporary_settings
from tests.llm.corpus import (
    collect_and_check_passthrough,
    replace_random_words,
    make_df,
    is_similar,
    brute_force_components,
    generate_random_words,
    shingles,
    tokenize,
)


def generate_near_duplicate_texts() -> list[str]:
    """Generate near-threshold variants, a chain of incremental edits, texts with a shared prefix, and short texts."""
    rng = random.Random(1)
    base = generate_random_words(rng, 200)
    shared_prefix = generate_random_words(rng, 80)
    chain = [generate_random_words(rng, 120)]
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 1))
    texts = [
        replace_random_words(rng, base, rng.randint(1, 4)) for _ in range(70)
    ] + chain
    texts += [
        shared_prefix + generate_random_words(rng, rng.randint(1, 25))
        for _ in range(30)
    ]
    texts += [rng.choices(["a", "b", "B"], k=rng.randint(0, 9)) for _ in range(60)]
    texts += [generate_random_words(rng, 50) for _ in range(20)] + texts[:5]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    ("threshold", "width", "block_bytes"), [("0.9", 3, 1 << 20), ("0.8", 5, 10_000)]
)
def test_clusters_match_brute_force_regardless_of_block_size(
    spark, threshold, width, block_bytes
):
    texts = generate_near_duplicate_texts()
    shingle_sets = [shingles(tokenize(text), width) for text in texts]
    expected = brute_force_components(
        range(len(texts)),
        lambda left, right: is_similar(
            shingle_sets[left], shingle_sets[right], threshold
        ),
    )
    documents_df = make_df(spark, list(enumerate(texts)))
    actual = find_jaccard_clusters(
        documents_df, float(threshold), width, block_bytes=block_bytes
    ).collect()
    assert {row.doc_id: row.component_id for row in actual} == expected
    assert all(row.n_shingles == len(shingle_sets[row.doc_id]) for row in actual)
    assert all(
        row.component_size == list(expected.values()).count(row.component_id)
        for row in actual
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    texts = generate_near_duplicate_texts()
    shingle_sets = {texts.index(text): shingles(tokenize(text), 3) for text in texts}
    expected = [
        (
            left,
            right,
            len(shingle_sets[left] & shingle_sets[right])
            / len(shingle_sets[left] | shingle_sets[right]),
        )
        for left, right in combinations(shingle_sets, 2)
        if is_similar(shingle_sets[left], shingle_sets[right], "0.85")
    ]
    pairs_df = find_jaccard_pairs(
        make_df(spark, list(enumerate(texts))), 0.85, 3, block_bytes=30_000
    )
    assert sorted(map(tuple, pairs_df.collect())) == expected


def test_handles_edge_case_rows_and_pair_exactly_at_threshold(spark):
    rng = random.Random(2)
    words = generate_random_words(rng, 12)
    long_doc_words = generate_random_words(rng, 200_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "Two  words"),
        (None, "two\twords"),
        (6, "TWO WORDS É"),
    ]
    rows += [
        (7, "two words é"),
        (8, " ".join(words)),
        (9, " ".join(words[:11])),
        (10, " ".join(words[2:])),
    ]
    rows += [
        (11, " ".join(long_doc_words)),
        (12, " ".join(replace_random_words(rng, long_doc_words, 100))),
    ]
    rows += [(None, "alone"), (13, "again"), (13, "again")]
    actual = find_jaccard_clusters(make_df(spark, rows), 0.9, 3).collect()
    assert len(actual) == len(rows)
    assert {(row.doc_id, row.component_id) for row in actual if not row.kept} == {
        (None, 5),
        (9, 8),
        (12, 11),
    }
    assert all(row.component_id == row.doc_id for row in actual if row.kept)
    assert {row.doc_id for row in actual if row.n_shingles == 0} == {1, 2, 3, 4}


def test_keeps_one_row_per_cluster_even_with_exact_duplicates(spark):
    rows = [
        (2, "same"),
        (2, "same"),
        (3, "SAME"),
        (2, "other"),
        (None, "x"),
        (None, "x"),
        (4, None),
        (5, None),
    ]
    deduplicated_rows = collect_and_check_passthrough(
        drop_near_duplicates(make_df(spark, rows))
    )
    assert sorted(map(str, (row[:2] for row in deduplicated_rows))) == sorted(
        map(str, set(rows) - {(3, "SAME")})
    )


def test_empty_input_produces_no_clusters(spark):
    assert find_jaccard_clusters(make_df(spark, [])).count() == 0


def test_union_find_converges_on_chain_and_star_graphs_across_partitions(spark):
    chain = random.Random(3).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(100, 400)],
        (500, 500),
    ]
    partition_settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
    }
    with temporary_settings(spark, partition_settings), Scratch(
        spark, "test"
    ) as scratch:
        roots = dict(
            find_components(
                spark.createDataFrame(edges, "a long, b long"), scratch
            ).collect()
        )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )
