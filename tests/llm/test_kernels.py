"""Tests that compare the array kernels with Python reference implementations."""

import random
from collections import Counter
from fractions import Fraction
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import bloom, crf, gru
from quotemill.llm.arrays import lengths_to_offsets, iter_text_slices
from quotemill.llm.collisions import _pack_buckets, _count_bucket_duplicates
from quotemill.llm.count_tree import find_candidate_pairs
from quotemill.llm.jaccard_join import shingle_sets
from quotemill.llm.minhash import Banding, character_shingles
from quotemill.llm.union_find import find_roots
from tests.llm.corpus import brute_force_components, shingles, tokenize

TEXTS = st.lists(st.none() | st.text("aAbÉé \t\n\x00😀\xa0", max_size=40), max_size=6)


def split_by_offsets(values, offsets):
    return [values[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


def overlaps(sets):
    return [len(set(left) & set(right)) for left, right in product(sets, sets)]


@given(TEXTS, st.integers(1, 4))
@settings(max_examples=200)
def test_word_shingle_hashes_match_iff_words_match(texts, width):
    actual = split_by_offsets(
        *shingle_sets(pa.array(["ignored", *texts], pa.string())[1:], width)
    )
    assert overlaps(actual) == overlaps(
        [shingles(tokenize(text), width) for text in texts]
    )
    assert all(len(set(hashes)) == len(hashes) for hashes in actual)


def test_long_word_hashes_depend_on_every_character():
    words = ["x" * position + "y" + "x" * (40 - position) for position in range(41)] + [
        "x" * length for length in range(1, 42)
    ]
    assert len(shingle_sets(pa.array([" ".join(words)]), 1)[0]) == len(words)


@given(st.lists(st.text("ab é😀\x00", max_size=12), max_size=6))
@settings(max_examples=200)
def test_character_shingles_count_code_points(texts):
    actual = split_by_offsets(*character_shingles(pa.array(texts, pa.string()), 3))
    assert overlaps(actual) == overlaps([shingles(text, 3) for text in texts])


def test_slices_cover_all_texts_and_exceed_size_limit_by_at_most_one_text():
    texts = pa.array(["abc", None, "x" * 50, "", "de", "fgh", "ijkl"])
    batches = [
        texts[text_slice].to_pylist() for text_slice in iter_text_slices(texts, 5)
    ]
    assert sum(batches, []) == texts.to_pylist()
    assert all(sum(len(text or "") for text in batch[:-1]) <= 5 for batch in batches)


@pytest.mark.parametrize("shared", [16, 48, 400])
def test_lsh_banding_has_high_recall_at_threshold_and_few_false_positives(shared):
    rng = random.Random(shared)
    banding = Banding.for_recall(5, 0.8, 0.995)

    def estimate_collision_rate(suffix_length: int) -> float:
        alphabet = [chr(code_point) for code_point in range(256, 9000)]
        text_parts = [
            [
                "".join(rng.choices(alphabet, k=n))
                for n in (shared + 4, suffix_length, suffix_length)
            ]
            for _ in range(500)
        ]
        left_keys, right_keys = (
            banding.keys(pa.array([parts[0] + parts[side] for parts in text_parts]))
            for side in (1, 2)
        )
        return (left_keys == right_keys).any(axis=1).mean()

    assert estimate_collision_rate(shared // 8) >= 0.98
    assert estimate_collision_rate(2 * shared) <= 0.02


def test_hot_key_does_not_skew_its_bucket():
    packed = _pack_buckets(
        np.full(1000, 12345, np.uint64), np.arange(1000), np.zeros(1000), 256
    ).to_pylist()
    assert [len(row["keys"]) for row in packed] == [2, 998]
    assert packed[0]["bucket"] == 0


@given(st.lists(st.lists(st.integers(0, 20), max_size=8), min_size=1, max_size=5))
@settings(max_examples=200)
def test_counts_duplicates_across_batches_of_a_bucket(batches):
    list_type = pa.list_(pa.int32())
    tables = [
        pa.table(
            dict.fromkeys(["keys", "owners", "parts"], pa.array([keys], list_type))
        )
        for keys in batches
    ]
    actual = sum(
        (
            Counter(dict(zip(owners, counts)))
            for owners, _, counts in _count_bucket_duplicates(tables)
        ),
        Counter(),
    )
    assert actual == {
        key: count for key, count in Counter(sum(batches, [])).items() if count > 1
    }


def test_count_tree_candidates_match_jaccard_upper_bound():
    rng = np.random.default_rng(0)
    count_vectors = np.repeat(
        rng.poisson(rng.uniform(1, 9, (40, 1)), (40, 24)), 5, axis=0
    ) + rng.poisson(0.3, (200, 24))
    sizes = count_vectors.sum(axis=1)
    overlap_bounds = np.minimum(count_vectors[:, None], count_vectors).sum(axis=2)
    expected = np.tril(
        10 * overlap_bounds >= 9 * (sizes[:, None] + sizes - overlap_bounds), -1
    )
    assert 0 < expected.sum() < 400
    assert (
        find_candidate_pairs(count_vectors, sizes, Fraction(9, 10)) == expected
    ).all()


@given(st.lists(st.tuples(st.integers(0, 14), st.integers(0, 14)), max_size=20))
@settings(max_examples=200)
def test_union_find_labels_components_by_smallest_node(edges):
    expected = brute_force_components(
        range(15), lambda left, right: (left, right) in edges or (right, left) in edges
    )
    assert find_roots(15, *np.array(edges, int).reshape(-1, 2).T).tolist() == list(
        expected.values()
    )


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 40_000, np.uint64)
    counts = rng.zipf(2.0, 20_000)
    filter_words = bloom.build_filter(keys[:20_000], counts)
    levels = bloom.lookup_levels(
        filter_words, keys, np.zeros(40_000, int), np.full(40_000, len(filter_words))
    )
    errors = levels - [*(int(count).bit_length() for count in counts), *[0] * 20_000]
    assert errors.min() == 0 and (errors > 0).mean() < 0.02


def test_crf_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = [1, 7, 2, 5]
    weights = {"emission": rng.normal(size=3), "transition": rng.normal(size=(2, 2))}
    features = rng.normal(size=(sum(lengths), 3))
    offsets = lengths_to_offsets(lengths)
    marginals, transitions = [], np.zeros((2, 2))
    for emission_scores in split_by_offsets(features @ weights["emission"], offsets):
        labellings = np.array(list(product([0, 1], repeat=len(emission_scores))))
        transition_scores = weights["transition"][
            labellings[:, :-1], labellings[:, 1:]
        ].sum(axis=1)
        potentials = np.exp(labellings @ emission_scores + transition_scores)
        marginals += list(potentials @ labellings / potentials.sum())
        np.add.at(
            transitions,
            (labellings[:, :-1], labellings[:, 1:]),
            potentials[:, None] / potentials.sum(),
        )
    actual = crf.forward_backward(weights, features, offsets)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transitions
    )


def test_backpropagation_through_time_matches_numerical_gradients():
    rng = np.random.default_rng(0)
    weights = {
        name: value.astype(float) for name, value in gru.init_weights(3, 4, rng).items()
    }
    batch = (
        rng.integers(0, 256, (5, 7)),
        rng.integers(0, 4, (5, 7)),
        rng.random((5, 7)) < 0.8,
    )
    for name, gradient in gru.compute_loss_and_gradients(weights, *batch)[1].items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            gru.compute_loss_and_gradients(
                weights | {name: weights[name] + sign * step}, *batch
            )[0]
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5, abs=0
        )
