"""The steps that run inside tasks, against their definitions."""

from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from wattloom.llm import burrows_wheeler, exchange_clustering, jaccard_join
from wattloom.llm.arrays import merge_spans
from wattloom.llm.line_dedup import within_one_edit
from wattloom.llm.quality_classifier import FactorisationMachine, SparseRows
from wattloom.llm.robust_covariance import chi_square_quantile
from wattloom.llm.substring_dedup import difference_cover
from wattloom.llm.words import split_words

deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@deterministic_settings
@given(
    st.lists(
        st.text("aA\x00é \n\x0b\xa0", max_size=30)
        | st.integers(0, 200).map("a".__mul__),
        max_size=8,
    )
)
def test_words_have_equal_hashes_exactly_if_they_are_equal(texts):
    words = split_words([text.encode() for text in texts], lower=True)
    expected = [brute_force.words(brute_force.lower(text)) for text in texts]
    flat = [word for own in expected for word in own]
    hashes = words.hashes().tolist()
    assert words.counts().tolist() == list(map(len, expected))
    assert len(set(flat)) == len(set(hashes)) == len(set(zip(flat, hashes)))


@deterministic_settings
@given(st.lists(st.tuples(st.integers(-1, 1), st.integers(0, 20), st.integers(1, 5))))
def test_merged_spans_cover_the_same_places_and_never_touch(spans):
    owners, starts, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    merged = list(zip(*merge_spans(owners, starts, starts + lengths)))
    covered = {
        (owner, start + step)
        for owner, start, length in spans
        for step in range(length)
    }
    assert [
        (owner, place) for owner, start, end in merged for place in range(start, end)
    ] == sorted(covered)
    assert not any((owner, end) in covered for owner, _, end in merged)


@deterministic_settings
@given(
    st.lists(st.sampled_from([b"\x00", b"a", b"ab" * 9, b"\xff"]), max_size=30).map(
        b"".join
    ),
    st.integers(1, 40),
)
def test_interval_expansion_gives_the_common_prefixes_up_to_the_limit(data, limit):
    symbols = burrows_wheeler.bytes_to_symbols(np.frombuffer(data, np.uint8))
    suffixes = burrows_wheeler.suffix_array(symbols, limit)
    heads = [data[start : start + limit] for start in suffixes]
    assert heads == sorted(heads)
    expected = [0, *(len(commonprefix(pair)) for pair in zip(heads, heads[1:]))]
    assert burrows_wheeler.lcp_array(symbols[suffixes - 1], limit).tolist() == expected


@pytest.mark.parametrize("period", [*range(1, 24), 50, 64, 1000])
def test_any_two_positions_reach_the_difference_cover_together(period):
    cover = set(difference_cover(period))
    assert all(
        any((step + gap) % period in cover for step in cover) for gap in range(period)
    )
    assert len(cover) <= 2 * period**0.5 + 2


@deterministic_settings
@given(*[st.lists(st.sampled_from("ab"), min_size=1, max_size=5)] * 2)
def test_the_check_for_one_edit(first, second):
    assert within_one_edit(first, second) == (
        first == second or brute_force.one_edit_apart(first, second)
    )


def test_a_product_of_tiles_counts_dense_and_sparse_columns_alike():
    random = np.random.default_rng(0)
    left, right = (
        [set(random.zipf(1.3, 40).tolist()) for _ in range(size)] + [set()]
        for size in (60, 45)
    )
    found = jaccard_join._intersection_sizes(
        *(pa.chunked_array([list(map(list, side))]) for side in (left, right))
    )
    assert found.tolist() == [[len(a & b) for b in right] for a in left]


def test_the_gain_of_a_move_is_the_change_in_likelihood():
    units = np.random.default_rng(1).integers(0, 9, 400)
    classes = np.arange(9) % 4

    def pairs_with(own_class: int) -> np.ndarray:
        path = np.append(classes[:8], own_class)[units]
        pairs = np.zeros((5, 5))
        for pair, count in Counter(zip(np.roll(path, 1), path)).items():
            pairs[pair] = count
        return pairs

    apart = pairs_with(4)
    gains = exchange_clustering._likelihood_gains(
        apart[:4, :4], apart.sum(axis=0)[:4], apart[4, :4], apart[:4, 4], apart[4, 4]
    )
    likelihoods = [
        exchange_clustering.class_log_likelihood(pairs_with(own_class))
        for own_class in range(4)
    ]
    assert np.diff(gains) == pytest.approx(np.diff(likelihoods))


def test_words_that_choose_together_each_get_the_gain_of_moving_alone():
    words = np.random.default_rng(1).zipf(1.4, 400) % 40
    classes = np.arange(40) % 4
    word_pairs = np.zeros((40, 40))
    members = np.eye(4)[classes]
    np.add.at(word_pairs, (np.roll(words, 1), words), 1)

    def likelihood_with(word: int, own_class: int) -> float:
        moved = np.eye(4)[np.where(np.arange(40) == word, own_class, classes)]
        return exchange_clustering.class_log_likelihood(moved.T @ word_pairs @ moved)

    pairs = members.T @ word_pairs @ members
    loops = word_pairs.diagonal()
    others = word_pairs - np.diag(loops)
    gains = exchange_clustering._leave_one_out_gains(
        classes, pairs, pairs.sum(0), others @ members, others.T @ members, loops
    )
    likelihoods = [
        [likelihood_with(word, own_class) for own_class in range(4)]
        for word in range(40)
    ]
    assert np.diff(gains) == pytest.approx(np.diff(likelihoods), abs=1e-9)


def test_the_sum_of_squares_identity_gives_every_pairwise_interaction():
    random = np.random.default_rng(2)
    model = FactorisationMachine(
        0.3, random.normal(size=10), random.normal(0, 0.5, (3, 10))
    )
    features = np.array([7, 1, 4, 9, 2])
    values = random.uniform(size=5)
    scores = model.forward(SparseRows(features, values, np.array([1, 4])))[0]
    for score, own in zip(scores, (slice(0, 1), slice(1, 5))):
        vectors = model.factors[:, features[own]] * values[own]
        logit = (
            0.3
            + model.weights[features[own]] @ values[own]
            + np.triu(vectors.T @ vectors, 1).sum()
        )
        assert score == pytest.approx(1 / (1 + np.exp(-logit)))


def test_chi_square_quantiles_match_the_printed_tables():
    found = [
        chi_square_quantile(share, degrees)
        for share, degrees in ((0.95, 1), (0.5, 5), (0.999, 6))
    ]
    assert found == pytest.approx([3.841, 4.351, 22.458], abs=1e-3)
