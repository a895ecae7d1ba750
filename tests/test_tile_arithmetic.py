"""Tests that optimized selection and multiplication within a tile match brute-force results."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.operators.arrays import SparseVectors, to_list_array
from matinee.operators.fusion import fit_blend_weights, blend_rmse
from matinee.operators.selection import (
    TopKSimilarities,
    top_n_per_row,
    top_k_per_column,
    top_k_per_segment,
)
from tests.brute_force import rank_top_n

hypothesis_settings = settings(deadline=None, derandomize=True, database=None)
rng_strategy = st.integers(0, 2**32).map(np.random.default_rng)


def make_tied_scores(rng: np.random.Generator, shape) -> np.ndarray:
    """Generate random scores that often tie, with noise beyond the ninth decimal place."""
    levels = (
        rng.integers(-4, 5, shape) / 4
        if rng.random() < 0.5
        else rng.uniform(-1, 1, shape)
    )
    return levels * (1 + rng.normal(0, 1e-13, shape))


def to_sparse_lists(matrix: np.ndarray) -> tuple[pa.ListArray, np.ndarray]:
    rows, columns = np.nonzero(matrix)
    return (
        to_list_array(columns * 2**33, np.count_nonzero(matrix, axis=1)),
        matrix[rows, columns],
    )


@hypothesis_settings
@given(rng_strategy, st.integers(1, 700), st.booleans())
def test_top_n_per_row_matches_brute_force(rng, n_columns, high_ids_first):
    scores = make_tied_scores(rng, (4, n_columns))
    limits = rng.integers(0, 12, 4)
    scores[rng.random(scores.shape) < rng.choice([0, 0.5, 0.99, 1], (4, 1))] = np.nan
    expected = [
        (row, column, rank)
        for row in range(4)
        for rank, column, _ in rank_top_n(
            range(n_columns), scores[row], limits[row], high_ids_first
        )
    ]
    assert list(zip(*top_n_per_row(scores, limits, high_ids_first))) == expected


@hypothesis_settings
@given(rng_strategy, st.lists(st.integers(0, 90), max_size=6), st.integers(1, 8))
def test_top_k_per_segment_matches_brute_force(rng, counts, k):
    similarities = make_tied_scores(rng, sum(counts))
    offsets = np.cumsum([0, *counts])
    magnitudes = np.where(similarities == 0, np.nan, np.abs(similarities))
    expected = {
        (segment, index, rank)
        for segment, (start, end) in enumerate(zip(offsets, offsets[1:]))
        for rank, index, _ in rank_top_n(
            np.arange(start, end), magnitudes[start:end], k, True
        )
    }
    assert (
        set(zip(*top_k_per_segment(similarities, np.array(counts, int), k))) == expected
    )


@hypothesis_settings
@given(
    rng_strategy,
    st.integers(1, 200),
    st.integers(1, 8),
    st.sampled_from([2, 50, 10**9 + 1]),
)
def test_top_k_per_column_matches_brute_force(rng, n_rows, k, n_levels):
    quantized = rng.integers(0, n_levels, (n_rows, 5), np.int32)
    expected = {
        (row, column)
        for column, values in enumerate(np.where(quantized == 0, np.nan, quantized).T)
        for _, row, _ in rank_top_n(range(n_rows), values, k, high_ids_first=True)
    }
    assert set(zip(*top_k_per_column(quantized, k))) == expected


@hypothesis_settings
@given(rng_strategy, st.integers(1, 400), st.sampled_from([0, 1 / 8, 2]))
def test_sparse_vectors_match_dense_operations(rng, n_stored, dense_share):
    density = rng.choice([0, 0.02, 0.9], 12)
    stored = rng.normal(size=(n_stored, 12)) * (rng.random((n_stored, 12)) < density)
    queries = rng.normal(size=(5, 12)) * (rng.random((5, 12)) < 0.4)
    vectors = SparseVectors(*to_sparse_lists(stored), dense_share)
    codes = vectors.encode(to_sparse_lists(np.ones((1, 12)))[0])
    indices = rng.integers(0, n_stored, 12)
    assert np.allclose(vectors.dot(*to_sparse_lists(queries)), queries @ stored.T)
    assert np.array_equal(vectors.at_keys(codes), stored.T)
    assert np.array_equal(vectors.at(indices, codes), stored[indices, np.arange(12)])


@hypothesis_settings
@given(rng_strategy, st.integers(1, 6))
def test_blend_weights_are_optimal_even_with_identical_scorers(rng, n_examples):
    errors = rng.normal(rng.normal(size=3), size=(n_examples, 3))[
        :, rng.integers(0, 3, 3)
    ]
    moments = errors.T @ errors / n_examples
    weights = fit_blend_weights(moments)
    sampled_rmses = [
        blend_rmse(sample, moments) for sample in rng.dirichlet([0.3] * 3, 200)
    ]
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert blend_rmse(weights, moments) <= min(sampled_rmses) + 1e-7


def test_scorer_with_overflowing_errors_gets_zero_weight():
    moments = np.diag([1.0, np.inf, 1.0])
    assert fit_blend_weights(moments) == pytest.approx([0.5, 0, 0.5])


@hypothesis_settings
@given(rng_strategy, st.integers(1, 300), st.integers(1, 8), st.booleans())
def test_top_k_similarities_accumulates_across_batches(
    rng, n_columns, k, positive_only
):
    similarities = make_tied_scores(rng, (6, n_columns))
    top_k = TopKSimilarities(6, k, positive_only)
    for ids in filter(len, np.array_split(rng.permutation(n_columns), 4)):
        for start_row in (0, 3):
            top_k.offer(
                start_row, similarities[start_row : start_row + 3, ids], ids, ids / 2
            )
    ranking_scores = similarities if positive_only else np.abs(similarities)
    expected = [
        (row, column, similarities[row, column], column / 2)
        for row, scores in enumerate(
            np.where(ranking_scores > 0, ranking_scores, np.nan)
        )
        for _, column, _ in rank_top_n(np.arange(n_columns), scores, k, True)
    ]
    assert sorted(zip(*top_k.entries())) == sorted(expected)
