"""Tests that tasks index similarities in batches without materializing a whole block's lists."""

import numpy as np
import pandas as pd
import pytest

from matinee.models.hybrid import Hybrid
from matinee.models.item_neighbors import ItemNeighbors
from matinee.operators import arrays, shelf
from matinee.operators.matrix import RatingMatrix
from tests.brute_force import Dense
from tests.comparing import assert_rows_equal

N_USERS, N_MOVIES = 120, 40


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    pairs = [
        (u, m) for u in range(N_USERS) for m in rng.choice(N_MOVIES, 12, replace=False)
    ]
    ratings = rng.integers(1, 6, len(pairs)).astype(float)
    return pd.DataFrame(pairs, columns=["user_id", "movie_id"]).assign(rating=ratings)


@pytest.fixture
def small_pieces_only(monkeypatch):
    """Make a task fail if it indexes more than a few movies' similarities at once."""
    original_lengths = arrays.lengths

    def size_limited_lengths(lists):
        sizes = original_lengths(lists)
        if sizes.max(initial=0) == N_MOVIES and len(sizes) > 5:
            raise MemoryError(f"A task holds the similarities of {len(sizes)} movies.")
        return sizes

    monkeypatch.setattr(shelf, "_BATCH_VALUES", 300)
    monkeypatch.setattr(arrays, "lengths", size_limited_lengths)


def test_predictions_from_streamed_similarities_match_brute_force(
    spark, table, request
):
    model = ItemNeighbors.fit(RatingMatrix(spark.createDataFrame(table)), 3)
    request.getfixturevalue("small_pieces_only")
    pairs = [(u, u % N_MOVIES) for u in range(N_USERS)]
    scores = Dense(table).item_cf(3)
    predictions_df = model.predict(
        spark.createDataFrame(pairs, "user_id bigint, movie_id bigint")
    )
    assert_rows_equal(predictions_df, [(*pair, scores[pair]) for pair in pairs])


@pytest.mark.parametrize("is_blended", [False, True])
def test_recommendations_are_independent_of_batch_size(
    spark, table, request, is_blended
):
    matrix = RatingMatrix(spark.createDataFrame(table))
    # The catalog also includes unrated movies, with IDs below and above the rated range.
    genres = [
        (m, ["Saga", "Farce|Saga", "Fable"][m % 3]) for m in range(-3, N_MOVIES + 3)
    ]
    movies_df = spark.createDataFrame(genres, "movie_id bigint, genres string")

    def fit_model():
        return (
            Hybrid.fit(matrix, movies_df, 4, 3)
            if is_blended
            else ItemNeighbors.fit(matrix, 3)
        )

    baseline_model = fit_model()
    batched_model = fit_model()
    expected = [
        tuple(row) for row in baseline_model.recommend(matrix.histories).collect()
    ]
    assert len(expected) == 10 * N_USERS
    request.getfixturevalue("small_pieces_only")
    assert_rows_equal(batched_model.recommend(matrix.histories), expected)
