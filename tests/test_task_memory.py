"""Tests that peak memory per task does not grow with the number of users."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from matinee.models.item_neighbors import NeighborTile
from matinee.operators import arrays, cooccurrence, tiles
from matinee.operators.arrays import SparseVectors, to_vector_array
from matinee.operators.matrix import RatingMatrix
from matinee.operators.nearest import find_nearest_vectors
from tests.brute_force import rank_top_n
from tests.comparing import assert_rows_equal


def test_shard_is_multiplied_in_small_user_chunks(any_session, monkeypatch):
    def size_limited_vectors(keys, values):
        if len(values) > 300:
            raise MemoryError(f"A task indexed {len(values)} cells at once.")
        return SparseVectors(keys, values)

    monkeypatch.setattr(cooccurrence, "_CHUNK_CELLS", 100)
    monkeypatch.setattr(cooccurrence, "SparseVectors", size_limited_vectors)
    rng = np.random.default_rng(0)
    ratings = rng.integers(1, 6, (200, 40)) * (rng.random((200, 40)) < 0.2) / 1
    users, movies = indices = np.nonzero(ratings)
    table = pd.DataFrame(
        {"user_id": users, "movie_id": movies, "rating": ratings[indices]}
    )
    df = RatingMatrix(any_session.createDataFrame(table)).movie_cosines(
        False, count_common=True
    )
    normalized = ratings / np.linalg.norm(ratings, axis=0)
    cosines = normalized.T @ normalized
    n_common = np.sign(ratings.T) @ np.sign(ratings)
    assert_rows_equal(
        df.selectExpr(
            "movie_id", "inline(arrays_zip(neighbor_ids, similarities, n_common))"
        ),
        [
            (a, b, cosines[a, b], n_common[a, b])
            for a, b in np.argwhere(n_common).tolist()
        ],
    )


def test_block_indexing_has_low_memory_overhead():
    similarities = np.random.default_rng(0).random((1500, 1500))
    neighbor_ids = to_vector_array(np.tile(np.arange(1500), (1500, 1)))
    tracemalloc.start()
    try:
        vectors = SparseVectors(neighbor_ids, similarities.ravel(), dense_share=0)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 2 * similarities.nbytes
    assert np.array_equal(
        vectors.at_keys(vectors.encode(neighbor_ids[:1])), similarities.T
    )


def test_search_uses_smaller_blocks_even_when_vectors_fit_one_tile(
    spark, visits, monkeypatch
):
    monkeypatch.setattr(tiles, "MAX_SEARCH_BYTES", 12_000)
    vectors = np.random.default_rng(0).normal(size=(200, 6))
    df = spark.createDataFrame(
        enumerate(vectors.tolist()), "id bigint, factors array<double>"
    )
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors @ vectors.T / (np.outer(norms, norms) + 1e-9)
    np.fill_diagonal(cosines, np.nan)
    expected = [
        (i, *row)
        for i in range(200)
        for row in rank_top_n(range(200), cosines[i], 3, True)
    ]
    assert_rows_equal(
        find_nearest_vectors(df, "id", "factors", "other_id", 3), expected
    )
    assert visits and all(visit.n_blocks > 1 for visit in visits)


@pytest.mark.parametrize("n_dense", [1500, 1490])
def test_tile_excludes_self_similarity_without_copying_block(monkeypatch, n_dense):
    monkeypatch.setattr(arrays, "DENSE_CELLS", n_dense * 1500)
    ids = np.arange(1500)
    similarities = np.random.default_rng(0).random((1500, 1500))
    columns = {"neighbor_ids": np.tile(ids, (1500, 1)), "similarities": similarities}
    movies = pa.record_batch(
        {"movie_id": ids} | {name: to_vector_array(columns[name]) for name in columns}
    )
    tracemalloc.start()
    try:
        tile = NeighborTile(movies)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 1.6 * similarities.nbytes
    user = pa.record_batch(
        {"movie_ids": [[0, 1499]], "ratings": [[2.0, 4.0]], "user_mean": [3.0]}
    )
    predicted = tile.predict_pairs(
        user, np.array([0, 0]), np.array([0, 1499]), [("raw", 20)]
    )
    assert predicted[:, 0] == pytest.approx([4.0, 2.0])
