"""Tests that pruning cells and blocks by score bounds gives the same results as brute force."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from matinee.models.als import top_unrated_movies
from matinee.models.content import ContentModel
from matinee.operators.angles import AngularBounds, vector_scorer
from matinee.operators.arrays import to_list_array, to_vector_array
from matinee.operators.nearest import find_nearest_vectors
from matinee.operators.pruning import _CellSearch
from matinee.operators.selection import TopNAccumulator
from matinee.operators.term_index import TermBounds, cosine_scorer
from matinee.plans.content_sql import CONTENT_RECOMMEND, CONTENT_SIMILAR_MOVIES
from matinee.plans.dataset import Dataset
from matinee.session import TILE_SIZE_SETTING, settings
from tests.brute_force import rank_top_n, normalize_rows
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.sample_data import sample_tables, write_tables
from tests.test_tile_arithmetic import (
    rng_strategy,
    hypothesis_settings,
    make_tied_scores,
)


def dense_rows(matrix: np.ndarray) -> dict:
    return {"vector": to_vector_array(matrix), "norm": np.linalg.norm(matrix, axis=1)}


def sparse_rows(matrix: np.ndarray) -> dict:
    counts = np.count_nonzero(matrix, axis=1)
    return {
        "terms": to_list_array(
            pa.array(np.nonzero(matrix)[1]).cast(pa.string()), counts
        ),
        "weights": to_list_array(matrix[matrix > 0], counts),
        "heading": matrix.argmax(axis=1),
        "n_ahead": np.arange(len(matrix))[::-1],
    }


def check_tile_search(
    scorer, bounds, queries: dict, candidates: dict, n, cell_size: int
) -> float:
    """Assert that a pruned tile search matches brute force; return the fraction of pairs scored."""
    block, query_batch, n_scored = (
        pa.record_batch(candidates),
        pa.record_batch(queries),
        [],
    )
    block = block.append_column("c", pa.array(np.arange(len(block)) - 7))
    query_batch = query_batch.append_column("q", pa.array(range(len(query_batch))))
    sizes = np.full(len(query_batch), n)
    query_batch = query_batch.append_column("list_size", pa.array(sizes))

    def counting_scorer(cell: pa.RecordBatch):
        def score(batch: pa.RecordBatch) -> np.ndarray:
            n_scored.append(len(batch) * len(cell))
            return scorer(cell)(batch)

        return score

    parts = _CellSearch("q", "c", counting_scorer, bounds, cell_size).search(
        query_batch, block
    )
    scored = zip(scorer(block)(query_batch), sizes)
    rankings = [
        rank_top_n(block["c"], row, size, high_ids_first=True) for row, size in scored
    ]
    expected = [(q, *entry) for q, entries in enumerate(rankings) for entry in entries]
    assert_rows_equal(
        pa.concat_tables(map(pa.table, parts)).drop_columns("list_size"), expected
    )
    return sum(n_scored) / len(query_batch) / len(block)


def make_clustered_vectors(n_clusters: int, cluster_size: int, dim: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centers = np.tile(rng.normal(size=(n_clusters, dim)), (cluster_size, 1))
    return (centers + rng.normal(0, 0.05, centers.shape)) * rng.uniform(
        0.1, 9, (len(centers), 1)
    )


def exact_neighbors(vectors: dict[int, np.ndarray], n: int) -> list[tuple]:
    neighbors = []
    for dim in set(map(len, vectors.values())):
        ids = [key for key, vector in vectors.items() if len(vector) == dim]
        matrix = np.array([vectors[key] for key in ids])
        norms = np.linalg.norm(matrix, axis=1)
        cosines = matrix @ matrix.T / (np.outer(norms, norms) + 1e-9)
        np.fill_diagonal(cosines, np.nan)
        for key, row in zip(ids, cosines):
            neighbors += [
                (key, *entry) for entry in rank_top_n(ids, row, n, high_ids_first=True)
            ]
    return neighbors


@hypothesis_settings
@given(rng_strategy, st.integers(1, 9), st.booleans())
def test_accumulator_keeps_top_n_across_batches(rng, n, high_ids_first):
    scores = make_tied_scores(rng, (5, 40))
    ids = np.arange(-20, 20) * 2**58 + 1
    scores[rng.random(scores.shape) < rng.choice([0, 0.5, 0.95, 1], (5, 1))] = np.nan
    accumulator = TopNAccumulator(pa.record_batch({"q": range(5)}), n, high_ids_first)
    for batch in map(np.sort, np.array_split(rng.permutation(40), rng.integers(1, 20))):
        accumulator.offer(np.arange(5), ids[batch], scores[:, batch])
    expected = [
        (q, *entry)
        for q in range(5)
        for entry in rank_top_n(ids, scores[q], n, high_ids_first)
    ]
    assert list(zip(*accumulator.entries())) == expected


@hypothesis_settings
@given(rng_strategy, st.integers(1, 4), st.integers(1, 70), st.integers(1, 12))
def test_angular_pruning_is_exact_for_parallel_opposite_and_tiny_vectors(
    rng, dim, n, cell_size
):
    matrix = rng.choice([-2.0, -1, 1, 3], (60, dim)) * rng.choice(
        [1e-6, 1, 1e3], (60, 1)
    )
    rows = dense_rows(matrix)
    check_tile_search(vector_scorer, AngularBounds(), rows, rows, n, cell_size)


@hypothesis_settings
@given(rng_strategy, st.integers(1, 70), st.integers(1, 12))
def test_term_pruning_preserves_ties_and_zero_scores(rng, n, cell_size):
    matrix = normalize_rows(
        rng.integers(1, 3, (80, 9)) * (rng.random((80, 9)) < rng.random(9) / 2)
    )
    queries = sparse_rows(matrix[:20])
    candidates = sparse_rows(matrix[20:])
    check_tile_search(cosine_scorer, TermBounds(), queries, candidates, n, cell_size)


def test_prunes_most_cells_for_clustered_vectors():
    rows = dense_rows(make_clustered_vectors(20, 60, 24))
    assert check_tile_search(vector_scorer, AngularBounds(), rows, rows, 10, 64) < 0.15


def test_prunes_most_blocks_for_clustered_vectors(spark, visits):
    matrix = make_clustered_vectors(12, 100, 16)
    df = spark.createDataFrame(
        pa.table({"id": range(1200), "factors": to_vector_array(matrix)})
    )
    with settings(spark, {TILE_SIZE_SETTING: "16k"}):
        actual = find_nearest_vectors(df, "id", "factors", "other", 5)
    assert_rows_equal(actual, exact_neighbors(dict(enumerate(matrix)), 5))
    n_blocks = visits[0].n_blocks
    assert (
        n_blocks >= 12
        and sum(visit.n_queries for visit in visits) < 0.25 * 1200 * n_blocks
    )


def test_inner_product_search_prunes_blocks_and_handles_ties_and_zeros(spark, visits):
    movies = make_clustered_vectors(12, 100, 16)
    users = make_clustered_vectors(12, 20, 16)[::-1] / 400
    movies[5], movies[600:660], users[0] = 0, movies[:60], 0
    rated = [np.argsort(-scores)[::2][:3] for scores in users @ movies.T]
    tables = (
        {"user_id": range(240), "movie_ids": rated, "factors": to_vector_array(users)},
        {"movie_id": range(1200), "factors": to_vector_array(movies)},
    )
    with settings(spark, {TILE_SIZE_SETTING: "16k"}):
        actual = top_unrated_movies(
            *(spark.createDataFrame(pa.table(data)) for data in tables), 5
        )
    expected = []
    for user, scores in enumerate(users @ movies.T):
        scores[rated[user]] = np.nan
        expected += [
            (user, *entry)
            for entry in rank_top_n(range(1200), scores, 5, high_ids_first=False)
        ]
    assert_rows_equal(actual, expected)
    n_blocks = visits[0].n_blocks
    assert (
        n_blocks >= 10
        and sum(visit.n_queries for visit in visits) < 0.3 * 240 * n_blocks
    )


def test_search_handles_invalid_and_mixed_dimension_vectors_across_blocks(cramped):
    rows = sample_tables()["embeddings"]
    vectors = {key: np.array(vector or [], float) for key, vector in rows}
    valid = {
        key: vector
        for key, vector in vectors.items()
        if 0 < np.abs(vector).sum() < np.inf
    }
    df = cramped.createDataFrame(rows, "id bigint, factors array<double>")
    with settings(cramped, {TILE_SIZE_SETTING: "3k"}):
        actual = find_nearest_vectors(df, "id", "factors", "other", 10)
    assert_rows_equal(actual, exact_neighbors(valid, 10))


def test_genre_search_prunes_blocks_that_cannot_reach_top_n(spark, tmp_path, visits):
    # Each topic has only four movies, so most of each top-N list is padded with zero scores.
    ids = np.random.default_rng(0).permutation(800).tolist()
    genres = [f"t{i // 4}|" * (2 + i % 4) + f"s{i // 4}" for i in range(800)]
    movies = [(movie, None, None, tags) for movie, tags in zip(ids, genres)]
    pairs = [(user, ids[40 * (user // 5) + i]) for user in range(100) for i in range(5)]
    ratings = [(rating_id, *pair, 5.0, None) for rating_id, pair in enumerate(pairs)]
    data = Dataset(spark, write_tables(tmp_path, movies=movies, ratings=ratings))
    with settings(spark, {TILE_SIZE_SETTING: "4k"}):
        model = ContentModel.fit(data.movies)
        assert_matches_sql(
            model.recommend(data.prepared), data.data_dir, CONTENT_RECOMMEND
        )
        visits.clear()
        similar_df = model.similar_movies(4)
    assert_matches_sql(
        similar_df, data.data_dir, f"FROM ({CONTENT_SIMILAR_MOVIES}) WHERE rank <= 4"
    )
    n_blocks = visits[0].n_blocks
    assert (
        n_blocks >= 15
        and sum(visit.n_queries for visit in visits) < 0.2 * 800 * n_blocks
    )
