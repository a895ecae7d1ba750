"""Matrix factorization jobs match a dense SVD or meet their accuracy targets."""

import numpy as np
import pandas as pd
import pytest

from matinee.plans import factors
from matinee.plans.dataset_sql import PREPARED_RATINGS_CTE
from tests.brute_force import ReferenceCatalog, Dense, rank_top_n
from tests.comparing import assert_rows_equal, to_sorted_rows, run_sql


@pytest.fixture(scope="module")
def dense(data_dir):
    return Dense.prepared(data_dir)


def expected_neighbors(ids: list[int], vectors: np.ndarray) -> list[tuple]:
    norms = np.linalg.norm(vectors, axis=1)
    is_valid = np.isfinite(norms) & (norms >= 1e-9)
    ids, vectors, norms = np.array(ids)[is_valid], vectors[is_valid], norms[is_valid]
    cosines = vectors @ vectors.T / (np.outer(norms, norms) + 1e-9)
    np.fill_diagonal(cosines, np.nan)
    return [
        (int(item), *entry)
        for item, row in zip(ids, cosines)
        for entry in rank_top_n(ids, row, 10, high_ids_first=True)
    ]


@pytest.mark.job("svd_fit")
def test_fit_reports_singular_values(result, dense):
    singular_values, _ = dense.svd()
    explained_variance = np.cumsum(singular_values**2) / np.sum(dense.centered**2)
    expected = zip(
        range(1, len(singular_values) + 1),
        singular_values.tolist(),
        explained_variance.tolist(),
    )
    assert_rows_equal(result, expected)


@pytest.mark.job("svd_predict")
def test_predicts_requested_pairs(result, data_dir, dense):
    scores = dense.factor_scores()
    pairs = run_sql(
        data_dir, "SELECT DISTINCT pair_id, user_id, movie_id FROM pair_requests"
    )
    expected = [(*pair, dense.at(scores, *pair[1:])) for pair in to_sorted_rows(pairs)]
    assert_rows_equal(result, expected)


@pytest.mark.job("svd_recommend")
def test_recommendations_are_padded_with_seen_movies(result, data_dir, dense):
    catalog = ReferenceCatalog(data_dir)
    n_rated = dict(zip(dense.users, dense.seen.sum(axis=1).tolist()))
    scores = np.where(dense.seen, 0.0, dense.factor_scores())
    expected = [
        (user, rank, movie, catalog.title(movie), score or None, n_rated[user])
        for user, rank, movie, score in dense.lists(
            scores, high_ids_first=True, exclude_seen=False
        )
    ]
    assert_rows_equal(result, expected)


@pytest.mark.job("svd_recommend_approx")
def test_approximate_recommendations_have_exact_scores_and_high_recall(result, dense):
    scores = np.where(dense.seen, np.nan, dense.factor_scores())
    exact_recs = dense.lists(scores)
    cutoff_scores = {user: score for user, _, _, score in exact_recs}
    rows = to_sorted_rows(result)
    assert [row[:2] for row in rows] == [row[:2] for row in exact_recs]
    assert len({(user, movie) for user, _, movie, _ in rows}) == len(rows)
    assert_rows_equal(
        rows, [(*row[:3], dense.at(scores, row[0], row[2])) for row in rows]
    )
    assert (
        np.mean([score >= cutoff_scores[user] - 1e-9 for user, _, _, score in rows])
        >= 0.93
    )


@pytest.mark.job("svd_similar_movies")
def test_similar_movies(result, dense):
    expected = expected_neighbors(list(dense.movies), dense.svd()[1])
    assert_rows_equal(result, expected)


def test_stored_vectors_are_compared_only_with_same_dimension(any_session, data_dir):
    vectors_by_dim = {}
    for item, vector in to_sorted_rows(
        run_sql(data_dir, "SELECT vec_id, embedding FROM embeddings")
    ):
        vectors_by_dim.setdefault(len(vector or []), {})[item] = vector or []
    expected = [
        row
        for group in vectors_by_dim.values()
        for row in expected_neighbors(
            list(group), np.array(list(group.values()), dtype=float)
        )
    ]
    assert_rows_equal(factors.stored_factor_neighbors(any_session, data_dir), expected)


@pytest.mark.job("svd_user_embeddings")
def test_user_embeddings_match_dense_svd_up_to_sign(result, dense):
    result = result.to_pandas().sort_values("user_id")
    actual = np.stack(result["factors"])
    expected = dense.centered @ dense.svd()[1]
    assert list(result["user_id"]) == list(dense.users)
    assert actual == pytest.approx(
        expected * np.sign((actual * expected).sum(axis=0)), abs=1e-7
    )
    assert list(result["factor_norm"]) == pytest.approx(
        np.linalg.norm(expected, axis=1), abs=1e-7
    )
    assert list(result["user_mean"]) == pytest.approx(dense.means[:, 0])


@pytest.mark.job("user_factor_projection")
def test_projection_matches_pca(result, dense):
    embeddings = dense.centered @ dense.svd()[1]
    left_vectors, singular_values, _ = np.linalg.svd(
        embeddings - embeddings.mean(axis=0), full_matrices=False
    )
    expected = left_vectors[:, :2] * singular_values[:2]
    result = result.to_pandas().sort_values("user_id")
    actual = result[["pc1", "pc2"]].to_numpy()
    assert actual == pytest.approx(
        expected * np.sign((actual * expected).sum(axis=0)), abs=1e-7
    )
    assert list(result["radius"]) == pytest.approx(
        np.linalg.norm(expected, axis=1), abs=1e-7
    )


@pytest.mark.job("svd_fold_in_sparse_users")
def test_sparse_users_are_folded_in(result, data_dir, dense):
    dropped_ratings = run_sql(
        data_dir,
        f"WITH {PREPARED_RATINGS_CTE} FROM firsts ANTI JOIN prepared USING (user_id)",
    )
    _, movie_factors = dense.svd()
    expected = []
    for user, user_ratings in dropped_ratings.to_pandas().groupby("user_id"):
        mean = user_ratings["rating"].mean()
        centered = (
            (user_ratings.set_index("movie_id")["rating"] - mean)
            .reindex(dense.movies)
            .to_numpy()
        )
        if np.linalg.norm(np.nan_to_num(centered)) >= 1e-9:
            scores = np.clip(
                mean + np.nan_to_num(centered) @ movie_factors @ movie_factors.T, 1, 5
            )
            scores[~np.isnan(centered)] = np.nan
            expected += [
                (user, *entry) for entry in rank_top_n(dense.movies, scores, 10, True)
            ]
    assert expected
    assert_rows_equal(result, expected)


@pytest.mark.job("stream_recommend_requests")
def test_streaming_applies_per_request_options(result, data_dir, dense):
    scores = dense.factor_scores()
    sql = """
        SELECT DISTINCT request_id, user_id, coalesce(list_size, 10), coalesce(exclude_seen, true)
        FROM rec_requests WHERE user_id IS NOT NULL"""
    expected = []
    for request_id, user, list_size, exclude_seen in to_sorted_rows(
        run_sql(data_dir, sql)
    ):
        if user in dense.users and list_size > 0:
            user_idx = dense.users.get_loc(user)
            candidate_scores = np.where(
                dense.seen[user_idx] & exclude_seen, np.nan, scores[user_idx]
            )
            entries = rank_top_n(
                dense.movies, candidate_scores, list_size, high_ids_first=True
            )
            expected += [
                (request_id, rank, user, movie, score) for rank, movie, score in entries
            ]
    assert_rows_equal(result, expected)


@pytest.mark.job("rating_bias_fit")
def test_biases_match_ridge_solution(result, dense):
    seen = dense.seen.astype(float)
    global_mean = np.nanmean(dense.ratings)
    residuals = np.nan_to_num(dense.ratings - global_mean)
    gram = np.block(
        [[np.diag(seen.sum(axis=1)), seen], [seen.T, np.diag(seen.sum(axis=0))]]
    )
    residual_sums = np.concatenate([residuals.sum(axis=1), residuals.sum(axis=0)])
    biases = np.linalg.solve(gram + 10 * np.eye(len(gram)), residual_sums)
    kinds = ["user"] * len(dense.users) + ["movie"] * len(dense.movies)
    counts = np.diag(gram).astype(int).tolist()
    expected = zip(
        kinds, [*dense.users, *dense.movies], counts, (global_mean + biases).tolist()
    )
    assert_rows_equal(result, expected, tolerance=1e-7)


def test_explicit_als_beats_user_mean_baseline_on_held_out_ratings(
    spark, shared_tables
):
    data_dir = str(shared_tables / "sf0.01")
    split = Dense.split(data_dir)
    result = factors.observed_factor_predict(spark, data_dir).toPandas()
    user_means = np.nan_to_num(split.means, nan=np.nanmean(split.ratings))
    baseline_rmse, _, n_test = split.errors(
        np.broadcast_to(user_means, split.ratings.shape)
    )
    is_warm_user = result["user_id"].isin(split.users[split.seen.any(axis=1)])
    is_warm_movie = result["movie_id"].isin(split.movies[split.seen.any(axis=0)])
    assert len(result) == n_test and result["predicted"].between(1, 5).all()
    assert (result["is_cold"] == ~(is_warm_user & is_warm_movie)).all()
    assert (
        np.sqrt(np.mean((result["predicted"] - result["rating"]) ** 2))
        <= 0.97 * baseline_rmse
    )


def test_implicit_als_is_competitive_with_popularity_baseline_and_more_diverse(
    spark, shared_tables
):
    data_dir = str(shared_tables / "sf0.01")
    split = Dense.split(data_dir)
    popularity_recs = split.lists(
        np.broadcast_to(split.seen.sum(axis=0), split.seen.shape)
    )
    rows = to_sorted_rows(factors.implicit_factor_recommend(spark, data_dir))
    recs_pdf = pd.DataFrame(rows, columns=["user_id", "rank", "movie_id", "score"])
    assert len(recs_pdf) == 10 * split.seen.any(axis=1).sum()
    assert not any(split.at(split.seen, user, movie) for user, _, movie, _ in rows)
    assert (recs_pdf.groupby("user_id")["score"].diff().dropna() <= 0).all()
    assert split.quality(rows)[1] >= 0.6 * split.quality(popularity_recs)[1]
    assert recs_pdf["movie_id"].nunique() > len(
        {movie for _, _, movie, _ in popularity_recs}
    )
