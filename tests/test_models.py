"""Tests for model options and the execution plans used when a catalog exceeds one tile."""

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from matinee.models import als, item_neighbors
from matinee.models.clusters import cluster_user_profiles
from matinee.models.content import ContentModel, fit_vocabulary
from matinee.models.factors import decompose
from matinee.models.hybrid import Hybrid
from matinee.models.item_neighbors import ItemNeighbors
from matinee.operators import cooccurrence, tiles
from matinee.operators.cleaning import PAIR_KEYS
from matinee.operators.matrix import RatingMatrix
from matinee.plans.content import taste_clusters
from matinee.plans.content_sql import USER_TASTE_PROFILES
from matinee.plans.dataset import Dataset
from matinee.plans.dataset_sql import SPLIT_CTE
from matinee.session import TILE_SIZE_SETTING, settings
from matinee.sources.tables import read_table
from tests.brute_force import ReferenceHybrid, ReferenceCatalog, Dense, normalize_rows
from tests.comparing import assert_rows_equal, to_sorted_rows, run_sql
from tests.sample_data import MOST_POPULAR_MOVIE

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double"


@pytest.fixture(scope="module")
def split(sample_dir):
    """Return the sample train/test split, with one user and one movie fully held out."""
    is_test_expr = "is_test OR user_id = 15 OR movie_id = 120 AS is_test"
    return run_sql(
        sample_dir, f"WITH {SPLIT_CTE} SELECT * REPLACE ({is_test_expr}) FROM split"
    )


@pytest.fixture(scope="module")
def dense(split):
    dense = Dense(split.to_pandas())
    assert not dense.seen.any(
        axis=1
    ).all(), "the sample should have a user without train rows"
    return dense


@pytest.fixture(scope="module")
def matrix(any_session, split):
    return RatingMatrix(any_session.createDataFrame(split))


def build_all_pairs(spark, dense: Dense, scores: np.ndarray):
    scores_pdf = pd.DataFrame(scores, dense.users, dense.movies).stack().reset_index()
    return spark.createDataFrame(scores_pdf[PAIR_KEYS]), list(
        scores_pdf.itertuples(index=False, name=None)
    )


@pytest.mark.parametrize(
    ("variant", "exclude_seen"), [("residual", False), ("raw", True)]
)
def test_item_cf_variants(matrix, dense, variant, exclude_seen):
    model = ItemNeighbors.fit(matrix, 3, variant)
    scores = dense.item_cf(3, variant)
    pairs_df, expected = build_all_pairs(matrix.spark, dense, scores)
    assert_rows_equal(model.predict(pairs_df), expected)
    recs_df = model.recommend(matrix.histories, 4, exclude_seen)
    assert_rows_equal(recs_df, dense.lists(scores, 4, exclude_seen=exclude_seen))


def test_item_cf_is_exact_whether_or_not_low_id_shortlist_suffices(
    spark, split, dense, monkeypatch
):
    monkeypatch.setattr(item_neighbors, "_SHORTLIST_SHARE", 1 / 3)
    # Lower the limit so that the most active users take the large-history code path.
    monkeypatch.setattr(item_neighbors, "WORK_CELLS", 500)
    matrix = RatingMatrix(spark.createDataFrame(split))
    expected = dense.lists(dense.item_cf(), 5)
    last_ranked_movies = np.array(
        [movie for _, rank, movie, _ in expected if rank == 5]
    )
    assert 0.1 < np.mean(last_ranked_movies <= dense.movies[19]) < 0.9
    assert_rows_equal(
        ItemNeighbors.fit(matrix).recommend(matrix.histories, 5), expected
    )


def test_popular_movie_similarity_rows_are_limited_to_block_size(matrix, dense):
    similarities_df = matrix.centered_cosines.frame.where(
        col("movie_id") == MOST_POPULAR_MOVIE
    )
    sizes = [
        size for (size,) in similarities_df.select(F.size("neighbor_ids")).collect()
    ]
    assert sum(sizes) > 0.9 * len(dense.movies)
    assert max(sizes) <= cooccurrence.movies_per_block(matrix.spark)


def test_multi_tile_catalog_matches_reference_factors_and_blends(
    cramped, sample_dir, split, dense
):
    matrix = RatingMatrix(cramped.createDataFrame(split))
    hybrid = Hybrid.fit(matrix, read_table(cramped, sample_dir, "movies"), 12, 4)
    reference = ReferenceHybrid(dense, ReferenceCatalog(sample_dir), 12, 4)
    assert hybrid.factors.singular_values == pytest.approx(dense.svd(12)[0], abs=1e-9)
    mf_recs_df = hybrid.factors.recommend(matrix.histories, 2)
    assert_rows_equal(mf_recs_df, dense.lists(reference.mf, 2, high_ids_first=True))
    hybrid_recs_df = hybrid.recommend(matrix.histories, weights=(1, 1, 2))
    assert_rows_equal(hybrid_recs_df, dense.lists(reference.blends((1, 1, 2))))


def test_factors_span_leading_singular_vectors(matrix, dense):
    singular_values, movie_factors = decompose(matrix, 2)
    actual = np.array([vector for _, vector in to_sorted_rows(movie_factors.frame)])
    expected_values, expected = dense.svd(2)
    assert singular_values == pytest.approx(expected_values, abs=1e-9)
    assert actual @ actual.T == pytest.approx(expected @ expected.T, abs=1e-9)


def test_decomposes_wide_low_rank_matrix_with_repeated_singular_values(spark):
    rows = [
        (10 * group + u, 100 * group + m, 3.0 + (-1) ** (u + m))
        for group in range(4)
        for u in range(8)
        for m in range(80)
    ]
    singular_values, movie_factors = decompose(
        RatingMatrix(spark.createDataFrame(rows, RATINGS_SCHEMA)), 20
    )
    assert singular_values == pytest.approx([np.sqrt(8 * 80)] * 4 + [0] * 16)
    norms = [
        np.linalg.norm(vector) for _, vector in to_sorted_rows(movie_factors.frame)
    ]
    assert norms == pytest.approx([80**-0.5] * 320)


def test_task_retries_are_idempotent(spark, split, dense, monkeypatch):
    def fail_first_attempt(parts, schema, original_as_table=tiles.as_table):
        table = original_as_table(parts, schema)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("The executor was lost.")
        return table

    monkeypatch.setattr(tiles, "as_table", fail_first_attempt)
    monkeypatch.setattr(cooccurrence, "as_table", fail_first_attempt)
    matrix = RatingMatrix(spark.createDataFrame(split))
    assert_rows_equal(
        ItemNeighbors.fit(matrix).recommend(matrix.histories),
        dense.lists(dense.item_cf()),
    )


def test_factors_beyond_matrix_rank_are_zero(any_session):
    rows = [
        (u, m, 3.0 + (-1) ** (u + m) * (m < 28)) for u in range(6) for m in range(30)
    ]
    singular_values, movie_factors = decompose(
        RatingMatrix(any_session.createDataFrame(rows, RATINGS_SCHEMA)), 50
    )
    assert singular_values == pytest.approx([np.sqrt(6 * 28), 0, 0, 0, 0])
    norms = [
        np.linalg.norm(vector) for _, vector in to_sorted_rows(movie_factors.frame)
    ]
    assert norms == pytest.approx([28**-0.5] * 28 + [0, 0])


def test_hybrid_builds_user_profiles_from_separate_ratings(spark):
    ratings = [(1, 1, 5.0), (1, 2, 1.0), (2, 2, 4.0), (2, 3, 2.0), (3, 4, 3.0)]
    genres = [(1, "Saga"), (2, "Farce"), (3, "Saga"), (4, "Farce")]
    matrix = RatingMatrix(spark.createDataFrame(ratings, RATINGS_SCHEMA))
    movies_df = spark.createDataFrame(genres, "movie_id bigint, genres string")
    farce_ratings_df = spark.createDataFrame([(1, 2, 5.0)], RATINGS_SCHEMA)
    hybrid = Hybrid.fit(matrix, movies_df, taste_ratings=farce_ratings_df)
    recs_df = hybrid.recommend(matrix.histories.where("user_id = 1"), weights=(0, 0, 1))
    assert_rows_equal(recs_df, [(1, 1, 4, 1.0), (1, 2, 3, 0.0)])
    with pytest.raises(ValueError, match="Weights must be"):
        hybrid.recommend(matrix.histories, weights=(0, 0, 0))


def test_min_df_accepts_count_or_fraction(spark):
    genres = [(1, "a|b"), (2, "A|b|b"), (3, "a"), (4, "c")]
    movies_df = spark.createDataFrame(genres, "movie_id bigint, genres string")

    def get_terms(min_df) -> list[str]:
        return [
            row[0] for row in to_sorted_rows(fit_vocabulary(movies_df, min_df).frame)
        ]

    assert (get_terms(2), get_terms(0.75)) == (["a", "b"], ["a"])
    with pytest.raises(ValueError, match="No genre term is left"):
        get_terms(1.0)
    no_terms_df = ContentModel.fit(movies_df, 2).similar_movies().where("movie_id = 4")
    assert_rows_equal(
        no_terms_df, [(4, 1, 3, 0.0), (4, 2, 2, 0.0), (4, 3, 1, 0.0), (4, 4, 4, -1.0)]
    )


def test_content_model_ranks_seen_movies_last_unless_exclude_seen_is_false(spark):
    movies_df = spark.createDataFrame(
        [(1, "a"), (2, "a"), (3, "b")], "movie_id bigint, genres string"
    )
    ratings_df = spark.createDataFrame(
        [(7, 2, 5.0), (8, 1, 3.5), (9, 99, 5.0)], RATINGS_SCHEMA
    )
    model = ContentModel.fit(movies_df)
    assert_rows_equal(
        model.recommend(ratings_df), [(7, 1, 1, 1.0), (7, 2, 3, 0.0), (7, 3, 2, -1.0)]
    )
    assert_rows_equal(
        model.recommend(ratings_df, 2, exclude_seen=False),
        [(7, 1, 2, 1.0), (7, 2, 1, 1.0)],
    )


def assert_neighbor_quality(
    neighbors_df, dense: Dense, n: int, min_similarity_ratio: float
) -> None:
    cosines = normalize_rows(dense.centered) @ normalize_rows(dense.centered).T
    np.fill_diagonal(cosines, 0)
    actual = neighbors_df.toPandas().sort_values(["user_id", "rank"])
    indices = tuple(
        dense.users.get_indexer(actual[key]) for key in ("user_id", "neighbor_id")
    )
    by_user = actual.groupby("user_id")
    assert actual["similarity"].to_numpy() == pytest.approx(cosines[indices])
    assert actual["similarity"].min() >= 1e-9 and actual["rank"].max() == n
    assert not actual.duplicated(["user_id", "neighbor_id"]).any()
    assert (actual["rank"] == by_user.cumcount() + 1).all()
    assert (by_user["similarity"].diff().dropna() <= 0).all()
    assert (
        actual["similarity"].sum()
        >= min_similarity_ratio * np.sort(np.maximum(cosines, 0))[:, -n:].sum()
    )


def test_taste_clusters_are_compact_and_group_identical_profiles(spark, data_dir):
    assert_tight_clusters(taste_clusters(spark, data_dir), data_dir, min_settled=0.95)


def test_clustering_iterates_until_convergence_and_raises_on_excessive_spread(
    spark, data_dir
):
    dataset = Dataset(spark, data_dir)
    model = ContentModel.fit(dataset.movies)
    profiles = model.profiles(dataset.prepared)
    clusters_df = cluster_user_profiles(
        model, profiles, min_settled=1.0, first_iterations=1
    )
    assert_tight_clusters(clusters_df, data_dir, min_settled=1.0)
    with pytest.raises(ValueError, match="spread"):
        cluster_user_profiles(model, profiles, n_clusters=2, max_spread=0.01)


def assert_tight_clusters(clusters_df, data_dir: str, min_settled: float) -> None:
    profiles = run_sql(data_dir, USER_TASTE_PROFILES).to_pandas()
    points = profiles.pivot(index="user_id", columns="term", values="weight").fillna(0)
    result = clusters_df.toPandas().set_index("user_id").sort_index()
    centroids = points.groupby(result["cluster_id"]).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(points)), result["cluster_id"]]
    assert list(result.index) == list(points.index)
    assert list(centroids.index) == list(range(len(centroids))) and len(centroids) <= 12
    assert result["distance"].to_numpy() == pytest.approx(assigned_distances, abs=1e-7)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= min_settled
    assert (
        np.sum(assigned_distances**2)
        <= 0.75 * ((points - points.mean()) ** 2).to_numpy().sum()
    )
    assert (
        result.groupby(points.round(9).apply(tuple, axis=1))["cluster_id"]
        .nunique()
        .max()
        == 1
    )


def test_als_fits_movies_whose_ratings_exceed_one_tile(spark):
    rows = [
        (user, movie, 3.0 + 2 * (-1) ** (user + movie), (7 * user + movie) % 11 == 0)
        for user in range(2**40, 2**40 + 60)
        for movie in range(12)
    ]
    rows.append((1, 0, 5.0, True))
    matrix = RatingMatrix(
        spark.createDataFrame(rows, f"{RATINGS_SCHEMA}, is_test boolean")
    )
    with settings(spark, {TILE_SIZE_SETTING: "2k"}):
        result = als.predict_explicit(
            matrix, matrix.held_out, als.AlsConfig(n_factors=2)
        )
    max_abs_error = F.max(F.abs(col("predicted") - col("rating")))
    assert result.where("NOT is_cold").agg(max_abs_error).first()[0] < 0.6
    assert_rows_equal(
        result.where("is_cold").select("user_id", "predicted"),
        [(1, 3.0)],
        tolerance=0.2,
    )


@pytest.mark.parametrize("confidence", [None, 10.0], ids=["ratings", "activity"])
def test_als_solves_normal_equations_regardless_of_tile_size(
    spark, cramped, split, dense, confidence
):
    config = als.AlsConfig(3, 0.2, 2, confidence)
    fitted = []
    for session in (spark, cramped):
        train_df = session.createDataFrame(split).where("NOT is_test")
        value = lit(1.0) if confidence else col("rating")
        user_factors, movie_factors = config.factorize(
            train_df.withColumn("value", value)
        )
        fitted.append(
            (to_sorted_rows(user_factors), to_sorted_rows(movie_factors.frame))
        )
    for default_tile_rows, small_tile_rows in zip(*fitted):
        assert_rows_equal(small_tile_rows, default_tile_rows)
    user_factors, movie_factors = map(dict, fitted[0])
    user_matrix = np.array(list(user_factors.values()))
    for movie, movie_ratings in (
        split.to_pandas().query("not is_test").groupby("movie_id")
    ):
        rater_factors = np.array(
            [user_factors[user] for user in movie_ratings["user_id"]]
        )
        lhs = rater_factors.T @ rater_factors
        rhs = movie_ratings["rating"] @ rater_factors
        if confidence:
            lhs = user_matrix.T @ user_matrix + confidence * lhs
            rhs = 11 * rater_factors.sum(axis=0)
        assert (lhs + 0.2 * len(rater_factors) * np.eye(3)) @ movie_factors[
            movie
        ] == pytest.approx(rhs)
