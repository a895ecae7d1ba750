"""Test the models against hand-computed results for a five-user, six-movie rating matrix."""

from math import log, sqrt

import pytest

from matinee.models.content import ContentModel
from matinee.models.factors import FactorModel
from matinee.models.hybrid import Hybrid
from matinee.models.item_neighbors import ItemNeighbors
from matinee.operators.matrix import RatingMatrix
from tests.comparing import assert_rows_equal

# Rows are users 1 to 5 and columns are movies 10 to 60; 0 means unrated.
RATING_MATRIX = [
    [5, 4, 0, 0, 1, 0],
    [0, 0, 4, 0, 4, 3],
    [3, 0, 0, 2, 0, 4],
    [0, 3, 4, 0, 0, 2],
    [1, 0, 0, 5, 0, 0],
]
# Movie 50 has been removed from the catalog; movies 70 and 80 have no ratings yet.
GENRES = {
    10: "Voyage|voyage|Satire",
    20: None,
    30: "Memoir|Satire|Voyage",
    40: "Memoir",
    60: "Satire",
    70: "Voyage",
    80: "MEMOIR",
}


@pytest.fixture(scope="module")
def matrix(spark):
    ratings = [
        (user_id, movie_id, float(rating))
        for user_id, row in enumerate(RATING_MATRIX, start=1)
        for movie_id, rating in zip(range(10, 70, 10), row)
        if rating
    ]
    return RatingMatrix(
        spark.createDataFrame(ratings, "user_id long, movie_id long, rating double")
    )


@pytest.fixture(scope="module")
def movies(spark):
    return spark.createDataFrame(GENRES.items(), "movie_id bigint, genres string")


def create_pairs_df(spark, *rows: tuple[int, int]):
    return spark.createDataFrame(rows, "user_id bigint, movie_id bigint")


def test_user_and_global_means(matrix):
    assert_rows_equal(
        matrix.users, [(1, 3, 10 / 3), (2, 3, 11 / 3), (3, 3, 3), (4, 3, 3), (5, 2, 3)]
    )
    assert matrix.global_mean == pytest.approx(45 / 14)


def test_item_neighbors_model(spark, matrix):
    # Movie 10 has the rating vector (5, 0, 3, 0, 1), with a squared L2 norm of 35.
    cosines = {20: 20 / sqrt(35 * 25), 60: 12 / sqrt(35 * 29), 40: 11 / sqrt(35 * 29)}
    model = ItemNeighbors.fit(matrix, 2, "raw")
    pairs_df = create_pairs_df(spark, (4, 10), (4, 99))
    expected = [
        (10, rank, *neighbor) for rank, neighbor in enumerate(cosines.items(), start=1)
    ]
    assert_rows_equal(model.similar_movies(3, pairs_df), expected)
    expected_rating = (3 * cosines[20] + 2 * cosines[60]) / (cosines[20] + cosines[60])
    assert_rows_equal(model.predict(pairs_df), [(4, 10, expected_rating)])


def test_factor_model(spark, matrix):
    model = FactorModel.fit(matrix, 3)
    assert model.singular_values == pytest.approx(
        [3.451590, 2.366226, 1.787896], abs=1e-6
    )
    expected_df = model.similar_movies(2).where("movie_id = 40")
    assert_rows_equal(
        model.similar_movies(2, create_pairs_df(spark, (1, 40), (2, 40), (1, 99))),
        expected_df,
    )
    assert expected_df.count() == 2 and FactorModel.fit(matrix, 50).rank == 4


def test_content_model(spark, matrix, movies):
    # Voyage, satire and memoir each appear in three of the seven movies, so they have the same IDF.
    # Over these terms, the term frequencies are (2, 1, 0) for movie 10 and (1, 1, 1) for movie 30.
    model = ContentModel.fit(movies)
    idf = dict(model.vocabulary.frame.select("term", "idf").collect())
    assert (idf["voyage"], idf["unknown"]) == pytest.approx(
        (log(8 / 4) + 1, log(8 / 2) + 1)
    )
    assert (len(idf), model.movies.n_rows) == (4, 7)
    neighbors = list(
        enumerate({70: 2, 30: sqrt(3), 60: 1, 80: 0, 40: 0}.items(), start=1)
    )
    similar_df = model.similar_movies(5, create_pairs_df(spark, (1, 10)))
    assert_rows_equal(
        similar_df,
        [(10, rank, movie_id, dot / sqrt(5)) for rank, (movie_id, dot) in neighbors],
    )
    # User 1's profile weights movies 10 and 20 in a 3:1 ratio; no other movie is similar to 20.
    recs_df = model.recommend(matrix.cells.where("user_id = 1"), 5)
    assert_rows_equal(
        recs_df,
        [
            (1, rank, movie_id, 3 * dot / sqrt(50))
            for rank, (movie_id, dot) in neighbors
        ],
    )


def test_hybrid_model(spark, matrix, movies):
    # Only movies with ratings are candidates. The content scores of movies 30, 60 and 40 are in
    # the ratio sqrt(3) : 1 : 0.
    hybrid = Hybrid.fit(matrix, movies, n_factors=3, n_neighbors=2)
    recs_df = hybrid.recommend(matrix.histories.where("user_id = 1"), weights=(0, 0, 1))
    assert_rows_equal(
        recs_df, [(1, 1, 30, 1.0), (1, 2, 60, 1 / sqrt(3)), (1, 3, 40, 0.0)]
    )
    # After mean-centering, only user 1 has a nonzero rating for movie 20, which determines its
    # cosine similarity to movies 10 and 50.
    cosine_10 = 5 / sqrt(61)
    cosine_50 = -7 / sqrt(50)
    pairs_df = create_pairs_df(spark, (1, 20))
    cf_score = 10 / 3 + (5 * cosine_10 + cosine_50) / (cosine_10 - cosine_50)
    expected = (
        cf_score,
        hybrid.factors.predict(pairs_df).first().predicted,
        1 / sqrt(10),
    )
    explanation_df = hybrid.explain(pairs_df).select("cf_score", "mf_score", "cb_score")
    assert_rows_equal(explanation_df, [expected], tolerance=0.0005)
