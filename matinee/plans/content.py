"""Jobs for the content-based model, which compares movies and user profiles by genre tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, inline

from matinee.models import DEFAULT_TOP_N
from matinee.models.clusters import N_CLUSTERS, cluster_user_profiles
from matinee.models.content import (
    LIKE_THRESHOLD,
    ContentModel,
    index_terms,
    fit_vocabulary,
    explode_vectors,
)
from matinee.operators.catalog import get_new_releases
from matinee.operators.splitting import SEED
from matinee.plans.dataset import Dataset
from matinee.sources.tables import read_table


def genre_vocabulary(
    spark: SparkSession, data_dir: str, min_df: int | float = 1
) -> DataFrame:
    """Return the indexed genre vocabulary, with each term's document frequency and IDF weight.

    ``min_df`` is the minimum document frequency, as a movie count or a fraction of the catalog.
    """
    return index_terms(fit_vocabulary(read_table(spark, data_dir, "movies"), min_df))


def genre_tfidf_profiles(
    spark: SparkSession, data_dir: str, min_df: int | float = 1
) -> DataFrame:
    """Return each movie's L2-normalized TF-IDF genre vector, with one row per term."""
    vectors_df = ContentModel.fit(
        read_table(spark, data_dir, "movies"), min_df
    ).movies.frame
    exploded_df = vectors_df.select(
        "movie_id", inline(arrays_zip("terms", "tfs", "weights"))
    )
    return exploded_df.toDF("movie_id", "term", "tf", "weight")


def user_taste_profiles(
    spark: SparkSession, data_dir: str, liked_above: float = LIKE_THRESHOLD
) -> DataFrame:
    """Build each user's genre profile from liked movies, weighted by rating above the threshold."""
    data = Dataset(spark, data_dir)
    profiles_df = ContentModel.fit(data.movies).profiles(data.prepared, liked_above)
    return explode_vectors(profiles_df, "user_id")


def content_recommend(
    spark: SparkSession,
    data_dir: str,
    n: int = DEFAULT_TOP_N,
    exclude_seen: bool = True,
    liked_above: float = LIKE_THRESHOLD,
) -> DataFrame:
    """Recommend the catalog movies closest to each user's profile, including unrated movies."""
    data = Dataset(spark, data_dir)
    return ContentModel.fit(data.movies).recommend(
        data.prepared, n, exclude_seen, liked_above
    )


def content_similar_movies(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each catalog movie's ``n`` nearest neighbors by genre similarity."""
    return ContentModel.fit(read_table(spark, data_dir, "movies")).similar_movies(n)


def cold_start_audience(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Find the top ``n`` users by genre profile for each movie that has no prepared rating."""
    data = Dataset(spark, data_dir)
    model = ContentModel.fit(data.movies)
    warm_movies_df = data.prepared.select("movie_id").distinct()
    cold_movies_df = data.movies.select("movie_id").join(
        warm_movies_df, "movie_id", "left_anti"
    )
    return model.audiences(
        cold_movies_df, model.profiles(data.prepared), data.first_ratings, n
    )


def new_release_similar_movies(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Find the most similar catalog movies for each new release in the feed, without a refit."""
    data = Dataset(spark, data_dir)
    releases_df = get_new_releases(data.table("movie_feed"), data.movies)
    return ContentModel.fit(data.movies).similar_to(releases_df, n)


def taste_clusters(
    spark: SparkSession, data_dir: str, n_clusters: int = N_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Cluster users into audience segments by genre profile."""
    data = Dataset(spark, data_dir)
    model = ContentModel.fit(data.movies)
    return cluster_user_profiles(model, model.profiles(data.prepared), n_clusters, seed)
