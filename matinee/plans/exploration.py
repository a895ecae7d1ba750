"""Exploratory data analysis jobs that produce summary statistics and chart data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    lower,
    nullif,
    percentile_approx,
    trim,
    when,
    xxhash64,
)

from matinee.functions.genres import tokenize_genres
from matinee.operators.catalog import with_titles
from matinee.operators.cleaning import (
    MIN_RATINGS,
    PAIR_KEYS,
    first_ratings,
    filter_valid_ratings,
)
from matinee.operators.evaluation import RELEVANCE_THRESHOLD
from matinee.operators.joins import attach
from matinee.operators.matrix import sample_dense_submatrix
from matinee.operators.profiling import (
    activity_histogram,
    top_genre_tags,
    summarize,
    value_shares,
)
from matinee.operators.ranking import add_row_numbers
from matinee.operators.staging import materialize
from matinee.plans.dataset import Dataset
from matinee.sources.store import Store
from matinee.sources.tables import read_table

N_BINS = 40
N_TOP_GENRES = 12
CORNER_USERS, CORNER_MOVIES = 40, 60
PREVIEW_ROWS = 10

# With 2^14 HyperLogLog registers, distinct counts have a standard error below 1%.
_SKETCH_BITS = 14


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the prepared ratings by value."""
    return value_shares(Dataset(spark, data_dir).prepared)


def activity_histograms(
    spark: SparkSession, data_dir: str, n_bins: int = N_BINS
) -> DataFrame:
    """Compute equal-width histograms of prepared rating counts per user and per movie."""
    return activity_histogram(Dataset(spark, data_dir).prepared, n_bins)


def top_genres(spark: SparkSession, data_dir: str, n: int = N_TOP_GENRES) -> DataFrame:
    """Return the catalog's most frequent genre tags, without normalizing them."""
    return top_genre_tags(read_table(spark, data_dir, "movies"), n)


def matrix_corner(
    spark: SparkSession,
    data_dir: str,
    n_users: int = CORNER_USERS,
    n_movies: int = CORNER_MOVIES,
) -> DataFrame:
    """Return the zero-filled rating submatrix of the first users and movies, for a heat map."""
    return sample_dense_submatrix(Dataset(spark, data_dir).prepared, n_users, n_movies)


def user_activity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by their number of prepared ratings, breaking ties by ascending user id."""
    user_stats = (
        Dataset(spark, data_dir)
        .prepared.groupBy("user_id")
        .agg(count("*").alias("n_ratings"), avg("rating").alias("mean_rating"))
    )
    return add_row_numbers(user_stats, [desc("n_ratings"), "user_id"], "rank", start=1)


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating count, mean, like count and a sparsity flag per catalog or rated movie."""
    data = Dataset(spark, data_dir)
    ratings = first_ratings(data.ratings).select("movie_id", "rating")
    stats = (
        ratings.unionByName(data.movies.select("movie_id"), allowMissingColumns=True)
        .groupBy("movie_id")
        .agg(
            count("rating").alias("n_ratings"),
            avg("rating").alias("mean_rating"),
            count_if(col("rating") >= RELEVANCE_THRESHOLD).alias("n_liked"),
            (count("rating") < MIN_RATINGS).alias("is_sparse"),
        )
    )
    return with_titles(stats, data.movies).select(
        "movie_id", "title", *stats.columns[1:]
    )


def user_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prepared ratings, with titles, of every user who requested recommendations."""
    data = Dataset(spark, data_dir)
    requesters = data.table("rec_requests").select("user_id").distinct()
    return with_titles(
        data.prepared.join(requesters, "user_id", "left_semi"), data.movies
    )


def genre_taste_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by occupation, age decade and genre.

    A missing occupation or genre defaults to ``unknown``, and a missing or out-of-range age to -1.
    """
    data = Dataset(spark, data_dir)
    terms = array_distinct(tokenize_genres(col("genres"))).alias("terms")
    default_terms = array(lit("unknown"))
    user_genre_totals = (
        attach(data.prepared, data.movies.select("movie_id", terms), "movie_id", "left")
        .select(
            "user_id", "rating", explode(coalesce("terms", default_terms)).alias("term")
        )
        .groupBy("user_id", "term")
        .agg(count("*").alias("n"), F.sum("rating").alias("stars"))
    )
    age = col("age")
    occupation = coalesce(nullif(lower(trim("occupation")), lit("")), lit("unknown"))
    age_decade = when(age.between(1, 119), age - age % 10).otherwise(-1)
    return (
        user_genre_totals.join(data.table("viewers"), "user_id", "left")
        .withColumns({"occupation": occupation, "age_decade": age_decade})
        .groupBy("occupation", "age_decade", "term")
        .agg(
            F.sum("n").alias("n_ratings"),
            count("*").alias("n_users"),
            (F.sum("stars") / F.sum("n")).alias("mean_rating"),
        )
    )


def dataset_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the valid ratings by month and overall in one pass, using fixed-size sketches."""

    def approx_distinct(column: Column | str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, _SKETCH_BITS))

    month = coalesce(
        date_format(col("rated_at").cast("date"), "yyyy-MM"), lit("unknown")
    )
    return (
        filter_valid_ratings(read_table(spark, data_dir, "ratings"))
        .withColumn("period", month)
        .rollup("period")
        .agg(
            count("*").alias("n_rows"),
            approx_distinct("user_id").alias("approx_users"),
            approx_distinct("movie_id").alias("approx_movies"),
            approx_distinct(xxhash64(*PAIR_KEYS)).alias("approx_pairs"),
            percentile_approx("rating", 0.5, accuracy=2000).alias("approx_median"),
        )
        .where(col("n_rows") > 0)
        .fillna({"period": "all"})
    )


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write table previews and chart data, and return a one-row summary of the dataset."""
    data = Dataset(spark, data_dir)
    prepared = materialize(data.prepared, columnar=True)
    count_cols = [
        lit(n).cast("bigint").alias(name) for name, n in data.table_counts().items()
    ]
    store = Store.for_job(spark, output_dir, "exploration_report").publish(
        {
            "summary": summarize(prepared).select(*count_cols, "*"),
            "quarantine": data.quarantine,
            "ratings_preview": prepared.orderBy(*PAIR_KEYS).limit(PREVIEW_ROWS),
            "movies_preview": data.movies.orderBy("movie_id").limit(PREVIEW_ROWS),
            "rating_distribution": value_shares(prepared),
            "activity_histograms": activity_histogram(prepared, N_BINS),
            "top_genres": top_genre_tags(data.movies, N_TOP_GENRES),
            "matrix_corner": sample_dense_submatrix(
                prepared, CORNER_USERS, CORNER_MOVIES
            ),
        }
    )
    return store.latest("summary")
