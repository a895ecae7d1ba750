"""Clean the raw ratings log into the rows used for model training.

A rating is *valid* if it has both ids and a value within the rating scale. A user's *first* rating
of a movie is the valid one with the lowest id. *Prepared* ratings are the first ratings whose user
and movie both meet a minimum rating count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnan, lit, min_by, when

from matinee.concurrency import run_concurrently
from matinee.functions.numeric import is_finite, is_valid_rating
from matinee.operators.joins import attach
from matinee.operators.staging import Staged, materialize, stage

PAIR_KEYS = ["user_id", "movie_id"]
MIN_RATINGS = 5


def has_both_ids() -> Column:
    """Return a predicate that is true when both ``user_id`` and ``movie_id`` are non-null."""
    return col("user_id").isNotNull() & col("movie_id").isNotNull()


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the valid rows of a ratings table or stream. The filter is pushed down to Parquet."""
    return ratings.where(has_both_ids() & is_valid_rating(col("rating")))


def rejection_reason() -> Column:
    """Return the first validation check that a rating fails, or null if it is valid."""
    rating = col("rating")
    return (
        when(col("user_id").isNull(), "missing_user")
        .when(col("movie_id").isNull(), "missing_movie")
        .when(rating.isNull() | isnan(rating), "missing_rating")
        .when(~is_valid_rating(rating), "out_of_range")
    )


def get_invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the distinct invalid rows with all their columns, a ``reason`` and ``n_copies``."""
    return (
        ratings.withColumn("reason", rejection_reason())
        .where(col("reason").isNotNull())
        .groupBy(*ratings.columns, "reason")
        .agg(F.count("*").alias("n_copies"))
    )


def first_ratings(ratings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each pair's first valid ``rating``, plus any extra aggregates over its valid rows."""
    return (
        filter_valid_ratings(ratings)
        .groupBy(*PAIR_KEYS)
        .agg(min_by("rating", "rating_id").alias("rating"), *extra_aggs)
    )


def get_first_scores(logged_scores: DataFrame) -> DataFrame:
    """Return the first finite ``score`` that each scorer logged for each user-movie pair."""
    return (
        logged_scores.where(has_both_ids() & is_finite(col("score")))
        .groupBy("scorer", *PAIR_KEYS)
        .agg(min_by("score", "score_id").alias("score"))
    )


def drop_sparse(
    ratings: DataFrame,
    min_user_ratings: int = MIN_RATINGS,
    min_movie_ratings: int = MIN_RATINGS,
    weight: str | None = None,
) -> DataFrame:
    """Keep the rows whose user and movie both meet their minimum rating count.

    Adds ``user_count`` and ``movie_count``, which are computed once, before any row is dropped.
    ``weight`` names a column holding the number of ratings that each row represents. ``ratings`` is
    read three times, so it should be materialized.
    """
    count = F.sum(weight) if weight else F.count("*")

    def stage_frequent_ids(entity: str, min_count: int) -> Staged:
        counts = ratings.groupBy(f"{entity}_id").agg(count.alias(f"{entity}_count"))
        return stage(counts.where(col(f"{entity}_count") >= min_count))

    users, movies = run_concurrently(
        ratings.sparkSession,
        lambda: stage_frequent_ids("user", min_user_ratings),
        lambda: stage_frequent_ids("movie", min_movie_ratings),
    )
    # Join movies first: this bounds the rows per user and leaves the result partitioned by user.
    return (
        attach(ratings, movies, "movie_id")
        .join(users.for_join(), "user_id")
        .select(*ratings.columns, "user_count", "movie_count")
    )


def filter_k_core(
    ratings: DataFrame,
    min_user_ratings: int = MIN_RATINGS,
    min_movie_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Return the largest subset in which every user and movie meets its minimum, with both counts.

    Dropping a movie can push a user below the minimum and vice versa, for any number of iterations.
    Few rows are dropped after the first pass, so the remaining rows are counted once and then only
    scanned: each iteration subtracts the rows dropped so far from those counts, until convergence.
    """
    pruned = drop_sparse(
        materialize(ratings, columnar=True), min_user_ratings, min_movie_ratings
    )
    counted = materialize(
        drop_sparse(pruned.select(*ratings.columns), 1, 1), columnar=True
    )
    is_sparse = (col("user_count") < min_user_ratings) | (
        col("movie_count") < min_movie_ratings
    )
    current, n_dropped = counted, 0
    while (
        dropped := stage(current.where(is_sparse).select(*PAIR_KEYS), columnar=True)
    ).n_rows > n_dropped:
        current, n_dropped = counted, dropped.n_rows
        for entity in ("movie", "user"):
            dropped_counts = dropped.frame.groupBy(f"{entity}_id").count()
            remaining = col(f"{entity}_count") - coalesce("count", lit(0))
            current = attach(current, dropped_counts, f"{entity}_id", "left")
            current = current.withColumn(f"{entity}_count", remaining).select(
                *counted.columns
            )
    return current.where(~is_sparse)
