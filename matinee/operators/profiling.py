"""Summary statistics for ratings and the movie catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    least,
    lit,
    sequence,
    stddev_samp,
    try_divide,
    when,
)

from matinee.functions.genres import split_genre_tags
from matinee.operators.ranking import take_first_n
from matinee.operators.staging import materialize, stage


def matrix_shape_aggs() -> list[Column]:
    """Return the ``n_ratings``, ``n_users``, ``n_movies`` and ``density`` aggregates.

    Assumes one row per user-movie pair.
    """
    n_users = count_distinct("user_id")
    n_movies = count_distinct("movie_id")
    return [
        count("*").alias("n_ratings"),
        n_users.alias("n_users"),
        n_movies.alias("n_movies"),
        try_divide(count("*"), n_users.cast("double") * n_movies).alias("density"),
    ]


def summarize(ratings: DataFrame) -> DataFrame:
    """Return one row with counts, rating mean and standard deviation, density and sparsity."""
    return ratings.agg(
        *matrix_shape_aggs(),
        F.round(avg("rating"), 3).alias("avg_rating"),
        F.round(stddev_samp("rating"), 3).alias("rating_std"),
    ).select(
        "n_ratings",
        "n_users",
        "n_movies",
        "avg_rating",
        "rating_std",
        "density",
        (1 - col("density")).alias("sparsity"),
    )


def value_shares(ratings: DataFrame) -> DataFrame:
    """Return each distinct ``rating`` with its count (``n_ratings``) and ``share`` of the total."""
    counts = stage(
        ratings.groupBy("rating").agg(count("*").alias("n_ratings")),
        total=F.sum("n_ratings"),
    )
    return counts.frame.withColumn(
        "share", col("n_ratings") / (counts.totals["total"] or 1)
    )


def activity_histogram(ratings: DataFrame, n_bins: int) -> DataFrame:
    """Return equal-width histograms of ratings per user and per movie, labeled by ``kind``.

    The bins span the minimum to the maximum count, or one unit if those are equal. Bins include
    their lower edge only, except the last, which includes both edges.
    """

    def count_frequencies(kind: str) -> DataFrame:
        counts = ratings.groupBy(f"{kind}_id").agg(count("*").alias("n"))
        return counts.groupBy(lit(kind).alias("kind"), "n").agg(
            count("*").alias("members")
        )

    frequencies = materialize(
        count_frequencies("user").unionByName(count_frequencies("movie"))
    )
    count_ranges = frequencies.groupBy("kind").agg(
        F.min("n").alias("low"), F.max("n").alias("high")
    )
    is_constant = col("low") == col("high")
    exact_bin_index = expr(f"{n_bins} * (n - low) DIV (high - low)")
    bin_index = when(is_constant, n_bins // 2).otherwise(exact_bin_index)
    bin_counts = (
        frequencies.join(broadcast(count_ranges), "kind")
        .groupBy("kind", least(bin_index, lit(n_bins - 1)).cast("int").alias("bin"))
        .agg(F.sum("members").alias("n_members"))
    )
    start = when(is_constant, col("low") - 0.5).otherwise(col("low"))
    span = when(is_constant, 1).otherwise(col("high") - col("low"))
    return (
        count_ranges.withColumn("bin", explode(sequence(lit(0), lit(n_bins - 1))))
        .join(bin_counts, ["kind", "bin"], "left")
        .select(
            "kind",
            "bin",
            (start + col("bin") * span / n_bins).alias("bin_low"),
            (start + (col("bin") + 1) * span / n_bins).alias("bin_high"),
            coalesce("n_members", lit(0)).alias("n_members"),
        )
    )


def top_genre_tags(movies: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most frequent genre tags, without normalization, and their ``rank``."""
    counts = (
        movies.select(explode(split_genre_tags(col("genres"))).alias("genre"))
        .groupBy("genre")
        .agg(count("*").alias("n_occurrences"))
    )
    return take_first_n(counts, [-col("n_occurrences"), "genre"], n, "rank")
