"""Evaluate ranked recommendation lists against each user's relevant movies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    least,
    lit,
    log2,
    sort_array,
    try_divide,
)

from matinee.functions.metrics import ideal_dcg, ranking_metrics, mean_ranking_metrics
from matinee.operators.cleaning import MIN_RATINGS, PAIR_KEYS
from matinee.operators.joins import attach
from matinee.operators.matrix import RatingMatrix
from matinee.operators.ranking import add_row_numbers

RELEVANCE_THRESHOLD = 4.0
DEFAULT_CUTOFF = 10


def get_relevant_pairs(
    ratings: DataFrame, threshold: float = RELEVANCE_THRESHOLD
) -> DataFrame:
    """Return the user-movie pairs rated at least ``threshold``. Expects one input row per pair."""
    return ratings.where(col("rating") >= threshold).select(*PAIR_KEYS)


def compute_ranking_metrics(
    lists: DataFrame,
    recommendations: DataFrame,
    relevant: DataFrame,
    list_key: Sequence[str],
    cutoffs: Sequence[int],
) -> DataFrame:
    """Compute ``n_relevant``, ``n_hits`` and the ranking metrics for each list and cutoff ``k``.

    ``lists`` has one row per ``list_key``, including its ``user_id``. ``recommendations`` has those
    columns plus ``rank`` and ``movie_id``. An empty list scores zero on every metric.
    """
    if min(cutoffs) < 1:
        raise ValueError(f"Cutoffs must be at least 1: {tuple(cutoffs)}")
    hits = (
        recommendations.where(col("rank").between(1, max(cutoffs)))
        .join(relevant, PAIR_KEYS, "left_semi")
        .groupBy(*list_key)
        .agg(sort_array(collect_set("rank")).alias("hit_ranks"))
    )
    relevant_counts = relevant.groupBy("user_id").agg(count("*").alias("n_relevant"))
    hit_ranks = coalesce("hit_ranks", array().cast("array<int>"))
    return (
        attach(lists, relevant_counts, "user_id", "left")
        .join(hits, list(list_key), "left")
        .withColumn("n_relevant", coalesce("n_relevant", lit(0)))
        .withColumn("k", explode(lit(list(cutoffs))))
        .withColumns(ranking_metrics(hit_ranks, col("n_relevant"), col("k")))
        .drop("hit_ranks")
    )


def ranking_quality(
    recommendations: DataFrame, relevant: DataFrame, k: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Return one row of ranking metrics, averaged over the users with a relevant movie."""
    users = relevant.select("user_id").distinct()
    return compute_ranking_metrics(
        users, recommendations, relevant, ["user_id"], [k]
    ).agg(*mean_ranking_metrics())


def ranking_quality_by(
    recommendations: DataFrame,
    relevant: DataFrame,
    group_col: str,
    labels: Sequence,
    k: int = DEFAULT_CUTOFF,
) -> DataFrame:
    """Compute ``ranking_quality`` for each of ``labels``, the possible values of ``group_col``."""
    exploded_labels = explode(lit(list(labels))).alias(group_col)
    users = relevant.select("user_id").distinct().select("user_id", exploded_labels)
    metrics = compute_ranking_metrics(
        users, recommendations, relevant, [group_col, "user_id"], [k]
    )
    return average_metrics(
        metrics, recommendations.sparkSession.range(1).select(exploded_labels)
    )


def average_metrics(metrics: DataFrame, groups: DataFrame) -> DataFrame:
    """Average the metrics for each row of ``groups``; a group with no evaluated list gets nulls."""
    padded = metrics.unionByName(groups, allowMissingColumns=True)
    return padded.groupBy(*groups.columns).agg(*mean_ranking_metrics())


def coverage(
    recommendations: DataFrame, catalog_size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the distinct movie count (``n_recommended``) and its catalog share (``coverage``)."""
    counts = recommendations.groupBy(*by).agg(
        count_distinct("movie_id").alias("n_recommended")
    )
    return counts.withColumn("coverage", try_divide("n_recommended", lit(catalog_size)))


def popularity_bias(
    recommendations: DataFrame, ratings: DataFrame, by: str
) -> DataFrame:
    """Summarize the popularity (rating count) of the recommended movies for each value of ``by``.

    ``novelty`` is the mean self-information, in bits, of a random user having rated the movie.
    """
    n_users = ratings.select("user_id").distinct().count()
    rater_counts = ratings.groupBy("movie_id").agg(count("*").alias("n_raters"))
    recommendation_counts = recommendations.groupBy(by, "movie_id").agg(
        count("*").alias("times")
    )
    popularity = coalesce("n_raters", lit(0)).cast("double")

    def weighted_mean(value: Column) -> Column:
        return F.sum(col("times") * value) / F.sum("times")

    return (
        recommendation_counts.join(rater_counts, "movie_id", "left")
        .groupBy(by)
        .agg(
            F.sum("times").alias("n_slots"),
            weighted_mean(popularity).alias("mean_popularity"),
            weighted_mean(log2((n_users + 1) / (popularity + 1))).alias("novelty"),
            weighted_mean((popularity < MIN_RATINGS).cast("int")).alias("sparse_share"),
        )
    )


def popularity_baseline(
    matrix: RatingMatrix, relevant: DataFrame, k: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute ``ranking_quality`` for recommending the most popular movies each user hasn't rated.

    The full lists are never built: a relevant movie's rank is its global popularity rank minus the
    number of higher-ranked movies that the user has already rated.
    """
    ranked_movies = add_row_numbers(
        matrix.movies.frame, [desc("n_raters"), "movie_id"], "place", start=1
    )
    rated = matrix.cells.select(*PAIR_KEYS, lit(1).alias("rated"))
    pairs = rated.unionByName(relevant.withColumn("rated", lit(0)))
    n_rated_above = F.sum("rated").over(Window.partitionBy("user_id").orderBy("place"))
    recommendations = (
        attach(pairs, ranked_movies.select("movie_id", "place"), "movie_id")
        .withColumn("rank", col("place") - n_rated_above)
        .where(col("rated") == 0)
    )
    return ranking_quality(recommendations, relevant, k)


def random_baseline(
    matrix: RatingMatrix, relevant: DataFrame, k: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute the exact expected precision, recall and NDCG of ranking unrated movies at random."""
    n_relevant = col("count")
    n_candidates = matrix.movies.n_rows - col("n_rated")
    hit_probability = n_relevant / n_candidates
    list_length = least(n_candidates, lit(k))
    ndcg = (
        hit_probability * ideal_dcg(list_length) / ideal_dcg(least(n_relevant, lit(k)))
    )
    return (
        relevant.groupBy("user_id")
        .count()
        .join(matrix.users, "user_id")
        .agg(
            avg(hit_probability * list_length / k).alias("precision_at_k"),
            avg(list_length / n_candidates).alias("recall_at_k"),
            avg(ndcg).alias("ndcg_at_k"),
            count("*").alias("n_users_evaluated"),
        )
    )
