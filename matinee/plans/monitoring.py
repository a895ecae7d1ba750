"""Jobs that evaluate the logged predictions and served recommendations of external systems."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, explode, lit, try_divide

from matinee.functions.metrics import MEAN_METRIC_NAMES, error_metrics
from matinee.operators.cleaning import PAIR_KEYS, first_ratings, get_first_scores
from matinee.operators.evaluation import (
    DEFAULT_CUTOFF,
    RELEVANCE_THRESHOLD,
    compute_ranking_metrics,
    average_metrics,
    popularity_bias,
    get_relevant_pairs,
)
from matinee.operators.ranking import first_per_group
from matinee.operators.staging import materialize
from matinee.plans.dataset import Dataset


def rating_error_by_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and MAE of each scorer's logged predictions against the actual ratings."""
    dataset = Dataset(spark, data_dir)
    return (
        get_first_scores(dataset.table("logged_scores"))
        .join(first_ratings(dataset.ratings), PAIR_KEYS, "left")
        .groupBy("scorer")
        .agg(count("*").alias("n_scored"), *error_metrics("score"))
        .select("scorer", "n_scored", "n_evaluated", "rmse", "mae")
    )


def list_ranking_metrics(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_CUTOFF,
    relevant_from: float = RELEVANCE_THRESHOLD,
) -> DataFrame:
    """Compute precision, recall, F1, NDCG and average precision at ``k`` for each served list."""
    dataset = Dataset(spark, data_dir)
    lists_df = _read_served_lists(dataset)
    relevant_df = get_relevant_pairs(dataset.first_ratings, relevant_from)
    metrics_df = compute_ranking_metrics(
        lists_df, _read_list_entries(dataset, lists_df), relevant_df, ["list_id"], [k]
    )
    return metrics_df.select("list_id", "n_relevant", "n_hits", *MEAN_METRIC_NAMES)


def ranking_metrics_by_ranker(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[int] = (5, 10, 20),
    relevant_from: float = RELEVANCE_THRESHOLD,
) -> DataFrame:
    """Average each ranker's metrics over its latest list for each user with a relevant movie."""
    dataset = Dataset(spark, data_dir)
    served_df = dataset.table("served_lists")
    latest_df = materialize(
        first_per_group(
            served_df, ["ranker", "user_id"], [desc("served_at"), desc("list_id")]
        )
    )
    relevant_df = get_relevant_pairs(dataset.first_ratings, relevant_from)
    metrics_df = compute_ranking_metrics(
        latest_df,
        _read_list_entries(dataset, latest_df),
        relevant_df,
        ["list_id"],
        cutoffs,
    )
    groups_df = (
        latest_df.select("ranker")
        .distinct()
        .withColumn("k", explode(lit(list(cutoffs))))
    )
    return average_metrics(metrics_df.where(col("n_relevant") > 0), groups_df)


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ranker's catalog coverage and count its served movies not in the catalog."""
    dataset = Dataset(spark, data_dir)
    lists_df = _read_served_lists(dataset)
    catalog_df = dataset.movies.select("movie_id", lit(True).alias("is_listed"))
    movie_counts_df = (
        _read_list_entries(dataset, lists_df)
        .select("ranker", "movie_id")
        .distinct()
        .join(catalog_df, "movie_id", "left")
        .groupBy("ranker")
        .agg(
            count("*").alias("n_recommended"),
            count_if(col("is_listed").isNull()).alias("n_unlisted"),
        )
    )
    return (
        lists_df.groupBy("ranker")
        .agg(count("*").alias("n_lists"))
        .join(movie_counts_df, "ranker", "left")
        .fillna(0)
        .withColumn("catalog_size", lit(dataset.movies.count()).cast("bigint"))
        .withColumn("coverage", F.round(try_divide("n_recommended", "catalog_size"), 4))
    )


def list_popularity_bias(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Measure the popularity bias of each ranker's top ``k`` recommendations."""
    dataset = Dataset(spark, data_dir)
    entries_df = _read_list_entries(dataset, _read_served_lists(dataset)).where(
        col("rank").between(1, k)
    )
    return popularity_bias(entries_df, dataset.first_ratings, "ranker")


def _read_served_lists(dataset: Dataset) -> DataFrame:
    return (
        dataset.table("served_lists").select("list_id", "ranker", "user_id").distinct()
    )


def _read_list_entries(dataset: Dataset, lists_df: DataFrame) -> DataFrame:
    """Return the given lists' deduplicated non-empty slots, with ``slot`` renamed to ``rank``."""
    slots_df = (
        dataset.table("served_slots").where(col("movie_id").isNotNull()).distinct()
    )
    return slots_df.withColumnRenamed("slot", "rank").join(lists_df, "list_id")
