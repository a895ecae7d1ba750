"""Rating preprocessing jobs: deduplication, filtering, indexing, splitting and sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from matinee.concurrency import run_concurrently
from matinee.functions.times import to_epoch_seconds
from matinee.operators.cleaning import (
    MIN_RATINGS,
    PAIR_KEYS,
    filter_k_core,
    drop_sparse,
    first_ratings,
    filter_valid_ratings,
)
from matinee.operators.evaluation import RELEVANCE_THRESHOLD
from matinee.operators.joins import attach
from matinee.operators.matrix import index_ids
from matinee.operators.profiling import matrix_shape_aggs
from matinee.operators.ranking import add_row_numbers
from matinee.operators.splitting import SEED, TEST_SHARE, sample_pairs, sample_users
from matinee.operators.staging import materialize, stage
from matinee.plans.dataset import Dataset, stack
from matinee.sources.store import Store
from matinee.sources.tables import read_table, create_small_df


def ratings_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the first valid rating per user and movie, with a count of submissions."""
    return first_ratings(
        read_table(spark, data_dir, "ratings"),
        F.min("rating_id").alias("rating_id"),
        to_epoch_seconds(min_by("rated_at", "rating_id")).alias("rated_epoch"),
        count_distinct("rating_id").alias("n_submissions"),
    ).select(*PAIR_KEYS, "rating_id", "rating", "rated_epoch", "n_submissions")


def ratings_sparse_filter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_user_ratings: int = MIN_RATINGS,
    min_movie_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Drop users and movies with too few ratings in one pass, and report the resulting shape."""
    filtered_df = Dataset(spark, data_dir, min_user_ratings, min_movie_ratings).counted
    report = {"report.json": filtered_df.agg(*matrix_shape_aggs())}
    Store.for_job(spark, output_dir, "ratings_sparse_filter").publish(report)
    return filtered_df


def ratings_k_core(
    spark: SparkSession,
    data_dir: str,
    min_user_ratings: int = MIN_RATINGS,
    min_movie_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Apply k-core filtering, iterating until every user and movie meets its minimum count."""
    ratings_df = first_ratings(read_table(spark, data_dir, "ratings"))
    return filter_k_core(ratings_df, min_user_ratings, min_movie_ratings)


def id_index_maps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign contiguous zero-based indices to the prepared users and movies, and write both maps.

    Indices follow id order, so the output files are sorted for lookups in either direction.
    """
    prepared_df = Dataset(spark, data_dir).prepared
    kinds = ("user", "movie")
    store = Store.for_job(spark, output_dir, "id_index_maps").publish(
        {f"{kind}_index": index_ids(prepared_df, f"{kind}_id", "idx") for kind in kinds}
    )
    index_maps = [
        (kind, store.latest(f"{kind}_index").toDF("raw_id", "idx")) for kind in kinds
    ]
    return stack("kind", index_maps)


def rating_matrix_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_user_ratings: int = MIN_RATINGS,
    min_movie_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Build the indexed sparse matrix from the raw log, summing repeated user-movie ratings.

    Writes the matrix, both id maps, the quarantined ratings, and a shape and density report.
    """
    dataset = Dataset(spark, data_dir)
    rating_sums_df = (
        filter_valid_ratings(dataset.ratings)
        .select("rating_id", *PAIR_KEYS, "rating")
        .distinct()
        .groupBy(*PAIR_KEYS)
        .agg(F.sum("rating").alias("cell"), count("*").alias("n_ratings"))
    )
    min_counts = min_user_ratings, min_movie_ratings
    filtered_df = drop_sparse(
        materialize(rating_sums_df, columnar=True), *min_counts, weight="n_ratings"
    )
    cells = stage(filtered_df.select(*rating_sums_df.columns), columnar=True)
    user_index, movie_index = run_concurrently(
        spark,
        lambda: stage(index_ids(cells.frame, "user_id", "user_idx")),
        lambda: stage(index_ids(cells.frame, "movie_id", "item_idx")),
    )
    matrix_df = attach(cells.frame, movie_index, "movie_id").join(
        user_index.for_join(), "user_id"
    )
    shape = {
        "n_users": user_index.n_rows,
        "n_movies": movie_index.n_rows,
        "n_cells": cells.n_rows,
        "density": (
            cells.n_rows / (user_index.n_rows * movie_index.n_rows)
            if cells.n_rows
            else None
        ),
    }
    shape_schema = "n_users bigint, n_movies bigint, n_cells bigint, density double"
    store = Store.for_job(spark, output_dir, "rating_matrix_build").publish(
        {
            "matrix": matrix_df.select(
                *PAIR_KEYS, "user_idx", "item_idx", "cell", "n_ratings"
            ),
            "user_index": user_index.frame,
            "movie_index": movie_index.frame,
            "quarantine": dataset.quarantine,
            "report.json": create_small_df(spark, [shape], shape_schema),
        }
    )
    return store.latest("matrix")


def ratings_mean_centered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract each user's mean from their prepared ratings to remove user bias."""
    matrix = Dataset(spark, data_dir).matrix
    global_mean = lit(matrix.global_mean).cast("double").alias("global_mean")
    return matrix.cells.select(
        *PAIR_KEYS, "rating", "user_mean", global_mean, "centered"
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Split the prepared ratings into train and test sets, stratified by user, and write both."""
    is_test = col("is_test")
    staged_split = stage(
        Dataset(spark, data_dir).split(test_share, seed),
        columnar=True,
        n_train=count_if(~is_test),
        n_test=count_if(is_test),
    )
    Store.for_job(spark, output_dir, "train_test_split").publish(
        {
            "train": staged_split.frame.where(~is_test).drop("is_test"),
            "test": staged_split.frame.where(is_test).drop("is_test"),
            "report.json": create_small_df(
                spark, [staged_split.totals], "n_train bigint, n_test bigint"
            ),
        }
    )
    return staged_split.frame


def train_matrix_rows(
    spark: SparkSession, data_dir: str, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Return each user's training ratings as a sparse row, indexed over both train and test."""
    split_df = materialize(
        Dataset(spark, data_dir).split(test_share, seed), columnar=True
    )
    movie_index = stage(index_ids(split_df, "movie_id", "item_idx"))
    train_cell = when(~col("is_test"), struct("item_idx", "rating"))
    user_rows_df = (
        attach(split_df, movie_index, "movie_id")
        .groupBy("user_id")
        .agg(sort_array(collect_list(train_cell)).alias("cells"))
    )
    return add_row_numbers(user_rows_df, ["user_id"], "user_idx").select(
        "user_id",
        "user_idx",
        lit(movie_index.n_rows).cast("bigint").alias("n_items"),
        col("cells.item_idx").alias("item_idxs"),
        col("cells.rating").alias("train_ratings"),
    )


def holdout_pair_sample(
    spark: SparkSession, data_dir: str, sample_size: int = 5000, seed: int = SEED
) -> DataFrame:
    """Return a deterministic sample of test ratings for a quick estimate of rating error."""
    test_df = Dataset(spark, data_dir).split().where("is_test").drop("is_test")
    return sample_pairs(test_df, sample_size, seed)


def holdout_user_sample(
    spark: SparkSession,
    data_dir: str,
    sample_size: int = 100,
    seed: int = SEED,
    relevant_from: float = RELEVANCE_THRESHOLD,
) -> DataFrame:
    """Deterministically sample test users and their relevant test movies for ranking evaluation."""
    relevant_movie_id = when(col("rating") >= relevant_from, col("movie_id"))
    test_users_df = (
        Dataset(spark, data_dir)
        .split()
        .where("is_test")
        .groupBy("user_id")
        .agg(
            count("*").alias("n_test"),
            sort_array(collect_list(relevant_movie_id)).alias("relevant_movie_ids"),
        )
    )
    return sample_users(test_users_df, sample_size, seed)
