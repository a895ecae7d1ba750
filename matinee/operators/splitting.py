"""Deterministic train/test splits and samples.

Rows are selected by a hash of the seed and their ids, so results don't depend on partitioning, row
order or task retries.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, desc, expr, row_number, substring

from matinee.functions.numeric import seeded_sort_key
from matinee.operators.cleaning import PAIR_KEYS
from matinee.operators.ranking import take_first_n, add_row_numbers
from matinee.operators.staging import stage

TEST_SHARE = 0.2
SEED = 42


def split_by_user(
    ratings: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Flag exactly ``ceil(rows * test_share)`` rows as ``is_test``, stratified by user.

    Uses the largest remainder method: each user's quota is rounded down, and the leftover rows go
    to the users with the largest remainders. ``ratings`` has one row per user and movie, so the
    catalog size bounds each user's window partition.
    """
    if not 0 < test_share < 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}.")
    user_counts = stage(ratings.groupBy("user_id").count(), n_ratings=F.sum("count"))
    n_rows = user_counts.totals["n_ratings"] or 1
    n_test = math.ceil(n_rows * Fraction(str(test_share)))
    # Use DECIMAL because the product of two row counts can overflow 64 bits.
    quota_numerator = f"CAST(count AS DECIMAL(18, 0)) * {n_test}BD"
    base_quotas = stage(
        user_counts.frame.select(
            "user_id",
            expr(f"({quota_numerator}) DIV {n_rows}BD AS whole"),
            expr(f"CAST(({quota_numerator}) % {n_rows}BD AS BIGINT) AS remainder"),
            seeded_sort_key(str(seed), "user_id").alias("lot"),
        ),
        given=F.sum("whole"),
    )
    gets_extra_row = col("place") < n_test - (base_quotas.totals["given"] or 0)
    quotas = add_row_numbers(
        base_quotas.frame, [desc("remainder"), "lot"], "place"
    ).select("user_id", (col("whole") + gets_extra_row.cast("int")).alias("quota"))
    user_window = Window.partitionBy("user_id").orderBy(
        seeded_sort_key(str(seed), *PAIR_KEYS)
    )
    return (
        ratings.withColumn("draw", row_number().over(user_window))
        .join(quotas, "user_id")
        .select(*ratings.columns, (col("draw") <= col("quota")).alias("is_test"))
    )


def assign_movie_fold(n_folds: int, seed: int = SEED) -> Column:
    """Assign movies to folds by a hash of ``movie_id``, consistently across tables and runs."""
    if n_folds < 2:
        raise ValueError(f"n_folds must be at least 2, not {n_folds}.")
    hash_prefix = substring(seeded_sort_key(f"movie:{seed}", "movie_id"), 1, 8)
    return (conv(hash_prefix, 16, 10).cast("bigint") % n_folds).cast("int")


def sample_pairs(ratings: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Return a uniform sample of rows, numbered by ``draw_no``.

    A smaller sample is a prefix of a larger one. Hashes are uniform, so the sampled rows fall in a
    small, predictable part of the hash range. Only that part is sorted, after checking that it
    contains enough rows.
    """
    hash_key = seeded_sort_key(f"pair:{seed}", *PAIR_KEYS)
    pool = stage(ratings)
    oversample_size = 2 * size + 50
    if oversample_size < pool.n_rows:
        prefiltered = stage(
            pool.frame.where(
                hash_key < f"{16**32 * oversample_size // pool.n_rows:032x}"
            )
        )
        pool = prefiltered if prefiltered.n_rows >= size else pool
    return take_first_n(pool.frame, [hash_key], size, "draw_no")


def sample_users(users: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Return a uniform sample of a table with one row per user, numbered by ``draw_no``."""
    return take_first_n(
        users, [seeded_sort_key(f"user:{seed}", "user_id")], size, "draw_no"
    )
