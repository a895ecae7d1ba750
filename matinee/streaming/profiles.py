"""Streaming jobs that incrementally update models between full refits."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matinee.functions.vectors import weighted_sum
from matinee.models.content import ContentModel, explode_vectors
from matinee.models.factors import FactorModel, project_movies, project_users
from matinee.operators.cleaning import PAIR_KEYS, filter_valid_ratings
from matinee.operators.linalg import (
    RELATIVE_TOLERANCE,
    descending_eigenpairs,
    inner_products,
    times,
)
from matinee.operators.matrix import RatingMatrix
from matinee.operators.staging import materialize
from matinee.plans.dataset import Dataset, stack
from matinee.plans.factors import get_or_fit_model
from matinee.sources.store import Commit, Store, Table
from matinee.sources.tables import read_table, stream_table
from matinee.streaming.runner import run_available_now
from matinee.streaming.state import track_history_changes

TASTE_PROFILES = Table(
    "taste_profiles",
    "user_id bigint, terms array<string>, weights array<double>",
    ("user_id",),
)
USER_SUMS = Table(
    "user_sums", "user_id bigint, user_mean double, factors array<double>", ("user_id",)
)
MOVIE_SUMS = Table(
    "movie_sums", "movie_id bigint, factors array<double>", ("movie_id",)
)


def stream_taste_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally maintain a genre taste profile for every user with at least one liked movie.

    Only the profiles of users whose first ratings changed are recomputed. If a late correction
    removes a user's only liked movie, their profile is deleted.
    """
    store = Store.for_job(spark, output_dir, "stream_taste_profiles")
    model = ContentModel.fit(read_table(spark, data_dir, "movies"))

    def update_profiles(histories_df: DataFrame, commit: Commit) -> None:
        before_df, after_df = _get_ratings_before_and_after(histories_df)
        profiles_df = materialize(model.profiles(after_df))
        deletes_df = (
            before_df.select("user_id")
            .distinct()
            .join(profiles_df, "user_id", "left_anti")
        )
        commit.upsert(TASTE_PROFILES, profiles_df, delete=deletes_df)

    ratings_df = filter_valid_ratings(
        stream_table(spark, data_dir, "ratings", files_per_batch)
    )
    run_available_now(
        track_history_changes(ratings_df, "rating_id"), store, update_profiles
    )
    return explode_vectors(store.read(TASTE_PROFILES), "user_id")


def stream_factor_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    model_dir: str | None = None,
    n_factors: int | None = None,
) -> DataFrame:
    """Maintain approximate factors for all users and movies, including new and sparse ones.

    The job starts from the factor model in ``model_dir``, which is fitted first if none is saved.
    It maintains two unnormalized sums: each user's rating row times the model's movie factors, and
    each movie's rating column times those user sums. Each micro-batch subtracts the previous
    contributions of the changed users only, then adds their new ones.

    The result is the SVD of the current ratings projected onto the span of the user sums. Its movie
    factors stay orthonormal as the data grows. On the training ratings it reproduces the model, and
    on later ratings it moves toward the result of a full refit.

    When a refitted model is saved to ``model_dir``, the next run picks it up: it starts new sums in
    a subfolder of ``output_dir`` named after that commit, and reprocesses all ratings.
    """
    root_dir = Store.for_job(spark, output_dir, "stream_factor_updates").path
    model_store = Store(spark, model_dir or f"{root_dir}/model")
    saved_model = get_or_fit_model(Dataset(spark, data_dir), model_store, n_factors)
    base_model = FactorModel.load(saved_model)
    store = Store(spark, f"{root_dir}/{FactorModel.version(saved_model)}")

    def update_sums(histories_df: DataFrame, commit: Commit) -> None:
        before, after = map(RatingMatrix, _get_ratings_before_and_after(histories_df))
        user_sums_df = materialize(
            project_users(after.cells, base_model.movies, base_model.rank)
        )
        increments_df = materialize(
            project_movies(after.cells, user_sums_df, base_model.rank)
        )
        signed_terms = [
            (1, increments_df),
            (1, store.lookup(MOVIE_SUMS, increments_df)),
        ]
        if before.n_cells:
            previous_sums_df = store.lookup(USER_SUMS, user_sums_df)
            signed_terms.append(
                (-1, project_movies(before.cells, previous_sums_df, base_model.rank))
            )
        factors = weighted_sum("factors", "sign", base_model.rank).alias("factors")
        commit.upsert(USER_SUMS, user_sums_df)
        commit.upsert(
            MOVIE_SUMS, stack("sign", signed_terms).groupBy("movie_id").agg(factors)
        )

    ratings_df = filter_valid_ratings(
        stream_table(spark, data_dir, "ratings", files_per_batch)
    )
    run_available_now(
        track_history_changes(ratings_df, "rating_id"), store, update_sums
    )
    user_sums_df = store.read(USER_SUMS)
    movie_sums_df = store.read(MOVIE_SUMS)
    user_transform, movie_transform = _orthonormal_transforms(
        materialize(movie_sums_df), base_model
    )
    factors_by_kind = [
        ("user", user_sums_df.select("user_id", times("factors", user_transform))),
        ("movie", movie_sums_df.select("movie_id", times("factors", movie_transform))),
    ]
    return stack(
        "kind",
        ((kind, df.toDF("entity_id", "factors")) for kind, df in factors_by_kind),
    )


def _get_ratings_before_and_after(
    histories_df: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return all first ratings of the users changed by a micro-batch, before and after it."""
    is_current = col("is_current")
    columns = [*PAIR_KEYS, "rating"]
    return histories_df.where(~is_current).select(*columns), histories_df.where(
        is_current
    ).select(*columns)


def _orthonormal_transforms(
    movie_sums_df: DataFrame, base_model: FactorModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rank-by-rank matrices that transform the user and movie sums into factors.

    With ratings A and the model's factors V, the sums are U = AV and Y = A'U. The projection of A
    onto the span of U is U (U'U)^-1 Y', and since U'U = V'Y, its SVD needs only the movie tables.
    """
    rank, sums = base_model.rank, col("factors")
    joined_df = base_model.movies.frame.toDF("movie_id", "fitted").join(
        movie_sums_df, "movie_id"
    )
    user_axes, user_norms = _principal_axes(
        inner_products(joined_df, col("fitted"), sums, (rank, rank))
    )
    whitening = user_axes / user_norms
    movie_gram = inner_products(movie_sums_df, sums, sums, (rank, rank))
    axes, singular_values = _principal_axes(whitening.T @ movie_gram @ whitening)
    transform = whitening @ axes
    padding = ((0, 0), (0, rank - len(singular_values)))
    return np.pad(transform * singular_values, padding), np.pad(
        transform / singular_values, padding
    )


def _principal_axes(products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute principal axes and singular values from a Gram matrix, dropping negligible ones."""
    eigenvalues, axes = descending_eigenpairs(products)
    singular_values = np.sqrt(np.maximum(eigenvalues, 0.0))
    is_above_tolerance = singular_values > RELATIVE_TOLERANCE * singular_values.max(
        initial=0.0
    )
    return axes[:, is_above_tolerance], singular_values[is_above_tolerance]
