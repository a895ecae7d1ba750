"""Baseline rating model with jointly fitted user and movie biases."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from matinee.operators.cleaning import PAIR_KEYS
from matinee.operators.joins import attach
from matinee.operators.matrix import RatingMatrix
from matinee.operators.staging import Staged, held_by, stage

SHRINKAGE = 10.0
MAX_ITERATIONS = 500


@dataclass(frozen=True)
class BiasModel:
    """Models a rating as the global mean plus a ``user_offset`` and a ``movie_offset``."""

    users: DataFrame
    movies: Staged
    global_mean: float

    @classmethod
    def fit(
        cls, matrix: RatingMatrix, shrinkage: float = SHRINKAGE, tolerance: float = 1e-8
    ) -> "BiasModel":
        """Fit the biases by least squares with an L2 penalty of ``shrinkage``.

        Given the movie biases, each user's bias follows from their own ratings. That leaves a
        linear system over the movies only, which conjugate gradient solves in about a dozen passes
        over the ratings; alternating between users and movies would take several times as many.
        """
        if shrinkage <= 0:
            raise ValueError(f"shrinkage must be positive, not {shrinkage}.")
        global_mean = matrix.global_mean or 0.0
        centered = matrix.cells.select(
            *PAIR_KEYS, (col("rating") - global_mean).alias("excess")
        )
        with held_by(centered, "user_id", matrix.n_cells) as by_user:
            movies = stage(_solve_movie_biases(by_user, shrinkage, tolerance))
        user_bias = F.sum(col("excess") - col("movie_offset")) / (
            count("*") + shrinkage
        )
        users = (
            attach(centered, movies, "movie_id")
            .groupBy("user_id")
            .agg(count("*").alias("n_rated"), user_bias.alias("user_offset"))
        )
        return cls(users, movies, global_mean)

    def with_baseline(self, pairs: DataFrame) -> DataFrame:
        """Add the unclipped ``baseline`` rating, and ``is_cold`` where either bias is unknown."""
        user_bias = col("user_offset")
        movie_bias = col("movie_offset")
        baseline = (
            self.global_mean
            + coalesce(user_bias, lit(0.0))
            + coalesce(movie_bias, lit(0.0))
        )
        with_users = pairs.join(self.users, "user_id", "left")
        return attach(with_users, self.movies, "movie_id", "left").select(
            *pairs.columns,
            baseline.alias("baseline"),
            (user_bias + movie_bias).isNull().alias("is_cold"),
        )


def _solve_movie_biases(
    ratings: DataFrame, shrinkage: float, tolerance: float
) -> DataFrame:
    """Solve for movie biases by Chronopoulos-Gear conjugate gradient.

    The diagonal preconditioner is each movie's rater count plus ``shrinkage``.
    """
    user_window = Window.partitionBy("user_id")

    def sum_residuals_by_movie(df: DataFrame, value: Column, name: str) -> DataFrame:
        """Sum ``value`` per movie after subtracting the part that user biases would explain."""
        user_bias = F.sum(value).over(user_window) / (
            count("*").over(user_window) + shrinkage
        )
        return (
            df.select("movie_id", (value - user_bias).alias(name))
            .groupBy("movie_id")
            .agg(count("*").alias("n_raters"), F.sum(name).alias(name))
        )

    zeros = dict.fromkeys(["movie_offset", "direction", "direction_image"], lit(0.0))
    preconditioned = col("residual") / (col("n_raters") + shrinkage)
    matvec = col("coupling") + shrinkage * preconditioned
    state = sum_residuals_by_movie(ratings, col("excess"), "residual").withColumns(
        zeros
    )
    prev_gamma, prev_alpha = math.inf, 1.0
    for _ in range(MAX_ITERATIONS):
        metrics = {
            "worst": F.max(F.abs(preconditioned)),
            "misfit": F.sum(col("residual") * preconditioned),
        }
        current = stage(state, columnar=True, **metrics)
        if (current.totals["worst"] or 0.0) <= tolerance:
            return current.frame.select("movie_id", "n_raters", "movie_offset")
        couplings = sum_residuals_by_movie(
            attach(ratings, current, "movie_id"), preconditioned, "coupling"
        )
        with_couplings = stage(
            couplings.drop("n_raters").join(current.for_join(), "movie_id"),
            curvature=F.sum(matvec * preconditioned),
        )
        gamma = current.totals["misfit"]
        beta = gamma / prev_gamma
        alpha = gamma / (with_couplings.totals["curvature"] - beta * gamma / prev_alpha)
        direction = preconditioned + beta * col("direction")
        direction_matvec = matvec + beta * col("direction_image")
        state = with_couplings.frame.select(
            "movie_id",
            "n_raters",
            (col("residual") - alpha * direction_matvec).alias("residual"),
            (col("movie_offset") + alpha * direction).alias("movie_offset"),
            direction.alias("direction"),
            direction_matvec.alias("direction_image"),
        )
        prev_gamma, prev_alpha = gamma, alpha
    raise RuntimeError(f"The offsets did not converge in {MAX_ITERATIONS} iterations.")
