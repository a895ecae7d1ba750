"""Matrix factorization of the observed ratings by alternating least squares (ALS).

With the user factors fixed, a movie's factors solve a small linear system that is a sum over its
raters, and vice versa. Spark aggregates those sums map-side, so a popular movie produces one vector
like any other and, unlike in MLlib's ALS, no task ever holds all of its raters.

The ratings stay partitioned by user. A single pass solves for a task's users and sums their
contributions to their movies' normal equations, so the user factors are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bitwise_not,
    coalesce,
    col,
    greatest,
    lit,
    transform,
    xxhash64,
)

from matinee.functions.numeric import TIE_SCALE, clip_prediction, score_sort_key
from matinee.functions.vectors import dot, norm, scaled
from matinee.models import DEFAULT_TOP_N
from matinee.models.biases import BiasModel
from matinee.operators.angles import InnerProductBounds
from matinee.operators.arrays import (
    to_matrix,
    to_vector_array,
    flat,
    locate_ids,
    find_run_starts,
    rebatch_by_key,
)
from matinee.operators.cleaning import PAIR_KEYS
from matinee.operators.joins import attach
from matinee.operators.linalg import inner_products
from matinee.operators.matrix import RatingMatrix
from matinee.operators.pruning import pruned_top_n
from matinee.operators.splitting import SEED
from matinee.operators.staging import Staged, held_by, materialize, stage
from matinee.sources.tables import create_small_df

_TINY_NORM = 1e-150
# Number of ratings a task processes per batch.
_CHUNK_CELLS = 1 << 16


@dataclass(frozen=True)
class AlsConfig:
    """ALS settings. Each of the ``n_iterations`` solves for all users and then for all movies.

    A vector's L2 penalty is ``regularization`` times its number of ratings. Setting ``confidence``
    enables implicit feedback: unobserved entries count as zeros, and observed entries are weighted
    by ``1 + confidence``.
    """

    # A typical user has a dozen ratings, which support only a few factors.
    n_factors: int = 8
    regularization: float = 0.2
    n_iterations: int = 8
    confidence: float | None = None

    def factorize(self, ratings: DataFrame) -> tuple[DataFrame, Staged]:
        """Return user and movie ``factors`` whose dot products approximate the ``value`` column."""
        if min(self.n_factors, self.n_iterations) < 1 or self.regularization <= 0:
            raise ValueError(
                "Factors, iterations and regularization must all be positive."
            )
        staged = stage(ratings.select(*PAIR_KEYS, "value"), columnar=True)
        hashes = [
            xxhash64(lit(SEED), lit(i), "movie_id") for i in range(self.n_factors)
        ]
        noise = array(*hashes).cast("array<double>")
        initial = scaled(noise, 1 / norm(noise))
        movies = stage(
            staged.frame.select("movie_id").distinct().withColumn("factors", initial)
        )
        with held_by(staged.frame, "user_id", staged.n_rows) as partitioned:
            for _ in range(self.n_iterations):
                joined = attach(partitioned, movies, "movie_id")
                by_user = joined if movies.is_small else joined.repartition("user_id")
                solver_args = by_user.sortWithinPartitions(
                    "user_id"
                ), self._of_all_cells(movies)
                movies = self._movie_factors(*solver_args)
            return materialize(self._user_factors(*solver_args)), movies

    def _of_all_cells(self, movies: Staged) -> np.ndarray | None:
        """Return the Gram matrix of the movie factors, or None for explicit feedback."""
        if self.confidence is None:
            return None
        factors = col("factors")
        return inner_products(
            movies.frame, factors, factors, (self.n_factors, self.n_factors)
        )

    def _user_factors(
        self, ratings: DataFrame, movie_gram: np.ndarray | None
    ) -> DataFrame:
        """Solve for user ``factors`` from ratings grouped by user and joined to movie factors."""

        def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in rebatch_by_key(batches, "user_id", _CHUNK_CELLS):
                user_ids, factors, _ = self._solve_users(chunk, movie_gram)
                yield pa.record_batch(
                    {"user_id": user_ids, "factors": to_vector_array(factors)}
                )

        return ratings.mapInArrow(solve, "user_id bigint, factors array<double>")

    def _movie_factors(
        self, ratings: DataFrame, movie_gram: np.ndarray | None
    ) -> Staged:
        """Solve for movie ``factors``, given the ``_user_factors`` for the same arguments."""
        k, user_gram = self.n_factors, None

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in rebatch_by_key(batches, "user_id", _CHUNK_CELLS):
                _, users, n_rated = self._solve_users(chunk, movie_gram)
                order = np.argsort(flat(chunk["movie_id"]), kind="stable")
                movie_ids, values = (
                    flat(chunk[name])[order] for name in ("movie_id", "value")
                )
                ids, sums, counts = _build_normal_equations(
                    movie_ids, users.repeat(n_rated, 0)[order], values
                )
                # An extra row with a null id carries this chunk's part of the user Gram matrix.
                partial_gram = np.pad(users.T @ users, ((0, 0), (0, 1))).ravel()
                yield pa.record_batch(
                    {
                        "movie_id": pa.array([*ids.tolist(), None], pa.int64()),
                        "sums": to_vector_array(np.vstack([sums, partial_gram])),
                        "count": np.append(counts, 0),
                    }
                )

        total = vector_to_array(Summarizer.sum(array_to_vector(col("sums"))))
        equations = (
            ratings.mapInArrow(
                compute_partial_sums,
                "movie_id bigint, sums array<double>, count bigint",
            )
            .groupBy("movie_id")
            .agg(total.alias("sums"), F.sum("count").alias("count"))
        )
        if self.confidence is not None:
            equations = materialize(equations)
            for row in equations.where(col("movie_id").isNull()).collect():
                user_gram = np.reshape(row.sums, (k, k + 1))[:, :k]

        @arrow_udf("array<double>")
        def solve_udf(sums: pa.Array, counts: pa.Array) -> pa.Array:
            return to_vector_array(
                self._solve(to_matrix(sums), flat(counts), user_gram)
            )

        per_movie = equations.dropna(subset="movie_id")
        return stage(
            per_movie.select("movie_id", solve_udf("sums", "count").alias("factors"))
        )

    def _solve_users(
        self, ratings: pa.RecordBatch, movie_gram: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ids, factors and rating counts of a batch of users. Runs on executors."""
        arrays = (
            flat(ratings["user_id"]),
            to_matrix(ratings["factors"]),
            flat(ratings["value"]),
        )
        user_ids, sums, counts = _build_normal_equations(*arrays)
        return user_ids, self._solve(sums, counts, movie_gram), counts

    def _solve(
        self, sums: np.ndarray, counts: np.ndarray, gram: np.ndarray | None
    ) -> np.ndarray:
        """Solve the systems from ``_build_normal_equations`` for factors. Runs on executors."""
        k, confidence = self.n_factors, self.confidence
        lhs, rhs = np.split(sums.reshape(-1, k, k + 1), [k], axis=2)
        if confidence is not None:
            lhs = gram + confidence * lhs
            rhs = (1 + confidence) * rhs
        penalty = self.regularization * counts[:, None, None] * np.eye(k)
        return np.linalg.solve(lhs + penalty, rhs)[:, :, 0]


def _build_normal_equations(
    keys: np.ndarray, factors: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the key, flattened normal equations and row count for each run of equal keys.

    Runs of equal length share one batched matrix product, so no per-row outer products are stored.
    """
    starts = find_run_starts(keys)
    k = factors.shape[1]
    counts = np.diff(starts, append=len(keys))
    augmented = np.column_stack([factors, values])
    sums = np.empty((len(starts), k, k + 1))
    by_count = np.argsort(counts)
    for runs in np.split(by_count, find_run_starts(counts[by_count])[1:]):
        stacked = augmented.take(
            starts[runs, None] + np.arange(counts[runs[0]]), axis=0
        )
        sums[runs] = stacked[:, :, :k].mT @ stacked
    return keys[starts], sums.reshape(len(starts), -1), counts


ON_RATINGS = AlsConfig()
ON_ACTIVITY = AlsConfig(regularization=1.0, confidence=10.0)


def predict_explicit(
    matrix: RatingMatrix, pairs: DataFrame, config: AlsConfig = ON_RATINGS
) -> DataFrame:
    """Add ``predicted`` and ``is_cold``, using biases plus factors fitted to their residuals.

    A pair whose user or movie has no ratings is a cold start and uses only the known biases.
    """
    biases = BiasModel.fit(matrix, tolerance=1e-2)
    scored = biases.with_baseline(pairs)
    interaction = lit(0.0)
    if matrix.n_cells:
        residual = col("rating") - col("baseline")
        residuals = biases.with_baseline(matrix.cells).withColumn("value", residual)
        users, movies = config.factorize(residuals)
        with_users = scored.join(
            users.toDF("user_id", "user_factors"), "user_id", "left"
        )
        scored = attach(with_users, movies, "movie_id", "left")
        interaction = coalesce(dot("user_factors", "factors"), interaction)
    predicted = clip_prediction(col("baseline") + interaction)
    return scored.select(*pairs.columns, predicted.alias("predicted"), "is_cold")


def recommend_implicit(
    matrix: RatingMatrix, n: int = DEFAULT_TOP_N, config: AlsConfig = ON_ACTIVITY
) -> DataFrame:
    """Return the ``n`` unrated movies each user is most likely to watch, ignoring rating values."""
    if not matrix.n_cells:
        schema = "user_id bigint, rank int, movie_id bigint, score double"
        return create_small_df(matrix.rows.sparkSession, [], schema)
    users, movies = config.factorize(matrix.cells.withColumn("value", lit(1.0)))
    top_n = top_unrated_movies(matrix.histories.join(users, "user_id"), movies.frame, n)
    return top_n.withColumn("score", score_sort_key(col("score")) / TIE_SCALE)


def top_unrated_movies(users: DataFrame, movies: DataFrame, n: int) -> DataFrame:
    """Return each user's top ``n`` movies by ``factors`` dot product, excluding ``movie_ids``.

    Movies whose factor direction or norm rules them out are pruned without being scored. Ties go
    to the lower id; the search prefers the higher one, so it is given the ids' bitwise complements.
    """

    def make_scorer(cell: pa.RecordBatch):
        codes = flat(cell["code"])
        factors = to_matrix(cell["vector"])

        def score(batch: pa.RecordBatch) -> np.ndarray:
            scores = to_matrix(batch["vector"]) @ factors.T
            scores[locate_ids(codes, batch["rated"])] = np.nan
            return scores

        return score

    factor_norm = greatest(norm("factors"), lit(_TINY_NORM))
    vector_cols = col("factors").alias("vector"), factor_norm.alias("norm")
    rated = transform("movie_ids", lambda movie_id: bitwise_not(movie_id)).alias(
        "rated"
    )
    candidates = movies.select(bitwise_not("movie_id").alias("code"), *vector_cols)
    queries = users.select("user_id", rated, *vector_cols)
    top_n = pruned_top_n(
        candidates, "code", queries, "user_id", make_scorer, InnerProductBounds(), n
    )
    return top_n.select(
        "user_id", "rank", bitwise_not("code").alias("movie_id"), "score"
    )
