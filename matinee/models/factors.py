"""Latent factor model: a truncated SVD of the mean-centered rating matrix."""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    hypot,
    lit,
    nullif,
    percentile_approx,
    when,
    xxhash64,
)

from matinee.functions.numeric import (
    EPSILON,
    HIGHEST_PREDICTION,
    LOWEST_PREDICTION,
    clip_prediction,
)
from matinee.functions.vectors import dot, norm, sparse_vector, weighted_sum
from matinee.models import DEFAULT_TOP_N, N_FACTORS
from matinee.operators.arrays import to_matrix, to_vector_array, flat, locate_ids
from matinee.operators.cleaning import PAIR_KEYS
from matinee.operators.cooccurrence import movies_per_block
from matinee.operators.joins import attach, semi_join
from matinee.operators.linalg import project_onto_principal_components, truncated_svd
from matinee.operators.matrix import RatingMatrix
from matinee.operators.nearest import find_nearest_vectors
from matinee.operators.ranking import add_row_numbers
from matinee.operators.splitting import sample_users
from matinee.operators.staging import Staged, materialize, stage
from matinee.operators.tiles import CandidateBlocks, Scorer, top_n_with_shortlist
from matinee.sources.store import Commit, Store
from matinee.sources.tables import create_small_df

# Sentinel score for seen movies that pad a short list; lower than any real prediction.
_PADDING_SCORE = LOWEST_PREDICTION - 1
# The solver makes hundreds of passes, so partitions must be large enough to amortize task overhead.
_CELLS_PER_PARTITION = 1_000_000


@dataclass(frozen=True)
class FactorModel:
    """Predicts a rating as the user's mean plus the dot product of the factor vectors, clipped.

    ``movies`` holds the leading right singular vectors as ``factors``. ``users`` holds each user's
    row projected onto them as ``factors``, with ``user_mean``. ``energy`` is the matrix's sum of
    squares. ``n_factors`` is the requested number of factors; a small matrix yields fewer.
    """

    users: DataFrame
    movies: Staged
    singular_values: tuple[float, ...]
    global_mean: float | None
    energy: float
    n_factors: int

    @classmethod
    def fit(cls, matrix: RatingMatrix, n_factors: int = N_FACTORS) -> "FactorModel":
        """Fit up to ``n_factors`` factors. Users without ratings fall back to the global mean."""
        singular_values, movies = decompose(matrix, n_factors)
        users = project_users(matrix.rows, movies, len(singular_values)).withColumn(
            "user_mean", coalesce("user_mean", lit(matrix.global_mean))
        )
        summary = singular_values, matrix.global_mean, matrix.energy, n_factors
        return cls(materialize(users), movies, *summary)

    @staticmethod
    def is_saved(store: Store) -> bool:
        """Return whether the store contains a saved model."""
        return store.location("factor_summary") is not None

    @staticmethod
    def version(store: Store) -> str:
        """Return the saved model's version identifier, which changes with every refit."""
        return "model-" + store.location("factor_summary").rpartition("=")[2]

    @staticmethod
    def require_factors(store: Store, n_factors: int | None) -> None:
        """Raise ``ValueError`` if ``n_factors`` is given and differs from the saved model's."""
        if (
            n_factors is not None
            and n_factors != store.latest("factor_summary").first().n_factors
        ):
            raise ValueError(
                f"The model in {store.path} was not fitted for {n_factors} factors."
            )

    @classmethod
    def load(cls, store: Store | Commit) -> "FactorModel":
        """Load the latest model from a store or an in-progress commit."""
        store = store.snapshot() if isinstance(store, Store) else store
        summary = store.latest("factor_summary").first()
        return cls(
            store.latest("user_factors"),
            stage(store.latest("movie_factors")),
            tuple(summary.singular_values),
            summary.global_mean,
            summary.energy,
            summary.n_factors,
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables that ``load`` reads, to be published in a single commit."""
        summary = {
            "singular_values": self.singular_values,
            "global_mean": self.global_mean,
            "energy": self.energy,
            "n_factors": self.n_factors,
        }
        schema = "singular_values array<double>, global_mean double, energy double, n_factors int"
        return {
            "user_factors": self.users.sortWithinPartitions("user_id"),
            "movie_factors": self.movies.frame,
            "factor_summary": create_small_df(
                self.users.sparkSession, [summary], schema
            ),
        }

    def fingerprint(self) -> tuple:
        """Return a checksum of the model's values that is independent of row order."""
        rows = self.users.unionByName(self.movies.frame, allowMissingColumns=True)
        row_hash = xxhash64("user_id", "user_mean", "movie_id", "factors").cast(
            "decimal(38, 0)"
        )
        digest = rows.agg(count("*"), F.sum(row_hash)).first()
        return (*digest, self.singular_values, self.global_mean, self.energy)

    @property
    def rank(self) -> int:
        """The number of factors."""
        return len(self.singular_values)

    def spectrum(self) -> DataFrame:
        """Return each ``component`` with its ``singular_value`` and cumulative ``energy_share``."""
        cumulative_energy = np.cumsum(np.square(self.singular_values)).tolist()
        rows = [
            {
                "component": component,
                "singular_value": value,
                "energy_share": energy / self.energy if self.energy else None,
            }
            for component, (value, energy) in enumerate(
                zip(self.singular_values, cumulative_energy), start=1
            )
        ]
        schema = "component int, singular_value double, energy_share double"
        return create_small_df(self.users.sparkSession, rows, schema)

    def for_users(self, users: DataFrame) -> "FactorModel":
        """Return the model filtered to the given users, so that no others are read."""
        return replace(self, users=semi_join(self.users, users, ["user_id"]))

    def with_factors(self, pairs: DataFrame) -> DataFrame:
        """Join pairs with the columns that ``score`` reads, dropping unknown users and movies."""
        users = self.users.withColumnRenamed("factors", "user_factors")
        return attach(pairs.join(users, "user_id"), self.movies, "movie_id")

    @staticmethod
    def score(n_factors: Column | None = None) -> Column:
        """Return the prediction for a ``with_factors`` row, optionally from the first factors only."""
        user_factors = col("user_factors")
        movie_factors = col("factors")
        if n_factors is not None:
            user_factors = F.slice(user_factors, 1, n_factors)
            movie_factors = F.slice(movie_factors, 1, n_factors)
        return clip_prediction(col("user_mean") + dot(user_factors, movie_factors))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Return ``predicted`` for each distinct pair whose user and movie are in the model."""
        joined = self.with_factors(pairs.select(*PAIR_KEYS).distinct())
        return joined.select(*PAIR_KEYS, self.score().alias("predicted"))

    def recommend(
        self,
        histories: DataFrame,
        n: Column | int = DEFAULT_TOP_N,
        exclude_seen: Column | bool = True,
        pad_with_seen: bool = False,
        key: str = "user_id",
    ) -> DataFrame:
        """Return the ``n`` highest-scoring movies for each ``key``; ties go to the higher id.

        ``n`` and ``exclude_seen`` may be columns of ``histories``. With ``pad_with_seen``, short
        lists are padded with excluded movies, which get a null score.

        A score exceeds the user's mean by at most the product of the two factor norms. In a large
        catalog, the long tail of low-norm movies is therefore only scored for users whose top
        ``n`` it could still enter.
        """
        queries = self._queries(histories, n, exclude_seen, key)
        scorer = _make_scorer(pad_with_seen)
        head_fraction = movies_per_block(histories.sparkSession) / max(
            self.movies.n_rows, 1
        )
        if head_fraction > 1 / 2:
            blocks = CandidateBlocks.of(self.movies, "movie_id")
            top_n = blocks.top(queries, key, scorer, "list_size", high_ids_first=True)
        else:
            min_norm = _norm_quantile(self.movies.frame, 1 - head_fraction)
            tail_upper_bound = clip_prediction(
                col("user_mean") + norm("factors") * min_norm
            )
            is_final = col("score") > tail_upper_bound + 2 * EPSILON
            top_n = self._head_first(min_norm, queries, key, scorer, is_final)
        return top_n.withColumn("score", nullif("score", lit(_PADDING_SCORE)))

    def recommend_approximately(
        self,
        histories: DataFrame,
        n: int = DEFAULT_TOP_N,
        recall: float = 0.97,
        sample_size: int = 1000,
    ) -> DataFrame:
        """Approximate ``recommend`` by pruning the long tail for all users.

        The norm threshold is calibrated on the exact results of ``sample_size`` random users to
        meet the target ``recall``. Only users whose list would be short get an exact search.
        """
        nonzero_users = self.users.where(norm("factors") >= EPSILON).select("user_id")
        sampled = histories.join(
            sample_users(nonzero_users, sample_size), "user_id", "left_semi"
        )
        exact_top_n = attach(self.recommend(sampled, n), self.movies, "movie_id")
        queries = self._queries(histories, n, exclude_seen=True, key="user_id")
        min_norm = _norm_quantile(exact_top_n, 1 - recall)
        scorer = _make_scorer(pad_with_seen=False)
        return self._head_first(
            min_norm, queries, "user_id", scorer, is_final=lit(True)
        )

    def similar_movies(
        self, n: int = DEFAULT_TOP_N, movie_ids: DataFrame | None = None
    ) -> DataFrame:
        """Return the ``n`` nearest neighbors in factor space for all movies, or for ``movie_ids``."""
        movies = self.movies.frame
        return find_nearest_vectors(
            movies, "movie_id", "factors", "similar_movie_id", n, movie_ids
        )

    def fold_in(self, new_ratings: RatingMatrix) -> "FactorModel":
        """Return a model for new users, projected onto the same movie factors without refitting.

        Users whose ratings of the model's movies all equal their mean carry no preference signal
        and are dropped.
        """
        known_cells = attach(new_ratings.cells, self.movies, "movie_id", "left_semi")
        users = project_users(
            known_cells.where(col("centered") != 0), self.movies, self.rank
        )
        return replace(self, users=users)

    def user_projection(self) -> DataFrame:
        """Project the user factors onto their first two principal components, for visualization."""
        point = project_onto_principal_components(self.users, "factors", self.rank, 2)
        return (
            self.users.withColumn("point", point)
            .withColumns({"pc1": col("point")[0], "pc2": col("point")[1]})
            .select(
                "user_id",
                "pc1",
                "pc2",
                hypot("pc1", "pc2").alias("radius"),
                "user_mean",
            )
        )

    def _queries(
        self,
        histories: DataFrame,
        n: Column | int,
        exclude_seen: Column | bool,
        key: str,
    ) -> DataFrame:
        return histories.select(
            *dict.fromkeys([key, "user_id"]),
            lit(n).alias("list_size"),
            when(lit(exclude_seen), col("movie_ids")).alias("excluded"),
        ).join(self.users, "user_id")

    def _head_first(
        self,
        min_norm: float,
        queries: DataFrame,
        key: str,
        scorer: Scorer,
        is_final: Column,
    ) -> DataFrame:
        head = CandidateBlocks.of(
            self.movies.frame.where(norm("factors") >= min_norm), "movie_id"
        )
        catalog = CandidateBlocks.of(self.movies, "movie_id")
        return top_n_with_shortlist(
            head, catalog, queries, key, scorer, is_final, high_ids_first=True
        )


def decompose(matrix: RatingMatrix, n_factors: int) -> tuple[tuple[float, ...], Staged]:
    """Compute a truncated SVD and return the leading singular values and the movie factors.

    The number of factors is always less than the matrix's smaller dimension. The solver holds
    about three values per movie and factor on a single node, regardless of the number of users.
    Factors beyond the matrix's rank, and those of movies with an all-zero column, are zero.
    """
    if n_factors < 1:
        raise ValueError(f"n_factors must be at least 1, not {n_factors}.")
    rank = max(matrix.smaller_side(at_most=n_factors + 1) - 1, 0)
    movie_ids = matrix.movies.frame.select("movie_id")
    if not rank or not matrix.energy:
        return (0.0,) * rank, stage(movie_ids.withColumn("factors", _zeros(rank)))
    nonzero_movies = matrix.movies.frame.where(col("centered_norm") > 0).select(
        "movie_id"
    )
    column_index = stage(add_row_numbers(nonzero_movies, ["movie_id"], "column"))
    rows = (
        attach(matrix.cells.where(col("centered") != 0), column_index, "movie_id")
        .repartition(math.ceil(matrix.n_cells / _CELLS_PER_PARTITION), "user_id")
        .groupBy("user_id")
        .agg(
            sparse_vector(column_index.n_rows, col("column"), col("centered")).alias(
                "row"
            )
        )
    )
    singular_values, right_vectors = truncated_svd(
        rows.select("row"), column_index.n_rows, rank
    )
    padding = (0, rank - len(singular_values))
    factors = to_vector_array(np.pad(right_vectors, ((0, 0), padding)))
    factor_table = pa.table(
        {"column": np.arange(column_index.n_rows), "factors": factors}
    )
    factors_by_id = column_index.frame.join(
        matrix.spark.createDataFrame(factor_table), "column"
    )
    movies = movie_ids.join(factors_by_id, "movie_id", "left").select(
        "movie_id", coalesce("factors", _zeros(rank)).alias("factors")
    )
    return tuple(np.pad(singular_values, padding).tolist()), stage(movies)


def project_users(cells: DataFrame, movies: DataFrame | Staged, rank: int) -> DataFrame:
    """Multiply each user's centered row by the movie factors; return ``user_mean`` and ``factors``."""
    factors = weighted_sum("factors", "centered", rank).alias("factors")
    return (
        attach(cells, movies, "movie_id", "left")
        .groupBy("user_id")
        .agg(F.max("user_mean").alias("user_mean"), factors)
    )


def project_movies(cells: DataFrame, users: DataFrame, rank: int) -> DataFrame:
    """Multiply each movie's centered column by the user factors; return it as ``factors``."""
    return (
        cells.select(*PAIR_KEYS, "centered")
        .join(users, "user_id")
        .groupBy("movie_id")
        .agg(weighted_sum("factors", "centered", rank).alias("factors"))
    )


def factor_scores(
    user_factors: pa.ListArray, user_means: pa.Array, movie_factors: np.ndarray
) -> np.ndarray:
    """Compute the clipped score matrix for a batch of users and a block of movies, on an executor."""
    scores = to_matrix(user_factors) @ movie_factors.T
    scores += flat(user_means.fill_null(0.0))[:, None]
    return np.clip(scores, LOWEST_PREDICTION, HIGHEST_PREDICTION, out=scores)


def _make_scorer(pad_with_seen: bool) -> Scorer:
    def scorer(movie_batch: pa.RecordBatch):
        movie_ids = flat(movie_batch["movie_id"])
        movie_factors = to_matrix(movie_batch["factors"])

        def score(user_batch: pa.RecordBatch) -> np.ndarray:
            scores = factor_scores(
                user_batch["factors"], user_batch["user_mean"], movie_factors
            )
            scores[locate_ids(movie_ids, user_batch["excluded"])] = (
                _PADDING_SCORE if pad_with_seen else np.nan
            )
            return scores

        return score

    return scorer


def _norm_quantile(df: DataFrame, quantile: float) -> float:
    return df.agg(percentile_approx(norm("factors"), quantile)).first()[0] or 0.0


def _zeros(size: int) -> Column:
    return array_repeat(lit(0.0), size)
