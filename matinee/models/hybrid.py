"""Hybrid recommender: a weighted blend of the neighbor, factor and content models.

The models cover each other's weaknesses, but their scores are on different scales. Each model's
scores are therefore min-max scaled to [0, 1] over the user's candidates before blending.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    coalesce,
    col,
    forall,
    lit,
    struct,
    transform,
    when,
)

from matinee.concurrency import locked_cached_property, run_concurrently
from matinee.functions.numeric import is_finite
from matinee.functions.vectors import total
from matinee.models import DEFAULT_TOP_N, N_FACTORS, N_NEIGHBORS
from matinee.models.blend_search import BlendIndex
from matinee.models.content import ContentModel
from matinee.models.factors import FactorModel
from matinee.models.item_neighbors import ItemNeighbors
from matinee.operators.cleaning import PAIR_KEYS
from matinee.operators.fusion import normalize_weights
from matinee.operators.joins import attach, semi_join
from matinee.operators.matrix import RatingMatrix
from matinee.operators.staging import materialize, stage
from matinee.sources.store import Store

# Only a user's top-ranked catalog movies get a content score; all others score 0. The rank cutoff is
# the candidate count plus CONTENT_MARGIN for recommendations, and EXPLANATION_DEPTH for explanations.
CONTENT_MARGIN = 50
EXPLANATION_DEPTH = 500
NOT_FOUND_MESSAGE = "user_id or movie_id not found"


class Weights(NamedTuple):
    """Blend weights of the neighbor, factor and content models. They may have any positive sum."""

    cf: float
    mf: float
    cb: float

    @classmethod
    def shares(cls, weights: Sequence[float]) -> "Weights":
        """Validate three weights and normalize them to sum to 1."""
        return cls(*normalize_weights(weights))


DEFAULT_WEIGHTS = Weights(cf=0.3, mf=0.5, cb=0.2)


@dataclass(frozen=True)
class Hybrid:
    """The three fitted models, plus the content model's user profiles in ``tastes``."""

    neighbors: ItemNeighbors
    factors: FactorModel
    content: ContentModel
    tastes: DataFrame

    @classmethod
    def fit(
        cls,
        matrix: RatingMatrix,
        movies: DataFrame,
        n_factors: int = N_FACTORS,
        n_neighbors: int = N_NEIGHBORS,
        taste_ratings: DataFrame | None = None,
    ) -> "Hybrid":
        """Fit all three models. User profiles use ``taste_ratings``, or else the matrix's ratings."""

        def fit_content() -> tuple[ContentModel, DataFrame]:
            content = ContentModel.fit(movies)
            ratings = matrix.cells if taste_ratings is None else taste_ratings
            return content, materialize(content.profiles(ratings))

        neighbors, factors, (content, profiles) = run_concurrently(
            matrix.spark,
            lambda: ItemNeighbors.fit(matrix, n_neighbors),
            lambda: FactorModel.fit(matrix, n_factors),
            fit_content,
        )
        return cls(neighbors, factors, content, profiles)

    @staticmethod
    def is_saved(store: Store) -> bool:
        """Return whether the store contains a saved hybrid model."""
        return store.location("movie_neighbors") is not None

    @classmethod
    def load(cls, store: Store, n_neighbors: int = N_NEIGHBORS) -> "Hybrid":
        """Load the hybrid model from its latest committed ``tables``, without refitting."""
        store = store.snapshot()
        neighbors, vocabulary, vectors = (
            stage(store.latest(name))
            for name in ("movie_neighbors", "genre_vocabulary", "genre_vectors")
        )
        return cls(
            ItemNeighbors(RatingMatrix.load(store), neighbors, n_neighbors, "default"),
            FactorModel.load(store),
            ContentModel(vocabulary, vectors),
            store.latest("taste_profiles"),
        )

    @property
    def matrix(self) -> RatingMatrix:
        """The rating matrix that the models were fitted on."""
        return self.neighbors.matrix

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables to publish for all three models and their training ratings."""
        return {
            **self.factors.tables(),
            **self.matrix.tables(),
            "movie_neighbors": self.neighbors.movies.frame,
            "genre_vocabulary": self.content.vocabulary.frame,
            "genre_vectors": self.content.movies.frame,
            "taste_profiles": self.tastes.sortWithinPartitions("user_id"),
        }

    def for_users(self, users: DataFrame) -> "Hybrid":
        """Return the model filtered to the given users, so that no others are read."""
        profiles = semi_join(self.tastes, users, ["user_id"])
        return replace(self, factors=self.factors.for_users(users), tastes=profiles)

    def recommend(
        self,
        histories: DataFrame,
        n: int = DEFAULT_TOP_N,
        exclude_seen: bool = True,
        weights: Sequence[float] = DEFAULT_WEIGHTS,
    ) -> DataFrame:
        """Return each user's top ``n`` movies by blended score; ties go to the lower id."""
        return self.recommend_each(histories, [weights], n, exclude_seen).drop(
            "weighting"
        )

    def recommend_each(
        self,
        histories: DataFrame,
        weight_sets: Sequence[Sequence[float]],
        n: int = DEFAULT_TOP_N,
        exclude_seen: bool = True,
    ) -> DataFrame:
        """Score once and recommend for each weight set, indexed from 0 in ``weighting``."""
        normalized_weights = [
            weight for weights in weight_sets for weight in Weights.shares(weights)
        ]
        options = {
            "list_size": n,
            "exclude_seen": exclude_seen,
            "shares": normalized_weights,
        }
        queries = histories.withColumns(
            {name: lit(value) for name, value in options.items()}
        )
        return self._lists(queries, "user_id")

    def serve(self, requests: DataFrame) -> DataFrame:
        """Serve requests, each with its own ``list_size``, ``exclude_seen`` and ``weights``.

        Null options take the defaults. A rejected request gets one row with rank 0 and the reason
        as its ``status``. Requests that differ only in ``list_size`` are scored once.
        """
        filled_requests = _with_defaults(requests)
        histories = stage(self.matrix.histories_of(requests))
        status = _request_status(self.matrix.movies.n_rows).alias("status")
        validated = materialize(
            attach(filled_requests, histories, "user_id", "left").select(
                *filled_requests.columns, status
            )
        )
        valid_requests = validated.where(col("status") == "ok")
        query_keys = ["user_id", "exclude_seen", "given"]
        queries = stage(
            valid_requests.groupBy(*query_keys).agg(
                F.min("request_id").alias("ask_id"), F.max("list_size").alias("longest")
            )
        )
        # Dividing by 4 is exact in floating point, and keeps the sum of three huge weights finite.
        scaled_weights = transform("given", lambda weight: weight / 4)
        normalized_weights = transform(
            scaled_weights, lambda weight: weight / total(scaled_weights)
        )
        weighted = queries.frame.withColumns(
            {"shares": normalized_weights, "list_size": col("longest")}
        )
        top_n = self._lists(attach(weighted, histories, "user_id"), "ask_id")
        responses = attach(attach(valid_requests, queries, query_keys), top_n, "ask_id")
        rejected_requests = validated.where(col("status") != "ok").withColumn(
            "rank", lit(0)
        )
        return (
            responses.where(col("rank") <= col("list_size"))
            .unionByName(rejected_requests, allowMissingColumns=True)
            .select("request_id", "rank", "user_id", "status", "movie_id", "score")
        )

    def explain(
        self, pairs: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS
    ) -> DataFrame:
        """Add the three models' unscaled scores and their ``weights``, or an ``error``."""
        normalized_weights = struct(*map(lit, Weights.shares(weights)))
        neighbor_scores, content_scores = run_concurrently(
            self.matrix.spark,
            lambda: self.neighbors.predict(pairs),
            lambda: self.content.cosines(pairs, self.tastes, EXPLANATION_DEPTH),
        )
        scores = (
            neighbor_scores.withColumnRenamed("predicted", "cf")
            .join(
                self.factors.predict(pairs).withColumnRenamed("predicted", "mf"),
                PAIR_KEYS,
            )
            .join(content_scores, PAIR_KEYS, "left")
            .select(
                *PAIR_KEYS,
                F.round("cf", 3).alias("cf_score"),
                F.round("mf", 3).alias("mf_score"),
                F.round(coalesce("cosine", lit(0.0)), 3).alias("cb_score"),
                normalized_weights.cast(
                    "struct<cf: double, mf: double, cb: double>"
                ).alias("weights"),
            )
        )
        error = when(col("cf_score").isNull(), NOT_FOUND_MESSAGE).alias("error")
        explained = attach(pairs, scores, PAIR_KEYS, "left")
        return explained.select(
            *pairs.columns, *scores.columns[len(PAIR_KEYS) :], error
        )

    @locked_cached_property
    def _search(self) -> BlendIndex:
        return BlendIndex(self.neighbors, self.factors, self.content)

    def _lists(self, queries: DataFrame, key: str) -> DataFrame:
        """Rank movies for histories with ``list_size``, ``exclude_seen`` and ``shares`` triples."""
        excluded = when(col("exclude_seen"), col("movie_ids"))
        n_candidates = self.matrix.movies.n_rows - coalesce(
            array_size(excluded), lit(0)
        )
        cutoff_rank = (n_candidates + CONTENT_MARGIN).cast("bigint")
        enriched_queries = (
            queries.withColumns({"excluded": excluded, "depth": cutoff_rank})
            .join(
                self.factors.users.withColumnRenamed("user_mean", "factor_mean"),
                "user_id",
            )
            .join(self.tastes, "user_id", "left")
        )
        return self._search.lists(enriched_queries, key)


def _with_defaults(requests: DataFrame) -> DataFrame:
    """Fill null options with defaults, pack the weights into the array ``given``, and deduplicate."""
    defaults = DEFAULT_WEIGHTS._asdict().items()
    weights = [
        coalesce(col("weights")[name], lit(default)) for name, default in defaults
    ]
    return requests.select(
        "request_id",
        "user_id",
        coalesce("list_size", lit(DEFAULT_TOP_N)).alias("list_size"),
        coalesce("exclude_seen", lit(True)).alias("exclude_seen"),
        array(*weights).alias("given"),
    ).distinct()


def _request_status(n_movies: int) -> Column:
    is_valid = (
        (col("list_size") >= 1)
        & forall("given", lambda weight: (weight >= 0) & is_finite(weight))
        & (array_max("given") > 0)
    )
    return (
        when(col("n_rated").isNull(), "unknown_user")
        .when(~is_valid, "bad_request")
        .when(col("exclude_seen") & (col("n_rated") == n_movies), "no_candidates")
        .otherwise("ok")
    )
