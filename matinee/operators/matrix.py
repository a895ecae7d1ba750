"""The sparse user-by-movie rating matrix, stored as a table with one row per observed cell."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
)

from matinee.concurrency import locked_cached_property
from matinee.functions.numeric import snap_to_zero
from matinee.operators.cleaning import PAIR_KEYS
from matinee.operators.cooccurrence import compute_column_products, with_blocks
from matinee.operators.joins import attach, semi_join
from matinee.operators.ranking import take_first_n, add_row_numbers
from matinee.operators.staging import Staged, materialize, stage
from matinee.sources.store import Store


class RatingMatrix:
    """Training ratings, with the summary statistics that several models share.

    ``ratings`` has one row per user and movie. If it has an ``is_test`` column, the flagged rows
    are held out: their user and movie belong to the matrix, but their cell stays empty.

    A single movie may account for any fraction of the cells, so a movie's raters are never collected
    into one row. A user has at most one cell per movie however many ratings they submit, so a user's
    row is bounded by the catalog size and doesn't grow with the log.
    """

    def __init__(self, ratings: DataFrame):
        rating = col("rating")
        is_test = col("is_test") if "is_test" in ratings.columns else lit(False)
        split_cols = when(~is_test, rating).alias("rating"), when(
            is_test, rating
        ).alias("held_out")
        staged = stage(
            ratings.select(*PAIR_KEYS, *split_cols)
            .withColumn("user_mean", avg(rating).over(Window.partitionBy("user_id")))
            .withColumn("centered", snap_to_zero(rating - col("user_mean"))),
            columnar=True,
            n_cells=count(rating),
            global_mean=avg(rating),
        )
        self._hold(staged.frame, **staged.totals)

    @classmethod
    def load(cls, store: Store) -> "RatingMatrix":
        """Load the matrix from its most recently committed ``tables``. The cells are read lazily."""
        matrix = cls.__new__(cls)
        movies = store.latest("fitted_movies")
        n_cells, rating_sum = movies.agg(F.sum("n_raters"), F.sum("stars")).first()
        global_mean = rating_sum / n_cells if n_cells else None
        matrix._hold(store.latest("fitted_cells"), n_cells or 0, global_mean)
        matrix.movies = _stage_movies(movies)
        return matrix

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables to publish with a model, so that serving doesn't need the raw ratings."""
        cells = self._stored.sortWithinPartitions("user_id")
        return {"fitted_cells": cells, "fitted_movies": self.movies.frame}

    def _hold(self, stored: DataFrame, n_cells: int, global_mean: float | None) -> None:
        self.spark, self._stored = stored.sparkSession, stored
        self.rows = stored.drop("held_out")
        self.held_out = stored.select(
            *PAIR_KEYS, col("held_out").alias("rating")
        ).dropna()
        self.n_cells, self.global_mean = n_cells, global_mean

    @property
    def cells(self) -> DataFrame:
        """The observed cells, with both ids, ``rating``, ``user_mean`` and ``centered``."""
        return self.rows.where(col("rating").isNotNull())

    @property
    def users(self) -> DataFrame:
        """Per-user ``n_rated`` and ``user_mean``. The mean is null for a user with no ratings."""
        return self.rows.groupBy("user_id").agg(*_user_summary_aggs())

    @locked_cached_property
    def movies(self) -> Staged:
        """Per-movie ``n_raters``, rating sum (``stars``) and L2 norms of raw and centred ratings."""
        rating = col("rating")
        centered = col("centered")
        return _stage_movies(
            self.rows.groupBy("movie_id").agg(
                count(rating).alias("n_raters"),
                F.sum(rating).alias("stars"),
                sqrt(F.sum(rating * rating)).alias("rating_norm"),
                sqrt(F.sum(centered * centered)).alias("centered_norm"),
            )
        )

    @property
    def energy(self) -> float:
        """The sum of squares of all centred ratings (the squared Frobenius norm)."""
        return self.movies.totals["energy"] or 0.0

    def smaller_side(self, at_most: int) -> int:
        """Return the smaller of the user count and the movie count, capped at ``at_most``."""
        bound = min(at_most, self.movies.n_rows)
        has_enough_users = (self.movies.totals["most_raters"] or 0) >= bound
        return bound if has_enough_users else min(bound, self.users.count())

    @property
    def histories(self) -> DataFrame:
        """Every user's rating history, in the format of ``build_rating_histories``."""
        return build_rating_histories(self.rows)

    def histories_of(self, users: DataFrame) -> DataFrame:
        """Return the rating histories of the given users, omitting unknown users."""
        return build_rating_histories(semi_join(self.rows, users, ["user_id"]))

    def wanted_movies(self, pairs: DataFrame, *group_cols: Column) -> DataFrame:
        """Return each known user's history, with their known movies from ``pairs`` as ``wanted``.

        A user gets one row for each distinct value of the ``group_cols`` expressions.
        """
        known_pairs = attach(
            pairs.select(*PAIR_KEYS).distinct(), self.movies, "movie_id", "left_semi"
        )
        requested = known_pairs.groupBy("user_id", *group_cols).agg(
            collect_list("movie_id").alias("wanted")
        )
        return requested.join(self.histories_of(pairs), "user_id")

    def movie_cosines(
        self,
        centered: bool = True,
        count_common: bool = False,
        targets: DataFrame | None = None,
    ) -> DataFrame:
        """Compute each movie's ``norm`` and non-zero cosines (``neighbor_ids``, ``similarities``).

        A movie has one row per ``neighbor_block`` and is included among its own neighbours. A movie
        whose column is all zeros has a single row of nulls. ``count_common`` adds ``n_common``, the
        number of users who rated both movies. If ``targets`` is given, cosines are computed only for
        its movies, and all other movies also get nulls.
        """
        value_col = "centered" if centered else "rating"
        norm = col(f"{value_col}_norm")
        movies = with_blocks(self.movies)
        if targets is None:
            movies = movies.holding(movies.frame.withColumn("is_target", lit(True)))
        else:
            target_flags = targets.select(
                "movie_id", lit(True).alias("is_target")
            ).distinct()
            movies = movies.frame.join(target_flags, "movie_id", "left").fillna(
                {"is_target": False}
            )
        normalized = (
            attach(self.cells, movies, "movie_id")
            .where(norm > 0)
            .withColumn("value", col(value_col) / norm)
        )
        products = compute_column_products(
            normalized, self.n_cells, self.movies.n_rows, count_common
        )
        movie_norms = self.movies.frame.select("movie_id", norm.alias("norm"))
        # The products can be far larger than Spark estimates, so they must never be broadcast.
        cosines = movie_norms.join(products.hint("merge"), "movie_id", "left")
        return cosines.withColumnRenamed("products", "similarities")

    @locked_cached_property
    def centered_cosines(self) -> Staged:
        """``movie_cosines`` of the centred ratings, cached for reuse across neighbourhood models."""
        return stage(self.movie_cosines())


def build_rating_histories(ratings: DataFrame) -> DataFrame:
    """Build one row per user: ``n_rated``, ``user_mean``, sorted ``movie_ids`` and their ``ratings``.

    Every recommender takes the users to serve in this format.
    """
    cell = when(col("rating").isNotNull(), struct("movie_id", "rating"))
    return (
        ratings.groupBy("user_id")
        .agg(*_user_summary_aggs(), sort_array(collect_list(cell)).alias("cells"))
        .withColumns(
            {"movie_ids": col("cells.movie_id"), "ratings": col("cells.rating")}
        )
        .drop("cells")
    )


def index_ids(ratings: DataFrame, key: str, index_col: str) -> DataFrame:
    """Assign each distinct value of ``key`` a zero-based ``index_col``, in ascending order."""
    return add_row_numbers(ratings.select(key).distinct(), [key], index_col)


def sample_dense_submatrix(
    ratings: DataFrame, n_users: int, n_movies: int
) -> DataFrame:
    """Return every cell for the lowest user and movie ids, filling missing ratings with 0."""

    def index_first_ids(key: str, n: int, index_col: str) -> DataFrame:
        numbered = take_first_n(ratings.select(key).distinct(), [key], n, index_col)
        return materialize(numbered.withColumn(index_col, col(index_col) - 1))

    users = index_first_ids("user_id", n_users, "user_idx")
    movies = index_first_ids("movie_id", n_movies, "item_idx")
    observed = ratings.join(broadcast(users), "user_id", "left_semi").select(
        *PAIR_KEYS, "rating"
    )
    return (
        users.withColumn("item_idx", explode(sequence(lit(0), lit(n_movies - 1))))
        .join(movies, "item_idx")
        .join(observed, PAIR_KEYS, "left")
        .select(
            "user_idx",
            "item_idx",
            *PAIR_KEYS,
            coalesce("rating", lit(0.0)).alias("rating"),
        )
    )


def _stage_movies(movies: DataFrame) -> Staged:
    return stage(
        movies, most_raters=F.max("n_raters"), energy=F.sum(col("centered_norm") ** 2)
    )


def _user_summary_aggs() -> list[Column]:
    return [count("rating").alias("n_rated"), avg("rating").alias("user_mean")]
