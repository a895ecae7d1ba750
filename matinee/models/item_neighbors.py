"""Item-based collaborative filtering: predict from a user's own ratings of similar movies."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    desc,
    explode,
    inline,
    lit,
    percentile_approx,
    sequence,
    zeroifnull,
)

from matinee.concurrency import locked_cached_property
from matinee.functions.numeric import (
    EPSILON,
    HIGHEST_PREDICTION,
    NEUTRAL_RATING,
    clip,
    score_order,
)
from matinee.models import DEFAULT_TOP_N, N_NEIGHBORS
from matinee.operators.arrays import (
    WORK_CELLS,
    Pieces,
    SparseVectors,
    to_vector_array,
    flat,
    lengths,
    locate_ids,
    split_by_cost,
    ranges,
)
from matinee.operators.cleaning import PAIR_KEYS
from matinee.operators.joins import attach
from matinee.operators.matrix import RatingMatrix
from matinee.operators.ranking import add_row_numbers, top_per_group
from matinee.operators.selection import predict_from_neighbors, top_k_per_segment
from matinee.operators.staging import Staged, stage
from matinee.operators.tiles import BlockReader, CandidateBlocks, top_n_with_shortlist

VARIANTS = ("default", "residual", "raw")
SIMILARITY_LISTS = ("neighbor_ids", "similarities")

# Two similarities this far apart in single precision differ at nine decimals too.
_CLEAR_GAP = 3e-7
# The share of the catalog, from the lowest id on, that a list is tried on first.
_SHORTLIST_SHARE = 1 / 6


@dataclass(frozen=True)
class ItemNeighbors:
    """The cosine between movie columns, and predictions from a user's nearest rated movies.

    A prediction weighs the user's ratings of the ``n_neighbors`` movies with the largest absolute
    similarity to the target. The variants differ in how they treat the user's mean:

    * ``default``: similarities of centred ratings; the mean plus the weighted plain ratings. This
      deliberately leans upward.
    * ``residual``: the same with centred ratings, which removes the lean.
    * ``raw``: no centring anywhere.

    ``movies`` holds every movie's ``neighbor_ids`` and ``similarities``, its own included, in one
    row for each block of neighbours.
    """

    matrix: RatingMatrix
    movies: Staged
    n_neighbors: int
    variant: str

    @classmethod
    def fit(
        cls,
        matrix: RatingMatrix,
        n_neighbors: int = N_NEIGHBORS,
        variant: str = "default",
        targets: DataFrame | None = None,
    ) -> "ItemNeighbors":
        """Work out the similarities of all movies that share a rater.

        With a table of ``targets``, only its movies are compared with the others. That is cheaper,
        but the model must then be asked about those movies alone.
        """
        if variant not in VARIANTS:
            raise ValueError(f"variant must be one of {VARIANTS}, not {variant!r}.")
        if n_neighbors < 1:
            raise ValueError(f"n_neighbors must be at least 1, not {n_neighbors}.")
        if variant == "raw" or targets is not None:
            movies = stage(
                matrix.movie_cosines(centered=variant != "raw", targets=targets)
            )
        else:
            movies = matrix.centered_cosines
        return cls(matrix, movies, n_neighbors, variant)

    def similar_movies(
        self, n: int = DEFAULT_TOP_N, movie_ids: DataFrame | None = None
    ) -> DataFrame:
        """The ``n`` most similar others of every movie, or of the ones listed, by signed value.

        Unrelated movies count as 0 and so come before opposed ones. They are only looked up for
        short lists, and only as many of the highest ids as are sure to fill them.
        """
        movies = self.movies.frame
        pair = ["movie_id", "similar_movie_id"]
        if movie_ids is not None:
            movies = movies.join(movie_ids, "movie_id", "left_semi")
        links = (
            movies.select(
                "movie_id", inline(arrays_zip("neighbor_ids", "similarities"))
            )
            .toDF(*pair, "similarity")
            .where(F.abs("similarity") >= EPSILON)
        )
        n_alike = array_size(
            F.filter("similarities", lambda similarity: similarity >= EPSILON)
        )
        counts = movies.groupBy("movie_id").agg(
            F.sum(zeroifnull(n_alike)).alias("n_alike"),
            (F.sum(zeroifnull(array_size("similarities"))) + n).alias("reach"),
        )
        short = stage(counts.where(col("n_alike") <= n).drop("n_alike"))
        if short.n_rows:
            ids = self.matrix.movies.frame.select(
                col("movie_id").alias("similar_movie_id")
            )
            places = short.frame.withColumn("place", explode(sequence(lit(0), "reach")))
            links = links.unionByName(
                attach(
                    places,
                    add_row_numbers(ids, [desc("similar_movie_id")], "place"),
                    "place",
                )
                .select(*pair, lit(0.0).alias("similarity"))
                .join(attach(links, short, "movie_id", "left_semi"), pair, "left_anti")
            )
        others = links.where(col("movie_id") != col("similar_movie_id"))
        order = score_order(col("similarity"), "similar_movie_id", high_ids_first=True)
        ranked = top_per_group(others, ["movie_id"], order, n)
        return ranked.select("movie_id", "rank", "similar_movie_id", "similarity")

    def predict(self, pairs: DataFrame) -> DataFrame:
        """``predicted`` for each distinct pair whose user and movie are in the matrix."""
        predictions = self.predict_settings(pairs, [(self.variant, self.n_neighbors)])
        return predictions.select(*PAIR_KEYS, col("predictions")[0].alias("predicted"))

    def predict_settings(
        self, pairs: DataFrame, settings: Sequence[tuple[str, int]]
    ) -> DataFrame:
        """Like ``predict``, with an array of ``predictions``: one per variant and neighbour count.

        A user's history goes only to the blocks of movies that they are asked about.
        """
        if any(
            (variant == "raw") != (self.variant == "raw") for variant, _ in settings
        ):
            raise ValueError(
                "The raw variant and the centred ones need separate models."
            )
        blocks = self._blocks
        queries = self.matrix.wanted_movies(
            pairs, blocks.block_of("movie_id").alias("block")
        )

        def predict_tile(
            users: pa.RecordBatch, movies: pa.RecordBatch, read: BlockReader
        ) -> Iterator[dict]:
            tile = NeighborTile(movies, read)
            rows, targets = locate_ids(tile.movie_ids, users["wanted"])
            yield {
                "user_id": flat(users["user_id"])[rows],
                "movie_id": tile.movie_ids[targets],
                "predictions": to_vector_array(
                    tile.predict_pairs(users, rows, targets, settings)
                ),
            }

        schema = "user_id bigint, movie_id bigint, predictions array<double>"
        return blocks.map_routed(queries, "user_id", predict_tile, schema)

    def recommend(
        self, histories: DataFrame, n: int = DEFAULT_TOP_N, exclude_seen: bool = True
    ) -> DataFrame:
        """Each user's ``n`` movies with the highest prediction; the lower id wins a tie.

        Predictions often reach the top of the scale. A list of such movies among the lowest ids
        can't be beaten, so most users never have to be scored against the rest of the catalog.
        """
        variant = self.variant
        n_neighbors = self.n_neighbors

        def scorer(movies: pa.RecordBatch, read: BlockReader):
            tile = NeighborTile(movies, read)

            def score(users: pa.RecordBatch) -> np.ndarray:
                scores = tile.predict_all(users, variant, n_neighbors)
                if exclude_seen:
                    scores[locate_ids(tile.movie_ids, users["movie_ids"])] = np.nan
                return scores

            return score

        boundary = percentile_approx("movie_id", _SHORTLIST_SHARE)
        last_id = self.matrix.movies.frame.agg(boundary).first()[0]
        lowest_ids = self.movies.frame.where(col("movie_id") <= last_id)
        return top_n_with_shortlist(
            CandidateBlocks.of(lowest_ids, "movie_id", SIMILARITY_LISTS),
            self._blocks,
            histories.withColumn("list_size", lit(n)),
            "user_id",
            scorer,
            is_final=col("score") == HIGHEST_PREDICTION,
            high_ids_first=False,
        )

    @locked_cached_property
    def _blocks(self) -> CandidateBlocks:
        return CandidateBlocks.of(self.movies, "movie_id", SIMILARITY_LISTS)


def compute_movie_similarities(
    matrix: RatingMatrix, centered: bool = True
) -> DataFrame:
    """Each pair ``movie_a < movie_b`` with its ``similarity`` and ``n_common``, unless zero."""
    neighbors = arrays_zip("neighbor_ids", "similarities", "n_common")
    noise = EPSILON if centered else 0.0
    return (
        matrix.movie_cosines(centered, count_common=True)
        .select("movie_id", inline(neighbors))
        .toDF("movie_a", "movie_b", "similarity", "n_common")
        .where((col("movie_a") < col("movie_b")) & (F.abs("similarity") >= noise))
        .withColumn("similarity", clip(col("similarity"), -1.0, 1.0))
        .withColumn("n_common", col("n_common").cast("bigint"))
    )


class NeighborTile:
    """The predictions of one block of movies, inside a task.

    Similarities come with the ``movies``, or else ``read`` streams them straight into their index.
    The index of a catalog takes the same room however many users have filled it.
    """

    def __init__(self, movies: pa.RecordBatch, read: BlockReader | None = None):
        self.movie_ids, read = flat(movies["movie_id"]), read or (lambda _: [movies])

        def pieces() -> Iterator[Pieces]:
            for rows in read(["movie_id", *SIMILARITY_LISTS]):
                places = np.searchsorted(self.movie_ids, flat(rows["movie_id"]))
                yield places, rows["neighbor_ids"], flat(rows["similarities"])

        keys = (rows["neighbor_ids"] for rows in read(["neighbor_ids"]))
        self._vectors = SparseVectors.from_pieces(
            len(movies), keys, pieces(), dense_share=0
        )
        self._vectors.erase(self._vectors.encode(movies["movie_id"]))

    def predict_pairs(
        self,
        users: pa.RecordBatch,
        rows: np.ndarray,
        targets: np.ndarray,
        settings: Sequence[tuple[str, int]],
    ) -> np.ndarray:
        """A row of predictions, one per setting, for each pair of a user's row and a target."""
        codes = self._vectors.encode(users["movie_ids"])
        n_rated = lengths(users["movie_ids"])
        starts = np.cumsum(n_rated) - n_rated
        most = max(k for _, k in settings)
        terms = {variant: _prediction_terms(users, variant) for variant, _ in settings}
        predictions = np.empty((len(rows), len(settings)))
        for part in split_by_cost(n_rated[rows]):
            asking = rows[part]
            cells = ranges(starts[asking], n_rated[asking])
            similarities = self._vectors.at(
                np.repeat(targets[part], n_rated[asking]), codes[cells]
            )
            pairs, chosen, ranks = top_k_per_segment(
                similarities, n_rated[asking], most
            )
            for column, (variant, k) in enumerate(settings):
                base, fallback, votes = terms[variant]
                weights = similarities[chosen] * (ranks <= k)
                predictions[part, column] = predict_from_neighbors(
                    base[asking],
                    fallback[asking],
                    np.bincount(pairs, weights * votes[cells[chosen]], len(part)),
                    np.bincount(pairs, np.abs(weights), len(part)),
                )
        return predictions

    def predict_all(self, users: pa.RecordBatch, variant: str, k: int) -> np.ndarray:
        """The matrix of predictions for some users and every movie of the block.

        Neighbours are cut at a threshold found by a fast single-precision sort. The few cells where
        that is too close to call, and users with a huge history, go through ``predict_pairs``.
        """
        codes = self._vectors.encode(users["movie_ids"])
        ends = np.cumsum(lengths(users["movie_ids"]))
        base, fallback, votes = _prediction_terms(users, variant)
        weighted, strength = np.zeros((2, len(users), len(self.movie_ids)))
        unsettled = np.zeros(weighted.shape, bool)
        for row, (start, end) in enumerate(zip(np.append(0, ends), ends)):
            if (end - start) * len(self.movie_ids) > WORK_CELLS:
                unsettled[row] = True
                continue
            similarities = self._vectors.at_keys(codes[start:end])
            if end - start > k:
                sizes = np.abs(similarities.astype(np.float32))
                ordered = sizes.T.copy()
                ordered.sort()
                last_in = ordered[:, -k]
                first_out = ordered[:, -k - 1].copy()
                unsettled[row] = (last_in - first_out < _CLEAR_GAP) & (first_out > 0)
                similarities *= sizes > first_out
            weighted[row] = votes[start:end] @ similarities
            strength[row] = np.ones(end - start) @ np.abs(
                similarities, out=similarities
            )
        predictions = predict_from_neighbors(
            base[:, None], fallback[:, None], weighted, strength
        )
        rows, targets = np.divmod(np.flatnonzero(unsettled), len(self.movie_ids))
        predictions[rows, targets] = self.predict_pairs(
            users, rows, targets, [(variant, k)]
        )[:, 0]
        return predictions


def _prediction_terms(users: pa.RecordBatch, variant: str) -> tuple[np.ndarray, ...]:
    """Each user's base and fallback, and what each of their ratings votes for as a neighbour."""
    means = flat(users["user_mean"].fill_null(0.0))
    ratings = flat(users["ratings"])
    if variant == "raw":
        return np.zeros_like(means), np.full_like(means, NEUTRAL_RATING), ratings
    if variant == "residual":
        return means, means, ratings - np.repeat(means, lengths(users["ratings"]))
    return means, means, ratings
