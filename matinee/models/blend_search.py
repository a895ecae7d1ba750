"""Top-N search over the blended scores of the three models, for a catalog of any size.

A catalog that fits in one tile is scored in a single pass. A larger one is split into blocks by
descending movie factor norm, and each model's score range must be known before blending. The
content model's range comes from the distinct genre vectors, and the other two from the few blocks
that their bounds don't prune.

The top-N lists then come from a threshold search. Each query gets a *shortlist* of the movies with
the highest upper bounds, and similarities are looked up only for those. If the last score in the
list is at least the shortlist's lowest upper bound, no other movie can qualify. Unresolved queries
retry with a longer shortlist, and the few that remain are scored against every block.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bitwise_not,
    bool_and,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from matinee.concurrency import locked_cached_property, run_concurrently
from matinee.functions.numeric import score_sort_key
from matinee.functions.vectors import norm
from matinee.models.blend_bounds import (
    FACTORS,
    MODELS,
    NEIGHBORS,
    BlendUpperBounds,
    ceiling_scorer,
    compute_blend_coefficients,
    stretches,
)
from matinee.models.blend_extremes import factor_score_range, neighbor_score_range
from matinee.models.content import ContentModel
from matinee.models.factors import FactorModel, factor_scores
from matinee.models.item_neighbors import SIMILARITY_LISTS, ItemNeighbors, NeighborTile
from matinee.operators.arrays import (
    to_matrix,
    to_vector_array,
    flat,
    lengths,
    locate_ids,
    counts_to_segment_ids,
    iter_scoring_batches,
)
from matinee.operators.fusion import CONSTANT_SCORE_FALLBACK
from matinee.operators.joins import attach
from matinee.operators.places import compute_group_cutoffs, meets_cutoff
from matinee.operators.pruning import pruned_top_n
from matinee.operators.staging import Staged, materialize, stage
from matinee.operators.term_index import cosine_scorer
from matinee.operators.tiles import (
    BlockReader,
    CandidateBlocks,
    count_required_blocks,
    to_single_batch,
)

# Shortlist sizes to try in order, as multiples of the requested list size.
SHORTLIST_MULTIPLES = (8, 64)
# A shortlist has one row per movie, so above this fraction of the catalog a full scan is cheaper.
MAX_SHORTLIST_SHARE = 1 / 64
# Shortlists are long, and merging a smaller cell into one would cost more than scoring it.
_CELL_SIZE = 4096


class BlendIndex:
    """Per-movie data from the three models, partitioned into blocks."""

    def __init__(
        self, neighbors: ItemNeighbors, factors: FactorModel, content: ContentModel
    ):
        self._n_neighbors = neighbors.n_neighbors
        self._content = content
        self._movie_factors = factors.movies
        candidates = (
            neighbors.movies.frame.hint("merge")
            .join(factors.movies.for_join(), "movie_id")
            .withColumn("is_candidate", lit(True))
        )
        # Unrated movies only count towards genre rankings, which a single tile computes locally.
        movies = candidates.join(content.movies.frame.drop("tfs"), "movie_id", "full")
        n_bytes = sum(model.movies.n_bytes for model in (neighbors, factors, content))
        staged = Staged(
            movies, neighbors.movies.n_rows + content.movies.n_rows, n_bytes, {}
        )
        self._fits_a_tile = count_required_blocks(staged) == 1
        if not self._fits_a_tile:
            staged = stage(movies.where("is_candidate"))
        norm_desc = -norm("factors")
        self._blocks = CandidateBlocks.in_order(
            staged, "movie_id", norm_desc, SIMILARITY_LISTS
        )

    def lists(self, queries: DataFrame, key: str) -> DataFrame:
        """Return top-N rows of ``key``, ``weighting``, ``rank``, ``movie_id`` and ``score``.

        Each query holds a user's rating history, factors and genre profile, a ``list_size``,
        triples of blend weights in ``shares``, the ``excluded`` movies, and the ``depth`` at which
        its genre ranking is cut off.
        """
        if self._fits_a_tile:
            return self._from_all_blocks(queries, key)
        queries = materialize(queries.withColumn("factor_length", norm("factors")))
        min_list_size = F.min("list_size")
        max_shortlist_size = MAX_SHORTLIST_SHARE * self._blocks.n_rows
        pending = stage(
            self._with_extremes(queries, key), columnar=True, shortest=min_list_size
        )
        results = []
        for multiple in SHORTLIST_MULTIPLES:
            if (
                not pending.n_rows
                or multiple * pending.totals["shortest"] > max_shortlist_size
            ):
                break
            size = multiple * col("list_size").cast("bigint")
            resolved = self._from_shortlists(
                pending.frame.where(size <= max_shortlist_size), key, size
            )
            results.append(materialize(resolved, columnar=True))
            unresolved = pending.frame.join(
                results[-1].where(col("rank") == 1), key, "left_anti"
            )
            pending = stage(unresolved, columnar=True, shortest=min_list_size)
        if pending.n_rows or not results:
            results.append(self._from_all_blocks(pending, key))
        return reduce(DataFrame.unionByName, results)

    def _from_all_blocks(self, queries: DataFrame | Staged, key: str) -> DataFrame:
        """Compute top-N lists by scoring every candidate for each query."""
        n_neighbors = self._n_neighbors

        def make_scorer(movies: pa.RecordBatch, reader: BlockReader):
            return BlendTile(movies, reader, n_neighbors).blends

        options = {
            "high_ids_first": False,
            "among": "is_candidate",
            "variant": "weighting",
        }
        return self._blocks.top(queries, key, make_scorer, "list_size", **options)

    def _from_shortlists(self, queries: DataFrame, key: str, size: Column) -> DataFrame:
        """Return top-N lists for queries that ``size`` shortlists resolve under every weighting."""

        def sort_key(score_col: str) -> Column:
            units = score_sort_key(col(score_col))
            code = bitwise_not("movie_id")
            return struct(units.alias("units"), code.alias("code"))

        list_window = Window.partitionBy(key, "weighting")
        is_exhaustive = count("*").over(list_window) < size
        is_safe = is_exhaustive | (
            sort_key("score") >= F.min(sort_key("ceiling")).over(list_window)
        )
        rank = row_number().over(list_window.orderBy(sort_key("score").desc()))
        return (
            self._blended(self._shortlists(queries, key, size), queries, key)
            .repartition(key)
            .withColumns({"is_safe": is_safe, "rank": rank})
            .where(col("rank") <= col("list_size"))
            .withColumn("is_settled", bool_and("is_safe").over(Window.partitionBy(key)))
            .where("is_settled")
            .select(key, "weighting", "rank", "movie_id", "score")
        )

    def _shortlists(self, queries: DataFrame, key: str, size: Column) -> DataFrame:
        """Return the top ``size`` movies by upper bound for each query and ``weighting``."""
        starts = sequence(lit(1), F.size("shares"), lit(len(MODELS)))
        exploded = queries.select(
            "*", posexplode(starts).alias("weighting", "start")
        ).select(
            struct(key, "weighting").alias("ask"),
            F.slice("shares", "start", len(MODELS)).alias("shares"),
            *("list_size", "excluded", "lows", "highs"),
            *("factors", "factor_mean", "factor_length", "terms", "weights", "mark"),
        )
        options = {"bounds": BlendUpperBounds(), "n": size, "max_cell_size": _CELL_SIZE}
        top_n = pruned_top_n(
            self._outlines, "code", exploded, "ask", ceiling_scorer, **options
        )
        return materialize(
            top_n.selectExpr("ask.*", "~code AS movie_id", "score AS ceiling")
        )

    def _blended(
        self, shortlists: DataFrame, queries: DataFrame, key: str
    ) -> DataFrame:
        """Add each entry's exact ``score``, routing queries only to their shortlists' blocks."""
        neighbor_config = "default", self._n_neighbors

        def score_entries(
            tile_queries: pa.RecordBatch, movies: pa.RecordBatch, reader: BlockReader
        ) -> Iterator[dict]:
            tile = NeighborTile(movies, reader)
            rows = counts_to_segment_ids(lengths(tile_queries["entries"]))
            weightings, movie_ids, upper_bounds = map(
                flat, tile_queries["entries"].flatten().flatten()
            )
            targets = np.searchsorted(tile.movie_ids, movie_ids)
            predicted = tile.predict_pairs(
                tile_queries, rows, targets, [neighbor_config]
            )[:, 0]
            gaps = np.maximum(
                to_matrix(tile_queries["highs"])[rows, NEIGHBORS] - predicted, 0
            )
            yield {
                **{name: tile_queries[name].take(rows) for name in (key, "list_size")},
                "weighting": weightings,
                "movie_id": movie_ids,
                "ceiling": upper_bounds,
                "score": upper_bounds
                - compute_blend_coefficients(tile_queries)[rows, weightings, NEIGHBORS]
                * gaps,
            }

        query_cols = (
            "list_size",
            "movie_ids",
            "ratings",
            "user_mean",
            "lows",
            "highs",
            "shares",
        )
        routed = (
            attach(shortlists, self._homes, "movie_id")
            .groupBy(key, "block")
            .agg(
                collect_list(struct("weighting", "movie_id", "ceiling")).alias(
                    "entries"
                )
            )
            .join(queries.select(key, *query_cols), key)
        )
        schema = (
            f"{key} bigint, list_size bigint, weighting int, movie_id bigint, ceiling double, "
            "score double"
        )
        return self._blocks.map_routed(routed, key, score_entries, schema)

    @locked_cached_property
    def _outlines(self) -> Staged:
        """Candidates without similarities, keyed by the ``code`` that ``ceiling_scorer`` uses."""
        code = bitwise_not("movie_id").alias("code")
        columns = code, "factors", "signature", "terms", "weights"
        return stage(self._blocks.rows.select(*columns).distinct())

    @locked_cached_property
    def _homes(self) -> Staged:
        """Lookup table from each candidate to the ``block`` that stores its similarities."""
        return stage(self._blocks.rows.select("movie_id", "block").distinct())

    @locked_cached_property
    def _factor_blocks(self) -> CandidateBlocks:
        return CandidateBlocks.in_order(
            self._movie_factors, "movie_id", -norm("factors")
        )

    def _with_extremes(self, queries: DataFrame, key: str) -> DataFrame:
        """Add the content score cutoff (``mark``) and the per-model ``lows`` and ``highs``.

        Ranges are exact for every model with a positive weight. Queries without candidates are
        dropped.
        """

        def filter_by_model(model: int) -> DataFrame:
            model_weights = F.filter("shares", lambda _, i: i % len(MODELS) == model)
            return queries.where(array_max(model_weights) > 0)

        def agg_by_model(name: str, agg_fn) -> Column:
            values = (when(col("model") == model, col(name)) for model in MODELS)
            return array(*(zeroifnull(agg_fn(value)) for value in values))

        model_ranges = run_concurrently(
            queries.sparkSession,
            lambda: neighbor_score_range(
                filter_by_model(NEIGHBORS), key, self._blocks, self._n_neighbors
            ),
            lambda: factor_score_range(
                filter_by_model(FACTORS), key, self._factor_blocks
            ),
            lambda: self._content_extremes(queries, key),
        )
        labelled = (
            df.withColumn("model", lit(model))
            for model, df in zip(MODELS, model_ranges)
        )
        ranges = (
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labelled)
            .groupBy(key)
            .agg(
                F.max("mark").alias("mark"),
                agg_by_model("low", F.min).alias("lows"),
                agg_by_model("high", F.max).alias("highs"),
                count("low").alias("n_found"),
            )
        )
        return queries.join(ranges.where(col("n_found") > 0).drop("n_found"), key)

    def _content_extremes(self, queries: DataFrame, key: str) -> DataFrame:
        """Return each query's content score cutoff (``mark``), ``low`` and ``high``."""
        profiles = queries.select(key, "depth", "terms", "weights").dropna(
            subset="terms"
        )
        content_queries = queries.select(key, "terms", "weights", "excluded")
        with_cutoffs = stage(
            content_queries.join(self._content.marks(profiles, key), key, "left")
        )
        ranges = self._content.extremes(
            with_cutoffs, key, self._movie_factors.frame.select("movie_id")
        )
        cutoffs = with_cutoffs.frame.select(key, "mark")
        return materialize(ranges).unionByName(cutoffs, allowMissingColumns=True)


class BlendTile:
    """Computes blended scores for one block of movies on an executor.

    If the block is the whole catalog, the content score cutoff and the score ranges are computed
    locally. Otherwise they are supplied with the queries.
    """

    def __init__(self, movies: pa.RecordBatch, reader: BlockReader, n_neighbors: int):
        candidates = movies.filter(movies["is_candidate"].fill_null(False))
        # Only candidates have similarities, so the block's other rows add nothing to the index.
        self._neighbors = NeighborTile(candidates, reader)
        self._n_neighbors = n_neighbors
        self._factors = to_matrix(candidates["factors"])
        # Movies with identical genre vectors form a group that is scored once. Movies with a null
        # signature form one too, but it doesn't count towards the genre ranking.
        by_signature = pa.table(movies).group_by("signature", use_threads=False)
        groups = to_single_batch(by_signature.aggregate([("movie_id", "list")]))
        members = groups["movie_id_list"]
        self._listed_members = pc.if_else(groups["signature"].is_valid(), members, None)
        self._group_of = flat(pc.index_in(candidates["signature"], groups["signature"]))
        representatives = movies.take(
            pc.index_in(groups["signature"], movies["signature"])
        )
        self._cosines = cosine_scorer(representatives)

    def blends(self, queries: pa.RecordBatch) -> np.ndarray:
        """Return a query-by-candidate matrix of blended scores for each weighting."""
        scores = self._scores(queries)
        if "lows" in queries.schema.names:
            lows = to_matrix(queries["lows"])
            highs = to_matrix(queries["highs"])
        else:
            lows = np.fmin.reduce(scores, axis=2)
            highs = np.fmax.reduce(scores, axis=2)
        scale = stretches(lows, highs)
        scores -= lows[:, :, None]
        scores *= scale[:, :, None]
        scores[scale == 0] += CONSTANT_SCORE_FALLBACK
        blend_weights = to_matrix(queries["shares"]).reshape(
            len(queries), -1, len(MODELS)
        )
        return (blend_weights @ scores).transpose(1, 0, 2)

    def _scores(self, queries: pa.RecordBatch) -> np.ndarray:
        """Return raw scores indexed by query, model and candidate; NaN for excluded movies."""
        model_scores = [
            self._neighbors.predict_all(queries, "default", self._n_neighbors),
            factor_scores(queries["factors"], queries["factor_mean"], self._factors),
            self._content_scores(queries),
        ]
        scores = np.stack(model_scores, axis=1)
        rows, columns = locate_ids(self._neighbors.movie_ids, queries["excluded"])
        scores[rows, :, columns] = np.nan
        return scores

    def _content_scores(self, queries: pa.RecordBatch) -> np.ndarray:
        group_cosines = self._cosines(queries)
        if "mark" in queries.schema.names:
            cutoffs = queries["mark"]
        else:
            cutoffs = compute_group_cutoffs(
                group_cosines, self._listed_members, flat(queries["depth"])
            )
        cosines = group_cosines.take(self._group_of, axis=1)
        return cosines * meets_cutoff(cosines, self._neighbors.movie_ids, cutoffs)
