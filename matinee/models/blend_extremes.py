"""Per-query minimum and maximum neighbour and factor scores over a multi-block catalog.

Blocks are searched in rounds, and a query is only routed to blocks whose bounds extend beyond its
current range. It carries only the columns that the model in question needs. A query without
candidates has a null range.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from matinee.functions.numeric import (
    BOUND_TOLERANCE,
    HIGHEST_PREDICTION,
    LOWEST_PREDICTION,
    TIE_SCALE,
    clip_prediction,
    lookup_int_literal,
)
from matinee.functions.vectors import norm
from matinee.models.factors import factor_scores
from matinee.models.item_neighbors import NeighborTile
from matinee.operators.arrays import (
    to_matrix,
    flat,
    locate_ids,
    split_by_cost,
    iter_scoring_batches,
)
from matinee.operators.staging import materialize, stage
from matinee.operators.tiles import (
    BlockReader,
    CandidateBlocks,
    TileFunction,
    split_into_rounds,
)

# Number of movies scored within a block before the factor bound is rechecked.
_RUN_MOVIES = 256


def neighbor_score_range(
    queries: DataFrame, key: str, blocks: CandidateBlocks, n_neighbors: int
) -> DataFrame:
    """Return the ``low`` and ``high`` neighbour score per ``key``, from similarity blocks.

    A score lies between one star and the user's mean plus their highest rating, and falls below the
    mean only if a similarity is negative. Most users reach both bounds in the first block.
    """

    def compute_tile_range(
        tile_queries: pa.RecordBatch, movies: pa.RecordBatch, reader: BlockReader
    ) -> Iterator[dict]:
        tile = NeighborTile(movies, reader)
        for batch in iter_scoring_batches(tile_queries, len(movies)):
            scores = tile.predict_all(batch, "default", n_neighbors)
            yield _found(
                batch, key, *_candidate_score_range(scores, tile.movie_ids, batch)
            )

    mean = zeroifnull("user_mean")
    has_rated = col("n_rated") > 0
    n_negative = _lookup_block_stat(blocks, count_if(array_min("similarities") < 0))
    lower_bound = least(mean, when(has_rated & (n_negative > 0), LOWEST_PREDICTION))
    upper_bound = greatest(
        mean, when(has_rated, clip_prediction(mean + array_max("ratings")))
    )
    histories = queries.select(
        key, "excluded", "movie_ids", "ratings", "n_rated", "user_mean"
    )
    return _search_blocks_in_rounds(
        histories, key, blocks, lower_bound, upper_bound, compute_tile_range
    )


def factor_score_range(
    queries: DataFrame, key: str, blocks: CandidateBlocks
) -> DataFrame:
    """Return the ``low`` and ``high`` factor score per ``key``, from blocks of decreasing norm.

    A score differs from the user's mean by at most the product of the two factor norms, so the
    long tail of the catalog can't contain the minimum or maximum.
    """

    def compute_tile_range(
        tile_queries: pa.RecordBatch, movies: pa.RecordBatch
    ) -> Iterator[dict]:
        yield _found(
            tile_queries, key, *update_factor_score_range(tile_queries, movies)
        )

    max_norm = (
        _lookup_block_stat(blocks, ceil(F.max(norm("factors")) * TIE_SCALE)) / TIE_SCALE
    )
    mean = zeroifnull("factor_mean")
    max_deviation = col("factor_length") * max_norm
    lower_bound = clip_prediction(mean - max_deviation)
    upper_bound = clip_prediction(mean + max_deviation)
    vectors = queries.select(key, "excluded", "factors", "factor_mean", "factor_length")
    return _search_blocks_in_rounds(
        vectors, key, blocks, lower_bound, upper_bound, compute_tile_range
    )


def update_factor_score_range(
    queries: pa.RecordBatch, movies: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's ``low`` and ``high`` after scanning one more block.

    Runs on executors and scans the movies in descending order of factor norm.
    """
    ids = flat(movies["movie_id"])
    factors = to_matrix(movies["factors"])
    lows = flat(queries["low"]).copy()
    highs = flat(queries["high"]).copy()
    means = flat(queries["factor_mean"].fill_null(0.0))
    norms = np.linalg.norm(factors, axis=1)
    chunks = np.split(np.argsort(-norms), range(_RUN_MOVIES, len(ids), _RUN_MOVIES))
    for chunk in map(np.sort, chunks):
        max_deviation = flat(queries["factor_length"]) * norms[chunk].max()
        lower_bound, upper_bound = np.clip(
            [means - max_deviation, means + max_deviation],
            LOWEST_PREDICTION,
            HIGHEST_PREDICTION,
        )
        is_resolved = (lower_bound >= lows - BOUND_TOLERANCE) & (
            upper_bound <= highs + BOUND_TOLERANCE
        )
        if not len(pending := np.flatnonzero(~is_resolved)):
            break
        for part in split_by_cost(np.full(len(pending), len(chunk))):
            batch = queries.take(rows := pending[part])
            scores = factor_scores(
                batch["factors"], batch["factor_mean"], factors[chunk]
            )
            low, high = _candidate_score_range(scores, ids[chunk], batch)
            lows[rows], highs[rows] = np.fmin(lows[rows], low), np.fmax(
                highs[rows], high
            )
    return lows, highs


def _search_blocks_in_rounds(
    queries: DataFrame,
    key: str,
    blocks: CandidateBlocks,
    lower_bound: Column,
    upper_bound: Column,
    compute_tile_range: TileFunction,
) -> DataFrame:
    """Find score ranges, routing each query only to blocks whose bounds could extend its range."""
    may_extend = (lower_bound < col("low") - BOUND_TOLERANCE) | (
        upper_bound > col("high") + BOUND_TOLERANCE
    )
    needs_scan = col("low").isNull() | may_extend
    schema = f"{key} bigint, low double, high double"
    queries = queries.withColumns(
        dict.fromkeys(["low", "high"], lit(None).cast("double"))
    )
    for round_blocks in split_into_rounds(blocks.count):
        block_id = explode(sequence(lit(round_blocks[0]), lit(round_blocks[-1])))
        routed = stage(queries.withColumn("block", block_id).where(needs_scan))
        if routed.n_rows:
            ranges = (
                blocks.map_routed(routed, key, compute_tile_range, schema)
                .union(queries.select(key, "low", "high"))
                .groupBy(key)
                .agg(F.min("low").alias("low"), F.max("high").alias("high"))
            )
            queries = materialize(
                queries.drop("low", "high").join(ranges, key), columnar=True
            )
    return queries.select(key, "low", "high")


def _lookup_block_stat(blocks: CandidateBlocks, agg_expr: Column) -> Column:
    """Collect an integer aggregate per block and return a column that looks it up by ``block``."""
    by_block = dict(blocks.rows.groupBy("block").agg(agg_expr).collect())
    return lookup_int_literal(
        [by_block.get(block, 0) for block in range(blocks.count)], col("block")
    )


def _candidate_score_range(
    scores: np.ndarray, movie_ids: np.ndarray, queries: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's min and max score, ignoring ``excluded`` movies; NaN if none remain."""
    scores[locate_ids(movie_ids, queries["excluded"])] = np.nan
    return np.fmin.reduce(scores, axis=1), np.fmax.reduce(scores, axis=1)


def _found(
    queries: pa.RecordBatch, key: str, lows: np.ndarray, highs: np.ndarray
) -> dict:
    has_range = ~np.isnan(lows)
    return {
        key: flat(queries[key])[has_range],
        "low": lows[has_range],
        "high": highs[has_range],
    }
