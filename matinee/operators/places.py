"""Convert between a candidate and its rank for a query, without building the full ranking.

A cutoff is a struct of ``units`` (the score in multiples of 1e-9) and the candidate's ``id``.
Higher cutoffs rank first.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct, when

from matinee.functions.numeric import TIE_SCALE
from matinee.operators.arrays import (
    flat,
    lengths,
    locate_ids,
    counts_to_segment_ids,
    iter_scoring_batches,
)
from matinee.operators.selection import build_sort_keys, quantize_scores
from matinee.operators.staging import Staged, stage
from matinee.operators.tiles import CandidateBlocks, Scorer

CUTOFF_TYPE = pa.struct({"units": pa.float64(), "id": pa.int64()})


def find_cutoff_at_rank(
    blocks: CandidateBlocks, queries: DataFrame, key: str, scorer: Scorer
) -> DataFrame:
    """Return each query's ``key`` and cutoff (``mark``) at rank ``depth``, if any candidate follows.

    ``depth`` may cover nearly all candidates. The first pass samples each tile's ranking at regular
    intervals to bracket the target rank. The second fetches only the candidates within the bracket
    and counts those above it. Each pass returns about sqrt(block size) rows per query and block.
    """
    step = max(math.isqrt(blocks.n_rows // blocks.count), 1)

    def sample_weights(
        scores: np.ndarray, _ids: np.ndarray, _queries: pa.RecordBatch
    ) -> np.ndarray:
        ranking = np.argsort(-build_sort_keys(scores, later_first=True))
        weights = np.zeros(scores.shape, np.int64)
        np.put_along_axis(weights, ranking[:, step - 1 :: step], step, axis=1)
        return weights

    def bracket_weights(
        scores: np.ndarray, ids: np.ndarray, batch: pa.RecordBatch
    ) -> np.ndarray:
        is_above = (
            meets_cutoff(scores, ids, batch["upper"])
            & flat(batch["upper"].is_valid())[:, None]
        )
        weights = (meets_cutoff(scores, ids, batch["lower"]) & ~is_above).astype(
            np.int64
        )
        # Only the count above the bracket matters, so assign it all to one such candidate.
        weights[np.arange(len(batch)), is_above.argmax(axis=1)] += is_above.sum(axis=1)
        return weights

    staged_queries = stage(queries.where(col("depth") < blocks.n_rows))
    running_count = col("passed")
    target_rank = col("depth")
    cutoff = struct("units", "id")
    max_rank_error = (blocks.count - 1) * (step - 1)
    brackets = (
        _running_counts(blocks, staged_queries, key, scorer, sample_weights)
        .groupBy(key)
        .agg(
            F.min(when(running_count + max_rank_error < target_rank, cutoff)).alias(
                "upper"
            ),
            F.max(when(running_count >= target_rank, cutoff)).alias("lower"),
        )
    )
    bracketed = stage(staged_queries.frame.join(brackets, key, "left"))
    matches = _running_counts(blocks, bracketed, key, scorer, bracket_weights).where(
        running_count == target_rank
    )
    return matches.select(key, cutoff.alias("mark"))


def find_grouped_cutoff(
    groups: CandidateBlocks, queries: DataFrame, key: str, scorer: Scorer
) -> DataFrame:
    """Run a single-pass ``find_cutoff_at_rank`` over candidates given as one block of groups.

    All ``members`` of a group have the same score, so each group is scored once.
    """

    def process_tile(
        tile_queries: pa.RecordBatch, block: pa.RecordBatch
    ) -> Iterator[dict]:
        score_fn = scorer(block)
        for batch in iter_scoring_batches(tile_queries, len(block)):
            cutoffs = compute_group_cutoffs(
                score_fn(batch), block["members"], flat(batch["depth"])
            )
            yield {key: batch[key], "mark": cutoffs}

    schema = f"{key} bigint, mark struct<units: double, id: bigint>"
    return groups.map_all(stage(queries), key, process_tile, schema)


def compute_group_cutoffs(
    scores: np.ndarray, members: pa.ListArray, target_ranks: np.ndarray
) -> pa.Array:
    """Return the cutoff at each row's target rank, or null if only zero scores follow it.

    Runs on executors. ``scores`` has one column per list in ``members``. Null lists count as empty.
    """
    units = quantize_scores(scores)
    sizes = flat(members.value_lengths().fill_null(0)).astype(np.int64)
    is_unbounded = (units > 0) @ sizes <= target_ranks
    ranking = np.argsort(-units)
    cutoff_positions = (
        np.cumsum(sizes[ranking], axis=1) >= target_ranks[:, None]
    ).argmax(axis=1)
    rows = np.arange(len(units))
    cutoff_units = units[rows, ranking[rows, cutoff_positions]].astype(float)
    tie_ranks = target_ranks - (units > cutoff_units[:, None]) @ sizes
    cutoff_ids = np.zeros(len(units), np.int64)
    member_lists = members.to_numpy(zero_copy_only=False)
    for row in np.flatnonzero(~is_unbounded):
        tied_ids = np.concatenate(member_lists[units[row] == cutoff_units[row]])
        cutoff_ids[row] = np.partition(tied_ids, -tie_ranks[row])[-tie_ranks[row]]
    return pa.StructArray.from_arrays(
        [cutoff_units, cutoff_ids], mask=pa.array(is_unbounded), type=CUTOFF_TYPE
    )


def find_grouped_score_range(
    groups: CandidateBlocks, queries: Staged, key: str, scorer: Scorer
) -> DataFrame:
    """Return each query's ``low`` and ``high`` score over the ``members`` not in ``excluded``.

    Members ranked below the query's cutoff (``mark``) score 0. Each group is scored once, and its
    members are only counted. Queries that exclude every member produce no row.
    """

    def process_tile(
        tile_queries: pa.RecordBatch, block: pa.RecordBatch
    ) -> Iterator[dict]:
        score_fn = scorer(block)
        sizes = lengths(block["members"])
        members = flat(block["members"])
        ids = np.sort(members)
        group_indices = counts_to_segment_ids(sizes)[np.argsort(members)]
        member_keys = np.sort(group_indices * len(ids) + np.arange(len(ids)))
        group_ends = np.cumsum(sizes)
        for batch in iter_scoring_batches(tile_queries, len(block)):
            scores, (cutoff_units, cutoff_ids) = score_fn(batch), _unpack_cutoffs(
                batch["mark"]
            )
            margin = np.rint(scores * TIE_SCALE) - cutoff_units[:, None]
            n_eligible = np.tile(sizes, (len(batch), 1))
            n_meeting_cutoff = (margin > 0) * sizes
            rows, tied_groups = np.nonzero(margin == 0)
            cutoff_keys = tied_groups * len(ids) + np.searchsorted(
                ids, cutoff_ids[rows]
            )
            n_meeting_cutoff[rows, tied_groups] = group_ends[
                tied_groups
            ] - np.searchsorted(member_keys, cutoff_keys)
            rows, excluded = locate_ids(ids, batch["excluded"])
            excluded_coords = (rows, group_indices[excluded])
            wins_tie = ids[excluded] >= cutoff_ids[rows]
            np.subtract.at(n_eligible, excluded_coords, 1)
            np.subtract.at(
                n_meeting_cutoff,
                excluded_coords,
                margin[excluded_coords] + wins_tie > 0,
            )
            zero_scores = np.where(
                (n_eligible > n_meeting_cutoff).any(axis=1), 0.0, np.nan
            )
            eligible_scores = np.column_stack(
                [np.where(n_meeting_cutoff > 0, scores, np.nan), zero_scores]
            )
            has_eligible = n_eligible.any(axis=1)
            yield {
                key: flat(batch[key])[has_eligible],
                "low": np.fmin.reduce(eligible_scores[has_eligible], axis=1),
                "high": np.fmax.reduce(eligible_scores[has_eligible], axis=1),
            }

    tile_ranges = groups.map_all(
        queries, key, process_tile, f"{key} bigint, low double, high double"
    )
    return tile_ranges.groupBy(key).agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )


def find_rank_of_cutoff(
    blocks: CandidateBlocks, queries: Staged, key: str, scorer: Scorer
) -> DataFrame:
    """Return the ``key``, ``id`` and 1-based rank (``depth``) of each query's cutoff (``mark``)."""
    candidate_key = blocks.key

    def process_tile(
        tile_queries: pa.RecordBatch, candidates: pa.RecordBatch
    ) -> Iterator[dict]:
        ids = flat(candidates[candidate_key])
        score_fn = scorer(candidates)
        for batch in iter_scoring_batches(tile_queries, len(candidates)):
            cutoff_ids = flat(batch["mark"].field("id"))
            ranks_higher = meets_cutoff(score_fn(batch), ids, batch["mark"]) & (
                ids != cutoff_ids[:, None]
            )
            yield {key: batch[key], "id": cutoff_ids, "ahead": ranks_higher.sum(axis=1)}

    schema = f"{key} bigint, id bigint, ahead bigint"
    return (
        blocks.map_all(queries, struct(key, "mark"), process_tile, schema)
        .groupBy(key, "id")
        .agg((F.sum("ahead") + 1).alias("depth"))
    )


def meets_cutoff(
    scores: np.ndarray, ids: np.ndarray, cutoffs: pa.StructArray
) -> np.ndarray:
    """Return a mask of the candidates that rank at or above each row's cutoff.

    Runs on executors. Every candidate meets a null cutoff.
    """
    cutoff_units, cutoff_ids = _unpack_cutoffs(cutoffs)
    units = np.rint(scores * TIE_SCALE)
    wins_tie = (units == cutoff_units[:, None]) & (ids >= cutoff_ids[:, None])
    return (units > cutoff_units[:, None]) | wins_tie


def _unpack_cutoffs(cutoffs: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    units, ids = cutoffs.flatten()
    return flat(units.fill_null(-math.inf)), flat(ids.fill_null(0))


def _running_counts(
    blocks: CandidateBlocks,
    queries: Staged,
    key: str,
    scorer: Scorer,
    weight_fn: Callable,
) -> DataFrame:
    """Return candidates with a nonzero weight, and the running total of weights as ``passed``.

    ``weight_fn`` gives the number of candidates that each one represents.
    """
    candidate_key = blocks.key

    def process_tile(
        tile_queries: pa.RecordBatch, candidates: pa.RecordBatch
    ) -> Iterator[dict]:
        ids = flat(candidates[candidate_key])
        score_fn = scorer(candidates)
        for batch in iter_scoring_batches(tile_queries, len(candidates)):
            scores = score_fn(batch)
            weights = weight_fn(scores, ids, batch)
            rows, columns = np.nonzero(weights)
            yield {
                key: flat(batch[key])[rows],
                "depth": flat(batch["depth"])[rows],
                "units": np.rint(scores[rows, columns] * TIE_SCALE),
                "id": ids[columns],
                "n": weights[rows, columns],
            }

    schema = f"{key} bigint, depth bigint, units double, id bigint, n bigint"
    running_count = F.sum("n").over(
        Window.partitionBy(key).orderBy(desc("units"), desc("id"))
    )
    return blocks.map_all(queries, key, process_tile, schema).withColumn(
        "passed", running_count
    )
