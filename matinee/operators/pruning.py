"""Exact top-N search that prunes candidates using upper bounds on their scores.

Similar candidates are grouped into blocks, and within a block into *cells*. A cell's summary bounds
every score in it. Each query starts with the cell that has the highest bound. The last entry of its
current top N is its *threshold* (the ``floor`` column), and it then scans only the cells whose
bound and highest id can still beat that threshold.

With multiple blocks the search takes two passes: first the block with the query's best cell, then
any other blocks that the threshold does not prune. Queries are routed using the *cell index*, a
table of all cell summaries that is itself split into blocks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from matinee.functions.numeric import BOUND_TOLERANCE, score_order, score_sort_key
from matinee.operators.arrays import (
    WORK_CELLS,
    flat,
    split_by_cost,
    iter_scoring_batches,
)
from matinee.operators.places import meets_cutoff
from matinee.operators.ranking import first_per_group, top_per_group
from matinee.operators.selection import TopNAccumulator
from matinee.operators.staging import Staged, ensure_staged, materialize, stage
from matinee.operators.tiles import (
    CandidateBlocks,
    Scorer,
    to_single_batch,
    search_block_bytes,
)

# Maximum candidates per cell and minimum cells per block. Smaller cells give tighter bounds but
# need more calls.
CELL_SIZE, MIN_CELLS = 256, 8
# Maximum number of bounds computed at once. Computing them allocates several arrays of this size.
_BOUND_CELLS = WORK_CELLS // 4


class CellBounds(Protocol):
    """Strategy for grouping candidates into cells and bounding the scores in each cell."""

    summary: dict[str, pa.DataType]

    def headed(self, candidates: Staged, key: str) -> DataFrame:
        """Add ``heading``, the sort key used to partition the candidates into blocks."""

    def cells(self, block: pa.RecordBatch, size: int) -> list[np.ndarray]:
        """Split a block's row indices into cells of at most ``size`` rows. Runs on executors."""

    def summarize(self, cell: pa.RecordBatch) -> dict:
        """Compute the ``summary`` columns for one cell. Runs on executors."""

    def bounder(
        self, summaries: pa.RecordBatch
    ) -> Callable[[pa.RecordBatch], np.ndarray]:
        """Return a function giving each query's upper bound per cell, or NaN to prune the cell.

        Runs on executors. The queries include a ``list_size`` column.
        """


def pruned_top_n(
    candidates: DataFrame | Staged,
    candidate_key: str,
    queries: DataFrame | Staged,
    key: str,
    scorer: Scorer,
    bounds: CellBounds,
    n: int | Column,
    max_cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return each query's top ``n`` candidates, with both keys, ``rank`` and ``score``.

    The result matches brute-force scoring of every pair, with ties going to the higher id. ``n`` is
    an integer or a column of ``queries``.
    """
    staged_candidates = ensure_staged(candidates)
    staged_queries = ensure_staged(queries)
    with_sort_key = staged_candidates.holding(
        bounds.headed(staged_candidates, candidate_key)
    )
    budget = search_block_bytes(staged_candidates)
    blocks = CandidateBlocks.in_order(
        with_sort_key, candidate_key, col("heading"), budget=budget
    )
    requests = staged_queries.holding(
        staged_queries.frame.withColumn("list_size", lit(n).cast("bigint"))
    )
    cell_size = min(max_cell_size, blocks.n_rows // (blocks.count * MIN_CELLS) + 1)
    searcher = _CellSearch(key, candidate_key, scorer, bounds, cell_size)
    key_ddl = f"{key} {requests.frame.schema[key].dataType.simpleString()}"
    result_schema = (
        f"{key_ddl}, rank int, {candidate_key} bigint, score double, list_size bigint"
    )
    in_top_n = col("rank") <= col("list_size")
    if blocks.is_whole:
        return (
            blocks.map_all(requests, key, searcher.search, result_schema)
            .where(in_top_n)
            .drop("list_size")
        )

    by_block = blocks.rows.groupBy("block")
    summaries = by_block.applyInArrow(
        searcher.summarizer(), from_arrow_schema(searcher.summary_schema)
    )
    cell_index = CandidateBlocks.of(summaries, "top_id")
    block_bounds = cell_index.map_all(
        requests, key, searcher.best_block, f"{key_ddl}, block int, bound double"
    )
    best_blocks = first_per_group(block_bounds, [key], [desc("bound"), "block"]).drop(
        "bound"
    )
    routed_queries = stage(requests.frame.join(best_blocks, key))
    first_pass = materialize(
        blocks.map_routed(routed_queries, key, searcher.search, result_schema)
    )
    with_thresholds = with_score_thresholds(
        routed_queries.frame, first_pass, key, candidate_key, col("list_size")
    )
    pending = stage(with_thresholds.withColumnRenamed("block", "visited"))
    routes = cell_index.map_all(
        pending, key, searcher.open_blocks, f"{key_ddl}, block int"
    ).distinct()
    second_pass = blocks.map_routed(
        pending.frame.join(routes, key), key, searcher.search, result_schema
    )
    order = score_order(col("score"), candidate_key, high_ids_first=True)
    max_list_size = (
        requests.frame.agg(F.max("list_size")).first()[0]
        if isinstance(n, Column)
        else n
    )
    merged = top_per_group(
        first_pass.union(second_pass), [key], order, max_list_size or 0
    )
    return merged.where(in_top_n).drop("list_size")


def with_score_thresholds(
    queries: DataFrame,
    ranked_df: DataFrame,
    key: str,
    candidate_key: str,
    n: int | Column,
) -> DataFrame:
    """Add ``floor``, the cutoff at each query's ``n``-th result, or null if it has fewer."""
    cutoff = struct(
        score_sort_key(col("score")).alias("units"), col(candidate_key).alias("id")
    )
    thresholds = ranked_df.where(col("rank") == n).select(key, cutoff.alias("floor"))
    return queries.join(thresholds, key, "left")


@dataclass(frozen=True)
class _CellSearch:
    """Executor-side steps of the pruned search."""

    key: str
    candidate_key: str
    scorer: Scorer
    bounds: CellBounds
    cell_size: int

    @property
    def summary_schema(self) -> pa.Schema:
        return pa.schema(
            self.bounds.summary | {"top_id": pa.int64(), "home": pa.int32()}
        )

    def summarizer(self) -> Callable[[pa.Table], pa.Table]:
        """Return a function that builds a block's rows of the cell index."""

        def summarize_block(block: pa.Table) -> pa.Table:
            cells = self._cells(to_single_batch(block.sort_by(self.candidate_key)))
            return pa.table(self._summaries(cells, home=block["block"][0].as_py()))

        return summarize_block

    def best_block(
        self, queries: pa.RecordBatch, summaries: pa.RecordBatch
    ) -> Iterator[dict]:
        """Yield each query's highest cell bound and the block that contains that cell."""
        for batch, bounds in self._bounded(queries, summaries):
            best_cells = np.fmax(bounds, -np.inf).argmax(axis=1)
            max_bounds = np.fmax.reduce(bounds, axis=1, initial=-np.inf)
            yield {
                self.key: batch[self.key],
                "block": summaries["home"].take(best_cells),
                "bound": max_bounds,
            }

    def open_blocks(
        self, queries: pa.RecordBatch, summaries: pa.RecordBatch
    ) -> Iterator[dict]:
        """Yield the blocks not yet ``visited`` with a cell that could meet a query's threshold."""
        summaries = summaries.sort_by("home")
        block_ids, block_starts = np.unique(flat(summaries["home"]), return_index=True)
        for batch, bounds in self._bounded(queries, summaries):
            meets_threshold = meets_cutoff(
                bounds, flat(summaries["top_id"]), batch["floor"]
            )
            needs_scan = np.logical_or.reduceat(meets_threshold, block_starts, axis=1)
            rows, block_indices = np.nonzero(
                needs_scan & (block_ids != flat(batch["visited"])[:, None])
            )
            yield {
                self.key: batch[self.key].take(rows),
                "block": block_ids[block_indices],
            }

    def search(self, queries: pa.RecordBatch, block: pa.RecordBatch) -> Iterator[dict]:
        """Yield each query's top ``list_size`` candidates in a block that beat any ``floor``."""
        cells = self._cells(block)
        bound_fn = self.bounds.bounder(self._summaries(cells))
        get_cell_scorer = cache(lambda cell_id: self.scorer(cells[cell_id]))
        list_sizes = np.clip(flat(queries["list_size"]), 1, len(block))
        batch_size = max(_BOUND_CELLS // max(len(cells), list_sizes.max()), 1)
        for start in range(0, len(queries), batch_size):
            batch, n = (
                queries.slice(start, batch_size),
                list_sizes[start : start + batch_size],
            )
            bounds = bound_fn(batch) + BOUND_TOLERANCE
            top_n = TopNAccumulator(batch, n, high_ids_first=True)
            best_cells = np.fmax(bounds, -np.inf).argmax(axis=1)
            initial_scans = [
                (cell_id, best_cells == cell_id) for cell_id in np.unique(best_cells)
            ]
            cells_by_bound = np.argsort(-np.nansum(bounds, axis=0))
            for cell_id, query_mask in initial_scans + [
                (i, best_cells != i) for i in cells_by_bound
            ]:
                ids = flat(cells[cell_id][self.candidate_key])
                rows = np.flatnonzero(
                    query_mask & top_n.admits(bounds[:, cell_id], ids[-1])
                )
                for chunk in (
                    split_by_cost(np.full(len(rows), len(ids))) if len(rows) else ()
                ):
                    top_n.offer(
                        rows[chunk],
                        ids,
                        get_cell_scorer(cell_id)(batch.take(rows[chunk])),
                    )
            rows, ranks, ids, scores = top_n.entries()
            query_columns = {
                name: batch[name].take(rows) for name in (self.key, "list_size")
            }
            yield query_columns | {
                "rank": ranks,
                self.candidate_key: ids,
                "score": scores,
            }

    def _cells(self, block: pa.RecordBatch) -> list[pa.RecordBatch]:
        return [
            block.take(np.sort(rows))
            for rows in self.bounds.cells(block, self.cell_size)
        ]

    def _summaries(self, cells: list[pa.RecordBatch], home: int = 0) -> pa.RecordBatch:
        rows = [
            self.bounds.summarize(cell)
            | {"top_id": cell[self.candidate_key][-1], "home": home}
            for cell in cells
        ]
        return pa.RecordBatch.from_pylist(rows, self.summary_schema)

    def _bounded(
        self, queries: pa.RecordBatch, summaries: pa.RecordBatch
    ) -> Iterator[tuple]:
        bound_fn = self.bounds.bounder(summaries)
        return (
            (batch, bound_fn(batch) + BOUND_TOLERANCE)
            for batch in iter_scoring_batches(queries, len(summaries))
        )
