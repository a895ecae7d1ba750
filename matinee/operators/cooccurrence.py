"""Dot products between the movie columns of the rating matrix.

A self-join on the user would produce a row for every pair of movies that each user rated. Instead,
movies are partitioned into blocks and users into shards, and each task multiplies two blocks over
one shard. This pre-aggregates the products within each task and mitigates skew: a popular movie is
spread over many shards, and a heavy user over many blocks. A movie's products stay split by
neighbour block, so no row is longer than a block, however many movies it shares a rater with. Each
task processes its shard in chunks of users, keeping only that chunk and the running sums in memory.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import replace
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
)
from pyspark.sql.pandas.types import from_arrow_schema

from matinee.functions.numeric import hash_bucket
from matinee.operators.arrays import (
    SparseVectors,
    to_list_array,
    flat,
    release_memory,
    find_run_starts,
    iter_scoring_batches,
    rebatch_by_key,
)
from matinee.operators.joins import attach
from matinee.operators.ranking import add_row_numbers
from matinee.operators.staging import Staged, stage
from matinee.operators.tiles import MAX_TASKS, as_table, to_single_batch
from matinee.session import parallelism, tile_bytes

# Memory footprint of one product with its neighbour id, and of one cell with its indexes.
_PRODUCT_BYTES, _CELL_BYTES = 16, 64
# Smaller shards would emit partial sums for mostly the same movie pairs, with little pre-aggregation.
_MIN_SHARD_CELLS = 75_000
# Number of cells from its shard that a task multiplies at a time.
_CHUNK_CELLS = 1 << 17

_PRODUCTS = pa.schema(
    {
        "movie_id": pa.int64(),
        "neighbor_block": pa.int32(),
        "neighbor_ids": pa.list_(pa.int64()),
        "products": pa.list_(pa.float64()),
    }
)
_COUNTED_PRODUCTS = _PRODUCTS.append(pa.field("n_common", pa.list_(pa.float64())))


def movies_per_block(spark: SparkSession) -> int:
    """Return the number of movies whose pairwise products fit in one tile."""
    return max(math.isqrt(tile_bytes(spark) // _PRODUCT_BYTES), 1)


def with_blocks(movies: Staged) -> Staged:
    """Add a ``block`` column, assigning movies to blocks by descending ``n_raters``.

    Most ratings then fall in the first block, so a typical user touches few blocks.
    """
    size = movies_per_block(movies.frame.sparkSession)
    if movies.n_rows <= size:
        return replace(movies, frame=movies.frame.withColumn("block", lit(0)))
    ranked = add_row_numbers(movies.frame, [desc("n_raters"), "movie_id"], "block")
    return stage(ranked.withColumn("block", expr(f"CAST(block DIV {size} AS INT)")))


def compute_column_products(
    cells: DataFrame, n_cells: int, n_movies: int, count_common: bool = False
) -> DataFrame:
    """Compute the non-zero dot products between movie columns.

    Returns ``neighbor_ids`` and ``products`` for each ``movie_id`` and ``neighbor_block``.

    ``cells`` has ``user_id``, ``movie_id``, the movie's ``block`` and a ``value``, with at most
    ``n_cells`` rows and ``n_movies`` movies. Only movies flagged ``is_target`` are multiplied with
    the others. Each movie is included among its own neighbours. ``count_common`` adds ``n_common``,
    the number of users contributing to each product.
    """
    spark = cells.sparkSession
    schema = _COUNTED_PRODUCTS if count_common else _PRODUCTS
    n_blocks = max(math.ceil(n_movies / movies_per_block(spark)), 1)
    block_size = min(n_movies, movies_per_block(spark))
    block_cells = cells.select("user_id", "movie_id", "value", "block", "is_target")
    if n_blocks == 1:
        routed = block_cells.withColumns({"pair": lit(0), "load": lit(max(n_cells, 1))})
    else:
        routed, n_cells = _route_to_block_pairs(block_cells, n_blocks)

    cells_per_core = max(n_cells / parallelism(spark), _MIN_SHARD_CELLS)
    shard_cells = math.ceil(min(cells_per_core, tile_bytes(spark) / _CELL_BYTES))
    n_tasks = min(max(math.ceil(n_cells / shard_cells), 1), MAX_TASKS)
    shard = hash_bucket(ceil(col("load") / shard_cells), "user_id")

    def multiply_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            rows[start:end]
            for rows in rebatch_by_key(batches, "user_id", _CHUNK_CELLS)
            for start, end in pairwise(
                [*find_run_starts(flat(rows["pair"])), len(rows)]
            )
        )
        for _, tile_chunks in groupby(chunks, lambda chunk: chunk["pair"][0].as_py()):
            for partial_sums in _compute_tile_products(
                tile_chunks, block_size, count_common
            ):
                yield from as_table([partial_sums], schema).to_batches()
        release_memory()

    def sum_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum rows by movie and block. A batch's last group may continue in the next batch."""
        carryover = []
        for chunk in (
            chunk
            for batch in batches
            for chunk in iter_scoring_batches(batch, block_size)
        ):
            rows = pa.concat_batches([*carryover, chunk.cast(schema)])
            sums = as_table(_merge_partial_sums(rows), schema)
            carryover = [to_single_batch(sums[-1:])]
            yield from sums[:-1].to_batches()
        yield from carryover
        release_memory()

    return (
        routed.withColumn("task", hash_bucket(n_tasks, "pair") + shard)
        .drop("load")
        .repartitionById(n_tasks, "task")
        .sortWithinPartitions("pair", "user_id")
        .mapInArrow(multiply_blocks, from_arrow_schema(schema))
        .repartition("movie_id", "neighbor_block")
        .sortWithinPartitions("movie_id", "neighbor_block")
        .mapInArrow(sum_partials, from_arrow_schema(schema))
    )


def _route_to_block_pairs(cells: DataFrame, n_blocks: int) -> tuple[DataFrame, int]:
    """Replicate each cell for every pair of its own block and a block its user has ratings in.

    A non-target cell is only paired with blocks in which its user has rated a target movie.
    """
    by_block = cells.groupBy("user_id", col("block").alias("partner"))
    user_blocks = by_block.agg(bool_or("is_target").alias("has_target"))
    pair_id = least("block", "partner").cast("bigint") * n_blocks + greatest(
        "block", "partner"
    )
    paired = cells.join(user_blocks, "user_id").where("is_target OR has_target")
    routed = stage(paired.select(*cells.columns, pair_id.alias("pair")), columnar=True)
    pair_counts = routed.frame.groupBy("pair").agg(count("*").alias("load"))
    return attach(routed.frame, pair_counts, "pair"), routed.n_rows


def _compute_tile_products(
    chunks: Iterable[pa.RecordBatch], block_size: int, count_common: bool
) -> Iterator[dict]:
    """Yield the products between a tile's two blocks in both directions, or within its only block.

    Each chunk must hold all cells of its users, each of whom has ratings in every block of the tile.
    """
    accumulators = []
    for chunk in chunks:
        blocks = np.unique(flat(chunk["block"]))
        accumulators = accumulators or [
            _BlockSums(block, block_size, count_common) for block in blocks
        ]
        columns = [acc.columns(chunk) for acc in accumulators]
        for acc, left, right in zip(accumulators, columns, reversed(columns)):
            acc.add(left, right)
    for acc, other in zip(accumulators, reversed(accumulators)):
        yield from acc.rows(other)


class _BlockSums:
    """Accumulates one block's dot products with another, indexing movies as they are first seen."""

    def __init__(self, block: int, size: int, count_common: bool):
        self.block = block
        self.movie_ids = pd.Index([], dtype=np.int64)
        self._is_target = np.zeros(size, bool)
        self._products = np.zeros((size, size))
        self._n_common = np.zeros((size, size), np.int32) if count_common else None

    def columns(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        """Return one row per movie seen so far, with its ``users`` and ``values`` in this chunk."""
        cells = chunk.filter(flat(chunk["block"]) == self.block)
        ids = flat(cells["movie_id"])
        self.movie_ids = pd.Index(
            np.append(self.movie_ids, np.setdiff1d(ids, self.movie_ids))
        )
        indices = self.movie_ids.get_indexer(ids)
        self._is_target[indices] = flat(cells["is_target"])
        order = np.argsort(indices, kind="stable")
        counts = np.bincount(indices, minlength=len(self.movie_ids))
        users, values = (
            to_list_array(flat(cells[key])[order], counts)
            for key in ("user_id", "value")
        )
        return pa.record_batch(
            {"place": np.arange(len(counts)), "users": users, "values": values}
        )

    def add(self, left: pa.RecordBatch, right: pa.RecordBatch) -> None:
        """Accumulate the products of this block's ``columns`` with those of the other block."""
        values = flat(right["values"])
        count_common = self._n_common is not None
        vectors = SparseVectors(right["users"], values)
        indicators = count_common and SparseVectors(
            right["users"], np.ones_like(values)
        )
        for batch in iter_scoring_batches(
            left.filter(self._is_target[: len(left)]), len(right)
        ):
            indices = flat(batch["place"])
            users = batch["users"]
            values = flat(batch["values"])
            self._products[indices, : len(right)] += vectors.dot(users, values)
            if count_common:
                n_common = indicators.dot(users, np.ones_like(values))
                self._n_common[indices, : len(right)] += n_common.astype(np.int32)

    def rows(self, other: "_BlockSums") -> Iterator[dict]:
        """Yield the accumulated sums of the target movies in batches."""
        neighbor_ids = other.movie_ids.to_numpy()
        width = len(other.movie_ids)
        for indices in map(
            flat, iter_scoring_batches(pa.array(np.flatnonzero(self._is_target)), width)
        ):
            sums = {"products": self._products[indices, :width]}
            if self._n_common is not None:
                sums["n_common"] = self._n_common[indices, :width].astype(np.float64)
            mask = sums.get("n_common", sums["products"]) != 0
            counts = np.count_nonzero(mask, axis=1)
            sums["neighbor_ids"] = np.broadcast_to(neighbor_ids, mask.shape)
            list_columns = {
                name: to_list_array(matrix[mask], counts)
                for name, matrix in sums.items()
            }
            block = np.full(len(indices), other.block)
            yield list_columns | {
                "movie_id": self.movie_ids.to_numpy()[indices],
                "neighbor_block": block,
            }


def _merge_partial_sums(rows: pa.RecordBatch) -> Iterator[dict]:
    """Merge partial sums into one row per movie and block. The batch must be sorted by those keys."""
    keys = {name: flat(rows[name]) for name in rows.schema.names[:2]}
    is_new_group = np.any(
        [values[1:] != values[:-1] for values in keys.values()], axis=0
    )
    for start, end in pairwise([0, *np.flatnonzero(is_new_group) + 1, len(rows)]):
        group = rows[start:end]
        neighbor_ids, inverse = np.unique(
            flat(group["neighbor_ids"]), return_inverse=True
        )
        sums = {
            name: np.bincount(inverse, flat(group[name]))
            for name in rows.schema.names[3:]
        }
        row = {name: values[start] for name, values in keys.items()} | sums
        yield {name: [value] for name, value in row.items()} | {
            "neighbor_ids": [neighbor_ids]
        }
