"""Exact scoring of many queries against many candidates, without materializing a cross join.

Both sides are partitioned by measured size, and each task processes a *tile*: one shard of queries
and one block of candidates. Spark shuffles the queries to the task, which reads its candidates from
shared storage, scores the tile as a matrix and returns only the top N per query. Key skew cannot
make one tile larger than the others, and the same task code handles a catalog of one block or of
thousands.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, greatest, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from matinee.concurrency import locked_cached_property
from matinee.functions.numeric import hash_bucket, lookup_int_literal, score_order
from matinee.operators.arrays import flat, release_memory, iter_scoring_batches
from matinee.operators.ranking import add_running_total, top_per_group
from matinee.operators.selection import top_n_per_row
from matinee.operators.shelf import is_arrow_readable, shelve
from matinee.operators.staging import (
    Staged,
    ensure_staged,
    materialize,
    estimate_row_bytes,
    stage,
)
from matinee.session import parallelism, tile_bytes

# Per-tile limits in addition to the byte budget. They keep results small and retries cheap.
MAX_CANDIDATES = 500_000
MAX_QUERIES = 20_000
MAX_PAIRS = 2_000_000_000
# Smaller tiles don't justify the task overhead, and more tasks per stage overload Spark.
MIN_PAIRS = 250_000
MAX_TASKS = 200_000
# Growth factor for the number of blocks in each successive round.
WAVE_GROWTH = 8
# Size of the block chunk that a task holds in memory during a streaming scan (``sweep``).
STRETCH_BYTES = 24 << 20
# Maximum block size for cell-based search, which holds several copies while building the cells.
MAX_SEARCH_BYTES = 32 << 20
# Maximum total size of a tile's queries. A task holds several copies in addition to its block.
MAX_QUERY_BYTES = 32 << 20

# Identifies a query, and is hashed to distribute queries evenly across tiles.
Key = Column | str
# Re-reads a tile's block in small batches, selecting the given columns (all by default).
BlockReader = Callable[..., Iterable[pa.RecordBatch]]
# Takes a tile's queries and candidates, and yields result columns by name.
TileFunction = Callable[..., Iterator[Mapping]]
# Like TileFunction, but takes the candidates as a stream of batches.
SweepFunction = Callable[[pa.RecordBatch, Iterable[pa.RecordBatch]], Iterator[Mapping]]
# Takes a tile's candidates, and returns a function that maps a query batch to its score matrix.
Scorer = Callable[..., Callable[[pa.RecordBatch], np.ndarray]]


@dataclass(frozen=True)
class CandidateBlocks:
    """Candidates partitioned by ``block``. Each task receives its block sorted by ``key``.

    A candidate may span several rows, each holding a chunk of the array columns in ``in_pieces``.
    Tasks never load those columns in full: they receive one row per candidate without them, and
    the tile function or scorer gets a ``BlockReader`` as an extra argument to stream them.
    """

    rows: DataFrame
    key: str
    count: int
    n_rows: int
    in_pieces: Sequence[str] = ()

    @classmethod
    def of(
        cls,
        candidates: DataFrame | Staged,
        key: str,
        chunked_cols: Sequence[str] = (),
        spread: bool = False,
    ) -> "CandidateBlocks":
        """Hash-partition candidates into as few blocks as the tile size allows.

        With ``spread``, create enough blocks to saturate the cluster, which copies less data when
        candidates outnumber queries.
        """
        staged = ensure_staged(candidates)
        spark = staged.frame.sparkSession
        n_parallel_blocks = min(
            parallelism(spark), staged.n_rows // math.isqrt(MIN_PAIRS)
        )
        n_blocks = max(
            count_required_blocks(staged), n_parallel_blocks if spread else 1
        )
        blocks_df = staged.frame.withColumn("block", hash_bucket(n_blocks, key))
        return cls(blocks_df, key, n_blocks, staged.n_rows, chunked_cols)

    @classmethod
    def for_sweep(cls, candidates: Staged, key: str) -> "CandidateBlocks":
        """Partition candidates by byte size only, since ``sweep`` streams a block in chunks."""
        n_blocks = math.ceil(
            max(candidates.n_bytes / tile_bytes(candidates.frame.sparkSession), 1)
        )
        blocks_df = candidates.frame.withColumn("block", hash_bucket(n_blocks, key))
        return cls(blocks_df, key, n_blocks, candidates.n_rows)

    @classmethod
    def in_order(
        cls,
        candidates: Staged,
        key: str,
        heading: Column,
        chunked_cols: Sequence[str] = (),
        budget: int | None = None,
    ) -> "CandidateBlocks":
        """Range-partition candidates by the sort key ``heading`` to co-locate similar ones."""
        if count_required_blocks(candidates, budget) == 1:
            return cls.of(candidates, key, chunked_cols)
        df = candidates.frame
        sizes_df = df.groupBy(key).agg(
            F.min(heading).alias("heading"), F.sum(estimate_row_bytes(df)).alias("load")
        )
        packed_df = packed(sizes_df, ["heading", key], budget)
        block_map = stage(packed_df.select(key, "block"), last=F.max("block"))
        blocks_df = df.hint("merge").join(block_map.for_join(), key)
        return cls(
            blocks_df,
            key,
            (block_map.totals["last"] or 0) + 1,
            block_map.n_rows,
            chunked_cols,
        )

    @property
    def is_whole(self) -> bool:
        """Whether all candidates fit in one block, so per-tile results need no merging."""
        return self.count == 1

    def block_of(self, key: str) -> Column:
        """Return the block that ``of`` assigns to the candidate id in column ``key``."""
        return hash_bucket(self.count, key)

    def map_all(
        self, queries: Staged, key: Key, func: TileFunction, schema: str
    ) -> DataFrame:
        """Apply ``func`` to tiles that cover every query-candidate pair exactly once."""
        n_shards = self._shards(queries.n_rows, queries.n_bytes, self.count)
        block_ids = explode(sequence(lit(0), lit(self.count - 1)))
        routed_df = queries.frame.withColumn("block", block_ids)
        return self._map(routed_df, key, [n_shards] * self.count, func, schema)

    def map_routed(
        self, queries: DataFrame | Staged, key: Key, func: TileFunction, schema: str
    ) -> DataFrame:
        """Apply ``func`` to tiles, routing each query only to the block in its ``block`` column.

        Blocks with more queries get more tasks, to handle skew.
        """
        staged = ensure_staged(queries)
        if self.is_whole:
            query_counts = {0: staged.n_rows}
        else:
            query_counts = dict(staged.frame.groupBy("block").count().collect())
        bytes_per_query = staged.n_bytes / max(staged.n_rows, 1)
        row_counts = [query_counts.get(block, 0) for block in range(self.count)]
        shard_counts = [
            self._shards(n, n * bytes_per_query, len(query_counts)) for n in row_counts
        ]
        return self._map(staged.frame, key, shard_counts, func, schema)

    def sweep(
        self, queries: Staged, key: Key, func: SweepFunction, schema: str
    ) -> DataFrame:
        """Like ``map_all``, but stream each block in independently sorted chunks."""
        n_shards = self._shards(queries.n_rows, queries.n_bytes, self.count)
        shard = hash_bucket(max(n_shards, 1), key)
        return self.sweep_shards(queries.frame, shard, n_shards, func, schema)

    def sweep_shards(
        self,
        queries: DataFrame,
        shard: Column,
        n_shards: int,
        func: SweepFunction,
        schema: str,
    ) -> DataFrame:
        """Like ``sweep``, but group queries into tiles by an explicit zero-based ``shard``."""
        candidate_key = self.key

        def apply_to_chunks(
            query_batch: pa.RecordBatch, read: BlockReader
        ) -> Iterator[dict]:
            return func(
                query_batch, _coalesce_batches(read(), candidate_key, STRETCH_BYTES)
            )

        routed_df = queries.withColumn(
            "block", explode(sequence(lit(0), lit(self.count - 1)))
        )
        return self._tiles(
            routed_df, shard, [n_shards] * self.count, apply_to_chunks, schema
        )

    def top(
        self,
        queries: DataFrame | Staged,
        key: str,
        scorer: Scorer,
        n: int | str,
        *,
        high_ids_first: bool,
        by_magnitude: bool = False,
        among: str | None = None,
        variant: str | None = None,
    ) -> DataFrame:
        """Return the top ``n`` candidates per query, with both keys, ``rank`` and ``score``.

        ``n`` is an integer or the name of a query column. A NaN score excludes a pair, and ties at
        nine decimal places are broken by candidate id. If ``among`` names a boolean column, the
        scorer receives all rows of a block but scores only the flagged ones. If ``variant`` names
        an output column, the scorer returns a stack of matrices, each ranked separately. Queries
        with a ``block`` column are scored only against those blocks, which may share candidates.
        """
        staged = ensure_staged(queries)
        candidate_key = self.key

        def rank_tile(
            query_batch: pa.RecordBatch, block: pa.RecordBatch, *read
        ) -> Iterator[dict]:
            ids = block.select([candidate_key])
            candidates = ids.filter(block[among]) if among else ids
            if not len(candidates):
                return
            score_fn = scorer(block, *read)
            for batch in iter_scoring_batches(query_batch, len(candidates)):
                list_sizes = (
                    flat(batch[n]) if isinstance(n, str) else np.full(len(batch), n)
                )
                score_matrices = score_fn(batch).reshape(
                    -1, len(batch), len(candidates)
                )
                for variant_idx, scores in enumerate(score_matrices):
                    sort_values = np.abs(scores) if by_magnitude else scores
                    rows, columns, ranks = top_n_per_row(
                        sort_values, list_sizes, high_ids_first
                    )
                    yield {
                        key: flat(batch[key])[rows],
                        "rank": ranks,
                        candidate_key: flat(candidates[candidate_key])[columns],
                        "score": scores[rows, columns],
                        "size": list_sizes[rows],
                        "variant": np.full(len(rows), variant_idx),
                    }

        schema = (
            f"{key} {staged.frame.schema[key].dataType.simpleString()}, rank int, "
            f"{candidate_key} bigint, score double, size bigint, variant int"
        )
        if "block" in staged.frame.columns:
            scored_df = self.map_routed(staged, key, rank_tile, schema)
            dedup_keys = key, "variant", candidate_key, "size"
            top_df = scored_df.groupBy(*dedup_keys).agg(
                *(F.max(c).alias(c) for c in ("rank", "score"))
            )
        else:
            top_df = self.map_all(staged, key, rank_tile, schema)
        if not self.is_whole:
            max_list_size = (
                staged.frame.agg(F.max(n)).first()[0] if isinstance(n, str) else n
            )
            sort_score = F.abs("score") if by_magnitude else col("score")
            order = score_order(sort_score, candidate_key, high_ids_first)
            merged_df = top_per_group(
                top_df, [key, "variant"], order, max_list_size or 0
            )
            top_df = merged_df.where(col("rank") <= col("size"))
        variant_cols = [col("variant").alias(variant)] if variant else []
        return top_df.select(key, *variant_cols, "rank", candidate_key, "score")

    def _shards(self, n_queries: int, n_bytes: float, n_active_blocks: int) -> int:
        """Return the number of query shards for a block, given how many blocks have queries."""
        spark = self.rows.sparkSession
        n_pairs = n_queries * self.n_rows / self.count
        lower_bounds = (
            n_bytes / min(tile_bytes(spark), MAX_QUERY_BYTES),
            n_queries / MAX_QUERIES,
            n_pairs / MAX_PAIRS,
            min(parallelism(spark) / max(n_active_blocks, 1), n_pairs / MIN_PAIRS),
        )
        return min(math.ceil(max(lower_bounds)), n_queries)

    @locked_cached_property
    def _shelf(self) -> Callable[..., Iterator[pa.RecordBatch]] | None:
        """Executor-side block reader, if available. Blocks are written once for all passes."""
        if not is_arrow_readable(self.rows.sparkSession):
            return None
        return shelve(
            self.rows if self.is_whole else self.rows.hint("rebalance", "block")
        )

    def _map(
        self,
        queries: DataFrame,
        key: Key,
        shard_counts: list[int],
        func: TileFunction,
        schema: str,
    ) -> DataFrame:
        """Hash-partition queries into tiles by key, and pass each tile its block as one batch."""
        candidate_key = self.key
        chunked_cols = self.in_pieces
        loaded_cols = [
            name for name in self.rows.columns if name not in ("block", *chunked_cols)
        ]

        def apply_to_block(
            query_batch: pa.RecordBatch, read: BlockReader
        ) -> Iterator[dict]:
            for block in _coalesce_batches(read(loaded_cols), candidate_key, math.inf):
                if chunked_cols:
                    first_indices = np.unique(
                        flat(block[candidate_key]), return_index=True
                    )[1]
                    yield from func(query_batch, block.take(first_indices), read)
                else:
                    yield from func(query_batch, block)

        shard = hash_bucket(lookup_int_literal(shard_counts, col("block")), key)
        return self._tiles(queries, shard, shard_counts, apply_to_block, schema)

    def _tiles(
        self,
        queries: DataFrame,
        shard: Column,
        shard_counts: list[int],
        func: Callable[[pa.RecordBatch, BlockReader], Iterator[Mapping]],
        schema: str,
    ) -> DataFrame:
        """Assign tile ids block by block, shuffle queries to their tiles and apply ``func``.

        Blocks are replicated to each tile only if tasks cannot read from shared storage.
        """
        arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
        read_block = self._shelf

        def process_tile(tile_queries: pa.Table, read: BlockReader) -> pa.Table:
            if not tile_queries:
                return arrow_schema.empty_table()
            result = as_table(func(to_single_batch(tile_queries), read), arrow_schema)
            release_memory()
            return result

        def process_cogroup(tile_queries: pa.Table, candidates: pa.Table) -> pa.Table:
            def read(columns: Sequence[str] | None = None) -> list[pa.RecordBatch]:
                return candidates.select(
                    columns or candidates.column_names
                ).to_batches()

            return process_tile(tile_queries, read)

        def process_group(tile_queries: pa.Table) -> pa.Table:
            return process_tile(
                tile_queries, partial(read_block, tile_queries["block"][0].as_py())
            )

        def group_by_tile(df: DataFrame, tile: Column) -> GroupedData:
            tiled_df = df.withColumn("tile", tile)
            n_tasks = min(max(sum(shard_counts), 1), MAX_TASKS)
            # Regenerate column ids so both sides can derive from the same DataFrame.
            return (
                tiled_df.toDF(*tiled_df.columns)
                .repartitionById(n_tasks, "tile")
                .groupBy("tile")
            )

        n_shards = lookup_int_literal(shard_counts, col("block"))
        first_tile = lookup_int_literal([0, *accumulate(shard_counts)], col("block"))
        query_groups = group_by_tile(queries, (first_tile + shard).cast("int"))
        if read_block:
            return query_groups.applyInArrow(process_group, schema)
        tile_ids = explode(
            sequence(first_tile, first_tile + n_shards - 1).cast("array<int>")
        )
        active_df = self.rows.where(n_shards > 0)
        replicas = group_by_tile(
            active_df.repartition(parallelism(active_df.sparkSession), self.key),
            tile_ids,
        )
        return query_groups.cogroup(replicas).applyInArrow(process_cogroup, schema)


def search_block_bytes(candidates: Staged) -> int:
    """Return the byte budget per candidate block for cell-based search."""
    return min(tile_bytes(candidates.frame.sparkSession), MAX_SEARCH_BYTES)


def count_required_blocks(candidates: Staged, budget: int | None = None) -> int:
    """Return the minimum block count for a byte ``budget``, which defaults to the tile size."""
    blocks_by_size = candidates.n_bytes / (
        budget or tile_bytes(candidates.frame.sparkSession)
    )
    return math.ceil(max(blocks_by_size, candidates.n_rows / MAX_CANDIDATES, 1))


def packed(
    candidates: DataFrame, order_by: Sequence[Column | str], budget: int | None = None
) -> DataFrame:
    """Assign a ``block`` by cumulative ``load`` in bytes. Only a block's last row may overflow."""
    budget = budget or tile_bytes(candidates.sparkSession)
    sized_df = candidates.withColumn(
        "load", greatest("load", lit(budget // MAX_CANDIDATES))
    )
    cumulative_df = add_running_total(sized_df, order_by, "load", "block")
    return cumulative_df.withColumn("block", expr(f"CAST(block DIV {budget}L AS INT)"))


def split_into_rounds(n_blocks: int) -> Iterator[range]:
    """Yield geometrically growing block ranges, so each round can prune most of the next."""
    end = 0
    while (start := end) < n_blocks:
        end = min(WAVE_GROWTH * start + 1, n_blocks)
        yield range(start, end)


def top_n_with_shortlist(
    shortlist: CandidateBlocks,
    all_candidates: CandidateBlocks,
    queries: DataFrame,
    key: str,
    scorer: Scorer,
    is_final: Column,
    *,
    high_ids_first: bool,
) -> DataFrame:
    """Run ``CandidateBlocks.top`` for queries with a ``list_size``, trying a shortlist first.

    A full-length shortlist result is accepted if ``is_final`` holds for the query's columns and
    the result's lowest ``score``. Only the remaining queries are scored against all candidates.
    """
    staged = stage(queries)
    options = {
        "key": key,
        "scorer": scorer,
        "n": "list_size",
        "high_ids_first": high_ids_first,
    }
    top_df = materialize(shortlist.top(staged, **options))
    stats_df = top_df.groupBy(key).agg(
        F.count("*").alias("length"), F.min("score").alias("score")
    )
    is_resolved = coalesce((col("length") == col("list_size")) & is_final, lit(False))
    query_stats_df = staged.frame.join(stats_df, key, "left")
    unresolved = stage(query_stats_df.where(~is_resolved).select(*queries.columns))
    if not unresolved.n_rows:
        return top_df
    resolved_df = top_df.join(unresolved.for_join(), key, "left_anti")
    return resolved_df.unionByName(all_candidates.top(unresolved, **options))


def to_single_batch(table: pa.Table) -> pa.RecordBatch:
    """Combine the chunks of a non-empty table into a single record batch."""
    return table.combine_chunks().to_batches()[0]


def as_table(parts: Iterable[Mapping], schema: pa.Schema) -> pa.Table:
    """Concatenate partial results into one Arrow table with the schema that Spark expects."""
    batches = [pa.RecordBatch.from_pydict(dict(part), schema) for part in parts]
    return pa.Table.from_batches(batches, schema).combine_chunks()


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], key: str, n_bytes: float
) -> Iterator[pa.RecordBatch]:
    """Coalesce batches into chunks of about ``n_bytes``, each sorted by ascending ``key``."""
    buffer, buffer_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (buffer_bytes := buffer_bytes + batch.nbytes) >= n_bytes:
            yield _drain_sorted(buffer, key)
            buffer_bytes = 0
    if buffer:
        yield _drain_sorted(buffer, key)


def _drain_sorted(batches: list[pa.RecordBatch], key: str) -> pa.RecordBatch:
    """Drain ``batches`` into one sorted batch, copying one column at a time to limit memory use."""
    names = batches[0].schema.names
    columns = {
        name: pa.chunked_array([batch[name] for batch in batches]) for name in names
    }
    sort_indices = pc.sort_indices(columns[key])
    batches.clear()
    for name in columns:
        columns[name] = columns[name].combine_chunks()
        release_memory()
        columns[name] = columns[name].take(sort_indices)
        release_memory()
    return pa.record_batch(columns)
