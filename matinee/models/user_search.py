"""Approximate nearest-neighbour search for all users, with each pass linear in the user count.

Each pass assigns every user to a few buckets, sorts the entries by bucket key (``heading``) and
splits them into fixed-size pages. Only users on the same page are compared, so a popular movie
produces more pages rather than skew.

The cosine similarity of two users is dominated by their few strongest ratings, so the first pass
uses those as bucket keys. Later passes alternate between bucketing by the neighbours found so far,
which compares neighbours of neighbours, and bucketing by randomly sampled ratings.
"""

import logging
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    broadcast,
    col,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    rint,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from matinee.functions.numeric import EPSILON
from matinee.models.user_neighbors import UserNeighbors
from matinee.models.user_tiles import UserTile
from matinee.operators.arrays import flat, iter_scoring_batches
from matinee.operators.joins import attach
from matinee.operators.ranking import add_row_numbers, top_per_group
from matinee.operators.selection import top_n_per_row
from matinee.operators.splitting import sample_users
from matinee.operators.staging import materialize
from matinee.operators.tiles import as_table, to_single_batch

logger = logging.getLogger(__name__)

_EDGE_SCHEMA = pa.schema(
    {"user_id": pa.int64(), "neighbor_id": pa.int64(), "similarity": pa.float64()}
)


def find_approximate_neighbors(
    model: UserNeighbors,
    quality: float = 0.85,
    n_bucket_keys: int = 3,
    page_size: int = 1000,
    n_probes: int = 200,
) -> DataFrame:
    """Return each user's positive neighbours: ``rank``, ``neighbor_id`` and exact ``similarity``.

    The search is validated against the exact neighbours of ``n_probes`` random users. It runs
    until it recovers the fraction ``quality`` of their total similarity, with a margin of two
    standard errors. It converges because any two similar users can share a page in a random pass.

    The page size is fixed at ``page_size`` or four times the neighbour count, whichever is larger.
    """
    if not 0 <= quality <= 1 or min(n_bucket_keys, page_size, n_probes) < 1:
        raise ValueError("The quality is a share, and the other settings are positive.")
    n = model.n_neighbors
    page_size = max(page_size, 4 * model.n_neighbors)
    nonzero_users = model.everyone.frame.where(col("norm") > 0)
    users = model.everyone.holding(
        nonzero_users.withColumnRenamed("neighbor_id", "user_id")
    )
    probes = sample_users(users.frame.select("user_id"), n_probes)
    exact_neighbors = model.neighbors(
        model.matrix.histories_of(probes), alike_only=True
    )
    exact_totals = materialize(
        exact_neighbors.groupBy("user_id").agg(F.sum("similarity").alias("attainable"))
    )
    neighbors = None
    for iteration in count():
        if iteration % 2:
            entries = _bucket_by_neighbors(neighbors, iteration)
        else:
            entries = _bucket_by_strongest_ratings(
                users.frame, n_bucket_keys, iteration
            )
        numbered = add_row_numbers(entries, ["heading", "order", "user_id"], "entry")
        pages = numbered.select("user_id", expr(f"entry DIV {page_size} AS page"))
        edges = _compare_within_pages(attach(pages, users, "user_id"), n)
        neighbors = _keep_top_neighbors(
            edges.union(neighbors.drop("rank")) if iteration else edges, n
        )
        if _meets_quality_target(neighbors, exact_totals, quality):
            return neighbors


def _meets_quality_target(
    neighbors: DataFrame, exact_totals: DataFrame, quality: float
) -> bool:
    probe_neighbors = neighbors.join(broadcast(exact_totals), "user_id", "left_semi")
    approx_totals = probe_neighbors.groupBy("user_id").agg(
        F.sum("similarity").alias("found")
    )
    surplus = zeroifnull("found") - quality * col("attainable")
    lower_bound = avg(surplus) - 2 * stddev_pop(surplus) / sqrt(F.count("*"))
    comparison = exact_totals.join(approx_totals, "user_id", "left")
    (margin,) = comparison.agg(greatest(lower_bound, F.min(surplus))).first()
    logger.info("A probe's similarity is off its target by %s", margin)
    return margin is None or margin >= -EPSILON


def _bucket_by_strongest_ratings(
    users: DataFrame, n_bucket_keys: int, iteration: int
) -> DataFrame:
    """Bucket users by their strongest ratings, using their other bucket keys as the sort key.

    After the first pass, rating strengths are randomly scaled and the sort key is random.
    """

    def to_weighted_key(movie_id: Column, value: Column) -> Column:
        random_divisor = (
            pmod(xxhash64(lit(iteration), movie_id), 1 << 20) + 1 if iteration else 1
        )
        bucket_key = xxhash64(lit(iteration), movie_id, value > 0)
        return struct(
            (value * value / random_divisor).alias("strength"),
            bucket_key.alias("opinion"),
        )

    ranked = sort_array(zip_with("movie_ids", "values", to_weighted_key), asc=False)
    top_keys = F.slice(ranked, 1, n_bucket_keys)["opinion"].alias("opinions")
    other_keys = array_remove("opinions", col("heading"))
    return (
        materialize(users.select("user_id", top_keys))
        .withColumn("heading", explode("opinions"))
        .select(
            "heading",
            (_random_sort_key(iteration) if iteration else other_keys).alias("order"),
            "user_id",
        )
    )


def _bucket_by_neighbors(neighbors: DataFrame, iteration: int) -> DataFrame:
    """Build one bucket per user, containing their neighbours and reverse neighbours."""
    symmetric_edges = array(
        struct(col("user_id").alias("heading"), col("neighbor_id").alias("user_id")),
        struct(col("neighbor_id").alias("heading"), col("user_id").alias("user_id")),
    )
    return (
        neighbors.select(inline(symmetric_edges))
        .distinct()
        .withColumn("order", _random_sort_key(iteration))
    )


def _random_sort_key(seed: int) -> Column:
    return xxhash64(lit(seed), "heading", "user_id")


def _compare_within_pages(pages: DataFrame, n: int) -> DataFrame:
    def find_page_neighbors(page: pa.Table) -> pa.Table:
        _, unique_idx = np.unique(page["user_id"], return_index=True)
        users = to_single_batch(page.take(unique_idx))
        tile, results = UserTile(users), []
        for batch in iter_scoring_batches(users, len(users)):
            cosines = tile.cosines(batch)
            rows, columns, _ = top_n_per_row(
                cosines, np.full(len(batch), n), later_first=True
            )
            results.append(
                {
                    "user_id": flat(batch["user_id"])[rows],
                    "neighbor_id": flat(users["user_id"])[columns],
                    "similarity": cosines[rows, columns],
                }
            )
        return as_table(results, _EDGE_SCHEMA)

    grouped = pages.withColumn("neighbor_id", col("user_id")).groupBy("page")
    return grouped.applyInArrow(find_page_neighbors, from_arrow_schema(_EDGE_SCHEMA))


def _keep_top_neighbors(edges: DataFrame, n: int) -> DataFrame:
    # Summation order varies between pages; round so that floating-point noise can't break ties.
    deduplicated = (
        edges.where(col("similarity") >= EPSILON)
        .groupBy("user_id", "neighbor_id")
        .agg((rint(F.max("similarity") * 1e12) / 1e12).alias("similarity"))
    )
    ranked = top_per_group(
        deduplicated, ["user_id"], [desc("similarity"), desc("neighbor_id")], n
    )
    return materialize(
        ranked.select("user_id", "rank", "neighbor_id", "similarity"), columnar=True
    )
