"""Exact nearest-neighbour search among the items of one table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, sha2, struct, to_json, when

from matinee.functions.numeric import EPSILON, is_finite, score_order
from matinee.functions.vectors import norm
from matinee.operators.angles import AngularBounds, vector_scorer
from matinee.operators.joins import attach
from matinee.operators.pruning import CellBounds, pruned_top_n
from matinee.operators.ranking import top_per_group
from matinee.operators.staging import materialize, stage
from matinee.operators.tiles import Scorer


def signature(columns: Sequence[str]) -> Column:
    """Return a SHA-256 hash of the given columns, used as a deduplication key."""
    return sha2(to_json(struct(*columns)), 256)


def limit_duplicates(items: DataFrame, key: str, n: int) -> DataFrame:
    """Keep the ``n`` items with the highest ids for each ``signature``, adding their ``rank``.

    Duplicates score the same and ties go to the higher id, so no other duplicate can reach a top-``n``
    list.
    """
    return top_per_group(items, ["signature"], [desc(key)], n)


def find_nearest_items(
    items: DataFrame,
    key: str,
    neighbor_key: str,
    scorer: Scorer,
    bounds: CellBounds,
    n: int,
    self_similarity: float | None = None,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Find each item's ``n`` nearest neighbours: ``key``, ``rank``, ``neighbor_key``, ``similarity``.

    Items with the same ``signature`` share a single query. An item is excluded from its own
    neighbours unless ``self_similarity`` is set, in which case it is ranked with that value. If
    ``wanted`` is given, only the items whose keys it contains are queried.
    """
    representatives = stage(limit_duplicates(items, key, n + 1))
    candidates = representatives.holding(
        representatives.frame.drop("signature", "rank")
    )
    queries = representatives.frame.where(col("rank") == 1).drop(key, "rank")
    if wanted is not None:
        items = items.join(wanted, key, "left_semi")
        queries = queries.join(
            items.select("signature").distinct(), "signature", "left_semi"
        )
    top_matches = pruned_top_n(
        candidates, key, queries, "signature", scorer, bounds, n + 1
    )
    neighbors_by_signature = top_matches.select(
        "signature", col(key).alias(neighbor_key), "score"
    )
    similarity = when(col(key) != col(neighbor_key), col("score")).otherwise(
        self_similarity
    )
    pairs = (
        attach(items.select(key, "signature"), neighbors_by_signature, "signature")
        .select(key, neighbor_key, similarity.alias("similarity"))
        .where(col("similarity").isNotNull())
    )
    order = score_order(col("similarity"), neighbor_key, high_ids_first=True)
    return top_per_group(pairs, [key], order, n).select(
        key, "rank", neighbor_key, "similarity"
    )


def find_nearest_vectors(
    df: DataFrame,
    key: str,
    vector_col: str,
    neighbor_key: str,
    n: int,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Run ``find_nearest_items`` on dense vectors, using cosine similarity with angular pruning.

    Vectors that are null, contain a null or non-finite element, or have a near-zero norm are
    excluded. Only vectors of the same dimension are compared.
    """
    valid_vectors = (
        df.select(key, col(vector_col).cast("array<double>").alias("vector"))
        .withColumn("norm", norm("vector"))
        .where(is_finite(col("norm")) & (col("norm") >= EPSILON))
        .withColumn("signature", signature(["vector"]))
    )
    metric = vector_scorer, AngularBounds()
    return find_nearest_items(
        materialize(valid_vectors), key, neighbor_key, *metric, n, wanted=wanted
    )
