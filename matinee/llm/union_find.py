"""Connected components of an edge table via union-find, in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from matinee.operators.joins import attach
from matinee.operators.staging import Staged, stage
from matinee.session import parallelism

_ROWS_PER_PARTITION = 2_000_000


def find_roots(edges_df: DataFrame) -> Staged:
    """Given edges between ``doc_id`` and ``parent``, map each id to the smallest in its component.

    The result has the same two columns and omits the roots themselves. Every id points to its
    smallest neighbour. Each iteration merges its other neighbours' trees with its own (union) and
    moves all pointers to their grandparents (path halving), until every tree is a star.
    """
    # A checkpoint would retain the plan's size estimate, which each iteration raises to a power.
    edges = stage(_orient_edges(edges_df, "doc_id", "parent"), columnar=True)
    while True:
        n_partitions = max(
            edges.n_rows // _ROWS_PER_PARTITION, parallelism(edges_df.sparkSession)
        )
        pointers = stage(
            edges.frame.groupBy("doc_id")
            .agg(F.min("parent").alias("first"))
            .coalesce(n_partitions)
        )
        grandparents = pointers.frame.toDF("parent", "grandparent")
        joined = attach(
            attach(edges.frame, pointers, "doc_id"),
            pointers.holding(grandparents),
            "parent",
            "left",
        )
        if pointers.n_rows == edges.n_rows and joined.dropna().isEmpty():
            return edges
        src = when(col("parent") == col("first"), col("doc_id")).otherwise(col("first"))
        relinked = joined.select(
            src.alias("one"), coalesce("grandparent", "parent").alias("other")
        )
        next_edges = _orient_edges(relinked, "one", "other").distinct()
        edges = stage(next_edges.coalesce(n_partitions), columnar=True)


def _orient_edges(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Drop self-loops and direct each edge from the larger id to the smaller."""
    return edges_df.where(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("doc_id"),
        least(src_col, dst_col).alias("parent"),
    )
