"""Materialize intermediate results so they are computed once and survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, expr, lit
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from matinee.session import (
    broadcast_bytes,
    new_scratch_path,
    parallelism,
    get_shared_dir,
)
from matinee.sources import files

_CACHED_PARTITION_ROWS = 4_000_000


@dataclass(frozen=True)
class Staged:
    """A materialized DataFrame with measured size statistics that are safe to use for planning."""

    frame: DataFrame
    n_rows: int
    n_bytes: int
    totals: dict[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the table is within the session's broadcast threshold."""
        return self.n_bytes <= broadcast_bytes(self.frame.sparkSession)

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if and only if it is small."""
        return broadcast(self.frame) if self.is_small else self.frame

    def holding(self, view: DataFrame) -> "Staged":
        """Wrap a renamed or narrowed view of the table, keeping the size as an upper bound."""
        return replace(self, frame=view)


def materialize(rows: DataFrame, columnar: bool = False) -> DataFrame:
    """Eagerly compute ``rows`` and store the result in the cluster's shared directory.

    The default is a checkpoint, which is fast to write and which Spark can clean up once it is
    unused. ``columnar`` writes Parquet instead, deleted when the application exits. This suits
    large tables that are scanned repeatedly for a few columns at a time. Iterative algorithms need
    it too: a checkpoint keeps its plan's size estimate, which repeated joins inflate until query
    planning stalls.
    """
    spark = rows.sparkSession
    if not columnar:
        get_shared_dir(spark)
        return rows.checkpoint()
    scratch_dir = new_scratch_path(spark, "scratch")
    rows.write.parquet(scratch_dir)
    files.delete_on_exit(spark, scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


def stage(rows: DataFrame, columnar: bool = False, **aggregates: Column) -> Staged:
    """Materialize ``rows``, measuring their size and any named aggregates in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation,
        expr("count(*) AS n_rows"),
        coalesce(F.sum(estimate_row_bytes(rows)), lit(0)).alias("n_bytes"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    materialized_df = materialize(observed_df, columnar)
    metrics = observation.get
    return Staged(
        materialized_df, metrics.pop("n_rows"), metrics.pop("n_bytes"), metrics
    )


def ensure_staged(rows: DataFrame | Staged) -> Staged:
    """Stage ``rows`` unless they are already staged."""
    return rows if isinstance(rows, Staged) else stage(rows)


@contextmanager
def held_by(rows: DataFrame, key: str, n_rows: int) -> Iterator[DataFrame]:
    """Cache materialized rows, partitioned and sorted by ``key``, until the context exits.

    This avoids a shuffle on ``key`` in every iteration of a loop. Lost partitions are recomputed
    from the shared directory.
    """
    n_partitions = max(
        n_rows // _CACHED_PARTITION_ROWS + 1, parallelism(rows.sparkSession)
    )
    cached_df = rows.repartition(n_partitions, key).sortWithinPartitions(key).persist()
    try:
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Return an expression that estimates each row's in-memory size in bytes."""
    return expr(
        " + ".join(_byte_size_sql(f"`{f.name}`", f.dataType) for f in rows.schema)
    )


def _byte_size_sql(value_sql: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's in-memory size, counting eight bytes per number."""
    if isinstance(data_type, StructType):
        return " + ".join(
            _byte_size_sql(f"{value_sql}.`{f.name}`", f.dataType) for f in data_type
        )
    if isinstance(data_type, StringType | BinaryType):
        return f"8L + coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, ArrayType):
        base_size_sql = f"8L + coalesce(8L * array_size({value_sql}), 0)"
        if isinstance(data_type.elementType, StringType):
            return f"{base_size_sql} + octet_length(concat_ws('', {value_sql}))"
        if isinstance(data_type.elementType, ArrayType | StructType):
            merge_sql = f"(total, item) -> total + {_byte_size_sql('item', data_type.elementType)}"
            return f"{base_size_sql} + coalesce(aggregate({value_sql}, 0L, {merge_sql}), 0)"
        return base_size_sql
    return "8L"
