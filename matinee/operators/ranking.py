"""Ranking and row numbering that never shuffle a whole table or skewed group to a single task."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from matinee.functions.numeric import lookup_int_literal
from matinee.operators.staging import materialize


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit on both sides of the shuffle, so each task sends at most ``n`` rows per
    group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= n)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, with all its columns."""
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") == 1).drop("place")


def take_first_n(
    df: DataFrame, sort_keys: Sequence[Column | str], n: int, output_col: str
) -> DataFrame:
    """Return the ``n`` rows with the smallest ``sort_keys``, numbered from 1 in ``output_col``."""
    return (
        df.select(struct(*sort_keys).alias("key"), struct(*df.columns).alias("row"))
        .orderBy("key")
        .limit(n)
        .agg(sort_array(collect_list(struct("key", "row"))).alias("drawn"))
        .select(posexplode("drawn.row").alias("position", "row"))
        .select((col("position") + 1).alias(output_col), "row.*")
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive global row numbers following ``order_by``, which must have no ties.

    Rows are range-partitioned, and each partition is numbered by its own task. ``order_by`` should
    name plain columns, since a sort re-evaluates expressions for every comparison.
    """
    return add_row_numbers_by_offset(
        _range_partition_and_sort(df, order_by),
        ["sort_range"],
        "position",
        output_col,
        start,
    )


def add_running_total(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of the integer ``value_col`` over all preceding rows, using range partitions."""
    sorted_df = _range_partition_and_sort(df, order_by)
    partition_sums = dict(
        sorted_df.groupBy("sort_range").agg(F.sum(value_col)).collect()
    )
    offsets = [
        0,
        *accumulate(
            partition_sums.get(i, 0) for i in range(max(partition_sums, default=0))
        ),
    ]
    local_cumsum = F.sum(value_col).over(
        Window.partitionBy("sort_range").orderBy("position")
    )
    total = (
        lookup_int_literal(offsets, col("sort_range")) + local_cumsum - col(value_col)
    )
    return sorted_df.withColumn(output_col, total).drop("sort_range", "position")


def add_row_numbers_by_offset(
    df: DataFrame,
    partition_cols: Sequence[str],
    position_col: str,
    output_col: str,
    start: int = 0,
) -> DataFrame:
    """Convert consecutive per-partition positions to row numbers, in ``partition_cols`` order.

    ``partition_cols`` identify a Spark partition or a file split, so only one row per input task is
    collected and broadcast.
    """
    partition_stats = (
        df.groupBy(*partition_cols)
        .agg(F.min(position_col).alias("first"), count("*").alias("length"))
        .toArrow()
        .sort_by([(column, "ascending") for column in partition_cols])
    )
    lengths = partition_stats["length"].to_numpy()
    offsets = start + np.cumsum(lengths) - lengths - partition_stats["first"].to_numpy()
    offset_table = partition_stats.select(partition_cols).append_column(
        "shift", pa.array(offsets, pa.int64())
    )
    return (
        df.join(
            broadcast(df.sparkSession.createDataFrame(offset_table)),
            list(partition_cols),
        )
        .withColumn(output_col, col(position_col) + col("shift"))
        .drop(*partition_cols, position_col, "shift")
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    position_cols = {
        "sort_range": spark_partition_id(),
        "position": monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order_by).withColumns(position_cols))
