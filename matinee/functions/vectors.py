"""Expressions for dense vectors in ``array<double>`` columns and for MLlib sparse vectors."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    collect_list,
    expr,
    from_json,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
    zip_with,
)
from pyspark.sql.types import StructField, StructType


def total(vector: Column | str) -> Column:
    """Sum the elements of a vector."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two vectors of the same size."""
    return total(zip_with(left, right, lambda a, b: a * b))


def norm(vector: Column | str) -> Column:
    """Compute the L2 norm of a vector."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def scaled(vector: Column | str, factor: Column) -> Column:
    """Multiply a vector by a scalar."""
    return zip_with(vector, array_repeat(factor, F.size(vector)), lambda a, b: a * b)


def weighted_sum(vector_col: str, weight_col: str, size: int) -> Column:
    """Aggregate a group's vectors into their weighted sum, ignoring nulls.

    Using one built-in sum per element enables partial aggregation before the shuffle, so each task
    emits a single vector per group, regardless of group size.
    """
    sums = ", ".join(
        f"coalesce(sum(`{weight_col}` * `{vector_col}`[{i}]), 0D)" for i in range(size)
    )
    return expr(f"CAST(array({sums}) AS ARRAY<DOUBLE>)")


def sparse_vector(size: int, index: Column, value: Column) -> Column:
    """Aggregate a group's (index, value) pairs into an MLlib sparse vector. Indices must differ."""
    entry = struct(index.cast("int").alias("index"), value.alias("value"))
    entries = sort_array(collect_list(entry))
    # Spark SQL has no VectorUDT constructor, but parsing the underlying struct avoids a Python UDF.
    udt_struct = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        entries["index"].alias("indices"),
        entries["value"].alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return from_json(to_json(struct(udt_struct.alias("vector"))), schema)["vector"]
