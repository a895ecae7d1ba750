"""Linear algebra on tall matrices, stored as one vector per row.

The rows stay on the executors. Only results with one dimension as small as the number of factors are
collected to the driver.
"""

import threading
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, concat, lit

from matinee.operators.arrays import to_matrix, to_vector_array
from matinee.operators.staging import materialize

# Singular values below this fraction of the largest are treated as rounding noise.
RELATIVE_TOLERANCE = 1e-6

# MLlib's eigensolver keeps its state in static fields, so a JVM can only run one at a time.
_EIGENSOLVER_LOCK = threading.Lock()


def truncated_svd(
    df: DataFrame, n_columns: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute up to ``k`` singular values and right singular vectors of a column of MLlib vectors.

    Uses MLlib's Lanczos method, which makes one distributed pass over the rows per iteration. The
    rows are therefore cached, and a lost partition is reloaded from shared storage.
    """
    matrix = RowMatrix(
        materialize(MLUtils.convertVectorColumnsFromML(df)), numCols=n_columns
    )
    # Cache the JVM RDD directly, since PySpark's wrapper would serialize the rows through Python.
    cached_rdd = matrix._java_matrix_wrapper._java_model.rows().cache()
    try:
        with _EIGENSOLVER_LOCK:
            svd = matrix.computeSVD(min(k, n_columns), rCond=RELATIVE_TOLERANCE)
    finally:
        cached_rdd.unpersist(False)
    return svd.s.toArray(), normalize_signs(svd.V.toArray())


def normalize_signs(vectors: np.ndarray) -> np.ndarray:
    """Flip column signs so that each column's largest-magnitude entry is positive, for determinism."""
    if not vectors.size:
        return vectors
    return vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])]
    )


def inner_products(
    df: DataFrame, left: Column, right: Column, shape: tuple[int, int]
) -> np.ndarray:
    """Compute ``transpose(L) @ R`` for the tall matrices whose rows are ``left`` and ``right``."""

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros(shape)
        for batch in filter(len, batches):
            product += to_matrix(batch["left"]).T @ to_matrix(batch["right"])
        yield pa.record_batch(
            {"cell": np.arange(product.size), "value": product.ravel()}
        )

    cells = (
        df.select(left.alias("left"), right.alias("right"))
        .mapInArrow(multiply_partition, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    product = np.zeros(shape)
    product.ravel()[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return product


def times(vector: Column | str, matrix: np.ndarray) -> Column:
    """Multiply each row's vector by a small local matrix."""

    @arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        return to_vector_array(to_matrix(vectors) @ matrix)

    return multiply(vector)


def descending_eigenpairs(
    symmetric_matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order, and sign-normalized eigenvectors as columns."""
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric_matrix)
    return eigenvalues[::-1], normalize_signs(eigenvectors)[:, ::-1]


def project_onto_principal_components(
    df: DataFrame, vector_col: str, dim: int, n_components: int
) -> Column:
    """Project each centred vector onto the top principal components; missing components are 0."""
    augmented = concat(col(vector_col), array(lit(1.0)))
    moments = inner_products(df, augmented, augmented, (dim + 1, dim + 1))
    moments /= max(moments[dim, dim], 1.0)
    mean = moments[dim, :dim]
    _, components = descending_eigenpairs(moments[:dim, :dim] - np.outer(mean, mean))
    components = np.pad(
        components[:, :n_components], ((0, 0), (0, max(n_components - dim, 0)))
    )
    return times(augmented, np.vstack([components, -mean @ components]))
