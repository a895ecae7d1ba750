"""Cosine similarity of dense vectors, with angular upper bounds for pruning searches.

Each cell is summarized as a cone: an axis and a spread, the largest angle between the axis and any
member. The angle from a query to a member is at least the query's angle to the axis minus the
spread. Only vectors of the same dimension are compared.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, size

from matinee.functions.numeric import EPSILON, hash_bucket
from matinee.operators.arrays import (
    WORK_CELLS,
    to_matrix,
    flat,
    lengths,
    counts_to_segment_ids,
    ranges,
    iter_scoring_batches,
)
from matinee.operators.staging import Staged, materialize
from matinee.operators.tiles import count_required_blocks, search_block_bytes

# Maximum number of pivots used to form blocks, and approximate size of the sample they are fitted
# on. The sample only affects how much can be pruned, never the result.
MAX_PIVOTS = 2048
SAMPLE_BYTES = 16 << 20

_PIVOTS_PER_BLOCK = 8
_BRANCHES, _ITERATIONS = 16, 3
# arccos loses half of its significant digits for cosines near 1.
_ANGLE_TOLERANCE = 1e-6


def vector_scorer(candidates: pa.RecordBatch, damping: float = EPSILON):
    """Build a task-side cosine scorer against ``candidates`` for rows with ``vector`` and ``norm``."""
    candidates_by_dim = _group_by_dimension(candidates)

    def score(queries: pa.RecordBatch) -> np.ndarray:
        cosines = np.full((len(queries), len(candidates)), np.nan)
        for dim, (rows, vectors, norms) in _group_by_dimension(queries).items():
            if dim in candidates_by_dim:
                columns, candidate_vectors, candidate_norms = candidates_by_dim[dim]
                divisors = np.outer(norms, candidate_norms) + damping
                cosines[np.ix_(rows, columns)] = (
                    vectors @ candidate_vectors.T / divisors
                )
        return cosines

    return score


class AngularBounds:
    """``CellBounds`` implementation for ``vector_scorer``."""

    summary = {
        "vector": pa.list_(pa.float64()),
        "norm": pa.float64(),
        "spread": pa.float64(),
    }

    def headed(self, candidates: Staged, key: str) -> DataFrame:
        """Add a ``heading`` sort key from each vector's dimension, nearest pivot and cosine to it."""
        df = candidates.frame
        n_blocks = count_required_blocks(candidates, search_block_bytes(candidates))
        if n_blocks == 1:
            return df
        n_buckets = math.ceil(candidates.n_bytes / SAMPLE_BYTES)
        sample_df = df.where(hash_bucket(n_buckets, key) == 0).union(df.limit(1))
        sample = sample_df.select("vector").toArrow()["vector"].combine_chunks()
        dim = int(np.median(lengths(sample)))
        n_pivots = min(_PIVOTS_PER_BLOCK * n_blocks, MAX_PIVOTS)
        pivots = _order_by_nearest_neighbor(
            _fit_spherical_kmeans(_units(sample, dim), n_pivots)
        )

        @arrow_udf("double")
        def pivot_sort_key(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in batches:
                for chunk in iter_scoring_batches(vectors, len(pivots), WORK_CELLS):
                    cosines = _units(chunk, dim) @ pivots.T
                    yield pa.array(4 * cosines.argmax(axis=1) - cosines.max(axis=1))

        return materialize(
            df.withColumn("heading", array(size("vector"), pivot_sort_key("vector")))
        )

    def cells(self, block: pa.RecordBatch, max_size: int) -> list[np.ndarray]:
        """Recursively cluster same-dimension vectors into cells of at most ``max_size`` rows."""
        cells = []
        groups = _group_by_dimension(block).values()
        pending = [(rows, vectors / norms[:, None]) for rows, vectors, norms in groups]
        while pending:
            rows, unit_vectors = pending.pop()
            if len(rows) <= max_size:
                cells.append(rows)
                continue
            centroids = _fit_spherical_kmeans(
                unit_vectors, min(2 * len(rows) // max_size, _BRANCHES)
            )
            labels = (unit_vectors @ centroids.T).argmax(axis=1)
            if np.bincount(labels).max() > 0.9 * len(rows):
                labels = 2 * labels + np.arange(len(rows)) % 2
            pending += [
                (rows[labels == label], unit_vectors[labels == label])
                for label in np.unique(labels)
            ]
        return cells

    def summarize(self, cell: pa.RecordBatch) -> dict:
        """Return the bounding cone around the mean direction, or a member if the mean is zero."""
        unit_vectors = to_matrix(cell["vector"]) / flat(cell["norm"])[:, None]
        mean = unit_vectors.mean(axis=0)
        axis = (
            mean / np.linalg.norm(mean)
            if np.linalg.norm(mean) > EPSILON
            else unit_vectors[0]
        )
        return {
            "vector": axis,
            "norm": 1.0,
            "spread": _cosines_to_angles(unit_vectors @ axis).max() + _ANGLE_TOLERANCE,
        }

    def bounder(self, summaries: pa.RecordBatch):
        """Return a function that bounds each cell's score by the cosine of its smallest angle.

        The bound is floored at 0 because damping shrinks negative scores towards 0.
        """
        score_axes = vector_scorer(summaries, damping=0.0)
        spreads = flat(summaries["spread"])
        return lambda queries: np.cos(
            np.clip(_cosines_to_angles(score_axes(queries)) - spreads, 0, np.pi / 2)
        )


class InnerProductBounds(AngularBounds):
    """``CellBounds`` implementation for inner products: the cosine bound times both norms.

    Zero vectors are supported if they are given a small positive ``norm``.
    """

    summary = AngularBounds.summary | {"longest": pa.float64()}

    def summarize(self, cell: pa.RecordBatch) -> dict:
        """Return the cell's bounding cone and maximum vector norm."""
        return AngularBounds.summarize(self, cell) | {
            "longest": flat(cell["norm"]).max()
        }

    def bounder(self, summaries: pa.RecordBatch):
        """Return a function that bounds each cell's score by its largest norm and smallest angle."""
        cosine_bound = AngularBounds.bounder(self, summaries)
        max_norms = flat(summaries["longest"])
        return lambda queries: cosine_bound(queries) * np.outer(
            flat(queries["norm"]), max_norms
        )


def _fit_spherical_kmeans(unit_vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return up to ``n_clusters`` spherical k-means centroids, using farthest-first seeding."""
    # Exclude zero vectors: they are similar to nothing and would be picked as seeds repeatedly.
    seeds = [0]
    max_similarity = np.where(
        unit_vectors.any(axis=1), unit_vectors @ unit_vectors[0], np.inf
    )
    while len(seeds) < min(n_clusters, len(unit_vectors)):
        seeds.append(max_similarity.argmin())
        np.maximum(
            max_similarity, unit_vectors @ unit_vectors[seeds[-1]], out=max_similarity
        )
    centroids = unit_vectors[seeds]
    for _ in range(_ITERATIONS):
        sums = centroids.copy()
        for chunk in np.array_split(
            unit_vectors, math.ceil(len(unit_vectors) * len(centroids) / WORK_CELLS)
        ):
            np.add.at(sums, (chunk @ centroids.T).argmax(axis=1), chunk)
        centroids = _normalize_rows(sums)
    return centroids


def _order_by_nearest_neighbor(unit_vectors: np.ndarray) -> np.ndarray:
    """Order unit vectors greedily so that each is followed by its nearest unvisited neighbour."""
    cosines = unit_vectors @ unit_vectors.T
    order = [0]
    while len(order) < len(unit_vectors):
        cosines[:, order[-1]] = -np.inf
        order.append(cosines[order[-1]].argmax())
    return unit_vectors[order]


def _units(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Truncate or zero-pad vectors to ``dim`` elements and normalize them to unit length."""
    sizes = lengths(vectors)
    matrix = np.zeros((len(vectors), dim))
    columns = ranges(np.zeros_like(sizes), sizes)
    in_bounds = columns < dim
    matrix[counts_to_segment_ids(sizes)[in_bounds], columns[in_bounds]] = flat(vectors)[
        in_bounds
    ]
    return _normalize_rows(matrix)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), EPSILON)


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _group_by_dimension(batch: pa.RecordBatch) -> dict[int, tuple]:
    """Map each vector dimension to its row indices, vector matrix and norms."""
    dims = lengths(batch["vector"])
    rows_by_dim = {dim: np.flatnonzero(dims == dim) for dim in np.unique(dims)}
    vectors = batch["vector"]
    norms = flat(batch["norm"])
    return {
        dim: (
            rows,
            to_matrix(vectors.take(rows) if len(rows_by_dim) > 1 else vectors),
            norms[rows],
        )
        for dim, rows in rows_by_dim.items()
    }
