"""NumPy helpers for per-tile computation on the Arrow columns that Spark passes to a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

# Scores are computed in batches that fit in a CPU cache; temporary arrays stay within WORK_CELLS.
SLAB_CELLS = 1 << 17
WORK_CELLS = 1 << 22
DENSE_CELLS = 1 << 24
# Posting lists at least this long justify the overhead of a separate NumPy call.
_LONG_POSTINGS = 128

# A chunk of sparse vector data: the vector index of each row, its keys, and the flattened values.
Pieces = tuple[np.ndarray, pa.ListArray, np.ndarray]


def release_memory() -> None:
    """Return freed memory to the system. Arrow and malloc would keep it while the worker idles."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def flat(column: pa.Array) -> np.ndarray:
    """Convert a column to a NumPy array, flattening it if it is a list column."""
    values = column.flatten() if pa.types.is_list(column.type) else column
    return values.to_numpy(zero_copy_only=False)


def lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for nulls."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + count - 1``."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a matrix."""
    values = flat(vectors)
    return values.reshape(len(vectors), len(values) // len(vectors))


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )


def to_vector_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one vector per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def iter_scoring_batches(
    rows: pa.RecordBatch, n_candidates: int, max_cells: int = SLAB_CELLS
) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``rows`` small enough to score against ``n_candidates`` at once."""
    batch_size = min(max(max_cells // max(n_candidates, 1), 8), 256)
    return (rows.slice(start, batch_size) for start in range(0, len(rows), batch_size))


def split_by_cost(costs: np.ndarray) -> list[np.ndarray]:
    """Split indices into consecutive chunks that each cost about ``SLAB_CELLS``."""
    split_points = np.flatnonzero(np.diff(np.cumsum(costs) // SLAB_CELLS)) + 1
    return np.split(np.arange(len(costs)), split_points)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in a non-empty array."""
    return np.append(0, np.flatnonzero(values[1:] != values[:-1]) + 1)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``n_rows`` without splitting a run of equal keys."""
    chunks = (
        batch.slice(offset, n_rows)
        for batch in batches
        for offset in range(0, len(batch), n_rows)
    )
    buffer = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(map(len, buffer)) >= n_rows:
            rows = pa.concat_batches(buffer)
            if last_run_start := int(find_run_starts(flat(rows[key]))[-1]):
                yield rows[:last_run_start]
            buffer = [rows[last_run_start:]]
    if buffer:
        yield pa.concat_batches(buffer)


def locate_ids(sorted_ids: np.ndarray, ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Look up a column of ids or id lists in ``sorted_ids``; return each match's row and position."""
    query_ids = flat(ids)
    rows = (
        counts_to_segment_ids(lengths(ids))
        if pa.types.is_list(ids.type)
        else np.arange(len(ids))
    )
    positions = np.searchsorted(sorted_ids, query_ids)
    found = positions < len(sorted_ids)
    found[found] = sorted_ids[positions[found]] == query_ids[found]
    return rows[found], positions[found]


def _count_keys(keys: Iterable[pa.ListArray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys across the given list columns and their counts."""
    distinct_keys, counts = np.zeros((2, 0), np.int64)
    for lists in keys:
        new_keys, new_counts = map(flat, lists.flatten().value_counts().flatten())
        if len(distinct_keys):
            codes, new_keys = pd.factorize(np.append(distinct_keys, new_keys))
            new_counts = np.bincount(codes, np.append(counts, new_counts))
        distinct_keys, counts = new_keys, new_counts
    return distinct_keys, counts


class SparseVectors:
    """A block of sparse vectors, indexed by their keys.

    Keys present in at least ``dense_share`` of the vectors, such as popular movies, are stored in a
    dense matrix and multiplied with BLAS. The long tail is stored as posting lists to skip zeros.
    """

    def __init__(
        self, keys: pa.ListArray, values: np.ndarray, dense_share: float = 1 / 8
    ):
        self._index(
            len(keys), [keys], [(np.arange(len(keys)), keys, values)], dense_share
        )

    @classmethod
    def from_pieces(
        cls,
        size: int,
        keys: Iterable[pa.ListArray],
        pieces: Iterable[Pieces],
        dense_share: float,
    ) -> "SparseVectors":
        """Index ``size`` vectors in one pass over ``keys`` and one over ``pieces``."""
        vectors = cls.__new__(cls)
        vectors._index(size, keys, pieces, dense_share)
        return vectors

    def _index(
        self,
        size: int,
        keys: Iterable[pa.ListArray],
        pieces: Iterable[Pieces],
        dense_share: float,
    ) -> None:
        self.size, (distinct_keys, counts) = size, _count_keys(keys)
        self._keys = pd.Index(distinct_keys[np.argsort(-counts, kind="stable")])
        n_frequent = np.count_nonzero(counts >= self.size * dense_share)
        self._dense = np.zeros(
            (min(n_frequent, DENSE_CELLS // max(self.size, 1)), self.size)
        )

        # Process vectors in chunks to keep the temporary arrays small.
        sparse_entries = [(np.zeros(0, np.int64), np.zeros(0))]
        for vector_idx, piece_keys, values in pieces:
            sizes = lengths(piece_keys)
            flat_keys = flat(piece_keys)
            end = 0
            for rows in split_by_cost(sizes):
                chunk = slice(end, end := end + sizes[rows].sum())
                codes = self._keys.get_indexer(flat_keys[chunk])
                flat_idx = codes * self.size + np.repeat(vector_idx[rows], sizes[rows])
                is_dense = flat_idx < self._dense.size
                self._dense.ravel()[flat_idx[is_dense]] = values[chunk][is_dense]
                sparse_entries.append((flat_idx[~is_dense], values[chunk][~is_dense]))
        flat_idx, values = map(np.concatenate, zip(*sparse_entries))
        order = np.argsort(flat_idx)
        self._cells, self._values = flat_idx[order], values[order].astype(
            np.float64, copy=False
        )
        self._holders = self._cells % max(self.size, 1)
        self._starts = np.searchsorted(
            self._cells, np.arange(len(distinct_keys) + 2) * self.size
        )

    def encode(self, keys: pa.ListArray) -> np.ndarray:
        """Map keys to integer codes. All unknown keys share one code."""
        codes = self._keys.get_indexer(flat(keys))
        return np.where(codes < 0, len(self._keys), codes)

    def dot(self, keys: pa.ListArray, values: np.ndarray) -> np.ndarray:
        """Return dot products of the given sparse vectors (rows) with the indexed ones (columns)."""
        rows = counts_to_segment_ids(lengths(keys))
        codes = self.encode(keys)
        is_dense = codes < len(self._dense)
        values = values.astype(np.float64, copy=False)
        dense = np.zeros((len(keys), len(self._dense)))
        dense[rows[is_dense], codes[is_dense]] = values[is_dense]
        products = dense @ self._dense
        counts = self._starts[codes + 1] - self._starts[codes]
        for entry in np.flatnonzero(counts >= _LONG_POSTINGS):
            postings = slice(self._starts[codes[entry]], self._starts[codes[entry] + 1])
            terms = values[entry] * self._values[postings]
            np.add.at(products[rows[entry]], self._holders[postings], terms)
        counts[counts >= _LONG_POSTINGS] = 0
        for chunk in split_by_cost(counts):
            postings = ranges(self._starts[codes[chunk]], counts[chunk])
            flat_idx = (
                np.repeat(rows[chunk] * self.size, counts[chunk])
                + self._holders[postings]
            )
            terms = np.repeat(values[chunk], counts[chunk]) * self._values[postings]
            np.add.at(products.ravel(), flat_idx, terms)
        return products

    def at_keys(self, codes: np.ndarray) -> np.ndarray:
        """Return a dense matrix of values with a row per key code and a column per vector."""
        is_dense = codes < len(self._dense)
        if is_dense.all():
            return self._dense[codes]
        result = np.zeros((len(codes), self.size))
        result[is_dense] = self._dense[codes[is_dense]]
        counts = self._starts[codes + 1] - self._starts[codes]
        postings = ranges(self._starts[codes], counts)
        result[counts_to_segment_ids(counts), self._holders[postings]] = self._values[
            postings
        ]
        return result

    def at(self, vector_idx: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return the value for each (vector index, key code) pair."""
        flat_idx = codes * self.size + vector_idx
        is_dense = codes < len(self._dense)
        result = np.zeros(len(flat_idx))
        result[is_dense] = self._dense.ravel()[flat_idx[is_dense]]
        matches, postings = locate_ids(self._cells, pa.array(flat_idx[~is_dense]))
        result[np.flatnonzero(~is_dense)[matches]] = self._values[postings]
        return result

    def erase(self, codes: np.ndarray) -> None:
        """For each vector ``i``, set the value at key code ``codes[i]`` to zero."""
        flat_idx = codes * self.size + np.arange(self.size)
        is_dense = codes < len(self._dense)
        self._dense.ravel()[flat_idx[is_dense]] = 0.0
        _, postings = locate_ids(self._cells, pa.array(flat_idx[~is_dense]))
        self._values[postings] = 0.0
