"""Top-N selection within a tile, with the same tie-breaking as in SQL.

All selections avoid a full sort in the same way: split the values into groups and take the n-th
largest group maximum. It is a lower bound for the n largest values, and few other values reach it.
"""

import numpy as np
import pyarrow as pa

from matinee.functions.numeric import (
    EPSILON,
    HIGHEST_PREDICTION,
    LOWEST_PREDICTION,
    TIE_SCALE,
)
from matinee.operators.arrays import flat, counts_to_segment_ids, ranges

# Bit widths for a magnitude of at most 1 in multiples of 1e-9, and for a position within a tile.
_STRENGTH_BITS, _POSITION_BITS = 30, 24


def quantize_scores(scores: np.ndarray) -> np.ndarray:
    """Quantize values in [0, 1] to integer units of 1e-9."""
    units = scores * TIE_SCALE
    return np.rint(units, out=units).astype(np.int32)


def build_sort_keys(scores: np.ndarray, later_first: bool) -> np.ndarray:
    """Build unique keys that order each row by score (to nine decimals), then by position.

    The position is stored in the key's fractional part, which has 20 bits for scores up to 8.
    """
    positions = np.arange(scores.shape[-1]) / scores.shape[-1]
    keys = scores * TIE_SCALE
    np.rint(keys, out=keys)
    keys += positions if later_first else -positions
    return keys


def top_n_per_row(
    scores: np.ndarray, limits: np.ndarray, later_first: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, column and rank of each row's top ``limits[row]`` scores, ignoring NaN."""
    keys = build_sort_keys(scores, later_first)
    n_rows, width = keys.shape
    max_limit = int(min(max(limits.max(), 1), width))
    n_groups = min(width, 10 * max_limit)
    group_maxima = np.fmax.reduce(
        keys[:, : width - width % n_groups].reshape(n_rows, -1, n_groups), axis=1
    )
    thresholds = np.partition(np.fmax(group_maxima, -np.inf), -max_limit, axis=1)[
        :, -max_limit
    ]
    rows, columns = np.divmod(np.flatnonzero(keys >= thresholds[:, None]), width)
    columns = columns[np.lexsort((-keys[rows, columns], rows))]
    ranks = ranges(np.ones(n_rows, np.int64), np.bincount(rows, minlength=n_rows))
    in_top_n = ranks <= limits[rows]
    return rows[in_top_n], columns[in_top_n], ranks[in_top_n]


class TopNAccumulator:
    """Maintain the sorted top ``n`` candidates for each query in a batch.

    ``n`` is a single limit or one limit per query. If the queries have a ``floor`` column (a
    score's ``units`` and an ``id``), only candidates that beat that threshold are accepted.
    """

    def __init__(
        self, queries: pa.RecordBatch, n: int | np.ndarray, high_ids_first: bool
    ):
        self._n = int(np.max(n))
        self._high_ids_first = high_ids_first
        self._scores = np.full((len(queries), self._n), np.nan)
        self._units = np.full(self._scores.shape, -np.inf)
        self._ties = np.zeros(self._scores.shape, np.int64)
        if "floor" in queries.schema.names:
            units, ids = queries["floor"].flatten()
            self._units[:] = flat(units.fill_null(-np.inf))[:, None]
            self._ties[:] = self._tie_order(flat(ids.fill_null(0)))[:, None]
        # Left-pad shorter lists with +inf sentinels so that every list ends in the last column.
        self._n_blocked = np.broadcast_to(self._n - n, len(queries))
        self._units[np.arange(self._n) < self._n_blocked[:, None]] = np.inf

    def admits(self, scores: np.ndarray, best_id: int, rows=slice(None)) -> np.ndarray:
        """Return, per query, whether a candidate with this score and id would enter its top N."""
        units = np.rint(scores * TIE_SCALE)
        thresholds = self._units[rows, -1]
        return (units > thresholds) | (units == thresholds) & (
            self._tie_order(best_id) > self._ties[rows, -1]
        )

    def exceed(self, scores: np.ndarray) -> np.ndarray:
        """Return, per query, whether this score is too low for its top N regardless of id."""
        return self._units[:, -1] > np.rint(scores * TIE_SCALE)

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge new candidates into the top N of the queries at ``rows``.

        ``ids`` must be ascending. A NaN score excludes that pair.
        """
        best_id = ids[-1 if self._high_ids_first else 0]
        can_improve = self.admits(np.fmax.reduce(scores, axis=1), best_id, rows)
        if not can_improve.any():
            return
        rows = rows[can_improve]
        scores = scores[can_improve]
        scores[np.rint(scores * TIE_SCALE) < self._units[rows, -1:]] = np.nan
        local_rows, columns, ranks = top_n_per_row(
            scores, np.full(len(rows), self._n), self._high_ids_first
        )
        buffers = self._scores, self._units, self._ties
        new_scores = scores[local_rows, columns]
        updates = (
            new_scores,
            np.rint(new_scores * TIE_SCALE),
            self._tie_order(ids[columns]),
        )
        merged = []
        for buffer, update, fill_value in zip(buffers, updates, (np.nan, -np.inf, 0)):
            merged.append(
                np.hstack([buffer[rows], np.full((len(rows), ranks.max()), fill_value)])
            )
            merged[-1][local_rows, self._n + ranks - 1] = update
        top_indices = np.lexsort((merged[2], merged[1]))[:, : -self._n - 1 : -1]
        for buffer, combined in zip(buffers, merged):
            buffer[rows] = np.take_along_axis(combined, top_indices, axis=1)

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, rank, id and score of every entry."""
        rows, columns = coords = np.nonzero(~np.isnan(self._scores))
        ranks = columns + 1 - self._n_blocked[rows]
        return rows, ranks, self._tie_order(self._ties[coords]), self._scores[coords]

    def _tie_order(self, ids):
        """Convert ids to tie-break keys (higher wins), or keys back to ids."""
        return ids if self._high_ids_first else ~ids


class TopKSimilarities:
    """Maintain the top ``k`` similarities by absolute value for each row.

    Ties go to the higher id. Zeros are dropped, as are negative values if ``alike_only`` is set.
    Most candidates are rejected by a single comparison with their row's threshold (``floors``); the
    rest are buffered and pruned in bulk.
    """

    def __init__(self, n_rows: int, k: int, alike_only: bool = False):
        self._k = k
        self.alike_only = alike_only
        self.floors = np.zeros(n_rows)
        self._found = [(*np.zeros((2, 0), np.int64), *np.zeros((2, 0)))]
        self._n_new = 0

    def offer(
        self,
        rows: int | np.ndarray,
        similarities: np.ndarray,
        ids: np.ndarray,
        values: np.ndarray,
    ) -> None:
        """Merge new candidates (columns), each with an id and a value, into the given rows.

        For contiguous rows, ``rows`` can be just the first index.
        """
        rows = rows + np.arange(len(similarities)) if np.isscalar(rows) else rows
        magnitudes = similarities if self.alike_only else np.abs(similarities)
        (n_rows, width), k, n_groups = magnitudes.shape, self._k, 4 * self._k
        thresholds = self.floors[rows]
        if width >= n_groups and not thresholds.all():
            group_maxima = (
                magnitudes[:, : width - width % n_groups]
                .reshape(n_rows, -1, n_groups)
                .max(axis=1)
            )
            np.maximum(
                thresholds,
                np.partition(group_maxima, -k, axis=1)[:, -k] - 2 * EPSILON,
                out=thresholds,
            )
            self.floors[rows] = thresholds
        local_rows, columns = np.divmod(
            np.flatnonzero(magnitudes > thresholds[:, None]), width
        )
        self.add(
            rows[local_rows],
            ids[columns],
            similarities[local_rows, columns],
            values[columns],
        )

    def add(
        self,
        rows: np.ndarray,
        ids: np.ndarray,
        similarities: np.ndarray,
        values: np.ndarray,
    ) -> None:
        """Add individual candidates, each of which must already exceed its row's threshold."""
        self._found.append((rows, ids, similarities, values))
        self._n_new += len(rows)
        if self._n_new > self._k * len(self.floors):
            self._cut()

    def entries(self) -> list[np.ndarray]:
        """Return the row, id, similarity and value of every entry, sorted by row."""
        self._cut()
        row_order = np.argsort(self._found[0][0])
        return [column[row_order] for column in self._found[0]]

    def _cut(self) -> None:
        rows, ids, similarities, _ = buffered = [
            np.concatenate(parts) for parts in zip(*self._found)
        ]
        n_rows = len(self.floors)
        units = quantize_scores(np.abs(similarities))
        counts = np.bincount(rows, minlength=n_rows)
        kth_units = np.full(n_rows, -1)
        is_full = counts >= self._k
        keys = np.sort(rows << _STRENGTH_BITS | units)
        kth_units[is_full] = keys[np.cumsum(counts)[is_full] - self._k] % (
            1 << _STRENGTH_BITS
        )
        in_top_k, tied = units > kth_units[rows], np.flatnonzero(
            units == kth_units[rows]
        )
        tied = tied[np.lexsort((~ids[tied], rows[tied]))]
        tie_positions = ranges(
            *(
                np.bincount(rows[subset], minlength=n_rows)
                for subset in (in_top_k, tied)
            )
        )
        in_top_k[tied[tie_positions < self._k]] = True
        np.maximum(self.floors, (kth_units - 1) / TIE_SCALE, out=self.floors)
        self._found, self._n_new = [[column[in_top_k] for column in buffered]], 0


def top_k_per_segment(
    similarities: np.ndarray, counts: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment, position and rank of each segment's top ``k`` absolute similarities.

    ``counts`` holds the segment lengths. Ties go to the later entry. Zeros are dropped because they
    contribute nothing to a prediction.
    """
    magnitudes = np.abs(similarities)
    offsets = np.append(0, np.cumsum(counts))
    thresholds = np.zeros(len(counts))
    n_groups = 2 * k
    long_segments = np.flatnonzero(counts >= 2 * n_groups)
    if len(long_segments):
        group_offsets = (
            counts[long_segments, None] * np.arange(n_groups + 1) // n_groups
        )
        edges = (offsets[long_segments, None] + group_offsets).ravel()
        group_maxima = np.append(
            np.maximum.reduceat(magnitudes[: edges[-1]], edges[:-1]), 0.0
        )
        kth_maxima = np.partition(
            group_maxima.reshape(-1, n_groups + 1)[:, :n_groups], -k, axis=1
        )[:, -k]
        thresholds[long_segments] = np.maximum(kth_maxima - 2 * EPSILON, 0.0)
    positions = np.flatnonzero(magnitudes > np.repeat(thresholds, counts))
    n_per_segment = np.diff(np.searchsorted(positions, offsets))
    segment_ids = counts_to_segment_ids(n_per_segment)
    order = np.argsort(
        segment_ids << _STRENGTH_BITS | quantize_scores(magnitudes[positions]),
        kind="stable",
    )
    ranks = np.repeat(np.cumsum(n_per_segment), n_per_segment) - np.arange(
        len(positions)
    )
    in_top_k = ranks <= k
    return segment_ids[in_top_k], positions[order[in_top_k]], ranks[in_top_k]


def top_k_per_column(units: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column of the ``k`` largest nonzero values in each column.

    ``units`` comes from ``quantize_scores`` and has at most 512 columns. Ties go to the later row.
    """
    n_rows, width = units.shape
    thresholds = 1
    if n_rows > k:
        group_size = max(n_rows // (3 * k), 1)
        group_maxima = (
            units[: n_rows - n_rows % group_size]
            .reshape(group_size, -1, width)
            .max(axis=0)
            .T.copy()
        )
        group_maxima.sort()
        thresholds = np.maximum(group_maxima[:, -k], 1)
    flat_indices = np.flatnonzero(units >= thresholds)
    rows = flat_indices // width
    keys = (
        (flat_indices - rows * width) << _STRENGTH_BITS | units.take(flat_indices)
    ) << _POSITION_BITS | rows
    keys.sort()
    columns = keys >> (_STRENGTH_BITS + _POSITION_BITS)
    in_top_k = np.ones(len(keys), bool)
    in_top_k[:-k] = columns[:-k] != columns[k:]
    return keys[in_top_k] & ((1 << _POSITION_BITS) - 1), columns[in_top_k]


def predict_from_neighbors(
    baseline: np.ndarray,
    fallback: np.ndarray,
    weighted_sum: np.ndarray,
    total_weight: np.ndarray,
) -> np.ndarray:
    """Return the baseline plus the neighbors' weighted mean, clipped to the prediction range.

    Entries with no neighbors get ``fallback``, which is not clipped.
    """
    estimate = weighted_sum / np.maximum(total_weight, EPSILON)
    estimate += baseline
    np.clip(estimate, LOWEST_PREDICTION, HIGHEST_PREDICTION, out=estimate)
    np.copyto(estimate, fallback, where=total_weight < EPSILON)
    return estimate
