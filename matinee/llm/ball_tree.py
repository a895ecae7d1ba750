"""Exact maximum inner product search (MIPS) over sparse integer vectors, using a ball tree.

A *ball* is a set of vectors with their centroid and an enclosing radius. The inner product of a
query with any vector in the ball is at most ``dot(query, centroid) + radius * norm(query)``. The
norm covers only the query terms that occur in the ball, which makes the bound tight enough for
sparse vectors. Bounds are rounded up and used only for pruning; scores are exact integers.
"""

import heapq
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np

from matinee.llm.batches import lengths_to_offsets
from matinee.operators.arrays import counts_to_segment_ids, split_by_cost, ranges

LEAF_SIZE = 32

_SPLIT_ITERATIONS = 3
# Well above the relative error of summing a billion doubles.
_BOUND_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SparseRows:
    """CSR-style sparse vectors: each row has ``counts`` distinct ``terms`` with ``values`` >= 0."""

    counts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.counts)

    @cached_property
    def starts(self) -> np.ndarray:
        """The offset of each row's first entry."""
        return lengths_to_offsets(self.counts)[:-1]

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select rows by index."""
        entry_idx = ranges(self.starts[rows], self.counts[rows])
        return SparseRows(
            self.counts[rows], self.terms[entry_idx], self.values[entry_idx]
        )

    def within(self, support: np.ndarray) -> "SparseRows":
        """Keep only the terms in the ``support`` mask, and reindex them contiguously."""
        mask = support[self.terms]
        new_ids = np.cumsum(support) - 1
        return SparseRows(
            self.sums(mask.astype(int)), new_ids[self.terms[mask]], self.values[mask]
        )

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry values (scalars or arrays) within each row."""
        totals = np.zeros((len(self), *entry_values.shape[1:]), entry_values.dtype)
        non_empty = self.counts > 0
        totals[non_empty] = np.add.reduceat(entry_values, self.starts[non_empty])
        return totals

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """Compute each row's dot product with a dense vector, in floating point."""
        return self.sums(self.values * dense[self.terms])

    def squares(self) -> np.ndarray:
        """Compute each row's squared L2 norm, in floating point."""
        return self.sums(np.square(self.values, dtype=float))


class Ball:
    """A ball tree node. Terms are reindexed to its ``support``, the terms its vectors contain."""

    def __init__(self, vectors: SparseRows, labels: np.ndarray, n_terms: int):
        sums = np.bincount(vectors.terms, vectors.values, n_terms)
        self.support, self.labels = sums > 0, labels
        self.vectors, self.centroid = vectors.within(self.support), sums[
            self.support
        ] / len(labels)
        sq_norms = self.vectors.squares()
        sq_dists = (
            sq_norms
            - 2 * self.vectors.dot(self.centroid)
            + np.square(self.centroid).sum()
        )
        self._farthest = sq_dists.argmax()
        # The distances are differences of large numbers, so their error scales with the norms.
        self.radius = np.sqrt(
            max(sq_dists.max(), 0) + _BOUND_TOLERANCE * sq_norms.max()
        )

    def bounds(self, queries: SparseRows) -> np.ndarray:
        """Return an inner product upper bound per query. Queries must be ``within`` the support."""
        upper_bounds = queries.dot(self.centroid) + self.radius * np.sqrt(
            queries.squares()
        )
        return np.ceil(upper_bounds * (1 + _BOUND_TOLERANCE))

    def halves(self) -> list["Ball"]:
        """Split the node into two children at the median along the first principal component.

        The component is estimated by power iteration, starting from the farthest vector. Identical
        vectors are also split evenly.
        """
        vectors = self.vectors
        n_terms = len(self.centroid)
        proj = np.arange(len(vectors)) == self._farthest
        for _ in range(_SPLIT_ITERATIONS):
            weights = np.repeat(
                (proj - proj.mean()) / (np.ptp(1.0 * proj) or 1), vectors.counts
            )
            proj = vectors.dot(
                np.bincount(vectors.terms, weights * vectors.values, n_terms)
            )
        parts = np.array_split(np.argsort(proj, kind="stable"), 2)
        return [Ball(vectors.take(part), self.labels[part], n_terms) for part in parts]

    def products(self, queries: SparseRows) -> np.ndarray:
        """Compute exact inner products, one row per query. Queries must be ``within`` the support."""
        vectors = self.vectors
        by_term = np.zeros((len(self.centroid), len(vectors)), np.int64)
        by_term[vectors.terms, counts_to_segment_ids(vectors.counts)] = vectors.values
        batches = map(queries.take, split_by_cost(queries.counts * len(vectors)))
        return np.concatenate(
            [b.sums(by_term[b.terms] * b.values[:, None]) for b in batches]
        )


class TopInnerProducts:
    """Tracks each query's top ``n`` ``scores``, sorted, and the ``labels`` of the matching vectors.

    A label is a row of integers, and ties go to the lower label. Unfilled slots have score 0.
    ``n_scored`` counts the query-vector pairs that were scored rather than pruned.
    """

    def __init__(self, queries: SparseRows, n_terms: int, n: int, label_width: int = 1):
        self._queries, self._n_terms = queries, n_terms
        self.scores = np.zeros((len(queries), n), np.int64)
        self.labels = np.zeros((len(queries), n, label_width), np.int64)
        self.n_scored = 0

    def search(
        self, vectors: SparseRows, labels: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> None:
        """Update the top ``n`` with more vectors, using a best-first search of their ball tree.

        A node is expanded only for queries whose top ``n`` its upper bound could still enter. The
        tree is built lazily, so subtrees pruned for every query are never constructed.
        """
        norms = np.sqrt(self._queries.squares())
        heap = []
        tiebreaker = count()

        def push_node(ball: Ball, rows: np.ndarray, queries: SparseRows) -> None:
            queries = queries.within(ball.support)
            bounds = ball.bounds(queries)
            if len(active := self._can_enter(rows, bounds)):
                priority = (bounds[active] / norms[rows[active]]).max()
                entry = ball, rows[active], queries.take(active), bounds[active]
                heapq.heappush(heap, (-priority, next(tiebreaker), entry))

        push_node(
            Ball(vectors, labels, self._n_terms), np.arange(len(norms)), self._queries
        )
        while heap:
            ball, rows, queries, bounds = heapq.heappop(heap)[-1]
            if not len(active := self._can_enter(rows, bounds)):
                continue
            rows, queries = rows[active], queries.take(active)
            if len(ball.labels) <= leaf_size:
                self._admit(rows, ball.products(queries), ball.labels)
            else:
                for child in ball.halves():
                    push_node(child, rows, queries)

    def _can_enter(self, rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.flatnonzero(scores >= np.maximum(self.scores[rows, -1], 1))

    def _admit(self, rows: np.ndarray, scores: np.ndarray, labels: np.ndarray) -> None:
        self.n_scored += scores.size
        improved = self._can_enter(rows, scores.max(axis=1))
        rows = rows[improved]
        scores = np.hstack([self.scores[rows], scores[improved]])
        labels = np.hstack(
            [self.labels[rows], np.broadcast_to(labels, (len(rows), *labels.shape))]
        )
        top_idx = np.lexsort((*np.moveaxis(labels, 2, 0)[::-1], -scores))[
            :, : self.scores.shape[1]
        ]
        self.scores[rows] = np.take_along_axis(scores, top_idx, axis=1)
        self.labels[rows] = np.take_along_axis(labels, top_idx[:, :, None], axis=1)
