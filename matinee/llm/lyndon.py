"""Find all maximal repetitions (runs) in a sequence using Lyndon arrays.

A *Lyndon word* is lexicographically smaller than each of its other rotations. Every run contains
such a rotation of its period, and under one of the two opposite symbol orderings, that root is the
longest Lyndon word starting at its position (Bannai et al., "The runs theorem"). Two candidates per
position therefore cover all periods.
"""

from collections import defaultdict
from itertools import pairwise

import numpy as np


def lyndon_array(symbols: np.ndarray) -> list[int]:
    """Return the length of the longest Lyndon word starting at each position.

    Implements phase one of Baier's suffix sorting algorithm. Positions that start with the same
    Lyndon word form a group, identified by its first slot in the suffix array. Groups are processed
    in descending order. Each processed position appends its word to that of its parent, the nearest
    preceding position in a lower group, and parents with the same extension move to a new group at
    the top of their old one. The suffixes never need to be fully sorted.
    """
    n = len(symbols)
    slots = np.searchsorted(np.sort(symbols), symbols)
    group_ids = slots.tolist()
    group_sizes = np.bincount(slots, minlength=n).tolist()
    members = defaultdict(list)
    for pos, group in enumerate(group_ids):
        members[group].append(pos)
    lengths, parents = [1] * n, [-1] * n
    for group in filter(members.__contains__, reversed(range(n))):
        increments = {}
        for pos in members.pop(group):
            if group_ids[pos] == group:
                parent = pos - 1
                while parent >= 0 and group_ids[parent] >= group:
                    parent = parents[parent]
                parents[pos] = parent
                increments[parent] = increments.get(parent, 0) + lengths[pos]
        increments.pop(-1, None)
        subgroups = defaultdict(list)
        for parent, increment in increments.items():
            lengths[parent] += increment
            subgroups[increment, group_ids[parent]].append(parent)
        for (_, old_group), subgroup in sorted(subgroups.items(), reverse=True):
            group_sizes[old_group] -= len(subgroup)
            new_group = old_group + group_sizes[old_group]
            members[new_group], group_sizes[new_group] = subgroup, len(subgroup)
            for parent in subgroup:
                group_ids[parent] = new_group
    return lengths


class LongestCommonExtension:
    """Index for exact longest common extension (LCE) queries in logarithmic time.

    Built by prefix doubling: level k ranks every substring of 2**k symbols. The sequence must begin
    and end with unique sentinel symbols.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        distinct, ranks = np.unique(symbols, return_inverse=True)
        while len(distinct) < len(symbols):
            rank_pairs = ranks * len(symbols) + np.roll(
                ranks, -(1 << len(self._levels))
            )
            self._levels.append(ranks.astype(np.int32))
            distinct, ranks = np.unique(rank_pairs, return_inverse=True)

    def ahead(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the common prefix starting at each pair of distinct positions."""
        match_lengths = np.zeros_like(left)
        for level, ranks in reversed(list(enumerate(self._levels))):
            match_lengths[
                ranks[left + match_lengths] == ranks[right + match_lengths]
            ] += (1 << level)
        return match_lengths

    def behind(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the common suffix just before each pair, given ``left < right``."""
        match_lengths = np.zeros_like(left)
        for level, ranks in reversed(list(enumerate(self._levels))):
            trial_lengths = match_lengths + (1 << level)
            left_ranks, right_ranks = ranks.take(
                [left - trial_lengths, right - trial_lengths], mode="clip"
            )
            np.copyto(
                match_lengths,
                trial_lengths,
                where=(left_ranks == right_ranks) & (trial_lengths <= left),
            )
        return match_lengths


def find_maximal_runs(
    symbols: np.ndarray, bounds: np.ndarray, min_length: int
) -> np.ndarray:
    """Return a (start, period, length) row for every run of at least ``min_length`` symbols.

    ``symbols`` must be non-negative, and holds concatenated sequences delimited by ``bounds``.
    """
    padded = np.insert(symbols.astype(np.int64), bounds, -1 - np.arange(len(bounds)))
    positions = np.flatnonzero(padded >= 0)
    lce = LongestCommonExtension(padded)
    runs = []
    for signed_symbols in (symbols, -symbols):
        periods = np.zeros(len(symbols), np.int64)
        for start, end in pairwise(bounds):
            periods[start:end] = lyndon_array(signed_symbols[start:end])
        ends = positions + periods
        is_extendable = (padded[positions] == padded[ends]) | (
            padded[positions - 1] == padded[ends - 1]
        )
        roots = np.flatnonzero(is_extendable)
        periods = periods[is_extendable]
        backward_lce = lce.behind(positions[roots], ends[roots])
        lengths = backward_lce + periods + lce.ahead(positions[roots], ends[roots])
        is_first_root = (backward_lce < periods) & (
            lengths >= np.maximum(2 * periods, min_length)
        )
        runs.append(
            np.column_stack([roots - backward_lce, periods, lengths])[is_first_root]
        )
    return np.unique(np.concatenate(runs), axis=0)
