"""Exact token counts for every prefix of a text, and longest-prefix lookups for token budgets.

A prefix has one more token than the prefix that ends where its last token begins. The counts are
not monotonic, because one more character can complete a word and reduce the count. Truncating the
token ids or using binary search therefore doesn't find the longest prefix within a budget.
"""

from array import array
from collections.abc import Sequence
from functools import cached_property
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, transform, when

from matinee.llm.batches import to_list_array, map_texts
from matinee.llm.piece_model import PieceModel
from matinee.llm.prefix_table import BoundedCache, PrefixTable
from matinee.llm.workers import BroadcastModel


def count_tokens(
    docs: DataFrame,
    model: PieceModel,
    budgets: Sequence[int] = (),
    keep_table: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` (excluding BOS and EOS) and ``fits``.

    ``fits`` has one struct per budget, with ``n_chars`` and ``n_tokens`` of the longest prefix
    whose own encoding fits that budget. ``keep_table`` adds ``prefix_tokens``, the token count for
    every prefix length starting at 0, which ``longest_fit`` can query later without the model.

    Null and empty texts have no tokens. Rows with null or duplicate ids are counted normally.
    """
    if any(budget < 0 for budget in budgets):
        raise ValueError("A token budget cannot be negative.")
    broadcast_counter = BroadcastModel(docs.sparkSession, PrefixCounter(model))

    def fit_to_budget(table: np.ndarray, budget: int) -> dict:
        n_chars = np.flatnonzero(table <= budget)[-1]
        return {"budget": budget, "n_chars": n_chars, "n_tokens": table[n_chars]}

    def count_chunk(chunk: pa.Array) -> dict:
        texts = chunk.to_pylist()
        tables = [broadcast_counter.value.counts(text) for text in texts]
        columns = {
            "n_bytes": [len(text.encode()) for text in texts],
            "n_tokens": [table[-1] for table in tables],
            "fits": [
                [fit_to_budget(table, budget) for budget in budgets] for table in tables
            ],
        }
        if keep_table:
            columns["prefix_tokens"] = to_list_array(
                np.concatenate(tables), list(map(len, tables))
            )
        return columns

    fits_ddl = "fits array<struct<budget: bigint, n_chars: bigint, n_tokens: bigint>>"
    table_ddl = ", prefix_tokens array<int>" if keep_table else ""
    return map_texts(
        docs, count_chunk, f"n_bytes bigint, n_tokens bigint, {fits_ddl}{table_ddl}"
    )


def longest_fit(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix within ``budget``.

    The result is null if the budget is null or negative.
    """
    return array_max(
        transform(prefix_tokens, lambda n, length: when(n <= budget, length))
    )


class PrefixCounter:
    """Computes the token count of every prefix of a text."""

    def __init__(self, model: PieceModel):
        self._table = PrefixTable(model)

    def counts(self, text: str) -> np.ndarray:
        """Return the token count of ``text[:n]`` for every ``n`` from 0 to ``len(text)``."""
        deltas = b"".join(map(self._steps.__getitem__, self._table.segments(text)))
        marked_counts = np.cumsum(np.frombuffer(deltas, np.int32), dtype=np.int32)
        return np.concatenate([np.zeros(1, np.int32), marked_counts[-len(text) :]])

    @cached_property
    def _steps(self) -> BoundedCache:
        return BoundedCache(self._segment_steps)

    def _segment_steps(self, segment: str) -> bytes:
        """Return the token count delta for each character of a segment, packed as int32."""
        counts = [0]
        for char, piece in zip(segment, self._table.last_tokens(segment)[1:]):
            if piece:
                counts.append(counts[-len(piece)] + 1)
            else:
                counts.append(counts[-1] + len(char.encode()))
        return array("i", map(sub, counts[1:], counts)).tobytes()
