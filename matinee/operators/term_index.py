"""Cosine similarity of sparse, positive unit vectors, with upper bounds from an inverted index.

The index maps each term to the cells that contain it and its maximum weight in each. A query looks
up only its own terms, so a cell that shares none of them gets an upper bound of 0 at no cost.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    col,
    desc,
    lit,
    sort_array,
    when,
)

from matinee.operators.arrays import SparseVectors, flat, lengths
from matinee.operators.ranking import add_row_numbers
from matinee.operators.staging import Staged
from matinee.operators.tiles import count_required_blocks, search_block_bytes

_DENSE_SHARE = 1 / 64
_FILLERS = 32


def cosine_scorer(candidates: pa.RecordBatch):
    """Return an executor-side function computing cosine similarity to ``candidates``."""
    vectors = SparseVectors(
        candidates["terms"], flat(candidates["weights"]), _DENSE_SHARE
    )
    return lambda queries: vectors.dot(queries["terms"], flat(queries["weights"]))


def term_sort_key() -> Column:
    """Build a sort key from a vector's terms by descending weight, to co-locate rare terms."""
    sorted_terms = sort_array(arrays_zip("weights", "terms"), asc=False)["terms"]
    return array_join(sorted_terms, "|")


def max_term_weights(cell: pa.RecordBatch) -> dict:
    """Return a cell's distinct ``terms`` and their maximum ``weights``. Runs on executors."""
    terms = cell["terms"].flatten().dictionary_encode()
    max_weights = np.zeros(len(terms.dictionary))
    np.maximum.at(max_weights, flat(terms.indices), flat(cell["weights"]))
    return {"terms": terms.dictionary.to_pylist(), "weights": max_weights}


def make_cosine_bound_fn(summaries: pa.RecordBatch):
    """Return an executor-side function computing each query's cosine upper bound per cell.

    The bound is the smaller of the query's dot product with ``max_term_weights`` and its L2 norm
    restricted to the cell's terms.
    """
    dot_max_weights = cosine_scorer(summaries)
    term_mask = SparseVectors(
        summaries["terms"], np.sign(flat(summaries["weights"])), _DENSE_SHARE
    )

    def upper_bound(queries: pa.RecordBatch) -> np.ndarray:
        overlap_norm = np.sqrt(
            term_mask.dot(queries["terms"], flat(queries["weights"]) ** 2)
        )
        return np.minimum(dot_max_weights(queries), overlap_norm)

    return upper_bound


class TermBounds:
    """``CellBounds`` for ``cosine_scorer``; also valid if a query's ``excluded`` ids score less."""

    summary = {
        "terms": pa.list_(pa.string()),
        "weights": pa.list_(pa.float64()),
        "n_ahead": pa.int64(),
    }

    def headed(self, candidates: Staged, key: str) -> DataFrame:
        """Add each vector's ``term_sort_key`` as the ``heading`` column.

        The highest ids, which pad every short result list, are grouped together instead.
        ``n_ahead`` is a lower bound on the number of candidates with a higher id.
        """
        sort_key = term_sort_key()
        if count_required_blocks(candidates, search_block_bytes(candidates)) == 1:
            return candidates.frame.withColumns(
                {"n_ahead": lit(0), "heading": sort_key}
            )
        numbered_df = add_row_numbers(candidates.frame, [desc(key)], "n_ahead")
        is_padding = col("n_ahead") < _FILLERS
        return numbered_df.withColumn(
            "heading", when(is_padding, "").otherwise(sort_key)
        )

    def cells(self, block: pa.RecordBatch, size: int) -> list[np.ndarray]:
        """Split a block's row indices into evenly sized cells, ordered by ``heading``."""
        return np.array_split(
            flat(pc.sort_indices(block["heading"])), math.ceil(len(block) / size)
        )

    def summarize(self, cell: pa.RecordBatch) -> dict:
        """Return a cell's maximum weight per term and its minimum ``n_ahead``."""
        return max_term_weights(cell) | {"n_ahead": flat(cell["n_ahead"]).min()}

    def bounder(self, summaries: pa.RecordBatch):
        """Wrap ``make_cosine_bound_fn`` to prune cells that could only add unneeded zero scores.

        Zero-score candidates only pad short lists, in descending id order. Cells that share no
        term with a query are therefore pruned, except for the few with the highest ids.
        """
        cosine_bound_fn = make_cosine_bound_fn(summaries)

        def upper_bound(queries: pa.RecordBatch) -> np.ndarray:
            bounds = cosine_bound_fn(queries)
            depths = flat(queries["list_size"]).astype(np.int64)
            if "excluded" in queries.schema.names:
                depths += lengths(queries["excluded"])
            bounds[(bounds == 0) & (flat(summaries["n_ahead"]) >= depths[:, None])] = (
                np.nan
            )
            return bounds

        return upper_bound
