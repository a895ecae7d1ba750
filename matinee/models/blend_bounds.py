"""Upper bounds on a movie's blended score that don't require its similarities.

Similarities are by far the largest part of the hybrid model. A movie's upper bound (``ceiling``) is
the blended score it would have with the query's highest neighbour score, which needs only its
factors and genre vector. The bounds within a cell of movies are in turn bounded using the cell's
maximum factor norm and maximum term weights.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, floor, format_string, least, lit, log2

from matinee.functions.numeric import BOUND_TOLERANCE, EPSILON, LOWEST_PREDICTION
from matinee.functions.vectors import norm
from matinee.models.factors import factor_scores
from matinee.operators.arrays import to_matrix, flat, locate_ids
from matinee.operators.fusion import CONSTANT_SCORE_FALLBACK
from matinee.operators.places import meets_cutoff
from matinee.operators.staging import Staged
from matinee.operators.term_index import (
    TermBounds,
    make_cosine_bound_fn,
    cosine_scorer,
    max_term_weights,
    term_sort_key,
)

# Model indices, in the order used by blend weights, score ranges and bounds.
MODELS = NEIGHBORS, FACTORS, CONTENT = range(3)

# Factor norms halve with each tier. Factors in the last tier barely affect a score.
_LAST_TIER = 10


def stretches(lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Return the min-max scale factors ``1 / (highs - lows)``, or 0 where the two are equal."""
    return np.where(highs - lows < EPSILON, 0.0, 1 / np.maximum(highs - lows, EPSILON))


def compute_blend_coefficients(queries: pa.RecordBatch) -> np.ndarray:
    """Return the blend's coefficient on each raw score, indexed by query, weighting and model."""
    blend_weights = to_matrix(queries["shares"]).reshape(len(queries), -1, len(MODELS))
    return (
        blend_weights
        * stretches(to_matrix(queries["lows"]), to_matrix(queries["highs"]))[:, None, :]
    )


def ceiling_scorer(movies: pa.RecordBatch) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Build a scorer that maps single-weighting queries to upper bounds, NaN for excluded movies.

    Movies must be sorted by ``code``, the id's bitwise complement, so that the lower id wins ties.
    """
    ids = ~flat(movies["code"])
    factors = to_matrix(movies["factors"])
    signatures = flat(
        movies["signature"].dictionary_encode(null_encoding="encode").indices
    )
    _, first_indices, group_ids = np.unique(
        signatures, return_index=True, return_inverse=True
    )
    score_groups = cosine_scorer(movies.take(first_indices))

    def score(queries: pa.RecordBatch) -> np.ndarray:
        cosines = score_groups(queries).take(group_ids, axis=1)
        cosines *= meets_cutoff(cosines, ids, queries["mark"])
        factor_preds = factor_scores(
            queries["factors"], queries["factor_mean"], factors
        )
        upper_bounds = _compute_upper_bounds(queries, factor_preds, cosines)
        rows, reversed_cols = locate_ids(ids[::-1], queries["excluded"])
        upper_bounds[rows, -1 - reversed_cols] = np.nan
        return upper_bounds

    return score


class BlendUpperBounds(TermBounds):
    """``CellBounds`` implementation for ``ceiling_scorer``."""

    summary = {
        "terms": pa.list_(pa.string()),
        "weights": pa.list_(pa.float64()),
        "longest": pa.float64(),
    }

    def headed(self, candidates: Staged, key: str) -> DataFrame:
        """Add a ``heading`` sort key that orders movies by factor norm tier, then by genres."""
        tier = least(floor(-log2(norm("factors"))), lit(_LAST_TIER))
        sort_key = concat_ws("|", format_string("%02d", tier), term_sort_key())
        return candidates.frame.withColumn("heading", sort_key)

    def summarize(self, cell: pa.RecordBatch) -> dict:
        """Return a cell's maximum weight for each term and its maximum factor norm."""
        max_norm = np.linalg.norm(to_matrix(cell["factors"]), axis=1).max()
        return max_term_weights(cell) | {"longest": max_norm}

    def bounder(
        self, summaries: pa.RecordBatch
    ) -> Callable[[pa.RecordBatch], np.ndarray]:
        """Build a function that bounds each cell by blending its factor and genre bounds."""
        genre_bound_fn = make_cosine_bound_fn(summaries)
        max_norms = flat(summaries["longest"])

        def bound(queries: pa.RecordBatch) -> np.ndarray:
            highs = to_matrix(queries["highs"])
            means = flat(queries["factor_mean"].fill_null(0.0))
            max_ratings = means[:, None] + np.outer(
                flat(queries["factor_length"]), max_norms
            )
            factor_bounds = np.minimum(
                np.maximum(max_ratings, LOWEST_PREDICTION), highs[:, [FACTORS]]
            )
            content_bounds = np.minimum(genre_bound_fn(queries), highs[:, [CONTENT]])
            # A narrow range amplifies rounding error, so add the tolerance before scaling.
            return _compute_upper_bounds(
                queries,
                factor_bounds + BOUND_TOLERANCE,
                content_bounds + BOUND_TOLERANCE,
            )

        return bound


def _compute_upper_bounds(
    queries: pa.RecordBatch, factor_preds: np.ndarray, content_scores: np.ndarray
) -> np.ndarray:
    """Blend two score matrices with the highest neighbour score. Both are modified in place."""
    lows = to_matrix(queries["lows"])
    highs = to_matrix(queries["highs"])
    coeffs = compute_blend_coefficients(queries)[:, 0]
    constant_term = CONSTANT_SCORE_FALLBACK * (
        to_matrix(queries["shares"]) * (coeffs == 0)
    ).sum(axis=1)
    neighbor_term = coeffs[:, NEIGHBORS] * (highs - lows)[:, NEIGHBORS]
    for model, scores in ((FACTORS, factor_preds), (CONTENT, content_scores)):
        scores -= lows[:, [model]]
        scores *= coeffs[:, [model]]
    upper_bounds = np.add(factor_preds, content_scores, out=factor_preds)
    upper_bounds += (constant_term + neighbor_term)[:, None]
    return upper_bounds
