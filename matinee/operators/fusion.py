"""Blend the scores of several scorers into a single ranking."""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, when

from matinee.functions.numeric import EPSILON, score_order
from matinee.operators.cleaning import PAIR_KEYS
from matinee.operators.joins import attach
from matinee.operators.ranking import top_per_group
from matinee.operators.staging import materialize

# If a scorer gives all of a user's movies the same score, they normalize to the scale's midpoint.
CONSTANT_SCORE_FALLBACK = 0.5


def normalize_weights(weights: Sequence[float]) -> tuple[float, ...]:
    """Scale the weights so that they sum to 1."""
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError(
            f"Weights must be finite, not negative and not all 0: {tuple(weights)}"
        )
    return tuple(weight / math.fsum(weights) for weight in weights)


def min_max_scale(scores: DataFrame) -> DataFrame:
    """Add ``normalized``: the ``score`` min-max scaled to [0, 1] per scorer and user."""
    scores = materialize(scores)
    group_keys = ["scorer", "user_id"]
    bounds = scores.groupBy(*group_keys).agg(
        F.min("score").alias("low"), F.max("score").alias("high")
    )
    # Halving is exact, and prevents overflow when subtracting very large scores.
    score, low, high = (col(name) / 2 for name in ("score", "low", "high"))
    spread = high - low
    normalized = when(spread < EPSILON / 2, CONSTANT_SCORE_FALLBACK).otherwise(
        (score - low) / spread
    )
    return attach(scores, bounds, group_keys).select(
        *scores.columns, normalized.alias("normalized")
    )


def fuse_scores(scores: DataFrame, weights: Mapping[str, float], n: int) -> DataFrame:
    """Return each user's top ``n`` movies by ``blend``, the weighted sum of normalized scores.

    Only the scorers named in ``weights`` are used. A missing score counts as 0, and ties go to the
    lower movie id.
    """
    scorer_weights = zip(weights, normalize_weights(list(weights.values())))
    weight = coalesce(
        *(when(col("scorer") == name, value) for name, value in scorer_weights)
    )
    blended = (
        min_max_scale(scores.where(col("scorer").isin(*weights)))
        .groupBy(*PAIR_KEYS)
        .agg(F.sum(weight * col("normalized")).alias("blend"))
    )
    order = score_order(col("blend"), "movie_id", high_ids_first=False)
    return top_per_group(blended, ["user_id"], order, n)


def compute_error_moments(
    scores: DataFrame, ratings: DataFrame, scorers: Sequence[str]
) -> tuple[int, np.ndarray]:
    """Return the number of rated pairs scored by every scorer, and their second moments of error.

    For weights ``w`` that sum to 1, the blend's mean squared error is ``w @ moments @ w``, so
    fitting the weights needs only this single pass over the data.
    """
    pivoted = scores.groupBy(*PAIR_KEYS).agg(
        *(
            F.max(when(col("scorer") == name, col("score"))).alias(f"score_{i}")
            for i, name in enumerate(scorers)
        )
    )
    errors = [col(f"score_{i}") - col("rating") for i in range(len(scorers))]
    products = [avg(left * right) for left in errors for right in errors]
    n_examples, *means = (
        pivoted.dropna().join(ratings, PAIR_KEYS).agg(count("*"), *products).first()
    )
    return n_examples, np.array(means, dtype=float).reshape(len(scorers), -1)


def blend_rmse(weights: Sequence[float], moments: np.ndarray) -> float:
    """Return the root mean squared error of the blend with the given weights."""
    active = np.flatnonzero(weights)
    active_weights = np.asarray(weights)[active]
    return math.sqrt(
        max(active_weights @ moments[np.ix_(active, active)] @ active_weights, 0.0)
    )


def fit_blend_weights(moments: np.ndarray) -> np.ndarray:
    """Find the non-negative weights that sum to 1 and minimize the blend's error.

    The best blend uses some subset of the scorers and is the unconstrained optimum on that subset.
    There are few scorers, so every subset is tried, excluding scorers whose squared errors overflow.
    """
    vertices = np.eye(len(moments))
    usable = np.flatnonzero(np.isfinite(np.diag(moments)))
    candidates = list(vertices)
    for subset_size in range(2, len(usable) + 1):
        base_vertex = np.eye(subset_size)[0]
        edges = np.eye(subset_size)[1:] - base_vertex
        for subset in map(list, combinations(usable, subset_size)):
            submatrix = moments[np.ix_(subset, subset)]
            coeffs = np.linalg.lstsq(
                edges @ submatrix @ edges.T, -edges @ submatrix @ base_vertex
            )[0]
            candidates.append((base_vertex + coeffs @ edges) @ vertices[subset])
    return min(
        (w for w in candidates if w.min() >= 0), key=lambda w: blend_rmse(w, moments)
    )
