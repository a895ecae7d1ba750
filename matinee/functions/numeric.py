"""Numeric constants and helpers shared by all models."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    concat_ws,
    desc,
    expr,
    get,
    greatest,
    least,
    lit,
    md5,
    pmod,
    rint,
    try_divide,
    when,
    xxhash64,
)

# Smaller values are treated as rounding error, and scores equal to nine decimal places are tied.
EPSILON = 1e-9
TIE_SCALE = 1e9
# Maximum amount by which rounding error may push a score past its bound.
BOUND_TOLERANCE = 1e-12

# Ratings are accepted from half a star, but predictions never fall below one.
LOWEST_RATING, HIGHEST_RATING = 0.5, 5.0
LOWEST_PREDICTION, HIGHEST_PREDICTION = 1.0, 5.0
NEUTRAL_RATING = 3.0


def score_sort_key(score: Column) -> Column:
    """Quantize a score for sorting, so that summation order does not affect the ranking."""
    return rint(score * TIE_SCALE)


def score_order(score: Column, id_col: str, high_ids_first: bool) -> list[Column]:
    """Return sort expressions that order by descending score and break ties on ``id_col``."""
    return [
        score_sort_key(score).desc(),
        desc(id_col) if high_ids_first else asc(id_col),
    ]


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def is_valid_rating(value: Column) -> Column:
    """Check that a value is within the rating range: false for NaN, null for null."""
    return value.between(LOWEST_RATING, HIGHEST_RATING)


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip a non-null value to the range ``[lower, upper]``."""
    return least(greatest(value, lit(lower)), lit(upper))


def clip_prediction(value: Column) -> Column:
    """Clip a non-null prediction to the range of one to five stars."""
    return clip(value, LOWEST_PREDICTION, HIGHEST_PREDICTION)


def snap_to_zero(value: Column, below: float = EPSILON) -> Column:
    """Replace a value with zero if its magnitude is less than ``below``."""
    return when(F.abs(value) < below, 0.0).otherwise(value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def hash_bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash keys uniformly into ``0 .. n_buckets - 1``, deterministically across task retries."""
    return pmod(xxhash64(*keys), n_buckets).cast("int")


def seeded_sort_key(seed: str, *keys: str) -> Column:
    """Return a reproducible random sort key: the MD5 of ``seed`` and the keys, joined by colons."""
    return md5(concat_ws(":", lit(seed), *(col(key).cast("string") for key in keys)))


def lookup_int_literal(values: list[int], index: Column) -> Column:
    """Look up a 0-based index in a list of integers embedded in the query plan as a literal."""
    literals = ", ".join(f"{value}L" for value in values)
    return get(expr(f"CAST(array({literals}) AS ARRAY<BIGINT>)"), index)
