"""Joins for skewed keys, such as a popular movie, and for selective lookups in large tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    struct,
)

from matinee.functions.numeric import hash_bucket
from matinee.operators.staging import Staged, ensure_staged, stage
from matinee.session import shuffle_partitions

# Up to this many ids are pushed down to a scan as an IN list; above that, only their range is.
MAX_PUSHDOWN_IDS = 5_000


def stage_join_keys(df: DataFrame, on: Sequence[str], **totals: Column) -> Staged:
    """Stage the distinct join keys, with the bounds ``semi_join`` needs and any extra ``totals``."""
    return stage(
        df.select(*on).distinct(), lowest=F.min(on[0]), highest=F.max(on[0]), **totals
    )


def semi_join(df: DataFrame, other: DataFrame | Staged, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose join keys ``on`` occur in ``other``.

    ``other`` is a DataFrame or the result of ``stage_join_keys``. If the first key is an integer id,
    its values are also pushed down to the scan as a filter. Parquet sorted by this id can then skip
    every file, row group and page that doesn't contain them.
    """
    first_key = on[0]
    keys = other if isinstance(other, Staged) else stage_join_keys(other, on)
    if isinstance(keys.totals["lowest"], int):
        df = df.where(
            col(first_key).between(keys.totals["lowest"], keys.totals["highest"])
        )
        if keys.n_rows <= MAX_PUSHDOWN_IDS:
            ids = keys.frame.toArrow()[first_key].drop_null().unique().to_pylist()
            df = df.where(
                f"`{first_key}` IN ({', '.join(f'{value}L' for value in ids)})"
            )
    return df.join(keys.for_join(), list(on), "left_semi")


def attach(
    facts: DataFrame,
    lookup: DataFrame | Staged,
    on: str | Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join distinct ``facts`` to a ``lookup`` with few rows per key, handling skew in the facts.

    The lookup is staged first, and broadcast if its size is within the session's limit. Otherwise
    the fact keys are counted in a separate pass, and both sides are shuffled with the hot keys
    salted. The salt is a hash of the ``spread_by`` columns, or of the whole fact row by default.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    staged_lookup = ensure_staged(lookup)
    if staged_lookup.is_small:
        return facts.join(staged_lookup.for_join(), keys, how)
    return _salted_join(
        facts, staged_lookup.frame, keys, how, spread_by or facts.columns
    )


def _salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join, salting keys larger than an average shuffle partition and replicating their lookup rows."""
    key = struct(*keys)
    key_counts = stage(
        facts.groupBy(key.alias("hot_key")).count(),
        total=F.sum("count"),
        largest=F.max("count"),
    )
    rows_per_partition = max(
        (key_counts.totals["total"] or 0) / shuffle_partitions(facts.sparkSession), 1
    )
    if (key_counts.totals["largest"] or 0) <= rows_per_partition:
        return facts.join(lookup, keys, how)
    # There are always fewer hot keys than shuffle partitions, which bounds the broadcast size.
    hot_keys = key_counts.frame.where(col("count") > rows_per_partition).select(
        "hot_key",
        ceil(4 * col("count") / rows_per_partition).cast("int").alias("salts"),
    )
    n_salts = coalesce("salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_hot_keys = df.join(broadcast(hot_keys), key == col("hot_key"), "left")
        return with_hot_keys.withColumn("salt", salt).drop("hot_key", "salts")

    # Salt with a row hash rather than a random number, so that task retries are deterministic.
    salted_facts = add_salt(facts, hash_bucket(n_salts, *spread_by))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), n_salts - 1)))
    return salted_facts.join(replicated_lookup, [*keys, "salt"], how).drop("salt")
