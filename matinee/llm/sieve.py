"""A size-bounded Bloom filter that keeps non-matching rows out of a join's shuffle.

The filter is a table of 64-bit words, built and probed using only DataFrame functions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from matinee.operators.joins import attach
from matinee.operators.staging import Staged, ensure_staged

# Maximum number of 16-byte rows in the filter, regardless of how many keys it holds.
FILTER_SLOTS = 1 << 21
# At this many keys the false positive rate is about 50%, so filtering is not worth the extra scan.
FILTER_CAPACITY = 32 * FILTER_SLOTS


def split_by_membership(
    df: DataFrame, keys_df: DataFrame, hash_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose 64-bit ``hash_col`` may be in ``keys_df``, and the rest."""
    slot = pmod(hash_col, lit(FILTER_SLOTS)).alias("slot")
    bit_template = "shiftleft(1L, int(({} >> {}) & 63))"
    mask = expr(
        " | ".join(bit_template.format(hash_col, shift) for shift in (40, 48, 56))
    )
    bloom_filter = broadcast(keys_df.groupBy(slot).agg(bit_or(mask).alias("set_bits")))
    with_slot = df.select("*", slot)
    may_match = col("set_bits").bitwiseAND(mask) == mask
    candidates = with_slot.join(bloom_filter, "slot").where(may_match)
    unmatched = with_slot.join(bloom_filter, "slot", "left").where(
        ~may_match.eqNullSafe(True)
    )
    return candidates.select(*df.columns), unmatched.select(*df.columns)


def attach_to_texts(
    texts: DataFrame,
    findings: DataFrame | Staged,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join like ``attach``, optimized for large rows of which only some match ``findings``.

    If ``findings`` is too large to broadcast, only the texts that pass a Bloom filter on its join
    keys are shuffled. The result is the same for every join strategy.
    """
    staged = ensure_staged(findings)
    if staged.is_small or staged.n_rows > FILTER_CAPACITY:
        return attach(texts, staged, on, how, spread_by)
    join_keys = (col(name).cast(staged.frame.schema[name].dataType) for name in on)
    key_hash = xxhash64(*join_keys).alias("key_hash")
    splits = split_by_membership(
        texts.select("*", key_hash), staged.frame.select(key_hash), "key_hash"
    )
    candidates, unmatched = (df.drop("key_hash") for df in splits)
    joined = attach(candidates, staged, on, how, spread_by)
    keep_unmatched = how in ("left", "left_anti")
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if keep_unmatched
        else joined
    )
