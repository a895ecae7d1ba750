"""Test that vectorized code receives small batches and that row filtering needs no join."""

import pyarrow.compute as pc
from pyspark.sql.functions import col, lit, repeat, when

from matinee.llm.batches import (
    BATCH_BYTES,
    BATCH_SIZE_SETTING,
    filter_texts,
    map_batches,
)
from tests.comparing import assert_rows_equal, get_query_plan
from tests.llm.made_up import with_clashing_columns


def test_filter_preserves_columns_and_uses_small_batches_without_shuffle(spark):
    def is_non_empty(texts):
        if texts.get_total_buffer_size() > 2 * BATCH_BYTES:
            raise MemoryError("The batch is too large.")
        return pc.binary_length(texts).to_numpy() > 0

    text = when(col("id") > 0, repeat(lit("la "), 50_000)).alias("text")
    docs = with_clashing_columns(spark.range(0, 200, 1, 1).select("id", text))
    filtered = filter_texts(docs, is_non_empty)
    assert filtered.dtypes == docs.dtypes and "Exchange" not in get_query_plan(filtered)
    assert_rows_equal(filtered.select("id"), [(i,) for i in range(1, 200)])


def test_default_batch_size_applies_only_when_unset(spark):
    session = spark.newSession()
    session.conf.set(BATCH_SIZE_SETTING, "9m")
    map_batches(session.range(1), iter, "id bigint")
    assert session.conf.get(BATCH_SIZE_SETTING) == "9m"
    session.conf.unset(BATCH_SIZE_SETTING)
    map_batches(session.range(1), iter, "id bigint")
    assert session.conf.get(BATCH_SIZE_SETTING) == str(BATCH_BYTES)
