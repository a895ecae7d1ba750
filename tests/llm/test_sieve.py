"""Tests that the join prefilter keeps all matches and excludes most other rows from the shuffle."""

import pytest
from pyspark.sql.functions import xxhash64

from matinee.llm import sieve
from tests.comparing import assert_rows_equal
from tests.llm.made_up import table


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).withColumn("hashed", xxhash64("id"))
    candidates_df, unmatched_df = sieve.split_by_membership(
        df, df.where("id < 500"), "hashed"
    )
    assert candidates_df.where("id < 500").count() == 500
    assert candidates_df.count() == 20_000 - unmatched_df.count() < 510


@pytest.mark.parametrize("n_slots", [1, sieve.FILTER_SLOTS], ids=["crowded", "roomy"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_prefiltered_join_matches_plain_join(cramped, monkeypatch, how, n_slots):
    monkeypatch.setattr(sieve, "FILTER_SLOTS", n_slots)
    text_rows = [
        (key, f"text {i}") for i, key in enumerate([None, *range(200), *[3] * 100])
    ]
    texts_df = table(cramped, text_rows, "doc_id int, text string")
    lookup_rows = [(key, 1) for key in [None, 3, *range(0, 120, 3)]]
    lookup_df = table(cramped, lookup_rows, "doc_id bigint, finding int")
    joined_df = sieve.attach_to_texts(texts_df, lookup_df, ["doc_id"], how)
    assert_rows_equal(joined_df, texts_df.join(lookup_df, "doc_id", how))
