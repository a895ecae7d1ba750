"""Tests that block-anchored deduplication removes the same words as comparing all windows."""

import random

import pyarrow as pa
import pytest

from matinee.llm import jobs, repeats
from matinee.llm.repeats import remove_repeats
from matinee.session import settings
from tests.comparing import assert_rows_equal
from tests.llm.brute_force import sha256_hex, remove_repeated_spans, words
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    generate_text,
    table,
    with_clashing_columns,
)


def assert_matches_brute_force(docs, rows, window):
    result_rows = remove_repeats(docs, window).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, " ".join(words(r.text))) for r in result_rows
    ]
    assert_rows_equal(actual, remove_repeated_spans(rows, window))


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c d e"),
        (2, " x\ta b\nc d é\n\nc d e f a b"),
        (3, "é c d e f"),
        (4, "b c"),
    ]
    expected = [
        (1, [], 5, 0, "a b c d e"),
        (2, [{"start": 1, "end": 5}, {"start": 6, "end": 9}], 12, 7, " x\té\n\nf a b"),
        (3, [{"start": 0, "end": 5}], 5, 5, ""),
        (4, [], 2, 0, "b c"),
    ]
    assert_rows_equal(remove_repeats(table(spark, rows), window=3), expected)


def test_finds_repeats_at_every_offset_unless_shorter_than_window(spark):
    rows = []
    for offset in range(30):
        for length in (49, 50):
            doc_id = 100 * offset + length
            passage = generate_text(length, doc_id)
            rows += [
                (doc_id, f"{generate_text(offset, -doc_id)} {passage}"),
                (doc_id + 10_000, f"y {passage} z"),
            ]
    # Use one document per batch so that every match must be found through the index.
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "1"}):
        assert_matches_brute_force(table(spark, rows), rows, 50)


@pytest.mark.parametrize("window", [1, 2, 7, 12])
def test_two_word_vocabulary_matches_brute_force(spark, window):
    rng = random.Random(window)
    texts = (" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(60))
    rows = [(rng.randrange(50), text) for text in texts]
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "200"}):
        assert_matches_brute_force(table(spark, rows), rows, window)


def test_handles_edge_case_rows_and_passage_shared_by_most_documents(any_session):
    skewed_rows = [
        (
            i,
            f"{generate_text(i % 31, i + 9)} {generate_text(55 + i % 9, 3)} {generate_text(5, -i)}",
        )
        for i in range(300)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *skewed_rows,
        (9100, "la " * 60),
        (9101, generate_text(150_000, seed=9008)[5000:-5000]),
    ]
    assert_matches_brute_force(
        with_clashing_columns(table(any_session, rows)), rows, 50
    )


def test_frequent_passage_is_deduplicated_within_chunk():
    columns = {
        "doc_id": range(500),
        "variant": [0] * 500,
        "text": [generate_text(60, 0)] * 500,
    }
    entries, _ = repeats._build_block_entries(25, pa.record_batch(columns))
    assert sum(entries.roles != repeats._SETTLED) == 36


def test_chunk_emits_few_large_shuffle_records_even_with_million_shards():
    chunk = pa.record_batch(
        {"doc_id": [1], "variant": [0], "text": [generate_text(100_000, 0)]}
    )
    (entries, routing_keys), widths = repeats._build_block_entries(
        25, chunk
    ), repeats._shard_range_widths(10**6)
    sizes = entries.parcels(routing_keys % 10**6, widths[0])["size"].to_numpy()
    assert len(widths) == 3 and len(sizes) <= repeats.FAN_OUT and sizes.mean() > 500


def test_multi_level_shuffle_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "FAN_OUT", 2)
    rng = random.Random(0)
    rows = [(i, " ".join(rng.choices("ab", k=rng.randrange(60)))) for i in range(60)]
    single_row_batch_conf = {"spark.sql.execution.arrow.maxBytesPerBatch": "1"}
    with settings(spark, single_row_batch_conf | {"spark.sql.shuffle.partitions": "7"}):
        assert_matches_brute_force(table(spark, rows), rows, 12)


def test_job_matches_brute_force(spark, corpus_dir, corpus):
    expected = [
        (*counts, sha256_hex(deduped_text))
        for *counts, deduped_text in remove_repeated_spans(corpus, 50)
    ]
    assert_rows_equal(jobs.repeated_passages(spark, corpus_dir).drop("spans"), expected)
