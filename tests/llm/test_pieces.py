"""Tests that encoding, decoding and token counts match the SentencePiece library."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, expr

from matinee.llm import jobs, prefix_table
from matinee.llm.encoding import SentencePieceCodec, decode_ids, encode_texts
from matinee.llm.piece_model import NORMAL, PieceModel
from matinee.llm.token_counts import PrefixCounter, count_tokens, longest_fit
from tests.comparing import assert_rows_equal, get_query_plan
from tests.llm.brute_force import sha256_hex
from tests.llm.made_up import EDGE_CASE_ROWS, table, with_clashing_columns

FRAGMENTS = [
    " ",
    "  ",
    " " * 7,
    "▁",
    "\n",
    "\r",
    "=",
    "-",
    "the",
    "ing",
    "a",
    "é",
    "🧿",
    "<s>",
    "1",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
    "".join
)


@pytest.fixture(scope="module")
def codec(model):
    return SentencePieceCodec(model)


@pytest.fixture(scope="module")
def counter(model):
    return PrefixCounter(model)


def ids_of(codec: SentencePieceCodec, text: str) -> list[int]:
    return np.frombuffer(codec.encode(text), np.int32).tolist()


@settings(max_examples=1000, deadline=None)
@given(text=TEXTS)
def test_encode_matches_sentencepiece(codec, library, text):
    assert ids_of(codec, text) == library.encode(text)


def test_concatenated_pieces_and_tied_merges_match_sentencepiece(codec, library, model):
    pieces = list(model.ids_of(NORMAL))
    samples = np.random.default_rng(0).integers(len(pieces), size=(5000, 3))
    concatenated = ["".join(pieces[i] for i in indices) for indices in samples]
    runs = [
        char * n + suffix for char in " =-.*" for n in range(70) for suffix in ("", "x")
    ]
    texts = pieces + concatenated + runs
    assert [ids_of(codec, text) for text in texts] == library.encode(texts)


@settings(max_examples=1000, deadline=None)
@given(
    ids=st.lists(
        st.integers(0, 2) | st.integers(131, 262) | st.integers(0, 31999), max_size=12
    )
)
def test_decode_matches_sentencepiece(codec, library, ids):
    assert codec.decode(np.array(ids, int)) == library.decode(ids)


@settings(max_examples=300, deadline=None)
@given(text=TEXTS)
def test_prefix_counts_match_encoding_each_prefix_separately(counter, library, text):
    expected = [len(library.encode(text[:n])) for n in range(len(text) + 1)]
    assert counter.counts(text).tolist() == expected


def test_uses_cross_word_pieces_and_ignores_unreachable_pieces():
    pieces = ["a", "b", "c", "▁", "a▁", "a▁b", "abc"]
    model = PieceModel(
        pieces, [0, 0, 0, 0, -1, -2, -3], [NORMAL] * 7, -1, -1, "?", prefix=""
    )
    assert ids_of(SentencePieceCodec(model), "a babc") == [5, 0, 1, 2]


def test_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(prefix_table, "_MEMO_ENTRIES", 3)
    cache = prefix_table.BoundedCache(str.upper)
    assert [cache[key] for key in "abcde"] == list("ABCDE") and cache[
        "x" * 99
    ] == "X" * 99
    assert set(cache) == {"a", "d", "e"}


def test_rejects_unsupported_model(model_file, tmp_path):
    # Enable the remove_extra_whitespaces flag in the serialized model.
    flag_off = b"\x18\x01\x20\x00\x32\x00"
    flag_on = b"\x18\x01\x20\x01\x32\x00"
    (tmp_path / "other.model").write_bytes(
        model_file.read_bytes().replace(flag_off, flag_on)
    )
    with pytest.raises(ValueError, match="keep all spaces"):
        PieceModel.load(str(tmp_path / "other.model"))


def test_encodes_and_decodes_edge_case_rows(spark, model, library):
    docs = with_clashing_columns(table(spark, EDGE_CASE_ROWS))
    encoded_df = encode_texts(docs, model, add_begin=True, decode=True)
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        expected.append(
            (doc_id, ids, len(ids), library.decode(ids), "▁" not in (text or ""))
        )
    assert_rows_equal(encoded_df, expected)
    assert_rows_equal(
        decode_ids(encoded_df, model), [(row[0], row[3]) for row in expected]
    )


def test_null_or_out_of_range_ids_decode_to_null(spark, model):
    rows = [
        (1, None),
        (2, []),
        (3, [264, None]),
        (4, [32000]),
        (5, [-1]),
        (None, [264, 2]),
    ]
    decoded_df = decode_ids(
        table(spark, rows, "doc_id bigint, token_ids array<int>"), model
    )
    assert_rows_equal(
        decoded_df, [(1, None), (2, ""), (3, None), (4, None), (5, None), (None, "a")]
    )


def test_invalid_utf8_is_read_as_replacement_characters(spark, model):
    docs = spark.range(1).select(
        col("id").alias("doc_id"), expr("string(X'61FF62') AS text")
    )
    assert encode_texts(docs, model, decode=True).first().decoded_text == "a�b"


def test_counts_tokens_in_edge_case_rows(spark, model, library):
    counts_df = count_tokens(with_clashing_columns(table(spark, EDGE_CASE_ROWS)), model)
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    assert_rows_equal(
        counts_df, [(i, len(t.encode()), len(library.encode(t)), []) for i, t in texts]
    )


def test_finds_longest_prefix_within_budget_for_non_monotonic_counts(
    spark, model, library
):
    text = "The international understanding of 🧿"
    budgets = range(12)
    counts = [len(library.encode(text[:n])) for n in range(len(text) + 1)]
    assert counts != sorted(counts)
    expected_lengths = [
        max(n for n, count in enumerate(counts) if count <= budget)
        for budget in budgets
    ]
    counts_df = count_tokens(table(spark, [(1, text)]), model, budgets, keep_table=True)
    lengths_col = array(
        *(longest_fit(col("prefix_tokens"), budget) for budget in budgets)
    )
    row = counts_df.withColumn("later", lengths_col).first()
    assert row.prefix_tokens == counts and row.later == expected_lengths
    assert row.fits == [
        (budget, n, counts[n]) for budget, n in zip(budgets, expected_lengths)
    ]
    with pytest.raises(ValueError, match="negative"):
        count_tokens(counts_df, model, [-1])


def test_jobs_match_sentencepiece_without_shuffle(spark, corpus_dir, corpus, library):
    round_trip_df = jobs.piece_round_trip(spark, corpus_dir)
    counts_df = jobs.token_counts(spark, corpus_dir).drop(
        "fitting_chars", "fitting_tokens"
    )
    assert "Exchange" not in get_query_plan(round_trip_df) + get_query_plan(counts_df)
    rows = [
        (doc_id, text, library.encode(text, add_eos=True)) for doc_id, text in corpus
    ]
    assert_rows_equal(
        round_trip_df,
        [
            (i, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(t), True)
            for i, t, ids in rows
        ],
    )
    expected_counts = [
        (i, len(text.encode()), len(ids) - 1, len(ids) - 1 > 4096)
        for i, text, ids in rows
    ]
    assert_rows_equal(counts_df, expected_counts)
