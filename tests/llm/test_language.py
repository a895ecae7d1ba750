"""Test language identification accuracy on held-out texts and rejection of unknown languages."""

import re
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import coalesce, col, crc32, when

from matinee.llm import jobs
from matinee.llm.documents import read_documents
from matinee.llm.language import (
    LanguageModel,
    LanguageTrainingConfig,
    _sample_training_data,
)
from tests.comparing import assert_rows_equal
from tests.llm.brute_force import windows
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    generate_text,
    table,
    with_clashing_columns,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
FAST_TRAINING = LanguageTrainingConfig(steps=300)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (i, generate_text(40, i, lang), lang)
        for lang in ("north", "south")
        for i in range(60)
    ]
    invalid_rows = [(1, None, "mute"), (2, "42", "mute"), (None, "abc", None)]
    return table(spark, rows + invalid_rows, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def identifier(labelled):
    return LanguageModel.fit(with_clashing_columns(labelled), FAST_TRAINING)


def test_identifies_known_languages_and_rejects_unknown_language(spark, identifier):
    languages = list(SYLLABLES) * 20
    docs = table(
        spark,
        [(i, generate_text(3 + i, 900 + i, lang)) for i, lang in enumerate(languages)],
    )
    for row in identifier.identify(docs).collect():
        assert row.rejected == (languages[row.doc_id] == "east")
        assert row.rejected or row.lang_pred == languages[row.doc_id]


def test_rejects_only_unknown_language_when_script_is_shared(spark, corpus_dir):
    docs = read_documents(spark, corpus_dir)
    model = LanguageModel.fit(
        docs.where("lang != 'es' AND doc_id % 2 = 0"), FAST_TRAINING
    )
    rows = model.identify(docs.where("doc_id % 2 = 1")).join(docs, "doc_id").collect()
    assert np.mean([row.rejected for row in rows if row.lang == "es"]) > 0.9
    assert np.mean([row.rejected for row in rows if row.lang != "es"]) < 0.01


def test_uses_full_text_and_ignores_case_and_punctuation(identifier):
    mixed_language = (
        f"{generate_text(2000, 0, 'north')} {generate_text(20_000, 0, 'south')}"
    )
    plain = generate_text(9, 0, "south")
    noisy = plain.upper().replace(" ", "!! 7")
    predictions = identifier.judge(pa.array([mixed_language, plain, noisy]), 0.6)
    assert list(predictions["lang_pred"]) == ["south"] * 3
    assert predictions["score"][1] == pytest.approx(predictions["score"][2])


def test_scores_are_calibrated_with_noisy_labels(spark):
    rng = np.random.default_rng(0)
    true_langs = rng.choice(["north", "south"], 1500)
    labels = np.where(
        rng.random(1500) < 0.6, true_langs, rng.choice(["north", "south"], 1500)
    )
    rows = [
        (i, generate_text(30, i, lang), label)
        for i, (lang, label) in enumerate(zip(true_langs, labels))
    ]
    model = LanguageModel.fit(table(spark, rows, LABELLED_SCHEMA), FAST_TRAINING)
    scores = model.judge(
        pa.array([generate_text(30, -i, "north") for i in range(50)]), 0.6
    )["score"]
    assert scores.mean() == pytest.approx(0.8, abs=0.07)


def test_handles_edge_case_rows(any_session, identifier):
    docs = with_clashing_columns(table(any_session, EDGE_CASE_ROWS))
    predictions = identifier.identify(docs)
    assert predictions.where("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_ROWS)
    undetermined = predictions.where("lang_pred = 'und'").select(
        "doc_id", "score", "rejected"
    )
    assert_rows_equal(
        undetermined, [(i, 0.0, True) for i in (9001, 9002, 9003, None, 2**63 - 1)]
    )
    accepted = identifier.accepted(docs)
    assert accepted.dtypes == docs.dtypes and identifier.languages == ["north", "south"]
    assert_rows_equal(
        accepted.select("doc_id"), predictions.where("NOT rejected").select("doc_id")
    )


def test_fits_on_one_labelled_row_and_predicts_undetermined_with_none(spark):
    docs = table(
        spark,
        [(1, generate_text(30, 0), "north"), (2, generate_text(30, 1), None)],
        LABELLED_SCHEMA,
    )
    one_label_preds = (
        LanguageModel.fit(docs, FAST_TRAINING)
        .identify(docs)
        .select("lang_pred", "rejected")
    )
    assert_rows_equal(one_label_preds, [("north", False)] * 2)
    no_label_preds = LanguageModel.fit(
        docs.where("lang IS NULL"), FAST_TRAINING
    ).identify(docs)
    assert_rows_equal(
        no_label_preds.select("lang_pred", "rejected"), [("und", True)] * 2
    )


def test_learns_rejection_threshold_from_three_texts_per_language(spark):
    rows = [
        (i, generate_text(200, i, lang), lang)
        for lang in ("north", "south")
        for i in range(3)
    ]
    model = LanguageModel.fit(table(spark, rows, LABELLED_SCHEMA), FAST_TRAINING)
    # Reversing a synthetic text keeps its letters but changes its subwords.
    texts = [
        generate_text(60, 9, "north"),
        generate_text(60, 9, "south"),
        generate_text(60, 9, "north")[::-1],
    ]
    assert list(model.judge(pa.array(texts), min_score=0)["rejected"]) == [
        False,
        False,
        True,
    ]


def test_scores_match_reference_subword_average(identifier):
    def hash_subword(subword: str) -> int:
        hash_value = 1
        for character in subword:
            hash_value = (
                ((hash_value ^ hash_value >> 15) + ord(character)) * 0x9E3779B1 % 2**32
            )
        return hash_value >> (32 - FAST_TRAINING.hash_bits)

    texts = [
        f"{generate_text(n, n).upper()}, a1b {generate_text(n, n, 'south')}"
        for n in (1, 2, 5, 5000)
    ]
    predictions = identifier.judge(pa.array(texts), 0.6)
    for text, score, familiarity in zip(
        texts, predictions["score"], predictions["familiarity"]
    ):
        padded = [f"\0{word}\0" for word in re.findall(r"[^\W\d_]+", text.lower())]
        subwords = [
            ngram for word in padded for n in range(1, 5) for ngram in windows(word, n)
        ]
        buckets = [hash_subword(subword) for subword in subwords if subword != ("\0",)]
        exp_logits = np.exp(
            identifier.embeddings[buckets].mean(axis=0, dtype=float)
            @ identifier.weights
        )
        assert score == pytest.approx(exp_logits.max() / exp_logits.sum(), abs=1e-5)
        assert familiarity == pytest.approx(identifier.is_known[buckets].mean())


def test_breaks_ties_by_language_name(identifier):
    zero_weight_model = replace(identifier, weights=0 * identifier.weights)
    predictions = zero_weight_model.judge(pa.array([generate_text(9, 0, "south")]), 0.6)
    assert (predictions["lang_pred"][0], predictions["score"][0]) == ("north", 0.5)


def test_training_sample_is_bounded_and_includes_rare_language(any_session):
    rows = [(i, generate_text(30, i), "north") for i in range(900)]
    rows += [(1000 + i, generate_text(30, i, "east"), "east") for i in range(3)]
    docs = table(any_session, rows, LABELLED_SCHEMA)
    config = LanguageTrainingConfig(max_rows=20, excerpt_chars=50)
    texts, labels = _sample_training_data(docs, config)
    assert len(texts) <= 20 and max(map(len, texts)) == 50 and labels.count("east") == 3
    assert _sample_training_data(docs.repartition(7), config) == (texts, labels)


def test_job_is_accurate_on_held_out_documents(spark, corpus_dir, tmp_path):
    docs = read_documents(spark, corpus_dir)
    masked_label = when(crc32(col("doc_id").cast("string")) % 4 == 2, "hidden")
    relabelled = docs.withColumn("lang", coalesce(masked_label, "lang"))
    relabelled.write.parquet(str(tmp_path / "documents.parquet"))
    rows = (
        jobs.language_predictions(spark, str(tmp_path)).join(docs, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
    assert np.mean([row.rejected for row in rows]) < 0.01
