"""Tests that quality metrics are exact and the label model learns each rule's accuracy."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from matinee.llm import jobs
from matinee.llm.quality import (
    LabelModel,
    LabelingRule,
    apply_labeling_rules,
    score_quality,
)
from tests.comparing import assert_rows_equal
from tests.llm.brute_force import basic_quality_metrics, posteriors
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    generate_text,
    table,
    with_clashing_columns,
)

BASIC_METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def test_metrics_match_hand_computed_values(spark):
    text = "The cat sat.\nThe cat sat.\n\n \nBUY NOW!!! | <é> the the"
    row = score_quality(table(spark, [(1, text)])).first()
    assert row[1:12] == (12, 39, 3, 1, 0, 3, 2, 9, 7, 2, 2)
    assert row.base_failed and not row.kept and "symbols" in row.objections


def test_edge_case_metrics_and_base_thresholds_are_exact(spark):
    thirty_percent_repeated = (
        f"{generate_text(15, 1)} {generate_text(70, 2)} {generate_text(15, 1)}"
    )
    boundary_rows = [
        (1, generate_text(19, 1)),
        (2, generate_text(20, 1)),
        (3, thirty_percent_repeated),
    ]
    boundary_rows.append(
        (4, f"{generate_text(15, 1)} {generate_text(69, 2)} {generate_text(15, 1)}")
    )
    rows = [*EDGE_CASE_ROWS, *boundary_rows, (5, "a b\r\na b\na b\n\n\n \n \n")]
    scored_df = score_quality(with_clashing_columns(table(spark, rows)))
    assert_rows_equal(
        scored_df.select(BASIC_METRIC_COLUMNS),
        [(i, *basic_quality_metrics(text)) for i, text in rows],
    )
    failed_df = scored_df.where(
        "doc_id IN (1, 2, 3, 4, 9001, 9002, 9006) AND base_failed"
    )
    assert_rows_equal(
        failed_df.select("doc_id", "kept"),
        [(i, False) for i in (1, 4, 9001, 9002, 9006)],
    )


def test_label_model_recovers_accuracies_from_votes_despite_many_duplicates(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.85, 0.75, 0.55])
    true_labels = np.where(rng.random(6000) < 0.7, 1, -1)
    votes = true_labels[:, None] * np.where(rng.random((6000, 5)) < accuracies, 1, -1)
    votes *= rng.random(votes.shape) < 0.8
    rows = [*zip(range(6000), votes.tolist()), *[(-1, [-1, 1, -1, 1, 1])] * 3000]
    votes_df = table(spark, rows, "text_key bigint, votes array<int>")
    model = LabelModel.fit(votes_df, 5)
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.04)
    eval_df = votes_df.where("text_key >= 0").orderBy("text_key")
    is_kept = (
        eval_df.select(model.quality(col("votes"))).toArrow().column(0).to_numpy()
        >= 0.5
    )
    passes_all_rules = (votes >= 0).all(axis=1)
    assert (
        np.mean(is_kept == (true_labels == 1))
        > 0.94
        > 0.7
        > np.mean(passes_all_rules == (true_labels == 1))
    )


def test_scores_match_pure_python_expectation_maximization(spark, corpus):
    rows = corpus[:200] + corpus[:20]
    docs = table(spark, rows)
    votes_by_id = dict(apply_labeling_rules(docs).select("doc_id", "votes").collect())
    votes_by_text = {text: votes_by_id[doc_id] for doc_id, text in rows}
    quality = dict(zip(votes_by_text, posteriors(list(votes_by_text.values()))))
    expected = []
    for doc_id, text in rows:
        n_words, *_, n_repeated = basic_quality_metrics(text)
        is_kept = (
            n_words >= 20 and 100 * n_repeated <= 30 * n_words and quality[text] >= 0.5
        )
        expected.append((doc_id, is_kept, quality[text]))
    assert_rows_equal(
        score_quality(docs).select("doc_id", "kept", "quality"),
        expected,
        tolerance=1e-5,
    )


def test_rule_votes_in_either_direction_and_abstains_between_thresholds(spark):
    values_df = table(spark, [(0.0,), (1.0,), (1.5,), (2.0,), (None,)], "x double")
    votes_df = values_df.select(
        "x",
        LabelingRule("low", "x", 1, 2).vote(),
        LabelingRule("high", "x", 2, 1).vote(),
    )
    assert_rows_equal(
        votes_df, [(0.0, 1, -1), (1.0, 1, -1), (1.5, 0, 0), (2.0, -1, 1), (None, 0, 0)]
    )


def test_job_matches_brute_force_metrics_and_held_out_labels(spark, corpus_dir, corpus):
    scored_df = jobs.quality_verdicts(spark, corpus_dir)
    assert scored_df.columns[:8] == [*BASIC_METRIC_COLUMNS, "base_failed", "kept"]
    assert_rows_equal(
        scored_df.select(BASIC_METRIC_COLUMNS),
        [(i, *basic_quality_metrics(text)) for i, text in corpus],
    )
    labels_df = spark.read.parquet(f"{corpus_dir}/labels.parquet").withColumnRenamed(
        "quality", "good"
    )
    eval_df = scored_df.where("NOT base_failed").join(labels_df, "doc_id")
    keep_rate_by_label = dict(
        eval_df.groupBy("good").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.98 and keep_rate_by_label[0] < 0.1
