"""Tests that Lyndon-root run detection matches a brute-force search over all periods."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, inline, size

from matinee.llm import jobs
from matinee.llm.lyndon import lyndon_array, find_maximal_runs
from matinee.llm.periodic_runs import collapse_runs, longest_run
from tests.comparing import assert_rows_equal, get_query_plan
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    generate_text,
    table,
    with_clashing_columns,
)

SEQUENCES = st.integers(0, 3).flatmap(
    lambda max_symbol: st.lists(st.integers(0, max_symbol), max_size=60)
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def get_runs(row) -> list[tuple]:
    return list(map(tuple, row.runs))


def fibonacci_words(n: int) -> list[str]:
    previous, current = ["a"], ["a", "b"]
    while len(current) < n:
        previous, current = current, current + previous
    return current[:n]


@HYPOTHESIS_SETTINGS
@given(SEQUENCES)
def test_lyndon_array_matches_brute_force_for_both_orderings(symbols):
    for sequence in (np.array(symbols, int), -np.array(symbols, int)):
        assert lyndon_array(sequence) == brute_force.lyndon_lengths(sequence.tolist())


@HYPOTHESIS_SETTINGS
@given(SEQUENCES, SEQUENCES, st.integers(2, 14))
def test_finds_all_runs_within_sequence_boundaries(first, second, min_length):
    bounds = np.array([0, len(first), len(first) + len(second)])
    actual = find_maximal_runs(np.array(first + second, int), bounds, min_length)
    second_runs = [
        (len(first) + start, *rest)
        for start, *rest in brute_force.runs(second, min_length)
    ]
    expected = brute_force.runs(first, min_length) + second_runs
    assert [
        (start, length, period) for start, period, length in actual.tolist()
    ] == expected


@pytest.mark.parametrize("min_words", [2, 5, 12])
def test_nested_and_overlapping_runs_match_brute_force(spark, min_words):
    rng = random.Random(min_words)

    def generate_nested_runs(depth: int) -> list[str]:
        if not depth:
            return rng.choices(["a", "b", "A", "é", "c,"], k=rng.randint(1, 3))
        return [
            word
            for _ in range(2)
            for word in generate_nested_runs(depth - 1) * rng.randint(1, 3)
        ]

    texts = [" ".join(generate_nested_runs(i % 4)) for i in range(120)] + [
        " ".join(fibonacci_words(400))
    ]
    for row in collapse_runs(table(spark, enumerate(texts)), min_words).collect():
        expected_runs, expected_words = brute_force.collapse_periodic_runs(
            texts[row.doc_id], min_words
        )
        assert (get_runs(row), row.text.split()) == (expected_runs, expected_words)
        assert row.n_words - row.n_dropped == len(expected_words)


def test_enforces_minimum_run_length_and_preserves_whitespace(spark):
    six_words = generate_text(6, 0)
    seven_words = generate_text(7, 1)
    rows = [
        (1, "go " * 11),
        (2, "\tTitle\n\n" + "go  " * 12 + "\nend\n"),
        (3, f"{six_words}\n{six_words}"),
        (4, f"{seven_words} {seven_words.rpartition(' ')[0]}"),
    ]
    actual = {
        r.doc_id: (get_runs(r), r.text)
        for r in collapse_runs(table(spark, rows)).collect()
    }
    assert actual == {
        1: ([], rows[0][1]),
        2: ([(1, 12, 1)], "\tTitle\n\ngo  \nend\n"),
        3: ([(0, 12, 6)], six_words),
        4: ([], rows[3][1]),
    }


def test_runs_do_not_span_adjacent_duplicate_documents(spark):
    docs = table(
        spark, [(1, "go " * 8)] * 4 + [(2, generate_text(20, 0))] * 4
    ).coalesce(1)
    assert_rows_equal(
        collapse_runs(docs).select(size("runs"), "n_dropped"), [(0, 0)] * 8
    )


def test_longest_run_breaks_ties_by_earliest_start(spark):
    rows = [(1, "a " * 12 + "b c " * 7 + "d " * 14), (2, "no loop")]
    longest_df = collapse_runs(table(spark, rows)).select(
        "doc_id", longest_run(col("runs"))
    )
    assert_rows_equal(
        longest_df, [(1, {"start": 12, "length": 14, "period": 2}), (2, None)]
    )


def test_handles_edge_case_rows_and_very_long_runs(spark):
    passage = generate_text(30_000, 5)
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"intro {passage} {passage} {passage}"),
        (2, "na " * 200_000),
    ]
    result = collapse_runs(with_clashing_columns(table(spark, rows)))
    collapsed = {9006: "la ", 1: f"intro {passage}", 2: "na "}
    assert_rows_equal(
        result.select("doc_id", "text"),
        [(i, collapsed.get(i, t or "")) for i, t in rows],
    )
    expected = [(9006, 0, 300, 1), (1, 1, 90_000, 30_000), (2, 0, 200_000, 1)]
    assert_rows_equal(result.select("doc_id", inline("runs")), expected)
    with pytest.raises(ValueError, match="two words"):
        collapse_runs(result, 1)


def test_job_matches_brute_force_without_shuffle(spark, corpus_dir, corpus):
    result = jobs.collapsed_loops(spark, corpus_dir)
    rows, texts = result.collect(), dict(corpus)
    assert len(rows) == len(corpus) and "Exchange" not in get_query_plan(result)
    assert any(row.runs for row in rows)
    for row in rows:
        if row.runs or row.n_words < 300:
            assert (
                get_runs(row),
                row.text.split(),
            ) == brute_force.collapse_periodic_runs(texts[row.doc_id])
