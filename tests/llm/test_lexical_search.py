"""Test that ball tree search matches brute-force rankings while scoring fewer documents."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matinee.llm import jobs, lexical_search
from matinee.llm.ball_tree import Ball, TopInnerProducts, SparseRows
from matinee.llm.lexical_search import Bm25Params, rank_documents
from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.llm.brute_force import bm25_top_n
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    generate_text,
    table,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    return SparseRows(
        np.count_nonzero(matrix, axis=1), np.nonzero(matrix)[1], matrix[matrix > 0]
    )


def run_search(
    queries: np.ndarray, vectors: np.ndarray, n: int, leaf_size: int
) -> TopInnerProducts:
    top_n = TopInnerProducts(to_sparse_rows(queries), queries.shape[1], n)
    top_n.search(to_sparse_rows(vectors), np.arange(len(vectors))[:, None], leaf_size)
    products = queries @ vectors.T
    expected = np.argsort(-products, kind="stable")[:, :n]
    assert (top_n.scores == np.take_along_axis(products, expected, axis=1)).all()
    assert (top_n.labels[:, :, 0] == expected)[top_n.scores > 0].all()
    return top_n


@pytest.mark.parametrize("base", [0, 10**15], ids=["ties", "beyond_doubles"])
def test_upper_bounds_hold_and_scores_are_exact(base):
    rng = np.random.default_rng(0)
    vectors = (base + rng.integers(1, 3, (500, 6))) * (rng.random((500, 6)) < 0.6)
    queries = rng.integers(0, 3, (40, 6)) * (rng.random((40, 6)) < 0.5)
    run_search(queries, vectors, 5, leaf_size=2)
    for members in (vectors, vectors[:1], np.tile(vectors[3], (7, 1))):
        ball = Ball(to_sparse_rows(members), np.zeros((len(members), 1)), 6)
        bounds = ball.bounds(to_sparse_rows(queries).within(ball.support)).astype(
            np.int64
        )
        assert (bounds >= (queries @ members.T).max(axis=1)).all()


def test_radius_bound_prunes_topics_with_identical_vocabulary():
    rng = np.random.default_rng(1)
    topics = 1 + 50 * np.eye(16, dtype=int)
    vectors = np.repeat(topics, 256, axis=0) + rng.integers(0, 4, (4096, 16))
    top_n = run_search(topics, rng.permutation(vectors), 10, leaf_size=16)
    assert top_n.n_scored < 0.25 * len(topics) * len(vectors)


def test_rankings_match_brute_force_across_blocks_and_trees(any_session, monkeypatch):
    monkeypatch.setattr(lexical_search, "TREE_ENTRIES", 1)
    rng = random.Random(0)
    terms = generate_text(60, 0).split()
    zipf_weights = [1 / rank for rank in range(1, 61)]

    def sample_text(n: int) -> str:
        return " ".join(rng.choices(terms, zipf_weights, k=n))

    docs = [(i, sample_text(rng.randint(1, 40))) for i in range(600)]
    docs += [(1000 - i, docs[0][1]) for i in range(300)]
    items = [(i, sample_text(1 + i % 9)) for i in range(20)] + [(20, docs[0][1])]
    queries = table(any_session, items, ITEMS_SCHEMA)
    ranked = rank_documents(table(any_session, docs), queries, 7, block_bytes=1000)
    assert to_sorted_rows(ranked) == to_sorted_rows(bm25_top_n(docs, items, 7))


def test_scores_match_hand_computed_values(spark):
    # Three documents contain six terms in total. The IDF is floor(1000 ln(8 / 3)) for "été" and
    # floor(1000 ln(8 / 5)) for "b". The length norm is 25 + 112 for document 1 and 25 + 75 for 2.
    docs = table(spark, [(1, "été_B,b"), (2, "b ÉTÉ"), (3, "c"), (4, "?!")])
    top_score = 980 * (10**9 // 2096) + 2 * 470 * (2 * 10**9 // 3096)
    ranked = rank_documents(docs, table(spark, [(9, "B éTé b unknown")], ITEMS_SCHEMA))
    assert to_sorted_rows(ranked) == [
        (9, 1, 1, top_score),
        (9, 2, 2, 2 * 470 * (10**9 // 1800)),
    ]


def test_length_normalization_is_exact_for_large_corpus():
    vectors = pa.record_batch({"n_terms": [4 * 10**6], "tfs": [[3]]})
    assert Bm25Params().saturated(vectors, 10**11, 10**14) == [
        3 * 10**9 // (3000 + 8 * 300_025)
    ]


def test_handles_edge_case_documents_and_items(any_session):
    items = [
        (1, None),
        (2, ""),
        (3, "ONE"),
        (3, "ONE"),
        (None, generate_text(9, 1)),
        (5, "nowhere"),
    ]
    items += [
        (6, generate_text(3000, 9008)),
        (7, "la 345 🧿 " + "x" * 30_000),
        (7, generate_text(5, 2)),
    ]
    docs = with_clashing_columns(table(any_session, EDGE_CASE_ROWS))
    queries = table(any_session, items, ITEMS_SCHEMA).selectExpr(
        "*", "1 AS doc_id", "2 AS rank"
    )
    ranked = rank_documents(docs, queries)
    assert [data_type for _, data_type in ranked.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert to_sorted_rows(ranked) == to_sorted_rows(bm25_top_n(EDGE_CASE_ROWS, items))


def test_returns_no_rows_without_documents_terms_or_items(spark):
    docs = table(spark, [(1, "a"), (2, None)])
    items = table(spark, [(1, "a"), (2, "!")], ITEMS_SCHEMA)
    for docs_subset, items_subset in [
        (docs.limit(0), items),
        (docs.where("text IS NULL"), items),
        (docs, items.limit(0)),
        (docs, items.where("item_id = 2")),
    ]:
        assert_rows_equal(rank_documents(docs_subset, items_subset), [])


def test_job_matches_brute_force(spark, corpus_dir, corpus):
    items = pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pydict()
    expected = bm25_top_n(corpus, list(zip(items["item_id"], items["text"])))
    assert to_sorted_rows(jobs.benchmark_matches(spark, corpus_dir)) == to_sorted_rows(
        expected
    )
