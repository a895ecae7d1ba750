"""Test that near-duplicate groups match an all-pairs comparison, regardless of tile size."""

import random

import numpy as np
import pytest

from matinee.llm import jobs, near_duplicates, superminhash
from matinee.llm.near_duplicates import (
    MinHashConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from matinee.llm.superminhash import compute_signatures
from matinee.llm.union_find import find_roots
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    generate_text,
    replace_words,
    table,
    with_clashing_columns,
)


def random_set(size: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(2**64, size=size, dtype=np.uint64)


def family(
    first_id: int, size: int, max_edits: int, seed: int
) -> list[tuple[int, str]]:
    """Generate near-duplicates of one text, each with a few unique word edits."""
    rng = random.Random(seed)
    text = generate_text(100, seed)
    edits = (rng.sample(range(100), rng.randint(1, max_edits)) for _ in range(size))
    return [
        (i, replace_words(text, positions, f"q{i}"))
        for i, positions in enumerate(edits, first_id)
    ]


def test_similarity_estimate_is_unbiased_with_lower_variance_than_minhash():
    pools = [random_set(80, seed) for seed in range(600)]
    left, right = (
        compute_signatures([pool[part] for pool in pools], 128)
        for part in np.s_[:60, 20:]
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128


def test_early_stopping_and_chunking_do_not_change_signatures(monkeypatch):
    sets = [random_set(size, size) for size in (1, 0, 7, 500)]
    # A single-element set visits every slot, so it never stops early.
    expected = [
        compute_signatures(list(members[:, None]), 32).min(axis=0)
        for members in sets[2:]
    ]
    assert (compute_signatures(sets, 32)[2:] == expected).all()
    assert sorted(compute_signatures(sets, 32)[0] >> 48) == list(range(32))
    monkeypatch.setattr(superminhash, "_PERMUTATION_BYTES", 32 * 5)
    assert (compute_signatures(sets, 32)[2:] == expected).all()


def test_union_find_on_long_paths_stars_and_cycles(spark):
    ids = random.Random(0).sample(range(-500, 500), 400)
    edges = [*zip(ids[:199], ids[1:200]), *((ids[200], i) for i in ids[200:300])]
    edges += [
        *zip(ids[300:], ids[301:] + ids[300:301]),
        *((i, i + 1) for i in range(600, 900)),
    ]
    roots = find_roots(table(spark, edges * 2, "doc_id bigint, parent bigint"))
    assert_rows_equal(
        roots.frame,
        [(i, r) for i, r in brute_force.connected_components(edges).items() if i != r],
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = generate_text(40, 0).split()
    rows = [(n, " ".join(words[: n + 4])) for n in (2, 3, 4, 9, 12, 16, 22)]
    rows += [
        (30, "Short ONE"),
        (31, "short\n one"),
        (32, "one short"),
        (33, "É"),
        (34, "é"),
    ]
    groups = group_near_duplicates(table(spark, rows)).select("doc_id", "component_id")
    expected = {2: 2, 3: 3, 4: 3, 9: 9, 12: 9, 16: 9, 22: 22}
    expected |= {30: 30, 31: 30, 32: 32, 33: 33, 34: 34}
    assert_rows_equal(groups, expected.items())


@pytest.mark.parametrize("tile_documents", [3, 128])
def test_clusters_and_edge_case_rows_match_brute_force(any_session, tile_documents):
    sliding_windows = [
        (500 - i, " ".join(generate_text(400, 7).split()[9 * i : 9 * i + 90]))
        for i in range(30)
    ]
    shared_prefix = [
        (600 + i, f"{generate_text(60, 8)} {generate_text(4 + i, 100 + i)}")
        for i in range(25)
    ]
    exact_duplicates = [(700 + i, generate_text(70, seed=1)) for i in range(60)]
    rows = [
        *EDGE_CASE_ROWS,
        *family(0, 90, 4, seed=3),
        *sliding_windows,
        *shared_prefix,
        *exact_duplicates,
    ]
    docs = with_clashing_columns(table(any_session, rows))
    groups = group_near_duplicates(docs, MinHashConfig(tile_documents=tile_documents))
    assert_rows_equal(groups, brute_force.find_near_duplicates(rows))


def test_large_cluster_has_linear_tile_assignments_and_bounded_tile_size(
    spark, monkeypatch
):
    tile_sizes, verify = [], near_duplicates._verify

    def verify_spy(tiled_docs, config):
        tile_sizes.extend(
            row["count"] for row in tiled_docs.groupBy("tile").count().collect()
        )
        return verify(tiled_docs, config)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    shared_prefix = [
        (5000 + i, f"{generate_text(80, 8)} {generate_text(40, 100 + i)}")
        for i in range(1000)
    ]
    docs = table(spark, family(0, 2000, 1, seed=4) + shared_prefix)
    groups = group_near_duplicates(docs, MinHashConfig(tile_documents=20))
    assert groups.where("kept").count() == 1001
    assert max(tile_sizes) < 80 and sum(tile_sizes) <= 2 * 3000


def test_keeps_one_row_per_group_with_all_columns(any_session):
    rows = [
        (3, generate_text(50, 5)),
        (2, generate_text(50, 5)),
        (2, generate_text(50, 5)),
        (5, "b"),
        (5, "a"),
        (6, None),
    ]
    docs = with_clashing_columns(
        table(any_session, [*rows, (7, None), (None, generate_text(50, 5))])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [
        (2, generate_text(50, 5)),
        (5, "a"),
        (6, None),
        (7, None),
        (None, generate_text(50, 5)),
    ]
    assert_rows_equal(deduplicated.select("doc_id", "text"), expected)


def test_job_matches_brute_force(spark, corpus_dir, corpus):
    assert_rows_equal(
        jobs.near_duplicate_groups(spark, corpus_dir),
        brute_force.find_near_duplicates(corpus),
    )


def test_templated_pages_are_compared_only_when_sharing_a_rare_paragraph(
    spark, monkeypatch
):
    candidate_counts = []
    verify = near_duplicates._verify
    template = generate_text(250, -1)

    def verify_spy(tiled_docs, config):
        candidate_counts.append(tiled_docs.count())
        return verify(tiled_docs, config)

    def build_page(paragraph_ids) -> str:
        return " ".join(
            [
                template,
                *(generate_text(30, paragraph_id) for paragraph_id in paragraph_ids),
            ]
        )

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    # Each paragraph appears on two pages. A few extra pages are near-duplicates, sharing three with another page.
    rows = [
        (i, build_page(200 * k + (i + k * (i // 200)) % 200 for k in range(4)))
        for i in range(400)
    ]
    rows += [(400 + i, build_page([i, 200 + i, 400 + i, 700 + i])) for i in range(20)]
    expected = brute_force.find_near_duplicates(rows)
    assert sum(not is_kept for *_, is_kept in expected) == 20
    assert_rows_equal(
        group_near_duplicates(table(spark, rows), MinHashConfig(tile_documents=16)),
        expected,
    )
    assert sum(candidate_counts) < 7 * len(rows)
