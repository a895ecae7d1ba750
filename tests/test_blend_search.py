"""Multi-block hybrid search returns exact results without shuffling the model or a full scan."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from matinee.models import blend_extremes, blend_search
from matinee.models.blend_bounds import BlendUpperBounds, ceiling_scorer
from matinee.models.blend_search import BlendIndex
from matinee.models.factors import factor_scores
from matinee.models.hybrid import Hybrid
from matinee.operators import tiles
from matinee.operators.arrays import to_vector_array
from matinee.operators.tiles import CandidateBlocks
from matinee.plans.dataset import Dataset
from matinee.session import TILE_SIZE_SETTING, settings
from matinee.sources.schemas import SCHEMAS
from tests.brute_force import (
    ReferenceHybrid,
    ReferenceCatalog,
    Dense,
    rank_top_n,
    normalize_rows,
)
from tests.comparing import assert_rows_equal, get_query_plan
from tests.sample_data import COMPLETIST, START_TIME
from tests.test_pruned_search import check_tile_search, sparse_rows
from tests.test_tile_arithmetic import rng_strategy, hypothesis_settings

WEIGHTINGS = [(3.0, 5.0, 2.0), (1.0, 0.0, 0.0), (0.0, 1.0, 0.0), (0.0, 0.0, 1.0)]


@pytest.fixture(scope="module")
def hybrid(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    return Hybrid.fit(dataset.matrix, dataset.movies)


@pytest.fixture(scope="module")
def blender(sample_dir):
    return ReferenceHybrid(Dense.prepared(sample_dir), ReferenceCatalog(sample_dir))


@pytest.fixture(scope="module")
def larger(spark, shared_tables) -> tuple[Hybrid, ReferenceHybrid]:
    """Return a hybrid model fitted on a few hundred movies and its brute-force reference."""
    dataset = Dataset(spark, str(shared_tables / "sf0.01"))
    reference = ReferenceHybrid(
        Dense.prepared(dataset.data_dir),
        ReferenceCatalog(dataset.data_dir),
        n_factors=8,
    )
    return Hybrid.fit(dataset.matrix, dataset.movies, n_factors=8), reference


@pytest.fixture
def scored_whole(monkeypatch) -> list[int]:
    """Record the number of queries in each fallback to a full scan of all blocks."""
    query_counts = []
    original_full_scan = BlendIndex._from_all_blocks

    def spy_full_scan(index, queries, key):
        query_counts.append(queries.n_rows)
        return original_full_scan(index, queries, key)

    monkeypatch.setattr(BlendIndex, "_from_all_blocks", spy_full_scan)
    return query_counts


def make_upper_bound_tile(
    rng, weights: np.ndarray, n_movies: int
) -> tuple[dict, dict, np.ndarray]:
    """Generate random queries, movies with long-tailed factor norms, and expected upper bounds."""
    n_queries = len(weights)
    norm_tiers = np.log2(1 + np.arange(n_movies)).astype(int)
    movie_factors = (
        normalize_rows(rng.normal(size=(n_movies, 6))) / 2.0 ** norm_tiers[:, None]
    )
    user_factors = rng.normal(size=(n_queries, 6)) * rng.choice(
        [0, 1, 1, 4], (n_queries, 1)
    )
    genre_ids = rng.integers(0, 13, n_movies)
    user_means = rng.choice([0.5, 3, 3.5, 5], n_queries)
    genre_vectors = np.eye(13, 12)[genre_ids]
    profiles = normalize_rows(rng.poisson(0.4, (n_queries, 12)))
    excluded = rng.integers(0, n_movies, (n_queries, 2))
    codes = np.arange(n_movies) - 7
    mf_scores = np.clip(user_means[:, None] + user_factors @ movie_factors.T, 1, 5)
    scores = np.stack(
        [np.full_like(mf_scores, 5), mf_scores, profiles @ genre_vectors.T], axis=1
    )
    scores[np.arange(n_queries)[:, None], :, excluded] = np.nan
    min_scores = np.nanmin(scores, axis=2)
    max_scores = np.nanmax(scores, axis=2)
    min_scores[:, 0] = rng.choice([1, 5], n_queries)
    score_ranges = (max_scores - min_scores)[:, :, None]
    scaled = (scores - min_scores[:, :, None]) / np.where(
        score_ranges < 1e-9, np.inf, score_ranges
    )
    vectors = {
        "shares": weights,
        "lows": min_scores,
        "highs": max_scores,
        "factors": user_factors,
    }
    queries = sparse_rows(profiles) | {
        name: to_vector_array(rows) for name, rows in vectors.items()
    }
    queries |= {
        "excluded": to_vector_array(~codes[excluded]),
        "factor_mean": user_means,
        "factor_length": np.linalg.norm(user_factors, axis=1),
        "mark": pa.nulls(
            n_queries, pa.struct({"units": pa.float64(), "id": pa.int64()})
        ),
    }
    movies = sparse_rows(genre_vectors) | {
        "signature": genre_ids,
        "heading": 13 * norm_tiers + genre_ids,
    }
    movies |= {"code": codes, "factors": to_vector_array(movie_factors)}
    upper_bounds = np.einsum(
        "am,amc->ac", weights, scaled + 0.5 * (score_ranges < 1e-9)
    )
    return queries, movies, upper_bounds


@hypothesis_settings
@given(rng_strategy, st.integers(3, 200), st.integers(1, 40))
def test_shortlists_of_any_size_contain_highest_upper_bounds(rng, n_movies, cell_size):
    weights = np.array(WEIGHTINGS * 2) / np.sum(WEIGHTINGS * 2, axis=1, keepdims=True)
    queries, movies, upper_bounds = make_upper_bound_tile(rng, weights, n_movies)
    actual = ceiling_scorer(pa.record_batch(movies))(pa.record_batch(queries))
    assert np.allclose(actual, upper_bounds, equal_nan=True)
    check_tile_search(
        ceiling_scorer,
        BlendUpperBounds(),
        queries,
        movies,
        rng.integers(1, 30, 8),
        cell_size,
    )


def test_longer_tail_adds_few_upper_bound_evaluations():
    def count_scored(n_movies: int) -> float:
        weights = np.tile([0.3, 0.5, 0.2], (100, 1))
        queries, movies, _ = make_upper_bound_tile(
            np.random.default_rng(0), weights, n_movies
        )
        return n_movies * check_tile_search(
            ceiling_scorer, BlendUpperBounds(), queries, movies, 40, 32
        )

    assert count_scored(16_000) - count_scored(2_000) < 14_000 / 6


def test_factor_score_range_is_exact_without_scoring_long_tail(monkeypatch):
    rng, score_counts = np.random.default_rng(0), []
    movie_factors = rng.normal(size=(5000, 6)) / (1 + rng.permutation(5000))[:, None]
    user_factors = rng.normal(size=(40, 6)) * rng.choice([0, 1, 9], (40, 1))
    user_means = rng.choice([0.5, 3, 5], 40)
    scores = np.clip(user_means[:, None] + user_factors @ movie_factors.T, 1, 5)
    excluded = np.argsort(scores)[:, [0, -1]]
    np.put_along_axis(scores, excluded, np.nan, axis=1)
    queries = dict.fromkeys(["low", "high"], pa.nulls(40, pa.float64())) | {
        "factors": to_vector_array(user_factors),
        "factor_mean": user_means,
        "factor_length": np.linalg.norm(user_factors, axis=1),
        "excluded": to_vector_array(excluded),
    }

    def spy_factor_scores(*args) -> np.ndarray:
        score_counts.append((batch_scores := factor_scores(*args)).size)
        return batch_scores

    monkeypatch.setattr(blend_extremes, "factor_scores", spy_factor_scores)
    movies = pa.record_batch(
        {"movie_id": range(5000), "factors": to_vector_array(movie_factors)}
    )
    score_range = blend_extremes.update_factor_score_range(
        pa.record_batch(queries), movies
    )
    assert np.allclose(
        score_range, [np.nanmin(scores, axis=1), np.nanmax(scores, axis=1)]
    )
    assert sum(score_counts) < scores.size / 10


def test_model_is_written_once_and_not_shuffled_with_users(
    spark, hybrid, blender, monkeypatch
):
    written_columns = []
    plans = []
    original_shelve = tiles.shelve
    original_map = CandidateBlocks._map

    def spy_shelve(df):
        written_columns.extend(df.columns)
        return original_shelve(df)

    def spy_map(*args):
        plans.append(get_query_plan(result := original_map(*args)))
        return result

    monkeypatch.setattr(tiles, "MAX_QUERIES", 40)
    monkeypatch.setattr(tiles, "WAVE_GROWTH", 2)
    monkeypatch.setattr(tiles, "shelve", spy_shelve)
    monkeypatch.setattr(CandidateBlocks, "_map", spy_map)
    with settings(spark, {TILE_SIZE_SETTING: "12k"}):
        recs_df = replace(hybrid).recommend_each(hybrid.matrix.histories, WEIGHTINGS)
    assert written_columns.count("similarities") == 1 and len(plans) > 4
    assert not any("similarities" in plan or "members" in plan for plan in plans)
    expected = [
        (user, weights_idx, *entry)
        for weights_idx, weights in enumerate(WEIGHTINGS)
        for user, *entry in blender.dense.lists(blender.blends(weights))
    ]
    assert_rows_equal(recs_df, expected)


@pytest.mark.parametrize("shortlist_share", [0, 10])
def test_per_request_options_apply_across_blocks(
    spark, hybrid, blender, visits, monkeypatch, shortlist_share
):
    monkeypatch.setattr(blend_search, "MAX_SHORTLIST_SHARE", shortlist_share)
    requests, expected = [], []
    for user_idx, user in enumerate(blender.dense.users):
        weights = WEIGHTINGS[user_idx % 4]
        list_size = [1, 7, 999][user_idx % 3]
        exclude_seen = user_idx % 5 > 0 or user == COMPLETIST
        requests.append((user_idx, user, list_size, exclude_seen, weights, START_TIME))
        blended_scores = (
            np.array(weights) / sum(weights) @ blender.scaled(user_idx, exclude_seen)
        )
        entries = rank_top_n(
            blender.dense.movies, blended_scores, list_size, high_ids_first=False
        )
        response_rows = [
            (user_idx, rank, user, "ok", *entry) for rank, *entry in entries
        ]
        expected += response_rows or [(user_idx, 0, user, "no_candidates", None, None)]
    with settings(spark, {TILE_SIZE_SETTING: "48k"}):
        responses_df = replace(hybrid).serve(
            spark.createDataFrame(requests, SCHEMAS["rec_requests"])
        )
    assert_rows_equal(responses_df, expected)
    content_only_requests = [
        request for request in requests if request[4] == WEIGHTINGS[3]
    ]
    assert visits[0].n_queries <= len(requests) - len(content_only_requests)


def test_multi_block_shortlists_resolve_rankings_with_many_ties(
    spark, hybrid, blender, monkeypatch, scored_whole
):
    monkeypatch.setattr(blend_search, "MAX_SHORTLIST_SHARE", 1)
    monkeypatch.setattr(blend_search, "SHORTLIST_MULTIPLES", (3,))
    with settings(spark, {TILE_SIZE_SETTING: "12k"}):
        recs_df = replace(hybrid).recommend_each(hybrid.matrix.histories, WEIGHTINGS, 4)
    expected = [
        (user, weights_idx, *entry)
        for weights_idx, weights in enumerate(WEIGHTINGS)
        for user, *entry in blender.dense.lists(blender.blends(weights), 4)
    ]
    assert_rows_equal(recs_df, expected)
    assert 0 < sum(scored_whole) < len(blender.dense.users)


def test_few_users_fall_back_to_full_scan(spark, larger, monkeypatch, scored_whole):
    (hybrid, reference), weights = larger, WEIGHTINGS[0]
    monkeypatch.setattr(blend_search, "MAX_SHORTLIST_SHARE", 1 / 8)
    with settings(spark, {TILE_SIZE_SETTING: "1m"}):
        recs_df = replace(hybrid).recommend(hybrid.matrix.histories, weights=weights)
    assert_rows_equal(
        recs_df, reference.dense.lists(reference.blends(weights)), tolerance=1e-6
    )
    assert sum(scored_whole) < len(reference.dense.users) / 5


def test_users_with_final_score_range_skip_remaining_blocks(
    spark, larger, visits, monkeypatch
):
    (hybrid, reference), weights = larger, WEIGHTINGS[0]
    # With shortlists disabled, all routed block scans come from the min/max score search.
    monkeypatch.setattr(blend_search, "SHORTLIST_MULTIPLES", ())
    with settings(spark, {TILE_SIZE_SETTING: "1m"}):
        recs_df = replace(hybrid).recommend(hybrid.matrix.histories, 3, weights=weights)
    assert_rows_equal(
        recs_df, reference.dense.lists(reference.blends(weights), 3), tolerance=1e-6
    )
    # The factors fit in one block, which is scanned concurrently with the similarity blocks.
    visits.remove((len(reference.dense.users), 1))
    (n_users, n_blocks), *later_rounds = visits
    assert n_blocks >= 4 and n_users == len(reference.dense.users)
    assert sum(scan.n_queries for scan in later_rounds) < n_users * (n_blocks - 1) / 3
