"""Validate train/test evaluation jobs against dense reference models, with per-list metrics."""

import numpy as np
import pytest
from matinee.plans import tuning
from matinee.plans.preparation_sql import HOLDOUT_PAIR_SAMPLE, HOLDOUT_USER_SAMPLE
from tests.brute_force import ReferenceHybrid, ReferenceCatalog, Dense, rank_top_n
from tests.comparing import assert_rows_equal, run_sql

ROUNDING_TOLERANCE = 0.5001e-4
RATING_LABELS = ["RMSE", "MAE", "n_evaluated"]
RANKING_LABELS = [
    "Precision@10",
    "Recall@10",
    "F1@10",
    "NDCG@10",
    "MAP@10",
    "n_users_evaluated",
]


@pytest.fixture(scope="module")
def split(data_dir):
    return Dense.split(data_dir)


@pytest.fixture(scope="module")
def blender(data_dir, split):
    return ReferenceHybrid(split, ReferenceCatalog(data_dir))


@pytest.fixture(scope="module")
def lists(split, blender):
    catalog_ids = blender.catalog.vectors.index
    content_recs = []
    for user_id, seen, cosines in zip(
        split.users, split.seen, split.taste_cosines(blender.catalog)
    ):
        if cosines.any():
            scores = np.where(catalog_ids.isin(split.movies[seen]), -1.0, cosines)
            content_recs += [
                (user_id, *rec) for rec in rank_top_n(catalog_ids, scores, 10, True)
            ]
    return {
        "item_cf": split.lists(blender.cf),
        "content": content_recs,
        "svd": split.lists(blender.mf, high_ids_first=True),
        "hybrid": split.lists(blender.blends()),
    }


@pytest.mark.job("model_comparison")
def test_model_comparison(result, split, blender, lists):
    expected = [
        (
            model,
            *split.quality(recs),
            len({rec[2] for rec in recs}) / len(blender.catalog.rows),
        )
        for model, recs in lists.items()
    ]
    assert_rows_equal(result, expected)


@pytest.mark.job("error_by_user_activity")
def test_error_by_user_activity(result, split, blender):
    user_means = np.nan_to_num(split.means, nan=np.nanmean(split.ratings))
    model_scores = {
        "svd": blender.mf,
        "item_cf": blender.cf,
        "user_mean": user_means + 0 * blender.cf,
    }
    lower_bounds = [
        max(bound for bound in (0, 5, 10, 20, 50) if bound <= n)
        for n in split.seen.sum(1)
    ]
    activity_buckets = split.test["user_id"].map(dict(zip(split.users, lower_bounds)))
    expected = [
        (
            model,
            bucket,
            group["user_id"].nunique(),
            len(group),
            *split.errors(scores, group)[:2],
        )
        for model, scores in model_scores.items()
        for bucket, group in split.test.groupby(activity_buckets)
    ]
    assert_rows_equal(result, expected)


@pytest.mark.job("rating_error_sampled", item_cf_sample=100)
def test_rating_error_on_sampled_pairs(result, data_dir, split, blender):
    sample_pdf = (
        run_sql(data_dir, HOLDOUT_PAIR_SAMPLE).to_pandas().sort_values("draw_no")
    )
    expected = [
        ("svd", len(sample_pdf), *split.errors(blender.mf, sample_pdf)[:2]),
        ("item_cf", 100, *split.errors(blender.cf, sample_pdf[:100])[:2]),
    ]
    assert_rows_equal(result, expected, ROUNDING_TOLERANCE)


@pytest.mark.job("ranking_metrics_sampled")
def test_ranking_metrics_on_sampled_users(result, data_dir, split, lists):
    sampled_users = (
        run_sql(data_dir, HOLDOUT_USER_SAMPLE).sort_by("draw_no")["user_id"].to_pylist()
    )
    expected = [
        ("svd", *split.quality(lists["svd"], sampled_users)),
        ("hybrid", *split.quality(lists["hybrid"], sampled_users[:50])),
    ]
    assert_rows_equal(result, expected, ROUNDING_TOLERANCE)


@pytest.mark.job("model_popularity_bias")
def test_model_popularity_bias(result, split, lists):
    popularity = dict(zip(split.movies, split.seen.sum(axis=0)))
    n_users = split.seen.any(axis=1).sum()
    expected = []
    for model, recs in lists.items():
        rating_counts = np.array(
            [popularity.get(movie_id, 0) for _, _, movie_id, _ in recs]
        )
        metrics = (
            rating_counts,
            np.log2((n_users + 1) / (rating_counts + 1)),
            rating_counts < 5,
        )
        expected.append((model, len(recs), *np.mean(metrics, axis=1).tolist()))
    assert_rows_equal(result, expected)


@pytest.mark.job("svd_rank_sweep")
def test_svd_rank_sweep(result, split):
    expected = [
        (
            rank,
            min(rank, min(split.seen.shape) - 1),
            *split.errors(split.factor_scores(rank)),
        )
        for rank in (5, 10, 20, 50, 100)
    ]
    assert_rows_equal(result, expected)


@pytest.mark.job("hybrid_weight_sweep")
def test_hybrid_weight_sweep(result, split, blender):
    expected = [
        (*weights, *split.quality(split.lists(blender.blends(weights))))
        for weights in tuning.WEIGHTINGS
    ]
    assert_rows_equal(result, expected)
