"""Tests that backtests match dense models fit on prior periods and cold starts have no leakage."""

from datetime import date, datetime

import pytest

from matinee.plans.backtest import cold_start_evaluation, refit_backtest
from matinee.plans.backtest_sql import COLD_START_EVALUATION
from matinee.plans.dataset_sql import FIRST_RATINGS_CTE
from matinee.sources.store import Store
from tests.brute_force import Dense
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    read_json,
    to_sorted_rows,
    run_sql,
)
from tests.sample_data import write_tables

ROUNDING_TOLERANCE = 0.5001e-4


def expected_backtest_rows(data_dir: str, period: str) -> list[tuple]:
    sql = f"WITH {FIRST_RATINGS_CTE} SELECT *, date_trunc('{period}', rated_at) AS start FROM firsts"
    ratings = run_sql(data_dir, sql).to_pandas()
    rows = []
    for period_start, test in ratings.groupby("start"):
        train = ratings[ratings["start"] < period_start]
        counts = [
            train.groupby(key)["rating"].transform("size")
            for key in ("user_id", "movie_id")
        ]
        train = train[(counts[0] >= 5) & (counts[1] >= 5)]
        scorable = test[
            test.user_id.isin(train.user_id) & test.movie_id.isin(train.movie_id)
        ]
        for model, score_fn in {
            "svd": Dense.factor_scores,
            "item_cf": Dense.item_cf,
        }.items():
            errors = None, None
            if len(scorable):
                dense = Dense(train)
                errors = dense.errors(score_fn(dense), scorable)[:2]
            rows.append(
                (
                    period_start.date(),
                    model,
                    len(train),
                    len(test),
                    len(scorable),
                    *errors,
                )
            )
    return rows


def test_quarterly_refits(spark, shared_tables):
    data_dir = str(shared_tables / "sf0.01")
    assert_rows_equal(
        refit_backtest(spark, data_dir),
        expected_backtest_rows(data_dir, "quarter"),
        ROUNDING_TOLERANCE,
    )


def test_monthly_refits_on_edge_case_rows(spark, sample_dir):
    result = refit_backtest(spark, sample_dir, "month")
    assert_rows_equal(
        result, expected_backtest_rows(sample_dir, "month"), ROUNDING_TOLERANCE
    )


def test_first_rating_determines_period_and_sparse_history_yields_no_scores(
    spark, tmp_path
):
    q2_start = datetime(2025, 4, 1)
    q1_end = datetime(2025, 3, 31, 23, 59, 59)
    ratings = [
        (1, 1, 1, 4.0, None),
        (2, 1, 1, 4.0, q1_end),
        (3, 1, 2, 4.0, q2_start),
        (4, 1, 2, 4.0, datetime(2020, 1, 1)),
        (5, 2, 2, 4.0, q1_end),
    ]
    expected = [
        (date(2025, month, 1), model, 0, 1, 0, None, None)
        for month in (1, 4)
        for model in ("svd", "item_cf")
    ]
    assert_rows_equal(
        refit_backtest(spark, write_tables(tmp_path, ratings=ratings)), expected
    )


def test_empty_ratings_yield_no_periods(spark, tmp_path):
    assert refit_backtest(spark, write_tables(tmp_path, ratings=[])).isEmpty()


def test_rejects_unknown_period(spark, sample_dir):
    with pytest.raises(ValueError, match="period must be one of"):
        refit_backtest(spark, sample_dir, "fortnight")


def test_cold_start_does_not_leak_held_out_movie_ratings(spark, tmp_path):
    # Every user likes only movie 0, so holding out its fold leaves them without a profile.
    pairs = [(user, movie) for user in range(5) for movie in range(5)]
    ratings = [
        (i, *pair, 2.0 if pair[1] else 5.0, None) for i, pair in enumerate(pairs)
    ]
    movies = [(movie, None, None, "Saga") for movie in range(70)]
    data_dir = write_tables(
        tmp_path, ratings=[*ratings, (99, 1, 1, 45.0, None)], movies=movies
    )
    store = Store(spark, str(tmp_path / "out"))
    report_df = cold_start_evaluation(spark, data_dir, store.path)
    assert_matches_sql(report_df, data_dir, COLD_START_EVALUATION)
    metrics_df = report_df.select(
        "n_users_evaluated", "n_without_profile", "recall_at_k"
    )
    assert to_sorted_rows(metrics_df) == [(0, 0, None)] * 4 + [(5, 5, 0.0)]
    saved_recalls = sorted(
        row["random_recall"] for row in read_json(store, "metrics.json")
    )
    assert saved_recalls == sorted(
        round(row.random_recall, 4) for row in report_df.collect()
    )
    assert_rows_equal(store.latest("quarantine").select("rating_id"), [(99,)])


def test_empty_catalog_yields_no_folds(spark, tmp_path):
    assert cold_start_evaluation(
        spark, write_tables(tmp_path, ratings=[], movies=[])
    ).isEmpty()
