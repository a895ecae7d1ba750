"""Tests for the side outputs that jobs write and for the approximate profiling job."""

import pytest

from matinee.plans import exploration, exploration_sql, ingest, preparation
from matinee.plans.dataset_sql import VALID_RATINGS_CTE
from matinee.sources.store import Store
from matinee.streaming import ratings
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    get_query_plan,
    read_json,
    run_sql,
)


def test_exploration_writes_source_table_for_each_chart(spark, sample_dir, tmp_path):
    exploration.exploration_report(spark, sample_dir, str(tmp_path))
    store = Store(spark, str(tmp_path))
    for name in (
        "rating_distribution",
        "activity_histograms",
        "top_genres",
        "matrix_corner",
    ):
        assert_matches_sql(
            store.latest(name), sample_dir, getattr(exploration_sql, name.upper())
        )
    first_movies = run_sql(sample_dir, "FROM movies ORDER BY movie_id LIMIT 10")
    assert_rows_equal(store.latest("movies_preview"), first_movies)
    assert store.latest("ratings_preview").count() == 10


def test_quarantined_and_valid_counts_sum_to_input_count(spark, sample_dir, tmp_path):
    with pytest.raises(ValueError, match="Some ratings are invalid"):
        ingest.ratings_quarantine(spark, sample_dir, str(tmp_path), strict=True)
    store = Store(spark, str(tmp_path))
    n_invalid = sum(row["n_rows"] for row in read_json(store, "report.json"))
    n_valid = run_sql(sample_dir, f"WITH {VALID_RATINGS_CTE} FROM valid").num_rows
    assert n_invalid + n_valid == run_sql(sample_dir, "FROM ratings").num_rows
    assert {"rating", "rated_at", "reason"} <= set(store.latest("quarantine").columns)


def test_train_test_split_writes_splits_and_row_counts(spark, sample_dir, tmp_path):
    split_df = preparation.train_test_split(
        spark, sample_dir, str(tmp_path), test_share=0.5
    )
    store = Store(spark, str(tmp_path))
    counts = {f"n_{part}": store.latest(part).count() for part in ("train", "test")}
    assert read_json(store, "report.json") == [counts]
    assert counts == {
        "n_train": split_df.count() // 2,
        "n_test": (split_df.count() + 1) // 2,
    }


@pytest.mark.job("rating_matrix_build")
def test_matrix_build_writes_id_mappings_and_shape(result, outputs):
    entries = result.to_pandas()
    users = entries[["user_id", "user_idx"]].drop_duplicates().to_numpy().tolist()
    movies = entries[["movie_id", "item_idx"]].drop_duplicates().to_numpy().tolist()
    assert_rows_equal(outputs.latest("user_index"), users)
    assert_rows_equal(outputs.latest("movie_index"), movies)
    shape = (
        len(users),
        len(movies),
        len(entries),
        len(entries) / (len(users) * len(movies)),
    )
    assert_rows_equal(
        [row.values() for row in read_json(outputs, "report.json")], [shape]
    )


@pytest.mark.job("ratings_sparse_filter")
def test_sparse_filter_reports_remaining_counts(result, outputs):
    (report,), filtered = read_json(outputs, "report.json"), result.to_pandas()
    counts = report["n_ratings"], report["n_users"], report["n_movies"]
    assert counts == (
        len(filtered),
        filtered["user_id"].nunique(),
        filtered["movie_id"].nunique(),
    )


def test_approximate_profile_is_within_tolerance(spark, data_dir):
    valid = run_sql(data_dir, f"WITH {VALID_RATINGS_CTE} FROM valid").to_pandas()
    months = valid["rated_at"].dt.strftime("%Y-%m").fillna("unknown")
    periods = dict(list(valid.groupby(months))) | {"all": valid}
    profile = exploration.dataset_profile_approx(spark, data_dir).collect()
    assert sorted(row.period for row in profile) == sorted(periods)
    for period, n_rows, *approx_counts, median in profile:
        rows = periods[period]
        keys = "user_id", "movie_id", ["user_id", "movie_id"]
        exact_counts = [len(rows.drop_duplicates(key)) for key in keys]
        assert n_rows == len(rows) and approx_counts == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )
        assert (
            max((rows["rating"] < median).mean(), (rows["rating"] > median).mean())
            <= 0.51
        )
        assert median in set(rows["rating"])


def test_validation_filters_are_pushed_down_and_unused_columns_are_pruned(
    spark, sample_dir
):
    plan = get_query_plan(exploration.movie_rating_stats(spark, sample_dir))
    assert (
        "IsNotNull(user_id), IsNotNull(movie_id), GreaterThanOrEqual(rating,0.5)"
        in plan
    )
    assert "rated_at" not in plan
