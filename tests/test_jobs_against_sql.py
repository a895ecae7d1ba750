"""Every job with a reference SQL query matches the result of that query in DuckDB."""

import pytest

from matinee.jobs import JOBS
from tests.comparing import assert_matches_sql, get_reference_sql


@pytest.mark.parametrize(
    "name",
    [
        pytest.param(name, marks=pytest.mark.job(name))
        for name in JOBS
        if get_reference_sql(name)
    ],
)
def test_job_matches_reference_sql(result, data_dir, name):
    assert result.num_rows > 0
    assert_matches_sql(result, data_dir, get_reference_sql(name))


@pytest.mark.parametrize(
    "name",
    [
        "ratings_csv_load",
        "dataset_export_csv",
        "train_test_split",
        "content_recommend",
        "list_ranking_metrics",
    ],
)
def test_job_matches_reference_sql_on_shared_tables(spark, shared_tables, name):
    data_dir = str(shared_tables / "sf0.001")
    assert_matches_sql(JOBS[name](spark, data_dir), data_dir, get_reference_sql(name))


@pytest.mark.parametrize(
    "name",
    [
        "content_recommend",
        "content_similar_movies",
        "cold_start_audience",
        "list_ranking_metrics",
    ],
)
def test_large_table_plans_match_reference_sql(cramped, sample_dir, name):
    assert_matches_sql(
        JOBS[name](cramped, sample_dir), sample_dir, get_reference_sql(name)
    )
