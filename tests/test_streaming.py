"""Tests that streaming jobs produce the same tables regardless of arrival order or restarts."""

from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from matinee.jobs import JOBS
from matinee.models.factors import FactorModel
from matinee.operators.matrix import RatingMatrix
from matinee.plans.dataset import Dataset
from matinee.plans.dataset_sql import FIRST_RATINGS_CTE
from matinee.plans.factors import svd_fit
from matinee.sources import files
from matinee.sources.store import Store
from matinee.streaming import profiles, ratings, ratings_sql, serving
from tests.brute_force import Dense
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    to_sorted_rows,
    run_sql,
    get_reference_sql,
)
from tests.sample_data import (
    COMPLETIST,
    MOST_POPULAR_MOVIE,
    START_TIME,
    sample_tables,
    write_tables,
)


@pytest.mark.parametrize(
    ("name", "logs"),
    [
        ("stream_ratings_ingest", ["ratings"]),
        ("stream_weekly_top_movies", ["ratings"]),
        ("stream_user_eligibility", ["ratings"]),
        ("stream_taste_profiles", ["ratings"]),
        ("stream_list_feedback", ["ratings", "served_lists"]),
        ("stream_error_monitor", ["logged_scores"]),
    ],
)
def test_handles_out_of_order_and_duplicate_rows_across_restart(
    spark, tmp_path, name, logs
):
    tables = sample_tables()
    output_dir = str(tmp_path / "out")
    initial = {log: tables[log][::2] for log in logs}
    input_dir = write_tables(tmp_path / "data", **(tables | initial))
    JOBS[name](spark, input_dir, output_dir)
    write_tables(
        tmp_path / "data",
        **{log: tables[log][1::2] + initial[log][::5] for log in logs},
    )
    assert_matches_sql(
        JOBS[name](spark, input_dir, output_dir), input_dir, get_reference_sql(name)
    )


@pytest.mark.parametrize("marker", ["missing", "empty", "whole"])
def test_crash_during_commit_preserves_exactly_once_semantics(
    spark, tmp_path, monkeypatch, marker
):
    rows = sample_tables()["ratings"]
    output_dir = str(tmp_path)
    create_marker = files.create_marker
    for part in range(2):
        input_dir = write_tables(tmp_path / "data", ratings=rows[part::2])

    def fail_on_second_batch(session, path: str, text: str) -> None:
        is_second_batch = Store(spark, output_dir).last_commit() == 0
        if not is_second_batch:
            return create_marker(session, path, text)
        if marker != "missing":
            create_marker(session, path, text if marker == "whole" else "")
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(files, "create_marker", fail_on_second_batch)
        ratings.stream_movie_stats(spark, input_dir, output_dir, files_per_batch=1)
    result = ratings.stream_movie_stats(spark, input_dir, output_dir, files_per_batch=1)
    assert_matches_sql(result, input_dir, ratings_sql.STREAM_MOVIE_STATS)


def test_stream_rejects_output_dir_with_commits_from_another_job(
    spark, sample_dir, tmp_path
):
    Store(spark, str(tmp_path)).publish({"other": spark.range(1)})
    with pytest.raises(RuntimeError, match="did not make"):
        ratings.stream_movie_stats(spark, sample_dir, str(tmp_path))


def test_late_arriving_first_rating_can_delete_profile(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    movies = [(1, "Title", None, "Saga")]
    input_dir = write_tables(
        tmp_path / "data", movies=movies, ratings=[(9, 1, 1, 5.0, None)]
    )
    assert_rows_equal(
        profiles.stream_taste_profiles(spark, input_dir, output_dir), [(1, "saga", 1.0)]
    )
    write_tables(tmp_path / "data", ratings=[(8, 1, 1, 2.0, None)])
    assert_rows_equal(profiles.stream_taste_profiles(spark, input_dir, output_dir), [])


def test_first_rating_can_be_corrected_repeatedly(spark, tmp_path):
    unchanged_row = (20, 2, 1, 3.0, None)
    batches = [
        [(9, 1, 1, 5.0, None), unchanged_row],
        [(7, 1, 1, 1.0, None), (8, 1, 1, 4.0, None)],
    ]
    for rows in [*batches, [(3, 1, 1, 2.0, None), unchanged_row, *batches[1]]]:
        input_dir = write_tables(tmp_path / "data", ratings=rows)
        stats_df = ratings.stream_movie_stats(spark, input_dir, str(tmp_path / "out"))
    assert_rows_equal(stats_df, [(1, 5, 2, 2.5, True)])
    assert_rows_equal(
        Store(spark, str(tmp_path / "out")).read(ratings.CORRECTIONS), [(1, 1, 2.0)]
    )


def test_later_ratings_from_eligible_user_do_not_rewrite_table(spark, tmp_path):
    rows = [(day, 1, day, 4.0, START_TIME + timedelta(days=day)) for day in range(9)]
    store = Store(spark, str(tmp_path / "out"))
    paths_per_run = []
    for batch in (rows[1:6], rows[1:], rows[:1]):
        input_dir = write_tables(tmp_path / "data", ratings=batch)
        users_df = ratings.stream_user_eligibility(spark, input_dir, store.path)
        paths_per_run.append(store.folders(ratings.ELIGIBLE_USERS.name))
    assert paths_per_run[0] == paths_per_run[1] != paths_per_run[2]
    assert_matches_sql(users_df, input_dir, ratings_sql.STREAM_USER_ELIGIBILITY)


def test_feedback_prunes_week_partitions_outside_batch_window(spark, tmp_path):
    output_dir = tmp_path / "out"
    later_time = START_TIME + timedelta(days=100)
    input_dir = write_tables(
        tmp_path / "data",
        served_lists=[(1, "chart", 1, START_TIME), (2, "chart", 1, later_time)],
        served_slots=[(1, 1, 1), (2, 1, 1)],
        ratings=[(1, 1, 1, 4.0, START_TIME + timedelta(days=1))],
    )
    serving.stream_list_feedback(spark, input_dir, str(output_dir))
    for table in (serving.SHOWN_SLOTS, serving.TIMED_RATINGS):
        # Corrupt the first week's files so that reading any of them fails the job.
        for file in min(output_dir.glob(f"{table.name}/*/week=*")).glob("*.parquet"):
            file.write_bytes(b"ruined")
    write_tables(
        tmp_path / "data", ratings=[(2, 1, 1, 5.0, later_time + timedelta(days=6))]
    )
    matches_df = serving.stream_list_feedback(spark, input_dir, str(output_dir))
    assert_rows_equal(matches_df.select("list_id", "rating_id"), [(1, 1), (2, 2)])


def test_requests_are_served_once_or_rejected_with_reason(spark, tmp_path):
    def make_request(request_id: int, user_id: int | None, list_size: int) -> tuple:
        return request_id, user_id, list_size, None, None, START_TIME

    output_dir = str(tmp_path / "out")
    first_batch = [make_request(1, 210, 2), make_request(2, None, 2)]
    input_dir = write_tables(
        tmp_path / "data", ratings=sample_tables()["ratings"], rec_requests=first_batch
    )
    serving.stream_recommend_requests(spark, input_dir, output_dir)
    second_batch = [
        make_request(3, 210, 3),
        make_request(4, 210, 0),
        make_request(5, COMPLETIST, 1),
    ]
    write_tables(tmp_path / "data", rec_requests=first_batch + second_batch)
    responses = to_sorted_rows(
        serving.stream_recommend_requests(spark, input_dir, output_dir)
    )
    assert [row[:2] for row in responses] == [(1, 1), (1, 2), (3, 1), (3, 2), (3, 3)]
    assert [row[3] for row in responses[:2]] == [row[3] for row in responses[2:4]]
    rejected_df = (
        Store(spark, output_dir).read(serving.UNANSWERED).select("request_id", "reason")
    )
    assert_rows_equal(
        rejected_df, [(2, "unknown_user"), (4, "bad_list_size"), (5, "no_candidates")]
    )


def test_incremental_factors_approximate_full_refit_and_reload_saved_model(
    spark, shared_tables, tmp_path
):
    records = (
        pq.read_table(shared_tables / "sf0.01" / "ratings.parquet")
        .drop_null()
        .to_pylist()
    )
    halves = [
        [tuple(row.values()) for row in records if row["user_id"] // 7 % 2 == n]
        for n in (0, 1)
    ]
    input_dir = write_tables(tmp_path / "data", ratings=halves[0])
    options = {
        "output_dir": str(tmp_path / "out"),
        "model_dir": str(tmp_path / "model"),
    }

    def run_factor_updates() -> tuple[np.ndarray, np.ndarray]:
        rows = to_sorted_rows(
            profiles.stream_factor_updates(spark, input_dir, **options)
        )
        return tuple(
            np.array([r[2] for r in rows if r[0] == kind]) for kind in ("user", "movie")
        )

    svd_fit(spark, input_dir, options["model_dir"], n_factors=20)
    run_factor_updates()
    new_user_rows = [
        (10**9, 5555, MOST_POPULAR_MOVIE, 5.0, None),
        (10**9 + 1, 5555, 6666, 1.0, None),
    ]
    corrections = [(-row[0], *row[1:3], 1.0, None) for row in halves[0][:200]]
    write_tables(tmp_path / "data", ratings=halves[1] + new_user_rows + corrections)
    user_factors, movie_factors = run_factor_updates()
    reference = Dense(
        run_sql(input_dir, f"WITH {FIRST_RATINGS_CTE} FROM firsts").to_pandas()
    )
    exact_factors = reference.svd(20)[1]
    refitted = reference.centered @ exact_factors @ exact_factors.T

    def rmse(estimates: np.ndarray) -> float:
        return np.sqrt(np.mean((estimates - reference.centered)[reference.seen] ** 2))

    assert movie_factors.T @ movie_factors == pytest.approx(np.eye(20), abs=1e-8)
    assert (
        rmse(user_factors @ movie_factors.T) < 1.1 * rmse(refitted) < rmse(0 * refitted)
    )

    full_matrix = RatingMatrix(Dataset(spark, input_dir).first_ratings)
    Store(spark, options["model_dir"]).publish(
        FactorModel.fit(full_matrix, 20).tables()
    )
    user_factors, movie_factors = run_factor_updates()
    assert np.abs(user_factors @ movie_factors.T - refitted).max() < 1e-6
    with pytest.raises(ValueError, match="not fitted for 3 factors"):
        profiles.stream_factor_updates(spark, input_dir, n_factors=3, **options)
