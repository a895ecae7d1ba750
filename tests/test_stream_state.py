"""Tests that streaming state is keyed by user bucket and only changed users are emitted."""

from matinee.sources.store import Store
from matinee.streaming import state
from matinee.streaming.runner import run_available_now

SCHEMA = "user_id bigint, rating_id bigint, movie_id bigint, rating double"


def test_state_function_runs_per_bucket_and_emits_only_changed_users(
    spark, tmp_path, monkeypatch
):
    n_calls = spark.sparkContext.accumulator(0)
    lowest_per_movie = state._lowest_per_movie

    def counting_wrapper(*args):
        n_calls.add(1)
        return lowest_per_movie(*args)

    def append_and_run(rows: list[tuple]) -> list[tuple]:
        input_dir, emitted = str(tmp_path / "ratings"), []
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(
            input_dir
        )
        ratings_df = spark.readStream.schema(SCHEMA).parquet(input_dir)
        histories_df = state.track_history_changes(ratings_df, "rating_id", keep=2)
        run_available_now(
            histories_df.select("is_current", *ratings_df.columns),
            Store(spark, str(tmp_path / "out")),
            lambda batch_df, _: emitted.extend(map(tuple, batch_df.collect())),
        )
        return sorted(emitted)

    monkeypatch.setattr(state, "_BUCKETS", 2)
    monkeypatch.setattr(state, "_lowest_per_movie", counting_wrapper)
    initial_rows = [
        (user, 10 + movie, movie, 3.0) for user in range(50) for movie in range(3)
    ]
    assert append_and_run(initial_rows) == [
        (True, *row) for row in initial_rows if row[2] < 2
    ]
    assert n_calls.value == 2
    late = (7, 1, 1, 5.0)
    duplicate = (8, 10, 0, 3.0)
    resubmitted = (9, 99, 0, 1.0)
    assert append_and_run([late, duplicate, resubmitted]) == [
        (False, 7, 10, 0, 3.0),
        (False, 7, 11, 1, 3.0),
        (True, *late),
        (True, 7, 10, 0, 3.0),
    ]
