"""Tests for reading inputs and for keeping outputs consistent across crashes and reruns."""

import os
from functools import partial
from pathlib import Path

import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error, spark_partition_id

from matinee.concurrency import run_concurrently
from matinee.plans import ingest
from matinee.plans.dataset import Dataset
from matinee.plans.preparation import ratings_dedupe
from matinee.session import TILE_SIZE_SETTING, settings
from matinee.sources import files
from matinee.sources.schemas import CSV_LAYOUTS
from matinee.sources.store import Store, Table
from matinee.sources.tables import (
    MissingColumnsError,
    read_table,
    create_small_df,
    stream_table,
)
from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.sample_data import START_TIME, write_tables

PRICES_TABLE = Table("prices", "item bigint, price bigint", keys=("item",))


def prices(spark, *rows: tuple):
    records = [{"item": item, "price": price} for item, price in rows]
    return create_small_df(spark, records, PRICES_TABLE.schema)


def test_failed_commit_preserves_previous_outputs(spark, tmp_path):
    store = Store(spark, str(tmp_path)).publish(
        {"a": spark.range(1), "b": spark.range(1)}
    )
    failing_df = spark.range(2).select(raise_error("lost").cast("bigint").alias("id"))
    with pytest.raises(SparkRuntimeException, match="lost"):
        store.publish({"a": spark.range(2), "b": failing_df})
    assert (store.latest("a").count(), store.latest("b").count()) == (1, 1)
    assert store.publish({"a": spark.range(3)}).latest("a").count() == 3
    with pytest.raises(FileNotFoundError):
        store.latest("c")


def test_snapshot_is_isolated_from_later_commits(spark, tmp_path):
    store = Store(spark, str(tmp_path)).publish({"a": spark.range(1)})
    snapshot = store.snapshot()
    store.publish({"a": spark.range(2), "b": spark.range(2)})
    assert snapshot.latest("a").count() == 1 and snapshot.location("b") is None


def test_conflicting_concurrent_commit_is_rejected(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(
        RuntimeError, match="Another writer"
    ), store.commit() as pending_commit:
        pending_commit.replace({"a": spark.range(5)})
        store.publish({"a": spark.range(1)})
    assert store.latest("a").count() == 1


def test_commit_on_stale_snapshot_is_rejected(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for version in range(10):
        snapshot = store.snapshot()
        assert store.publish({}).last_commit() == version
    with pytest.raises(RuntimeError, match="Another writer"):
        snapshot.publish({})


@pytest.mark.parametrize("has_links", [True, False])
def test_marker_is_never_overwritten(spark, tmp_path, monkeypatch, has_links):
    def unsupported_link(*_):
        raise PermissionError("This file system has no links.")

    if not has_links:
        monkeypatch.setattr(os, "link", unsupported_link)
    files.create_marker(spark, marker := str(tmp_path / "a b" / "marker"), "first")
    with pytest.raises(FileExistsError):
        files.create_marker(spark, marker, "second")
    assert files.read_marker(spark, marker) == "first"
    assert files.list_names(spark, str(tmp_path / "a b")) == ["marker"]


def test_exactly_one_concurrent_writer_creates_marker(spark, tmp_path):
    def try_create(marker: str, text: str) -> str | None:
        try:
            files.create_marker(spark, marker, text)
        except FileExistsError:
            return None
        return text

    for marker in (str(tmp_path / str(i)) for i in range(5)):
        results = run_concurrently(
            spark, *(partial(try_create, marker, text * 5000) for text in "abcdef")
        )
        assert list(filter(None, results)) == [files.read_marker(spark, marker)]


@pytest.mark.parametrize(
    ("name", "text"),
    [("_draft-1", ""), ("_draft-1", '{"batch": nu'), ("0000000001", "")],
)
def test_rerun_recovers_from_partially_written_marker(spark, tmp_path, name, text):
    store = Store(spark, str(tmp_path)).publish(
        {"a": spark.range(1), "b": spark.range(3)}
    )
    # Simulate the partial marker left by a killed writer or a power failure.
    (tmp_path / "_commits" / name).write_text(text)
    assert store.latest("a").count() == 1
    store.publish({"a": spark.range(2)})
    assert (store.latest("a").count(), store.latest("b").count()) == (2, 3)


def test_upserts_and_deletes_are_readable_as_plain_parquet(spark, tmp_path):
    store, expected = Store(spark, str(tmp_path)), {}
    assert store.read(PRICES_TABLE).count() == 0
    for step, (changed, deleted) in enumerate(
        [([1, 2], 9), ([2], 1), ([], 2), ([-2], 3)]
    ):
        with store.commit() as commit:
            updates_df = prices(spark, *((item, step) for item in changed))
            commit.upsert(PRICES_TABLE, updates_df, prices(spark, (deleted, 0)))
        expected |= dict.fromkeys(changed, step)
        expected.pop(deleted, None)
        assert_rows_equal(store.read(PRICES_TABLE), expected.items())
        raw_rows = [
            row
            for path in store.folders(PRICES_TABLE.name)
            for row in pd.read_parquet(path).values
        ]
        assert_rows_equal([row.tolist() for row in raw_rows], expected.items())


def test_large_table_is_partitioned_and_only_affected_partitions_are_accessed(
    spark, tmp_path
):
    full_df = spark.range(20_000).selectExpr("id AS item", "id AS price")
    store = Store(spark, str(tmp_path)).publish({PRICES_TABLE.name: full_df})
    with settings(spark, {TILE_SIZE_SETTING: "64k"}):
        with store.commit() as commit:
            commit.upsert(PRICES_TABLE, prices(spark, (1, None)))
        partitions = store.folders(PRICES_TABLE.name)
        with store.commit() as commit:
            commit.synchronize(
                PRICES_TABLE, store.read(PRICES_TABLE).where("item != 2")
            )
    (rewritten,) = set(store.folders(PRICES_TABLE.name)) - set(partitions)
    assert len(partitions) > 4
    assert_rows_equal(
        store.read(PRICES_TABLE), [(0, 0), (1, None), *zip(*[range(3, 20_000)] * 2)]
    )
    with pytest.raises(ValueError, match="several folders"):
        store.latest(PRICES_TABLE.name)
    # Corrupt the other partitions so that reading any of them fails the test.
    for file in (file for path in partitions for file in Path(path).glob("*.parquet")):
        file.write_bytes(b"wrecked")
    item = int(pd.read_parquet(rewritten)["item"].max())
    with store.commit() as commit:
        commit.upsert(PRICES_TABLE, prices(spark, (item, -1)))
    assert_rows_equal(
        store.lookup(PRICES_TABLE, prices(spark, (2, 0), (item, 0))), [(item, -1)]
    )


def test_synchronize_matches_source_and_skips_write_when_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    updated = [(1, 1), (2, None), (3, None), (5, 5)]
    for rows in ([(1, 1), (2, None), (3, 3), (4, 4)], updated, updated):
        with store.commit() as commit:
            commit.synchronize(PRICES_TABLE, prices(spark, *rows))
        assert_rows_equal(store.read(PRICES_TABLE), rows)
    assert len(list((tmp_path / PRICES_TABLE.name).iterdir())) == 2


def test_missing_required_column_fails_batch_and_stream_reads(spark, tmp_path):
    spark.range(1).toDF("user_id").write.parquet(str(tmp_path / "ratings.parquet"))
    for read in (read_table, stream_table):
        with pytest.raises(MissingColumnsError, match="movie_id, rating"):
            read(spark, str(tmp_path), "ratings")
    (tmp_path / "movies.csv").write_text("title\nNo id\n")
    with pytest.raises(MissingColumnsError, match="movieId"):
        read_table(spark, str(tmp_path), "movies")
    with pytest.raises(FileNotFoundError, match="users.csv"):
        read_table(spark, str(tmp_path), "viewers")


def test_csv_columns_are_matched_by_header_and_dedupe_keeps_first_row(spark, tmp_path):
    duplicates = [f"{1 + i % 4},x,7,{i % 2}" for i in range(400)]
    lines = [
        "rating,note,movieId,userId",
        "NA,x,7,0",
        "5,x,7,0",
        " 4.5 ,x, 7 ,1",
        *duplicates,
    ]
    (tmp_path / "ratings.csv").write_text("\n".join(lines))
    (tmp_path / "movies.csv").write_text(
        'genres,movieId\r\n"Saga|Two\nLines",7\r\n,8.0\r\n'
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        deduped_rows = to_sorted_rows(ratings_dedupe(spark, str(tmp_path)))
    assert deduped_rows == [(0, 7, 2, 5.0, None, 201), (1, 7, 3, 4.5, None, 201)]
    movies_df = read_table(spark, str(tmp_path), "movies")
    assert_rows_equal(
        movies_df, [(7, None, None, "Saga|Two\nLines"), (8, None, None, None)]
    )


def test_csv_file_is_split_across_tasks_unless_it_has_multiline_fields(spark, tmp_path):
    (csv_dir := tmp_path / "users.csv").mkdir()
    expected = []
    for name, occupation in {
        "plain 1%.csv": 'cook, "head"',
        "spanning 1%.csv": "cook\n0,0,M,x",
    }.items():
        rows = [(len(expected) + i, i % 90, "F", occupation) for i in range(2000)]
        table = pd.DataFrame(rows, columns=["userId", "age", "gender", "occupation"])
        table.to_csv(csv_dir / name, index=False)
        expected += rows
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
            viewers_df = read_table(spark, str(tmp_path), "viewers")
            actual = viewers_df.withColumn("task", spark_partition_id()).toPandas()
        assert_rows_equal(actual.drop(columns="task").values.tolist(), expected)
        n_tasks = actual.groupby("occupation")["task"].nunique()
        assert all(n == 1 if "\n" in text else n > 5 for text, n in n_tasks.items())


def test_malformed_csv_ratings_are_quarantined(spark, tmp_path):
    # The malformed rows in this file are synthetic.
    lines = [
        "userId,movieId,rating,timestamp",
        "1,2,3,5,1000",
        "1,3,4d,1",
        "1,4,4",
        "1,5,4e0,1",
    ]
    (tmp_path / "ratings.csv").write_text(
        "\n".join([*lines, "1L,6,4,1", '1,"7,4,1', "1,8,2.5,"])
    )
    data = Dataset(spark, str(tmp_path))
    assert_rows_equal(data.first_ratings, [(1, 5, 4.0), (1, 8, 2.5)])
    reasons = dict.fromkeys([1, 3, 5, 6], "missing_user") | {2: "missing_rating"}
    assert_rows_equal(data.quarantine.select("rating_id", "reason"), reasons.items())


# These malformed rows are synthetic.
@pytest.mark.parametrize(
    "damaged",
    [
        '2,"B,1999,Saga',
        '2,B,1999,"Saga',
        '2,B,,"Saga\n5,E,,"Saga',
        "2,B,C,1999,Saga",
        "2,B",
    ],
)
def test_malformed_movies_csv_fails_the_job(spark, tmp_path, damaged):
    lines = [
        "movieId,title,year,genres",
        "1,A,1999,Saga",
        damaged,
        "3,C,1999,Saga",
        "4,D,,Saga",
    ]
    (tmp_path / "movies.csv").write_text("\n".join(lines))
    with pytest.raises((ValueError, Py4JJavaError), match="movies.csv"):
        read_table(spark, str(tmp_path), "movies").select("movie_id").collect()


def test_export_does_not_overwrite_unrelated_files(spark, sample_dir, tmp_path):
    (tmp_path / "movies.csv").write_text("movieId\n1\n")
    with pytest.raises(FileExistsError, match="not an earlier export"):
        ingest.dataset_export_csv(spark, sample_dir, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["movies.csv"]


def test_export_round_trips_and_rerun_overwrites_it(spark, sample_dir, tmp_path):
    for _ in range(2):
        ingest.dataset_export_csv(spark, sample_dir, str(tmp_path))
    original = Dataset(spark, sample_dir)
    exported = Dataset(spark, str(tmp_path))
    for name in ("movies", "viewers"):
        assert_rows_equal(
            exported.table(name).fillna(""), original.table(name).fillna("")
        )
    deduped_dfs = [
        ratings_dedupe(spark, data.data_dir) for data in (exported, original)
    ]
    assert_rows_equal(*(df.drop("rating_id", "n_submissions") for df in deduped_dfs))
    raw_csv = pd.concat(map(pd.read_csv, (tmp_path / "ratings.csv").rglob("*.csv")))
    assert list(raw_csv) == ["userId", "movieId", "rating", "timestamp"]
    assert len(raw_csv) == deduped_dfs[1].count()


def test_csv_load_assigns_status_for_each_error_type(spark, tmp_path):
    # The malformed rows in this file are synthetic.
    text = '﻿rating,userId,movieId\r\n"4.5", -1 ,2\n\n4,1,2,3\n"4,1,2\n4,1.0,2\n6,1,2\nNA,1'
    uploads = [
        (1, "ratings.csv", text, START_TIME),
        (2, "ratings.csv", "userId,movieId\n1,2", START_TIME),
    ]
    input_dir = write_tables(tmp_path / "data", csv_drops=uploads)
    output_dir = str(tmp_path / "out")
    expected = [
        (1, 2, -1, 2, 4.5, None, "ok"),
        (1, 4, None, None, None, None, "malformed"),
        (1, 5, None, None, None, None, "malformed"),
        (1, 6, None, 2, 4.0, None, "bad_id"),
        (1, 7, 1, 2, 6.0, None, "bad_rating"),
        (1, 8, 1, None, None, None, "bad_id"),
        (2, 2, None, None, None, None, "missing_column"),
    ]
    assert_rows_equal(ingest.ratings_csv_load(spark, input_dir, output_dir), expected)
    rejected_df = Store(spark, output_dir).read(
        ingest.quarantine_table(CSV_LAYOUTS["ratings"])
    )
    assert_rows_equal(
        rejected_df.where("line_no = 5").select("raw_text"), [('"4,1,2',)]
    )
