"""Unit tests for the operators, using inputs whose results can be verified by hand."""

import math
import threading
from datetime import datetime, timedelta
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, spark_partition_id, when

from matinee.concurrency import locked_cached_property, run_concurrently
from matinee.functions.metrics import error_metrics
from matinee.functions.times import to_epoch_seconds, from_epoch_seconds, week_start
from matinee.operators import tiles
from matinee.operators.arrays import flat
from matinee.operators.asof import join_next_event
from matinee.operators.cleaning import filter_k_core, drop_sparse
from matinee.operators.evaluation import coverage, compute_ranking_metrics
from matinee.operators.joins import attach
from matinee.operators.places import find_cutoff_at_rank
from matinee.operators.profiling import activity_histogram
from matinee.operators.ranking import add_row_numbers, add_running_total
from matinee.operators.shelf import is_arrow_readable
from matinee.operators.splitting import sample_pairs, split_by_user
from matinee.operators.staging import held_by, materialize
from matinee.operators.tiles import CandidateBlocks
from matinee.session import (
    BROADCAST_SIZE_SETTING,
    DIRECT_READS_SETTING,
    TILE_SIZE_SETTING,
    settings,
    get_shared_dir,
)
from matinee.sources import files
from matinee.sources.tables import create_small_df
from tests.brute_force import rank_top_n
from tests.comparing import assert_rows_equal, get_query_plan, to_sorted_rows

PAIRS_SCHEMA = "user_id bigint, movie_id bigint"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def table(spark, rows, schema: str):
    column_names = [column.split()[0] for column in schema.split(", ")]
    return create_small_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def modulo_scorer():
    """Return a scorer with many ties: the product of the two IDs modulo 7, divided by 7."""
    return (
        lambda block: lambda batch: np.outer(flat(batch["q"]), flat(block["c"])) % 7 / 7
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(cramped, how):
    key = when(col("id") % 3 == 0, 5).when(col("id") % 3 == 1, col("id") % 40)
    facts_df = cramped.range(600).select(
        key.alias("key"), (col("id") % 200).alias("fact")
    )
    lookup_df = cramped.range(60).select((col("id") % 30).alias("key"), "id")
    assert_rows_equal(
        attach(facts_df, lookup_df, "key", how), facts_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot_key", [5, None])
def test_skewed_join_key_is_spread_across_partitions(cramped, hot_key):
    key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id")).alias("key")
    facts_df = cramped.range(20_000).select(key, "id")
    lookup_df = cramped.range(20_000).toDF("key")
    with settings(cramped, NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": "16"}):
        partition_sizes_df = (
            attach(facts_df, lookup_df, "key", "left")
            .groupBy(spark_partition_id())
            .count()
        )
        assert partition_sizes_df.agg(F.max("count")).first()[0] < 20_000 / 6


def test_lookup_is_broadcast_only_if_measured_size_is_below_threshold(spark):
    facts_df = spark.range(10).withColumn("key", col("id") % 2)
    lookup_df = spark.range(1).select(explode(lit([1, 2, 3])).alias("key"))
    assert "salt" not in get_query_plan(attach(facts_df, lookup_df, "key"))
    assert "strategy=broadcast" in get_query_plan(
        attach(facts_df, lookup_df, "key"), "extended"
    )
    with settings(spark, {BROADCAST_SIZE_SETTING: "16b"}):
        assert "salt" in get_query_plan(attach(facts_df, lookup_df, "key"))


def test_cached_partitioning_by_key_avoids_reshuffle(spark):
    df = materialize(spark.range(100).withColumn("key", col("id") % 7))
    with held_by(df, "key", n_rows=100) as partitioned_df:
        sums_df = partitioned_df.groupBy("key").sum("id")
        assert (
            "ENSURE_REQUIREMENTS" not in get_query_plan(sums_df)
            and sums_df.count() == 7
        )
    assert not partitioned_df.is_cached


def test_row_numbers_span_multiple_partitions(spark):
    df = spark.range(1000).select((col("id") * 37 % 1000).alias("value"))
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = add_row_numbers(df, [desc("value")], "place", start=1)
        assert numbered_df.rdd.getNumPartitions() > 1
        assert_rows_equal(numbered_df, [(value, 1000 - value) for value in range(1000)])


def test_running_totals_span_multiple_partitions(spark):
    df = spark.range(1000).select((col("id") * 37 % 1000).alias("value"))
    with settings(spark, NO_COALESCE_CONF):
        totals_df = add_running_total(df, ["value"], "value", "before")
        assert_rows_equal(
            totals_df, [(value, sum(range(value))) for value in range(1000)]
        )


def test_rounds_cover_each_block_exactly_once():
    assert list(tiles.split_into_rounds(100)) == [
        range(1),
        range(1, 9),
        range(9, 73),
        range(73, 100),
    ]


def test_shared_dir_with_unsupported_scheme_is_not_arrow_readable(spark, monkeypatch):
    assert is_arrow_readable(spark)
    monkeypatch.setattr(files, "uri_of", lambda *_: "elsewhere://cluster/scratch")
    assert not is_arrow_readable(spark)


@pytest.mark.parametrize("is_direct", [True, False])
@pytest.mark.parametrize("tile_size", ["1m", "256b"])
def test_blocks_are_shuffled_only_if_direct_reads_are_disabled(
    spark, monkeypatch, tile_size, is_direct
):
    monkeypatch.setattr(tiles, "MAX_QUERIES", 4)
    queries_df = spark.range(0, 20, 1, 1).toDF("q").withColumn("size", col("q") % 6)
    with settings(
        spark, {TILE_SIZE_SETTING: tile_size, DIRECT_READS_SETTING: str(is_direct)}
    ):
        blocks = CandidateBlocks.of(
            spark.range(90).selectExpr("id AS c", "id AS bulk"), "c"
        )
        top_n_df = blocks.top(
            queries_df, "q", modulo_scorer(), "size", high_ids_first=False
        )
    ids = np.arange(90)
    assert ("bulk" not in get_query_plan(top_n_df)) == is_direct
    expected = {
        q: rank_top_n(ids, q * ids % 7 / 7, q % 6, high_ids_first=False)
        for q in range(20)
    }
    assert_rows_equal(
        top_n_df, [(q, *entry) for q in expected for entry in expected[q]]
    )


@pytest.mark.parametrize("tile_size", ["1m", "256b"])
def test_finds_cutoff_at_every_rank(spark, tile_size):
    queries_df = spark.range(1, 125).toDF("q").withColumn("depth", col("q"))
    with settings(spark, {TILE_SIZE_SETTING: tile_size}):
        blocks = CandidateBlocks.of(spark.range(120).toDF("c"), "c")
        cutoffs_df = find_cutoff_at_rank(blocks, queries_df, "q", modulo_scorer())
    ids = np.arange(120)
    expected = [
        (q, rank_top_n(ids, q * ids % 7 / 7, q, True)[-1][1]) for q in range(1, 120)
    ]
    assert_rows_equal(cutoffs_df.select("q", "mark.id"), expected)


def test_k_core_removes_sparse_users_missed_by_single_pass(spark):
    core_pairs = [(user, movie) for user in (100, 101) for movie in (100, 101)]
    chain_pairs = [(user, movie) for user in range(5) for movie in (user, user + 1)] + [
        (100, 0)
    ]
    ratings_df = table(spark, core_pairs + chain_pairs, PAIRS_SCHEMA)
    assert drop_sparse(ratings_df, 2, 2).count() == len(core_pairs + chain_pairs) - 1
    assert_rows_equal(
        filter_k_core(ratings_df, 2, 2), [(*pair, 2, 2) for pair in core_pairs]
    )


def test_split_has_exact_size_and_is_stratified_and_deterministic_per_seed(spark):
    ratings_df = table(
        spark,
        [(user, movie) for user in range(25) for movie in range(user)],
        PAIRS_SCHEMA,
    )

    def get_test_rows(df, seed: int) -> list[tuple]:
        return to_sorted_rows(split_by_user(df, 0.07, seed).where("is_test"))

    test_rows = get_test_rows(ratings_df, 1)
    assert len(test_rows) == 21
    assert all(
        abs(sum(row[0] == user for row in test_rows) - 0.07 * user) < 1
        for user in range(25)
    )
    assert (
        test_rows
        == get_test_rows(ratings_df.repartition(7), 1)
        != get_test_rows(ratings_df, 2)
    )
    assert (
        to_sorted_rows(sample_pairs(ratings_df, 5))
        == to_sorted_rows(sample_pairs(ratings_df, 9))[:5]
    )
    with pytest.raises(ValueError, match="test_share"):
        split_by_user(ratings_df, 1.0)


def test_rating_error_metrics(spark):
    df = table(
        spark, [(2.0, 5.0), (4.5, 3.5), (None, 1.0)], "predicted double, rating double"
    )
    assert_rows_equal(df.agg(*error_metrics()), [(math.sqrt(5), 2.0, 2)])
    assert_rows_equal(df.agg(*error_metrics("rating")), [(0.0, 0.0, 3)])
    assert_rows_equal(df.limit(0).agg(*error_metrics()), [(None, None, 0)])


def test_ranking_metrics_and_coverage(spark):
    recs_by_user = {1: [11, 12, 13, 14], 2: [11, 12], 3: [15]}
    recs = [
        (user, movie, i + 1)
        for user in recs_by_user
        for i, movie in enumerate(recs_by_user[user])
    ]
    recs = table(spark, recs, f"{PAIRS_SCHEMA}, rank int")
    relevant_df = table(
        spark, [(1, 12), (1, 14), (1, 19), (2, 11), (2, 12), (4, 11)], PAIRS_SCHEMA
    )
    users_df = spark.range(1, 5).toDF("user_id")
    ndcg = (1 / math.log2(3) + 1 / math.log2(5)) / (1 + 1 / math.log2(3) + 1 / 2)
    expected = [
        (1, 3, 4, 2, 1 / 2, 2 / 3, 4 / 7, ndcg, 1 / 3),
        (2, 2, 4, 2, 1 / 2, 1.0, 2 / 3, 1.0, 1.0),
        (3, 0, 4, 0, *[0.0] * 5),
        (4, 1, 4, 0, *[0.0] * 5),
    ]
    assert_rows_equal(
        compute_ranking_metrics(users_df, recs, relevant_df, ["user_id"], [4]), expected
    )
    assert_rows_equal(coverage(recs, catalog_size=8), [(5, 0.625)])


def test_histogram_puts_identical_counts_in_middle_bin(spark):
    bins_df = activity_histogram(table(spark, [(1, 1), (2, 2)], PAIRS_SCHEMA), 2).where(
        "kind = 'user'"
    )
    assert_rows_equal(bins_df, [("user", 0, 0.5, 1.0, 0), ("user", 1, 1.0, 1.5, 2)])


def test_next_event_join_window_bounds_are_inclusive(spark):
    def make_timestamp(second: int) -> datetime:
        return datetime(2025, 1, 1) + timedelta(seconds=second)

    starts = [(1, second, make_timestamp(second)) for second in (4, 5, 15, 16, 31)] + [
        (2, 15, make_timestamp(15))
    ]
    starts_df = table(spark, starts, "key int, row int, start timestamp_ntz")
    events = [
        (1, make_timestamp(15), 8),
        (1, make_timestamp(15), 7),
        (1, make_timestamp(21), 1),
        (1, make_timestamp(30), 2),
    ]
    events = table(spark, events, "key int, happened timestamp_ntz, event_id int")
    joined_df = join_next_event(
        starts_df, events, ["key"], "start", ["happened", "event_id"], 10
    )
    assert_rows_equal(joined_df.select("row", "event_id"), [(5, 7), (15, 7), (16, 1)])


def test_time_functions_ignore_session_time_zone_and_round_down(spark):
    in_dst_gap = datetime(2025, 3, 9, 2, 30)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 5)
    df = table(spark, [(in_dst_gap,), (before_epoch,)], "time timestamp_ntz")
    epoch_seconds = to_epoch_seconds(col("time"))
    expected = [
        (-1, before_epoch.replace(microsecond=0), datetime(1969, 12, 29).date()),
        (1741487400, in_dst_gap, datetime(2025, 3, 3).date()),
    ]
    actual_df = df.select(
        epoch_seconds, from_epoch_seconds(epoch_seconds), week_start(col("time"))
    )
    assert_rows_equal(actual_df, expected)


def test_shared_dir_on_cluster_requires_and_follows_checkpoint_dir_config():
    checkpoint_dirs, conf = [None], {}
    fake_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    fake_session = SimpleNamespace(sparkContext=fake_context, conf=conf)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(fake_session)
    for path in ("hdfs:///one", "hdfs:///one", "hdfs:///two"):
        conf["spark.checkpoint.dir"] = path
        assert get_shared_dir(fake_session) == path
    assert checkpoint_dirs == [None, "hdfs:///one", "hdfs:///two"]


def test_steps_run_concurrently_share_cached_property_and_propagate_errors(spark):
    calls = []
    start_barrier = threading.Barrier(2, timeout=60)

    class SharedState:
        @locked_cached_property
        def value(self) -> int:
            calls.append(spark.range(3).count())
            return calls[-1]

    def read_value(state: SharedState = SharedState()) -> int:
        start_barrier.wait()
        return state.value

    assert run_concurrently(spark, read_value, read_value) == [3, 3] and calls == [3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
