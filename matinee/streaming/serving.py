"""Streaming jobs that serve recommendations, attribute feedback and monitor prediction error."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
    sqrt,
    when,
)

from matinee.functions.numeric import is_finite
from matinee.functions.times import to_epoch_seconds, seconds_between
from matinee.models import DEFAULT_TOP_N
from matinee.models.factors import FactorModel
from matinee.operators.asof import join_next_event
from matinee.operators.cleaning import (
    PAIR_KEYS,
    first_ratings,
    has_both_ids,
    filter_valid_ratings,
)
from matinee.operators.joins import attach, semi_join
from matinee.operators.matrix import RatingMatrix
from matinee.operators.merging import add_to_totals
from matinee.operators.staging import materialize, stage
from matinee.plans.dataset import Dataset
from matinee.plans.factors import get_or_fit_model
from matinee.sources.schemas import SCHEMAS
from matinee.sources.store import Commit, Store, Table
from matinee.sources.tables import read_table, stream_table
from matinee.streaming.runner import run_available_now
from matinee.streaming.state import deduplicate_stream

_DAY = 24 * 3600

ANSWERS = Table(
    "answers",
    "request_id bigint, rank int, user_id bigint, movie_id bigint, score double",
)
UNANSWERED = Table("unanswered", f"{SCHEMAS['rec_requests']}, reason string")

_SLOT = "list_id bigint, slot int, ranker string, user_id bigint, movie_id bigint"
_BY_WEEK = {"partition_by": ("week",), "sort_by": ("week", *PAIR_KEYS)}
SHOWN_SLOTS = Table(
    "shown_slots", f"{_SLOT}, served_at timestamp_ntz, week bigint", **_BY_WEEK
)
TIMED_RATINGS = Table("timed_ratings", f"{SCHEMAS['ratings']}, week bigint", **_BY_WEEK)
MATCHES = Table(
    "matches",
    f"{_SLOT}, rating_id bigint, rating double, lag_seconds bigint",
    keys=("list_id", "slot"),
)
DAILY_ERRORS = Table(
    "daily_errors",
    "scorer string, scored_date date, n_evaluated bigint, squared double, absolute double",
    keys=("scorer", "scored_date"),
)


def stream_recommend_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Serve each recommendation request exactly once using the saved factor model.

    The model is loaded from ``model_dir``, or fitted first if none is saved. Requests that yield no
    recommendations are written to ``unanswered`` with a reason. Equivalent requests from the same
    user are scored once per batch.
    """
    store = Store.for_job(spark, output_dir, "stream_recommend_requests")
    model_store = get_or_fit_model(
        Dataset(spark, data_dir), Store(spark, model_dir or f"{store.path}/model")
    )
    model = FactorModel.load(model_store)
    matrix = RatingMatrix.load(model_store)
    list_size = coalesce("list_size", lit(DEFAULT_TOP_N))
    query_keys = ["user_id", "hides_seen"]

    def serve_batch(batch: DataFrame, commit: Commit) -> None:
        requests = batch.withColumn("hides_seen", coalesce("exclude_seen", lit(True)))
        batch_model = model.for_users(requests)
        deduped = stage(
            requests.groupBy(*query_keys)
            .agg(F.min("request_id").alias("ask_id"), F.max(list_size).alias("longest"))
            .join(batch_model.users, "user_id", "left_semi")
        )
        queries = deduped.frame.join(
            matrix.histories_of(deduped.frame), "user_id", "left"
        )
        recs = batch_model.recommend(
            queries, col("longest"), col("hides_seen"), key="ask_id"
        )
        joined = attach(
            attach(requests, deduped, query_keys, "left"), recs, "ask_id", "left"
        )
        reason = (
            when(col("ask_id").isNull(), "unknown_user")
            .when(list_size < 1, "bad_list_size")
            .when(col("rank").isNull(), "no_candidates")
        )
        responses = joined.where(col("rank") <= list_size)
        rejected = joined.where(reason.isNotNull() & (coalesce("rank", lit(1)) == 1))
        commit.append(
            ANSWERS, responses.select("request_id", "rank", *PAIR_KEYS, "score")
        )
        commit.append(
            UNANSWERED, rejected.select(*batch.columns, reason.alias("reason"))
        )

    requests = stream_table(spark, data_dir, "rec_requests", files_per_batch)
    run_available_now(deduplicate_stream(requests), store, serve_batch)
    return store.read(ANSWERS)


def stream_list_feedback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    within_days: int = 7,
) -> DataFrame:
    """Join each impression to the user's first rating of that movie in the next ``within_days``.

    Impressions and ratings may arrive in either order, so both are stored, and each batch rematches
    the (user, movie) pairs it touches. Duplicate rows therefore do not change the result. Both
    tables are partitioned by week, and a batch reads only the partitions near its own event times,
    however late its rows arrive.
    """
    store = Store.for_job(spark, output_dir, "stream_list_feedback")
    window_seconds = within_days * _DAY
    slots = read_table(spark, data_dir, "served_slots").dropna()
    lists = stream_table(spark, data_dir, "served_lists", files_per_batch).dropna(
        subset="user_id"
    )
    raw_ratings = stream_table(spark, data_dir, "ratings", files_per_batch)
    ratings = filter_valid_ratings(raw_ratings).dropna(subset="rated_at")
    join_keys = [*PAIR_KEYS, "week"]

    def match_batch(batch: DataFrame, commit: Commit) -> None:
        new_lists = batch.dropna(subset="list_id").select(*lists.columns).distinct()
        batch_slots = semi_join(slots, new_lists, ["list_id"]).distinct()
        new_slots = materialize(attach(batch_slots, new_lists, "list_id"))
        batch_ratings = batch.dropna(subset="rating_id").select(*ratings.columns)
        new_ratings = materialize(batch_ratings.distinct())
        stored_slots = store.lookup(
            SHOWN_SLOTS,
            _explode_weeks(new_ratings, "rated_at", -window_seconds),
            join_keys,
        )
        impressions = materialize(
            stored_slots.drop("week").unionByName(new_slots).distinct()
        )
        stored_ratings = store.lookup(
            TIMED_RATINGS,
            _explode_weeks(impressions, "served_at", window_seconds),
            join_keys,
        )
        matches = join_next_event(
            impressions,
            stored_ratings.drop("week").unionByName(new_ratings),
            keys=PAIR_KEYS,
            start="served_at",
            event=["rated_at", "rating_id", "rating"],
            within_seconds=window_seconds,
        )
        lag = seconds_between(col("served_at"), col("rated_at"))
        commit.append(
            SHOWN_SLOTS, new_slots.withColumn("week", _week_number("served_at"))
        )
        commit.append(
            TIMED_RATINGS, new_ratings.withColumn("week", _week_number("rated_at"))
        )
        commit.upsert(
            MATCHES,
            matches.withColumn("lag_seconds", lag).drop("served_at", "rated_at"),
        )

    run_available_now(
        lists.unionByName(ratings, allowMissingColumns=True), store, match_batch
    )
    return store.read(MATCHES)


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track each scorer's daily RMSE and MAE against actual ratings as predictions are logged."""
    store = Store.for_job(spark, output_dir, "stream_error_monitor")
    ratings = read_table(spark, data_dir, "ratings")

    def update_errors(scores: DataFrame, commit: Commit) -> None:
        ground_truth = first_ratings(semi_join(ratings, scores, PAIR_KEYS))
        error = col("score") - col("rating")
        increments = materialize(
            attach(scores, ground_truth, PAIR_KEYS)
            .groupBy("scorer", col("scored_at").cast("date").alias("scored_date"))
            .agg(
                count("*").alias("n_evaluated"),
                F.sum(error * error).alias("squared"),
                F.sum(F.abs(error)).alias("absolute"),
            )
        )
        stored_totals = store.lookup(DAILY_ERRORS, increments)
        commit.upsert(
            DAILY_ERRORS, add_to_totals(stored_totals, increments, DAILY_ERRORS.keys)
        )

    logged_scores = stream_table(spark, data_dir, "logged_scores", files_per_batch)
    valid_scores = logged_scores.where(has_both_ids() & is_finite(col("score")))
    run_available_now(deduplicate_stream(valid_scores), store, update_errors)
    return store.read(DAILY_ERRORS).select(
        "scorer",
        "scored_date",
        "n_evaluated",
        sqrt(col("squared") / col("n_evaluated")).alias("rmse"),
        (col("absolute") / col("n_evaluated")).alias("mae"),
    )


def _week_number(time_col: str, offset_seconds: int = 0) -> Column:
    """Return the number of whole weeks from the epoch to ``time_col`` plus ``offset_seconds``."""
    return floor((to_epoch_seconds(col(time_col)) + offset_seconds) / (7 * _DAY))


def _explode_weeks(df: DataFrame, time_col: str, seconds: int) -> DataFrame:
    """Emit each row's pair keys for every ``week`` from its timestamp to that plus ``seconds``.

    ``seconds`` may be negative to look back in time.
    """
    weeks = sequence(_week_number(time_col), _week_number(time_col, seconds))
    return df.select(*PAIR_KEYS, explode(weeks).alias("week"))
