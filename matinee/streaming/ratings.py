"""Streaming jobs that ingest submitted ratings and maintain incremental aggregates over them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    when,
    zeroifnull,
)

from matinee.functions.times import to_epoch_seconds, week_start
from matinee.models import DEFAULT_TOP_N
from matinee.operators.cleaning import (
    MIN_RATINGS,
    PAIR_KEYS,
    rejection_reason,
    filter_valid_ratings,
)
from matinee.operators.evaluation import RELEVANCE_THRESHOLD
from matinee.operators.merging import add_to_totals, overlay
from matinee.operators.ranking import top_per_group
from matinee.operators.staging import materialize, stage
from matinee.sources.schemas import SCHEMAS
from matinee.sources.store import Commit, Store, Table
from matinee.sources.tables import stream_table
from matinee.streaming.runner import run_available_now
from matinee.streaming.state import (
    track_history_changes,
    deduplicate_stream,
    track_first_ratings,
)

LANDED = Table(
    "ratings", f"{SCHEMAS['ratings']}, rated_date date", partition_by=("rated_date",)
)
QUARANTINE = Table("quarantine", f"{SCHEMAS['ratings']}, reason string")
# Rare out-of-order first ratings: a later rating of the same pair had already been counted.
CORRECTIONS = Table(
    "corrections", "user_id bigint, movie_id bigint, rating double", tuple(PAIR_KEYS)
)
MOVIE_TOTALS = Table(
    "movie_totals",
    "movie_id bigint, n_submissions bigint, n_raters bigint, stars double",
    keys=("movie_id",),
)
WEEKLY_FANS = Table(
    "weekly_fans",
    "week_start date, movie_id bigint, n_fans bigint",
    keys=("week_start", "movie_id"),
)
WEEKLY_CHARTS = Table(
    "weekly_charts",
    "week_start date, rank int, movie_id bigint, n_fans bigint",
    keys=("week_start", "rank"),
)
ELIGIBLE_USERS = Table(
    "eligible_users",
    "user_id bigint, first_epoch bigint, eligible_epoch bigint",
    keys=("user_id",),
)


def stream_ratings_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest deduplicated ratings into a date-partitioned table and quarantine invalid rows."""
    store = Store.for_job(spark, output_dir, "stream_ratings_ingest")

    def ingest_batch(submissions: DataFrame, commit: Commit) -> None:
        rated_date = col("rated_at").cast("date")
        commit.append(
            LANDED,
            filter_valid_ratings(submissions).withColumn("rated_date", rated_date),
        )
        validated = submissions.withColumn("reason", rejection_reason())
        commit.append(QUARANTINE, validated.where(col("reason").isNotNull()))

    ratings = stream_table(spark, data_dir, "ratings", files_per_batch)
    run_available_now(deduplicate_stream(ratings), store, ingest_batch)
    return store.read(LANDED).drop("rated_at")


def stream_movie_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each movie's rater count and mean rating, using only each user's first rating.

    Each batch adds its deltas to the stored totals, so a popular movie's history is never
    re-aggregated.
    """
    store = Store.for_job(spark, output_dir, "stream_movie_stats")

    def update_totals(updates: DataFrame, commit: Commit) -> None:
        replaced = col("replaced_rating")
        is_submission = col("submission").isNotNull()
        rating_deltas = _with_replaced_ratings(
            updates.where(~is_submission), commit
        ).select(
            "movie_id",
            replaced.isNull().cast("bigint").alias("n_raters"),
            (col("rating") - zeroifnull(replaced)).alias("stars"),
        )
        counts = updates.where(is_submission).select(
            "movie_id", lit(1).alias("n_submissions")
        )
        increments = counts.unionByName(rating_deltas, allowMissingColumns=True)
        stored_totals = store.lookup(MOVIE_TOTALS, updates)
        commit.upsert(
            MOVIE_TOTALS, add_to_totals(stored_totals, increments, MOVIE_TOTALS.keys)
        )

    # Update mode allows only one streaming aggregation, so explode each row into two: one grouped
    # per submission, the other per (user, movie) pair.
    ratings = filter_valid_ratings(
        stream_table(spark, data_dir, "ratings", files_per_batch)
    )
    exploded = ratings.withColumn("submission", explode(array("rating_id", lit(None))))
    run_available_now(
        track_first_ratings(exploded, [*PAIR_KEYS, "submission"]), store, update_totals
    )
    return store.read(MOVIE_TOTALS).select(
        "movie_id",
        "n_submissions",
        "n_raters",
        (col("stars") / col("n_raters")).alias("mean_rating"),
        (col("n_raters") < MIN_RATINGS).alias("is_sparse"),
    )


def stream_weekly_top_movies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Maintain each week's top ``n`` most liked movies, as recommendations for cold-start users.

    Counts only increase, so a week's new top ``n`` can be computed from its previous top ``n`` and
    the counts that changed.
    """
    store = Store.for_job(spark, output_dir, "stream_weekly_top_movies")

    def update_charts(new_fans: DataFrame, commit: Commit) -> None:
        increments = new_fans.select(*WEEKLY_FANS.keys, lit(1).alias("n_fans"))
        stored_counts = store.lookup(WEEKLY_FANS, new_fans)
        updated_counts = materialize(
            add_to_totals(stored_counts, increments, WEEKLY_FANS.keys)
        )
        previous_top = store.lookup(
            WEEKLY_CHARTS, updated_counts, on=["week_start"]
        ).drop("rank")
        candidates = overlay(previous_top, updated_counts, WEEKLY_FANS.keys)
        order = [desc("n_fans"), "movie_id"]
        commit.upsert(WEEKLY_FANS, updated_counts)
        commit.upsert(
            WEEKLY_CHARTS, top_per_group(candidates, ["week_start"], order, n)
        )

    fans = (
        filter_valid_ratings(stream_table(spark, data_dir, "ratings", files_per_batch))
        .where((col("rating") >= RELEVANCE_THRESHOLD) & col("rated_at").isNotNull())
        .select(week_start(col("rated_at")).alias("week_start"), *PAIR_KEYS)
    )
    run_available_now(deduplicate_stream(fans), store, update_charts)
    return store.read(WEEKLY_CHARTS)


def stream_user_eligibility(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    n_movies: int = MIN_RATINGS,
) -> DataFrame:
    """Detect when each user has rated enough distinct movies to no longer be a cold-start user.

    State holds only a user's earliest ``n_movies`` movies: a later one cannot affect the result
    unless it arrives again with an earlier timestamp. New ratings from established users therefore
    cause no writes.
    """
    store = Store.for_job(spark, output_dir, "stream_user_eligibility")

    def update_users(histories: DataFrame, commit: Commit) -> None:
        eligible_epoch = when(count("*") == n_movies, F.max("epoch"))
        users = (
            histories.where("is_current")
            .groupBy("user_id")
            .agg(
                F.min("epoch").alias("first_epoch"),
                eligible_epoch.alias("eligible_epoch"),
            )
        )
        commit.upsert(ELIGIBLE_USERS, users.dropna(subset="eligible_epoch"))

    ratings = (
        filter_valid_ratings(stream_table(spark, data_dir, "ratings", files_per_batch))
        .where(col("rated_at").isNotNull())
        .withColumn("epoch", to_epoch_seconds(col("rated_at")))
    )
    run_available_now(
        track_history_changes(ratings, "epoch", keep=n_movies), store, update_users
    )
    return store.read(ELIGIBLE_USERS)


def _with_replaced_ratings(updates: DataFrame, commit: Commit) -> DataFrame:
    """Add ``replaced_rating``, the value each row from ``track_first_ratings`` supersedes, if any.

    This is the pair's most recent correction, or its original rating if it was never corrected.
    Late rows are upserted into ``CORRECTIONS``.
    """
    late = stage(updates.dropna(subset="original_rating").select(*PAIR_KEYS, "rating"))
    if not late.n_rows:
        return updates.withColumn("replaced_rating", col("original_rating"))
    corrections = commit.store.lookup(CORRECTIONS, late.frame).toDF(
        *PAIR_KEYS, "corrected_rating"
    )
    commit.upsert(CORRECTIONS, late.frame)
    replaced = coalesce("corrected_rating", "original_rating")
    return updates.join(corrections, PAIR_KEYS, "left").withColumn(
        "replaced_rating", replaced
    )
