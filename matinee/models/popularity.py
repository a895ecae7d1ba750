"""Popularity-based fallback: recommend the most rated movies to cold-start users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    count,
    desc,
    lit,
    posexplode,
    sequence,
    size,
)

from matinee.models import DEFAULT_TOP_N
from matinee.operators.cleaning import PAIR_KEYS
from matinee.operators.joins import attach
from matinee.operators.ranking import add_row_numbers
from matinee.operators.staging import Staged, stage


def build_popularity_ranking(ratings: DataFrame, movies: DataFrame) -> Staged:
    """Rank all catalog movies by rating count (``score``), with the 1-based rank in ``place``.

    Ties are broken by lower movie id.
    """
    counts = ratings.groupBy("movie_id").agg(count("*").cast("double").alias("score"))
    scored = (
        movies.select("movie_id")
        .join(counts, "movie_id", "left")
        .fillna({"score": 0.0})
    )
    return stage(add_row_numbers(scored, [desc("score"), "movie_id"], "place", start=1))


def recommend_popular(
    ranking: Staged, users: DataFrame, ratings: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return, for each of ``users``, the top ``n`` movies in ``ranking`` that they haven't rated.

    This avoids a cross join with the full ranking: a user who rated ``r`` ranked movies needs only
    the first ``n + r`` positions, and only the unrated ones are joined back to the ranking.
    """
    user_ratings = ratings.select(*PAIR_KEYS).join(users, "user_id", "left_semi")
    rated_positions = attach(user_ratings, ranking, "movie_id").select(
        "user_id", "place"
    )
    candidate_positions = sequence(lit(1).cast("bigint"), size("taken") + n)
    unrated_positions = F.slice(array_except(candidate_positions, "taken"), 1, n)
    top_positions = (
        rated_positions.unionByName(users.select("user_id"), allowMissingColumns=True)
        .groupBy("user_id")
        .agg(collect_set("place").alias("taken"))
        .select("user_id", posexplode(unrated_positions).alias("position", "place"))
    )
    rank = (col("position") + 1).alias("rank")
    return attach(top_positions, ranking, "place").select(
        "user_id", rank, "movie_id", "score"
    )
