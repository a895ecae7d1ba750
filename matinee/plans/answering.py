"""Serving jobs: responses from a saved hybrid model, home page lists, and similar movies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, when, zeroifnull

from matinee.concurrency import run_concurrently
from matinee.models import DEFAULT_TOP_N, N_FACTORS, N_NEIGHBORS
from matinee.models.content import LOWEST_SCORE, ContentModel
from matinee.models.factors import FactorModel
from matinee.models.hybrid import DEFAULT_WEIGHTS, Hybrid, Weights
from matinee.models.item_neighbors import ItemNeighbors
from matinee.models.popularity import recommend_popular, build_popularity_ranking
from matinee.operators.catalog import with_titles
from matinee.operators.cleaning import PAIR_KEYS
from matinee.operators.staging import materialize, stage
from matinee.plans.blending import SAVED_TITLES, serving_tables
from matinee.plans.dataset import Dataset, stack
from matinee.sources.store import Store, Table
from matinee.sources.tables import create_small_df

ANSWERS = Table(
    "hybrid_answers",
    "kind string, request_id bigint, rank int, user_id bigint, movie_id bigint, status string, "
    "title string, predicted_score double, cf_score double, mf_score double, cb_score double",
    sort_by=("request_id",),
)
VIEWER_LISTS = "viewer_lists"


def hybrid_fit(
    spark: SparkSession, data_dir: str, model_dir: str, n_factors: int = N_FACTORS
) -> DataFrame:
    """Fit the hybrid model, save it to ``model_dir`` and return its size statistics.

    The three component models, their training ratings and the titles are published atomically as
    one version. Readers see the previous version until the write completes.
    """
    data = Dataset(spark, data_dir)
    hybrid = Hybrid.fit(data.matrix, data.movies, n_factors)
    Store(spark, model_dir).publish(serving_tables(hybrid, data.movies))
    model_stats = {
        "n_ratings": data.matrix.n_cells,
        "n_movies": data.matrix.movies.n_rows,
        "n_factors": hybrid.factors.rank,
    }
    return create_small_df(
        spark, [model_stats], "n_ratings bigint, n_movies bigint, n_factors int"
    )


def hybrid_serve(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    output_dir: str | None = None,
    n_neighbors: int = N_NEIGHBORS,
) -> DataFrame:
    """Serve new list and pair requests from the model in ``model_dir``, and return all responses.

    No model is fitted, and only the two request logs are read from ``data_dir``. Responses already
    in ``output_dir`` are never recomputed, even after a refit. Each run commits atomically, so an
    interrupted job can safely be rerun.
    """
    model_snapshot = Store(spark, model_dir).snapshot()
    if not Hybrid.is_saved(model_snapshot):
        raise FileNotFoundError(
            f"No hybrid is saved in {model_dir}. Run hybrid_fit first."
        )
    data = Dataset(spark, data_dir)
    store = Store.for_job(spark, output_dir, "hybrid_serve")
    lists_df = data.table("rec_requests").withColumn("kind", lit("list"))
    pairs_df = data.requested_pairs.toDF("request_id", *PAIR_KEYS).withColumn(
        "kind", lit("pair")
    )
    requests_df = lists_df.unionByName(pairs_df, allowMissingColumns=True)
    join_keys = ["request_id", "kind"]
    # Optimistic concurrency: committing against this snapshot fails if another run commits first.
    output_snapshot = store.snapshot()
    served_df = output_snapshot.lookup(ANSWERS, requests_df, on=join_keys).where(
        col("rank") <= 1
    )
    pending = stage(requests_df.distinct().join(served_df, join_keys, "left_anti"))
    if pending.n_rows:
        hybrid = Hybrid.load(model_snapshot, n_neighbors).for_users(pending.frame)
        with output_snapshot.commit() as commit:
            commit.append(
                ANSWERS,
                _build_responses(
                    hybrid, model_snapshot.latest(SAVED_TITLES), pending.frame
                ),
            )
    return store.read(ANSWERS)


def hybrid_fit_serve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Serve both request logs from the saved hybrid model, fitting one first if none exists.

    ``model_dir`` defaults to the ``model`` subdirectory of ``output_dir``.
    """
    output_dir = Store.for_job(spark, output_dir, "hybrid_fit_serve").path
    model_dir = model_dir or f"{output_dir}/model"
    if not Hybrid.is_saved(Store(spark, model_dir)):
        hybrid_fit(spark, data_dir, model_dir)
    return hybrid_serve(spark, data_dir, model_dir, output_dir)


def recommend_all_viewers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    n_factors: int = N_FACTORS,
    n_neighbors: int = N_NEIGHBORS,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Publish unseen-movie recommendations for every account and rater, including new users.

    ``source`` is the best model available for the user: ``hybrid`` by default, ``content`` (based
    on liked genres) for users with too few ratings, and ``popular`` (the most rated movies) as the
    final fallback. ``score`` is not comparable across sources.
    """
    data, weights = Dataset(spark, data_dir), Weights.shares(weights)
    hybrid = Hybrid.fit(data.matrix, data.movies, n_factors, n_neighbors)
    hybrid_recs_df, fallback_recs = run_concurrently(
        spark,
        lambda: materialize(
            hybrid.recommend(data.matrix.histories, n, weights=weights)
        ),
        lambda: _recommend_for_new_users(data, hybrid.content, n),
    )
    recs_by_source = {
        "hybrid": hybrid_recs_df.withColumn("score", F.round("score", 4))
    } | fallback_recs
    recs_df = with_titles(stack("source", recs_by_source.items()), data.movies).select(
        "user_id", "rank", "source", "movie_id", "title", "score"
    )
    store = Store.for_job(spark, output_dir, "recommend_all_viewers")
    return store.publish({VIEWER_LISTS: recs_df, "quarantine": data.quarantine}).latest(
        VIEWER_LISTS
    )


def similar_movies_lookup(
    spark: SparkSession,
    data_dir: str,
    chosen_path: str | None = None,
    n: int = DEFAULT_TOP_N,
    n_factors: int = N_FACTORS,
) -> DataFrame:
    """Find the most similar movies to each query movie by ratings, latent factors and genres.

    ``chosen_path`` is a Parquet table of query movies with a ``movie_id`` column. It defaults to
    the movies in ``pair_requests``.
    """
    data = Dataset(spark, data_dir)
    query_df = (
        spark.read.parquet(chosen_path) if chosen_path else data.table("pair_requests")
    )
    return find_similar_movies(data, query_df, n, n_factors)


def find_similar_movies(
    data: Dataset,
    query_df: DataFrame,
    n: int = DEFAULT_TOP_N,
    n_factors: int = N_FACTORS,
) -> DataFrame:
    """Return each model's ``n`` nearest movies, with titles, per ``movie_id`` in ``query_df``.

    All movies are candidates, but neighbors are computed only for the query movies. If a model has
    no results for a movie, it produces a single row with rank 0 and nulls.
    """
    ids_df = materialize(
        query_df.select(col("movie_id").cast("bigint")).dropna().distinct()
    )
    fit_fns = {
        "item_cf": lambda: ItemNeighbors.fit(data.matrix, targets=ids_df),
        "svd": lambda: FactorModel.fit(data.matrix, n_factors),
        "content": lambda: ContentModel.fit(data.movies),
    }
    searches = (
        lambda fit=fit: materialize(fit().similar_movies(n, ids_df))
        for fit in fit_fns.values()
    )
    neighbors_df = stack("model", zip(fit_fns, run_concurrently(data.spark, *searches)))
    with_titles_df = with_titles(neighbors_df, data.movies, key="similar_movie_id")
    return (
        ids_df.withColumn("model", explode(lit(list(fit_fns))))
        .join(with_titles_df, ["movie_id", "model"], "left")
        .fillna({"rank": 0})
        .select("movie_id", "model", "rank", "similar_movie_id", "title", "similarity")
    )


def _build_responses(
    hybrid: Hybrid, titles_df: DataFrame, requests_df: DataFrame
) -> DataFrame:
    """Build ``ANSWERS`` rows, with one ``explain`` call for both list and pair requests."""
    recs_df = hybrid.serve(requests_df.where(col("kind") == "list"))
    pairs_df = requests_df.where(col("kind") == "pair").select(
        "kind", "request_id", *PAIR_KEYS
    )
    entries_df = recs_df.withColumn("kind", lit("list")).unionByName(
        pairs_df, allowMissingColumns=True
    )
    pair_status = when(col("error").isNull(), "ok").otherwise("not_found")
    status = coalesce("status", pair_status)
    return with_titles(hybrid.explain(materialize(entries_df)), titles_df).select(
        "kind",
        "request_id",
        zeroifnull("rank").alias("rank"),
        *PAIR_KEYS,
        status.alias("status"),
        when(status == "ok", col("title")).alias("title"),
        F.round("score", 4).alias("predicted_score"),
        "cf_score",
        "mf_score",
        "cb_score",
    )


def _recommend_for_new_users(
    data: Dataset, content: ContentModel, n: int
) -> dict[str, DataFrame]:
    """Return fallback recommendations, keyed by source, for users not in the rating matrix."""
    warm_users_df = data.matrix.users.select("user_id")
    ratings_df = materialize(
        data.first_ratings.join(warm_users_df, "user_id", "left_anti")
    )
    content_df = materialize(
        content.recommend(ratings_df, n).where(col("score") > LOWEST_SCORE)
    )
    users_df = (
        data.table("viewers").select("user_id").union(ratings_df.select("user_id"))
    )
    unserved_df = materialize(
        users_df.subtract(warm_users_df.union(content_df.select("user_id")))
    )
    popularity = build_popularity_ranking(data.first_ratings, data.movies)
    return {
        "content": content_df,
        "popular": recommend_popular(popularity, unserved_df, ratings_df, n),
    }
