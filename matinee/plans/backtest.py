"""Offline evaluation under production conditions: temporal backtests and item cold start."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, trunc

from matinee.concurrency import run_concurrently
from matinee.functions.metrics import MEAN_METRIC_NAMES, error_metrics
from matinee.models import N_FACTORS, N_NEIGHBORS, Predictor
from matinee.models.content import ContentModel
from matinee.models.factors import FactorModel
from matinee.models.item_neighbors import ItemNeighbors
from matinee.operators.cleaning import PAIR_KEYS, drop_sparse, first_ratings
from matinee.operators.evaluation import (
    DEFAULT_CUTOFF,
    ranking_quality,
    get_relevant_pairs,
)
from matinee.operators.joins import attach
from matinee.operators.matrix import RatingMatrix
from matinee.operators.splitting import SEED, assign_movie_fold
from matinee.operators.staging import materialize, stage
from matinee.plans.dataset import Dataset, round_metrics
from matinee.sources.store import Store
from matinee.sources.tables import create_small_df

PERIODS = ("week", "month", "quarter", "year")
MODELS = ("svd", "item_cf")

_TRIALS_AT_ONCE = 5
_REPORT = (
    "period_start date, model string, n_train bigint, n_ratings bigint, n_evaluated bigint, "
    "rmse double, mae double"
)
_FOLD_REPORT = (
    "fold int, n_movies bigint, n_users_evaluated bigint, n_without_profile bigint, "
    + ", ".join(
        f"{name} double" for name in [*MEAN_METRIC_NAMES.values(), "random_recall"]
    )
)


def refit_backtest(
    spark: SparkSession,
    data_dir: str,
    period: str = "quarter",
    n_factors: int = N_FACTORS,
    n_neighbors: int = N_NEIGHBORS,
) -> DataFrame:
    """Refit at the start of every calendar period, and measure the error on that period's ratings.

    A random split leaks future data into training and hides cold start. Here each refit, including
    its sparsity filter, uses only earlier ratings. ``n_evaluated`` counts how many of the period's
    ``n_ratings`` have both a user and a movie known to the model. First ratings with no timestamp
    are dropped. ``period`` is ``week``, ``month``, ``quarter`` or ``year``, in UTC.
    """
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}, not {period!r}.")
    start_col = trunc(min_by("rated_at", "rating_id").cast("date"), period).alias(
        "period_start"
    )
    first_ratings_df = first_ratings(Dataset(spark, data_dir).ratings, start_col)
    dated_df = materialize(
        first_ratings_df.dropna(subset="period_start"), columnar=True
    )
    trials = [
        partial(
            _backtest_period, dated_df, period_start, n_ratings, n_factors, n_neighbors
        )
        for period_start, n_ratings in sorted(
            dated_df.groupBy("period_start").count().collect()
        )
    ]
    rows = [row for report in _run_trials(spark, trials) for row in report]
    return round_metrics(create_small_df(spark, rows, _REPORT))


def cold_start_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_folds: int = 5,
    k: int = DEFAULT_CUTOFF,
    seed: int = SEED,
) -> DataFrame:
    """Cross-validate the content model on cold start, treating each fold of movies as unrated.

    User profiles are built without the held-out fold's ratings, and each user who liked one of its
    movies is recommended the ``k`` closest movies in the fold. Users left without a profile score
    zero. ``random_recall`` is the expected recall of a random baseline. The rounded metrics are
    also written to ``metrics.json``.
    """
    data = Dataset(spark, data_dir)
    fold = assign_movie_fold(n_folds, seed)
    ratings, model = run_concurrently(
        spark, lambda: materialize(data.prepared), lambda: ContentModel.fit(data.movies)
    )
    fold_sizes = sorted(model.movies.frame.groupBy(fold).count().collect())
    trials = [
        partial(_evaluate_cold_start, model, ratings, fold == fold_id, k)
        for fold_id, _ in fold_sizes
    ]
    rows = [
        {"fold": fold_id, "n_movies": n_movies, "random_recall": min(k / n_movies, 1.0)}
        | metrics
        for (fold_id, n_movies), metrics in zip(fold_sizes, _run_trials(spark, trials))
    ]
    report_df = create_small_df(spark, rows, _FOLD_REPORT)
    store = Store.for_job(spark, output_dir, "cold_start_evaluation")
    store.publish(
        {"metrics.json": round_metrics(report_df), "quarantine": data.quarantine}
    )
    return report_df


def _run_trials(spark: SparkSession, trials: Sequence[Callable]) -> list:
    """Run independent trials in small concurrent batches and return their results."""
    return [
        result
        for batch in batched(trials, _TRIALS_AT_ONCE)
        for result in run_concurrently(spark, *batch)
    ]


def _evaluate_cold_start(
    model: ContentModel, ratings: DataFrame, is_cold: Column, k: int
) -> dict:
    """Return mean ranking metrics for cold movies, with profiles built from all other movies."""
    cold_movies = model.movies.holding(model.movies.frame.where(is_cold))
    liked_df = get_relevant_pairs(ratings.where(is_cold))
    relevant_df = materialize(attach(liked_df, cold_movies, "movie_id", "left_semi"))
    profiles = stage(
        model.profiles(
            ratings.where(~is_cold).join(relevant_df, "user_id", "left_semi")
        )
    )
    recs_df = replace(model, movies=cold_movies).closest(profiles, "user_id", k)
    metrics = ranking_quality(recs_df, relevant_df, k).first().asDict()
    return metrics | {
        "n_without_profile": metrics["n_users_evaluated"] - profiles.n_rows
    }


def _backtest_period(
    dated: DataFrame, start: date, n_ratings: int, n_factors: int, n_neighbors: int
) -> list[dict]:
    """Return one report row per model for the period beginning at ``start``."""
    matrix = RatingMatrix(drop_sparse(dated.where(col("period_start") < start)))
    test_df = dated.where(col("period_start") == start)

    def evaluate(model: Predictor) -> dict:
        return (
            test_df.join(model.predict(test_df), PAIR_KEYS)
            .agg(*error_metrics())
            .first()
            .asDict()
        )

    model_metrics = [{"n_evaluated": 0}] * len(MODELS)
    if matrix.n_cells:
        model_metrics = run_concurrently(
            matrix.spark,
            lambda: evaluate(FactorModel.fit(matrix, n_factors)),
            lambda: evaluate(ItemNeighbors.fit(matrix, n_neighbors, targets=test_df)),
        )
    counts = {"period_start": start, "n_train": matrix.n_cells, "n_ratings": n_ratings}
    return [
        counts | metrics | {"model": model}
        for model, metrics in zip(MODELS, model_metrics)
    ]
