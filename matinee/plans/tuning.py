"""Jobs that compare models and hyperparameters on a single train/test split."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    coalesce,
    col,
    count_distinct,
    explode,
    inline,
    least,
    lit,
)

from matinee.concurrency import run_concurrently
from matinee.functions.metrics import error_metrics
from matinee.models.item_neighbors import VARIANTS, ItemNeighbors
from matinee.operators.cleaning import PAIR_KEYS
from matinee.operators.evaluation import (
    DEFAULT_CUTOFF,
    coverage,
    popularity_baseline,
    popularity_bias,
    random_baseline,
    ranking_quality_by,
)
from matinee.operators.splitting import sample_pairs, sample_users
from matinee.operators.staging import materialize
from matinee.plans.dataset import Dataset, round_metrics, stack
from matinee.plans.experiment import Experiment
from matinee.sources.tables import create_small_df

MODELS = ("item_cf", "content", "svd", "hybrid")

# Percentage weights for (item CF, SVD, content): the default, each model alone, then leave-one-out.
WEIGHTINGS = (
    (30, 50, 20),
    (100, 0, 0),
    (0, 100, 0),
    (0, 0, 100),
    (50, 50, 0),
    (50, 0, 50),
    (0, 50, 50),
)


def baseline_ranking_metrics(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute ranking metrics for the popularity (most rated) and random baselines."""
    experiment = Experiment(Dataset(spark, data_dir))
    random_df = random_baseline(experiment.matrix, experiment.relevant, k)
    popular_df = popularity_baseline(experiment.matrix, experiment.relevant, k)
    return stack(
        "baseline",
        [("popular", popular_df.select(*random_df.columns)), ("random", random_df)],
    )


def model_comparison(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Compare the four recommenders by ranking metrics and catalog coverage."""
    experiment = Experiment(Dataset(spark, data_dir), k=k)
    recs_df = _recommend_with_all_models(experiment)
    metrics_df = ranking_quality_by(recs_df, experiment.relevant, "model", MODELS, k)
    # Add a placeholder row per model so that one with no recommendations reports a coverage of 0.
    models_df = create_small_df(
        spark, [{"model": name} for name in MODELS], "model string"
    )
    padded_df = recs_df.unionByName(models_df, allowMissingColumns=True)
    coverage_df = coverage(padded_df, experiment.data.movies.count(), by=["model"])
    return metrics_df.join(coverage_df.select("model", "coverage"), "model")


def model_popularity_bias(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Measure the popularity bias of the four recommenders, based on training rating counts."""
    experiment = Experiment(Dataset(spark, data_dir), k=k)
    return popularity_bias(
        _recommend_with_all_models(experiment), experiment.train, "model"
    )


def error_by_user_activity(
    spark: SparkSession, data_dir: str, bands: Sequence[int] = (5, 10, 20, 50)
) -> DataFrame:
    """Compute each model's rating error, with users bucketed by their number of training ratings.

    ``bands`` holds the lower bound of each bucket except the first, which starts at 0.
    """
    experiment = Experiment(Dataset(spark, data_dir))
    test_df = experiment.test
    matrix = experiment.matrix
    models = {"svd": experiment.factors, "item_cf": experiment.item_neighbors}
    scored_df = test_df
    for name, model in models.items():
        scored_df = scored_df.join(
            model.predict(test_df).withColumnRenamed("predicted", name), PAIR_KEYS
        )
    band = array_max(
        F.filter(lit([0, *bands]), lambda lower_bound: lower_bound <= col("n_rated"))
    )
    return (
        scored_df.join(matrix.users, "user_id")
        .withColumn("band", band)
        .withColumn("user_mean", coalesce("user_mean", lit(matrix.global_mean)))
        .unpivot(
            ["user_id", "band", "rating"], [*models, "user_mean"], "model", "predicted"
        )
        .groupBy("model", "band")
        .agg(count_distinct("user_id").alias("n_users"), *error_metrics())
        .select("model", "band", "n_users", "n_evaluated", "rmse", "mae")
    )


def rating_error_sampled(
    spark: SparkSession,
    data_dir: str,
    svd_sample: int = 5000,
    item_cf_sample: int = 2000,
) -> DataFrame:
    """Estimate the SVD and item CF models' rating error on deterministic samples of test rows."""
    experiment = Experiment(Dataset(spark, data_dir))
    sample_df = materialize(
        sample_pairs(experiment.test, max(svd_sample, item_cf_sample))
    )
    errors_by_model = [
        (name, experiment.rating_error(model, sample_df.where(col("draw_no") <= size)))
        for name, model, size in (
            ("svd", experiment.factors, svd_sample),
            ("item_cf", experiment.item_neighbors, item_cf_sample),
        )
    ]
    return round_metrics(stack("model", errors_by_model)).select(
        "model", "n_evaluated", "rmse", "mae"
    )


def ranking_metrics_sampled(
    spark: SparkSession,
    data_dir: str,
    svd_sample: int = 100,
    hybrid_sample: int = 50,
    k: int = DEFAULT_CUTOFF,
) -> DataFrame:
    """Estimate ranking metrics for the SVD and hybrid models on samples of test users.

    Both are fitted on the full training set. Sampled users with no relevant movies are excluded.
    """
    experiment = Experiment(Dataset(spark, data_dir), k=k)
    test_users_df = experiment.test.select("user_id").distinct()
    sample_df = materialize(sample_users(test_users_df, max(svd_sample, hybrid_sample)))
    hybrid = experiment.hybrid
    eval_configs = {
        "svd": (hybrid.factors, svd_sample),
        "hybrid": (hybrid, hybrid_sample),
    }
    metrics_by_model = [
        (
            name,
            experiment.ranking_quality(model, sample_df.where(col("draw_no") <= size)),
        )
        for name, (model, size) in eval_configs.items()
    ]
    return round_metrics(stack("model", metrics_by_model))


def svd_rank_sweep(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = (5, 10, 20, 50, 100)
) -> DataFrame:
    """Compare the SVD model's test error across several numbers of latent factors.

    Lower-rank models are truncations of the highest-rank model, so only that one is fitted.
    """
    experiment = Experiment(Dataset(spark, data_dir), n_factors=max(sizes))
    model = experiment.factors
    return (
        model.with_factors(experiment.test)
        .withColumn("n_factors", explode(lit(list(sizes))))
        .withColumn("predicted", model.score(col("n_factors")))
        .groupBy("n_factors", least("n_factors", lit(model.rank)).alias("factors_used"))
        .agg(*error_metrics())
    )


def item_cf_neighbor_sweep(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = (5, 10, 20, 40)
) -> DataFrame:
    """Compare the item CF model's test error across variants and neighbour counts.

    Each test row's neighbours are ranked once per similarity measure and reused for all counts.
    """
    experiment = Experiment(Dataset(spark, data_dir))

    def predict_variants(*variants: str) -> DataFrame:
        settings = [(variant, size) for variant in variants for size in sizes]
        model = ItemNeighbors.fit(experiment.matrix, variant=variants[0])
        setting_cols = [lit(list(values)) for values in zip(*settings)]
        return (
            experiment.test.join(
                model.predict_settings(experiment.test, settings), PAIR_KEYS
            )
            .select("rating", inline(arrays_zip(*setting_cols, "predictions")))
            .toDF("rating", "variant", "n_neighbors", "predicted")
        )

    centered_df, raw_df = run_concurrently(
        spark,
        lambda: predict_variants("default", "residual"),
        lambda: predict_variants("raw"),
    )
    # Union with the full grid so that every combination gets a row, even if the test set is empty.
    param_grid = [
        {"variant": variant, "n_neighbors": size}
        for variant in VARIANTS
        for size in sizes
    ]
    return (
        create_small_df(spark, param_grid, "variant string, n_neighbors int")
        .unionByName(centered_df.unionByName(raw_df), allowMissingColumns=True)
        .groupBy("variant", "n_neighbors")
        .agg(*error_metrics())
    )


def hybrid_weight_sweep(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Run an ablation over the hybrid's weights to measure each component model's contribution.

    The three models score every candidate once, and those scores are reused for all weightings.
    """
    experiment = Experiment(Dataset(spark, data_dir), k=k)
    recs_df = experiment.hybrid.recommend_each(
        experiment.tested_histories, WEIGHTINGS, k
    )
    metrics_df = ranking_quality_by(
        recs_df, experiment.relevant, "weighting", range(len(WEIGHTINGS)), k
    )
    weight_cols = [
        lit(list(weights))[col("weighting")].alias(f"{name}_percent")
        for name, weights in zip(("cf", "mf", "cb"), zip(*WEIGHTINGS))
    ]
    return metrics_df.select(*weight_cols, *metrics_df.columns[1:])


def _recommend_with_all_models(experiment: Experiment) -> DataFrame:
    """Return every user's recommendations from all four models, labelled by a ``model`` column."""
    spark, k = experiment.data.spark, experiment.k
    hybrid, histories_df = run_concurrently(
        spark,
        lambda: experiment.hybrid,
        lambda: materialize(experiment.matrix.histories),
    )
    rec_dfs = run_concurrently(
        spark,
        lambda: materialize(hybrid.neighbors.recommend(histories_df, k)),
        lambda: materialize(hybrid.content.recommend(experiment.train, k)),
        lambda: materialize(hybrid.factors.recommend(histories_df, k)),
        lambda: materialize(hybrid.recommend(histories_df, k)),
    )
    return stack("model", zip(MODELS, rec_dfs))
