"""Training and inference jobs for the latent factor models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matinee.concurrency import run_concurrently
from matinee.functions.numeric import snap_to_zero
from matinee.functions.vectors import norm
from matinee.models import DEFAULT_TOP_N, N_FACTORS, als
from matinee.models.biases import SHRINKAGE, BiasModel
from matinee.models.factors import FactorModel, decompose
from matinee.operators.catalog import with_titles
from matinee.operators.matrix import RatingMatrix
from matinee.operators.nearest import find_nearest_vectors
from matinee.operators.staging import materialize
from matinee.plans.dataset import Dataset, stack
from matinee.plans.experiment import Experiment
from matinee.sources.store import Store
from matinee.sources.tables import read_table


def svd_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_factors: int = N_FACTORS,
) -> DataFrame:
    """Fit and save the factor model, and report how much of the matrix each factor explains.

    The previous model is replaced only after the new one is reloaded and its fingerprint verified.
    """
    matrix = Dataset(spark, data_dir).matrix
    fitted = FactorModel.fit(matrix, n_factors)
    with Store.for_job(spark, output_dir, "svd_fit").commit() as commit:
        commit.replace(fitted.tables() | matrix.tables())
        saved = FactorModel.load(commit)
        if len(set(run_concurrently(spark, saved.fingerprint, fitted.fingerprint))) > 1:
            raise RuntimeError("The saved factor model differs from the fitted one.")
    return saved.spectrum()


def svd_predict(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    n_factors: int | None = None,
) -> DataFrame:
    """Score each requested pair with the saved factor model, fitting one first if none exists."""
    data = Dataset(spark, data_dir)
    store = Store.for_job(spark, model_dir, "svd_predict")
    return data.answer_pairs(FactorModel.load(get_or_fit_model(data, store, n_factors)))


def svd_recommend(
    spark: SparkSession,
    data_dir: str,
    n: int = DEFAULT_TOP_N,
    n_factors: int = N_FACTORS,
    exclude_seen: bool = True,
) -> DataFrame:
    """Return each user's top ``n`` unseen movies from the factor model, with titles.

    Already rated movies are used only to pad short lists, and have a null score.
    """
    data = Dataset(spark, data_dir)
    model = FactorModel.fit(data.matrix, n_factors)
    recs = model.recommend(data.matrix.histories, n, exclude_seen, pad_with_seen=True)
    recs_with_counts = recs.join(
        data.matrix.users.select("user_id", "n_rated"), "user_id"
    )
    return with_titles(materialize(recs_with_counts), data.movies).select(
        "user_id", "rank", "movie_id", "title", "score", "n_rated"
    )


def svd_recommend_approx(
    spark: SparkSession,
    data_dir: str,
    n: int = DEFAULT_TOP_N,
    n_factors: int = N_FACTORS,
    recall: float = 0.97,
) -> DataFrame:
    """Return each user's approximate top ``n`` movies, scoring only part of the catalog."""
    matrix = Dataset(spark, data_dir).matrix
    model, histories = run_concurrently(
        spark,
        lambda: FactorModel.fit(matrix, n_factors),
        lambda: materialize(matrix.histories),
    )
    return model.recommend_approximately(histories, n, recall)


def svd_similar_movies(
    spark: SparkSession,
    data_dir: str,
    n: int = DEFAULT_TOP_N,
    n_factors: int = N_FACTORS,
) -> DataFrame:
    """Find each movie's nearest neighbors in the latent factor space."""
    _, movie_factors = decompose(Dataset(spark, data_dir).matrix, n_factors)
    return find_nearest_vectors(
        movie_factors.frame, "movie_id", "factors", "similar_movie_id", n
    )


def svd_user_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_factors: int = N_FACTORS,
) -> DataFrame:
    """Export every user's factor vector, sorted by user id for downstream lookups."""
    user_factors = FactorModel.fit(Dataset(spark, data_dir).matrix, n_factors).users
    factor_norm = snap_to_zero(norm("factors"), below=1e-6)
    embeddings = user_factors.orderBy("user_id").withColumn("factor_norm", factor_norm)
    store = Store.for_job(spark, output_dir, "svd_user_embeddings")
    return store.publish({"user_embeddings": embeddings}).latest("user_embeddings")


def user_factor_projection(
    spark: SparkSession, data_dir: str, n_factors: int = N_FACTORS
) -> DataFrame:
    """Project user factors onto two principal components, labeled with each user's mean rating."""
    return FactorModel.fit(Dataset(spark, data_dir).matrix, n_factors).user_projection()


def svd_fold_in_sparse_users(
    spark: SparkSession,
    data_dir: str,
    n: int = DEFAULT_TOP_N,
    n_factors: int = N_FACTORS,
) -> DataFrame:
    """Recommend to users with too few ratings for training, using fold-in instead of refitting."""
    data = Dataset(spark, data_dir)
    new_ratings = data.first_ratings.join(data.matrix.users, "user_id", "left_anti")
    model, fold_in_matrix = run_concurrently(
        spark,
        lambda: FactorModel.fit(data.matrix, n_factors),
        lambda: RatingMatrix(new_ratings),
    )
    return model.fold_in(fold_in_matrix).recommend(fold_in_matrix.histories, n)


def stored_factor_neighbors(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Find each item's nearest neighbors in a table of externally computed embeddings."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_vectors(embeddings, "vec_id", "embedding", "neighbor_id", n)


def rating_bias_fit(
    spark: SparkSession, data_dir: str, shrinkage: float = SHRINKAGE
) -> DataFrame:
    """Compute mean ratings per user and per movie, each adjusted for the other's biases."""
    model = BiasModel.fit(Dataset(spark, data_dir).matrix, shrinkage)
    columns = "entity_id", "n_ratings", "offset"
    biases = [
        ("user", model.users.toDF(*columns)),
        ("movie", model.movies.frame.toDF(*columns)),
    ]
    adjusted_mean = model.global_mean + col("offset")
    return (
        stack("kind", biases).withColumn("adjusted_mean", adjusted_mean).drop("offset")
    )


def observed_factor_predict(
    spark: SparkSession,
    data_dir: str,
    n_factors: int = als.ON_RATINGS.n_factors,
    regularization: float = als.ON_RATINGS.regularization,
    n_iterations: int = als.ON_RATINGS.n_iterations,
) -> DataFrame:
    """Predict test ratings with explicit-feedback ALS, without imputing the mean for missing ones.

    Each of the ``n_iterations`` solves for all user factors and then for all movie factors.
    """
    experiment = Experiment(Dataset(spark, data_dir))
    config = als.AlsConfig(n_factors, regularization, n_iterations)
    return als.predict_explicit(experiment.matrix, experiment.test, config)


def implicit_factor_recommend(
    spark: SparkSession,
    data_dir: str,
    n: int = DEFAULT_TOP_N,
    n_factors: int = als.ON_ACTIVITY.n_factors,
    regularization: float = als.ON_ACTIVITY.regularization,
    n_iterations: int = als.ON_ACTIVITY.n_iterations,
    confidence: float = als.ON_ACTIVITY.confidence,
) -> DataFrame:
    """Fit implicit-feedback ALS on the training split and return each user's top ``n`` movies.

    Each of the ``n_iterations`` solves for all user factors and then for all movie factors.
    """
    config = als.AlsConfig(n_factors, regularization, n_iterations, confidence)
    return als.recommend_implicit(
        Experiment(Dataset(spark, data_dir)).matrix, n, config
    )


def get_or_fit_model(
    data: Dataset, store: Store, n_factors: int | None = None
) -> Store:
    """Return a snapshot of the store, first fitting and saving a factor model if it has none.

    If ``n_factors`` is given, the saved model must have been fitted with that value.
    """
    if not FactorModel.is_saved(store):
        model = FactorModel.fit(
            data.matrix, N_FACTORS if n_factors is None else n_factors
        )
        store.publish(model.tables() | data.matrix.tables())
    snapshot = store.snapshot()
    FactorModel.require_factors(snapshot, n_factors)
    return snapshot
