"""Cluster users by genre profile with MLlib's k-means."""

import logging
import math
from itertools import count

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    avg,
    col,
    collect_set,
    expr,
    inline,
    least,
    lit,
    sqrt,
    when,
)

from matinee.functions.numeric import EPSILON, TIE_SCALE, snap_to_zero, score_sort_key
from matinee.functions.vectors import sparse_vector
from matinee.models.content import ContentModel, index_terms, explode_vectors
from matinee.operators.joins import attach
from matinee.operators.splitting import SEED
from matinee.operators.staging import Staged, materialize, stage

logger = logging.getLogger(__name__)

N_CLUSTERS = 12
MIN_SETTLED, MAX_SPREAD = 0.95, 0.75

# With fewer users, inertia is too unreliable a measure of cluster quality to enforce a limit on.
_MIN_USERS = 100


def cluster_user_profiles(
    model: ContentModel,
    profiles: DataFrame,
    n_clusters: int = N_CLUSTERS,
    min_settled: float = MIN_SETTLED,
    max_spread: float = MAX_SPREAD,
    first_iterations: int = 20,
    seed: int = SEED,
) -> DataFrame:
    """Return each user's ``cluster_id`` and ``distance`` from that cluster's centroid.

    At least the fraction ``min_settled`` of users must be assigned to their nearest centroid, and
    the inertia (sum of squared distances) must be at most ``max_spread`` times that of a single
    cluster. K-means restarts with twice the iterations until both checks pass. If the inertia stops
    improving, the profiles have no such clustering and ``ValueError`` is raised.
    """
    users = stage(profiles)
    single_cluster = _compute_centroid_distances(
        users.frame.withColumn("cluster_id", lit(0))
    )
    if users.n_rows < 2 or n_clusters < 2:
        return single_cluster.frame.drop("is_settled")
    features = materialize(_to_feature_vectors(model, users.frame))
    max_inertia = (
        max_spread * single_cluster.totals["spread"]
        if users.n_rows >= _MIN_USERS
        else math.inf
    )
    best_inertia = math.inf
    for attempt in count():
        k_means = KMeans(
            k=n_clusters, seed=seed + attempt, maxIter=first_iterations << attempt
        )
        clusters = _compute_centroid_distances(
            _assign_clusters(k_means.setTol(0.0), features).join(users.frame, "user_id")
        )
        converged_fraction = clusters.totals["settled"]
        inertia = clusters.totals["spread"]
        logger.info(
            "%.1f%% of the users are settled, at a spread of %g",
            100 * converged_fraction,
            inertia,
        )
        if converged_fraction < min(min_settled, 1):
            continue
        if inertia <= max_inertia + EPSILON:
            return clusters.frame.drop("is_settled")
        if inertia > best_inertia - EPSILON:
            raise ValueError(
                f"{n_clusters} clusters don't bring the spread down to {max_spread}."
            )
        best_inertia = inertia


def _to_feature_vectors(model: ContentModel, profiles: DataFrame) -> DataFrame:
    """Convert profiles to MLlib sparse vectors, rounded so equal profiles are bitwise identical."""
    weight = score_sort_key(col("weight")) / TIE_SCALE
    return (
        attach(
            explode_vectors(profiles, "user_id"), index_terms(model.vocabulary), "term"
        )
        .groupBy("user_id")
        .agg(
            sparse_vector(model.vocabulary.n_rows, col("term_idx"), weight).alias(
                "features"
            )
        )
    )


def _assign_clusters(k_means: KMeans, features: DataFrame) -> DataFrame:
    """Fit k-means and return each user's ``cluster_id``, renumbered to skip empty clusters."""
    predicted = (
        k_means.fit(features).transform(features).select("user_id", "prediction")
    )
    assigned = stage(predicted, used=collect_set("prediction"))
    renumbered = (
        array_position(lit(sorted(assigned.totals["used"])), col("prediction")) - 1
    )
    return assigned.frame.select("user_id", renumbered.cast("int").alias("cluster_id"))


def _compute_centroid_distances(members: DataFrame) -> Staged:
    """Compute each user's ``distance`` to their centroid, and whether that centroid is nearest.

    A squared distance is the sum of both squared norms minus twice the dot product. Profiles must
    have unit norm and non-negative weights.
    """
    entries = members.select(
        "user_id", "cluster_id", inline(arrays_zip("terms", "weights"))
    )
    sums = entries.groupBy("cluster_id", "terms").agg(F.sum("weights").alias("sum"))
    centroids = stage(
        attach(sums, members.groupBy("cluster_id").count(), "cluster_id").select(
            col("cluster_id").alias("center_id"), "terms", expr("sum / count AS center")
        )
    )
    squared_norms = stage(
        centroids.frame.groupBy("center_id").agg(
            F.sum(col("center") ** 2).alias("length")
        ),
        shortest=F.min("length"),
    )
    dot_products = (
        attach(entries, centroids, "terms")
        .groupBy("user_id", "cluster_id", "center_id")
        .agg(F.sum(col("weights") * col("center")).alias("dot"))
    )
    sq_dist = snap_to_zero(1 + col("length") - 2 * col("dot"), below=1e-13)
    assigned_sq_dist = F.max(when(col("center_id") == col("cluster_id"), sq_dist))
    # A centroid that shares no term with the user has no row here.
    min_sq_dist = least(
        F.min(sq_dist), lit(1 + (squared_norms.totals["shortest"] or 0.0))
    )
    return stage(
        attach(dot_products, squared_norms, "center_id")
        .groupBy("user_id", "cluster_id")
        .agg(
            sqrt(F.abs(assigned_sq_dist)).alias("distance"),
            (assigned_sq_dist <= min_sq_dist + EPSILON).alias("is_settled"),
        ),
        settled=avg(col("is_settled").cast("int")),
        spread=F.sum(col("distance") ** 2),
    )
