"""Rating error and ranking quality metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    least,
    lit,
    log2,
    sequence,
    size,
    sqrt,
    transform,
    when,
)

from matinee.functions.numeric import ratio_or_zero
from matinee.functions.vectors import total

# Maps each per-user ranking metric to the name of its mean over users.
MEAN_METRIC_NAMES = {
    "precision_at_k": "precision_at_k",
    "recall_at_k": "recall_at_k",
    "f1_at_k": "f1_at_k",
    "ndcg_at_k": "ndcg_at_k",
    "ap_at_k": "map_at_k",
}


def error_metrics(
    prediction_col: str = "predicted", label_col: str = "rating"
) -> list[Column]:
    """Return ``rmse``, ``mae`` and ``n_evaluated`` aggregates, skipping rows with a null input."""
    error = col(prediction_col) - col(label_col)
    return [
        sqrt(avg(error * error)).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        count(error).alias("n_evaluated"),
    ]


def discounted_cumulative_gain(ranks: Column) -> Column:
    """Compute the DCG of hits at the given 1-based ranks."""
    return total(transform(ranks, lambda rank: 1 / log2(rank + 1)))


def ideal_dcg(n_hits: Column) -> Column:
    """Compute the DCG of a ranking whose top ``n_hits`` positions are all hits."""
    return when(
        n_hits > 0, discounted_cumulative_gain(sequence(lit(1), n_hits))
    ).otherwise(0.0)


def ranking_metrics(
    hit_ranks: Column, n_relevant: Column, k: Column
) -> dict[str, Column]:
    """Compute the metrics of one ranked list at cutoff ``k`` from its ascending hit ranks.

    Precision divides by ``k`` even if the list is shorter. A zero denominator yields 0.
    """
    hits = F.filter(hit_ranks, lambda rank: rank <= k)
    n_hits = size(hits).cast("bigint")
    max_hits = least(n_relevant, k)
    precisions = transform(hits, lambda rank, i: (i + 1) / rank)
    return {
        "n_hits": n_hits,
        "precision_at_k": ratio_or_zero(n_hits, k),
        "recall_at_k": ratio_or_zero(n_hits, n_relevant),
        "f1_at_k": ratio_or_zero(2 * n_hits, k + n_relevant),
        "ndcg_at_k": ratio_or_zero(
            discounted_cumulative_gain(hits), ideal_dcg(max_hits)
        ),
        "ap_at_k": ratio_or_zero(total(precisions), max_hits),
    }


def mean_ranking_metrics() -> list[Column]:
    """Return aggregates for the mean of each ranking metric, plus ``n_users_evaluated``."""
    means = [avg(metric).alias(name) for metric, name in MEAN_METRIC_NAMES.items()]
    return [*means, count("precision_at_k").alias("n_users_evaluated")]
