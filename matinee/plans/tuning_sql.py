"""DuckDB reference queries for the tuning jobs that do not use matrix factorization."""

from matinee.plans.dataset_sql import SPLIT_CTE
from matinee.plans.monitoring_sql import ranking_metrics_cte
from matinee.plans.neighbors_sql import predictions, similarities

BASELINE_RANKING_METRICS = f"""
WITH {SPLIT_CTE},
chart AS (SELECT movie_id, count(*) FILTER (NOT is_test) AS n FROM split GROUP BY movie_id),
slots AS (
    SELECT user_id AS list_id, movie_id,
           row_number() OVER (PARTITION BY user_id ORDER BY n DESC, movie_id) AS slot
    FROM (FROM (SELECT DISTINCT user_id FROM test WHERE rating >= 4), chart)
    ANTI JOIN train USING (user_id, movie_id)
),
lists AS (
    SELECT list_id, list_id AS user_id, 10 AS k, count(*) AS n_candidates,
           sum(1 / log2(slot + 1)) FILTER (slot <= 10) AS full_gain
    FROM slots GROUP BY list_id
), {ranking_metrics_cte("lists", "test")}
SELECT 'popular' AS baseline, avg(precision_at_k) AS precision_at_k,
       avg(recall_at_k) AS recall_at_k, avg(ndcg_at_k) AS ndcg_at_k, count(*) AS n_users_evaluated
FROM measures
UNION ALL
SELECT 'random', avg(expected_hits / 10), avg(expected_hits / n_relevant),
       avg(chance * full_gain / list_sum([1 / log2(i + 2) FOR i IN range(least(n_relevant, 10))])),
       count(*)
FROM (
    SELECT *, n_relevant / n_candidates AS chance, chance * least(n_candidates, 10) AS expected_hits
    FROM measures
)
"""

ITEM_CF_NEIGHBOR_SWEEP = f"WITH {SPLIT_CTE}" + "UNION ALL".join(
    f"""
SELECT * FROM (
    WITH {similarities("train", "movie_id", centered)},
    {predictions("test", "movie_id", centered, vote, k)}
    SELECT '{variant}' AS variant, {k} AS n_neighbors, sqrt(avg((predicted - rating) ** 2)) AS rmse,
           avg(abs(predicted - rating)) AS mae, count(*) AS n_evaluated
    FROM predictions
)
"""
    for variant, centered, vote in (
        ("default", True, "rating"),
        ("residual", True, "value"),
        ("raw", False, "rating"),
    )
    for k in (5, 10, 20, 40)
)
