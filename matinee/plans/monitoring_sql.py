"""DuckDB reference queries for the monitoring jobs."""

from matinee.plans.dataset_sql import FIRST_RATINGS_CTE, FIRST_SCORES_CTE

_SERVED_CTE = """
lists AS (SELECT DISTINCT * FROM served_lists),
slots AS (SELECT DISTINCT * FROM served_slots)"""


def ranking_metrics_cte(lists_table: str, ratings_table: str) -> str:
    """Build the ``measures`` CTE of ranking metrics for ``lists_table(list_id, user_id, k)``.

    The enclosing query must define a ``slots`` relation containing the list entries.
    """
    return f"""
relevant AS (SELECT user_id, movie_id FROM {ratings_table} WHERE rating >= 4),
hits AS (
    SELECT list_id, k, slot, row_number() OVER (PARTITION BY list_id, k ORDER BY slot) AS so_far
    FROM {lists_table} JOIN slots USING (list_id) JOIN relevant USING (user_id, movie_id)
    WHERE slot BETWEEN 1 AND k
),
gains AS (
    SELECT list_id, k, count(*) AS n, sum(1 / log2(slot + 1)) AS gain, sum(so_far / slot) AS area
    FROM hits GROUP BY ALL
),
measures AS (
    SELECT l.*, coalesce(liked, 0) AS n_relevant, coalesce(n, 0) AS n_hits,
           n_hits / k AS precision_at_k, coalesce(n / liked, 0) AS recall_at_k,
           CASE WHEN n > 0 THEN 2 * precision_at_k * recall_at_k / (precision_at_k + recall_at_k)
                ELSE 0 END AS f1_at_k,
           coalesce(gain / list_sum([1 / log2(i + 2) FOR i IN range(least(liked, k))]), 0)
               AS ndcg_at_k,
           coalesce(area / least(liked, k), 0) AS ap_at_k
    FROM {lists_table} l LEFT JOIN gains USING (list_id, k)
    LEFT JOIN (SELECT user_id, count(*) AS liked FROM relevant GROUP BY ALL) USING (user_id)
)"""


RATING_ERROR_BY_SCORER = f"""
WITH {FIRST_RATINGS_CTE}, {FIRST_SCORES_CTE}
SELECT scorer, count(*) AS n_scored, count(rating) AS n_evaluated,
       sqrt(avg((score - rating) ** 2)) AS rmse, avg(abs(score - rating)) AS mae
FROM scores LEFT JOIN firsts USING (user_id, movie_id) GROUP BY scorer
"""

LIST_RANKING_METRICS = f"""
WITH {FIRST_RATINGS_CTE}, {_SERVED_CTE}, cut AS (SELECT *, 10 AS k FROM lists), {ranking_metrics_cte("cut", "firsts")}
SELECT list_id, n_relevant, n_hits, precision_at_k, recall_at_k, f1_at_k, ndcg_at_k, ap_at_k
FROM measures
"""

RANKING_METRICS_BY_RANKER = f"""
WITH {FIRST_RATINGS_CTE}, {_SERVED_CTE},
newest AS (
    SELECT *, unnest([5, 10, 20]) AS k FROM lists
    QUALIFY row_number()
        OVER (PARTITION BY ranker, user_id ORDER BY served_at DESC, list_id DESC) = 1
), {ranking_metrics_cte("newest", "firsts")}
SELECT ranker, k, avg(precision_at_k) AS precision_at_k, avg(recall_at_k) AS recall_at_k,
       avg(f1_at_k) AS f1_at_k, avg(ndcg_at_k) AS ndcg_at_k, avg(ap_at_k) AS map_at_k,
       count(user_id) AS n_users_evaluated
FROM (SELECT DISTINCT ranker, k FROM newest)
LEFT JOIN (FROM measures WHERE n_relevant > 0) USING (ranker, k) GROUP BY ranker, k
"""

CATALOG_COVERAGE = f"""
WITH {_SERVED_CTE}
SELECT *, round(n_recommended / nullif(catalog_size, 0), 4) AS coverage
FROM (
    SELECT ranker, count(DISTINCT list_id) AS n_lists, count(DISTINCT s.movie_id) AS n_recommended,
           n_recommended - count(DISTINCT m.movie_id) AS n_unlisted,
           (SELECT count(*) FROM movies) AS catalog_size
    FROM lists LEFT JOIN slots s USING (list_id) LEFT JOIN movies m USING (movie_id) GROUP BY ranker
)
"""

LIST_POPULARITY_BIAS = f"""
WITH {FIRST_RATINGS_CTE}, {_SERVED_CTE},
shown AS (
    SELECT ranker, coalesce(raters, 0) AS p, (SELECT count(DISTINCT user_id) FROM firsts) AS n_users
    FROM lists JOIN slots USING (list_id)
    LEFT JOIN (SELECT movie_id, count(*) AS raters FROM firsts GROUP BY ALL) USING (movie_id)
    WHERE slot BETWEEN 1 AND 10 AND movie_id IS NOT NULL
)
SELECT ranker, count(*) AS n_slots, avg(p) AS mean_popularity,
       avg(log2((n_users + 1) / (p + 1))) AS novelty, avg((p < 5)::INT) AS sparse_share
FROM shown GROUP BY ranker
"""
