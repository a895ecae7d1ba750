"""DuckDB reference SQL for the final results of the feedback and error monitoring streams."""

from matinee.plans.dataset_sql import FIRST_RATINGS_CTE, VALID_RATINGS_CTE

STREAM_LIST_FEEDBACK = f"""
WITH {VALID_RATINGS_CTE}
SELECT list_id, slot, ranker, user_id, movie_id, rating_id, rating,
       floor(epoch(rated_at - served_at))::BIGINT AS lag_seconds
FROM served_lists JOIN served_slots USING (list_id) JOIN valid USING (user_id, movie_id)
WHERE rated_at BETWEEN served_at AND served_at + INTERVAL 7 DAY
QUALIFY row_number() OVER (PARTITION BY list_id, slot ORDER BY rated_at, rating_id) = 1
"""

STREAM_ERROR_MONITOR = f"""
WITH {FIRST_RATINGS_CTE}
SELECT scorer, scored_at::DATE AS scored_date, count(*) AS n_evaluated,
       sqrt(avg((score - rating) ** 2)) AS rmse, avg(abs(score - rating)) AS mae
FROM (SELECT DISTINCT * FROM logged_scores WHERE isfinite(score))
JOIN firsts USING (user_id, movie_id) GROUP BY ALL
"""
