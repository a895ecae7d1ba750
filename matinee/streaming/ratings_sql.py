"""DuckDB reference SQL for the rating streams' results after all input has been processed."""

from matinee.plans.dataset_sql import FIRST_RATINGS_CTE, VALID_RATINGS_CTE

STREAM_RATINGS_INGEST = f"""
WITH {VALID_RATINGS_CTE}
SELECT DISTINCT rating_id, user_id, movie_id, rating, rated_at::DATE AS rated_date FROM valid
"""

STREAM_MOVIE_STATS = f"""
WITH {FIRST_RATINGS_CTE}
SELECT movie_id, n_submissions, count(*) AS n_raters, avg(rating) AS mean_rating,
       count(*) < 5 AS is_sparse
FROM firsts
JOIN (SELECT movie_id, count(DISTINCT rating_id) AS n_submissions FROM valid GROUP BY ALL)
    USING (movie_id)
GROUP BY ALL
"""

STREAM_WEEKLY_TOP_MOVIES = f"""
WITH {VALID_RATINGS_CTE}
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY n_fans DESC, movie_id)::INT AS rank,
       movie_id, n_fans
FROM (
    SELECT date_trunc('week', rated_at)::DATE AS week_start, movie_id,
           count(DISTINCT user_id) AS n_fans
    FROM valid WHERE rating >= 4 AND rated_at IS NOT NULL GROUP BY ALL
)
QUALIFY rank <= 10
"""

STREAM_USER_ELIGIBILITY = f"""
WITH {VALID_RATINGS_CTE}
SELECT user_id, min(seconds) AS first_epoch, list(seconds ORDER BY seconds)[5] AS eligible_epoch
FROM (
    SELECT user_id, floor(epoch(min(rated_at)))::BIGINT AS seconds
    FROM valid WHERE rated_at IS NOT NULL GROUP BY user_id, movie_id
)
GROUP BY user_id HAVING count(*) >= 5
"""
