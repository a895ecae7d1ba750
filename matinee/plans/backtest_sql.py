"""DuckDB reference query for the cold-start evaluation, computed by brute force over all pairs."""

from matinee.plans.content_sql import GENRE_VECTORS_CTE
from matinee.plans.dataset_sql import PREPARED_RATINGS_CTE
from matinee.plans.monitoring_sql import ranking_metrics_cte

# Each (fold, user) pair is evaluated as a separate user, with a composite key as its list id.
COLD_START_EVALUATION = f"""
WITH {PREPARED_RATINGS_CTE}, {GENRE_VECTORS_CTE},
folds AS (
    SELECT movie_id, (('0x' || md5('movie:42:' || movie_id)[:8])::BIGINT % 5)::INT AS fold
    FROM movies
),
cold_ratings AS (
    SELECT fold, user_id AS viewer, fold || ':' || user_id AS user_id, movie_id, rating
    FROM prepared JOIN folds USING (movie_id)
),
lists AS (
    SELECT DISTINCT fold, viewer, user_id, user_id AS list_id, 10 AS k
    FROM cold_ratings WHERE rating >= 4
),
tastes AS (
    SELECT list_id, fold, term, total / sqrt(sum(total ** 2) OVER (PARTITION BY list_id)) AS liking
    FROM (
        SELECT list_id, l.fold, term, sum((rating - 3.5) * weight) AS total
        FROM lists l JOIN prepared p ON p.user_id = l.viewer
        JOIN vectors USING (movie_id) JOIN folds f USING (movie_id)
        WHERE rating > 3.5 AND f.fold != l.fold GROUP BY ALL
    )
),
slots AS (
    SELECT list_id, movie_id,
           row_number() OVER (
               PARTITION BY list_id
               ORDER BY round(coalesce(sum(liking * weight), 0), 9) DESC, movie_id DESC
           ) AS slot
    FROM tastes JOIN folds USING (fold) LEFT JOIN vectors USING (movie_id, term)
    GROUP BY list_id, movie_id
), {ranking_metrics_cte("lists", "cold_ratings")}
SELECT fold, n_movies, count(list_id) AS n_users_evaluated,
       count(list_id) FILTER (list_id NOT IN (SELECT list_id FROM tastes)) AS n_without_profile,
       avg(precision_at_k) AS precision_at_k, avg(recall_at_k) AS recall_at_k,
       avg(f1_at_k) AS f1_at_k, avg(ndcg_at_k) AS ndcg_at_k, avg(ap_at_k) AS map_at_k,
       least(10, n_movies) / n_movies AS random_recall
FROM (SELECT fold, count(*) AS n_movies FROM folds GROUP BY fold) LEFT JOIN measures USING (fold)
GROUP BY fold, n_movies
"""
