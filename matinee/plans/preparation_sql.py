"""DuckDB reference queries for the preparation jobs."""

from matinee.plans.dataset_sql import (
    FIRST_RATINGS_CTE,
    PREPARED_RATINGS_CTE,
    SPLIT_CTE,
    VALID_RATINGS_CTE,
)

RATINGS_DEDUPE = f"""
WITH {FIRST_RATINGS_CTE}
SELECT user_id, movie_id, rating_id, rating, floor(epoch(rated_at))::BIGINT AS rated_epoch,
       n_submissions
FROM firsts
JOIN (SELECT user_id, movie_id, count(DISTINCT rating_id) AS n_submissions FROM valid GROUP BY ALL)
    USING (user_id, movie_id)
"""

RATINGS_SPARSE_FILTER = f"WITH {PREPARED_RATINGS_CTE} SELECT * FROM counted"

RATINGS_K_CORE = f"""
WITH RECURSIVE {FIRST_RATINGS_CTE},
peeling AS (
    SELECT user_id, movie_id, rating, 0::BIGINT AS user_count, 0::BIGINT AS movie_count,
           false AS is_final
    FROM firsts
    UNION ALL
    SELECT *, bool_and(user_count >= 5 AND movie_count >= 5) OVER () AS is_final
    FROM (
        SELECT user_id, movie_id, rating,
               count(*) OVER (PARTITION BY user_id) AS user_count,
               count(*) OVER (PARTITION BY movie_id) AS movie_count
        FROM peeling WHERE NOT is_final
    )
    QUALIFY user_count >= 5 AND movie_count >= 5
)
SELECT * EXCLUDE (is_final) FROM peeling WHERE is_final
"""

ID_INDEX_MAPS = f"""
WITH {PREPARED_RATINGS_CTE}
SELECT kind, raw_id, row_number() OVER (PARTITION BY kind ORDER BY raw_id) - 1 AS idx
FROM (
    SELECT 'user' AS kind, user_id AS raw_id FROM prepared
    UNION SELECT 'movie', movie_id FROM prepared
)
"""

RATING_MATRIX_BUILD = f"""
WITH {VALID_RATINGS_CTE},
kept AS (
    SELECT * FROM (SELECT DISTINCT * FROM valid)
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 5 AND count(*) OVER (PARTITION BY movie_id) >= 5
)
SELECT user_id, movie_id,
       dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx,
       dense_rank() OVER (ORDER BY movie_id) - 1 AS item_idx,
       sum(rating) AS cell, count(*) AS n_ratings
FROM kept GROUP BY user_id, movie_id
"""

RATINGS_MEAN_CENTERED = f"""
WITH {PREPARED_RATINGS_CTE}
SELECT *, avg(rating) OVER (PARTITION BY user_id) AS user_mean, avg(rating) OVER () AS global_mean,
       rating - user_mean AS centered
FROM prepared
"""

TRAIN_TEST_SPLIT = f"WITH {SPLIT_CTE} SELECT * FROM split"

TRAIN_MATRIX_ROWS = f"""
WITH {SPLIT_CTE}
SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS user_idx,
       (SELECT count(DISTINCT movie_id) FROM split) AS n_items,
       coalesce(list(item_idx ORDER BY item_idx) FILTER (NOT is_test), []) AS item_idxs,
       coalesce(list(rating ORDER BY item_idx) FILTER (NOT is_test), []) AS train_ratings
FROM (SELECT *, dense_rank() OVER (ORDER BY movie_id) - 1 AS item_idx FROM split)
GROUP BY user_id
"""

HOLDOUT_PAIR_SAMPLE = f"""
WITH {SPLIT_CTE}
SELECT row_number() OVER (ORDER BY md5('pair:42:' || user_id || ':' || movie_id))::INT AS draw_no, *
FROM test QUALIFY draw_no <= 5000
"""

HOLDOUT_USER_SAMPLE = f"""
WITH {SPLIT_CTE}
SELECT row_number() OVER (ORDER BY md5('user:42:' || user_id))::INT AS draw_no, user_id,
       count(*) AS n_test,
       coalesce(list(movie_id ORDER BY movie_id) FILTER (rating >= 4), []) AS relevant_movie_ids
FROM test GROUP BY user_id QUALIFY draw_no <= 100
"""
