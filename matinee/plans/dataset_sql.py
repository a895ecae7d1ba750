"""DuckDB common table expressions for the preprocessing stages shared by most jobs."""

VALID_RATINGS_CTE = """
valid AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5
)"""

FIRST_RATINGS_CTE = f"""{VALID_RATINGS_CTE},
firsts AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rating_id) = 1
)"""

PREPARED_RATINGS_CTE = f"""{FIRST_RATINGS_CTE},
counted AS (
    SELECT user_id, movie_id, rating,
           count(*) OVER (PARTITION BY user_id) AS user_count,
           count(*) OVER (PARTITION BY movie_id) AS movie_count
    FROM firsts
    QUALIFY user_count >= 5 AND movie_count >= 5
),
prepared AS (SELECT user_id, movie_id, rating FROM counted)"""

SPLIT_CTE = f"""{PREPARED_RATINGS_CTE},
user_sizes AS (
    SELECT user_id, count(*) AS n, sum(count(*)) OVER () AS total FROM prepared GROUP BY user_id
),
user_shares AS (
    SELECT user_id, (total + 4) // 5 AS n_test, n * n_test // total AS whole,
           n * n_test % total AS remainder
    FROM user_sizes
),
quotas AS (
    SELECT user_id,
           whole + (row_number() OVER (ORDER BY remainder DESC, md5('42:' || user_id))
                    <= n_test - sum(whole) OVER ())::INT AS quota
    FROM user_shares
),
split AS (
    SELECT user_id, movie_id, rating,
           row_number() OVER (
               PARTITION BY user_id ORDER BY md5('42:' || user_id || ':' || movie_id)
           ) <= quota AS is_test
    FROM prepared JOIN quotas USING (user_id)
),
train AS (SELECT user_id, movie_id, rating FROM split WHERE NOT is_test),
test AS (SELECT user_id, movie_id, rating FROM split WHERE is_test)"""

FIRST_SCORES_CTE = """
scores AS (
    SELECT scorer, user_id, movie_id, score FROM logged_scores
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(score)
    QUALIFY row_number() OVER (PARTITION BY scorer, user_id, movie_id ORDER BY score_id) = 1
)"""

# Expects a table aliased ``r``, left-joined to the movie catalog aliased ``m``.
TITLE_EXPR = (
    "CASE WHEN m.movie_id IS NULL THEN 'Movie ' || r.movie_id ELSE m.title END AS title"
)
