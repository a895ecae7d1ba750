"""DuckDB reference queries for the exploration jobs."""

from matinee.plans.dataset_sql import (
    FIRST_RATINGS_CTE,
    PREPARED_RATINGS_CTE,
    TITLE_EXPR,
)

RATING_DISTRIBUTION = f"""
WITH {PREPARED_RATINGS_CTE}
SELECT rating, count(*) AS n_ratings, count(*) / sum(count(*)) OVER () AS share
FROM prepared GROUP BY rating
"""

ACTIVITY_HISTOGRAMS = f"""
WITH {PREPARED_RATINGS_CTE},
members AS (
    SELECT 'user' AS kind, count(*) AS n FROM prepared GROUP BY user_id
    UNION ALL SELECT 'movie', count(*) FROM prepared GROUP BY movie_id
),
half_units AS (
    SELECT kind, 2 * min(n) - (min(n) = max(n))::INT AS lo,
           2 * max(n) + (min(n) = max(n))::INT AS hi, unnest(range(40))::INT AS bin
    FROM members GROUP BY kind
)
SELECT h.kind, bin, (lo + bin * (hi - lo) / 40) / 2 AS bin_low,
       (lo + (bin + 1) * (hi - lo) / 40) / 2 AS bin_high, count(n) AS n_members
FROM half_units h
LEFT JOIN members m ON m.kind = h.kind AND least(40 * (2 * n - lo) // (hi - lo), 39) = bin
GROUP BY ALL
"""

TOP_GENRES = """
SELECT row_number() OVER (ORDER BY count(*) DESC, genre)::INT AS rank, genre,
       count(*) AS n_occurrences
FROM (SELECT unnest(string_split(genres, '|')) AS genre FROM movies)
GROUP BY genre QUALIFY rank <= 12
"""

MATRIX_CORNER = f"""
WITH {PREPARED_RATINGS_CTE},
first_users AS (
    SELECT user_id, row_number() OVER (ORDER BY user_id)::INT - 1 AS user_idx
    FROM prepared GROUP BY user_id QUALIFY user_idx < 40
),
first_movies AS (
    SELECT movie_id, row_number() OVER (ORDER BY movie_id)::INT - 1 AS item_idx
    FROM prepared GROUP BY movie_id QUALIFY item_idx < 60
)
SELECT user_idx, item_idx, user_id, movie_id, coalesce(rating, 0) AS rating
FROM (FROM first_users, first_movies) LEFT JOIN prepared USING (user_id, movie_id)
"""

USER_ACTIVITY_RANKING = f"""
WITH {PREPARED_RATINGS_CTE}
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
       row_number() OVER (ORDER BY count(*) DESC, user_id) AS rank
FROM prepared GROUP BY user_id
"""

MOVIE_RATING_STATS = f"""
WITH {FIRST_RATINGS_CTE}
SELECT movie_id, {TITLE_EXPR}, count(rating) AS n_ratings, avg(rating) AS mean_rating,
       count(*) FILTER (rating >= 4) AS n_liked, count(rating) < 5 AS is_sparse
FROM firsts r FULL JOIN movies m USING (movie_id) GROUP BY ALL
"""

USER_RATING_HISTORY = f"""
WITH {PREPARED_RATINGS_CTE}
SELECT r.*, {TITLE_EXPR} FROM prepared r LEFT JOIN movies m USING (movie_id)
WHERE user_id IN (SELECT user_id FROM rec_requests)
"""

GENRE_TASTE_BY_SEGMENT = f"""
WITH {PREPARED_RATINGS_CTE}
SELECT occupation, age_decade, term, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating
FROM (
    SELECT user_id, rating,
           coalesce(nullif(lower(trim(occupation, ' ')), ''), 'unknown') AS occupation,
           CASE WHEN age BETWEEN 1 AND 119 THEN age // 10 * 10 ELSE -1 END AS age_decade,
           unnest(list_distinct(string_split(lower(coalesce(genres, 'unknown')), '|'))) AS term
    FROM prepared LEFT JOIN movies USING (movie_id) LEFT JOIN viewers USING (user_id)
)
GROUP BY ALL
"""

EXPLORATION_REPORT = f"""
WITH {PREPARED_RATINGS_CTE}
SELECT (SELECT count(*) FROM ratings) AS ratings_loaded,
       (SELECT count(*) FROM movies) AS movies_loaded,
       (SELECT count(*) FROM viewers) AS viewers_loaded,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies,
       round(avg(rating), 3) AS avg_rating, round(stddev_samp(rating), 3) AS rating_std,
       n_ratings / nullif(n_users * n_movies, 0) AS density, 1 - density AS sparsity
FROM prepared
"""
