"""DuckDB reference queries for the content-based jobs, using brute-force pairwise scoring."""

from matinee.plans.dataset_sql import PREPARED_RATINGS_CTE
from matinee.plans.upkeep_sql import REVISIONS_CTE

_TERM_EXPR = "unnest(string_split(lower(coalesce(genres, 'Unknown')), '|')) AS term"


def _vectors(cte_name: str, movies_table: str) -> str:
    return f"""
{cte_name} AS (
    SELECT movie_id, term, count(*)::INT AS tf,
           tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY movie_id)) AS weight
    FROM (SELECT movie_id, {_TERM_EXPR} FROM {movies_table}) JOIN vocabulary USING (term)
    GROUP BY movie_id, term, idf
)"""


GENRE_VECTORS_CTE = f"""
vocabulary AS (
    SELECT term, count(DISTINCT movie_id) AS n_movies,
           1 + ln((1 + (SELECT count(*) FROM movies)) / (1 + n_movies)) AS idf
    FROM (SELECT movie_id, {_TERM_EXPR} FROM movies) GROUP BY term
), {_vectors("vectors", "movies")}"""


def profiles(ratings_table: str) -> str:
    """Build the ``profiles`` CTE of genre preference vectors for users in ``ratings_table``."""
    return f"""{GENRE_VECTORS_CTE},
profiles AS (
    SELECT user_id, term, total / sqrt(sum(total ** 2) OVER (PARTITION BY user_id)) AS weight
    FROM (
        SELECT user_id, term, sum((rating - 3.5) * weight) AS total
        FROM {ratings_table} JOIN vectors USING (movie_id) WHERE rating > 3.5 GROUP BY ALL
    )
)"""


def _cosines(ratings_table: str) -> str:
    return f"""{profiles(ratings_table)},
cosines AS (
    SELECT user_id, movie_id, coalesce(product, 0) AS cosine
    FROM (FROM (SELECT DISTINCT user_id FROM profiles), (SELECT movie_id FROM movies))
    LEFT JOIN (
        SELECT user_id, movie_id, sum(profiles.weight * vectors.weight) AS product
        FROM profiles JOIN vectors USING (term) GROUP BY ALL
    ) USING (user_id, movie_id)
)"""


def content_recommendations_cte(ratings_table: str, n: int) -> str:
    """Build the ``lists`` CTE of each user's top ``n`` movies, with rated movies ranked last."""
    return f"""{_cosines(ratings_table)},
lists AS (
    SELECT user_id,
           row_number() OVER (
               PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id DESC
           )::INT AS rank,
           movie_id, score
    FROM (
        SELECT user_id, movie_id, CASE WHEN rating IS NULL THEN cosine ELSE -1 END AS score
        FROM cosines LEFT JOIN {ratings_table} USING (user_id, movie_id)
    )
    QUALIFY rank <= {n}
)"""


def _similar_movies_sql(movies_table: str, vectors_table: str) -> str:
    return f"""
SELECT movie_id,
       row_number() OVER (
           PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_movie_id DESC
       )::INT AS rank,
       similar_movie_id, similarity
FROM (
    SELECT *,
           CASE WHEN movie_id = similar_movie_id THEN -1 ELSE coalesce(product, 0) END AS similarity
    FROM (SELECT x.movie_id, y.movie_id AS similar_movie_id FROM {movies_table} x, movies y)
    LEFT JOIN (
        SELECT x.movie_id, y.movie_id AS similar_movie_id, sum(x.weight * y.weight) AS product
        FROM {vectors_table} x JOIN vectors y USING (term) GROUP BY ALL
    ) USING (movie_id, similar_movie_id)
)
QUALIFY rank <= 10
"""


GENRE_VOCABULARY = f"""
WITH {GENRE_VECTORS_CTE}
SELECT term, row_number() OVER (ORDER BY term)::INT - 1 AS term_idx, n_movies, idf FROM vocabulary
"""

GENRE_TFIDF_PROFILES = f"WITH {GENRE_VECTORS_CTE} SELECT * FROM vectors"

USER_TASTE_PROFILES = (
    f"WITH {PREPARED_RATINGS_CTE}, {profiles('prepared')} SELECT * FROM profiles"
)

CONTENT_RECOMMEND = f"WITH {PREPARED_RATINGS_CTE}, {content_recommendations_cte('prepared', 10)} SELECT * FROM lists"

CONTENT_SIMILAR_MOVIES = (
    f"WITH {GENRE_VECTORS_CTE} {_similar_movies_sql('movies', 'vectors')}"
)

COLD_START_AUDIENCE = f"""
WITH {PREPARED_RATINGS_CTE}, {_cosines("prepared")}
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY round(cosine, 9) DESC, user_id)::INT
           AS rank,
       user_id, cosine AS score
FROM cosines ANTI JOIN prepared USING (movie_id) ANTI JOIN valid USING (user_id, movie_id)
QUALIFY rank <= 10
"""

NEW_RELEASE_SIMILAR_MOVIES = f"""
WITH {GENRE_VECTORS_CTE}, {REVISIONS_CTE},
releases AS (SELECT * FROM latest_revisions ANTI JOIN movies USING (movie_id)),
{_vectors("release_vectors", "releases")}
{_similar_movies_sql("releases", "release_vectors")}
"""
