"""DuckDB reference queries for the nearest-neighbour jobs, using brute force over all pairs."""

from matinee.plans.dataset_sql import PREPARED_RATINGS_CTE

_CENTERED_RATING_EXPR = (
    "CASE WHEN abs(rating - mean) < 1e-9 THEN 0 ELSE rating - mean END"
)

_REQUESTED_PAIRS_SQL = """(
    SELECT DISTINCT user_id, movie_id FROM pair_requests
    WHERE user_id IN (SELECT user_id FROM prepared) AND movie_id IN (SELECT movie_id FROM prepared)
)"""


def _unrated_pairs_sql(users_table: str) -> str:
    return f"""(
    FROM (SELECT DISTINCT user_id FROM prepared SEMI JOIN {users_table} u USING (user_id)),
         (SELECT DISTINCT movie_id FROM prepared)
    EXCEPT SELECT user_id, movie_id FROM prepared
)"""


def similarities(ratings_table: str, id_col: str, centered: bool) -> str:
    """Build the ``means``, ``cells`` and ``sims`` CTEs.

    ``sims(a, b)`` holds the cosine similarities between the ids in ``id_col``.
    """
    join_key = "user_id" if id_col == "movie_id" else "movie_id"
    return f"""
means AS (SELECT user_id, avg(rating) AS mean FROM {ratings_table} GROUP BY user_id),
cells AS (
    SELECT *, {_CENTERED_RATING_EXPR if centered else "rating"} AS value,
           sqrt(sum(value * value) OVER (PARTITION BY {id_col})) AS norm
    FROM {ratings_table} JOIN means USING (user_id)
),
sims AS (
    SELECT x.{id_col} AS a, y.{id_col} AS b, count(*) AS n_common,
           coalesce(sum(x.value * y.value) / nullif(max(x.norm * y.norm), 0), 0) AS similarity
    FROM cells x JOIN cells y USING ({join_key}) GROUP BY ALL
)"""


def predictions(
    pairs_table: str, id_col: str, centered: bool, vote: str, k: int = 20
) -> str:
    """Build the ``predictions`` CTE for the user-movie pairs in ``pairs_table``.

    Each prediction uses the similarity-weighted mean of column ``vote`` over the top ``k``
    neighbours.
    """
    join_key = "user_id" if id_col == "movie_id" else "movie_id"
    baseline, fallback = ("mean", "coalesce(mean, 0)") if centered else ("0", "3")
    return f"""
votes AS (
    SELECT p.user_id, p.movie_id, similarity, c.{vote} AS vote
    FROM {pairs_table} p JOIN cells c USING ({join_key})
    JOIN sims ON a = p.{id_col} AND b = c.{id_col} AND a <> b
    QUALIFY row_number() OVER (
        PARTITION BY p.user_id, p.movie_id ORDER BY round(abs(similarity), 9) DESC, b DESC
    ) <= {k}
),
sums AS (
    SELECT user_id, movie_id, sum(similarity * vote) AS weighted, sum(abs(similarity)) AS strength
    FROM votes GROUP BY ALL
),
predictions AS (
    SELECT p.*, CASE WHEN strength >= 1e-9 THEN least(greatest({baseline} + weighted / strength, 1), 5)
                     ELSE {fallback} END AS predicted
    FROM {pairs_table} p LEFT JOIN sums USING (user_id, movie_id) LEFT JOIN means USING (user_id)
)"""


def _item_similarity_sql(centered: bool) -> str:
    return f"""
WITH {PREPARED_RATINGS_CTE}, {similarities("prepared", "movie_id", centered)}
SELECT a AS movie_a, b AS movie_b, similarity, n_common FROM sims
WHERE a < b AND abs(similarity) >= 1e-9
"""


def _predict_requests_sql(id_col: str, centered: bool, vote: str) -> str:
    return f"""
WITH {PREPARED_RATINGS_CTE}, {similarities("prepared", id_col, centered)},
{predictions(_REQUESTED_PAIRS_SQL, id_col, centered, vote)}
SELECT pair_id, user_id, movie_id, predicted
FROM (SELECT DISTINCT * FROM pair_requests) LEFT JOIN predictions USING (user_id, movie_id)
"""


def _lists(users_table: str, id_col: str, centered: bool, vote: str) -> str:
    return f"""
WITH {PREPARED_RATINGS_CTE}, {similarities("prepared", id_col, centered)},
{predictions(_unrated_pairs_sql(users_table), id_col, centered, vote)}
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(predicted, 9) DESC, movie_id)::INT
           AS rank,
       movie_id, predicted AS score
FROM predictions QUALIFY rank <= 10
"""


ITEM_SIMILARITY_CENTERED = _item_similarity_sql(centered=True)
ITEM_SIMILARITY_RAW = _item_similarity_sql(centered=False)
ITEM_CF_PREDICT = _predict_requests_sql("movie_id", centered=True, vote="rating")
ITEM_CF_PREDICT_RAW = _predict_requests_sql("movie_id", centered=False, vote="rating")
USER_CF_PREDICT = _predict_requests_sql("user_id", centered=True, vote="value")
USER_CF_PREDICT_RAW = _predict_requests_sql("user_id", centered=False, vote="value")
ITEM_CF_RECOMMEND = _lists("prepared", "movie_id", centered=True, vote="rating")
USER_CF_RECOMMEND = _lists("rec_requests", "user_id", centered=True, vote="value")

ITEM_CF_SIMILAR_MOVIES = f"""
WITH {PREPARED_RATINGS_CTE}, {similarities("prepared", "movie_id", centered=True)},
ids AS (SELECT DISTINCT movie_id FROM prepared),
everything AS (
    SELECT x.movie_id, y.movie_id AS similar_movie_id,
           CASE WHEN abs(similarity) >= 1e-9 THEN similarity ELSE 0 END AS similarity
    FROM ids x JOIN ids y ON x.movie_id <> y.movie_id
    LEFT JOIN sims ON a = x.movie_id AND b = y.movie_id
)
SELECT movie_id,
       row_number() OVER (
           PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_movie_id DESC
       )::INT AS rank,
       similar_movie_id, similarity
FROM everything QUALIFY rank <= 10
"""

USER_CF_NEIGHBORS = f"""
WITH {PREPARED_RATINGS_CTE}, {similarities("prepared", "user_id", centered=True)}
SELECT a AS user_id,
       row_number() OVER (PARTITION BY a ORDER BY round(abs(similarity), 9) DESC, b DESC)::INT
           AS rank,
       b AS neighbor_id, similarity, n_common
FROM sims WHERE a <> b AND abs(similarity) >= 1e-9 AND a IN (SELECT user_id FROM rec_requests)
QUALIFY rank <= 20
"""
