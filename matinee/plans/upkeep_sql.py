"""DuckDB reference queries for the catalog and ratings maintenance jobs."""

from matinee.plans.dataset_sql import FIRST_RATINGS_CTE
from matinee.sources.schemas import GENRE_FLAGS

_GENRE_TAG_EXPRS = ", ".join(
    f"CASE genre_flags.{name} WHEN 1 THEN '{name.title()}' END" for name in GENRE_FLAGS
)

REVISIONS_CTE = f"""
revisions AS (
    SELECT DISTINCT *, coalesce(nullif(concat_ws('|', {_GENRE_TAG_EXPRS}), ''), 'Unknown') AS genres,
           list_count([{_GENRE_TAG_EXPRS}])::INT AS n_genres
    FROM movie_feed
),
latest_revisions AS (
    SELECT * FROM revisions WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY revised_at DESC, revision_id DESC) = 1
)"""

GENRES_FROM_FLAGS = f"""
WITH {REVISIONS_CTE} SELECT revision_id, movie_id, genres, n_genres FROM revisions
"""

CATALOG_MERGE_FEED = f"""
WITH {REVISIONS_CTE}
SELECT movie_id, title, release_year, genres,
       CASE WHEN movie_id IN (SELECT movie_id FROM movies) THEN 'updated' ELSE 'inserted'
           END AS outcome
FROM latest_revisions
UNION ALL
SELECT *, 'kept' FROM movies ANTI JOIN latest_revisions USING (movie_id)
"""

RATINGS_MERGE_EDITS = f"""
WITH {FIRST_RATINGS_CTE},
deciding AS (
    SELECT * FROM rating_edits
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
      AND (edit_kind = 'remove' OR (edit_kind = 'set' AND rating BETWEEN 0.5 AND 5))
    QUALIFY row_number()
        OVER (PARTITION BY user_id, movie_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT user_id, movie_id, coalesce(deciding.rating, firsts.rating) AS rating,
       CASE WHEN edit_id IS NULL THEN 'kept' WHEN rating_id IS NULL THEN 'inserted' ELSE 'updated'
           END AS outcome
FROM firsts FULL JOIN deciding USING (user_id, movie_id)
WHERE edit_kind IS DISTINCT FROM 'remove'
"""
