"""DuckDB reference queries for the jobs that normalize and blend logged scores."""

from matinee.plans.dataset_sql import FIRST_SCORES_CTE, TITLE_EXPR

_NORMALIZED_SCORES_CTE = f"""{FIRST_SCORES_CTE},
scaled AS (
    SELECT *, CASE WHEN max(score) OVER own - min(score) OVER own < 1e-9 THEN 0.5
                   ELSE (score - min(score) OVER own) / (max(score) OVER own - min(score) OVER own)
              END AS normalized
    FROM scores WINDOW own AS (PARTITION BY scorer, user_id)
)"""

SCORE_MINMAX_NORMALIZE = f"WITH {_NORMALIZED_SCORES_CTE} SELECT * FROM scaled"

SCORE_FUSION_TOP_N = f"""
WITH {_NORMALIZED_SCORES_CTE},
blends AS (
    SELECT user_id, movie_id, sum(weight * normalized) AS blend
    FROM scaled JOIN (VALUES ('alder', 0.3), ('birch', 0.5), ('cedar', 0.2)) w(scorer, weight)
        USING (scorer)
    GROUP BY ALL
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(blend, 9) DESC, movie_id)::INT
           AS rank,
       movie_id, {TITLE_EXPR},
       CASE WHEN m.movie_id IS NULL THEN 'Unknown' ELSE genres END AS genres, blend
FROM blends r LEFT JOIN movies m USING (movie_id) QUALIFY rank <= 10
"""
