"""DuckDB reference queries for the training jobs that do not use matrix factorization."""

from matinee.plans.content_sql import content_recommendations_cte
from matinee.plans.dataset_sql import SPLIT_CTE, TITLE_EXPR
from matinee.plans.neighbors_sql import predictions, similarities


def _test_error_sql(id_col: str, vote: str) -> str:
    return f"""
WITH {SPLIT_CTE}, {similarities("train", id_col, centered=True)},
{predictions("test", id_col, centered=True, vote=vote)}
SELECT round(sqrt(avg((predicted - rating) ** 2)), 4) AS rmse,
       round(avg(abs(predicted - rating)), 4) AS mae, count(*) AS n_evaluated
FROM predictions
"""


TRAIN_EVALUATE_ITEM_CF = _test_error_sql("movie_id", vote="rating")
TRAIN_EVALUATE_USER_CF = _test_error_sql("user_id", vote="value")

TRAIN_CONTENT_TITLES = f"""
WITH {SPLIT_CTE}, {content_recommendations_cte("train", 5)}
SELECT user_id, rank, movie_id, {TITLE_EXPR}, score FROM lists r LEFT JOIN movies m USING (movie_id)
"""
