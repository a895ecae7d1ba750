"""DuckDB SQL for the expected output of the taste profile stream after all input is processed."""

from matinee.plans.content_sql import profiles
from matinee.plans.dataset_sql import FIRST_RATINGS_CTE

STREAM_TASTE_PROFILES = (
    f"WITH {FIRST_RATINGS_CTE}, {profiles('firsts')} SELECT * FROM profiles"
)
