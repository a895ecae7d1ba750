"""DuckDB reference queries for the ingestion jobs."""

from matinee.plans.dataset_sql import FIRST_RATINGS_CTE

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'

_LINES_CTE = rf"""
all_lines AS (
    SELECT drop_id, file_name, unnest(texts) AS text, generate_subscripts(texts, 1)::INT AS line_no
    FROM (
        SELECT *, regexp_split_to_array(regexp_replace(file_text, '^\x{{FEFF}}', ''), '\r?\n')
            AS texts
        FROM csv_drops
    )
),
split_lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY drop_id) AS is_header,
           CASE WHEN regexp_full_match(text, '(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*') THEN [
               CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
               FOR f IN regexp_extract_all(text || ',', '({_FIELD_PATTERN}),', 1)
           ] END AS fields
    FROM all_lines WHERE text <> ''
),
headers AS (SELECT drop_id, coalesce(fields, []) AS header FROM split_lines WHERE is_header),
lines AS (
    SELECT *, fields IS NULL OR len(fields) > len(header) AS is_malformed,
           NOT list_has_all(header, ['userId', 'movieId', 'rating']) AS lacks_rating_column
    FROM split_lines JOIN headers USING (drop_id) WHERE NOT is_header
)"""


def _text_field_sql(header: str) -> str:
    field = f"fields[list_position(header, '{header}')]"
    return f"CASE WHEN {field} NOT IN ('', 'NA', 'N/A', 'null', 'None', 'nan') THEN {field} END"


def _numeric_field_sql(header: str, data_type: str) -> str:
    number_pattern = r"(\d+\.?\d*|\.\d+)" if data_type == "DOUBLE" else r"\d+"
    return f"try_cast(regexp_extract({_text_field_sql(header)}, '^ *(-?{number_pattern}) *$', 1) AS {data_type})"


def _deduplicated_lines_sql(file_name: str, key: str, columns: str) -> str:
    return f"""
WITH {_LINES_CTE}
SELECT * EXCLUDE (line_no), count(*) OVER (PARTITION BY {key}) AS n_lines
FROM (
    SELECT {columns}, drop_id, line_no FROM lines
    WHERE file_name = '{file_name}' AND NOT is_malformed
)
WHERE {key} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY drop_id, line_no) = 1
"""


_RATING_LINES_CTE = f"""{_LINES_CTE},
rating_lines AS (
    SELECT drop_id, line_no,
           CASE WHEN lacks_rating_column THEN 'missing_column' WHEN is_malformed THEN 'malformed'
               END AS damage,
           CASE WHEN damage IS NULL THEN {_numeric_field_sql("userId", "BIGINT")} END AS user_id,
           CASE WHEN damage IS NULL THEN {_numeric_field_sql("movieId", "BIGINT")} END AS movie_id,
           CASE WHEN damage IS NULL THEN {_numeric_field_sql("rating", "DOUBLE")} END AS rating,
           CASE WHEN damage IS NULL THEN {_numeric_field_sql("timestamp", "BIGINT")} END AS rated_epoch
    FROM lines WHERE file_name = 'ratings.csv'
)"""

RATINGS_CSV_LOAD = f"""
WITH {_RATING_LINES_CTE}
SELECT * EXCLUDE (damage),
       CASE WHEN damage IS NOT NULL THEN damage
            WHEN user_id IS NULL OR movie_id IS NULL THEN 'bad_id'
            WHEN rating BETWEEN 0.5 AND 5 THEN 'ok' ELSE 'bad_rating' END AS status
FROM rating_lines
"""

MOVIES_CSV_LOAD = _deduplicated_lines_sql(
    "movies.csv",
    "movie_id",
    f"""{_numeric_field_sql("movieId", "BIGINT")} AS movie_id, {_text_field_sql("title")} AS title,
        {_numeric_field_sql("year", "INT")} AS release_year, {_text_field_sql("genres")} AS genres""",
)

VIEWERS_CSV_LOAD = _deduplicated_lines_sql(
    "users.csv",
    "user_id",
    f"""{_numeric_field_sql("userId", "BIGINT")} AS user_id, {_numeric_field_sql("age", "INT")} AS age,
        {_text_field_sql("gender")} AS gender, {_text_field_sql("occupation")} AS occupation""",
)

CSV_DROP_VALIDATION = f"""
WITH {_RATING_LINES_CTE},
tallies AS (
    SELECT drop_id, count(*) AS n, count(*) FILTER (rating BETWEEN 0.5 AND 5) AS n_good
    FROM rating_lines GROUP BY drop_id
)
SELECT drop_id,
       coalesce(array_to_string([
           c FOR c IN ['userId', 'movieId', 'rating'] IF NOT list_contains(coalesce(header, []), c)
       ], ','), '') AS missing_columns,
       coalesce(n, 0) AS n_lines, coalesce(n - n_good, 0) AS n_bad_lines,
       missing_columns = '' AND n_bad_lines = 0 AS accepted
FROM csv_drops LEFT JOIN headers USING (drop_id) LEFT JOIN tallies USING (drop_id)
WHERE file_name = 'ratings.csv'
"""

# One entry per exported column: (output table, CSV header, source table, SQL expression, is_text).
_EXPORTED = (
    ("ratings", "userId", "firsts", "user_id", False),
    ("ratings", "movieId", "firsts", "movie_id", False),
    ("ratings", "rating", "firsts", "rating", False),
    ("ratings", "timestamp", "firsts", "floor(epoch(rated_at))", False),
    ("movies", "movieId", "movies", "movie_id", False),
    ("movies", "title", "movies", "title", True),
    ("movies", "year", "movies", "release_year", False),
    ("movies", "genres", "movies", "genres", True),
    ("users", "userId", "viewers", "user_id", False),
    ("users", "age", "viewers", "age", False),
    ("users", "gender", "viewers", "gender", True),
    ("users", "occupation", "viewers", "occupation", True),
)

DATASET_EXPORT_CSV = f"WITH {FIRST_RATINGS_CTE}" + "UNION ALL".join(f"""
SELECT '{table}' AS table_name, '{header}' AS column_name, count(*) AS n_rows,
       count(*) - count(v) AS n_missing, count(DISTINCT v) AS n_distinct,
       CASE WHEN {is_text} THEN coalesce(sum(length(v)), 0) END::BIGINT AS n_chars
FROM (SELECT nullif({value_expr}::VARCHAR, '') AS v FROM {source_table})
""" for table, header, source_table, value_expr, is_text in _EXPORTED)

RATINGS_QUARANTINE = """
SELECT rating_id, user_id, movie_id,
       CASE WHEN user_id IS NULL THEN 'missing_user'
            WHEN movie_id IS NULL THEN 'missing_movie'
            WHEN rating IS NULL OR isnan(rating) THEN 'missing_rating'
            WHEN rating < 0.5 OR rating > 5 THEN 'out_of_range' END AS reason,
       count(*) AS n_copies
FROM ratings WHERE reason IS NOT NULL GROUP BY ALL
"""

ORPHAN_ID_AUDIT = f"""
WITH {FIRST_RATINGS_CTE}
SELECT 'user_not_in_viewers' AS issue, user_id AS entity_id, count(*) AS n_ratings
FROM firsts ANTI JOIN viewers USING (user_id) GROUP BY user_id
UNION ALL
SELECT 'movie_not_in_catalog', movie_id, count(*)
FROM firsts ANTI JOIN movies USING (movie_id) GROUP BY movie_id
UNION ALL
SELECT 'viewer_without_ratings', user_id, 0 FROM viewers ANTI JOIN firsts USING (user_id)
UNION ALL
SELECT 'movie_without_ratings', movie_id, 0 FROM movies ANTI JOIN firsts USING (movie_id)
"""
