"""Declared schemas and CSV layouts of the input tables."""

from dataclasses import dataclass
from typing import NamedTuple

# Genre flags in the distributor's feed, in field order.
GENRE_FLAGS = (
    "ballad",
    "caper",
    "cosmic",
    "courtroom",
    "espionage",
    "fable",
    "farce",
    "frontier",
    "haunting",
    "melodrama",
    "memoir",
    "puppetry",
    "saga",
    "satire",
    "sporting",
    "voyage",
    "whodunit",
    "wildlife",
)

SCHEMAS = {
    "ratings": (
        "rating_id bigint, user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz"
    ),
    "movies": "movie_id bigint, title string, release_year int, genres string",
    "viewers": "user_id bigint, age int, gender string, occupation string",
    "csv_drops": "drop_id bigint, file_name string, file_text string, delivered_at timestamp_ntz",
    "movie_feed": (
        "revision_id bigint, movie_id bigint, title string, release_year int, "
        f"genre_flags struct<{', '.join(f'{name}: int' for name in GENRE_FLAGS)}>, "
        "revised_at timestamp_ntz"
    ),
    "rating_edits": (
        "edit_id bigint, user_id bigint, movie_id bigint, edit_kind string, rating double, "
        "edited_at timestamp_ntz"
    ),
    "rec_requests": (
        "request_id bigint, user_id bigint, list_size int, exclude_seen boolean, "
        "weights struct<cf: double, mf: double, cb: double>, requested_at timestamp_ntz"
    ),
    "pair_requests": "pair_id bigint, user_id bigint, movie_id bigint, requested_at timestamp_ntz",
    "served_lists": "list_id bigint, ranker string, user_id bigint, served_at timestamp_ntz",
    "served_slots": "list_id bigint, slot int, movie_id bigint",
    "logged_scores": (
        "score_id bigint, scorer string, user_id bigint, movie_id bigint, score double, "
        "scored_at timestamp_ntz"
    ),
    "embeddings": "vec_id bigint, embedding array<float>",
}

# A declared column missing from a file is read as null. For these, that would mask invalid input.
REQUIRED_COLUMNS = {"ratings": ("user_id", "movie_id", "rating")}


class CsvColumn(NamedTuple):
    """Mapping from a CSV header name to the library's column name and data type."""

    header: str
    name: str
    data_type: str


@dataclass(frozen=True)
class CsvLayout:
    """Layout of one CSV file type. ``ids`` and ``required`` use the library's column names."""

    file_name: str
    columns: tuple[CsvColumn, ...]
    ids: tuple[str, ...]
    required: tuple[str, ...]

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def schema(self) -> str:
        return ", ".join(f"{column.name} {column.data_type}" for column in self.columns)

    @property
    def required_headers(self) -> list[str]:
        return [
            column.header for column in self.columns if column.name in self.required
        ]


CSV_LAYOUTS = {
    "ratings": CsvLayout(
        "ratings.csv",
        (
            CsvColumn("userId", "user_id", "bigint"),
            CsvColumn("movieId", "movie_id", "bigint"),
            CsvColumn("rating", "rating", "double"),
            CsvColumn("timestamp", "rated_epoch", "bigint"),
        ),
        ids=("user_id", "movie_id"),
        required=REQUIRED_COLUMNS["ratings"],
    ),
    "movies": CsvLayout(
        "movies.csv",
        (
            CsvColumn("movieId", "movie_id", "bigint"),
            CsvColumn("title", "title", "string"),
            CsvColumn("year", "release_year", "int"),
            CsvColumn("genres", "genres", "string"),
        ),
        ids=("movie_id",),
        required=("movie_id",),
    ),
    "viewers": CsvLayout(
        "users.csv",
        (
            CsvColumn("userId", "user_id", "bigint"),
            CsvColumn("age", "age", "int"),
            CsvColumn("gender", "gender", "string"),
            CsvColumn("occupation", "occupation", "string"),
        ),
        ids=("user_id",),
        required=("user_id",),
    ),
}

# RFC 4180 quoting with no whitespace trimming, so that any text survives a round trip.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
