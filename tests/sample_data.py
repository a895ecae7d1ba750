"""Synthetic test data for a small movie rating service, including edge cases and invalid rows."""

import math
import random
import uuid
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from matinee.sources.schemas import GENRE_FLAGS

_ID = pa.int64()
_INT = pa.int32()
_REAL = pa.float64()
_TEXT, _TIME = pa.string(), pa.timestamp("us")
_PAIR_COLUMNS = {"user_id": _ID, "movie_id": _ID}
_MOVIE_COLUMNS = {"movie_id": _ID, "title": _TEXT, "release_year": _INT}
COLUMNS = {
    "ratings": {"rating_id": _ID, **_PAIR_COLUMNS, "rating": _REAL, "rated_at": _TIME},
    "movies": {**_MOVIE_COLUMNS, "genres": _TEXT},
    "viewers": {"user_id": _ID, "age": _INT, "gender": _TEXT, "occupation": _TEXT},
    "csv_drops": {
        "drop_id": _ID,
        "file_name": _TEXT,
        "file_text": _TEXT,
        "delivered_at": _TIME,
    },
    "movie_feed": {
        "revision_id": _ID,
        **_MOVIE_COLUMNS,
        "genre_flags": pa.struct(dict.fromkeys(GENRE_FLAGS, _INT)),
        "revised_at": _TIME,
    },
    "rating_edits": {
        "edit_id": _ID,
        **_PAIR_COLUMNS,
        "edit_kind": _TEXT,
        "rating": _REAL,
        "edited_at": _TIME,
    },
    "rec_requests": {
        "request_id": _ID,
        "user_id": _ID,
        "list_size": _INT,
        "exclude_seen": pa.bool_(),
        "weights": pa.struct(dict.fromkeys(["cf", "mf", "cb"], _REAL)),
        "requested_at": _TIME,
    },
    "pair_requests": {"pair_id": _ID, **_PAIR_COLUMNS, "requested_at": _TIME},
    "served_lists": {
        "list_id": _ID,
        "ranker": _TEXT,
        "user_id": _ID,
        "served_at": _TIME,
    },
    "served_slots": {"list_id": _ID, "slot": _INT, "movie_id": _ID},
    "logged_scores": {
        "score_id": _ID,
        "scorer": _TEXT,
        **_PAIR_COLUMNS,
        "score": _REAL,
        "scored_at": _TIME,
    },
    "embeddings": {"vec_id": _ID, "embedding": pa.list_(pa.float32())},
}

# Daylight saving time starts in the test time zone within a few weeks of this date.
START_TIME = datetime(2025, 2, 24)

MOST_POPULAR_MOVIE = 7
POPULAR_MOVIES = [MOST_POPULAR_MOVIE, -3, 2**40, *range(100, 157)]
RARE_MOVIES = list(range(300, 340))
UNRATED_MOVIES = list(range(1000, 1560))
UNLISTED_MOVIES = {101, 150, 300}
COMPLETIST, NEAR_COMPLETIST = 1, 2
USERS = [COMPLETIST, NEAR_COMPLETIST, -9, 2**62, *range(10, 120)]

INVALID_RATINGS = [None, math.nan, math.inf, -1.0, 0.0, 0.25, 5.5]
EDGE_CASE_TITLES = [
    None,
    "",
    " padded ",
    'a, "b"\\',
    "two\nlines\0",
    "cr\r\nlf\r",
    "影絵 😀",
    "NA",
]
TAGS = ["Saga", "Caper", "Farce", "Fable", "Voyage", "Cosmic"]
EDGE_CASE_GENRES = [
    None,
    "",
    "Unknown",
    "Saga|saga",
    "Saga|",
    " Saga",
    "ÉPOPÉE|épopée",
    "Сказ|😀|ｚ",
]

# These files are intentionally malformed.
CSV_FILES = [
    ("ratings.csv", None),
    ("ratings.csv", ""),
    ("ratings.csv", "userId,movieId,rating"),
    (
        "ratings.csv",
        "﻿userId,movieId,rating,timestamp\r\n1,2,3.5,4\r\n\r\n1,2,3.5,4\r\n",
    ),
    (
        "ratings.csv",
        '\n"rating",extra,movieId,userId\n 4 ,x, -7 ,"8"\n.5,,1,1\n5.,,1,1',
    ),
    ("ratings.csv", "userid,movieId,timestamp\n1,2,3\n"),
    (
        "ratings.csv",
        'userId,movieId,rating,timestamp\n1\n1,2\n1,2,3,4,5\n1,2,"3,5",4\n"1,2,3,4\n1,2"x,3,4\n'
        '"1"x,2,3,4\nNA,2,3,4\n1.0,2,3,4\n+1,2,3,4\n99999999999999999999,2,3,4\n1,2,nan,4\n'
        "1,2,5.5,4\n1,2,Infinity,4\n1,2,3d,4\n1,2,3,soon\n \n,,,\n-9223372036854775808,2,0.5,",
    ),
    ("Ratings.csv", "userId,movieId,rating\n1,2,3"),
    (
        "movies.csv",
        'movieId,title,year,genres\n5,"Say ""Hi"", Bo",19x, a|B \n5,Again,2000,C\n6,NA',
    ),
    ("movies.csv", 'genres,movieId\nD,5\n"N/A",7\nE,\nF,8,9\n"G,9\n" NA",10'),
    ("movies.csv", 'genres,movieId\n"' + 'é""' * 9000 + '",11'),
    ("movies.csv", "title\nNo id"),
    (
        "users.csv",
        "userId,age,gender,occupation\n3,-4, f,None\n4,3000000000,M,pâtissier\n3,1,M,x",
    ),
    ("users.csv", None),
]


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Append one Parquet file to each named table in the data directory."""
    for name, rows in tables.items():
        schema = pa.schema(COLUMNS[name])
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table, data_dir / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet"
        )
    return str(data_dir)


@cache
def sample_tables() -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(11)
    user_ids = [*USERS[:30], None, 777_777, 200, 210, 220]
    movie_ids = [*POPULAR_MOVIES, *RARE_MOVIES[:3], UNRATED_MOVIES[0], None, 888_888]

    def random_timestamp() -> datetime:
        return START_TIME + timedelta(
            days=rng.randrange(30), minutes=rng.choice([0, 150, 1439])
        )

    def to_event_log(rows: list[tuple]) -> list[tuple]:
        """Assign sequential IDs, duplicate some rows to simulate redelivery, and shuffle."""
        rows_with_ids = [(event_id, *row) for event_id, row in enumerate(rows, start=1)]
        events = rows_with_ids + rng.choices(rows_with_ids, k=len(rows) // 8)
        rng.shuffle(events)
        return events

    def random_rows(n: int, *column_values: list) -> list[tuple]:
        return [
            (*(rng.choice(values) for values in column_values), random_timestamp())
            for _ in range(n)
        ]

    def random_genre_flags() -> dict:
        return {name: rng.choice([1, 1, 9, None, *[0] * 12]) for name in GENRE_FLAGS}

    weights = [
        None,
        None,
        (3.0, 5.0, 2.0),
        (0.0, 0.0, 1.0),
        (1.0, 0.0, 0.0),
        (None, 1.0, None),
    ]
    weights += [
        (0.0, 0.0, 0.0),
        (-1.0, 2.0, 1.0),
        (math.nan, 1.0, 1.0),
        (1.0, math.inf, 1.0),
    ]
    requests = random_rows(
        150, user_ids, [None, 3, 10, 2**31 - 1, 0], [None, True, False], weights
    )
    requests += [
        (COMPLETIST, None, exclude_seen, None, random_timestamp())
        for exclude_seen in (True, False)
    ]
    ages = [None, -1, 0, 9, 34, 119, 120]
    scorers = ["alder", "birch", "cedar"] * 4 + ["Alder"]
    scores = [*(rng.uniform(0, 6) for _ in range(200)), None, math.nan, -math.inf]
    slots = [
        (list_id, slot, rng.choice(movie_ids[: rng.choice([4, 70])]))
        for list_id in range(5, 125)
        for slot in rng.sample(range(25), 12)
    ]
    vectors = [
        [rng.gauss(0, 1) for _ in range(rng.choice([3, 6, 6]))] for _ in range(300)
    ]
    vectors += [vectors[0]] * 15 + [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 1.0],
        [math.nan] * 3,
    ]
    vectors += [[math.inf, 0.0, 0.0], [1.0, 2.0], [-2.0, 1.0], [1.0]]
    return {
        "ratings": to_event_log(
            [
                (*row, rng.choice([None, *[random_timestamp()] * 15]))
                for row in _generate_ratings(rng)
            ]
        ),
        "movies": _generate_movies(rng),
        "viewers": [
            (
                user,
                rng.choice(ages),
                rng.choice([None, "", "F"]),
                rng.choice(EDGE_CASE_TITLES),
            )
            for user in [*USERS[3:], 5000]
        ],
        "csv_drops": [
            (drop_id, *file, random_timestamp())
            for drop_id, file in enumerate(CSV_FILES)
        ],
        "movie_feed": to_event_log(
            random_rows(
                90,
                [*POPULAR_MOVIES[:12], *range(2000, 2015), None],
                EDGE_CASE_TITLES,
                [None, 2024],
                [
                    None,
                    dict.fromkeys(GENRE_FLAGS, 0),
                    *(random_genre_flags() for _ in range(12)),
                ],
            )
        ),
        "rating_edits": to_event_log(
            random_rows(
                500,
                user_ids,
                movie_ids[:8] + movie_ids[-6:],
                ["set", "set", "remove", "remove", "SET", None],
                [0.5, 2.0, 3.75, 5.0] * 4 + INVALID_RATINGS,
            )
        ),
        "rec_requests": to_event_log(requests),
        "pair_requests": to_event_log(random_rows(400, user_ids, movie_ids)),
        "served_lists": to_event_log(
            random_rows(110, ["chart", "Chart", "explorer"], user_ids)
            + [("idle", None, random_timestamp())]
        ),
        "served_slots": slots + slots[::9],
        "logged_scores": to_event_log(
            random_rows(1500, scorers, user_ids, movie_ids[:14], scores)
            + random_rows(30, ["birch", "trial"], [424_242], movie_ids, [2.5])
        ),
        "embeddings": list(enumerate(vectors, start=-2)),
    }


def _generate_ratings(rng: random.Random) -> list[tuple]:
    def random_rating(user: int, movie: int) -> float:
        raw_rating = 3.4 + (user % 3 - 1) * (movie % 3 - 1) + rng.gauss(0, 0.9)
        return min(max(round(2 * raw_rating) / 2, 0.5), 5.0)

    movies_by_user = {COMPLETIST: POPULAR_MOVIES, NEAR_COMPLETIST: POPULAR_MOVIES[4:]}
    for user in USERS[2:]:
        sampled_movies = rng.sample(
            POPULAR_MOVIES[1:-3], rng.choice([2, 5, 8, 12, 24, 35])
        )
        movies_by_user[user] = sampled_movies + [MOST_POPULAR_MOVIE] * rng.choice(
            [0, 1, 1, 6]
        )
    rows = [
        (user, movie, random_rating(user, movie))
        for user in movies_by_user
        for movie in movies_by_user[user]
    ]
    # Users with constant ratings, and a movie rated only by them and the two completist users.
    rows += [
        (user, movie, 3.3)
        for user in range(200, 205)
        for movie in POPULAR_MOVIES[:6] + POPULAR_MOVIES[-1:]
    ]
    # Users with identical ratings, including two equally rated movies, to exercise tie-breaking.
    shared_ratings = list(
        zip(
            [MOST_POPULAR_MOVIE, 100, 102, *POPULAR_MOVIES[-3:-1]],
            [1.0, 3.75, 5.0, 4.5, 4.5],
        )
    )
    rows += [
        (user, movie, rating)
        for user in (210, *range(400, 425))
        for movie, rating in shared_ratings
    ]
    # Users left with a single rating after the sparsity filter.
    rows += [
        (220 + i, movie, 4.5)
        for i in range(10)
        for movie in [MOST_POPULAR_MOVIE, *RARE_MOVIES[4 * i : 4 * i + 4]]
    ]
    # Users with too few ratings, some with no preference signal for any movie in the models.
    rows += [
        (230, 301, 5.0),
        (230, 302, 1.0),
        (231, MOST_POPULAR_MOVIE, 4.0),
        (232, MOST_POPULAR_MOVIE, 5.0),
        (232, 303, 2.0),
    ]
    rows += [(10, MOST_POPULAR_MOVIE, rating) for rating in INVALID_RATINGS] + [
        (None, MOST_POPULAR_MOVIE, 4.0),
        (10, None, None),
    ]
    rng.shuffle(rows)
    return rows


def _generate_movies(rng: random.Random) -> list[tuple]:
    def random_genres() -> str | None:
        tags = rng.sample(TAGS, rng.randint(1, 3))
        return rng.choice(
            [*["|".join(tags)] * 12, *["Saga"] * 6, rng.choice(EDGE_CASE_GENRES)]
        )

    return [
        (
            movie,
            rng.choice([*EDGE_CASE_TITLES, f"Title {movie}"]),
            rng.choice([None, 1999]),
            random_genres(),
        )
        for movie in POPULAR_MOVIES + RARE_MOVIES + UNRATED_MOVIES
        if movie not in UNLISTED_MOVIES
    ] + [(999, "x" * 9000, -5, "Solitary")]
