"""Enrich results with catalog metadata and derive catalog rows from the distributor's feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, desc, lit, size, when

from matinee.functions.genres import UNKNOWN_GENRE, flags_to_tags, join_tags
from matinee.operators.joins import attach
from matinee.operators.ranking import first_per_group

# The latest revision takes precedence; ties are broken by higher revision id.
REVISION_ORDER_COLUMNS = ("revised_at", "revision_id")


def with_titles(
    df: DataFrame, movies: DataFrame, genres: bool = False, key: str = "movie_id"
) -> DataFrame:
    """Add the ``title``, and optionally the ``genres``, of the movie in column ``key``.

    Movies in the catalog keep its values, including nulls; only missing movies get placeholders.
    """
    placeholders = {"title": concat(lit("Movie "), col(key).cast("string"))}
    if genres:
        placeholders["genres"] = lit(UNKNOWN_GENRE)
    metadata = movies.select("movie_id", *placeholders, lit(True).alias("is_listed"))
    return attach(df, metadata.withColumnRenamed("movie_id", key), key, "left").select(
        *df.columns,
        *(
            when(col("is_listed"), col(name)).otherwise(placeholder).alias(name)
            for name, placeholder in placeholders.items()
        ),
    )


def with_genres(feed: DataFrame) -> DataFrame:
    """Replace the feed's ``genre_flags`` with the catalog columns ``genres`` and ``n_genres``."""
    genre_names = feed.schema["genre_flags"].dataType.names
    return (
        feed.withColumn("tags", flags_to_tags(col("genre_flags"), genre_names))
        .withColumns({"genres": join_tags(col("tags")), "n_genres": size("tags")})
        .drop("genre_flags", "tags")
    )


def get_new_releases(feed: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the latest revision, with ``genres``, of each feed movie not yet in the catalog."""
    valid_revisions = feed.where(col("movie_id").isNotNull())
    latest = first_per_group(
        valid_revisions, ["movie_id"], [desc(c) for c in REVISION_ORDER_COLUMNS]
    )
    return with_genres(latest.join(movies, "movie_id", "left_anti"))
