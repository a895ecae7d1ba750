"""Expressions for genre tags, which the catalog stores as a single ``|``-delimited string."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    lit,
    lower,
    size,
    split,
    when,
)

UNKNOWN_GENRE = "Unknown"


def split_genre_tags(genres: Column) -> Column:
    """Split a genre string into tags, preserving whitespace, empty tags and duplicates."""
    return split(genres, r"\|")


def tokenize_genres(genres: Column) -> Column:
    """Split a genre string into lowercase tags for the content model; null becomes ``unknown``."""
    return split_genre_tags(lower(coalesce(genres, lit(UNKNOWN_GENRE))))


def flags_to_tags(flags: Column, names: Sequence[str]) -> Column:
    """Return the capitalised names of the struct fields that equal 1, in the order of ``names``."""
    return array_compact(
        array(*(when(flags[name] == 1, name[:1].upper() + name[1:]) for name in names))
    )


def join_tags(tags: Column) -> Column:
    """Join tags into the catalog's genre string, or return ``Unknown`` if there are none."""
    return when(size(tags) > 0, array_join(tags, "|")).otherwise(UNKNOWN_GENRE)
