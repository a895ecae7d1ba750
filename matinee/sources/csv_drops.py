"""Parse CSV files delivered by third parties, each stored whole in a single table row."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    split,
    when,
)

from matinee.functions.csv_text import split_fields, cast_field
from matinee.functions.numeric import is_valid_rating
from matinee.sources.schemas import CsvLayout


def read_headers(drops_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return the drops matching ``layout``, with their ``text`` and parsed header metadata.

    The header is the first non-empty line. ``places`` holds the 1-based header position of each
    layout column, or 0 if it is absent. ``missing_columns`` is a comma-separated list of the
    required columns that are absent.
    """
    first_line = regexp_extract("text", r"\A(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)", 1)
    header = coalesce(split_fields(col("first_line")), array().cast("array<string>"))
    positions = [
        array_position("header", column.header).cast("int") for column in layout.columns
    ]
    missing = array_except(lit(layout.required_headers), col("header"))
    return (
        drops_df.where(col("file_name") == layout.file_name)
        .withColumn("text", regexp_replace("file_text", "\\A\ufeff", ""))
        .withColumn("first_line", first_line)
        .withColumn("header", header)
        .select(
            "drop_id",
            "text",
            array(*positions).alias("places"),
            size("header").alias("n_columns"),
            array_join(missing, ",").alias("missing_columns"),
        )
    )


def parse_lines(drops_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse each data line into ``drop_id``, ``line_no``, typed columns, ``status``, ``raw_text``.

    ``status`` is the first match among ``missing_column``, ``malformed`` (too many fields or
    invalid quoting), ``bad_id``, ``bad_rating`` and ``ok``. The first two leave all values null.
    Lines are repartitioned before parsing, so a single large file does not cause task skew.
    """
    n_leading_blanks = regexp_count(
        regexp_extract("text", r"\A(?:\r?\n)*+", 0), lit("\n")
    )
    is_malformed = col("fields").isNull() | (size("fields") > col("n_columns"))
    is_missing_column = col("missing_columns") != ""
    parse_error = when(is_missing_column, "missing_column").when(
        is_malformed, "malformed"
    )
    typed_columns = {
        name: cast_field(_get_field(column_index), data_type)
        for column_index, (_, name, data_type) in enumerate(layout.columns)
    }
    return (
        read_headers(drops_df, layout)
        .withColumn("header_index", n_leading_blanks)
        .select("*", posexplode(split("text", r"\r?\n")).alias("index", "raw_text"))
        .where((col("index") > col("header_index")) & (col("raw_text") != ""))
        .drop("text")
        .repartition("drop_id", "index")
        .withColumn("fields", split_fields(col("raw_text")))
        .withColumn("damage", parse_error)
        .withColumns(typed_columns)
        .select(
            "drop_id",
            (col("index") + 1).alias("line_no"),
            *typed_columns,
            coalesce("damage", _validation_error(layout), lit("ok")).alias("status"),
            "raw_text",
        )
    )


def _get_field(column_index: int) -> Column:
    return when(col("damage").isNull(), get("fields", col("places")[column_index] - 1))


def _validation_error(layout: CsvLayout) -> Column:
    error = when(
        reduce(operator.or_, (col(name).isNull() for name in layout.ids)), "bad_id"
    )
    if "rating" in layout.names:
        error = error.when(
            col("rating").isNull() | ~is_valid_rating(col("rating")), "bad_rating"
        )
    return error
