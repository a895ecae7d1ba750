"""Read the input tables in a data folder with their declared schemas."""

import re
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StringType, StructField, StructType

from matinee.functions.times import to_epoch_seconds, from_epoch_seconds
from matinee.operators.ranking import add_row_numbers_by_offset
from matinee.operators.staging import materialize, stage
from matinee.sources import files
from matinee.sources.schemas import (
    CSV_LAYOUTS,
    CSV_OPTIONS,
    REQUIRED_COLUMNS,
    SCHEMAS,
    CsvLayout,
)
from matinee.sources.store import Commit, Table

_CORRUPT_RECORD_COLUMN = "_damaged_record"
_INTEGER_PATTERN = r"\A *([+-]?[0-9]+)(?:\.0+)? *\z"
_DECIMAL_PATTERN = r"\A *([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]+)(?:[eE][+-]?[0-9]+)?) *\z"


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    source: str, columns: Iterable[str], required: Sequence[str]
) -> None:
    """Raise MissingColumnsError unless all ``required`` columns are in ``columns``."""
    missing = [name for name in required if name not in set(columns)]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks required columns: {', '.join(missing)}"
        )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, falling back to CSV with a header for ratings, movies or viewers."""
    path = f"{data_dir}/{name}.parquet"
    if name in CSV_LAYOUTS and not files.exists(spark, path):
        return _read_csv_table(spark, data_dir, name)
    _check_parquet_columns(spark, path, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_new_files(commit: Commit, data_dir: str, name: str) -> DataFrame:
    """Incrementally read the files of a table that no earlier commit to the store has ingested.

    Files are identified by path, size and modification time. A CSV table is always read in full,
    since its rows are numbered across files.
    """
    spark = commit.store.spark
    path = f"{data_dir}/{name}.parquet"
    df = read_table(spark, data_dir, name)
    if not files.exists(spark, path):
        return df
    ingest_log = Table(
        f"loaded_{name}_files", "path string, length bigint, modified bigint"
    )
    files_df = files.data_files(spark, path)
    new_files = stage(
        files_df.join(commit.store.read(ingest_log), files_df.columns, "left_anti")
    )
    commit.append(ingest_log, new_files.frame)
    paths = [
        _escape_glob(file) for file in new_files.frame.toArrow()["path"].to_pylist()
    ]
    reader = spark.read.schema(SCHEMAS[name])
    return reader.option("basePath", data_dir).parquet(*paths) if paths else df.limit(0)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<name>.parquet`` as a stream, from a single file or a folder receiving new files."""
    _check_parquet_columns(spark, f"{data_dir}/{name}.parquet", name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a folder, whereas a glob pattern can also match a single file.
    return reader.parquet(f"{_escape_glob(data_dir)}/{{{name}.parquet}}")


def read_csv(spark: SparkSession, path: str, layout: CsvLayout) -> DataFrame:
    """Read a CSV file or folder by header name, using the library's column names and types.

    Columns may come in any order. Numbers may be padded with spaces and integers may end in ``.0``;
    any other invalid number becomes null. Strings are left unchanged.

    A ratings line with too few or too many fields becomes an all-null row, and so gets quarantined.
    In a layout with string columns, fields may span lines and a corrupt record can absorb other
    records, so a wrong field count or invalid quoting fails the job. Only files that contain a
    multiline field must be read by a single task; all others are splittable.
    """
    has_strings = any(column.data_type == "string" for column in layout.columns)
    multiline_files = _find_multiline_files(spark, path) if has_strings else []
    options = CSV_OPTIONS | {"enforceSchema": False}
    headers = (
        spark.read.options(**options, multiLine=bool(multiline_files)).csv(path).columns
    )
    require_columns(path, headers, layout.required_headers)
    # Disable column pruning, or the parser would not detect extra fields.
    options |= {
        "columnPruning": False,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    if has_strings:
        options |= {"mode": "FAILFAST", "unescapedQuoteHandling": "RAISE_ERROR"}

    def cast_column(header: str, name: str, data_type: str) -> Column:
        text = when(
            col(_CORRUPT_RECORD_COLUMN).isNull(),
            col(header) if header in headers else None,
        )
        if data_type != "string":
            text = regexp_extract(
                text, _DECIMAL_PATTERN if data_type == "double" else _INTEGER_PATTERN, 1
            )
        return text.try_cast(data_type).alias(name)

    schema = StructType(
        [
            StructField(header, StringType())
            for header in [*headers, _CORRUPT_RECORD_COLUMN]
        ]
    )
    df = spark.read.options(**options).csv(path, schema)
    if multiline_files:
        # Filtering on the file path prunes files before any of them is opened.
        is_multiline = col("_metadata.file_path").isin(multiline_files)
        multiline_df = (
            spark.read.options(**options, multiLine=True)
            .csv(path, schema)
            .where(is_multiline)
        )
        df = df.where(~is_multiline).union(multiline_df)
    return df.select(*(cast_column(*column) for column in layout.columns))


def to_csv_layout(df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Select the layout's columns and rename them to their CSV header names."""
    if "rated_at" in df.columns:
        df = df.withColumn("rated_epoch", to_epoch_seconds(col("rated_at")))
    return df.select(
        *(col(column.name).alias(column.header) for column in layout.columns)
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few driver-side rows, such as a report."""
    spark_schema = DataType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _check_parquet_columns(spark: SparkSession, path: str, name: str) -> None:
    if name in REQUIRED_COLUMNS:
        require_columns(path, spark.read.parquet(path).columns, REQUIRED_COLUMNS[name])


def _find_multiline_files(spark: SparkSession, path: str) -> list[str]:
    """Return the files that contain a line break inside a quoted field.

    An unclosed quote raises ValueError, since it would silently turn the rest of its file into a
    single field.
    """
    unbalanced_df = spark.read.text(path).where(
        regexp_count("value", lit('"')) % 2 == 1
    )
    counts_by_file = unbalanced_df.groupBy("_metadata.file_path").count().collect()
    for file, n_lines in counts_by_file:
        if n_lines % 2:
            raise ValueError(f"{file} has an unclosed quote.")
    return [file for file, _ in counts_by_file]


def _read_csv_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    layout = CSV_LAYOUTS[name]
    path = f"{data_dir}/{layout.file_name}"
    if not files.exists(spark, path):
        raise FileNotFoundError(
            f"{data_dir} holds neither {name}.parquet nor {layout.file_name}."
        )
    df = read_csv(spark, path, layout)
    return _assign_rating_ids(df) if name == "ratings" else df


def _assign_rating_ids(df: DataFrame) -> DataFrame:
    """Assign increasing IDs to CSV ratings, ordered by file path and position in the file."""
    split_keys = ["file_path", "file_block_start"]
    metadata_columns = [f"_metadata.{name}" for name in split_keys]
    scan_order = monotonically_increasing_id().alias("scan_order")
    scanned_df = materialize(
        df.select("*", *metadata_columns, scan_order), columnar=True
    )
    return add_row_numbers_by_offset(
        scanned_df, split_keys, "scan_order", "rating_id", start=1
    ).select(
        "rating_id",
        "user_id",
        "movie_id",
        "rating",
        from_epoch_seconds(col("rated_epoch")).alias("rated_at"),
    )
