"""Jobs for CSV ingestion and export, validation and data quality audits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    min_by,
    nullif,
    struct,
    when,
)

from matinee.functions.numeric import is_valid_rating
from matinee.operators.cleaning import PAIR_KEYS, first_ratings
from matinee.operators.staging import materialize
from matinee.plans.dataset import Dataset, stack
from matinee.session import new_scratch_path
from matinee.sources.csv_drops import parse_lines, read_headers
from matinee.sources.export import csv_export
from matinee.sources.schemas import CSV_LAYOUTS, CsvLayout
from matinee.sources.store import Commit, Store, Table
from matinee.sources.tables import to_csv_layout, read_csv, read_table

LOADED_DROPS = Table("loaded_drops", "drop_id bigint")


def ratings_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the ratings CSV drops and return every line loaded so far with its status.

    Valid lines are appended to ``ratings`` and invalid ones, with raw text, to ``quarantine``.
    Previously loaded drops are skipped.
    """
    drops = read_table(spark, data_dir, "csv_drops")
    layout = CSV_LAYOUTS["ratings"]
    ratings_table = Table("ratings", f"drop_id bigint, line_no int, {layout.schema}")
    store = Store.for_job(spark, output_dir, "ratings_csv_load")
    with store.commit() as commit:
        commit.append(ratings_table, _ingest_new_lines(drops, layout, commit))
    rejected = store.read(quarantine_table(layout)).drop("raw_text")
    return (
        store.read(ratings_table).withColumn("status", lit("ok")).unionByName(rejected)
    )


def movies_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the catalog CSV drops, deduplicating to the first valid line per movie.

    ``n_lines`` counts the movie's valid lines. Invalid lines go to ``quarantine``, and previously
    loaded drops are skipped.
    """
    store = Store.for_job(spark, output_dir, "movies_csv_load")
    return _load_deduplicated_lines(
        read_table(spark, data_dir, "csv_drops"), "movies", store
    )


def viewers_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the user CSV drops, deduplicating to the first valid line per user.

    ``n_lines`` counts the user's valid lines. Invalid lines go to ``quarantine``, and previously
    loaded drops are skipped.
    """
    store = Store.for_job(spark, output_dir, "viewers_csv_load")
    return _load_deduplicated_lines(
        read_table(spark, data_dir, "csv_drops"), "viewers", store
    )


def csv_drop_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Accept or reject each ratings CSV drop as a whole, and write a validation report.

    A file passes if it has the required columns and every line has a rating in the valid range.
    """
    drops = read_table(spark, data_dir, "csv_drops")
    layout = CSV_LAYOUTS["ratings"]
    line_counts = (
        parse_lines(drops, layout)
        .groupBy("drop_id")
        .agg(
            count("*").alias("n_lines"),
            (count("*") - count_if(is_valid_rating(col("rating")))).alias(
                "n_bad_lines"
            ),
        )
    )
    report = (
        read_headers(drops, layout)
        .select("drop_id", "missing_columns")
        .join(line_counts, "drop_id", "left")
        .fillna(0)
        .withColumn(
            "accepted", (col("missing_columns") == "") & (col("n_bad_lines") == 0)
        )
    )
    store = Store.for_job(spark, output_dir, "csv_drop_validation")
    return store.publish({"validation_report": report}).latest("validation_report")


def dataset_export_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export deduplicated ratings, movies and users as CSV with headers, and profile the output.

    The tables are written to the plain directories ``ratings.csv``, ``movies.csv`` and
    ``users.csv``, and replace the previous export only after being read back and validated.
    ``output_dir`` can then be used by other tools, or as the ``data_dir`` of any job that needs
    only these three tables.
    """
    data = Dataset(spark, data_dir)
    rated_at = min_by("rated_at", "rating_id").alias("rated_at")
    tables = {
        CSV_LAYOUTS["ratings"]: first_ratings(data.ratings, rated_at),
        CSV_LAYOUTS["movies"]: data.movies,
        CSV_LAYOUTS["viewers"]: data.table("viewers"),
    }

    def read_export(path: str) -> dict[str, DataFrame]:
        dfs = {
            layout: read_csv(spark, f"{path}/{layout.file_name}", layout)
            for layout in tables
        }
        return {
            layout.file_name.removesuffix(".csv"): to_csv_layout(df, layout)
            for layout, df in dfs.items()
        }

    export_dir = output_dir or new_scratch_path(spark, "dataset_export_csv")
    rating = col("rating")
    dfs_by_file = {
        layout.file_name: to_csv_layout(df, layout) for layout, df in tables.items()
    }
    with csv_export(spark, export_dir, dfs_by_file) as staging_dir:
        if (
            not read_export(staging_dir)["ratings"]
            .where(rating.isNull() | ~is_valid_rating(rating))
            .isEmpty()
        ):
            raise ValueError(
                "The exported ratings don't all read back within the rating scale."
            )
    profiles = (
        (name, _profile_columns(df)) for name, df in read_export(export_dir).items()
    )
    return stack("table_name", profiles)


def ratings_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return invalid ratings with their reasons, and write the full records and counts per reason.

    With ``strict``, the job then fails if there are any, acting as a data quality gate for
    downstream jobs.
    """
    invalid_ratings = materialize(Dataset(spark, data_dir).quarantine)
    counts_by_reason = invalid_ratings.groupBy("reason").agg(
        count("*").alias("n_submissions"), F.sum("n_copies").alias("n_rows")
    )
    store = Store.for_job(spark, output_dir, "ratings_quarantine")
    store.publish({"quarantine": invalid_ratings, "report.json": counts_by_reason})
    if strict and not invalid_ratings.isEmpty():
        raise ValueError(
            f"Some ratings are invalid; see {store.location('quarantine')}"
        )
    return invalid_ratings.select("rating_id", *PAIR_KEYS, "reason", "n_copies")


def orphan_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rated ids missing from ``movies`` or ``viewers``, and ids in them with no ratings."""
    data = Dataset(spark, data_dir)

    def find_orphans(
        dim_df: DataFrame, key: str, missing_label: str, unrated_label: str
    ) -> DataFrame:
        counts = data.first_ratings.groupBy(key).count()
        issue = when(col("is_listed").isNull(), missing_label).when(
            col("count").isNull(), unrated_label
        )
        return (
            counts.join(dim_df.select(key, lit(True).alias("is_listed")), key, "full")
            .select(
                issue.alias("issue"),
                col(key).alias("entity_id"),
                coalesce("count", lit(0)).alias("n_ratings"),
            )
            .where(col("issue").isNotNull())
        )

    viewers = data.table("viewers")
    user_issues = find_orphans(
        viewers, "user_id", "user_not_in_viewers", "viewer_without_ratings"
    )
    movie_issues = find_orphans(
        data.movies, "movie_id", "movie_not_in_catalog", "movie_without_ratings"
    )
    return user_issues.unionByName(movie_issues)


def quarantine_table(layout: CsvLayout) -> Table:
    """Return the table definition for lines rejected during a CSV load."""
    schema = (
        f"drop_id bigint, line_no int, {layout.schema}, status string, raw_text string"
    )
    return Table("quarantine", schema)


def _ingest_new_lines(drops: DataFrame, layout: CsvLayout, commit: Commit) -> DataFrame:
    """Return the valid lines of new drops; append the invalid lines and drop ids to ``commit``."""
    matching_drops = drops.where(col("file_name") == layout.file_name)
    new_drops = matching_drops.join(
        commit.store.read(LOADED_DROPS), "drop_id", "left_anti"
    )
    lines = materialize(parse_lines(new_drops, layout))
    commit.append(LOADED_DROPS, new_drops.select("drop_id"))
    commit.append(quarantine_table(layout), lines.where(col("status") != "ok"))
    return lines.where(col("status") == "ok").drop("status", "raw_text")


def _load_deduplicated_lines(drops: DataFrame, name: str, store: Store) -> DataFrame:
    layout = CSV_LAYOUTS[name]
    table = Table(
        name,
        f"{layout.schema}, drop_id bigint, line_no int, n_lines bigint",
        layout.ids,
    )
    with store.commit() as commit:
        lines = _ingest_new_lines(drops, layout, commit).withColumn("n_lines", lit(1))
        merged = (
            store.lookup(table, lines)
            .unionByName(lines)
            .groupBy(*table.keys)
            .agg(
                F.min(struct("drop_id", "line_no", *layout.names)).alias("first"),
                F.sum("n_lines").alias("n_lines"),
            )
        )
        commit.upsert(table, merged.select("first.*", "n_lines"))
    return store.read(table).drop("line_no")


def _profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its row, missing, distinct and total character counts."""

    def profile_column(name: str, data_type: str) -> Column:
        is_string = data_type == "string"
        value = nullif(col(name), lit("")) if is_string else col(name)
        n_chars = coalesce(F.sum(length(value)), lit(0)) if is_string else lit(None)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(value.isNull()).alias("n_missing"),
            count_distinct(value).alias("n_distinct"),
            n_chars.cast("bigint").alias("n_chars"),
        )

    profiles = array(
        *(profile_column(name, data_type) for name, data_type in df.dtypes)
    )
    return df.agg(profiles.alias("profiles")).select(inline("profiles"))
