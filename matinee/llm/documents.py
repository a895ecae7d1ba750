"""Helpers for reading documents and joining per-text results back to document rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    md5,
    struct,
    unhex,
)

from matinee.llm.sieve import attach_to_texts
from matinee.operators.joins import attach
from matinee.operators.staging import Staged

# Word separators, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
# Thai, Lao, Burmese, Khmer, kana and Chinese characters are written without spaces between words.
UNSPACED_SCRIPT_CHARS = r"฀-໿က-႟ក-៿々-ㄯㇰ-ㇿ㐀-鿿" r"豈-﫿ｦ-ﾟ\x{20000}-\x{3FFFF}"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and any other columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (``item_id``, ``text``) that must not appear in the corpus."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and any extra columns."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitized_text(), *extra_cols
    )


def text_key() -> Column:
    """Return the text's 16-byte MD5 hash, a join key that lets duplicate texts share results."""
    return unhex(md5(sanitized_text())).alias("text_key")


def join_text_results(
    docs: DataFrame, results: DataFrame | Staged, how: str = "left"
) -> DataFrame:
    """Join documents to ``results`` on ``text_key``.

    The output has ``doc_id``, the result columns and the full input row, nested in the ``document``
    struct to avoid column name collisions. Unused fields are pruned from the scan.
    """
    keyed_docs = docs.select(text_key(), "doc_id", struct("*").alias("document"))
    return attach_to_texts(keyed_docs, results, ["text_key"], how, spread_by=["doc_id"])


def map_results_to_doc_ids(docs: DataFrame, results: DataFrame | Staged) -> DataFrame:
    """Left join each ``doc_id`` to the ``results`` for its text, without shuffling the text."""
    keyed_docs = select_texts(docs, text_key()).drop("text")
    return attach(keyed_docs, results, "text_key", "left").drop("text_key")
