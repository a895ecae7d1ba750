"""Training corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a session, the previous stage's output and the data directory. All stages except
the last preserve their input columns, regardless of column names, and every stage accepts an empty
DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from matinee.llm.decontamination import drop_contaminated
from matinee.llm.documents import read_benchmark, read_documents
from matinee.llm.encoding import encode_texts
from matinee.llm.language import LanguageModel
from matinee.llm.line_templates import drop_template_lines
from matinee.llm.near_duplicates import drop_near_duplicates
from matinee.llm.piece_model import PieceModel
from matinee.sources.store import Store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop the documents it rejects.

    Null texts and texts without letters are rejected. A missing label alone does not drop a
    document, but if no document is labelled, the model knows no languages and rejects them all.
    """
    return LanguageModel.fit(docs).accepted(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match recurring templates, and drop documents left empty as a result.

    Near-duplicates keep their shared body so that the next stage can deduplicate them. ``n_chars``
    is recomputed. Texts that were already null or empty are left unchanged.
    """
    stripped_df = drop_template_lines(docs, count_as=None, drop_emptied=True)
    if "n_chars" not in docs.columns:
        return stripped_df
    return stripped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id in each group.

    Groups cover exact duplicates, near-duplicates and repeated rows. Rows with a null id or no
    words never match another row.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def encode_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into ``doc_id``, ``token_ids``, ``n_tokens`` and a round-trip check flag.

    ``token_ids`` ends with the EOS id. A null or empty text produces only the EOS id.
    """
    return encode_texts(docs, PieceModel.load(), verify=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode_for_training),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the last stage's output.

    Each stage's output is published as Parquet under the stage name in the store at ``work_dir``,
    then read back as the next stage's input. Published stages are skipped, so repeating the call
    resumes an interrupted run; use a separate ``work_dir`` for each corpus. ``work_dir`` defaults
    to a new directory under ``spark.checkpoint.dir``.
    """
    store = Store.for_job(spark, work_dir, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage_fn in STAGES:
        if store.location(name) is None:
            store.publish({name: stage_fn(spark, docs, sf_dir)})
        docs = store.latest(name)
    return docs
