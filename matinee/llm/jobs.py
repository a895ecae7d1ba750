"""Jobs that run each corpus operator on a data directory with its production settings.

Each job reports on every document. Large operator outputs are reported as hashes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from matinee.llm.chat_windows import WindowBudget, format_chats, read_conversations
from matinee.llm.credentials import DETECTORS, VERDICTS, Ownership, scan_secrets
from matinee.llm.decontamination import flag_contaminated
from matinee.llm.documents import WHITESPACE_CHARS, read_benchmark, read_documents
from matinee.llm.encoding import encode_texts
from matinee.llm.language import LanguageModel
from matinee.llm.lexical_search import rank_documents
from matinee.llm.licenses import LicenseClassifier
from matinee.llm.line_templates import drop_template_lines
from matinee.llm.near_duplicates import group_near_duplicates
from matinee.llm.periodic_runs import MIN_RUN_WORDS, collapse_runs
from matinee.llm.piece_model import PieceModel
from matinee.llm.quality import score_quality
from matinee.llm.repeats import remove_repeats
from matinee.llm.token_counts import count_tokens


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing a few word substitutions."""
    return flag_contaminated(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and mark each text as kept or not by a weighted vote of the rules."""
    scored = score_quality(read_documents(spark, data_dir))
    base_metrics = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols = ["doc_id", *base_metrics, "base_failed", "kept"]
    return scored.select(*dict.fromkeys(leading_cols + scored.columns))


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None, limit: int = 4096
) -> DataFrame:
    """Count each text's tokens and find the longest prefix that fits in ``limit`` tokens."""
    counts = count_tokens(
        read_documents(spark, data_dir), PieceModel.load(model_path), [limit]
    )
    longest_prefix = col("fits")[0]
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
        longest_prefix["n_chars"].alias("fitting_chars"),
        longest_prefix["n_tokens"].alias("fitting_tokens"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 75% of their shingles, and keep the first of each group."""
    return group_near_duplicates(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ words that appear in an earlier document, and hash the remainder."""
    irregular_whitespace = rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]"
    normalized_text = trim(regexp_replace("text", irregular_whitespace, " "))
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
        "spans",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents, and predict on all of them."""
    docs = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = LanguageModel.fit(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each text with an EOS id, decode it, and hash both the ids and the decoded text."""
    docs = read_documents(spark, data_dir)
    joined_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return encode_texts(docs, PieceModel.load(model_path), decode=True).select(
        "doc_id",
        "n_tokens",
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
        "is_lossless",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's license families and the paragraphs that state them."""
    docs = read_documents(spark, data_dir)
    return LicenseClassifier.fit(docs).scan(docs)


def secret_findings(
    spark: SparkSession,
    data_dir: str,
    owner: str = "source",
    repository: str = "doc_id",
) -> DataFrame:
    """Detect secrets, and classify them as live or examples by how many sources contain them."""
    scanned = scan_secrets(
        read_documents(spark, data_dir), Ownership(owner, repository)
    )
    high_confidence_kinds = [
        detector.kind for detector in DETECTORS if not detector.tentative
    ]

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def count_secrets(field: str, value: str) -> Column:
        return size(filter_secrets(field, value)).cast("bigint").alias(f"n_{value}")

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *(count_secrets("kind", kind) for kind in high_confidence_kinds),
        sha2(format_spans(filter_secrets("kind", *high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        *(count_secrets("verdict", verdict) for verdict in VERDICTS),
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines whose template recurs across the corpus."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return drop_template_lines(docs).select("doc_id", "n_lines_dropped", "text")


def chat_examples(
    spark: SparkSession,
    data_dir: str,
    max_tokens: int = WindowBudget.max_tokens,
    history_turns: int = WindowBudget.history_turns,
    history_tokens: int = WindowBudget.history_tokens,
) -> DataFrame:
    """Format the conversations as windows within a token budget, each with its loss mask."""
    budget = WindowBudget(max_tokens, history_turns, history_tokens)
    return format_chats(read_conversations(spark, data_dir), budget)


def benchmark_matches(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Rank all documents for each benchmark item by BM25, and return the top ``n``."""
    return rank_documents(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir), n
    )


def collapsed_loops(
    spark: SparkSession, data_dir: str, min_words: int = MIN_RUN_WORDS
) -> DataFrame:
    """List each text's periodic runs, and collapse each run to its first period."""
    return collapse_runs(read_documents(spark, data_dir), min_words)
