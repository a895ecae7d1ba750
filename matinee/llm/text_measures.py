"""Text metrics used by the quality labeling rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from matinee.llm.batches import range_coverage_mask, map_texts
from matinee.llm.documents import text_key, select_texts
from matinee.llm.words import TokenizedTexts, is_duplicated

REPEAT_WINDOW = 8

# Markup and table symbols, sentence terminators, and characters allowed after a terminator.
_SYMBOLS = b"#*$%&|<>"
_SENTENCE_TERMINATORS = tuple(".!?…。！？؟।")
_CLOSING_CHARS = " \t\v\f\r\"')]»”’"

# Letters, optionally joined by hyphens or apostrophes and surrounded by ordinary punctuation.
_PLAIN_WORD_PATTERN = (
    r"""^["'(\[«“‘¿¡]?[\pL\pM]+(?:['’-][\pL\pM]+)*["')\]»”’]?[.,;:!?]?["')\]»”’]?$"""
)

TEXT_METRICS = {
    "n_words": "stretches between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of markup and tables",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of eight that the text has twice or more",
    "n_lines": "lines with a word",
    "n_sentence_lines": "lines that end like a sentence",
    "n_plain_words": "words of letters with ordinary punctuation",
    "n_small_words": "plain words of up to three characters, which are mostly function words",
    "n_capital_words": "words of two or more characters whose letters are all capitals",
    "n_top_word": "uses of the most frequent word",
}


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_key`` and the ``TEXT_METRICS`` (all 0 for null or empty texts)."""
    schema = ", ".join(f"{name} bigint" for name in TEXT_METRICS)
    return map_texts(
        select_texts(docs, text_key()),
        _compute_batch_metrics,
        schema,
        keeps=["text_key"],
    )


def _compute_batch_metrics(texts: pa.Array) -> dict:
    words = TokenizedTexts(texts)

    def map_words(kernel, *args) -> np.ndarray:
        return kernel(words.distinct, *args).to_numpy(zero_copy_only=False)[words.codes]

    lengths = map_words(pc.utf8_length)
    is_plain = map_words(pc.match_substring_regex, _PLAIN_WORD_PATTERN)
    symbol_offsets = np.flatnonzero(
        np.isin(np.frombuffer(words.data, np.uint8), list(_SYMBOLS))
    )
    n_lines, n_dup_lines, n_sentence_lines = zip(
        *map(_count_line_stats, texts.to_pylist())
    )
    return {
        "n_words": words.counts,
        "word_chars": words.totals(lengths),
        "n_symbols": np.diff(np.searchsorted(symbol_offsets, words.text_starts)),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": words.totals(_in_repeated_window(words)),
        "n_lines": n_lines,
        "n_sentence_lines": n_sentence_lines,
        "n_plain_words": words.totals(is_plain),
        "n_small_words": words.totals(is_plain & (lengths <= 3)),
        "n_capital_words": words.totals(map_words(pc.utf8_is_upper) & (lengths > 1)),
        "n_top_word": _top_word_counts(words),
    }


def _count_line_stats(text: str) -> tuple[int, int, int]:
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    n_sentences = sum(
        line.rstrip(_CLOSING_CHARS).endswith(_SENTENCE_TERMINATORS) for line in lines
    )
    return len(lines), len(lines) - len(set(lines)), n_sentences


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    starts, hashes = words.windows(REPEAT_WINDOW)
    repeat_starts = starts[is_duplicated(hashes + words.rows[starts].astype(np.uint64))]
    return range_coverage_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words))


def _top_word_counts(words: TokenizedTexts) -> np.ndarray:
    row_word_keys, frequencies = np.unique(
        words.rows << 32 | words.codes, return_counts=True
    )
    max_counts = np.zeros_like(words.counts)
    np.maximum.at(max_counts, row_word_keys >> 32, frequencies)
    return max_counts
