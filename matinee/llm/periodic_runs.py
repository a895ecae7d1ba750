"""Detect and collapse periodic runs: spans of text that repeat the same sequence of words.

Such repetition loops occur in generated and scraped text, with periods from one word to whole
pages. Each text is processed independently, so this takes a single pass with no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, get

from matinee.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    range_coverage_mask,
    map_texts,
)
from matinee.llm.lyndon import find_maximal_runs
from matinee.llm.words import TokenizedTexts, is_duplicated
from matinee.operators.arrays import ranges

MIN_RUN_WORDS = 12

_RESULT_SCHEMA = (
    "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
    "n_dropped bigint, text string"
)


def collapse_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Collapse each periodic run in a text to its first period.

    Returns ``doc_id``, ``n_words``, ``runs``, ``n_dropped`` and the collapsed ``text``.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run has a ``start``
    and a ``length`` of at least ``min_words`` and at least twice its smallest ``period``. It is
    maximal, so no adjacent word can extend it. Runs may overlap or nest, and are sorted by start,
    then by period. A word is dropped, along with its preceding whitespace, if it falls after the
    first period of any run; everything else is preserved verbatim.

    A null text is treated as empty and has no runs. Texts are never truncated. Every input row
    produces one result, even if its id is null or duplicated, and other columns are ignored.
    """
    if min_words < 2:
        raise ValueError(f"A run takes at least two words, not {min_words}.")
    return map_texts(
        docs,
        lambda texts: _collapse_batch(TokenizedTexts(texts), min_words),
        _RESULT_SCHEMA,
    )


def longest_run(runs: Column) -> Column:
    """Return a text's longest run, or null if it has none. Ties go to the first run listed."""
    lengths = runs["length"]
    return get(runs, array_position(lengths, array_max(lengths)).cast("int") - 1)


def _collapse_batch(words: TokenizedTexts, min_words: int) -> dict:
    positions, bounds = _find_candidate_spans(words, min_words)
    starts, periods, lengths = find_maximal_runs(
        words.codes[positions], bounds, min_words
    ).T
    starts = positions[starts]
    rows = words.rows[starts]
    fields = {
        "start": starts - words.bounds[rows],
        "length": lengths,
        "period": periods,
    }
    runs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    is_dropped = range_coverage_mask(starts + periods, starts + lengths, len(words))
    return {
        "n_words": words.counts,
        "runs": to_list_array(runs, np.bincount(rows, minlength=len(words.counts))),
        "n_dropped": words.totals(is_dropped),
        "text": _drop_words(words, is_dropped),
    }


def _find_candidate_spans(
    words: TokenizedTexts, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of words that could be in a run, and their contiguous spans' bounds.

    A run shifted by its period matches itself over at least half its length. Each of its words is
    therefore in a window of half the minimum length that occurs at least twice in the text, so this
    prefilter never misses or truncates a run.
    """
    window_size = (min_words + 1) // 2
    window_starts, hashes = words.windows(window_size)
    repeated_starts = window_starts[
        is_duplicated(hashes + words.rows[window_starts].astype(np.uint64))
    ]
    starts, ends = _find_flagged_spans(
        range_coverage_mask(repeated_starts, repeated_starts + window_size, len(words)),
        words.bounds,
    )
    is_long_enough = ends - starts >= min_words
    span_lengths = (ends - starts)[is_long_enough]
    return ranges(starts[is_long_enough], span_lengths), lengths_to_offsets(
        span_lengths
    )


def _find_flagged_spans(
    flags: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of contiguous spans of true flags, split at ``bounds``."""
    is_continuation = np.zeros(len(flags) + 1, bool)
    is_continuation[1:-1] = flags[:-1] & flags[1:]
    is_continuation[bounds] = False
    return (
        np.flatnonzero(flags & ~is_continuation[:-1]),
        np.flatnonzero(flags & ~is_continuation[1:]) + 1,
    )


def _drop_words(words: TokenizedTexts, is_dropped: np.ndarray) -> pa.Array:
    """Remove the flagged words from each text. The first word of a text must not be flagged."""
    span_starts, span_ends = _find_flagged_spans(is_dropped, words.bounds)
    cut_starts = words.ends[span_starts - 1]
    cut_ends = words.ends[span_ends - 1]
    kept_ranges = zip([0, *cut_ends], [*cut_starts, len(words.data)])
    kept_bytes = b"".join(words.data[start:end] for start, end in kept_ranges)
    n_bytes_removed = lengths_to_offsets(cut_ends - cut_starts)[
        np.searchsorted(cut_ends, words.text_starts, side="right")
    ]
    buffers = [
        None,
        pa.py_buffer(words.text_starts - n_bytes_removed),
        pa.py_buffer(kept_bytes),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(words.counts), buffers).cast(
        pa.string()
    )
