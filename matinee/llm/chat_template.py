r"""Column expressions for rendering and parsing the ChatML template.

A turn is ``<|im_start|>role\ntext<|im_end|>\n``. Every special token begins with ``<|``, so text is
escaped by inserting a backslash between those two characters, in addition to any backslashes
already there. Escaped text cannot open or close a turn, and removing one backslash restores it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


def escape(text: Column) -> Column:
    """Escape all special tokens in a text."""
    escaped = regexp_replace(text, r"<(?=\\*+\|)", r"<\\")
    return when(text.contains("<"), escaped).otherwise(text)


def unescape(text: Column) -> Column:
    """Reverse ``escape``, restoring the original text."""
    unescaped = regexp_replace(text, r"<\\(?=\\*+\|)", "<")
    return when(text.contains("<"), unescaped).otherwise(text)


def render_turn_header(role: Column) -> Column:
    """Render the header before a turn's text. The role is URL-encoded so that it stays one word."""
    return concat(lit(TURN_START), url_encode(role), lit("\n"))


def render_turn(role: Column, text: Column) -> Column:
    """Render a complete turn: header, escaped text and end marker."""
    return concat(render_turn_header(role), escape(text), lit(f"{TURN_END}\n"))


def parse_turns(formatted: Column) -> Column:
    """Parse ChatML text into an array of each turn's original ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, "\n", 1)
        role = url_decode(substr(header, lit(len(TURN_START) + 1)))
        text = unescape(substr(turn, length(header) + 2))
        return struct(role.alias("role"), text.alias("text"))

    return transform(
        array_remove(split(formatted, rf"\Q{TURN_END}\E\n"), ""), parse_turn
    )


def extract_masked_texts(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text covered by each span of a loss mask."""

    def extract_span(span: Column) -> Column:
        return substr(formatted, span["start"] + 1, span["end"] - span["start"])

    return transform(transform(spans, extract_span), unescape)
