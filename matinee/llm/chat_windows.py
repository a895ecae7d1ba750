"""Format conversations as size-bounded training examples, using only DataFrame functions.

Prefix sums of token counts are used to split a conversation at turn boundaries into *windows* that
fit a token budget. Each window starts with the system turn and some recent history, and its loss
mask covers only the assistant responses that did not appear in an earlier window.

Long conversations are first split into *segments* with a fixed number of turns, each with a copy of
the turns its first window may repeat. As a result, no task or row holds more than one segment.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    first,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode_outer,
    row_number,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from matinee.llm.chat_template import (
    TURN_END,
    render_turn_header,
    parse_turns,
    render_turn,
)
from matinee.llm.documents import sanitized_text
from matinee.operators.joins import attach
from matinee.operators.ranking import add_row_numbers
from matinee.operators.staging import stage

# Per-turn overhead: the start and end markers, the role and two newlines.
TEMPLATE_OVERHEAD_TOKENS = 5

_SEGMENT_KEYS = ["conv_id", "segment"]
_TURN_ORDER = ["lacks_turn", "turn", "role", "text", "tokens"]


@dataclass(frozen=True)
class WindowBudget:
    """Limits on a window's size (``max_tokens``) and on the history turns and tokens it repeats.

    A window also ends after every ``segment_turns`` turns of a conversation.
    """

    max_tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256
    segment_turns: int = 512

    def __post_init__(self):
        if self.max_tokens < 1 or self.history_tokens < 0:
            raise ValueError(
                "A window takes at least one token, and its history at least none."
            )
        if not 0 <= self.history_turns < self.segment_turns:
            raise ValueError(
                "The history must be shorter than a segment, and cannot be negative."
            )


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table, one row per turn: ``conv_id``, ``turn``, ``role``, ``text``."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def estimated_tokens(text: Column) -> Column:
    """Estimate the token count as one token per four bytes, a heuristic for subword tokenizers."""
    return ceil(octet_length(text) / 4)


def format_chats(
    turns_df: DataFrame,
    budget: WindowBudget = WindowBudget(),
    count_tokens: Callable[[Column], Column] = estimated_tokens,
    learn_turn_end: bool = False,
) -> DataFrame:
    """Split conversations into windows, one row each, sequenced by ``segment`` and ``window``.

    ``text`` is the window rendered with the chat template, and ``n_tokens`` is its token count.
    ``loss_spans`` holds the ``start`` and exclusive ``end`` offsets, in code points, of each new
    assistant response, including the end marker if ``learn_turn_end`` is set. The first
    ``n_repeated`` turns are context: the conversation's first turn if it is a system turn, plus as
    much history as fits the budget alongside the next turn. ``n_segments`` is the number of
    segments in the conversation.

    ``count_tokens`` returns the token count of a text. To use exact tokenizer counts, add them as a
    column of ``turns_df`` and return that column. Text is never truncated: an oversized turn gets
    its own window, flagged ``over_budget``.

    Null texts and roles are treated as empty. Turns are ordered by ``turn``, with nulls last and
    ties broken by role and text; duplicate rows are kept as separate turns. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input produces empty
    output.
    """
    normalized_df = turns_df.select(
        "conv_id",
        col("turn").isNull().alias("lacks_turn"),
        "turn",
        make_valid_utf8(coalesce(col("role").cast("string"), lit(""))).alias("role"),
        sanitized_text(),
        (
            zeroifnull(count_tokens(sanitized_text())).cast("bigint")
            + TEMPLATE_OVERHEAD_TOKENS
        ).alias("tokens"),
    )
    windows_df = _pack_windows(
        _with_prefix_sums(_assign_segments(normalized_df, budget), budget)
    )
    window_turns = col("shown")
    n_tokens = aggregate(
        window_turns["tokens"], lit(0).cast("bigint"), lambda acc, n: acc + n
    )
    return windows_df.select(
        *_SEGMENT_KEYS,
        "window",
        "n_segments",
        array_join(window_turns["rendered"], "").alias("text"),
        _build_loss_spans(window_turns, col("n_repeated"), learn_turn_end).alias(
            "loss_spans"
        ),
        "n_repeated",
        n_tokens.alias("n_tokens"),
        (n_tokens > budget.max_tokens).alias("over_budget"),
    )


def extract_new_turns(text: Column, n_repeated: Column) -> Column:
    """Parse a window's text and return its turns, excluding those repeated as context."""
    return F.filter(parse_turns(text), lambda _, i: i >= n_repeated)


def _assign_segments(turns_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn a ``segment``, and copy turns into the later segments that may repeat them.

    If a segment's first turn is flagged ``may_lead``, it is the conversation's system turn.
    """
    size = budget.segment_turns
    chat_key = struct("conv_id").alias("chat")
    is_system = col("role") == "system"
    single_segment_cols = dict(
        segment=lit(0), n_segments=lit(1), is_copy=lit(False), may_lead=is_system
    )
    long_chats = stage(turns_df.groupBy(chat_key).count().where(col("count") > size))
    if not long_chats.n_rows:
        return turns_df.withColumns(single_segment_cols)
    keyed_df = turns_df.select("*", chat_key)
    short_df, long_df = (
        attach(keyed_df, long_chats, "chat", how) for how in ("left_anti", "left_semi")
    )
    numbered_df = add_row_numbers(long_df, ["conv_id", *_TURN_ORDER], "number")
    chat_stats_df = numbered_df.groupBy("chat").agg(
        F.min("number").alias("first"),
        ceil(count("*") / size).cast("int").alias("n_segments"),
    )
    turn_idx = col("number") - col("first")
    last_segment = col("n_segments") - 1
    base_segment, overlap_segment = (
        floor((turn_idx + n) / size).cast("int") for n in (0, budget.history_turns)
    )
    end_segment = when(col("may_lead"), last_segment).otherwise(
        least(overlap_segment, last_segment)
    )
    segmented_df = (
        attach(numbered_df, chat_stats_df, "chat", spread_by=["number"])
        .withColumn("may_lead", is_system & (turn_idx == 0))
        .withColumn("segment", explode(sequence(base_segment, end_segment)))
        .withColumn("is_copy", col("segment") != base_segment)
    )
    return (
        short_df.withColumns(single_segment_cols)
        .unionByName(segmented_df.drop("number", "first"))
        .drop("chat")
    )


def _with_prefix_sums(turns_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Add each turn's cumulative token count (``through``) and the bounds of a window starting there.

    That window would repeat ``n_history`` turns and extend until the prefix sum exceeds ``limit``.
    """
    window_spec = Window.partitionBy(*_SEGMENT_KEYS).orderBy(
        desc("is_copy"), *_TURN_ORDER
    )
    cumulative_spec = window_spec.rowsBetween(Window.unboundedPreceding, 0)
    tokens = col("tokens")
    system_tokens = col("retained")
    offset = col("before")
    prefix_sums_df = turns_df.withColumns(
        {
            "place": row_number().over(window_spec),
            "through": F.sum(tokens).over(cumulative_spec),
            "retained": first(when(col("may_lead"), tokens).otherwise(0)).over(
                cumulative_spec
            ),
        }
    ).withColumn("before", col("through") - tokens)
    history_budget = least(
        lit(budget.history_tokens), budget.max_tokens - system_tokens - tokens
    )
    recent_offsets = collect_list(offset).over(
        window_spec.rowsBetween(-budget.history_turns, 0)
    )
    min_offset = least(greatest(offset - history_budget, system_tokens), offset)
    start_offsets = F.filter("recent", lambda start: start >= min_offset)
    return prefix_sums_df.withColumn("recent", recent_offsets).withColumns(
        {
            "n_history": F.size(start_offsets) - 1,
            "limit": array_min(start_offsets) + budget.max_tokens - system_tokens,
            "may_open": ~col("is_copy") & (offset >= system_tokens),
        }
    )


def _pack_windows(prefix_sums_df: DataFrame) -> DataFrame:
    """Greedily pack each segment's turns into windows. ``shown`` holds each window's turns."""
    turn = struct(
        *("place", "may_open", "through", "limit", "n_history", "tokens"),
        (col("role") == "assistant").alias("is_answer"),
        length(render_turn_header(col("role"))).alias("n_opening"),
        render_turn(col("role"), col("text")).alias("rendered"),
    )
    segments_df = prefix_sums_df.groupBy(*_SEGMENT_KEYS).agg(
        F.max("n_segments").alias("n_segments"),
        (F.max("retained") > 0).cast("int").alias("n_system"),
        sort_array(collect_list(turn)).alias("turns"),
    )
    turns = col("turns")
    window_start = col("opener")
    n_system = col("n_system")
    empty_starts = array().cast("array<int>")

    def start_window_if_full(starts: Column, next_turn: Column) -> Column:
        limit = get(turns, try_element_at(starts, lit(-1)) - 1)["limit"]
        is_start = next_turn["may_open"] & (
            next_turn["through"] > coalesce(limit, lit(0))
        )
        return when(is_start, array_append(starts, next_turn["place"])).otherwise(
            starts
        )

    # A conversation with only a system turn has no window start, but still produces one window.
    segment_end = F.size(turns) + 1
    n_history = zeroifnull(get(turns, window_start - 1)["n_history"])
    start = coalesce(window_start, segment_end) - n_history
    end = coalesce(get("openers", col("window") + 1), segment_end)
    window_turns = concat(
        F.slice(turns, 1, n_system), F.slice(turns, start, end - start)
    )
    is_continuation = (col("segment") > 0) | (col("window") > 0)
    return (
        segments_df.withColumn(
            "openers", aggregate(turns, empty_starts, start_window_if_full)
        )
        .select("*", posexplode_outer("openers").alias("window", "opener"))
        .select(
            *_SEGMENT_KEYS,
            zeroifnull("window").alias("window"),
            "n_segments",
            window_turns.alias("shown"),
            when(is_continuation, n_system + n_history)
            .otherwise(0)
            .alias("n_repeated"),
        )
    )


def _build_loss_spans(
    window_turns: Column, n_repeated: Column, learn_turn_end: bool
) -> Column:
    excluded_suffix_len = 1 if learn_turn_end else 1 + len(TURN_END)

    def make_state(n_turns: Column, n_chars: Column, spans: Column) -> Column:
        return struct(
            n_turns.alias("n_turns"), n_chars.alias("n_chars"), spans.alias("spans")
        )

    def add_turn(acc: Column, turn: Column) -> Column:
        end = acc["n_chars"] + length(turn["rendered"])
        spans = acc["spans"]
        start = acc["n_chars"] + turn["n_opening"]
        span = struct(start.alias("start"), (end - excluded_suffix_len).alias("end"))
        is_target = turn["is_answer"] & (acc["n_turns"] >= n_repeated)
        spans = when(is_target, array_append(spans, span)).otherwise(spans)
        return make_state(acc["n_turns"] + 1, end, spans)

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    return aggregate(window_turns, make_state(lit(0), lit(0), empty_spans), add_turn)[
        "spans"
    ]
