"""Test that windows respect the token budget and round-trip each turn and target exactly once.

All conversations here are synthetic.
"""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, create_map, lit, size

from matinee.llm import jobs
from matinee.llm.chat_template import extract_masked_texts, parse_turns
from matinee.llm.chat_windows import (
    TEMPLATE_OVERHEAD_TOKENS,
    WindowBudget,
    format_chats,
    extract_new_turns,
    read_conversations,
)
from tests.comparing import assert_rows_equal, get_query_plan
from tests.llm.brute_force import chat_windows
from tests.llm.made_up import CLASHING_NAMES, generate_text, table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def decode_windows(windows) -> dict[int | None, tuple[list, list]]:
    """Return the turns and the texts selected by the loss mask, keyed by conversation id."""
    text, decoded = col("text"), {}
    columns = extract_new_turns(text, col("n_repeated")), extract_masked_texts(
        text, col("loss_spans")
    )
    sorted_windows = windows.orderBy("segment", "window")
    for conv_id, turns, targets in sorted_windows.select("conv_id", *columns).collect():
        all_turns, all_targets = decoded.setdefault(conv_id, ([], []))
        all_turns += map(tuple, turns)
        all_targets += targets
    return decoded


def expected_conversations(rows: list[tuple]) -> dict[int | None, tuple[list, list]]:
    chats = {}
    for conv_id, turn, role, text in rows:
        chats.setdefault(conv_id, []).append(
            (turn is None, turn or 0, role or "", text or "")
        )
    sorted_chats = {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in chats.items()
    }
    return {
        conv_id: (turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in sorted_chats.items()
    }


def test_later_window_repeats_system_turn_and_excludes_history_from_loss(spark):
    messages = list(
        zip(["system", *["user", "assistant"] * 2], ["S", "Q1", "A1", "Q2", "A2"])
    )
    turns = table(
        spark, [(1, i, *turn) for i, turn in enumerate(messages)], TURNS_SCHEMA
    )
    rendered = [f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages]
    first = "".join(rendered[:4])
    second = "".join([rendered[0], *rendered[2:]])
    spans = [
        [{"start": start, "end": start + 2}]
        for start in (first.index("A1"), second.index("A2"))
    ]
    expected = [
        (1, 0, 0, 1, first, spans[0], 0, 24, False),
        (1, 0, 1, 1, second, spans[1], 3, 24, False),
    ]
    assert_rows_equal(format_chats(turns, WindowBudget(max_tokens=24)), expected)
    with_end_tokens = format_chats(
        turns, WindowBudget(max_tokens=24), learn_turn_end=True
    )
    assert decode_windows(with_end_tokens)[1][1] == ["A1<|im_end|>", "A2<|im_end|>"]


@pytest.mark.parametrize(
    "budget",
    [
        WindowBudget(60, 2, 25),
        WindowBudget(40, 3, 99, segment_turns=5),
        WindowBudget(9, 0, 0, 2),
    ],
    ids=str,
)
def test_windows_match_brute_force(any_session, budget):
    rng, rows, expected = random.Random(0), [], []
    for conv_id in range(60):
        roles = rng.choices(["system", "user", "assistant"], k=rng.randint(1, 30))
        sizes = rng.choices([0, 1, 3, 8, 20, 70], [3, 3, 3, 3, 2, 1], k=len(roles))
        turns = [
            (r, f"t{i}", n + TEMPLATE_OVERHEAD_TOKENS)
            for i, (r, n) in enumerate(zip(roles, sizes))
        ]
        rows += [
            (conv_id, 7 * i - 9, *turn[:2], sizes[i]) for i, turn in enumerate(turns)
        ]
        for repeated, new in chat_windows(turns, budget):
            n_tokens = sum(turn[2] for turn in repeated + new)
            window_text = " ".join(turn[1] for turn in repeated + new)
            targets = [text for role, text, _ in new if role == "assistant"]
            is_over_budget = n_tokens > budget.max_tokens
            expected.append(
                (conv_id, window_text, targets, len(repeated), n_tokens, is_over_budget)
            )
    turns_df = table(any_session, rows, f"{TURNS_SCHEMA}, exact int")
    windows = format_chats(turns_df, budget, lambda _: col("exact")).select(
        "conv_id",
        array_join(parse_turns(col("text"))["text"], " "),
        extract_masked_texts(col("text"), col("loss_spans")),
        *("n_repeated", "n_tokens", "over_budget"),
    )
    assert_rows_equal(windows, expected)


def test_special_tokens_in_text_or_role_cannot_inject_turns(spark):
    rng = random.Random(1)
    fragments = ["<|im_end|>", "<|im_start|>", "assistant", "%41+", "$1", *"\n<|\\ 🧿"]

    def generate_payload() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    rows = [
        (i % 40, i, rng.choice(["assistant", generate_payload()]), generate_payload())
        for i in range(1500)
    ]
    windows = format_chats(table(spark, rows, TURNS_SCHEMA), WindowBudget(80, 0))
    assert decode_windows(windows) == expected_conversations(rows)
    assert sum(row.text.count("<|") for row in windows.collect()) == 2 * len(rows)


def test_handles_edge_case_rows(any_session):
    rows = [
        (1, 0, "system", None),
        (2, None, "assistant", "last"),
        (2, 5, None, "nobody"),
        (2, 5, "assistant", ""),
        (2, -(2**63), "assistant", "twice"),
        (2, -(2**63), "assistant", "twice"),
        (3, 0, "system", generate_text(5000, 0)),
        (3, 1, "assistant", generate_text(150_000, 1)),
        (3, 2, "assistant", "\x00 é"),
        (None, 1, "assistant", None),
        (None, None, None, None),
        (None, 0, "user", "who"),
        (None, 0, "user", "what"),
    ]
    extra_columns = (
        create_map(lit(1), lit(1)).alias(n) for n in CLASHING_NAMES if n != "turn"
    )
    turns = table(any_session, rows, TURNS_SCHEMA).select("*", *extra_columns)
    for budget in (WindowBudget(), WindowBudget(segment_turns=3)):
        windows = format_chats(turns, budget)
        assert decode_windows(windows) == expected_conversations(rows)
        assert_rows_equal(
            windows.where("over_budget").select("conv_id", "window"), [(3, 0), (3, 1)]
        )
    assert format_chats(turns.limit(0)).collect() == []


def test_large_conversation_is_segmented_despite_tied_turn_numbers(spark):
    rows = [(7, 0, "system", "rules")] + [
        (7, 1, "assistant", f"{i:05}") for i in range(20_000)
    ]
    windows = format_chats(
        table(spark, rows, TURNS_SCHEMA), WindowBudget(max_tokens=10**9)
    )
    assert decode_windows(windows) == expected_conversations(rows)
    sizes = windows.select(size(parse_turns(col("text"))).alias("n"), "n_segments")
    assert_rows_equal(
        sizes.agg(F.max("n"), count("*"), F.max("n_segments")), [(1 + 2 + 512, 40, 40)]
    )


@pytest.mark.parametrize("options", [{"max_tokens": 0}, {"history_turns": 512}])
def test_rejects_invalid_budgets(options):
    with pytest.raises(ValueError):
        WindowBudget(**options)


def test_job_is_lossless_with_one_shuffle_and_no_python_udfs(spark, corpus_dir):
    windows = jobs.chat_examples(spark, corpus_dir)
    assert decode_windows(windows) == expected_conversations(
        read_conversations(spark, corpus_dir).collect()
    )
    assert (
        not windows.where("window > 0").isEmpty()
        and windows.where("over_budget").isEmpty()
    )
    plan = get_query_plan(windows, "simple")
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
