"""Test that spaced seeds find exactly the same overlaps as brute-force alignment."""

import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from matinee.llm import decontamination, jobs
from matinee.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.comparing import assert_rows_equal
from tests.llm.brute_force import is_contaminated
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    generate_text,
    replace_words,
    table,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def test_flags_up_to_two_substitutions_but_not_three(spark):
    item = generate_text(13, 0)
    changes = [positions for n in range(4) for positions in combinations(range(13), n)]
    rows = [
        (i, f"{generate_text(i % 4, i + 1)} {replace_words(item, c)}")
        for i, c in enumerate(changes)
    ]
    flags = flag_contaminated(
        table(spark, rows), table(spark, [(7, item)], ITEMS_SCHEMA)
    )
    flagged = [
        (i, True, 1, 7, 13 - len(c), 0) for i, c in enumerate(changes) if len(c) < 3
    ]
    assert_rows_equal(
        flags,
        flagged + [(i, False, 0, None, 0, 0) for i in range(len(flagged), len(rows))],
    )


def test_locates_leak_ignoring_case_and_punctuation(spark):
    item = generate_text(40, 0)
    quoted = ",\n".join(replace_words(item, [15, 21]).upper().split()[10:30])
    docs = table(
        spark,
        [
            (1, f"{generate_text(5, 1)}: “{quoted}” {generate_text(5, 2)}"),
            (2, generate_text(30, 3)),
        ],
    )
    leaks = find_leaks(docs, table(spark, [(9, item), (8, item + "?")], ITEMS_SCHEMA))
    columns = "doc_id", "item_id", "doc_start", "item_start", "n_words", "n_equal"
    assert_rows_equal(leaks.select(*columns), [(1, 8, 5, 10, 20, 18)])


def test_small_vocabulary_texts_match_brute_force(any_session):
    rng = random.Random(0)
    items = [
        (i, " ".join(rng.choices("abc", k=n)))
        for i, n in enumerate([5, 8, 10, 11, 12, 30])
    ]
    rows = [(i, " ".join(rng.choices("abc", k=rng.randrange(200)))) for i in range(200)]
    flags = flag_contaminated(
        table(any_session, rows), table(any_session, items, ITEMS_SCHEMA)
    )
    matches = {
        i: [is_contaminated(text, item) for _, item in items] for i, text in rows
    }
    expected = [
        (i, sum(other_matches), int(short_match))
        for i, (short_match, *other_matches) in matches.items()
    ]
    assert 20 < sum(n > 0 for _, n, _ in expected) < 180
    assert_rows_equal(flags.select("doc_id", "n_items", "n_slight_items"), expected)


def test_shared_instruction_is_verified_once_per_document(spark, monkeypatch):
    instruction = generate_text(16, 0)
    verify = decontamination._verified
    candidate_counts = []

    def verify_spy(candidates, config):
        candidate_counts.append(candidates.count())
        return verify(candidates, config)

    monkeypatch.setattr(decontamination, "_verified", verify_spy)
    questions = [" ".join(f"q{i}w{n}" for n in range(15)) for i in range(500)]
    items = [
        (i + 1, f"{instruction} {question}") for i, question in enumerate(questions)
    ]
    rows = [
        (i, f"{generate_text(20, i + 1)} {instruction} {generate_text(20, i + 200)}")
        for i in range(100)
    ]
    docs = table(spark, [*rows, (100, items[76][1])])
    flags = flag_contaminated(docs, table(spark, items, ITEMS_SCHEMA))
    expected = [(i, 1, 16) for i in range(100)] + [(100, 77, 31)]
    assert_rows_equal(flags.select("doc_id", "item_id", "n_equal"), expected)
    assert candidate_counts == [100 + 2]


def test_items_with_shared_phrase_match_brute_force(any_session):
    rng = random.Random(1)
    phrase = generate_text(9, 0)

    def pad_randomly(text: str, pad_limit: int) -> str:
        before, after = (
            rng.choices("abcdefgh", k=rng.randrange(pad_limit)) for _ in range(2)
        )
        return " ".join([*before, text, *after])

    items = {
        i: pad_randomly(f"{phrase} {rng.choice('abcdefgh')}", 5) for i in range(12)
    }
    texts = {
        i: pad_randomly(replace_words(phrase, rng.sample(range(9), i % 3)), 7)
        for i in range(300)
    }
    docs = table(any_session, list(texts.items()))
    leaks = find_leaks(docs, table(any_session, list(items.items()), ITEMS_SCHEMA))
    pairs = {tuple(row) for row in leaks.select("doc_id", "item_id").collect()}
    expected = {
        (i, j)
        for i, text in texts.items()
        for j, item in items.items()
        if is_contaminated(text, item)
    }
    assert pairs <= expected and {i for i, _ in pairs} == {i for i, _ in expected}
    assert 30 < len({i for i, _ in expected}) < 270


def test_short_items_require_full_match_and_minimum_characters(any_session):
    items = [
        (1, generate_text(7, 1)),
        (2, generate_text(4, 2)),
        (3, "q" * 20),
        (4, "q" * 19),
        (5, "it is so"),
    ]
    rows = [(i, f"{generate_text(i - 1, 50)} {item.upper()}.") for i, item in items]
    rows += [
        (6, replace_words(generate_text(7, 1), [6])),
        (7, f"{generate_text(4, 2)} {generate_text(30, 7)}"),
    ]
    flags = flag_contaminated(
        table(any_session, rows), table(any_session, items, ITEMS_SCHEMA)
    )
    flagged = flags.where("contaminated").select("doc_id", "item_id", "n_equal")
    assert_rows_equal(flagged, [(1, 1, 7), (2, 2, 4), (3, 3, 1), (7, 2, 4)])


def test_very_short_item_matches_are_reported_but_dropped_only_on_request(spark):
    docs = table(spark, [(1, "Quiz: who baked bread? Nobody."), (2, "Who baked cake?")])
    benchmark = table(spark, [(4, "Who baked bread?")], ITEMS_SCHEMA)
    assert_rows_equal(
        find_leaks(docs, benchmark).select("doc_id", "is_slight"), [(1, True)]
    )
    assert drop_contaminated(docs, benchmark).count() == 2
    assert_rows_equal(
        drop_contaminated(docs, benchmark, drop_slight=True).select("doc_id"), [(2,)]
    )


def test_scripts_without_spaces_are_compared_by_character(spark):
    # These questions are synthetic test data.
    chinese = "一列火车每小时行驶八十公里，三小时走多远"
    japanese = "りんごを3つかうといくらになりますか"
    rows = [
        (1, f"请问{chinese.replace('八', '九')}呢"),
        (2, f"Q{japanese}A"),
        (3, chinese[::-1]),
    ]
    benchmark = table(spark, [(1, chinese), (2, japanese)], ITEMS_SCHEMA)
    flags = flag_contaminated(table(spark, rows), benchmark).select(
        "doc_id", "item_id", "n_equal"
    )
    assert_rows_equal(flags, [(1, 1, 18), (2, 2, 18), (3, None, 0)])


def test_handles_edge_case_documents_and_items(any_session):
    ending = " ".join(generate_text(150_000, seed=9008).split()[-13:])
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (None, generate_text(20, seed=1)),
        (5, ending),
        (5, ending),
    ]
    docs = with_clashing_columns(table(any_session, EDGE_CASE_ROWS))
    benchmark = table(any_session, [*items, (6, "la " * 20)], ITEMS_SCHEMA)
    flagged = (
        flag_contaminated(docs, benchmark)
        .where("contaminated")
        .select("doc_id", "item_id")
    )
    assert_rows_equal(flagged, [(9006, 6), (9008, 5), (9009, None), (None, None)])
    clean_docs = drop_contaminated(docs, benchmark)
    assert (
        clean_docs.dtypes == docs.dtypes
        and clean_docs.count() == len(EDGE_CASE_ROWS) - 4
    )
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(EDGE_CASE_ROWS)


@pytest.mark.parametrize("masks", [("1111111",), ("0111",), ()])
def test_rejects_masks_that_could_miss_an_overlap(masks):
    with pytest.raises(ValueError, match="mask"):
        OverlapConfig(masks=masks)


def test_job_flags_all_verbatim_matches_without_false_positives(
    spark, corpus_dir, corpus
):
    items = pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pydict()
    items, texts = dict(zip(items["item_id"], items["text"])), dict(corpus)
    flags = jobs.benchmark_contamination(spark, corpus_dir).collect()
    flagged = {row.doc_id: row.item_id for row in flags if row.contaminated}
    verbatim_ids = {
        i for i, text in corpus if any(item in text for item in items.values())
    }
    assert len(flags) == len(corpus) and verbatim_ids and verbatim_ids <= set(flagged)
    assert all(
        is_contaminated(texts[doc_id], items[item_id])
        for doc_id, item_id in flagged.items()
    )
