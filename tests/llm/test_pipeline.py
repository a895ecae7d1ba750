"""Tests for the end-to-end pipeline and for behavior shared by all corpus jobs."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import length, raise_error

import corpus_pipeline
from matinee.jobs import discover_jobs
from matinee.llm import jobs
from matinee.llm.documents import read_documents
from matinee.llm.near_duplicates import group_near_duplicates
from matinee.llm.repeats import remove_repeats
from matinee.sources.store import Store
from tests.comparing import assert_rows_equal
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    generate_text,
    replace_words,
    table,
    with_clashing_columns,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
JOBS = list(discover_jobs(jobs).values())
BENCHMARK_TEXT = generate_text(30, seed=-1)


def write_corpus(spark, data_dir: Path, rows: list[tuple]) -> str:
    docs = table(spark, rows, DOCUMENTS_SCHEMA).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    with_clashing_columns(docs).write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = table(
        spark, [(1, BENCHMARK_TEXT)] if rows else [], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    table(spark, [], TURNS_SCHEMA).write.parquet(
        str(data_dir / "conversations.parquet")
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, library, tmp_path):
    footer = generate_text(6, seed=-2)
    languages = ["north", "south"] * 20
    clean_texts = {
        i: generate_text(80, 100 + i, lang) for i, lang in enumerate(languages)
    }
    rows = [
        (i, f"{text}\n{footer}", languages[i], "web") for i, text in clean_texts.items()
    ]
    rows += [
        (50, generate_text(80, 0, "east"), None, "web"),
        (51, None, "north", None),
        (52, footer, "north", "web"),
        (53, replace_words(clean_texts[2], [40]), "north", "web"),
        (
            54,
            f"{generate_text(60, 54)} {replace_words(BENCHMARK_TEXT, [3, 11, 19, 27])}",
            None,
            "web",
        ),
        rows[5],
    ]
    body = [generate_text(20, 200 + line) for line in range(10)]
    for i in range(8):
        near_duplicate = "\n".join(
            [*body[:i], replace_words(body[i], [i]), *body[i + 1 :]]
        )
        rows.append((60 + i, f"{near_duplicate}\n{footer}", "north", "web"))
        clean_texts.setdefault(60, near_duplicate)
    data_dir = write_corpus(spark, tmp_path, rows)
    tokens_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "work"))

    input_dtypes = spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
    remaining_ids = [r[0] for r in rows]
    dropped_ids_by_stage = [(50, 51), (52,), (53, 5, *range(61, 68)), (54,)]
    for (name, _), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        stage_df = Store(spark, str(tmp_path / "work")).latest(name)
        assert (
            stage_df.dtypes == input_dtypes
            and stage_df.where("n_chars != length(text)").isEmpty()
        )
        assert_rows_equal(
            stage_df.select("doc_id"), [(doc_id,) for doc_id in remaining_ids]
        )
    expected_tokens = {
        i: library.encode(t, add_eos=True)
        for i, t in (clean_texts | {0: rows[0][1]}).items()
    }
    assert_rows_equal(
        tokens_df, [(i, ids, len(ids), True) for i, ids in expected_tokens.items()]
    )


def test_rerun_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    calls = []

    def fail_on_second_call(spark, docs, sf_dir):
        calls.append(len(calls))
        return docs.where(raise_error("staged").isNull()) if len(calls) == 2 else docs

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("one", fail_on_second_call), ("two", fail_on_second_call)],
    )
    data_dir = write_corpus(spark, tmp_path, [(1, "a", None, None)])
    work_dir = str(tmp_path / "work")
    with pytest.raises(SparkRuntimeException, match="staged"):
        corpus_pipeline.run(spark, data_dir, work_dir)
    assert (
        corpus_pipeline.run(spark, data_dir, work_dir).count() == 1 and len(calls) == 3
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_keep_null_and_empty_texts(spark, model, tmp_path, name):
    rows = [
        (i, text, None, None)
        for i, text in enumerate([None, None, "", "", " \n", "word"])
    ]
    data_dir = write_corpus(spark, tmp_path, [*rows, (None, None, None, None)])
    stage_df = dict(corpus_pipeline.STAGES)[name](
        spark, read_documents(spark, data_dir), data_dir
    )
    assert_rows_equal(
        stage_df.select("doc_id"), [(doc_id,) for doc_id in [*range(6), None]]
    )


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    rows = [
        (doc_id, text, "north" if doc_id == 9008 else None, None)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    tokens_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    output_ids = [row.doc_id for row in tokens_df.select("doc_id").collect()]
    assert {9008, None, -(2**63)} <= set(output_ids) and not {
        9001,
        9002,
        9003,
        9009,
    } & set(output_ids)


@pytest.mark.parametrize(
    "job", [*JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_input_returns_empty_result(spark, tmp_path, job):
    result = job(spark, write_corpus(spark, tmp_path, []))
    key_column = {jobs.chat_examples: "conv_id", jobs.benchmark_matches: "item_id"}.get(
        job, "doc_id"
    )
    assert result.columns[0] == key_column and result.collect() == []


@pytest.mark.parametrize("operator", [group_near_duplicates, remove_repeats])
def test_task_retries_do_not_change_result(spark, operator):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This failure is staged for the test.")

    docs = table(
        spark, [(i, replace_words(generate_text(120, i % 7), [i])) for i in range(30)]
    )
    assert_rows_equal(
        operator(docs.mapInArrow(fail_first_attempt, docs.schema)), operator(docs)
    )
