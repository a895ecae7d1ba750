"""Tokenizer and shared corpus fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from matinee.llm.piece_model import DEFAULT_MODEL, PieceModel


@pytest.fixture(scope="session")
def model_file() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip(f"Set TOKENIZER_DIR to the folder that holds {DEFAULT_MODEL}.")
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="session")
def model(model_file) -> PieceModel:
    return PieceModel.load()


@pytest.fixture(scope="session")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="session")
def corpus_dir(shared_tables) -> str:
    return str(shared_tables / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> list[tuple[int, str]]:
    documents = pq.read_table(f"{corpus_dir}/documents.parquet").to_pydict()
    return list(zip(documents["doc_id"], documents["text"]))
