from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.llm.corpora import Corpus, make_edge_case_benchmark, make_edge_case_documents


@pytest.fixture(scope="session")
def sample_corpus(sample) -> Corpus:
    """Realistic documents, some of them labelled."""
    return Corpus(Path(sample.path))


@pytest.fixture(scope="session")
def corpus(tmp_path_factory, sample_corpus) -> Corpus:
    """The sample documents and benchmark, plus synthetic edge-case rows."""
    return Corpus.write(
        tmp_path_factory.mktemp("corpus"),
        documents=sample_corpus["documents"] + make_edge_case_documents(),
        benchmark=sample_corpus["benchmark"] + make_edge_case_benchmark(),
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> Corpus:
    return Corpus.write(
        tmp_path_factory.mktemp("empty-corpus"), documents=[], benchmark=[]
    )


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.fail(
        "set TOKENIZER_DIR to the folder of the tokenizer files"
    )
