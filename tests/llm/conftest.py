"""Fixtures for document DataFrames and corpus dataset directories."""

from __future__ import annotations

import pytest

from tests.llm import corpus


@pytest.fixture
def docs(frame):
    """Build a documents DataFrame from texts, with sequential IDs starting at 0."""
    return lambda texts: frame(enumerate(texts), corpus.DOCS_SCHEMA)


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory):
    return corpus.write_tables(
        tmp_path_factory.mktemp("awkward_corpus"), corpus.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return corpus.write_tables(tmp_path_factory.mktemp("empty_corpus"), {})


@pytest.fixture(params=["sample_dir", "awkward_corpus", "empty_corpus"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)
