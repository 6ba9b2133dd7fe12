from __future__ import annotations

import pytest

from tests.llm.support import make_edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    labels = [(7, 1), (7, 0), (103, 0), (104, None), (None, 1), (404, 1)]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=make_edge_case_documents(),
        labels=labels,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture
def corpora(sample_dir: str, odd_corpus: str, empty_corpus: str) -> list[str]:
    return [sample_dir, odd_corpus, empty_corpus]
