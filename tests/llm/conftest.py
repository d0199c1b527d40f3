import pytest

from tests.llm.corpus import write_corpus, write_edge_case_corpus


@pytest.fixture(scope="session")
def corpus(tmp_path_factory):
    return write_edge_case_corpus(tmp_path_factory.mktemp("corpus"))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"), [], [], [])
