import os

import pytest

from tests.llm.corpora import edge_case_texts, read_documents, write_corpus


@pytest.fixture(scope="session")
def sample_corpus():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory):
    """Write a corpus with nulls, empty and very long texts, duplicate rows and IDs, and conflicting extra columns."""
    return write_corpus(tmp_path_factory.mktemp("awkward-corpus"), edge_case_texts())


@pytest.fixture(scope="session")
def wordless_corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("wordless-corpus"), [None, "", " \n"], odd_rows=False
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture(scope="session", params=["sample", "awkward", "wordless", "empty"])
def corpus(request):
    return request.getfixturevalue(f"{request.param}_corpus")


@pytest.fixture(scope="session")
def texts(corpus):
    return {doc_id: row["text"] for doc_id, row in read_documents(corpus).items()}
