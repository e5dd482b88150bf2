import pytest

from tests.llm.corpora import (
    edge_case_rows,
    read_parquet_rows,
    texts_by_id,
    write_documents,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory, small_data) -> str:
    """Write a corpus of sample and edge-case documents, with extra columns.

    The edge cases include null, empty, very long, repetitive and duplicate documents.
    """
    return write_documents(
        tmp_path_factory.mktemp("odd"), read_parquet_rows(small_data) + edge_case_rows()
    )


@pytest.fixture(scope="session")
def odd_texts(odd_corpus) -> dict:
    return texts_by_id(odd_corpus)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_documents(tmp_path_factory.mktemp("no_documents"), [])
