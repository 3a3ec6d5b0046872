import pytest

from tests.llm.corpora import (
    make_edge_case_documents,
    make_documents_with_invalid_ids,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    labels = [
        {"doc_id": row["doc_id"], "quality": (1, 0, None)[row["doc_id"] % 3]}
        for row in make_edge_case_documents()
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), make_edge_case_documents(), labels
    )


@pytest.fixture(scope="session")
def unruly_corpus(tmp_path_factory):
    labels = [
        {"doc_id": 1, "quality": 1},
        {"doc_id": 1, "quality": 0},
        {"doc_id": None, "quality": 1},
    ]
    return write_corpus(
        tmp_path_factory.mktemp("unruly_corpus"),
        make_documents_with_invalid_ids(),
        labels,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["sample", "odd_corpus", "unruly_corpus", "empty_corpus"])
def corpus(request):
    """Parametrize over the test corpora. The edge-case corpus runs with the query plans used for large data."""
    if request.param == "odd_corpus":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(request.param)
