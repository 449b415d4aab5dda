"""Corpus fixtures for the LLM tests."""

import pytest

from tests.llm.support import make_edge_case_documents, make_text, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    labels = [(n, int(n <= 30), 0) for n in range(1, 46)]
    labels += [
        (None, 1, 0),
        (50, 0, None),
        (51, None, 0),
        (3, 1, 0),
        (4, 0, 0),
        (999, 1, 0),
    ]
    items = [
        (1, make_text("item", 30)),
        (1, make_text("item", 30)),
        (None, make_text("other", 20)),
    ]
    items += [(2, None), (3, ""), (4, "?!")]
    return write_corpus(
        tmp_path_factory.mktemp("odd corpus"), make_edge_case_documents(), labels, items
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty corpus"))


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request):
    """Parametrize over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
