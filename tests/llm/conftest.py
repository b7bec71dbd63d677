import pytest

from tests.llm.corpora import CLASHING_NAMES, build_edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory):
    """A corpus folder of edge cases, whose tables all have extra columns with clashing names."""
    return write_corpus(
        tmp_path_factory.mktemp("awkward"), CLASHING_NAMES, **build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    """A corpus folder whose tables have no rows."""
    return write_corpus(tmp_path_factory.mktemp("no-documents"))


@pytest.fixture(params=["sample", "awkward_corpus", "empty_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)
