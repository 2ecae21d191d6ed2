import pytest

from tests.llm import texts


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    return texts.write_table(
        spark,
        tmp_path_factory.mktemp("odd"),
        "documents",
        texts.make_edge_case_documents(),
        texts.DOCUMENTS_SCHEMA,
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return texts.write_table(
        spark, tmp_path_factory.mktemp("empty"), "documents", [], texts.DOCUMENTS_SCHEMA
    )


@pytest.fixture(params=["small_dir", "odd_corpus", "empty_corpus"])
def any_corpus(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def documents(any_corpus):
    return texts.read_rows(any_corpus, "documents", "doc_id", "text")
