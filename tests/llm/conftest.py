import pytest

from cloakroom.staging import staging_scope
from tests.llm.corpora import EDGE_CASE_DOCS, create_documents_df


@pytest.fixture(autouse=True)
def tidy_shared_folder():
    with staging_scope():
        yield


@pytest.fixture
def odd_docs(spark):
    return create_documents_df(spark, EDGE_CASE_DOCS)


@pytest.fixture
def no_docs(spark):
    return create_documents_df(spark, [])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.001")
