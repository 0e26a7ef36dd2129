import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def awkward(spark):
    """Return edge-case documents: nulls, blanks, duplicates and a very long text.

    Includes extra columns whose names collide with the operators' intermediate columns.
    """
    return with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS))


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_documents_df(spark, [])
