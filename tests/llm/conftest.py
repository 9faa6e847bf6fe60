"""Fixtures for the edge cases that every operator must handle."""

import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_docs, with_conflicting_columns
from tests.support import override_setting


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and very long texts, duplicates and conflicting column names."""
    return with_conflicting_columns(make_docs(spark, EDGE_CASE_DOCUMENTS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_docs(spark, [])


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark, monkeypatch):
    """Run a test with the default broadcast row limit, then with a limit that no table meets."""
    if request.param == "shuffled":
        monkeypatch.setattr("flagfall.operators.joins.MAX_BROADCAST_ROWS", -1)
    with override_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield
