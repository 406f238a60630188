"""Test that every query with an exact expected result matches its reference SQL."""

import pytest

from tests.support import assert_matches_sql
from wardflow.queries import QUERIES
from wardflow.queries.definitions import list_defined_queries, load_query_sql


@pytest.mark.parametrize("name", list_defined_queries())
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, load_query_sql(name))
