"""Test that every job handles empty tables, as found in a fresh deployment."""

import pytest

from tests.awkward import write_edge_case_tables
from wardflow.queries import QUERIES

pytestmark = pytest.mark.usefixtures("few_state_stores")

FIXED_ROW_COUNTS = {
    "warehouse_external_tables": 20,
    "gold_integrity_checks": 12,
    "validation_counts": 3,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(
        tmp_path_factory.mktemp("empty"), seed=0, keep_rows=False
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == FIXED_ROW_COUNTS.get(
        name, 0
    )
