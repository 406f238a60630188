"""Test queries against their reference SQL on the standard tables, and on empty tables."""

import pyarrow.parquet as pq
import pytest

from tests.support import assert_matches_sql
from wardflow.llm import queries

QUERIES_WITH_SQL = [
    "url_verdicts",
    "repeated_passages",
    "nearest_vectors",
    "exact_copies",
    "near_copies",
]
QUERIES_WITHOUT_SQL = [
    "token_digests",
    "toxicity_scores",
    "document_languages",
    "source_schedule",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, standard_dir, name):
    result = getattr(queries, name)(spark, standard_dir)
    assert_matches_sql(result, standard_dir, queries.get_reference_sql(name))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_query_on_empty_tables(spark, standard_dir, tmp_path, name):
    for table in ("documents", "labels", "pages", "embeddings"):
        empty_table = pq.read_schema(f"{standard_dir}/{table}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{table}.parquet")
    assert getattr(queries, name)(spark, str(tmp_path)).collect() == []
