"""Check that each named query with a SQL equivalent returns the same rows and types as that SQL."""

import pytest

from quarterbook.named_queries import all_queries, result_sql
from tests.support import assert_same_rows, run_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if result_sql(query)
}


def assert_query_matches_sql(spark, name: str, archive: str) -> None:
    actual = QUERIES_WITH_SQL[name](spark, archive)
    expected = run_sql(result_sql(QUERIES_WITH_SQL[name]), archive)
    assert actual.limit(0).toArrow().schema.types == expected.schema.types
    assert actual.columns == expected.schema.names
    assert_same_rows(actual, expected.to_pylist())


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(spark, name, archive):
    assert_query_matches_sql(spark, name, archive)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_when_broadcast_is_disabled(
    spark, name, awkward_archive, no_broadcasts
):
    assert_query_matches_sql(spark, name, awkward_archive)
