"""Check every query that has reference SQL against it, on both sample and edge-case data."""

from importlib import import_module, util

import pytest

from firmlake.queries.catalog import all_queries
from tests.helpers import assert_same_rows, run_sql


def _find_reference_sql(query) -> str | None:
    sql_module = f"{query.__module__}_sql"
    return util.find_spec(sql_module) and getattr(
        import_module(sql_module), query.__name__.upper(), None
    )


QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if _find_reference_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, any_dir, name):
    expected = run_sql(any_dir, _find_reference_sql(QUERIES_WITH_SQL[name]))
    result = QUERIES_WITH_SQL[name](spark, any_dir).toArrow()
    assert result.column_names == expected.column_names
    assert result.schema.types == expected.schema.types
    assert len(result) > 0
    assert_same_rows(result, expected)
