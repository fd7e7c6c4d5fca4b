"""Tests that every query with a reference SQL statement returns the same columns, types and rows as that statement."""

import importlib
import importlib.util

import pyarrow as pa
import pytest

from feedsift.jobs.reports import get_builtin_queries
from tests.support import assert_same_rows


def get_reference_sql(query) -> str | None:
    module_name = f"{query.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), query.__name__.upper(), None
    )


def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


QUERIES = {
    name: query
    for name, query in get_builtin_queries().items()
    if get_reference_sql(query)
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, data, name):
    actual = QUERIES[name](spark, data.path).toArrow()
    expected = data.sql(get_reference_sql(QUERIES[name]))
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual, expected)
