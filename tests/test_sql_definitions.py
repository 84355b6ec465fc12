"""Tests that compare catalog queries with their independent DuckDB reference SQL."""

import re

import pytest

from cabstand.catalog import all_queries, get_reference_sql
from tests.comparison import (
    assert_same_rows,
    compute_expected_rows,
    get_physical_plan,
    recorded_plans,
)

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


def run(spark, name, data_dir):
    with recorded_plans() as materialized_dfs:
        result = QUERIES[name](spark, data_dir)
    for df in (*materialized_dfs, result):
        assert not re.search("Cartesian|NestedLoop|EvalPython", get_physical_plan(df))
    return result


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(run(spark, name, data_dir), compute_expected_rows(name, data_dir))


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_reference_sql_handles_empty_tables(spark, empty_dir, name):
    rows = run(spark, name, empty_dir).collect()
    assert len(rows) == (19 if name == "approx_column_cardinality" else 0)


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
