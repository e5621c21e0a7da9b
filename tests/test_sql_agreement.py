"""Test that every query with reference SQL returns the same rows as DuckDB."""

import re

from kithstar.plans.catalog import all_queries, has_sql
from tests.support.answers import parametrize_queries
from tests.support.compare import assert_matches_sql, get_physical_plan

QUERIES_WITH_SQL = [name for name in all_queries() if has_sql(name)]


@parametrize_queries(QUERIES_WITH_SQL, "small_data")
def test_matches_sql_on_sample_dataset(answer):
    assert_matches_sql(answer, answer.name, answer.data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython", get_physical_plan(answer.frame)
    )


@parametrize_queries(QUERIES_WITH_SQL, "awkward_data")
def test_matches_sql_on_edge_cases_with_hubs(answer):
    assert_matches_sql(answer, answer.name, answer.data_dir)
    assert (
        answer.rows
    ), "the awkward dataset should give every query something to return"
