import pytest

from rooftally.queries.catalog import get_all_queries
from rooftally.queries.sql import get_query_sql
from tests.support import assert_matches_sql, get_query_plan

QUERIES_WITH_SQL = {
    name: query for name, query in get_all_queries().items() if get_query_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    result = QUERIES_WITH_SQL[name](spark, data_dir)
    assert_matches_sql(result, get_query_sql(QUERIES_WITH_SQL[name]), data_dir)
    plan = get_query_plan(result)
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in plan


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in get_all_queries().values())
