"""Every query with a SQL equivalent is compared against that reference SQL, run in DuckDB."""

import pytest

from tests.comparing import all_queries, assert_same_table

SQL_STATEMENTS = {
    name: statement for name, (_, statement) in all_queries().items() if statement
}


@pytest.mark.parametrize("query", SQL_STATEMENTS)
def test_query_matches_reference_sql(site, query):
    assert_same_table(site.result(query), site.sql(SQL_STATEMENTS[query]))
