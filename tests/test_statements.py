"""Tests that queries with exact results match their reference SQL statements."""

import pytest

from blotter.queries import all_queries
from blotter.queries.statements import list_sql_queries, statement
from tests.comparison import connect


@pytest.fixture(scope="module")
def folders(test_data, awkward_tables):
    return {"samples": str(test_data / "sf0.01"), "awkward": awkward_tables}


def test_main_report_matches_sql_row_order(spark, folders):
    query_name = "incidents_by_year_category"
    data_dir = folders["samples"]
    rows = all_queries()[query_name](spark, data_dir).collect()
    assert (
        list(map(tuple, rows))
        == connect(data_dir).sql(statement(query_name)).fetchall()
    )
