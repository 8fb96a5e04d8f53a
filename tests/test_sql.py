"""Check query results against the equivalent SQL run in DuckDB."""

import duckdb
import pytest

from rosterlink.queries.sql import load_sql, list_sql_queries
from rosterlink.schemas import TABLE_SCHEMAS
from tests.support import assert_rows_equal, collect_rows


@pytest.mark.parametrize("query", list_sql_queries())
@pytest.mark.parametrize("kind", ["generated", "odd"])
def test_query_matches_equivalent_sql(datasets, kind, query):
    with duckdb.connect() as conn:
        for table_name in TABLE_SCHEMAS:
            conn.read_parquet(
                f"{datasets[kind].folder}/{table_name}.parquet"
            ).create_view(table_name)
        expected = conn.sql(load_sql(query)).to_arrow_table()
    actual = datasets[kind].result(query)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_rows_equal(actual, collect_rows(expected))
