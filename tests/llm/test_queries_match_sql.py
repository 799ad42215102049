"""Check that corpus queries with a plain SQL equivalent match its results in DuckDB."""

import duckdb
import pytest

from ridelake.llm import queries
from ridelake.plain_sql import statement
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "query",
    [queries.exact_duplicates, queries.near_duplicates, queries.filter_interactions],
)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    result_df = query(spark, corpus_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "labels"):
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'"
            )
        expected = connection.sql(statement(query.__name__))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())
