"""Check corpus queries against their reference SQL in DuckDB, where a SQL equivalent exists."""

import duckdb
import pyarrow as pa
import pytest

from tests.support import assert_same_rows
from txnrisk.llm import queries, queries_sql

SQL_BY_QUERY = {
    queries.jaccard_components: queries_sql.JACCARD_COMPONENTS,
    queries.nearest_vectors: queries_sql.NEAREST_VECTORS,
    queries.documents_without_boilerplate: queries_sql.DOCUMENTS_WITHOUT_BOILERPLATE,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, small_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{small_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(SQL_BY_QUERY[query]))
    result_df = query(spark, small_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected.to_pylist())
