import duckdb
import pyarrow as pa
import pytest

from rekindle.llm import queries, queries_sql
from tests.comparison import assert_tables_equal

SQL_BY_QUERY = {
    queries.best_inner_products: queries_sql.TOP_INNER_PRODUCTS,
    queries.repeated_substring_report: queries_sql.REPEATED_SUBSTRINGS,
    queries.filter_interactions: queries_sql.FILTER_INTERACTIONS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_report_matches_reference_sql(spark, data_root, tmp_path, query):
    data_dir = f"{data_root}/sf0.01"
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": str(tmp_path)}
    ) as connection:
        for table in ("documents", "embeddings", "labels"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = pa.table(connection.sql(SQL_BY_QUERY[query]))
    assert expected.num_rows
    assert_tables_equal(query(spark, data_dir).toArrow(), expected)
