import duckdb
import pyarrow as pa
import pytest

from pumpcast.llm import queries, queries_sql
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    ("query", "sql", "table"),
    [
        (queries.url_verdicts, queries_sql.URL_VERDICTS, "pages"),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES, "documents"),
    ],
    ids=["urls", "passages"],
)
def test_query_matches_duckdb_sql(spark, data_root, query, sql, table):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_root}/sf0.001/{table}.parquet'"
        )
        assert_same_rows(
            query(spark, f"{data_root}/sf0.001"), pa.table(connection.sql(sql))
        )
