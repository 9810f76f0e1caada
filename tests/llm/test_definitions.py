"""Check that corpus queries return the same columns and rows as their SQL definitions."""

import duckdb
import pyarrow as pa
import pytest

from tests.helpers import to_multiset
from tillroll.definitions import get_definition
from tillroll.llm import queries


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_documents,
        queries.quality_rule_verdicts,
        queries.url_verdicts,
    ],
)
def test_query_matches_sql_definition(spark, data_root, query):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = pa.table(connection.sql(get_definition(query.__name__)).arrow())
    result = query(spark, str(data_dir))
    assert result.dtypes == spark.createDataFrame(expected).dtypes
    assert to_multiset(result) == to_multiset(zip(*expected.to_pydict().values()))
