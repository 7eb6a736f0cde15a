"""Check reports that have a SQL equivalent against DuckDB results for the same documents."""

import duckdb
import pytest

from tests.support import assert_same_rows
from wattloom.llm import queries, queries_sql


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_corpus"])
@pytest.mark.parametrize(
    "name", ["repeated_passages", "repeated_bytes", "near_duplicates"]
)
def test_report_matches_reference_sql(request, spark, name, folder):
    data_dir = request.getfixturevalue(folder)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = (
            connection.sql(getattr(queries_sql, name.upper()))
            .to_arrow_table()
            .to_pylist()
        )
    assert expected
    assert_same_rows(getattr(queries, name)(spark, data_dir), expected)
