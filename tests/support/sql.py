"""Helpers for comparing a query result against its reference SQL run in DuckDB."""

import duckdb
import pyarrow as pa

from feedmart.queries.dataset import TABLES
from tests.support.rows import row_multiset


def run_sql(dataset_dir, sql):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{dataset_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_result(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert _columns(actual) == _columns(expected)
    assert row_multiset(actual) == row_multiset(expected)


def _columns(table):
    return [
        (field.name, "instant" if pa.types.is_timestamp(field.type) else field.type)
        for field in table.schema
    ]
