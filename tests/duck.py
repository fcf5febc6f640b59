"""Compare Spark results with DuckDB reference queries over the same input directory."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hyetal.sources.inputs import SCHEMAS


def connect(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        connection.read_parquet(f"{input_dir}/{table}.parquet").create_view(table)
    return connection


def assert_matches_sql(result: DataFrame, input_dir: str, sql: str) -> int:
    """Assert that columns, types and rows match, ignoring row order, and return the row count.

    Floating-point columns are compared with a rounding tolerance; all others must match exactly.
    """
    actual, expected = result.toArrow(), connect(input_dir).sql(sql).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if not all(actual[name].equals(expected[name]) for name in exact_columns):
        assert (
            actual.select(exact_columns).to_pylist()
            == expected.select(exact_columns).to_pylist()
        )
    for name in float_columns:
        np.testing.assert_allclose(
            actual[name], expected[name], 1e-12, 1e-12, err_msg=name
        )
    return actual.num_rows
