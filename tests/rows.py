"""Build small tables from tuples, and read results back as tuples."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hyetal.sources.inputs import SCHEMAS

READINGS_SCHEMA = "city STRING, record_ts TIMESTAMP, rainfall_mm DECIMAL(6,2)"


def at(text: str) -> datetime:
    """Parse a UTC timestamp. The year defaults to 2025 if omitted, as in ``07-31 18:00``."""
    return datetime.fromisoformat(text if text[4] == "-" else f"2025-{text}").replace(
        tzinfo=UTC
    )


def mm(amount: float | str) -> Decimal:
    return Decimal(str(amount)).quantize(Decimal("0.01"))


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def make_readings(spark: SparkSession, *rows: tuple[str, str, float]) -> DataFrame:
    """Build a readings DataFrame from ``(city, timestamp string, rainfall in mm)`` tuples."""
    return make_df(
        spark,
        READINGS_SCHEMA,
        [(city, at(ts_text), mm(amount)) for city, ts_text, amount in rows],
    )


def write_file(path: Path, schema: str, rows: Iterable[tuple]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def write_inputs(folder: Path, **tables: list[tuple]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        write_file(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def data_files(folder: str) -> set[Path]:
    """Recursively list the ``part-*`` data files under ``folder``."""
    return set(Path(folder).rglob("part-*"))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in ascending order, with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(tuple(row.values()) for row in table.to_pylist())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
