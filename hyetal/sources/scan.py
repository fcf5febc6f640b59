"""Read bronze readings and silver hourly values from JDBC, file or catalog sources."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import StructType, TimestampNTZType

from hyetal.functions.utc import DayRange
from hyetal.operators.readings import filter_by_date_range, filter_by_city
from hyetal.sources.inputs import SCHEMAS
from hyetal.sources.warehouse import Warehouse, read_date_range

# JDBC reads use one connection per day in the date range, up to this limit.
MAX_CONNECTIONS = 16


class SharedTable(NamedTuple):
    """A table's external name, schema, warehouse directory and timestamp column."""

    name: str
    schema: str
    folder: str
    time: str


BRONZE = SharedTable("rainfall", SCHEMAS["rainfall"], "bronze", "record_ts")
SILVER = SharedTable(
    "mv_rainfall_hourly",
    "city STRING, hour_ts TIMESTAMP, rainfall_mm DECIMAL(6,2)",
    "silver",
    "hour_ts",
)


def scan_readings(
    spark: SparkSession,
    source: str,
    date_range: DayRange | None = None,
    city: str | None = None,
    jdbc_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read bronze rows, optionally filtered by date range and city.

    ``source`` is a ``jdbc:`` URL, a path (if it contains a slash) or a table name. A path may point
    to plain Parquet or a warehouse's bronze directory. The JDBC table is ``rainfall`` unless
    ``jdbc_options`` overrides ``dbtable``. City and date filters are passed as typed values, never
    as SQL text, and are pushed down to the source.
    """
    return _scan(spark, BRONZE, source, date_range, city, jdbc_options or {})


def scan_hourly(
    spark: SparkSession,
    source: str,
    date_range: DayRange | None = None,
    city: str | None = None,
    jdbc_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read silver rows like ``scan_readings``. The default JDBC table is ``mv_rainfall_hourly``."""
    return _scan(spark, SILVER, source, date_range, city, jdbc_options or {})


def _scan(
    spark: SparkSession,
    table: SharedTable,
    source: str,
    date_range: DayRange | None,
    city: str | None,
    jdbc_options: Mapping[str, str],
) -> DataFrame:
    if source.startswith("jdbc:"):
        df = _read_database(
            spark, table, date_range, city, {"url": source, **jdbc_options}
        )
    elif "/" in source:
        df = filter_by_city(_read_folder(spark, table, source, date_range), city)
    else:
        df = filter_by_city(spark.table(source), city)

    df = _with_utc_timestamps(df)
    if date_range:
        df = filter_by_date_range(df, date_range, table.time)
    schema = StructType.fromDDL(table.schema)
    return df.select(*[col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def _read_folder(
    spark: SparkSession, table: SharedTable, path: str, date_range: DayRange | None
) -> DataFrame:
    root, _, dir_name = path.rstrip("/").rpartition("/")
    if (
        dir_name == table.folder
        and (warehouse_table := Warehouse(spark, root).source(dir_name)).partitions()
    ):
        return (
            read_date_range(warehouse_table, date_range.start, date_range.end)
            if date_range
            else warehouse_table.read()
        )
    return spark.read.schema(table.schema).parquet(path)


def _read_database(
    spark: SparkSession,
    table: SharedTable,
    date_range: DayRange | None,
    city: str | None,
    options: Mapping[str, str],
) -> DataFrame:
    reader = spark.read.format("jdbc").options(dbtable=table.name, fetchsize=10_000)
    if date_range and date_range.end > date_range.start:
        reader = reader.options(
            partitionColumn=table.time,
            lowerBound=f"{date_range.start} 00:00:00",
            upperBound=f"{date_range.end} 23:59:59",
            numPartitions=min(
                (date_range.end - date_range.start).days + 1, MAX_CONNECTIONS
            ),
        )
    df = reader.options(**options).load()
    if city is None:
        return df
    # Database collations may ignore case or trailing spaces, so Spark rechecks the exact bytes.
    # Push down a range predicate: with an equality, Spark would optimize the recheck away.
    is_exact_match = col("city").cast("binary") == lit(city.encode())
    return df.filter(col("city").between(city, city) & is_exact_match)


def _with_utc_timestamps(df: DataFrame) -> DataFrame:
    """Interpret TIMESTAMP_NTZ columns as UTC. A plain cast would use the session time zone."""
    ntz_cols = [f.name for f in df.schema if isinstance(f.dataType, TimestampNTZType)]
    utc_strings = {name: concat(df[name].cast("string"), lit("Z")) for name in ntz_cols}
    return df.withColumns(
        {name: expr.cast("timestamp") for name, expr in utc_strings.items()}
    )
