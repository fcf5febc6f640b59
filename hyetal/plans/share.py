"""Expose bronze and silver to clients that do not use this library.

The bronze directory always reflects the current table. The silver directory has one row per
published hour, but includes late revisions only after they are merged. The silver view created by
``register_shared_views`` applies them at read time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from hyetal.functions import rain, utc
from hyetal.sources.files import HadoopFileSystem
from hyetal.sources.scan import BRONZE, SILVER
from hyetal.sources.warehouse import Warehouse

BRONZE_VIEW_SQL = (
    "SELECT id, city, record_ts, rainfall_mm, ingestion_ts, {record_date} FROM {bronze}"
)
SILVER_VIEW_SQL = """
SELECT city, hour_ts, coalesce(revised_mm, rainfall_mm) AS rainfall_mm, record_date
FROM (SELECT city, hour_ts, rainfall_mm, {record_date} FROM {silver})
LEFT JOIN (
    SELECT city, hour_ts, {record_date}, min_by(rainfall_mm, record_ts) AS revised_mm
    FROM {silver_revisions}
    GROUP BY city, hour_ts, record_date
) USING (record_date, city, hour_ts)
"""


def register_shared_views(warehouse: Warehouse, database: str | None = None) -> None:
    """Make the table directories readable even when empty, and register views in ``database``.

    The views reflect all later changes, so this only needs to run once.
    """
    sql_fragments = {"record_date": "CAST(record_date AS DATE) AS record_date"}
    for name in ("bronze", "silver", "silver_revisions"):
        table = warehouse.table(name)
        table.declare_schema()
        path = HadoopFileSystem(warehouse.spark, table.path).qualified(table.path)
        sql_fragments[name] = f"parquet.{_quote_identifier(path)}"
    if database is not None:
        warehouse.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}"
        )
        for table_spec, view_sql in (
            (BRONZE, BRONZE_VIEW_SQL),
            (SILVER, SILVER_VIEW_SQL),
        ):
            name = f"{_quote_identifier(database)}.{table_spec.name}"
            warehouse.spark.sql(
                f"CREATE OR REPLACE VIEW {name} AS {view_sql.format(**sql_fragments)}"
            )


def read_shared_control_totals(
    spark: SparkSession, root: str, database: str | None = None
) -> DataFrame:
    """Compute control totals per table and day, reading by name or path with plain Spark."""
    reports = []
    for table_spec in (BRONZE, SILVER):
        if database is None:
            df = spark.read.parquet(f"{root}/{table_spec.folder}")
        else:
            df = spark.table(f"{_quote_identifier(database)}.{table_spec.name}")
        totals_df = df.groupBy(utc.day_of(table_spec.time).alias("day")).agg(
            count("*").alias("row_count"),
            count_distinct("city").alias("cities"),
            rain.total("rainfall_mm").alias("control_sum"),
        )
        reports.append(totals_df.select(lit(table_spec.name).alias("table_name"), "*"))
    return reports[0].union(reports[1])


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
