"""Read and write daily totals as spreadsheet-compatible CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

SCHEMA = "city STRING, day DATE, total_mm DOUBLE"

# Escape quotes by doubling and preserve surrounding whitespace so city names round-trip unchanged.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_daily_csv(daily_totals: DataFrame, path: str) -> None:
    """Export to ``path``, which must not exist. Each city's rows go to one file, sorted by day."""
    df = daily_totals.select("city", "day", col("total_mm").cast("double"))
    sorted_df = df.repartition("city").sortWithinPartitions("city", "day")
    sorted_df.write.options(**_CSV_OPTIONS).csv(path)


def read_daily_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a daily totals export, failing on malformed rows."""
    reader = spark.read.schema(SCHEMA).options(
        **_CSV_OPTIONS, multiLine="true", mode="FAILFAST"
    )
    # The reader parses empty strings as null. City is never null, so restore them.
    return reader.csv(path).fillna("", ["city"])
