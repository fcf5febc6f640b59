"""Input schemas, and batch and streaming readers for a directory of ``<table>.parquet`` inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

SCHEMAS = {
    "locations": "city STRING, country STRING",
    "weather_responses": (
        "response_id BIGINT, run_ts TIMESTAMP, attempt INT, city STRING, country STRING, "
        "http_status INT, body STRING"
    ),
    "landing_files": "file_name STRING, modified_at TIMESTAMP, content STRING",
    "arrivals": (
        "arrival_seq BIGINT, run_ts TIMESTAMP, city STRING, record_ts TIMESTAMP, "
        "rainfall_mm DECIMAL(8,2)"
    ),
    "rainfall": (
        "id BIGINT, city STRING, record_ts TIMESTAMP, rainfall_mm DECIMAL(6,2), "
        "ingestion_ts TIMESTAMP"
    ),
    "quality_rules": (
        "rule_id BIGINT, suite_name STRING, rule_type STRING, column_name STRING, "
        "min_value STRING, max_value STRING"
    ),
    "dashboard_requests": (
        "request_id BIGINT, requested_at TIMESTAMP, city STRING, start_date DATE, end_date DATE, "
        "chosen_day DATE"
    ),
}
_ARRIVALS_WITH_ATTEMPT_SCHEMA = f"{SCHEMAS['arrivals']}, attempt INT"


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files using the input schema for ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def ensure_parallelism(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition across all cores before JSON parsing if at least half would otherwise be idle.

    JSON documents are highly compressible, so a file too small to split can still bottleneck on
    one core. Inputs with enough partitions are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = df.rdd.getNumPartitions() * 2 <= num_cores
    return df.repartition(num_cores, unique_column) if needs_repartition else df


def read_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """Read arrivals from Parquet, including the optional ``attempt`` column of corrected runs."""
    return spark.read.schema(_ARRIVALS_WITH_ATTEMPT_SCHEMA).parquet(path)


def create_file_stream_reader(
    spark: SparkSession, max_bytes: int | None = None
) -> DataStreamReader:
    """Create a stream reader that processes every new file regardless of modification time.

    By default, Spark ignores files more than a week older than the newest, and moving a file
    preserves its modification time. ``max_bytes`` sets a soft limit per trigger, with the oldest
    files processed first.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader


def stream_parquet(
    spark: SparkSession, path: str, table_name: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path`` and its subdirectories.

    A run lands in a single micro-batch if its producer moves it in as one file or, when
    ``max_bytes`` is unset, as one directory. Arrivals include ``attempt``, which is null for files
    without that column.
    """
    schema = (
        _ARRIVALS_WITH_ATTEMPT_SCHEMA
        if table_name == "arrivals"
        else SCHEMAS[table_name]
    )
    return (
        create_file_stream_reader(spark, max_bytes)
        .schema(schema)
        .parquet(path, recursiveFileLookup=True)
    )


def read_input(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read ``<input_dir>/<table_name>.parquet``."""
    return read_parquet(spark, f"{input_dir}/{table_name}.parquet", table_name)


def read_documents(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read ``weather_responses`` or ``landing_files``, repartitioned as needed for JSON parsing."""
    df = read_input(spark, input_dir, table_name)
    return ensure_parallelism(df, unique_column=df.columns[0])


def stream_input(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read ``<input_dir>/<table_name>.parquet`` as a stream."""
    # File streams treat a plain path as a directory; a glob pattern can also match a single file.
    return stream_parquet(spark, f"{input_dir}/{{{table_name}.parquet}}", table_name)
