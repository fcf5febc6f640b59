"""Read a landing directory into ``file_name``, ``modified_at`` and ``content`` columns.

Each JSON file holds one reading. Files are read whole, so pretty-printed and single-line documents
can be mixed.
"""

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from hyetal.sources.files import HadoopFileSystem
from hyetal.sources.inputs import create_file_stream_reader

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_SUFFIX = ".json"


def read_landing_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return one row per JSON file, including empty files."""
    files_df = spark.read.format("binaryFile").load(
        landing_dir, pathGlobFilter=f"*{_SUFFIX}"
    )
    return _to_landing_rows(files_df).unionByName(list_empty_files(spark, landing_dir))


def stream_landing_folder(
    spark: SparkSession, landing_dir: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream one row per new JSON file. Empty files trigger a micro-batch but produce no rows."""
    reader = (
        create_file_stream_reader(spark, max_bytes)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    return _to_landing_rows(reader.load(landing_dir, pathGlobFilter=f"*{_SUFFIX}"))


def list_empty_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the zero-byte JSON files that Spark scans skip, using Arrow on an executor."""
    uri = quote(HadoopFileSystem(spark, landing_dir).qualified(landing_dir), safe=":/@")

    def list_empty(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        file_infos = fs.get_file_info(FileSelector(path))
        empty_files = [
            file
            for file in file_infos
            if file.size == 0 and file.path.endswith(_SUFFIX)
        ]
        if empty_files := [
            file for file in empty_files if not file.base_name.startswith(("_", "."))
        ]:
            names = [file.base_name for file in empty_files]
            mtimes = [file.mtime for file in empty_files]
            yield pa.record_batch({"file_name": names, "modified_at": mtimes})

    single_row_df = spark.range(0, 1, numPartitions=1)
    empty_files_df = single_row_df.mapInArrow(
        list_empty, "file_name STRING, modified_at TIMESTAMP"
    )
    return empty_files_df.withColumn("content", lit(""))


def _to_landing_rows(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").alias("modified_at"),
        col("content").cast("string"),
    )
