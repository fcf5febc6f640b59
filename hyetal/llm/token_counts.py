"""Count tokens per document in flat, unindexed token files.

Each file contains only token ids, with an end-of-document id after each document. Tasks scan blocks
independently. For documents that cross block boundaries, the start offset comes from a prefix scan
over small per-block summaries, so no tokens are shuffled and a task holds one block at a time.
"""

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    call_function,
    coalesce,
    col,
    explode,
    least,
    lit,
    posexplode,
    sequence,
)

from hyetal.llm.tables import materialize_with_count
from hyetal.operators.joins import broadcast_if_small

BLOCK_TOKENS = 1 << 22

_BLOCK_KEYS = ("path", "first_token")


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list the ``path`` and byte ``length`` of the token files in ``folder``."""
    reader = spark.read.format("binaryFile")
    return reader.load(folder, pathGlobFilter=pattern, recursiveFileLookup=True)[
        "path", "length"
    ]


def count_tokens(
    files: DataFrame, end_id: int, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Return each document's ``path``, ``ordinal`` and ``start`` within the file, and ``n_tokens``.

    ``files`` has the schema of ``list_token_files``, with paths that Arrow can open. Counts include
    the end id, so an empty document has one token. Ids after a file's last end id form a document
    with ``terminated`` set to false. Files are deduplicated by path. Empty files, rows containing
    a null, and the bytes of a truncated final id are ignored.
    """
    blocks = _blocks(files, np.dtype(dtype).itemsize, block_tokens)
    scanned, block_count = materialize_with_count(
        _find_document_ends(blocks, end_id, np.dtype(dtype))
    )

    prefix_window = Window.partitionBy("path").orderBy("first_token")
    prefix_window = prefix_window.rowsBetween(Window.unboundedPreceding, -1)
    block_offsets = scanned.select(
        *_BLOCK_KEYS,
        coalesce(F.sum("n_ends").over(prefix_window), lit(0)).alias("documents_before"),
        coalesce(F.max("last_end").over(prefix_window), lit(0)).alias("open_since"),
    )
    starts = array_prepend("ends", col("open_since")).alias("starts")
    spans = F.slice(arrays_zip(starts, "ends"), 1, col("n_ends"))
    joined = scanned.join(
        broadcast_if_small(block_offsets, block_count), list(_BLOCK_KEYS)
    )
    documents = joined.select("*", posexplode(spans).alias("position", "span"))
    return documents.select(
        "path",
        (col("documents_before") + col("position")).alias("ordinal"),
        col("span.starts").alias("start"),
        (col("span.ends") - col("span.starts")).alias("n_tokens"),
        (~col("cut_off") | (col("span.ends") < col("last_end"))).alias("terminated"),
    )


def _blocks(files: DataFrame, id_bytes: int, block_tokens: int) -> DataFrame:
    """Split files into blocks and repartition them to avoid skew from large files."""
    token_count = call_function("div", F.max("length"), lit(id_bytes)).alias(
        "file_tokens"
    )
    file_sizes = (
        files.groupBy("path")
        .agg(token_count)
        .filter("path IS NOT NULL AND file_tokens > 0")
    )
    block_starts = sequence(lit(0), col("file_tokens") - 1, lit(block_tokens))
    remaining_tokens = col("file_tokens") - col("first_token")
    blocks = file_sizes.withColumn("first_token", explode(block_starts)).select(
        *_BLOCK_KEYS,
        least(remaining_tokens, lit(block_tokens)).alias("tokens"),
        (remaining_tokens <= block_tokens).alias("is_last"),
    )
    # The rows are tiny, so set an explicit partition count to prevent AQE coalescing.
    num_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return blocks.repartition(num_partitions, *_BLOCK_KEYS)


def _find_document_ends(blocks: DataFrame, end_id: int, dtype: np.dtype) -> DataFrame:
    """Find the document end offsets in each block, relative to the start of the file."""

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            path = block["path"]
            offset = block["first_token"]
            token_count = block["tokens"]
            is_end = _read_ids(path, offset, token_count, dtype) == end_id
            is_truncated = block["is_last"] and not is_end[-1]
            is_end[-1] |= is_truncated
            ends = np.flatnonzero(is_end) + offset + 1
            yield pa.record_batch(
                {
                    "path": [path],
                    "first_token": [offset],
                    "ends": pa.ListArray.from_arrays([0, len(ends)], ends),
                    "n_ends": pa.array([len(ends)], pa.int32()),
                    "last_end": [ends.max(initial=0)],
                    "cut_off": [is_truncated],
                }
            )

    return blocks.mapInArrow(
        scan_blocks,
        "path STRING, first_token BIGINT, ends ARRAY<BIGINT>, n_ends INT, last_end BIGINT, "
        "cut_off BOOLEAN",
    )


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve an unescaped Spark path to an Arrow filesystem and the path within it."""
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )


def _read_ids(path: str, offset: int, count: int, dtype: np.dtype) -> np.ndarray:
    filesystem, file_path = resolve_filesystem(path)
    with filesystem.open_input_file(file_path) as file:
        data = file.read_at(count * dtype.itemsize, offset * dtype.itemsize)
    return np.frombuffer(data, dtype, count)
