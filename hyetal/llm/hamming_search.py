"""Exact k-nearest-neighbour search on binary codes by multi-index hashing (Norouzi et al. 2012).

Codes are split into ``m`` segments, each with its own hash table. A search probes the tables in
turn at radius 0, then 1, and so on. Any code not seen after ``s`` steps differs in at least ``s``
bits, so a query terminates once its k-th verified distance is less than the number of steps.

Rows are hash-partitioned into shards by id to avoid skew from frequent codes, and queries into
blocks. Each task searches one (shard, block) pair, and the per-shard results are merged.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    conv,
    explode,
    isnan,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    row_number,
    rpad,
    sequence,
    transform,
    unhex,
    when,
    xxhash64,
)

from hyetal.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    unpack_binary,
)
from hyetal.llm.tables import materialize_with_count

SHARD_ROWS = 1 << 20
BLOCK_QUERIES = 1 << 14

# Approximate number of probes and candidates that a search step processes per batch.
_STEP_SIZE = 1 << 20
_SEGMENT_BITS = 16
_MAX_DISTANCE = np.iinfo(np.int32).max


def sign_code(vector: Column | str) -> Column:
    """Encode a vector as a binary code with one bit per dimension, set for positive values.

    Null and NaN elements encode as 0, and the last byte is zero-padded. A null vector returns null.
    """
    bits = transform(vector, lambda x: when((x > 0) & ~isnan(x), "1").otherwise("0"))
    octets = regexp_extract_all(array_join(bits, ""), lit(".{1,8}"), 0)
    hex_bytes = transform(
        octets, lambda octet: lpad(conv(rpad(octet, 8, "0"), 2, 16), 2, "0")
    )
    return unhex(array_join(hex_bytes, ""))


def find_nearest_codes(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 10,
    exclude_self: bool = True,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the ``k`` nearest rows to each query by Hamming distance.

    Both inputs have an integer ``id`` and a binary ``code``. The output columns are ``query_id``,
    ``rank``, ``neighbour_id`` and ``distance``. Ties are broken by lowest id, and ``exclude_self``
    drops matches on the query's own id. Only codes of the same length are compared. Null and empty
    codes are dropped from both inputs, which are deduplicated by id, keeping the minimum code.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    (queries, query_count), (rows, row_count) = _prepare_codes(queries), _prepare_codes(
        rows
    )
    num_shards = max(1, math.ceil(row_count / shard_rows))
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(query_count / block_queries), math.ceil(parallelism / num_shards)
    )

    cell_keys = ("shard", "block", "width")
    query_df = _replicate_to_grid(
        queries, "block", num_blocks, "shard", num_shards
    ).withColumn("is_query", lit(True))
    index_df = _replicate_to_grid(
        rows, "shard", num_shards, "block", num_blocks
    ).withColumn("is_query", lit(False))
    candidates_df = (
        query_df.unionByName(index_df)
        .repartition(min(4 * num_shards * num_blocks, 1 << 20), *cell_keys)
        .groupBy(*cell_keys)
        .applyInArrow(
            lambda table: _search_cell(table, k, exclude_self),
            "query_id BIGINT, neighbour_id BIGINT, distance INT",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    )
    ranked_df = candidates_df.select(
        "query_id", rank.alias("rank"), "neighbour_id", "distance"
    )
    return ranked_df.filter(col("rank") <= k)


class MultiIndex:
    """Hash tables over the 16-bit segments of codes, given as one row of segments per code."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self._members = [np.argsort(segment, kind="stable") for segment in codes.T]
        self._sizes = [
            np.bincount(segment, minlength=1 << _SEGMENT_BITS) for segment in codes.T
        ]
        self._starts = [lengths_to_offsets(sizes) for sizes in self._sizes]
        self._weights = np.bitwise_count(np.arange(1 << _SEGMENT_BITS, dtype=np.uint16))
        self.verified = 0

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and distances of up to ``k`` nearest codes for each query."""
        num_codes, num_segments = self._codes.shape
        # Pack each neighbour as distance * num_codes + row so that it sorts by distance, then row.
        top_k = np.full(
            (len(queries), min(k, num_codes)), _MAX_DISTANCE * num_codes, np.int64
        )
        pending, steps = np.arange(len(queries)), 0
        while len(pending):
            radius, segment = divmod(steps, num_segments)
            flip_masks = np.flatnonzero(self._weights == radius)
            for batch in self._chunks(queries, pending, segment, flip_masks):
                top_k[batch] = self._probe(
                    queries[batch], top_k[batch], segment, flip_masks
                )
            steps += 1
            pending = pending[top_k[pending, -1] // num_codes >= steps]
        distances, rows = np.divmod(top_k, num_codes)
        return rows, distances

    def _chunks(
        self,
        queries: np.ndarray,
        unsettled: np.ndarray,
        segment: int,
        flip_masks: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield batches of pending query indices whose probes and candidates fit in memory."""
        for batch in np.array_split(
            unsettled, math.ceil(len(unsettled) * len(flip_masks) / _STEP_SIZE)
        ):
            candidate_counts = self._sizes[segment][
                queries[batch, segment, None] ^ flip_masks
            ].sum(axis=1)
            is_batch_start = run_start_mask(
                lengths_to_offsets(candidate_counts)[:-1] // _STEP_SIZE
            )
            yield from np.split(batch, np.flatnonzero(is_batch_start)[1:])

    def _probe(
        self,
        queries: np.ndarray,
        top_k: np.ndarray,
        segment: int,
        flip_masks: np.ndarray,
    ) -> np.ndarray:
        """Verify codes whose segment differs by one of ``flip_masks`` and merge into the top k."""
        buckets = queries[:, segment, None] ^ flip_masks
        sizes = self._sizes[segment][buckets]
        rows = self._members[segment][
            concat_ranges(self._starts[segment][buckets].ravel(), sizes.ravel())
        ]
        query_idx = np.repeat(np.arange(len(queries)), sizes.sum(axis=1))
        distances = np.bitwise_count(self._codes[rows] ^ queries[query_idx]).sum(
            axis=1, dtype=np.int64
        )
        self.verified += len(rows)

        sort_keys = distances * len(self._codes) + rows
        is_better = sort_keys < top_k[query_idx, -1]
        query_idx = np.concatenate(
            [np.repeat(np.arange(len(top_k)), top_k.shape[1]), query_idx[is_better]]
        )
        sort_keys = np.concatenate([top_k.ravel(), sort_keys[is_better]])
        order = np.lexsort((sort_keys, query_idx))
        query_idx = query_idx[order]
        sort_keys = sort_keys[order]
        keep_mask = (
            run_start_mask(query_idx)
            | run_start_mask(sort_keys)
            | (sort_keys == _MAX_DISTANCE * len(self._codes))
        )
        query_offsets = np.flatnonzero(run_start_mask(query_idx[keep_mask]))
        return sort_keys[keep_mask][query_offsets[:, None] + np.arange(top_k.shape[1])]


def _prepare_codes(codes: DataFrame) -> tuple[DataFrame, int]:
    valid_df = (
        codes.select(col("id").cast("long"), "code").dropna().filter(length("code") > 0)
    )
    return materialize_with_count(
        valid_df.groupBy("id").agg(F.min("code").alias("code"))
    )


def _replicate_to_grid(
    codes: DataFrame,
    partition_col: str,
    num_partitions: int,
    other: str,
    num_replicas: int,
) -> DataFrame:
    """Hash-partition codes by id on ``partition_col`` and replicate along the ``other`` axis."""
    return codes.select(
        "id",
        "code",
        length("code").alias("width"),
        pmod(xxhash64("id"), lit(num_partitions)).cast("int").alias(partition_col),
        explode(sequence(lit(0), lit(num_replicas - 1))).alias(other),
    )


def _search_cell(cell: pa.Table, k: int, exclude_self: bool) -> pa.Table:
    query_rows = cell.filter(cell["is_query"])
    index_rows = cell.filter(pc.invert(cell["is_query"]))
    query_ids = neighbour_ids = distances = np.empty(0, np.int64)
    if query_rows.num_rows and index_rows.num_rows:
        search_k = k + exclude_self
        index_rows = _limit_duplicate_codes(index_rows, search_k)
        rows, distances = MultiIndex(_split_segments(index_rows)).search(
            _split_segments(query_rows), search_k
        )
        query_ids = np.repeat(query_rows["id"].to_numpy(), rows.shape[1])
        neighbour_ids = index_rows["id"].to_numpy()[rows.ravel()]
        distances = distances.ravel()
    neighbours = pa.table(
        [query_ids, neighbour_ids, distances.astype(np.int32)],
        ["query_id", "neighbour_id", "distance"],
    )
    return neighbours.filter(query_ids != neighbour_ids) if exclude_self else neighbours


def _limit_duplicate_codes(rows: pa.Table, count: int) -> pa.Table:
    """Keep the ``count`` lowest ids per code, sorted by id; the rest always lose the tie-break."""
    rows = rows.sort_by([("code", "ascending"), ("id", "ascending")])
    codes = _split_segments(rows)
    keep_mask = np.ones(len(codes), bool)
    keep_mask[count:] = (codes[count:] != codes[:-count]).any(axis=1)
    return rows.filter(keep_mask).sort_by("id")


def _split_segments(rows: pa.Table) -> np.ndarray:
    octets = unpack_binary(rows["code"].combine_chunks(), np.uint8)[0].reshape(
        rows.num_rows, -1
    )
    return np.pad(octets, ((0, 0), (0, octets.shape[1] % 2))).view(np.uint16)
