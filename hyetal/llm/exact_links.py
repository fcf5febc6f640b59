"""Exact verification for a similarity join: count the links within groups of candidate sets.

Large groups are split into blocks, and each pair of blocks forms a tile processed by one task. A
tile emits a count and one edge per set rather than every pair, so tile size stays bounded as a
group grows. Core sets are already known to be connected and are compared only with non-core sets,
so runtime is proportional to the group size times the number of non-core sets.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from hyetal.llm.batches import concat_ranges, unpack_binary
from hyetal.llm.components import merge_labels
from hyetal.llm.tables import materialize_with_count
from hyetal.operators.joins import lookup_join

# Approximate maximum number of sets and tokens per block.
BLOCK_SETS = 1024
BLOCK_TOKENS = 1 << 20

# Tokens shared by at most this many pairs in a tile are counted by enumerating the pairs.
_RARE_PAIRS = 16
_TOKEN_BATCH_SIZE = 4096


def assign_blocks(members: DataFrame, block_sets: int = BLOCK_SETS) -> DataFrame:
    """Hash-partition rows of ``id``, ``group``, ``core`` and ``tokens`` into blocks.

    Non-core blocks are numbered first. A row's ``block`` must be compared with the first
    ``partners`` blocks of its group. Rows that need no comparison are dropped. Groups with
    hundreds of sets get small blocks to increase parallelism.
    """

    def count_blocks(condition: Column) -> Column:
        num_sets = count_if(condition)
        num_tokens = F.sum(when(condition, col("tokens")))
        min_blocks = ceil(greatest(num_sets / block_sets, num_tokens / BLOCK_TOKENS))
        return least(
            num_sets,
            greatest(min_blocks, floor(least(num_sets / 32, sqrt(num_sets) / 2))),
        )

    is_core = col("core")
    non_core_blocks = col("rim_blocks")
    core_blocks = col("core_blocks")
    block_counts = members.groupBy("group").agg(
        count_blocks(~is_core).alias("rim_blocks"),
        count_blocks(is_core).alias("core_blocks"),
    )
    block_counts, count = materialize_with_count(
        block_counts.filter((non_core_blocks > 1) | (core_blocks > 0))
    )
    with_counts = lookup_join(
        members, block_counts, ["group"], spread_by="id", count=count
    )
    id_hash = xxhash64("id")
    assigned = with_counts.fillna({"rim_blocks": 1, "core_blocks": 0}).withColumns(
        {
            "block": when(
                is_core, non_core_blocks + pmod(id_hash, core_blocks)
            ).otherwise(pmod(id_hash, non_core_blocks)),
            "partners": when(is_core, non_core_blocks).otherwise(
                non_core_blocks + core_blocks
            ),
        }
    )
    return assigned.filter("partners > 0")


def count_links(members: DataFrame, threshold: float) -> DataFrame:
    """Return ``id``, ``links`` count and a connected ``other`` id for each linked set per tile.

    ``members`` are rows from ``assign_blocks`` with their ``shingles`` and ``copies``. Each link
    is weighted by the ``copies`` of its target. Duplicate rows are counted once.
    """
    blocks = (
        members.repartition("group", "block")
        .dropDuplicates(["group", "block", "id"])
        .groupBy("group", "block", "partners")
        .agg(collect_list(struct("id", "copies", "shingles")).alias("sets"))
    )
    partners = explode(sequence(lit(0), col("partners") - 1))
    tiles = blocks.withColumn("partner", partners).select(
        "group",
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
        "sets",
    )
    return tiles.groupBy("group", "low", "high").applyInArrow(
        lambda tile: _count_tile_links(tile, threshold),
        "id BIGINT, links BIGINT, other BIGINT",
    )


def overlaps(left: pa.BinaryArray, right: pa.BinaryArray) -> np.ndarray:
    """Return the matrix of intersection sizes between each left set and each right set."""
    (left_tokens, left_sets), (right_tokens, right_sets) = _build_postings(
        left
    ), _build_postings(right)
    starts, match_counts = _locate_postings(right_tokens, left_tokens)
    is_rare = (
        match_counts * _locate_postings(left_tokens, left_tokens)[1] <= _RARE_PAIRS
    )

    flat_indices = np.repeat(left_sets[is_rare] * len(right), match_counts[is_rare])
    flat_indices += right_sets[concat_ranges(starts[is_rare], match_counts[is_rare])]
    intersections = np.bincount(flat_indices, minlength=len(left) * len(right)).reshape(
        len(left), len(right)
    )

    frequent_tokens = np.unique(left_tokens[~is_rare])
    for offset in range(0, len(frequent_tokens), _TOKEN_BATCH_SIZE):
        tokens = frequent_tokens[offset : offset + _TOKEN_BATCH_SIZE]
        left_matrix = _incidence_matrix(left_tokens, left_sets, len(left), tokens)
        right_matrix = _incidence_matrix(right_tokens, right_sets, len(right), tokens)
        intersections += (left_matrix.T @ right_matrix).astype(np.int64)
    return intersections


def _count_tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    blocks = [row.values for row in tile["sets"]]
    left, right = blocks[0], blocks[-1]
    intersections = overlaps(left.field("shingles"), right.field("shingles"))
    sizes = [
        np.diff(unpack_binary(block.field("shingles"), np.uint64)[1])
        for block in (left, right)
    ]
    is_linked = intersections / (np.add.outer(*sizes) - intersections) >= threshold
    if len(blocks) == 1:
        # A tile has a single block if it is on the diagonal or its partner block is empty.
        is_linked = np.triu(is_linked, 1) & tile["low"].equals(tile["high"])

    ids = np.concatenate([block.field("id").to_numpy() for block in (left, right)])
    ids, inverse = np.unique(ids, return_inverse=True)
    link_counts = np.zeros(len(ids), np.int64)
    link_counts[inverse[: len(left)]] += is_linked @ right.field("copies").to_numpy()
    link_counts[inverse[len(left) :]] += is_linked.T @ left.field("copies").to_numpy()
    rows, columns = np.nonzero(is_linked)
    labels = merge_labels(
        np.arange(len(ids)), inverse[rows], inverse[len(left) + columns]
    )
    return pa.table({"id": ids, "links": link_counts, "other": ids[labels]}).filter(
        link_counts > 0
    )


def _build_postings(sets: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return all tokens in ascending order, and the index of the set each belongs to."""
    tokens, offsets = unpack_binary(sets, np.uint64)
    order = np.argsort(tokens)
    return tokens[order], np.repeat(np.arange(len(sets)), np.diff(offsets))[order]


def _locate_postings(
    postings: np.ndarray, tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and length of each token's posting list."""
    starts = np.searchsorted(postings, tokens)
    return starts, np.searchsorted(postings, tokens, side="right") - starts


def _incidence_matrix(
    postings: np.ndarray, set_indices: np.ndarray, count: int, tokens: np.ndarray
) -> np.ndarray:
    """Build a 0/1 matrix marking which of the ``count`` sets contain each of ``tokens``."""
    starts, lengths = _locate_postings(postings, tokens)
    matrix = np.zeros((len(tokens), count), np.float32)
    matrix[
        np.repeat(np.arange(len(tokens)), lengths),
        set_indices[concat_ranges(starts, lengths)],
    ] = 1
    return matrix
