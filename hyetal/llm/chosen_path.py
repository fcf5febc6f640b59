"""Chosen Path candidate generation for set similarity joins (Christiani, Pagh, Sivertsen 2018).

Each run starts with all sets in one bucket. Each bucket draws its own sample positions and
partitions its sets by their token at each position. The branching factor is chosen so that two
similar sets collide in at least one child bucket on average, while dissimilar sets quickly
separate. Buckets are split recursively until they are small enough for brute force, and independent
runs are repeated to meet the target recall. All runs are processed together, one level at a time.

Splitting never separates near-duplicates, so the sets in a large bucket are also compared with one
member, the pivot. A child bucket that consists mostly of sets near the pivot is considered dense
and is passed directly to exact verification without further splitting.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    lit,
    min_by,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from hyetal.llm.components import merge_labels
from hyetal.llm.shingles import (
    SAMPLE_BYTES,
    SAMPLES,
    signature_distance_np,
    signature_distance,
)
from hyetal.llm.tables import materialize, materialize_with_metrics
from hyetal.operators.joins import broadcast_if_small, is_broadcastable, lookup_join

BUCKET_SIZE = 256
# Deep enough to separate billions of sets that share a quarter of their tokens. Buckets that are
# still oversized at this depth are treated as dense.
MAX_DEPTH = 16

_DENSE_FRACTION = 0.5
_HASH_RANGE = 1 << 20


@dataclass(frozen=True)
class SearchPlan:
    """Search parameters. Sets are candidates if they differ in at most ``tolerance`` samples."""

    tolerance: int
    branching: float
    runs: int

    @classmethod
    def for_recall(cls, recall: float, threshold: float) -> "SearchPlan":
        """Build the plan with the fewest runs that meets ``recall`` for pairs at ``threshold``.

        The guarantee holds even at the maximum split depth, so it applies to any number of sets.
        Recall is higher for more similar pairs and for pairs whose buckets need fewer splits.
        """
        if not (0 < recall < 1 and 0 < threshold <= 1):
            raise ValueError(
                "The recall must lie in (0, 1), and the threshold in (0, 1]."
            )
        distances = np.arange(SAMPLES + 1)
        binomial_coeffs = np.array([math.comb(SAMPLES, n) for n in distances], float)
        pmf = (
            binomial_coeffs
            * (1 - threshold) ** distances
            * threshold ** (SAMPLES - distances)
        )
        # Reserve a fifth of the false negative budget for pairs lost to sampling error.
        tolerance = int(np.searchsorted(pmf.cumsum(), 1 - (1 - recall) / 5))
        if tolerance >= SAMPLES:
            raise ValueError(
                "The sketches are too small for this recall at this threshold."
            )

        branching = SAMPLES / (SAMPLES - tolerance)
        min_branches, p_extra_branch = divmod(branching, 1)
        p_survive = (distances <= tolerance).astype(float)
        for _ in range(MAX_DEPTH):
            p_fail = 1 - (1 - distances / SAMPLES) * p_survive
            p_survive = 1 - p_fail**min_branches * (
                1 - p_extra_branch + p_extra_branch * p_fail
            )
        runs = next(n for n in count(1) if pmf @ (1 - p_survive) ** n <= 1 - recall)
        return cls(tolerance, branching, runs)


def candidate_edges(
    sets_df: DataFrame, plan: SearchPlan, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges (``id``, ``other``) connecting all candidate pairs, at most one per bucket row.

    ``sets_df`` must have a unique ``id`` and the sketch columns ``samples`` and ``signature``.
    """
    signatures_df = sets_df.select("id", "signature")
    sets_df = sets_df.select("id", "signature", "samples")
    # Allocate the root branches of all runs deterministically rather than at random.
    root_branches = explode(
        sequence(lit(1), lit(math.ceil(plan.runs * plan.branching)))
    )
    paths_df = _extend_paths(
        sets_df.withColumns({"path": lit(0), "near": lit(False)}), root_branches
    )
    small_bucket_dfs, edge_dfs = [], []
    for depth in range(1, MAX_DEPTH + 1):
        large_df, metrics = _find_large_buckets(
            paths_df, bucket_size, is_last=depth == MAX_DEPTH
        )
        flagged_df = lookup_join(
            paths_df, large_df, ["path"], spread_by="id", count=metrics["count"]
        )
        small_bucket_dfs.append(flagged_df.filter("pivot IS NULL").select("path", "id"))
        if metrics["dense"]:
            edge_dfs.append(
                flagged_df.filter("dense").select("id", col("pivot").alias("other"))
            )
        if not metrics["open_rows"]:
            break

        members_df = flagged_df.filter("NOT dense").select("path", "id", "pivot")
        if not is_broadcastable(metrics["open_rows"]):
            members_df = materialize(members_df)
            sets_df = materialize(
                sets_df.join(members_df.select("id").distinct(), "id")
            )
        pivots_df = sets_df.selectExpr("id AS pivot", "signature AS centre")
        pivots_df = pivots_df.join(
            broadcast_if_small(large_df, metrics["count"]), "pivot", "left_semi"
        )
        members_df = lookup_join(
            members_df, pivots_df, ["pivot"], spread_by="id", count=metrics["count"]
        )
        members_df = sets_df.join(
            broadcast_if_small(members_df, metrics["open_rows"]), "id"
        )
        paths_df = materialize(_split_buckets(members_df, plan))

    small_edges_df = _brute_force_edges(
        reduce(DataFrame.union, small_bucket_dfs), signatures_df, plan.tolerance
    )
    return reduce(DataFrame.union, edge_dfs, small_edges_df)


def _split_buckets(members_df: DataFrame, plan: SearchPlan) -> DataFrame:
    """Flag whether each set is near its bucket's pivot and assign it to child buckets."""
    is_near = signature_distance(col("signature"), col("centre")) <= plan.tolerance
    uniform_draw = pmod(xxhash64("path"), lit(_HASH_RANGE)) / _HASH_RANGE
    branches = explode(sequence(lit(1), floor(uniform_draw + plan.branching)))
    return _extend_paths(members_df.withColumn("near", is_near), branches)


def _extend_paths(paths_df: DataFrame, branches: Column) -> DataFrame:
    """Extend each path once per branch with the token at a position hashed from path and branch."""
    position = pmod(xxhash64("path", "branch"), lit(SAMPLES))
    token = substring("samples", position * SAMPLE_BYTES + 1, SAMPLE_BYTES)
    child_path = xxhash64("path", "branch", token).alias("path")
    return paths_df.withColumn("branch", branches).select(child_path, "id", "near")


def _find_large_buckets(
    paths_df: DataFrame, bucket_size: int, is_last: bool
) -> tuple[DataFrame, dict[str, int]]:
    """Return buckets too large for brute force, and metrics including the rows left to split."""
    buckets_df = paths_df.groupBy("path").agg(
        F.count("*").alias("size"),
        min_by("id", xxhash64("path", "id")).alias("pivot"),
        count_if("near").alias("near"),
    )
    is_dense = (lit(is_last) | (col("near") >= _DENSE_FRACTION * col("size"))).alias(
        "dense"
    )
    return materialize_with_metrics(
        buckets_df.filter(col("size") > bucket_size).select(
            "path", "pivot", "size", is_dense
        ),
        count=F.count("*"),
        dense=count_if("dense"),
        open_rows=F.sum(when(~col("dense"), col("size"))),
    )


def _brute_force_edges(
    paths_df: DataFrame, signatures_df: DataFrame, tolerance: int
) -> DataFrame:
    """Compare signatures within each small bucket and return a spanning forest of the matches."""

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_bucket(batches):
            paths = batch["path"].to_numpy()
            ids = batch["id"].to_numpy()
            signatures = batch["signature"].flatten().to_numpy().reshape(len(ids), -1)
            labels = _connect_buckets(paths, signatures, tolerance)
            yield pa.record_batch({"id": ids, "other": ids[labels]}).filter(
                ids != ids[labels]
            )

    # Most sets are in singleton buckets, so drop those before joining the signatures.
    with_size_df = paths_df.withColumn(
        "size", F.count("*").over(Window.partitionBy("path"))
    )
    with_signature_df = (
        with_size_df.filter("size > 1").drop("size").join(signatures_df, "id")
    )
    sorted_df = with_signature_df.repartition("path").sortWithinPartitions("path", "id")
    return sorted_df.mapInArrow(emit_edges, "id BIGINT, other BIGINT")


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches so that no bucket spans a batch boundary."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        paths = batch["path"].to_numpy()
        last_bucket_start = np.searchsorted(paths, paths[-1])
        pending = [batch[last_bucket_start:]]
        if last_bucket_start:
            yield batch[:last_bucket_start]
    yield from pending


def _connect_buckets(
    paths: np.ndarray, signatures: np.ndarray, tolerance: int
) -> np.ndarray:
    """Label each row with the lowest row index in its connected component within its bucket.

    Comparisons are vectorized across buckets: each row is compared with the row at offset 1, then
    offset 2, and so on. Pairs that are already connected are skipped.
    """
    labels = indices = np.arange(len(paths))
    bucket_end = np.searchsorted(paths, paths, side="right")
    for offset in count(1):
        indices = indices[indices + offset < bucket_end[indices]]
        if not len(indices):
            return labels
        left = indices[labels[indices] != labels[indices + offset]]
        left = left[
            signature_distance_np(signatures[left], signatures[left + offset])
            <= tolerance
        ]
        if len(left):
            labels = merge_labels(labels, left, left + offset)
