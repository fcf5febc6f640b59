"""Joins and deduplication that stay balanced under key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from hyetal.session import checkpoint_with_count

# Broadcast a join side with at most this many narrow rows (tens of megabytes).
BROADCAST_ROWS = 250_000
# Salting spreads the rows of one key over up to this many tasks.
NUM_SALT_BUCKETS = 256
# Maximum Bloom filter size in 64-bit words, and target keys per word. The false positive rate is
# then about 1 in 200; more keys raise it, but never cause false negatives.
BLOOM_WORDS = 1 << 22
BLOOM_KEYS_PER_WORD = 4
# Target rows per task. Sorting or grouping this many narrow rows takes tens of megabytes.
TASK_ROWS = 500_000


def is_broadcastable(count: int) -> bool:
    """Return whether a join side with this many rows is small enough to broadcast."""
    return count <= BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Mark a join side for broadcast if ``count``, an upper bound on its rows, is small enough."""
    return broadcast(rows) if is_broadcastable(count) else rows


def hint_sort_merge(rows: DataFrame) -> DataFrame:
    """Add a sort-merge hint to a join side that grows with the data.

    Spark estimates a side's size from its size on disk, and readings compress to a few bytes each.
    """
    return rows.hint("merge")


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str], count: int
) -> DataFrame:
    """Drop rows at scan time that cannot join with any of the ``count`` rows of ``keys_df``.

    A large ``keys_df`` is broadcast as a bounded-size Bloom filter, with a few false positives.
    Shuffle volume therefore scales with ``keys_df`` rather than with the scanned table.
    The key columns must have the same types on both sides.
    """
    if is_broadcastable(count):
        return rows.join(broadcast(keys_df.select(*key)), list(key), "left_semi")
    return rows.join(*_build_bloom_filter(keys_df, key, count), "left_semi")


def anti_join(
    rows: DataFrame, excluded: DataFrame, key: Sequence[str], count: int
) -> DataFrame:
    """Return exactly the rows whose key is not among the ``count`` rows of ``excluded``.

    If ``excluded`` is too large to broadcast, ``rows`` is scanned twice and only Bloom filter
    matches are shuffled for comparison. The key columns must have the same types on both sides.
    """
    keys_df = excluded.select(*key)
    if is_broadcastable(count):
        return rows.join(broadcast(keys_df), list(key), "left_anti")
    bloom = _build_bloom_filter(keys_df, key, count)
    false_positives = rows.join(*bloom, "left_semi").join(
        hint_sort_merge(keys_df), list(key), "left_anti"
    )
    return false_positives.unionByName(rows.join(*bloom, "left_anti"))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: Column | str,
    how: str = "left",
    count: int | None = None,
) -> DataFrame:
    """Join ``lookup`` to ``rows``, salting the join key with a hash of ``spread_by``.

    Lookup rows are replicated only to the salts their key uses, so rare keys cost nothing extra.
    Spark's own skew handling would not apply, as it skips joins directly after an aggregation.
    If given, ``count`` is an upper bound on the rows of either side and sets the partition count.
    """

    def maybe_repartition(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        return df if count is None else repartition_by_key(df, partition_cols, count)

    salted = rows.withColumn("_salt", pmod(xxhash64(spread_by), lit(NUM_SALT_BUCKETS)))
    salted_key = [*key, "_salt"]
    salted = maybe_repartition(salted, salted_key)
    replicated = maybe_repartition(lookup, key).join(
        maybe_repartition(salted.select(*salted_key).distinct(), key), list(key)
    )
    return salted.join(maybe_repartition(replicated, salted_key), salted_key, how).drop(
        "_salt"
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: Column | str,
    count: int | None = None,
) -> DataFrame:
    """Left-join a narrow ``lookup`` table, using a broadcast join if small or else a salted join.

    The lookup rows are counted first, unless ``count`` gives an upper bound.
    """
    if count is None:
        lookup, count = checkpoint_with_count(lookup)
    if is_broadcastable(count):
        return rows.join(broadcast(lookup), list(key), "left")
    return salted_join(rows, lookup, key, spread_by)


def repartition_by_key(rows: DataFrame, key: Sequence[str], count: int) -> DataFrame:
    """Repartition at most ``count`` rows by ``key``, scaling the partition count with the data.

    Aggregations and windows within ``key`` then need no further shuffle. This also avoids map-side
    partial aggregation, whose hash table is as large as its input if most groups have one row.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(parallelism, count // TASK_ROWS + 1), *key)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return each key's first row by ``order_cols``, reducing map-side before the shuffle."""
    return _deduplicate_by_key(rows, key, order_cols, "min")


def last_per_key(
    rows: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return each key's last row by ``order_cols``, reducing map-side before the shuffle."""
    return _deduplicate_by_key(rows, key, order_cols, "max")


def _build_bloom_filter(
    keys_df: DataFrame, key: Sequence[str], count: int
) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter of ``count`` keys and the join condition that probes it."""
    key_hash = xxhash64(*key)
    num_words = min(count // BLOOM_KEYS_PER_WORD + 1, BLOOM_WORDS)
    word_index = pmod(shiftright(key_hash, 24), lit(num_words))
    mask = lit(0)
    for shift in range(0, 24, 6):
        bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        )
    bloom = keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    may_match = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return broadcast(bloom), may_match


def _deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], order_cols: Sequence[str], agg_name: str
) -> DataFrame:
    other_cols = [name for name in rows.columns if name not in (*key, *order_cols)]
    selected_row = call_function(agg_name, struct(*order_cols, *other_cols)).alias(
        "_row"
    )
    return (
        rows.groupBy(*key)
        .agg(selected_row)
        .select(*key, "_row.*")
        .select(*rows.columns)
    )
