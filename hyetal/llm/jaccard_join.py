"""Self-join documents on the Jaccard similarity of their word n-grams.

1. Each text is sketched once, and texts with the same n-grams collapse into one weighted set.
2. The chosen-path search connects potentially similar sets into candidate groups.
3. Only those sets are rebuilt in full and compared exactly within their group. In a very large
   group, sets close enough to a pivot are linked without being compared with each other.
4. The connected components of the verified links are the classes.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, min_by, struct, xxhash64

from hyetal.llm.chosen_path import BUCKET_SIZE, SearchPlan, candidate_edges
from hyetal.llm.components import connected_components
from hyetal.llm.exact_links import BLOCK_SETS, assign_blocks, count_links
from hyetal.llm.shingles import shingles, similarity, sketch
from hyetal.llm.tables import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from hyetal.operators.joins import (
    broadcast_if_small,
    first_per_key,
    is_broadcastable,
    lookup_join,
    salted_join,
)

_HUGE_GROUP_BLOCKS = 4


@dataclass(frozen=True)
class JoinSettings:
    """Settings for linking documents whose ``words``-gram similarity is at least ``threshold``.

    There are no false positives. A pair exactly at the threshold is found with probability at
    least ``recall``, and more similar pairs with higher probability. ``bucket_size`` and
    ``block_sets`` only affect how the work is partitioned.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    seed: int = 0
    bucket_size: int = BUCKET_SIZE
    block_sets: int = BLOCK_SETS


def jaccard_classes(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return one row per ``doc_id``, with its ``n_links`` to other documents and its ``class_id``.

    A class is a connected component of links, identified by its smallest id. Case and whitespace
    are ignored. A text of fewer than ``words`` words is a single n-gram, so null and empty texts
    are duplicates of each other. Rows with the same id are deduplicated, keeping the text with the
    smallest hash. Rows with a null id are excluded.
    """
    # Jaccard distance is a metric, so sets within half the maximum distance of a pivot are all
    # linked to each other by the triangle inequality.
    return _compute_classes(
        docs, settings, core_similarity=(1 + settings.threshold) / 2
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one row per class, the one with the smallest id. All rows with a null id are kept."""
    # Link counts are not needed here, so sets linked to a pivot can skip pairwise comparison.
    classes = _compute_classes(docs, settings, core_similarity=settings.threshold)
    near_duplicate_ids = classes.filter("doc_id != class_id").select("doc_id")
    repeated_ids = (
        docs.select("doc_id").dropna().groupBy("doc_id").count().filter("count > 1")
    )
    drop_flags = near_duplicate_ids.withColumn("goes", lit(True)).join(
        repeated_ids, "doc_id", "full"
    )
    drop_flags, metrics = materialize_with_metrics(
        drop_flags.select("doc_id", col("goes").isNotNull().alias("goes")),
        count=F.count("*"),
        repeated=count_if(~col("goes")),
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    rows = rows.join(broadcast_if_small(drop_flags, metrics["count"]), "doc_id", "left")
    deduplicated = rows.filter("goes IS NULL").select("row")
    if metrics["repeated"]:
        canonical_row = min_by("row", xxhash64("row.text")).alias("row")
        deduplicated = deduplicated.union(
            rows.filter("NOT goes").groupBy("doc_id").agg(canonical_row).select("row")
        )
    return deduplicated.select("row.*")


def _compute_classes(
    docs: DataFrame, settings: JoinSettings, core_similarity: float
) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long").alias("id"), "text").dropna(
        subset="id"
    )
    texts = texts.withColumn("text_hash", xxhash64("text"))
    sketched = texts.withColumn("sketch", sketch("text", settings.words, settings.seed))
    documents = materialize(
        first_per_key(
            sketched.select("id", "text_hash", "sketch.*"), ["id"], ["text_hash"]
        )
    )
    documents = _with_duplicate_counts(documents)
    distinct_sets = documents.filter("id = set_id")

    plan = SearchPlan.for_recall(settings.recall, settings.threshold)
    edges = candidate_edges(distinct_sets, plan, settings.bucket_size)
    groups = connected_components(edges).toDF("id", "group")
    candidates = distinct_sets.join(groups, "id").select(
        "id", "text_hash", "group", "tokens", "copies"
    )
    linked, count = materialize_with_count(
        _linked_sets(texts, candidates, settings, core_similarity)
    )

    members = documents.select("id", "set_id", "copies")
    return lookup_join(members, linked, ["set_id"], spread_by="id", count=count).select(
        col("id").alias("doc_id"),
        coalesce("class_id", "set_id").alias("class_id"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
    )


def _with_duplicate_counts(documents: DataFrame) -> DataFrame:
    """Add the count (``copies``) and smallest id (``set_id``) of documents with the same set."""
    sets = documents.groupBy("digest").agg(
        F.min("id").alias("set_id"), F.count("*").alias("copies")
    )
    duplicate_sets, count = materialize_with_count(sets.filter("copies > 1"))
    with_counts = lookup_join(
        documents, duplicate_sets, ["digest"], spread_by="id", count=count
    ).withColumns(
        {"set_id": coalesce("set_id", "id"), "copies": coalesce("copies", lit(1))}
    )
    return with_counts if is_broadcastable(count) else materialize(with_counts)


def _linked_sets(
    texts: DataFrame,
    candidates: DataFrame,
    settings: JoinSettings,
    core_similarity: float,
) -> DataFrame:
    """Return ``set_id``, ``class_id`` and the linked document count for each set with links."""
    candidates, count = materialize_with_count(
        candidates.withColumn("core", lit(False))
    )

    def with_texts(sets: DataFrame) -> DataFrame:
        return texts.join(broadcast_if_small(sets, count), ["id", "text_hash"])

    links = []
    pivots, num_huge_groups = _select_pivots(
        candidates, _HUGE_GROUP_BLOCKS * settings.block_sets
    )
    if num_huge_groups:
        pivot_texts = (
            with_texts(pivots).select("group", col("text").alias("centre")).distinct()
        )
        pivot_pairs = salted_join(
            with_texts(candidates), pivot_texts, ["group"], "id", "inner"
        )
        is_core = similarity("text", "centre", settings.words) >= core_similarity
        links.append(_count_core_links(pivot_pairs.filter(is_core), num_huge_groups))
        with_core_links = candidates.join(links[0], "id", "left")
        candidates = materialize(
            with_core_links.withColumn("core", col("links").isNotNull())
        )

    members = with_texts(materialize(assign_blocks(candidates, settings.block_sets)))
    members = members.withColumn("shingles", shingles("text", settings.words)).drop(
        "text"
    )
    links = reduce(
        DataFrame.union, links, materialize(count_links(members, settings.threshold))
    )
    totals = links.groupBy("id").agg(F.sum("links").alias("links"))
    classes = connected_components(links.select("id", "other"))
    return classes.join(totals, "id").toDF("set_id", "class_id", "links")


def _select_pivots(candidates: DataFrame, min_sets: int) -> tuple[DataFrame, int]:
    """Pick the most duplicated set, likely the original, in each group larger than ``min_sets``."""
    pivot = min_by(struct("id", "text_hash"), struct(-col("copies"), "id")).alias(
        "pivot"
    )
    groups = candidates.groupBy("group").agg(F.count("*").alias("sets"), pivot)
    return materialize_with_count(
        groups.filter(col("sets") > min_sets).select("group", "pivot.*")
    )


def _count_core_links(core_sets: DataFrame, num_groups: int) -> DataFrame:
    """Return ``count_links`` output for each group's core sets, assuming every pair is linked."""
    core_sets = materialize(core_sets.select("group", "id", "copies").distinct())
    totals = core_sets.groupBy("group").agg(
        F.sum("copies").alias("total"), F.min("id").alias("other")
    )
    members = lookup_join(
        core_sets, totals, ["group"], spread_by="id", count=num_groups
    )
    return members.select("id", (col("total") - col("copies")).alias("links"), "other")
