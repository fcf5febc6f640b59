"""Connected components, both distributed over an edge table and in memory within a task."""

from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, least

from hyetal.llm.tables import materialize, materialize_with_metrics
from hyetal.operators.joins import lookup_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node's ``id`` and ``root``, the minimum id in its connected component.

    ``edges`` has columns ``id`` and ``other``. Large-star and small-star steps (Kiveris et al.
    2014) alternate until every component is a star, which takes a few iterations for clusters and
    logarithmically many for chains. Neither step increases the edge count or requires collecting a
    high-degree node's neighbours in one task. Nodes with no edge to another node are omitted.
    """
    for step in cycle((_large_star, _small_star)):
        edge_cols = greatest("id", "other").alias("id"), least("id", "other").alias(
            "other"
        )
        edges = materialize(edges.filter("id != other").select(*edge_cols).distinct())
        neighbours = edges.union(edges.select("other", "id")).groupBy("id")
        nodes = neighbours.agg(
            F.min("other").alias("lowest"), F.count("*").alias("degree")
        )
        nodes, metrics = materialize_with_metrics(
            nodes.select("id", least("id", "lowest").alias("root"), "degree"),
            count=F.count("*"),
            unsettled=count_if(expr("root < id AND degree > 1")),
        )
        if not metrics["unsettled"]:
            return nodes.select("id", "root")
        edges = step(edges, nodes.select("id", "root"), metrics["count"])


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge components along ``left``-``right`` edges. Each label is its component's first row."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels[labels], labels):
            labels = labels[labels]
    return labels


def _large_star(edges: DataFrame, nodes: DataFrame, count: int) -> DataFrame:
    """Link each node's higher-id neighbours to the minimum id among the node and its neighbours."""
    roots_df = nodes.withColumnRenamed("id", "other")
    joined_df = lookup_join(edges, roots_df, ["other"], spread_by="id", count=count)
    return joined_df.select("id", col("root").alias("other"))


def _small_star(edges: DataFrame, nodes: DataFrame, count: int) -> DataFrame:
    """Link each node and its lower-id neighbours to the minimum id among them."""
    joined_df = lookup_join(edges, nodes, ["id"], spread_by="other", count=count)
    return joined_df.select("other", "root").union(nodes).toDF("id", "other")
