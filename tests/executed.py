"""Capture the physical plan nodes Spark executed, including those for checkpoints and writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from tests.rows import settings


class PlanNode(NamedTuple):
    """A final physical plan node, with its children's descriptions and any shuffle metrics."""

    name: str
    text: str
    fed_by: str
    metrics: dict[str, int]


@contextmanager
def executed(spark: SparkSession) -> Iterator[list[PlanNode]]:
    """Yield a list that is populated on exit with the plan nodes executed inside the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    baseline_id, nodes = get_latest_execution_id(), []
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield nodes
    for execution_id in range(baseline_id + 1, get_latest_execution_id() + 1):
        nodes += _iter_plan_nodes(status_store, execution_id)


def get_file_scans(nodes: list[PlanNode]) -> list[PlanNode]:
    return [node for node in nodes if node.name.startswith("Scan parquet")]


def _iter_plan_nodes(status_store, execution_id: int) -> Iterator[PlanNode]:
    graph = status_store.planGraph(execution_id)
    metric_values = {
        pair._1(): pair._2()
        for pair in _scala_seq_to_list(
            status_store.executionMetrics(execution_id).toSeq()
        )
    }
    nodes = {node.id(): node for node in _scala_seq_to_list(graph.allNodes())}
    edges = [(edge.fromId(), edge.toId()) for edge in _scala_seq_to_list(graph.edges())]
    for node_id, node in nodes.items():
        name, shuffle_metrics = node.name(), {}
        for metric in _scala_seq_to_list(node.metrics()) if name == "Exchange" else ():
            if metric.metricType() == "sum" and (
                value := metric_values.get(metric.accumulatorId())
            ):
                shuffle_metrics[metric.name()] = int(value.replace(",", ""))
        child_descriptions = " ".join(
            nodes[source].desc() for source, target in edges if target == node_id
        )
        yield PlanNode(name, node.desc(), child_descriptions, shuffle_metrics)


def _scala_seq_to_list(sequence) -> list:
    return [sequence.apply(i) for i in range(sequence.size())]
