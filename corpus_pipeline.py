"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is materialized as Parquet, so a downstream failure never triggers recomputation.
"""

from pyspark.sql import DataFrame, SparkSession

from hyetal.llm import jaccard_join, quality, secrets
from hyetal.llm.queries import packing_manifest
from hyetal.llm.tables import read_table, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on ``docs``, including null or blank ones."""
    return quality.drop_low_quality(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, near-duplicates and repeated rows, keeping each group's lowest id."""
    return jaccard_join.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credential components with a placeholder, preserving all rows and null values."""
    return secrets.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences; an empty text yields only the EOS token."""
    return packing_manifest(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_per_group),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``, and return one row per packed piece."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
