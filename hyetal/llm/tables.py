"""Input table schemas and helpers for materializing intermediate tables in shared storage."""

import os
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, lit, make_valid_utf8

from hyetal.session import new_scratch_path, observe_metrics

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{folder}/{table}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def sanitize_text(column: Column | str = "text") -> Column:
    """Convert text to the valid, non-null UTF-8 that every operator expects."""
    return coalesce(make_valid_utf8(column), lit(""))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared scratch directory and read it back.

    Unlike a checkpoint, the result is compressed, supports column pruning and has accurate size
    statistics, so the planner's estimates do not compound with each iteration of a loop.
    """
    path = new_scratch_path(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and return it with aggregate metrics collected in the same pass."""
    df, observation = observe_metrics(df, metrics)
    return materialize(df), observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count."""
    df, metrics = materialize_with_metrics(df, count=count("*"))
    return df, metrics["count"]
