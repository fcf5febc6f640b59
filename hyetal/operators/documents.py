"""Parse string columns expected to contain exactly one JSON object per row.

Spark's parser ignores anything after the first value, so it would accept concatenated documents or
trailing garbage. Each string is therefore parsed as ``[<text>, <sentinel>]`` and is valid only if
the resulting array has two elements and the second is the sentinel.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    inline,
    lit,
    size,
    struct,
    try_variant_get,
    when,
)

from hyetal.functions.json_values import get_field

# Randomised so that an input document cannot spoof the sentinel.
_END_SENTINEL = f"_end_{secrets.token_hex(12)}"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_document(df: DataFrame, json_col: str, schema: str) -> DataFrame:
    """Parse ``json_col`` into a ``document`` struct, or null if it is not a single JSON object.

    Declare ``schema`` fields as ``VARIANT`` to preserve their JSON types. Other fields are skipped.
    """
    parsed = _with_parsed_values(
        df, json_col, f"STRUCT<{schema}, {_END_SENTINEL} VARIANT>"
    )
    document = _if_single_value(
        get("_values", 0), marker=get("_values", 1)[_END_SENTINEL]
    )
    return with_pushdown_barrier(parsed, document=document).drop("_values")


def with_all_fields(df: DataFrame, json_col: str) -> DataFrame:
    """Add ``fields``, a map of top-level fields, or null if ``json_col`` is not a JSON object."""
    as_map = try_variant_get(get("_values", 0), "$", "MAP<STRING, VARIANT>")
    fields = _if_single_value(
        as_map, marker=get_field(get("_values", 1), _END_SENTINEL)
    )
    return with_pushdown_barrier(
        _with_parsed_values(df, json_col, "VARIANT"), fields=fields
    ).drop("_values")


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so they are evaluated once per row.

    Predicate pushdown through a projection duplicates the expressions the filter references.
    A generator blocks that pushdown.
    """
    aliased = [column.alias(name) for name, column in columns.items()]
    return df.select("*", inline(array(struct(*aliased))))


def _with_parsed_values(df: DataFrame, json_col: str, value_type: str) -> DataFrame:
    # Keep the last value of a duplicate key. By default Spark rejects duplicate keys in a variant.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = concat(lit("["), json_col, lit(f',{{"{_END_SENTINEL}":true}}]'))
    return df.withColumn(
        "_values", from_json(wrapped, f"ARRAY<{value_type}>", _STRICT_JSON_OPTIONS)
    )


def _if_single_value(value: Column, marker: Column) -> Column:
    return when((size("_values") == 2) & marker.isNotNull(), value)
