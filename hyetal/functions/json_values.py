"""Strictly typed accessors for JSON values stored in VARIANT columns.

Spark's casts are lenient: they coerce the string ``"3"`` to a number and ``1.5`` to an integer.
These accessors return null on a JSON type mismatch, so mistyped fields can be detected.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    create_map,
    is_variant_null,
    left,
    lit,
    schema_of_variant,
    try_variant_get,
    when,
)

# Maps the three-letter prefix of each parsed variant type name to its JSON type.
JSON_TYPES = {
    "OBJ": "object",
    "ARR": "array",
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "VOI": "null",
}


def json_type(value: Column) -> Column:
    """Return the type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    type_map = create_map(
        *[lit(text) for entry in JSON_TYPES.items() for text in entry]
    )
    return type_map[left(schema_of_variant(value), lit(3))]


def is_present(value: Column) -> Column:
    """Return whether a field is present and not JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def get_field(value: Column, name: str) -> Column:
    """Return an object's field, or null if it is missing or ``value`` is not an object."""
    return try_variant_get(value, f"$['{name}']", "variant")


def as_text(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(json_type(value) == "string", value.try_cast("string"))


def as_number(value: Column) -> Column:
    """Return a JSON number as the nearest double, or null for any other type."""
    return when(json_type(value) == "number", value.try_cast("double"))


def as_integer(value: Column, min_value: int, max_value: int) -> Column:
    """Return a JSON integer (no fraction or exponent) within the inclusive bounds, else null."""
    number = value.try_cast("bigint")
    is_integer = schema_of_variant(value) == "BIGINT"
    return when(is_integer & number.between(min_value, max_value), number)
