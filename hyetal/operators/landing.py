"""Read landing files, which hold one reading each in one of two schemas.

The current schema has ``city`` as ``Name,CC`` and ``record_ts`` as a string. The legacy schema has
a city name without a country, and its time as epoch ``timestamp`` or as ``datetime_iso``. Both have
``rainfall_mm``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    lit,
    map_keys,
    sort_array,
    timestamp_seconds,
    when,
)

from hyetal.functions import json_values, rain, utc
from hyetal.operators.documents import (
    with_all_fields,
    with_document,
    with_pushdown_barrier,
)
from hyetal.operators.intake import READING_KEY, first_violated_constraint
from hyetal.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    last_per_key,
    lookup_join,
)
from hyetal.session import checkpoint, checkpoint_with_count

FILE_SCHEMA = "city VARIANT, rainfall_mm VARIANT, record_ts VARIANT, timestamp VARIANT, datetime_iso VARIANT"
# A full date and time with a UTC offset. Without one, parsing depends on the session time zone.
TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
CORRUPT_FIELDS = "(corrupt)"


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file into a typed row whose ``shape`` is ``current``, ``legacy`` or ``corrupt``.

    A missing, mistyped or invalid field yields null in its own column only.
    """
    document = col("document")
    is_current = json_values.is_present(document["record_ts"])
    epoch = json_values.as_integer(
        document["timestamp"], utc.FIRST_EPOCH_SECOND, utc.LAST_EPOCH_SECOND
    )
    record_ts = (
        when(is_current, _parse_timestamp(document["record_ts"]))
        .when(json_values.is_present(document["timestamp"]), timestamp_seconds(epoch))
        .otherwise(_parse_timestamp(document["datetime_iso"]))
    )
    shape = (
        when(document.isNull(), "corrupt")
        .when(is_current, "current")
        .otherwise("legacy")
    )
    parsed = with_pushdown_barrier(
        with_document(files, "content", FILE_SCHEMA),
        shape=shape,
        city=json_values.as_text(document["city"]),
        record_ts=record_ts,
        rainfall_mm=json_values.as_number(document["rainfall_mm"]),
    )
    return parsed.drop("content", "document")


def resolve_city_names(parsed: DataFrame, locations: DataFrame) -> DataFrame:
    """Append the country to legacy city names that map to exactly one in ``locations``.

    Ambiguous and unmatched names are left unchanged and marked ``unresolved``.
    """
    countries = locations.groupBy(col("city").alias("name")).agg(
        F.min("country").alias("country"),
        (F.min("country") == F.max("country")).alias("single"),
    )
    keyed = parsed.withColumn("name", when(col("shape") == "legacy", col("city")))
    countries, name_count = checkpoint_with_count(
        countries.filter("single").drop("single")
    )
    if not is_broadcastable(name_count):
        # A salted join reads its input twice, so checkpoint to avoid parsing the files twice.
        keyed = checkpoint(keyed)
    joined = lookup_join(keyed, countries, ["name"], "file_name", name_count)
    return joined.withColumns(
        {
            "city": coalesce(rain.city_key("name", "country"), "city"),
            "unresolved": col("name").isNotNull() & col("country").isNull(),
        }
    ).drop("name", "country")


def prepare_for_bronze(resolved: DataFrame) -> DataFrame:
    """Round and cast each file's reading for bronze, setting ``skip_reason`` if it is invalid."""
    rounded = resolved.withColumn(
        "rainfall_mm", rain.round_to_hundredths(col("rainfall_mm"))
    )
    skip_reason = (
        when(col("shape") == "corrupt", "corrupt")
        .when(col("unresolved"), "unresolved_name")
        .otherwise(first_violated_constraint())
    )
    return rounded.select(
        "file_name",
        "modified_at",
        *READING_KEY,
        col("rainfall_mm").try_cast(rain.READING_MM).alias("rainfall_mm"),
        skip_reason.alias("skip_reason"),
    )


def summarize_schema_drift(files: DataFrame) -> DataFrame:
    """Count files by field set and single- or multi-line layout, with first and last seen times."""
    field_names = array_join(sort_array(map_keys("fields")), ",")
    return (
        with_all_fields(files, "content")
        .groupBy(
            coalesce(field_names, lit(CORRUPT_FIELDS)).alias("field_names"),
            col("content").contains("\n").alias("multi_line"),
        )
        .agg(
            count("*").alias("files"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
    )


def reconcile_with_bronze(parsed: DataFrame, bronze: DataFrame) -> DataFrame:
    """Count matching, differing and missing keys per city between current-schema files and bronze.

    Only keys on both sides are joined; missing keys are derived from each side's count. Bronze is
    therefore not shuffled as long as the files are few enough to broadcast.
    """
    valid = parsed.filter(col("shape") == "current").dropna(
        subset=[*READING_KEY, "rainfall_mm"]
    )
    landed_mm = rain.round_to_hundredths(col("rainfall_mm")).try_cast(rain.READING_MM)
    latest = last_per_key(
        valid.drop("shape"), READING_KEY, ["modified_at", "file_name"]
    )
    landed, landed_count = checkpoint_with_count(
        latest.select(*READING_KEY, landed_mm.alias("landed_mm"))
    )
    joined = bronze.join(broadcast_if_small(landed, landed_count), list(READING_KEY))
    match_status = when(col("landed_mm") == col("rainfall_mm"), "matching").otherwise(
        "differing"
    )
    tagged = (
        joined.select("city", match_status.alias("tally"))
        .unionByName(landed.select("city", lit("landed").alias("tally")))
        .unionByName(bronze.select("city", lit("loaded").alias("tally")))
    )

    def count_tagged(*tags: str) -> Column:
        return count_if(col("tally").isin(*tags))

    return tagged.groupBy("city").agg(
        count_tagged("matching").alias("matching"),
        count_tagged("differing").alias("differing"),
        (count_tagged("landed") - count_tagged("matching", "differing")).alias(
            "not_loaded"
        ),
        (count_tagged("loaded") - count_tagged("matching", "differing")).alias(
            "not_landed"
        ),
    )


def _parse_timestamp(value: Column) -> Column:
    text = json_values.as_text(value)
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp"))
