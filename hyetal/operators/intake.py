"""Enforce the bronze constraints that Parquet cannot: types, unique keys and increasing ids.

*Arrivals* are incoming readings. Those that share a ``run_ts`` and ``attempt`` form a batch,
ordered by ``arrival_seq``. Each batch is loaded atomically.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    every,
    greatest,
    least,
    length,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
    when,
)

from hyetal.functions import rain, utc
from hyetal.operators.joins import (
    first_per_key,
    lookup_join,
    hint_sort_merge,
    prefilter_by_keys,
)
from hyetal.operators.ordering import with_row_numbers
from hyetal.session import checkpoint_with_count

# The timestamp comes first because sorts compare a prefix first, and it ties far less than city.
READING_KEY = ("record_ts", "city")
READING_COLUMNS = ("city", "record_ts", "rainfall_mm")
BATCH_KEY = ("run_ts", "attempt")
ARRIVAL_ORDER = ("run_ts", "arrival_seq")

# Column limits of the bronze schema.
MAX_CITY_LENGTH = 64
MAX_MAGNITUDE_MM = Decimal("9999.99")

# Jobs with bounded state drop readings that arrive later than this. Bronze itself has no limit.
LATENESS_LIMIT_HOURS = 24


def first_violated_constraint() -> Column:
    """Return the first column constraint a reading violates, or null. Negative rain is allowed."""
    return (
        when(col("city").isNull(), "null_city")
        .when(col("record_ts").isNull(), "null_time")
        .when(col("rainfall_mm").isNull(), "null_rain")
        .when(length("city") > MAX_CITY_LENGTH, "long_city")
        .when(F.abs("rainfall_mm") > lit(MAX_MAGNITUDE_MM), "overflow")
    )


def check_constraints(arrivals: DataFrame) -> DataFrame:
    """Add ``reject_reason``, preserving any set upstream, and default ``attempt`` to 1."""
    defaults = {"attempt": lit(1), "reject_reason": lit(None).cast("string")}
    missing_cols = {
        name: value for name, value in defaults.items() if name not in arrivals.columns
    }
    return arrivals.withColumns(missing_cols).withColumns(
        {
            "attempt": coalesce("attempt", defaults["attempt"]),
            "reject_reason": coalesce("reject_reason", first_violated_constraint()),
        }
    )


def get_batch_statuses(checked: DataFrame) -> DataFrame:
    """Return each batch's distinct row count, ``attempted``, and whether it is ``accepted``.

    The count is exact. It uses 64-bit bitmaps, so consecutive sequence numbers share one group.
    """
    bit_index = col("arrival_seq").bitwiseAND(63).cast("int")
    bitmaps = checked.groupBy(*BATCH_KEY, shiftright("arrival_seq", 6)).agg(
        bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit_index)).alias(
            "seen"
        ),
        count("reject_reason").alias("broken"),
    )
    return bitmaps.groupBy(*BATCH_KEY).agg(
        coalesce(F.sum(bit_count("seen")), lit(0)).alias("attempted"),
        every(col("broken") == 0).alias("accepted"),
    )


def get_row_statuses(checked: DataFrame) -> DataFrame:
    """Return distinct arrivals with their bronze-typed value or reject reason, and batch status."""
    is_valid = col("reject_reason").isNull()
    row_statuses = checked.select(
        "arrival_seq",
        *BATCH_KEY,
        when(is_valid, col("rainfall_mm").try_cast(rain.READING_MM)).alias(
            "rainfall_mm"
        ),
        "reject_reason",
    )
    rejected_batches = (
        checked.filter(~is_valid)
        .select(*BATCH_KEY, lit(True).alias("refused"))
        .distinct()
    )
    joined = lookup_join(
        row_statuses.distinct(), rejected_batches, BATCH_KEY, "arrival_seq"
    )
    return joined.select(
        *row_statuses.columns, col("refused").isNull().alias("batch_accepted")
    )


def filter_complete_readings(arrivals: DataFrame) -> DataFrame:
    """Keep rows with a non-null city, timestamp and rainfall value."""
    return arrivals.dropna(subset=list(READING_COLUMNS))


def filter_timely_readings(arrivals: DataFrame) -> DataFrame:
    """Keep complete readings timestamped at their run time or up to a day before it."""
    age = utc.micros_between("record_ts", "run_ts")
    return filter_complete_readings(arrivals).filter(
        age.between(0, LATENESS_LIMIT_HOURS * utc.HOUR)
    )


def get_new_readings(arrivals: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the first arrival for each key that is not yet stored (first write wins).

    Stored keys are prefiltered during the scan, so few non-matching keys are shuffled.
    """
    deduplicated, key_count = checkpoint_with_count(
        first_per_key(arrivals, READING_KEY, ARRIVAL_ORDER)
    )
    return exclude_stored_keys(
        deduplicated,
        prefilter_by_keys(
            stored.select(*READING_KEY), deduplicated, READING_KEY, key_count
        ),
    )


def exclude_stored_keys(readings: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the readings whose key is not in ``stored``."""
    return readings.join(
        hint_sort_merge(stored.select(*READING_KEY)), list(READING_KEY), "left_anti"
    )


def with_sequential_ids(
    readings: DataFrame, order_cols: Sequence[str], last_id: int
) -> DataFrame:
    """Add consecutive ids starting after ``last_id``, ordered by ``order_cols``."""
    return with_row_numbers(readings, order_cols, "id", first=last_id + 1)


def find_conflicts(arrivals: DataFrame, stored: DataFrame) -> DataFrame:
    """Find keys with conflicting values, of which bronze keeps only the first.

    A key's versions are its stored row, if any, followed by its arrivals. Conflicts are rare, so
    they are first detected from each key's min and max, and only their versions are ordered.
    """
    incoming = filter_complete_readings(arrivals)
    min_mm = F.min("rainfall_mm").alias("low")
    max_mm = F.max("rainfall_mm").alias("high")
    value_ranges, key_count = checkpoint_with_count(
        incoming.groupBy(*READING_KEY).agg(min_mm, max_mm)
    )
    stored_values = stored.select(*READING_KEY, col("rainfall_mm").alias("stored_mm"))
    stored_values = hint_sort_merge(
        prefilter_by_keys(stored_values, value_ranges, READING_KEY, key_count)
    )
    has_conflict = least("low", "stored_mm") < greatest("high", "stored_mm")
    conflicts, conflict_count = checkpoint_with_count(
        value_ranges.join(stored_values, list(READING_KEY), "left")
        .filter(has_conflict)
        .select(*READING_KEY, "stored_mm")
    )

    sort_key = struct(*ARRIVAL_ORDER)
    value_stats = (
        prefilter_by_keys(incoming, conflicts, READING_KEY, conflict_count)
        .groupBy(*READING_KEY, "rainfall_mm")
        .agg(
            count_distinct("arrival_seq").alias("sent"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
        )
    )
    stored_mm = F.max("stored_mm")
    was_stored = stored_mm.isNotNull()
    new_value_count = count_if(~col("rainfall_mm").eqNullSafe(col("stored_mm")))
    return (
        value_stats.join(conflicts, list(READING_KEY))
        .groupBy("city", "record_ts")
        .agg(
            (F.sum("sent") + was_stored.cast("bigint")).alias("versions"),
            (new_value_count + was_stored.cast("bigint")).alias("distinct_values"),
            coalesce(stored_mm, min_by("rainfall_mm", "first")).alias("first_mm"),
            max_by("rainfall_mm", "last").alias("last_mm"),
            was_stored.alias("was_stored"),
        )
    )
