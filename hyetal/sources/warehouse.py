"""Layouts and accessors for the warehouse tables, all stored under one root directory."""

from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lpad

from hyetal.functions import utc
from hyetal.sources.inputs import SCHEMAS
from hyetal.sources.revised import MergeOnReadTable
from hyetal.sources.tables import Layout, Partitioning, Table


def run_hour(run_ts: datetime) -> str:
    """Format a run timestamp as an hourly UTC partition value, e.g. ``2025-08-02T12``."""
    return f"{run_ts.astimezone(UTC):%Y-%m-%dT%H}"


def _hour_label(instant: str) -> Column:
    hour = lpad(utc.period_of_day(instant, utc.HOUR).cast("string"), 2, "0")
    return concat_ws("T", utc.day_of(instant).cast("string"), hour)


BY_RECORD_DATE = Partitioning("record_date", "DATE", "record_ts", utc.day_of)
BY_HOUR_DATE = Partitioning("record_date", "DATE", "hour_ts", utc.day_of)
BY_RUN_DATE = Partitioning("run_date", "DATE", "run_ts", utc.day_of)
BY_RUN_HOUR = Partitioning("run_hour", "STRING", "run_ts", _hour_label)

_HOURLY_SCHEMA_TEMPLATE = (
    "city STRING, hour_ts TIMESTAMP, record_ts TIMESTAMP, rainfall_mm DECIMAL({},2)"
)
_RULE_COUNTS_SCHEMA = (
    "element_count BIGINT, null_city BIGINT, null_time BIGINT, null_rain BIGINT, "
    "too_early BIGINT, out_of_range BIGINT"
)
_REJECTED_LAYOUT = Layout(
    f"{SCHEMAS['arrivals']}, attempt INT, reject_reason STRING", BY_RUN_DATE
)
_DAILY_LAYOUT = Layout(
    "city STRING, day DATE, hours_with_data BIGINT, total_mm DECIMAL(16,2), day_type STRING, "
    "packed_hours ARRAY<BIGINT>, revision INT",
    Partitioning("record_date", "DATE", "day", col),
    ("city",),
)

LAYOUTS = {
    # Raw weather service responses.
    "responses": Layout(SCHEMAS["weather_responses"], BY_RUN_HOUR),
    # Audit copy of every parsed reading, as JSON Lines.
    "landing": Layout(
        "file_name STRING, city STRING, record_ts STRING, rainfall_mm DOUBLE, "
        "run_ts TIMESTAMP, attempt INT, response_id BIGINT",
        BY_RUN_HOUR,
        file_format="json",
        options={"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    ),
    # Status of each polling attempt: whether all of its responses were usable.
    "extract_log": Layout(
        "run_ts TIMESTAMP, attempt INT, responses BIGINT, unusable BIGINT, failed BOOLEAN",
        BY_RUN_DATE,
    ),
    # Deduplicated readings. ``ingestion_ts`` and ``attempt`` identify the source batch.
    "bronze": Layout(
        f"{SCHEMAS['rainfall']}, attempt INT", BY_RECORD_DATE, ("city", "record_ts")
    ),
    # Published hourly values. ``record_ts`` allows merging late readings without scanning bronze.
    "silver": Layout(
        _HOURLY_SCHEMA_TEMPLATE.format(6), BY_HOUR_DATE, ("city", "hour_ts")
    ),
    # Late readings that override an hourly value in silver, pending compaction.
    "silver_revisions": Layout(
        _HOURLY_SCHEMA_TEMPLATE.format(6), BY_HOUR_DATE, ("city", "hour_ts")
    ),
    # All rows from batches that violated a constraint, and the unrecoverable subset of those rows.
    "refused": _REJECTED_LAYOUT,
    "invalid_arrivals": _REJECTED_LAYOUT,
    # Landing files that produced no reading.
    "skipped_files": Layout(
        "file_name STRING, modified_at TIMESTAMP, skip_reason STRING"
    ),
    # Readings removed from bronze for violating a quality rule.
    "quarantine": Layout(SCHEMAS["rainfall"]),
    # One row per validation run and rule.
    "validation_results": Layout(
        "run_name STRING, run_ts TIMESTAMP, attempt INT, suite_name STRING, rule_id BIGINT, "
        "rule_type STRING, column_name STRING, element_count BIGINT, unexpected_count BIGINT, "
        "success BOOLEAN, suite_success BOOLEAN",
        BY_RUN_DATE,
    ),
    # Per-batch results of loads without the quality gate. A retried load is logged again.
    "load_log": Layout(
        "run_ts TIMESTAMP, attempt INT, attempted BIGINT, accepted BOOLEAN, inserted BIGINT",
        BY_RUN_DATE,
    ),
    # Per-batch bronze and silver results of the quality-gated pipeline.
    "run_log": Layout(
        "run_ts TIMESTAMP, attempt INT, outcome STRING, attempted BIGINT, inserted BIGINT, "
        "checked BIGINT, unexpected BIGINT, silver_rows BIGINT, silver_mm DECIMAL(16,2), "
        "cleared_id BIGINT",
        BY_RUN_DATE,
    ),
    # Summary metrics for the dashboard.
    "city_overview": Layout(
        "city STRING, live_mm DECIMAL(6,2), today_mm DECIMAL(16,2), today_peak_mm DECIMAL(6,2), "
        "period_mm DECIMAL(16,2), wet_days BIGINT, dry_days BIGINT",
        sort_by=("city",),
    ),
    # The tables below are maintained by the streaming jobs.
    "live_latest": Layout(
        "city STRING, record_ts TIMESTAMP, rainfall_mm DECIMAL(8,2), run_ts TIMESTAMP",
        sort_by=("city",),
    ),
    "live_hourly": Layout(
        _HOURLY_SCHEMA_TEMPLATE.format(8), BY_HOUR_DATE, ("city", "hour_ts")
    ),
    "live_quality_blocks": Layout(
        f"run_hour TIMESTAMP, run_ts TIMESTAMP, attempt INT, block BIGINT, {_RULE_COUNTS_SCHEMA}",
        Partitioning("hour", "STRING", "run_hour", _hour_label),
    ),
    "live_quality": Layout(
        f"run_hour TIMESTAMP, {_RULE_COUNTS_SCHEMA}, success BOOLEAN",
        Partitioning("run_date", "DATE", "run_hour", utc.day_of),
    ),
    "live_daily": _DAILY_LAYOUT,
    "live_daily_revisions": _DAILY_LAYOUT,
    "episode_readings": Layout(
        "city STRING, record_ts TIMESTAMP, rainfall_mm DECIMAL(8,2), delivery BIGINT",
        BY_RECORD_DATE,
    ),
    "episodes": Layout(
        "city STRING, first_ts TIMESTAMP, last_ts TIMESTAMP, wet_readings BIGINT, "
        "peak_mm DECIMAL(6,2), delivery BIGINT",
        Partitioning("last_date", "DATE", "last_ts", utc.day_of),
        ("city", "first_ts"),
    ),
}

# Table name -> (key columns, ordering expression). A key's current version has the lowest value.
MERGE_ON_READ_TABLES = {
    "silver": (("city", "hour_ts"), "record_ts"),
    "live_daily": (("city", "day"), "-revision"),
}


@dataclass(frozen=True)
class Warehouse:
    """Stateless access to the tables under ``root``, so any process can resume another's work."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> Table:
        """Open a table in ``LAYOUTS`` for writing, completing any interrupted replacement."""
        table = self._folder(name)
        table.finish_replacing()
        return table

    def revised(self, name: str) -> MergeOnReadTable:
        """Open a table in ``MERGE_ON_READ_TABLES`` and its revisions table for writing."""
        return MergeOnReadTable(
            self.table(name),
            self.table(f"{name}_revisions"),
            *MERGE_ON_READ_TABLES[name],
        )

    def source(self, name: str) -> Table | MergeOnReadTable:
        """Open a table for reading only. Safe to call while a writer is active."""
        table = self._folder(name)
        if name in MERGE_ON_READ_TABLES:
            return MergeOnReadTable(
                table, self._folder(f"{name}_revisions"), *MERGE_ON_READ_TABLES[name]
            )
        return table

    def read(self, name: str) -> DataFrame:
        """Read all current rows of a table, with any revisions applied."""
        return self.source(name).read()

    def _folder(self, name: str) -> Table:
        return Table(self.spark, f"{self.root}/{name}", LAYOUTS[name])


def read_date_range(
    table: Table | MergeOnReadTable, start_date: date, end_date: date = date.max
) -> DataFrame:
    """Read the date partitions from ``start_date`` to ``end_date``, inclusive.

    The result may include extra rows. Years beyond four digits are written with a sign and do not
    sort lexicographically, so those partitions are always read and the caller must filter them.
    """
    lower_bound = start_date.isoformat()
    upper_bound = end_date.isoformat()
    return table.read(
        [
            day
            for day in table.partitions()
            if lower_bound <= day <= upper_bound or day[0] in "+-"
        ]
    )
