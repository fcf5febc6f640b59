"""Tests for reading bronze from each source type, landing folder replay, and CSV export."""

import csv
import json
import os
from datetime import date

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from hyetal.functions.utc import DayRange
from hyetal.plans.load import import_history
from hyetal.plans.publish import refresh_silver
from hyetal.plans.replay import load_landing_files
from hyetal.plans.serve import DashboardPages
from hyetal.queries.publishing import publish_shared_tables
from hyetal.queries.statements import load_sql
from hyetal.sources import scan
from hyetal.sources.daily_csv import read_daily_csv, write_daily_csv
from hyetal.sources.landing_folder import read_landing_folder
from hyetal.sources.scan import scan_readings
from tests.duck import assert_matches_sql
from tests.rows import at, make_df, mm, sort_rows, collect_sorted_rows, write_file

JULY = DayRange(date(2025, 7, 1), date(2025, 7, 31))
SQL_INJECTION_CITY = "L'Eau' OR '1'='1,XA"
BRONZE_ROWS = [
    (1, SQL_INJECTION_CITY, at("06-30 23:59:59.999999"), mm(1), None),
    (2, SQL_INJECTION_CITY, at("07-01 00:00"), mm(-2), None),
    (
        3,
        f"{SQL_INJECTION_CITY} ",
        at("07-31 23:59:59.999999"),
        mm(9999.99),
        at("08-01 00:10"),
    ),
    (4, SQL_INJECTION_CITY, at("08-01 00:00"), mm(4), None),
]
SILVER_ROWS = [
    (city, t.replace(minute=0, second=0, microsecond=0), v)
    for _, city, t, v, _ in BRONZE_ROWS
]


@pytest.fixture(
    params=["parquet", "warehouse", "table", "table without zones", "database"]
)
def source_of(request, spark, warehouse, tmp_path):
    """Provide a factory that creates a bronze or silver source and returns its path, URL or name."""

    def create_source(table: scan.SharedTable, rows: list[tuple]) -> str:
        schema = table.schema
        if request.param == "parquet":
            return write_file(tmp_path / f"{table.name}.parquet", schema, rows)
        if request.param == "warehouse":
            import_history(warehouse, make_df(spark, "rainfall", BRONZE_ROWS))
            refresh_silver(warehouse)
            return warehouse.table(table.folder).path
        if request.param == "database":
            # Use Spark's bundled Derby in memory, so no server is started and no port is opened.
            spark._jvm.System.setProperty(
                "derby.stream.error.file", str(tmp_path / "derby.log")
            )
            url = f"jdbc:derby:memory:{tmp_path.name};create=true"
            writer = make_df(spark, schema, rows).write
            writer.option("createTableColumnTypes", "city VARCHAR(64)").jdbc(
                url, table.name
            )
            return url
        if request.param == "table without zones":
            schema = schema.replace("TIMESTAMP", "TIMESTAMP_NTZ")
        make_df(spark, schema, rows).createOrReplaceTempView(f"stored_{table.name}")
        return f"stored_{table.name}"

    return create_source


def test_all_source_types_return_same_readings(spark, source_of):
    source = source_of(scan.BRONZE, BRONZE_ROWS)
    assert collect_sorted_rows(scan_readings(spark, source, JULY)) == BRONZE_ROWS[1:3]
    assert (
        collect_sorted_rows(scan_readings(spark, source, JULY, SQL_INJECTION_CITY))
        == BRONZE_ROWS[1:2]
    )
    assert (
        collect_sorted_rows(
            scan_readings(spark, source, DayRange(JULY.end, JULY.start))
        )
        == []
    )


def test_dashboard_page_supports_all_source_types(spark, source_of):
    pages = DashboardPages(
        spark, source_of(scan.BRONZE, BRONZE_ROWS), source_of(scan.SILVER, SILVER_ROWS)
    )
    assert (
        collect_sorted_rows(scan.scan_hourly(spark, pages.silver, JULY))
        == SILVER_ROWS[1:3]
    )
    page_df = pages.for_city(
        SQL_INJECTION_CITY, DayRange(date(2025, 6, 30), JULY.start), date(2025, 8, 1)
    )
    expected_csv = "day,total_mm\n2025-06-30,1.0\n2025-07-01,-2.0\n"
    assert collect_sorted_rows(page_df) == [(4, -1, expected_csv, 1.1, 4.4, 1, 0)]


def test_external_clients_can_read_tables_by_name_and_path(
    spark, odd_inputs, warehouse
):
    result_df = publish_shared_tables(
        spark, odd_inputs, warehouse.root, database="shared"
    )
    assert_matches_sql(result_df, odd_inputs, load_sql("publish_shared_tables"))

    for table in (scan.BRONZE, scan.SILVER):
        totals_sql = "SELECT count(*), sum(rainfall_mm) FROM "
        by_name = spark.newSession().sql(f"{totals_sql} shared.{table.name}")
        by_path = duckdb.sql(
            f"{totals_sql} '{warehouse.root}/{table.folder}/*/*.parquet'"
        )
        expected_df = warehouse.read(table.folder).agg(count("*"), F.sum("rainfall_mm"))
        assert (
            collect_sorted_rows(by_name)
            == by_path.fetchall()
            == collect_sorted_rows(expected_df)
        )


def test_landing_folder_replay_is_idempotent_and_logs_skipped_files(
    spark, warehouse, tmp_path
):
    current_payload = {
        "city": "São,XA",
        "record_ts": "2025-07-02 08:04:09+00:00",
        "rainfall_mm": 1,
    }
    epoch_seconds = int(at("07-02 08:04:09").timestamp())
    legacy_payload = {"city": "São", "timestamp": epoch_seconds, "rainfall_mm": 2.675}
    # The malformed files are synthetic test data.
    contents = {
        "são, l'eau +1%_1.json": json.dumps(
            legacy_payload, indent=2, ensure_ascii=False
        ),
        "a_later_copy.json": json.dumps(current_payload),
        "ambiguous.json": json.dumps(legacy_payload | {"city": "Twin"}),
        "cut.json": json.dumps(current_payload)[:-1],
        "empty +é%.json": "",
        "huge.json": json.dumps(current_payload | {"rainfall_mm": 9999.996}),
        "notes.txt": "not a landing file",
    }
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for mtime_offset, (name, text) in enumerate(contents.items()):
        (landing_dir / name).write_text(text, encoding="utf-8")
        os.utime(landing_dir / name, (1000 + mtime_offset, 1000 + mtime_offset))
    locations_df = make_df(
        spark, "locations", [("São", "XA"), ("Twin", "XA"), ("Twin", "XB")]
    )

    def replay():
        files_df = read_landing_folder(spark, str(landing_dir))
        inserted_df = load_landing_files(
            warehouse, files_df, locations_df, at("08-01 00:00")
        )
        return collect_sorted_rows(inserted_df, "file_name")

    assert replay() == [("são, l'eau +1%_1.json",)]
    assert replay() == []
    assert collect_sorted_rows(
        warehouse.read("bronze").drop("attempt", "record_date")
    ) == [(1, "São,XA", at("07-02 08:04:09"), mm(2.67), at("08-01 00:00"))]
    assert collect_sorted_rows(
        warehouse.read("skipped_files"), "file_name", "skip_reason"
    ) == [
        ("ambiguous.json", "unresolved_name"),
        ("cut.json", "corrupt"),
        ("empty +é%.json", "corrupt"),
        ("huge.json", "overflow"),
    ]


def test_csv_export_round_trips_arbitrary_city_names(spark, tmp_path):
    cities = [
        "",
        " ",
        " a ",
        "a,b",
        '"',
        '""',
        'a\\"',
        "a\\",
        "#a",
        "a\nb",
        "a\r\nb",
        "a\r",
    ]
    cities += ["city", "\ta", "a\0b", "null", "﻿a", "Ёж", "\U0001f327"]
    totals_by_day = {
        date(2025, 7, 2): 12.5,
        date(2025, 7, 1): 0.0,
        date(2025, 7, 3): 239999.76,
    }
    rows = [
        (city, day, total) for day, total in totals_by_day.items() for city in cities
    ]
    daily_df = make_df(spark, "city STRING, day DATE, total_mm DOUBLE", rows)
    export_dir = tmp_path / "export"
    decimal_df = daily_df.withColumn("total_mm", col("total_mm").cast("decimal(16,2)"))
    write_daily_csv(decimal_df, str(export_dir))

    assert collect_sorted_rows(read_daily_csv(spark, str(export_dir))) == sort_rows(
        rows
    )
    (csv_path,) = export_dir.glob("*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        csv_rows = list(csv.reader(csv_file))
    assert csv_rows == [
        ["city", "day", "total_mm"],
        *[[*map(str, row)] for row in sort_rows(rows)],
    ]


def test_csv_export_does_not_overwrite_existing_directory(spark, tmp_path):
    daily_df = make_df(spark, "city STRING, day DATE, total_mm DOUBLE", [])
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_daily_csv(daily_df, str(tmp_path))
