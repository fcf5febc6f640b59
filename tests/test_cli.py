"""End-to-end CLI tests, from import to every view, on a small hand-computed dataset."""

import json

import pytest

from hyetal import cli
from hyetal.queries.statements import load_sql
from hyetal.sources.daily_csv import read_daily_csv
from tests.duck import assert_matches_sql
from tests.rows import at, mm, collect_sorted_rows, write_file, write_inputs

CITY = "Wetby,XA"
HISTORY = [
    ("05-08 22:50", 0),
    # Only the earliest reading per hour counts, so this day stays dry despite the later rain.
    ("05-11 20:05", 0),
    ("05-11 20:20", 0.6),
    ("05-12 00:00", 0.5),
    ("05-12 22:35", 2.0),
    ("05-13 02:40", 0),
]
RANGE = ["--start", "2025-05-08", "--end", "2025-05-13"]


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Return a helper that runs a command, checks its exit status and parses the printed table."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(*argv, status: int = 0) -> list[list[str]]:
        assert cli.main([str(arg) for arg in argv]) == status
        lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [[cell.strip() for cell in line[1:-1].split("|")] for line in lines[1:]]

    return run_command


@pytest.fixture
def root(run, warehouse, tmp_path) -> str:
    rows = [
        (n, CITY, at(time), mm(amount), None)
        for n, (time, amount) in enumerate(HISTORY)
    ]
    history_path = write_file(tmp_path / "history.parquet", "rainfall", rows)
    run("import-history", warehouse.root, history_path)
    run("rebuild", warehouse.root)
    return warehouse.root


def test_views_return_expected_values(spark, run, root, tmp_path):
    assert run("show", root, "cities") == [[CITY, "1"]]
    assert run("show", root, "live", "--city", CITY)[0][2:] == ["0.00", "0.00"]
    assert [row[2:] for row in run("show", root, "hourly", "--end", "2025-05-12")] == [
        ["23", "0", "0.50", "2.2"],
        ["21", "22", "2.00", "2.2"],
    ]
    totals = [total for *_, total in run("show", root, "daily", "--city", CITY, *RANGE)]
    assert totals == ["0.00", "0.00", "0.00", "0.00", "2.50", "0.00"]
    assert run("show", root, "period", *RANGE) == [
        [CITY, "2.50", "2.50", "2025-05-12", "2.75"]
    ]
    assert run("show", root, "dry-wet", *RANGE) == [[CITY, "3", "1", "4"]]
    assert run("overview", root, "--at", "2025-05-12T23:00") == [
        [CITY, "0.00", "2.50", "2.00", "2.50", "1", "2"]
    ]
    run("export", root, tmp_path / "csv", *RANGE)
    assert read_daily_csv(spark, str(tmp_path / "csv")).count() == 6


def test_download_writes_single_city_csv(run, root, tmp_path):
    range_args = ["--start", "2025-05-11", "--end", "2025-05-12"]
    run(
        "download",
        f"{root}/bronze",
        f"{root}/silver",
        CITY,
        tmp_path / "wetby.csv",
        *range_args,
    )
    expected = b"day,total_mm\n2025-05-11,0.0\n2025-05-12,2.5\n"
    assert (tmp_path / "wetby.csv").read_bytes() == expected


def test_query_accepts_as_of_time_date_range_and_city(run, tmp_path):
    rows = [
        (0, city, at(time), mm(v), None)
        for time, v in HISTORY
        for city in (CITY, "Other")
    ]
    input_dir = write_inputs(tmp_path, rainfall=rows)
    filter_args = ["--start", "2025-05-12", "--end", "2025-05-12", "--city", CITY]
    assert run("query", "daily_totals", input_dir) == []
    assert run("query", "daily_totals", input_dir, *filter_args) == [
        [CITY, "2025-05-12", "2.50"]
    ]
    assert (
        len(run("query", "hourly_for_day", input_dir, "--at", "2025-05-12T23:00")) == 4
    )
    assert (
        len(run("query", "filter_recent_batch", input_dir, "--at", "2025-05-13T22:36"))
        == 2
    )
    with pytest.raises(SystemExit, match="no such range"):
        run("query", "latest_reading", input_dir, *filter_args)


def test_show_handles_unknown_city_and_reversed_range(run, root):
    assert run("show", root, "live", "--city", "?") == [
        ["?", "NULL", "NULL", "\N{EN DASH}"]
    ]
    assert run("show", root, "dry-wet", "--city", "?", *RANGE) == [["?", "0", "0", "0"]]
    assert run("show", root, "period", "--city", "?", *RANGE)[0][-1] == "1.1"
    assert (
        run("show", root, "daily", "--start", "2025-05-13", "--end", "2025-05-08") == []
    )


def test_quarantine_unblocks_pipeline(run, root, warehouse, tmp_path):
    now = at("05-13 03:00")
    late_and_invalid = [
        (1, now, CITY, at("05-12 22:05"), mm(1)),
        (2, now, CITY, now, mm(500.01)),
    ]
    write_file(tmp_path / "inbox/run.parquet", "arrivals", late_and_invalid)

    run("stream", root, "ingest", tmp_path / "inbox", "--once")
    assert run("ingest", root, tmp_path / "inbox")[0][2] == "blocked"
    run("validate", root, "--at", now, status=1)
    assert run("show", root, "live")[0][-1] == "500.01"

    run("quarantine", root)
    run("validate", root, "--at", now)
    run("compact", root, "bronze")
    assert run("show", root, "period", *RANGE)[0][1] == "1.50"
    assert collect_sorted_rows(warehouse.read("quarantine"), "rainfall_mm") == [
        (mm(500.01),)
    ]


def test_all_bronze_ingestion_paths_feed_daily_stream(run, warehouse, tmp_path):
    root, now = warehouse.root, at("08-01 12:00")
    epoch = int(now.timestamp())
    locations_path = write_file(
        tmp_path / "locations.parquet", "locations", [("Wetby", "XA")]
    )
    arrivals = [(1, now, CITY, at("08-01 01:00"), mm(1))]
    responses = [
        (1, now, 1, "Wetby", "XA", 200, json.dumps({"dt": epoch, "rain": {"1h": 2}}))
    ]

    def write_landing_file(hours_ago: int) -> None:
        reading = {
            "city": "Wetby",
            "timestamp": epoch - 3600 * hours_ago,
            "rainfall_mm": hours_ago,
        }
        (tmp_path / "landing").mkdir(exist_ok=True)
        (tmp_path / f"landing/wetby_{reading['timestamp']}.json").write_text(
            json.dumps(reading)
        )

    run(
        "backfill",
        root,
        write_file(tmp_path / "arrivals.parquet", "arrivals", arrivals),
    )
    run("follow-bronze", root, "--once")
    responses_path = write_file(
        tmp_path / "responses.parquet", "weather_responses", responses
    )
    run("ingest-responses", root, responses_path)
    write_landing_file(hours_ago=4)
    run("replay", root, tmp_path / "landing", locations_path)
    write_landing_file(hours_ago=8)
    run("watch-landing", root, tmp_path / "landing", locations_path, "--once")
    run("compact", root, "bronze")
    run("recover", root)
    run("follow-bronze", root, "--once")

    assert collect_sorted_rows(warehouse.read("bronze"), "id", "rainfall_mm") == [
        (1, 1),
        (2, 2),
        (3, 4),
        (4, 8),
    ]
    assert collect_sorted_rows(
        warehouse.read("live_daily"), "hours_with_data", "total_mm"
    ) == [(4, 15)]


def test_answer_serves_requests_from_stored_tables(
    spark, run, warehouse, odd_inputs, tmp_path
):
    run("import-history", warehouse.root, f"{odd_inputs}/rainfall.parquet")
    run("refresh", warehouse.root, "--fold")
    requests_path = f"{odd_inputs}/dashboard_requests.parquet"
    for view in cli.REQUEST_VIEWS:
        run("answer", warehouse.root, view, requests_path, "--output", tmp_path / view)
        expected_sql = load_sql(f"dashboard_{view.replace('-', '_')}")
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / view)), odd_inputs, expected_sql
        )


def test_query_writes_full_result(spark, run, small_inputs, tmp_path):
    run("query", "distinct_cities", small_inputs, "--output", tmp_path / "cities")
    printed_rows = run("query", "distinct_cities", small_inputs)
    assert spark.read.parquet(str(tmp_path / "cities")).count() == len(printed_rows) > 0
