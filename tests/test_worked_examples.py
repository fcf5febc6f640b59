"""Reports on a few rows, worked out by hand, with rows on and just beside each boundary."""

import json
from datetime import date

import pytest

from hyetal.queries import climate, coverage, dashboard, quality
from tests.rows import at, mm, collect_sorted_rows, write_inputs

END_OF_HOUR = "59:59.999999"


def july(day: int) -> date:
    return date(2025, 7, day)


def make_reading_row(
    time: str, amount: float, loaded: str | None = None, city: str = "A,XA"
) -> tuple:
    return city, at(time), mm(amount), loaded and at(loaded)


def make_request_row(
    time: str, start=None, end=None, chosen=None, city: str = "A,XA"
) -> tuple:
    return at(time), city, start, end, chosen


def make_response_row(name: str, status: int = 200, **body) -> tuple:
    return at("08-02"), 1, name, "XA", status, json.dumps(body)


@pytest.fixture
def answer(spark, tmp_path):
    """Runs a query on the given readings and other rows, which get the ids 0, 1, 2 and so on."""

    def run(query, readings=(), requests=(), responses=(), **others) -> list[tuple]:
        given = dict(
            rainfall=readings, dashboard_requests=requests, weather_responses=responses
        )
        tables = {
            name: [(n, *row) for n, row in enumerate(rows)]
            for name, rows in given.items()
        }
        return collect_sorted_rows(
            query(spark, write_inputs(tmp_path / query.__name__, **tables, **others))
        )

    return run


DASHBOARD_READINGS = [
    make_reading_row(f"06-30 23:{END_OF_HOUR}", 7),
    make_reading_row("07-01 00:00", 0.5),
    make_reading_row("07-01 00:10", 9),
    make_reading_row(f"07-01 23:{END_OF_HOUR}", 2.25),
    make_reading_row("07-03 12:00", 0),
    make_reading_row("07-04 00:00", -1),
]
DASHBOARD_REQUESTS = [
    make_request_row("07-01 00:00", july(1), july(3)),
    make_request_row(f"07-31 23:{END_OF_HOUR}", chosen=july(3)),
    make_request_row("07-31 00:00", july(2), july(1)),
    make_request_row("07-01 00:00", july(1), city="a,XA"),
]


def test_dashboard_live(answer):
    assert answer(dashboard.dashboard_live, DASHBOARD_READINGS, DASHBOARD_REQUESTS)[
        2:
    ] == [
        (2, "A,XA", at("07-04 00:00"), -1, "-1.00"),
        (3, "a,XA", None, None, "\N{EN DASH}"),
    ]


def test_dashboard_hourly(answer):
    assert answer(
        dashboard.dashboard_hourly, DASHBOARD_READINGS, DASHBOARD_REQUESTS
    ) == [
        (0, at("07-01 00:00"), 23, 0, 0.5, 2.475),
        (0, at("07-01 23:00"), 22, 23, 2.25, 2.475),
        (1, at("07-03 12:00"), 11, 12, 0, 1.1),
    ]


def test_dashboard_daily(answer):
    month = [2.75, 0, 0, -1] + [0] * 27
    assert answer(
        dashboard.dashboard_daily, DASHBOARD_READINGS, DASHBOARD_REQUESTS
    ) == [
        *[(0, july(day), total, 2.75, 3.025) for day, total in enumerate(month[:3], 1)],
        *[(1, july(day), total, 1.75, 3.025) for day, total in enumerate(month, 1)],
        (3, july(1), 0, 0, 1.1),
    ]


def test_dashboard_dry_wet(answer):
    assert answer(
        dashboard.dashboard_dry_wet, DASHBOARD_READINGS, DASHBOARD_REQUESTS
    ) == [
        (number, label, days, 2 * days)
        for number, days in enumerate([1, 1, 0, 0])
        for label in ("Dry days", "Wet days")
    ]


def test_dashboard_pages(answer):
    pages = answer(
        dashboard.serve_dashboard_pages, DASHBOARD_READINGS, DASHBOARD_REQUESTS
    )
    download = "day,total_mm\n2025-07-01,2.75\n2025-07-02,0.0\n2025-07-03,0.0\n"
    assert [pages[0], *pages[2:]] == [
        (0, -1, 2.75, download, 3.025, 2.475, 1, 1),
        (2, -1, None, None, None, None, 0, 0),
        (3, None, 0, "day,total_mm\n2025-07-01,0.0\n", 1.1, None, 0, 0),
    ]


STORM_READINGS = [
    make_reading_row("07-01 23:10", 2),
    make_reading_row("07-02 00:00", 2),
    make_reading_row("07-02 00:30", 50),
    make_reading_row("07-02 01:00", 0),
    make_reading_row("07-02 02:00", 1),
    make_reading_row("07-02 04:00", 1.5),
    make_reading_row("07-02 23:00", 0.25),
    make_reading_row("07-03 12:00", 0),
    make_reading_row("07-05 12:00", 0),
]


def test_rain_events(answer):
    assert [row[1:] for row in answer(climate.rain_events, STORM_READINGS)] == [
        (at("07-01 23:00"), at("07-02 00:00"), 2, 4, 2, at("07-01 23:00")),
        *[
            (time, time, 1, amount, amount, time)
            for _, time, amount, _ in STORM_READINGS[4:7]
        ],
    ]


def test_dry_wet_spells(answer):
    assert answer(
        climate.dry_wet_spells,
        [*STORM_READINGS, make_reading_row("07-06 00:00", -0.01)],
    ) == [
        ("A,XA", july(1), july(2), "wet", 2, 6.75),
        ("A,XA", july(3), july(3), "dry", 1, 0),
        ("A,XA", july(5), july(5), "dry", 1, 0),
    ]


def test_peak_accumulations(answer):
    assert answer(climate.peak_accumulations, STORM_READINGS) == [
        ("A,XA", 1, 2, at("07-01 23:00"), 1),
        ("A,XA", 3, 4, at("07-02 00:00"), 2),
        ("A,XA", 6, 6.5, at("07-02 04:00"), 5),
        ("A,XA", 24, 6.5, at("07-02 04:00"), 5),
    ]


def test_hour_of_day_profile(answer):
    profile = answer(
        climate.hour_of_day_profile,
        [*STORM_READINGS, make_reading_row(f"07-06 12:{END_OF_HOUR}", 3)],
    )
    assert profile[-2:] == [
        ("A,XA", 12, 3, 1 / 3, 1.0, 3),
        ("A,XA", 23, 2, 1.0, 1.125, 2),
    ]


def test_local_day_totals(answer):
    offsets = [make_response_row("A", timezone=seconds) for seconds in (0, 3600, 50401)]
    offsets.append(make_response_row("A", 500, timezone=0))
    totals = answer(climate.local_day_totals, STORM_READINGS, responses=offsets)
    assert [row[1:] for row in totals] == [
        (july(2), 3600, 5, 6.5),
        (july(3), 3600, 2, 0.25),
        (july(5), 3600, 1, 0),
    ]


def test_rolling_daily_totals(answer):
    rows = [
        make_reading_row("06-24 12:00", 8),
        make_reading_row("06-25 00:00", 4),
        make_reading_row("07-01 00:00", 1),
    ]
    assert [row[2:] for row in answer(climate.rolling_daily_totals, rows)] == [
        (1, 5, 2, 1),
        *[(0, 1, 1, 1)] * 6,
        *[(0, 0, 0, 1)] * 24,
    ]


def test_wettest_cities(answer):
    rows = [
        make_reading_row("07-01 00:00", 1 + (city == "z"), city=city)
        for city in "aABCDEFGHIz"
    ]
    rows += [
        make_reading_row("07-02 00:00", 0.01, city="A"),
        make_reading_row("07-02 00:00", 0, city="B"),
    ]
    assert [row[:3] for row in answer(climate.wettest_cities, rows)] == [
        *[(july(1), place, city) for place, city in enumerate("zABCDEFGHI", 1)],
        (july(2), 1, "A"),
    ]


def test_country_monthly_rollup(answer):
    rows = [
        *DASHBOARD_READINGS[:3],
        make_reading_row("07-01", 0, city="B,b,XA"),
        make_reading_row("07-01", 0.5, city="C"),
    ]
    assert answer(climate.country_monthly_rollup, rows) == [
        ("all", None, None, 3, 4, 3, 8, 2.0),
        ("country", "", None, 1, 1, 1, 0.5, 0.5),
        ("country", "XA", None, 2, 3, 2, 7.5, 2.5),
        ("month", "", july(1), 1, 1, 1, 0.5, 0.5),
        ("month", "XA", date(2025, 6, 1), 1, 1, 1, 7, 7.0),
        ("month", "XA", july(1), 2, 2, 1, 0.5, 0.25),
    ]


READINGS_WITH_GAPS = [
    make_reading_row(f"07-01 00:{END_OF_HOUR}", 0),
    make_reading_row("07-01 01:00", 500.01),
    make_reading_row("07-01 03:00", 3),
    make_reading_row("07-01 07:00", 500),
    make_reading_row("07-01 09:00", 0),
]


def test_reading_gaps(answer):
    assert answer(coverage.reading_gaps, READINGS_WITH_GAPS) == [
        ("A,XA", at("07-01 02:00"), at("07-01 02:00"), 1),
        ("A,XA", at("07-01 04:00"), at("07-01 06:00"), 3),
        ("A,XA", at("07-01 08:00"), at("07-01 08:00"), 1),
    ]


def test_interpolate_missing_hours(answer):
    assert answer(coverage.interpolate_missing_hours, READINGS_WITH_GAPS) == [
        ("A,XA", at("07-01 01:00"), 2, pytest.approx(1)),
        ("A,XA", at("07-01 02:00"), 2, pytest.approx(2)),
        ("A,XA", at("07-01 08:00"), 1, pytest.approx(250)),
    ]


def test_daily_completeness(answer):
    rows = [
        make_reading_row(f"07-0{day} {hour:02}:00", 0)
        for day in (1, 2)
        for hour in range(25 - day)
    ]
    rows += [
        make_reading_row("07-01 00:09:59.999999", 0),
        make_reading_row("07-01 00:10", 0),
    ]
    assert [row[2:] for row in answer(coverage.daily_completeness, rows)] == [
        (26, 25, 24, "full"),
        (23, 23, 23, "partial"),
        *[(0, 0, 0, "none")] * 29,
    ]


def test_location_freshness(answer):
    times = {
        "A": "17:00",
        "B": f"16:{END_OF_HOUR}",
        "C": "18:00:00.000001",
        "D": "18:00",
    }
    rows = [
        make_reading_row(f"07-31 {time}", 0, city=f"{name},XA")
        for name, time in times.items()
    ]
    listed = [(name, "XA") for name in "AABCE"]
    assert answer(coverage.location_freshness, rows, locations=listed) == [
        ("A,XA", at("07-31 17:00"), "fresh"),
        ("B,XA", at(f"07-31 16:{END_OF_HOUR}"), "stale"),
        ("C,XA", None, "never"),
        ("D,XA", at("07-31 18:00"), "unlisted"),
        ("E,XA", None, "never"),
    ]


def test_missed_rain_days(answer):
    rows = [
        make_reading_row("07-01 10:00", 0),
        make_reading_row("07-01 10:10", 0.01),
        make_reading_row("07-01 10:59", 4),
    ]
    rows += [
        make_reading_row("07-02 10:59", 0),
        make_reading_row("07-02 11:00", 4),
        make_reading_row("07-03 00:00", 0),
    ]
    assert answer(coverage.missed_rain_days, rows) == [("A,XA", july(1), 3, 2, 1, 4)]


def test_estimates_from_neighbours_across_the_date_line(answer):
    longitudes = {"A": 180, "B": -179, "C": 178, "D": 170, "E": 160, "F": 90, "G": -90}
    places = [
        make_response_row(name, coord={"lat": 0, "lon": lon})
        for name, lon in longitudes.items()
    ]
    rain = {"A": 501, "B": 10, "C": 5, "D": -1, "E": -1, "F": -1, "G": 99}
    rows = [
        make_reading_row("07-01 00:00", amount, city=f"{name},XA")
        for name, amount in rain.items()
    ]
    assert answer(coverage.estimate_days_from_neighbours, rows, responses=places)[
        :2
    ] == [
        ("A,XA", july(1), 2, pytest.approx((10 * 4 + 5) / 5, rel=1e-4)),
        ("A,XA", july(2), 0, None),
    ]


READINGS_WITH_LOAD_TIMES = [
    make_reading_row("07-01 10:30", 1, loaded="07-01 10:40"),
    make_reading_row("07-01 10:20", 500.01, loaded="07-01 10:50"),
    make_reading_row("07-02 10:10", 500, loaded="07-02 10:20"),
    make_reading_row("07-01 10:10", -1, loaded="07-02 10:20:00.000001"),
    make_reading_row("07-01 10:00", 2),
]
FIRST, BLOCKED, STILL_BLOCKED, REOPENED = (
    row[3] for row in READINGS_WITH_LOAD_TIMES[:4]
)


def test_validation_history_and_blocked_periods(answer):
    assert answer(quality.validation_history, READINGS_WITH_LOAD_TIMES) == [
        (FIRST, 1, 1, 0, True),
        (BLOCKED, 1, 2, 1, False),
        (STILL_BLOCKED, 1, 3, 1, False),
        (REOPENED, 1, 2, 0, True),
    ]
    periods = answer(quality.blocked_publish_periods, READINGS_WITH_LOAD_TIMES)
    assert periods == [(BLOCKED, STILL_BLOCKED, 2, 2, REOPENED)]


def test_bad_reading_audit(answer):
    more = [
        make_reading_row(f"07-30 17:{END_OF_HOUR}", -1),
        make_reading_row("07-30 18:00", -1),
    ]
    more.append(make_reading_row("07-05 00:00", 501, loaded="07-06 00:00"))
    assert [
        row[3:]
        for row in answer(quality.bad_reading_audit, READINGS_WITH_LOAD_TIMES + more)
    ] == [
        ("never_checked", False),
        ("aged_out", False),
        ("aged_out", True),
        ("unknown", True),
        ("blocking", True),
    ]


def test_late_hour_revisions(answer):
    assert [
        row[2:] for row in answer(quality.late_hour_revisions, READINGS_WITH_LOAD_TIMES)
    ] == [
        (BLOCKED, at("07-01 10:30"), 1, at("07-01 10:20"), mm(500.01)),
        (REOPENED, at("07-01 10:20"), mm(500.01), at("07-01 10:10"), -1),
    ]


FRESHNESS_REQUESTS = [
    make_request_row(time)
    for time in ("07-01 10:10", "07-01 10:40", "07-02 10:20", "07-03 10:10")
]


def test_live_value_as_of(answer):
    assert answer(
        quality.live_value_as_of, READINGS_WITH_LOAD_TIMES, FRESHNESS_REQUESTS
    ) == [
        (0, None, None, None),
        (1, at("07-01 10:30"), 1, 600.0),
        (2, at("07-02 10:10"), 500, 600.0),
        (3, at("07-02 10:10"), 500, 86_400.0),
    ]


def test_audit_published_totals(answer):
    assert answer(
        quality.audit_published_totals, READINGS_WITH_LOAD_TIMES, FRESHNESS_REQUESTS
    ) == [
        (0, None, 0, 0, -1),
        (1, FIRST, 1, 1, -1),
        (2, FIRST, 1, mm(1000.01), 499),
        (3, REOPENED, 499, 499, 499),
    ]


def test_unexpected_readings(answer):
    sent = [
        ("", at("01-01"), mm(500)),
        (None, at(f"2024-12-31 23:{END_OF_HOUR}"), mm(-0.01)),
    ]
    rows = [(n, at("08-01"), *row) for n, row in enumerate([*sent, ("A", None, None)])]
    broken = answer(quality.unexpected_readings, arrivals=rows * 2)
    assert [row[:2] for row in broken] == [(1, 1), (1, 3), (1, 4), (2, 2), (2, 5)]
