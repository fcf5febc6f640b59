"""Generators for small input tables made up mostly of edge cases.

All data, including the corrupted documents, is synthetic. Timestamps fall on a coarse grid with
up to one microsecond of jitter, so ties and exact boundary values occur frequently.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

from tests.rows import at, mm

PLACES = [
    ("Wetby", "XA"),
    ("Wetby", "XB"),
    ("wetby", "XA"),
    (" Dryham ", "XA"),
    ("São Mar", "XC"),
    ("Sa\N{COMBINING TILDE}o Mar", "XC"),
    ('L\'Eau, "Basse"\\', "XB"),
    ("Дождево", "XD"),
    ("Ｍist", "XD"),
    ("\U0001f327" * 61, "XD"),
]
CITIES = [f"{name},{country}" for name, country in PLACES] + [
    "",
    "No comma",
    "#two\r\nlines,XA",
]
VALID_AMOUNTS = [0, 0, 0, 0, 0.01, 0.5, 0.5, 2.25, 500]
INVALID_AMOUNTS = [-0.5, -0.01, 500.01, 9999.99]
POSITIONS = [
    {"lat": lat, "lon": lon}
    for lat, lon in [
        (0, 180),
        (0.5, -179.9),
        (90, 0),
        (89.99, 77),
        (-45, 3),
        (-45, 3),
        (91, 0),
    ]
] + [{"lat": "1", "lon": 1}, None]
SNAPSHOT_TS = at("07-31 18:00")
FIRST_POLL_TS = at("08-04 23:00")


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    rainfall = _generate_rainfall(rng)
    return {
        "locations": [*PLACES[:-2], PLACES[2], ("Nowhere", "XZ")],
        "rainfall": rainfall,
        "arrivals": _generate_arrivals(rng, rainfall),
        "weather_responses": _generate_responses(rng),
        "landing_files": _generate_landing_files(rng, rainfall),
        "dashboard_requests": _generate_requests(rng),
        "quality_rules": [
            (1, "a", "not_null", "city", "ignored", None),
            (2, "a", "between", "rainfall_mm", "0.005", "499.999"),
            (3, "A", "between", "rainfall_mm", None, None),
            (4, "b", "between", "rainfall_mm", "5", "1"),
            (5, "b", "between", "record_ts", "2025-08-01", "2025-08-02"),
            (6, "c", "between", "record_ts", "2025-02-30", None),
            (7, "c", "between", "city", None, None),
            (8, "c", "NOT_NULL", "city", None, None),
            (9, "d", "not_null", "run_ts", None, None),
        ],
    }


def _random_city(rng: Random) -> str:
    return CITIES[0] if rng.random() < 1 / 3 else rng.choice(CITIES)


def _jitter_timestamp(rng: Random, timestamp: datetime) -> datetime:
    return timestamp + timedelta(microseconds=rng.choice([-1, 0, 0, 0, 1]))


def _random_delay(rng: Random) -> timedelta:
    return timedelta(minutes=rng.choice([-60, 0, 0, 20, 40, 60, 120, 1440, 1440, 4000]))


def _generate_rainfall(rng: Random) -> list[tuple]:
    rows = {}
    for _ in range(900):
        end_ts = rng.choice([at("07-02 12:00"), SNAPSHOT_TS])
        record_ts = _jitter_timestamp(
            rng, end_ts - timedelta(minutes=20 * rng.randrange(300))
        )
        is_invalid = rng.random() < 0.03 and record_ts < SNAPSHOT_TS - timedelta(
            hours=20
        )
        load_ts = (
            record_ts + _random_delay(rng) + timedelta(seconds=rng.choice([0, 0, 20]))
        )
        rows[_random_city(rng), record_ts] = (
            mm(rng.choice(INVALID_AMOUNTS if is_invalid else VALID_AMOUNTS)),
            None if rng.random() < 0.05 else _jitter_timestamp(rng, load_ts),
        )
    for ts_text in (
        "1969-12-31 23:30",
        "2024-11-03 04:15",
        "2024-12-31 23:59:59",
        "01-01 00:00",
    ):
        rows["Faulty clock,XA", at(ts_text)] = (mm(1), at("07-01 00:00"))
    rows["Ahead,XB", at("09-01 00:00")] = (mm(0), at("07-30 00:00"))
    for day in range(31):
        rows["Leaky,XB", at("07-01 00:00") + timedelta(days=day)] = (
            mm(-1 - day % 2),
            None,
        )
    ids = rng.sample(range(-50, 5000), len(rows))
    return [
        (id_, *key, *values)
        for id_, (key, values) in zip(ids, rows.items(), strict=True)
    ]


def _generate_arrivals(rng: Random, rainfall: list[tuple]) -> list[tuple]:
    rows = []
    for run in range(40):
        run_ts = SNAPSHOT_TS + timedelta(hours=4 * (run // 2), seconds=20 * (run % 2))
        batch = [
            (
                _random_city(rng),
                _jitter_timestamp(rng, run_ts - _random_delay(rng)),
                mm(rng.choice(VALID_AMOUNTS)),
            )
            for _ in range(12)
        ]
        batch += [(*batch[0][:2], mm(7)), (*rng.choice(rainfall)[1:3], mm(0.5))]
        if run in (9, 37):
            batch.append((_random_city(rng), run_ts - timedelta(hours=12), mm(500.01)))
        if run % 7 == 3:
            invalid_rows = [
                (None, None, None),
                ("x" * 65, run_ts, mm(1)),
                ("", run_ts, mm(-10000)),
            ]
            batch.append(
                [*invalid_rows, ("", None, mm(1)), ("", at("1970-01-01"), None)][
                    run // 7 % 5
                ]
            )
        numbered_rows = [
            (1000 * (40 - run) + n, run_ts, *row) for n, row in enumerate(batch)
        ]
        rows += numbered_rows * (2 if run % 5 == 0 else 1)
    rng.shuffle(rows)
    return rows


def _generate_responses(rng: Random) -> list[tuple]:
    rain_payloads = [
        {},
        None,
        {"3h": 4},
        {"1h": None},
        {"1h": 2.675},
        {"1h": 0.125},
        {"1h": 3},
    ]
    failures = [
        (None, None),
        (200, None),
        (503, '{"dt": 1754350000}'),
        (200, '{"dt": 17543'),
        (200, '[{"dt": 1754350000}]'),
        (200, '{"dt": 1754350000000, "timezone": 7200}'),
        (200, '{"dt": 1754350000, "rain": {"1h": "1"}}'),
        (200, '{"dt": 1754350000, "rain": {"1h": 1e12}}'),
        (200, "{}"),
    ]
    rows = []
    for run in range(12):
        run_ts = FIRST_POLL_TS + timedelta(minutes=20 * run)
        for attempt in (1, 2)[: 1 + (run % 2 == 0)]:
            responses = []
            for location in rng.choices(PLACES, k=8):
                dt = int((run_ts - _random_delay(rng)).timestamp())
                utc_offset = rng.choice([0, 19800, -50400, 50401, "UTC", 1.5])
                body = {
                    "sys": {"dt": 1},
                    "dt": dt,
                    "rain": rng.choice(rain_payloads),
                    "timezone": utc_offset,
                }
                body["coord"] = POSITIONS[(run + len(responses)) % len(POSITIONS)]
                responses.append(
                    (*location, 200, json.dumps(body, indent=rng.choice([None, 2])))
                )
            if run < len(failures) and attempt == 1:
                responses.append((*rng.choice(PLACES), *failures[run]))
            if (run, attempt) == (10, 2):
                body = {
                    "dt": int(run_ts.timestamp()) - 7,
                    "rain": {"1h": 600},
                    "alerts": [True],
                }
                responses.append((*PLACES[0], 200, json.dumps(body)))
            rows += [(run_ts, attempt, *response) for response in responses]
    return [
        (n, *row)
        for n, row in zip(rng.sample(range(9000), len(rows)), rows, strict=True)
    ]


def _generate_landing_files(rng: Random, rainfall: list[tuple]) -> list[tuple]:
    contents = ["", "{}", "[]", "null", '{"city": "Wetby,XA", "record_ts": "2025-07']
    for _, city, record_ts, amount, _ in rng.choices(rainfall[:60], k=150):
        truncated_ts = record_ts.replace(microsecond=0)
        city_name = city.rpartition(",")[0]
        document = rng.choice(
            [
                {"city": city, "record_ts": str(truncated_ts)},
                {"city": city, "record_ts": str(truncated_ts), "note": None},
                {
                    "city": city_name,
                    "timestamp": int(truncated_ts.timestamp()),
                    "datetime_iso": "ignored",
                },
                {
                    "city": city_name,
                    "record_ts": None,
                    "datetime_iso": f"{truncated_ts:%Y-%m-%dT%H:%M:%SZ}",
                },
                {
                    "city": city,
                    "record_ts": "2025-02-30 00:00:00+00:00",
                    "timestamp": 1751000000,
                },
                {"city": 7, "record_ts": str(truncated_ts)},
            ]
        )
        rainfall_mm = rng.choice(
            [float(amount)] * 4 + [float(amount) + 0.005, 1e6, "trace", None]
        )
        indent = rng.choice([None, 2])
        contents.append(
            json.dumps(document | {"rainfall_mm": rainfall_mm}, indent=indent)
        )
    timestamps = [SNAPSHOT_TS - timedelta(hours=hours) for hours in range(3)]
    return [
        (f"file_{n}.json", rng.choice(timestamps), text)
        for n, text in enumerate(contents)
    ]


def _generate_requests(rng: Random) -> list[tuple]:
    dates = [
        None,
        None,
        date(2024, 2, 28),
        date(2025, 6, 30),
        date(2025, 7, 1),
        date(2025, 7, 31),
    ]
    return [
        (
            request_id,
            _jitter_timestamp(
                rng, SNAPSHOT_TS - timedelta(minutes=20 * rng.randrange(400))
            ),
            rng.choice(
                [_random_city(rng)] * 4 + ["Unknown,XX", "Leaky,XB", "Ahead,XB"]
            ),
            *rng.choices(dates, k=3),
        )
        for request_id in range(200)
    ]
