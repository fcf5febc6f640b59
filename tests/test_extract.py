"""Tests for API polling and the landing zone, with HTTP calls stubbed."""

import json
from io import BytesIO
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pandas as pd
import pytest
from pyspark.errors import PythonException

from hyetal.plans import extract
from hyetal.sources import weather
from hyetal.sources.weather import HttpWeatherService, RecordedWeatherService
from tests.rows import at, make_df, mm, collect_sorted_rows

RUN_TS = at("08-02 12:00")
RUN_EPOCH_SECONDS = int(RUN_TS.timestamp())
# Dummy API key and URL, used only in tests.
API_KEY = "made-up-key"
API_URL = "https://weather.invalid/current"


def echo(url: str, timeout: float) -> tuple[int, str]:
    query = {name: value for name, (value,) in parse_qs(urlsplit(url).query).items()}
    if query["q"].startswith("Slow"):
        raise TimeoutError(url)
    return (200 if query["appid"] == API_KEY else 401), json.dumps(
        query | {"timeout": timeout}
    )


def make_response_row(response_id, attempt, city, country, amount, run_ts=RUN_TS):
    body = json.dumps({"dt": RUN_EPOCH_SECONDS, "rain": {"1h": amount}})
    return response_id, run_ts, attempt, city, country, 200, body


def test_poll_sends_expected_params_and_redacts_api_key(spark, warehouse, monkeypatch):
    monkeypatch.setitem(spark.sparkContext.environment, "WEATHER_API_KEY", API_KEY)
    locations = [("São & Mar", "XA"), ("São & Mar", "XA"), ("Slow", "XB")]
    service = HttpWeatherService(API_URL, connections=2, get=echo)
    responses_df = extract.poll(
        warehouse, make_df(spark, "locations", locations), service, RUN_TS
    )

    expected_params = {
        "q": "São & Mar,XA",
        "appid": "***",
        "units": "metric",
        "timeout": 10,
    }
    assert collect_sorted_rows(
        extract.get_poll_status(responses_df).drop("city", "country")
    ) == [
        ("Slow,XB", None, None, False, False),
        ("São & Mar,XA", 200, json.dumps(expected_params), True, False),
    ]


def test_http_get_returns_error_status_without_raising(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(url, 429, "Too Many Requests", None, BytesIO(b"slow down"))

    monkeypatch.setattr(weather, "urlopen", raise_http_error)
    assert weather.http_get(API_URL, 1) == (429, "slow down")


@pytest.mark.parametrize(
    ("statuses", "expected_pauses"),
    [([429, 429, 200], [1, 4]), ([429] * 4, [1, 4, 16]), ([503], [])],
)
def test_rate_limit_triggers_exponential_backoff(
    monkeypatch, statuses, expected_pauses
):
    monkeypatch.setenv("WEATHER_API_KEY", API_KEY)
    status_iter, pauses = iter(statuses), []
    service = HttpWeatherService(
        API_URL, get=lambda *_: (next(status_iter), ""), pause=pauses.append
    )
    (result_pdf,) = service._ask_all([pd.DataFrame({"city": ["A"], "country": ["XA"]})])
    assert (result_pdf["http_status"][0], pauses) == (statuses[-1], expected_pauses)


def test_poll_fails_without_api_key(spark):
    service = HttpWeatherService(
        API_URL, key_variable="NO_SUCH_KEY", connections=1, get=echo
    )
    with pytest.raises(PythonException, match="NO_SUCH_KEY"):
        service.answer(make_df(spark, "locations", [("A", "XA")])).collect()


def test_failed_run_is_retried_and_rerun_sends_no_requests(spark, warehouse):
    attempts = [
        [
            make_response_row(1, 1, "A", "XA", 1.0),
            make_response_row(2, 1, "B", "XB", "trace"),
        ],
        [
            make_response_row(1, 1, "A", "XA", 2.675),
            make_response_row(2, 1, "B", "XB", 0),
        ],
    ]

    class StubWeatherService:
        def answer(self, places):
            responses_df = make_df(spark, "weather_responses", attempts.pop(0))
            return RecordedWeatherService(responses_df).answer(places)

    locations_df = make_df(spark, "locations", [("A", "XA"), ("B", "XB")])
    for _ in range(2):
        pauses = []
        outcome = extract.run_once(
            warehouse, locations_df, StubWeatherService(), RUN_TS, pauses.append
        )
        assert (outcome, pauses) == ("published", [60])
    run_log_df = warehouse.read("run_log")
    assert collect_sorted_rows(run_log_df, "attempt", "outcome") == [
        (1, "refused"),
        (2, "published"),
    ]
    assert collect_sorted_rows(warehouse.read("refused"), "reject_reason") == [
        (None,),
        ("rain",),
    ]
    assert collect_sorted_rows(warehouse.read("silver"), "rainfall_mm") == [
        (0,),
        (mm(2.67),),
    ]
    assert collect_sorted_rows(warehouse.read("responses"), "response_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert warehouse.read("landing").count() == 3


def test_retry_overwrites_own_readings_and_latest_wins_on_file_name_collision(
    spark, warehouse
):
    later_ts = at("08-02 12:00:00.000001")
    for rows in (
        [
            make_response_row(5, 1, "ΟΔΟΣ İ", "XB", 2, later_ts),
            make_response_row(6, 1, "Gone", "XA", 1, later_ts),
        ],
        [make_response_row(5, 1, "ΟΔΟΣ İ", "XB", 3, later_ts)],
        [make_response_row(9, 2, "Οδος İ", "XA", 1)],
    ):
        extract.extract(warehouse, make_df(spark, "weather_responses", rows))

    expected = (
        f"{'ΟΔΟΣ İ'.lower()}_{RUN_EPOCH_SECONDS}.json",
        "ΟΔΟΣ İ,XB",
        "2025-08-02 12:00:00+00:00",
        3.0,
    )
    assert collect_sorted_rows(extract.read_landed_readings(warehouse)) == [expected]
    assert (
        collect_sorted_rows(warehouse.read("extract_log"), "responses", "failed")
        == [(1, False)] * 2
    )
    (landing_dir,) = warehouse.table("landing").folders()
    lines = b"".join(
        file.read_bytes() for file in Path(landing_dir).glob("*.json")
    ).splitlines()
    assert sorted(json.loads(line)["rainfall_mm"] for line in lines) == [1.0, 3.0]
