"""Weather service clients. Any object with an ``answer`` method can be used as a client."""

import os
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote_plus, urlencode
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hyetal.operators.joins import last_per_key
from hyetal.operators.responses import REQUEST_ORDER

# Request timeout and the unit system requested from the API.
TIMEOUT_SECONDS = 10
UNITS = "metric"
# Delay before each retry of a rate-limited (HTTP 429) request.
BACKOFF_SECONDS = (1, 4, 16)


class WeatherService(Protocol):
    """Interface for fetching the current weather for a DataFrame of locations."""

    def answer(self, locations: DataFrame) -> DataFrame:
        """Add ``http_status`` and ``body`` for each ``city`` and ``country``; null on timeout."""


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return its status and body, including for HTTP error responses."""
    try:
        response = urlopen(url, timeout=timeout)
    except HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class HttpWeatherService:
    """Calls a current-weather endpoint from the executors, using ``connections`` parallel tasks.

    Each task reads the API key from the environment variable named by ``key_variable``, so the key
    never appears in a query plan, closure, row or event log.
    """

    url: str
    key_variable: str = "WEATHER_API_KEY"
    connections: int = 8
    get: Callable[[str, float], tuple[int, str]] = http_get
    pause: Callable[[float], None] = time.sleep

    def answer(self, locations: DataFrame) -> DataFrame:
        """Fetch each row's weather. Every action resends the requests, so persist before reuse."""
        schema = (
            StructType([*locations.schema])
            .add("http_status", "integer")
            .add("body", "string")
        )
        return locations.repartition(self.connections).mapInPandas(
            self._ask_all, schema
        )

    def _ask_all(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = os.environ.get(self.key_variable)
        if not key:
            raise RuntimeError(
                f"Set {self.key_variable} in the environment of the executors."
            )
        for batch in batches:
            responses = [
                self._ask(location, key)
                for location in batch["city"] + "," + batch["country"]
            ]
            statuses = pd.array([status for status, _ in responses], dtype="Int32")
            yield batch.assign(
                http_status=statuses, body=[body for _, body in responses]
            )

    def _ask(self, location: str, key: str) -> tuple[int | None, str | None]:
        status, body = self._ask_once(location, key)
        for delay in BACKOFF_SECONDS:
            if status != HTTPStatus.TOO_MANY_REQUESTS:
                break
            self.pause(delay)
            status, body = self._ask_once(location, key)
        return status, body

    def _ask_once(self, location: str, key: str) -> tuple[int | None, str | None]:
        query = urlencode({"q": location, "appid": key, "units": UNITS})
        try:
            status, body = self.get(f"{self.url}?{query}", TIMEOUT_SECONDS)
        except (OSError, HTTPException, ValueError):
            # These errors may include the URL, which contains the API key, so never log them.
            return None, None
        return status, body.replace(key, "***").replace(quote_plus(key), "***")


@dataclass(frozen=True)
class RecordedWeatherService:
    """Replays each location's latest recorded response. A missing one is treated as a timeout."""

    recordings: DataFrame

    def answer(self, locations: DataFrame) -> DataFrame:
        """Left join the locations to their latest recorded responses."""
        join_keys = ["city", "country"]
        latest = last_per_key(self.recordings, join_keys, REQUEST_ORDER)
        return locations.join(
            latest.select(*join_keys, "http_status", "body"), join_keys, "left"
        )
