"""The ten-minute scheduled job from the weather service to silver, and its extraction steps."""

import time
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by

from hyetal.functions import rain
from hyetal.operators import responses as parsing
from hyetal.operators.intake import BATCH_KEY, READING_COLUMNS
from hyetal.operators.joins import last_per_key
from hyetal.operators.ordering import with_row_numbers
from hyetal.plans.ingest import ingest
from hyetal.plans.load import EmptyInputError
from hyetal.plans.progress import Bookmark
from hyetal.session import checkpoint
from hyetal.sources.merging import upsert
from hyetal.sources.warehouse import Warehouse, read_date_range, run_hour
from hyetal.sources.weather import WeatherService

# Retry a failed run once, after a delay that gives the service time to recover.
MAX_ATTEMPTS = 2
RETRY_DELAY_SECONDS = 60


def poll(
    warehouse: Warehouse,
    locations: DataFrame,
    service: WeatherService,
    run_ts: datetime,
    attempt: int = 1,
) -> DataFrame:
    """Request the weather for each distinct location, then store and return the responses.

    Locations that already have a stored response for this attempt are not requested again.
    """
    table = warehouse.table("responses")
    is_current_attempt = (col("run_ts") == lit(run_ts)) & (col("attempt") == attempt)

    def read_stored_responses() -> DataFrame:
        return (
            table.read([run_hour(run_ts)]).filter(is_current_attempt).drop("run_hour")
        )

    to_poll = locations.select("city", "country").distinct()
    to_poll = to_poll.join(read_stored_responses(), to_poll.columns, "left_anti")
    if not to_poll.isEmpty():
        bookmark = Bookmark(warehouse, "responses")
        last_id = bookmark.values.get("last_id", 0)
        requests = with_row_numbers(
            to_poll, to_poll.columns, "response_id", first=last_id + 1
        )
        bookmark.save(last_id=last_id + requests.count())
        responses = service.answer(requests)
        table.append(
            responses.withColumns({"run_ts": lit(run_ts), "attempt": lit(attempt)})
        )
    return read_stored_responses()


def get_poll_status(responses: DataFrame) -> DataFrame:
    """Return one poll's responses with per-response and overall HTTP success flags."""
    all_succeeded = responses.filter(~parsing.is_http_success()).isEmpty()
    return responses.select(
        "city",
        "country",
        rain.city_key("city", "country").alias("place"),
        "http_status",
        "body",
        parsing.is_http_success().alias("ok"),
        lit(all_succeeded).alias("round_ok"),
    )


def extract(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Land the reading from each valid response, even if others in the same attempt are invalid.

    Returns a report with a ``failed`` flag per attempt, also upserted into ``extract_log``.
    """
    report = checkpoint(
        parsing.summarize_attempts(_land_responses(warehouse, responses))
    )
    upsert(warehouse.table("extract_log"), report, BATCH_KEY)
    return report


def read_landed_readings(warehouse: Warehouse) -> DataFrame:
    """Return the most recently landed reading for each file name in the landing zone."""
    landed = warehouse.read("landing").drop("run_hour")
    return last_per_key(landed, ["file_name"], parsing.REQUEST_ORDER).select(
        "file_name", *READING_COLUMNS
    )


def ingest_responses(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Land, load, validate and publish the responses from a single run or a backlog of runs.

    An invalid response rejects its entire attempt. Returns a ``failed`` flag per attempt.
    """
    readings = _land_responses(warehouse, responses)
    arrival_seq = col("response_id").alias("arrival_seq")
    ingest(
        warehouse,
        readings.select(*BATCH_KEY, arrival_seq, *READING_COLUMNS, "reject_reason"),
    )
    return parsing.summarize_attempts(readings)


def run_once(
    warehouse: Warehouse,
    locations: DataFrame,
    service: WeatherService,
    run_ts: datetime,
    sleep: Callable[[float], None] = time.sleep,
) -> str:
    """Poll and ingest for one scheduled run, retrying if any response is invalid.

    Returns the outcome of the last attempt: ``published``, ``blocked`` or ``refused``.
    """
    if locations.isEmpty():
        raise EmptyInputError("There are no locations to poll.")
    for attempt in range(1, MAX_ATTEMPTS + 1):
        if attempt > 1:
            sleep(RETRY_DELAY_SECONDS)
        report = ingest_responses(
            warehouse, poll(warehouse, locations, service, run_ts, attempt)
        )
        if report.filter("failed").isEmpty():
            break
    run_date = run_ts.astimezone(UTC).date()
    run_log = read_date_range(warehouse.table("run_log"), run_date, run_date).filter(
        col("run_ts") == run_ts
    )
    return run_log.agg(max_by("outcome", "attempt")).first()[0]


def _land_responses(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Parse the responses once and upsert the readings into the landing table by batch key."""
    parsed = parsing.to_readings(parsing.parse_responses(responses))
    readings = checkpoint(parsed.drop("country", "http_status", "raw_mm"))
    upsert(warehouse.table("landing"), parsing.to_landing_records(readings), BATCH_KEY)
    return readings
