"""Poll the weather service, parse its responses, and read and write the landing zone."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hyetal.operators import landing, responses
from hyetal.operators.intake import READING_COLUMNS
from hyetal.plans import extract
from hyetal.queries.defaults import CLOCK, open_warehouse
from hyetal.sources.inputs import read_documents, read_input
from hyetal.sources.landing_folder import read_landing_folder
from hyetal.sources.weather import RecordedWeatherService, WeatherService


def source_weather_snapshots(
    spark: SparkSession,
    folder: str,
    service: WeatherService | None = None,
    clock: datetime = CLOCK,
    root: str | None = None,
) -> DataFrame:
    """Poll each location once and store the responses, using recorded responses by default."""
    service = service or RecordedWeatherService(
        read_input(spark, folder, "weather_responses")
    )
    locations_df = read_input(spark, folder, "locations")
    responses_df = extract.poll(
        open_warehouse(spark, root), locations_df, service, clock
    )
    return extract.get_poll_status(responses_df)


def parse_weather_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each response into a typed reading or a reject reason."""
    parsed_df = responses.to_readings(
        responses.parse_responses(_read_responses(spark, folder))
    )
    return parsed_df.select("response_id", *READING_COLUMNS, "reject_reason")


def project_legacy_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Project valid responses onto the legacy reading schema, for backward compatibility."""
    return responses.to_legacy_readings(
        responses.parse_responses(_read_responses(spark, folder))
    )


def sink_raw_landing(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Land valid responses as JSON and report whether each attempt had any invalid responses."""
    return extract.extract(open_warehouse(spark, root), _read_responses(spark, folder))


def extract_and_land(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Land valid responses as JSON and read back the final contents of each file."""
    warehouse = open_warehouse(spark, root)
    extract.extract(warehouse, _read_responses(spark, folder))
    return extract.read_landed_readings(warehouse)


def extract_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each polling run's failed requests by type and whether its retry succeeded."""
    return responses.build_failure_report(
        responses.parse_responses(_read_responses(spark, folder))
    )


def response_field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the fields and types received each day and the share of responses with each."""
    return responses.summarize_field_drift(_read_responses(spark, folder))


def scan_raw_landing(
    spark: SparkSession, folder: str, json_folder: str | None = None
) -> DataFrame:
    """Parse each landing file into a typed row, from the input table or a JSON directory."""
    if json_folder:
        files_df = read_landing_folder(spark, json_folder)
    else:
        files_df = read_documents(spark, folder, "landing_files")
    locations_df = read_input(spark, folder, "locations")
    resolved_df = landing.resolve_city_names(
        landing.parse_files(files_df), locations_df
    )
    return resolved_df.select("file_name", "shape", *READING_COLUMNS)


def landing_shape_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report schema drift in the landing zone: which field sets and layouts occur, and when."""
    return landing.summarize_schema_drift(
        read_documents(spark, folder, "landing_files")
    )


def reconcile_landing_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Count readings per city that match, differ or are missing between landing and bronze."""
    parsed_df = landing.parse_files(read_documents(spark, folder, "landing_files"))
    return landing.reconcile_with_bronze(
        parsed_df, read_input(spark, folder, "rainfall")
    )


def _read_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_documents(spark, folder, "weather_responses")
