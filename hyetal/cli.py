"""Command-line interface with one subcommand per job, for scheduled or manual runs.

A completed job exits with status 1 if the data failed its quality checks, and 0 otherwise.
"""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from hyetal.functions.utc import DayRange
from hyetal.operators.readings import filter_by_city
from hyetal.plans import (
    compact,
    extract,
    ingest,
    load,
    publish,
    quarantine,
    recover,
    replay,
    share,
    validate,
)
from hyetal.plans.serve import (
    REQUEST_VIEWS,
    Dashboard,
    DashboardPages,
    serve_requests,
    publish_overview,
)
from hyetal.queries.catalog import discover_queries
from hyetal.queries.defaults import CLOCK
from hyetal.session import build_session
from hyetal.sources.inputs import read_arrivals, read_parquet, stream_parquet
from hyetal.sources.landing_folder import read_landing_folder
from hyetal.sources.warehouse import LAYOUTS, Warehouse
from hyetal.sources.weather import HttpWeatherService
from hyetal.streaming import daily, episodes, live, loaders, quality
from hyetal.streaming.runner import EVERY_TEN_MINUTES, AVAILABLE_NOW, Trigger

# Parquet streaming job name -> (start function, input table that defines the source schema).
STREAMS = {
    "ingest": (loaders.start_ingest, "arrivals"),
    "latest": (live.start_latest_reading, "arrivals"),
    "hourly": (live.start_hourly_first, "arrivals"),
    "quality": (quality.start_quality_counts, "arrivals"),
    "episodes": (episodes.start_rain_episodes, "arrivals"),
    "daily": (daily.start_daily_totals, "rainfall"),
}

# Dashboard view name -> (view builder, sort columns).
VIEWS = {
    "cities": (lambda dashboard, days: dashboard.city_list(), ["sort_no"]),
    "live": (lambda dashboard, days: dashboard.live(), ["city"]),
    "hourly": (lambda dashboard, days: dashboard.hourly(days.end), ["city", "hour_ts"]),
    "daily": (Dashboard.daily, ["city", "day"]),
    "period": (Dashboard.period, ["city"]),
    "dry-wet": (Dashboard.dry_wet, ["city"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the subcommand specified in ``argv`` and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hyetal").setLevel(logging.INFO)
    spark = build_session(args.master)
    target = Warehouse(spark, args.warehouse) if "warehouse" in args else spark
    result = args.job(target, args)
    if isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(args.rows, truncate=False)
    return 1 if result is False else 0


def _import_history(warehouse: Warehouse, args: Namespace) -> None:
    """Bootstrap bronze from Parquet files of historical readings."""
    load.import_history(warehouse, read_parquet(warehouse.spark, args.path, "rainfall"))


def _run(warehouse: Warehouse, args: Namespace) -> bool:
    """Poll the weather service once, then land, load, validate and publish."""
    locations_df = read_parquet(warehouse.spark, args.locations, "locations")
    service = HttpWeatherService(args.url, connections=args.connections)
    status = extract.run_once(warehouse, locations_df, service, _now(args))
    print(status)
    return status == "published"


def _ingest_responses(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Land, load, validate and publish a backlog of recorded responses."""
    responses_df = read_parquet(warehouse.spark, args.path, "weather_responses")
    extract.ingest_responses(warehouse, responses_df)
    return _get_latest_runs(warehouse)


def _ingest(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load, validate and publish a backlog of arrivals."""
    ingest.ingest(warehouse, read_arrivals(warehouse.spark, args.path))
    return _get_latest_runs(warehouse)


def _backfill(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load and publish arrivals, bypassing the quality gate."""
    arrivals_df = read_arrivals(warehouse.spark, args.path)
    return publish.load_and_refresh(warehouse, arrivals_df).orderBy(
        "accepted", "run_ts"
    )


def _replay(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Recover readings from a directory of landing files."""
    files_df = read_landing_folder(warehouse.spark, args.folder)
    locations_df = read_parquet(warehouse.spark, args.locations, "locations")
    return replay.load_landing_files(warehouse, files_df, locations_df, _now(args))


def _validate(warehouse: Warehouse, args: Namespace) -> bool:
    """Run the standard validation rules on the last day of bronze data."""
    validation = validate.validate_last_day(warehouse, _now(args))
    validation.results.show(truncate=False)
    return validation.passed


def _refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Refresh silver from bronze, bypassing the quality gate."""
    publish.refresh_silver(warehouse)
    if args.fold:
        warehouse.revised("silver").fold()


def _rebuild(warehouse: Warehouse, _: Namespace) -> None:
    """Rebuild silver from the full bronze table."""
    publish.rebuild_silver(warehouse)


def _quarantine(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Quarantine invalid bronze readings and repair silver."""
    return quarantine.quarantine_bad_readings(warehouse)


def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """Merge pending revisions into a table and compact its small files."""
    print(f"Rewrote {len(compact.compact_table(warehouse, args.table))} partitions.")


def _recover(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Load and publish valid readings from rejected batches, bypassing the quality gate."""
    return recover.recover_rejected(warehouse)


def _share(warehouse: Warehouse, args: Namespace) -> None:
    """Register bronze and silver as catalog views for clients that do not use this library."""
    share.register_shared_views(warehouse, args.database)


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming job over a directory of Parquet files."""
    start_query, table = STREAMS[args.stream]
    stream_df = stream_parquet(warehouse.spark, args.folder, table, args.max_bytes)
    start_query(stream_df, warehouse, _get_trigger(args)).awaitTermination()


def _watch_landing(warehouse: Warehouse, args: Namespace) -> None:
    """Stream files from a landing directory into bronze."""
    locations_df = read_parquet(warehouse.spark, args.locations, "locations")
    loaders.watch_landing_folder(
        args.folder, locations_df, warehouse, _get_trigger(args), args.max_bytes
    ).awaitTermination()


def _follow_bronze(warehouse: Warehouse, args: Namespace) -> None:
    """Keep the live daily totals in sync with the warehouse's bronze table."""
    daily.start_daily_totals_from_bronze(
        warehouse, _get_trigger(args)
    ).awaitTermination()


def _show(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Print a dashboard view. The hourly view covers the last day of the date range."""
    build_view, sort_cols = VIEWS[args.view]
    return build_view(Dashboard(warehouse, args.city), _days(args)).orderBy(*sort_cols)


def _answer(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Serve a table of dashboard requests from bronze and silver."""
    requests_df = read_parquet(warehouse.spark, args.path, "dashboard_requests")
    return serve_requests(warehouse, requests_df, args.request_view)


def _export(warehouse: Warehouse, args: Namespace) -> None:
    """Export the daily view to a new directory as CSV."""
    Dashboard(warehouse, args.city).export(_days(args), args.folder)


def _overview(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Overwrite the serving table of per-city summary metrics."""
    days = DayRange.ending(_now(args).date())
    return publish_overview(warehouse, Dashboard(warehouse).overview(days))


def _pages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Serve a dashboard page for each request in a table, from any bronze and silver sources."""
    requests_df = read_parquet(spark, args.path, "dashboard_requests")
    return DashboardPages(spark, args.bronze, args.silver).for_requests(requests_df)


def _download(spark: SparkSession, args: Namespace) -> None:
    """Write one city's daily totals to a new CSV file."""
    DashboardPages(spark, args.bronze, args.silver).download(
        args.city, _days(args), args.file
    )


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a directory of input tables, by default as of their snapshot."""
    query = discover_queries()[args.name]
    clock = args.at or CLOCK
    days = _days(args, clock)
    query_args = {"clock": clock, "days": days, "day": days.end, "city": args.city}
    supported = query_args.keys() & inspect.signature(query).parameters.keys()
    if (args.start and "days" not in supported) or (
        args.end and not supported & {"days", "day"}
    ):
        raise SystemExit(f"{args.name} has no such range of days.")
    if args.at and not supported - {"city"}:
        raise SystemExit(f"{args.name} does not depend on the time.")

    result_df = query(
        spark, args.folder, **{name: query_args[name] for name in supported}
    )
    if args.city is not None and "city" not in result_df.columns:
        raise SystemExit(f"{args.name} is not given by city.")
    return filter_by_city(result_df, args.city)


def _get_latest_runs(warehouse: Warehouse) -> DataFrame:
    return warehouse.read("run_log").orderBy("run_ts", "attempt", ascending=False)


def _get_trigger(args: Namespace) -> Trigger:
    return AVAILABLE_NOW if args.once else EVERY_TEN_MINUTES


def _now(args: Namespace) -> datetime:
    return args.at or datetime.now(UTC)


def _days(args: Namespace, clock: datetime | None = None) -> DayRange:
    default_range = DayRange.ending((clock or _now(args)).date())
    return DayRange(args.start or default_range.start, args.end or default_range.end)


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "warehouse": {"help": "the folder that holds the tables"},
        "path": {"help": "a Parquet file or folder"},
        "folder": {},
        "file": {},
        "city": {"help": "as Name,CC"},
        "database": {"help": "a database of Spark's catalog"},
        "bronze": {"help": "a folder, table name or JDBC URL"},
        "silver": {"help": "a folder, table name or JDBC URL"},
        "locations": {"help": "Parquet files with the city and country of each place"},
        "url": {"help": "the address of the current-weather endpoint"},
        "table": {"choices": list(LAYOUTS)},
        "stream": {"choices": list(STREAMS)},
        "view": {"choices": list(VIEWS)},
        "request_view": {"choices": REQUEST_VIEWS},
        "name": {
            "choices": sorted(discover_queries()),
            "metavar": "name",
            "help": "%(choices)s",
        },
        "--at": {"type": _instant, "help": "the time; default: now"},
        "--connections": {"type": int, "default": 8, "help": "parallel requests"},
        "--fold": {
            "action": "store_true",
            "help": "write revised hours into silver's own folder",
        },
        "--max-bytes": {
            "type": int,
            "help": "the input of one trigger; default: all there is",
        },
        "--once": {"action": "store_true", "help": "stop when caught up"},
        "--city": {"help": "one city as Name,CC; default: all"},
        "--start": {
            "type": date.fromisoformat,
            "help": "the first day; default: 30 days ago",
        },
        "--end": {"type": date.fromisoformat, "help": "the last day; default: today"},
        "--output": {
            "help": "write a result to this new Parquet folder, not the screen"
        },
        "--rows": {
            "type": int,
            "default": 40,
            "help": "how many rows of a result to print",
        },
        "--master": {"help": "the Spark master, unless spark-submit sets it"},
    }
    filter_args = ["--city", "--start", "--end", "--at"]
    jobs: dict[Callable, list[str]] = {
        _import_history: ["warehouse", "path"],
        _run: ["warehouse", "locations", "url", "--connections", "--at"],
        _ingest_responses: ["warehouse", "path"],
        _ingest: ["warehouse", "path"],
        _backfill: ["warehouse", "path"],
        _replay: ["warehouse", "folder", "locations", "--at"],
        _validate: ["warehouse", "--at"],
        _refresh: ["warehouse", "--fold"],
        _rebuild: ["warehouse"],
        _quarantine: ["warehouse"],
        _compact: ["warehouse", "table"],
        _recover: ["warehouse"],
        _share: ["warehouse", "database"],
        _stream: ["warehouse", "stream", "folder", "--once", "--max-bytes"],
        _watch_landing: ["warehouse", "folder", "locations", "--once", "--max-bytes"],
        _follow_bronze: ["warehouse", "--once"],
        _show: ["warehouse", "view", *filter_args],
        _answer: ["warehouse", "request_view", "path"],
        _export: ["warehouse", "folder", *filter_args],
        _overview: ["warehouse", "--at"],
        _pages: ["bronze", "silver", "path"],
        _download: ["bronze", "silver", "city", "file", "--start", "--end", "--at"],
        _query: ["name", "folder", *filter_args],
    }

    parser = argparse.ArgumentParser(prog="hyetal", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, arg_names in jobs.items():
        summary = inspect.getdoc(job)
        command_name = job.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            command_name, help=summary, description=summary
        )
        subparser.set_defaults(job=job)
        for arg_name in [*arg_names, "--output", "--rows", "--master"]:
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser
