"""Build dashboard views from the stored tables."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hyetal.functions import rain
from hyetal.functions.utc import DayRange, midnight
from hyetal.operators import daily, dashboard, readings
from hyetal.operators.hourly import with_interval_bounds
from hyetal.sources.daily_csv import write_daily_csv
from hyetal.sources.files import HadoopFileSystem
from hyetal.sources.scan import scan_hourly, scan_readings
from hyetal.sources.warehouse import Warehouse, read_date_range

REQUEST_VIEWS = ("live", "hourly", "daily", "dry-wet")


@dataclass(frozen=True)
class Dashboard:
    """Dashboard views for one ``city``, or for all cities if it is ``None``.

    The live view reads bronze, so it stays current while the quality gate blocks silver updates.
    The other views read only the requested dates from silver.
    """

    warehouse: Warehouse
    city: str | None = None

    def city_list(self) -> DataFrame:
        """Return all cities that have readings, numbered in sort order."""
        return readings.city_list(self.warehouse.read("bronze"))

    def live(self) -> DataFrame:
        """Return the latest reading per city with its formatted display value."""
        if self.city is None:
            latest_df = readings.get_latest_per_city(self.warehouse.read("bronze"))
        else:
            city_latest_df = readings.get_latest_per_city(self._last_days())
            latest_df = self._cities().join(city_latest_df, "city", "left")
        return latest_df.withColumn("shown", rain.format_mm(col("rainfall_mm")))

    def hourly(self, day: date) -> DataFrame:
        """Return a day's hourly values with their interval bounds and the chart axis maximum."""
        hourly_df = with_interval_bounds(self._hourly_values(DayRange(day, day)))
        axis_max = rain.axis_max(F.max("rainfall_mm").over(Window.partitionBy("city")))
        return hourly_df.select(
            "city",
            "hour_ts",
            "start_hour",
            "end_hour",
            "rainfall_mm",
            axis_max.alias("axis_max"),
        )

    def daily(self, days: DayRange) -> DataFrame:
        """Return daily totals, filling missing days with 0."""
        totals_df = daily.sum_per_day(self._hourly_values(days))
        return daily.fill_missing_days(totals_df, self._cities(), days)

    def period(self, days: DayRange) -> DataFrame:
        """Return the total, peak day and chart axis maximum for the date range."""
        return daily.summarise_period(self.daily(days))

    def dry_wet(self, days: DayRange) -> DataFrame:
        """Count the dry and wet days in the date range."""
        return daily.count_dry_wet(
            daily.sum_per_day(self._hourly_values(days)), self._cities()
        )

    def overview(self, days: DayRange) -> DataFrame:
        """Return the headline metrics of all views, treating the range's last day as today."""
        totals_df = daily.sum_per_day(
            self._hourly_values(days), peak_mm=F.max("rainfall_mm")
        )
        return daily.headline_metrics(self.live(), totals_df, days.end)

    def export(self, days: DayRange, output_dir: str) -> None:
        """Write the daily view to a new directory as CSV."""
        write_daily_csv(self.daily(days), output_dir)

    def _last_days(self) -> DataFrame:
        """Read the city's rows from the latest partitions, widening the lookback while empty."""
        bronze = self.warehouse.source("bronze")
        partitions, lookback = bronze.partitions(), 4
        while lookback < len(partitions) and partitions[-lookback][0].isdigit():
            start_date = date.fromisoformat(partitions[-lookback])
            bronze_df = read_date_range(bronze, start_date).filter(
                col("record_date") >= start_date
            )
            recent_df = readings.filter_by_city(bronze_df, self.city)
            if not recent_df.isEmpty():
                return recent_df
            lookback *= 4
        return readings.filter_by_city(bronze.read(), self.city)

    def _hourly_values(self, days: DayRange) -> DataFrame:
        silver_df = read_date_range(
            self.warehouse.source("silver"), days.start, days.end
        )
        return readings.filter_by_city(
            readings.filter_by_date_range(silver_df, days, "hour_ts"), self.city
        )

    def _cities(self) -> DataFrame:
        if self.city is None:
            return readings.get_distinct_cities(self.warehouse.read("bronze"))
        return self.warehouse.spark.range(1).select(lit(self.city).alias("city"))


@dataclass(frozen=True)
class DashboardPages:
    """Build full pages from ``bronze`` and ``silver``, each a path, table name or database URL."""

    spark: SparkSession
    bronze: str
    silver: str

    def for_requests(self, requests_df: DataFrame) -> DataFrame:
        """Return the dashboard page for each request."""
        latest_df = readings.get_latest_per_city(scan_readings(self.spark, self.bronze))
        return dashboard.page_view(
            requests_df, latest_df, scan_hourly(self.spark, self.silver)
        )

    def for_city(self, city: str, days: DayRange, chosen_day: date) -> DataFrame:
        """Return a single page, reading only the requested city and dates from silver."""
        request_fields = {
            "request_id": 0,
            "requested_at": midnight(chosen_day),
            "city": city,
            "start_date": days.start,
            "end_date": days.end,
            "chosen_day": chosen_day,
        }
        request_df = self.spark.range(1).select(
            *[lit(v).alias(name) for name, v in request_fields.items()]
        )
        scan_range = DayRange(min(days.start, chosen_day), max(days.end, chosen_day))
        latest_df = readings.get_latest_per_city(
            scan_readings(self.spark, self.bronze, city=city)
        )
        hourly_df = scan_hourly(self.spark, self.silver, scan_range, city)
        return dashboard.page_view(request_df, latest_df, hourly_df).drop("request_id")

    def download(self, city: str, days: DayRange, output_path: str) -> None:
        """Write one city's zero-filled series to a new UTF-8 CSV file, one line per day."""
        (csv_text,) = self.for_city(city, days, days.end).select("daily_csv").first()
        fs = HadoopFileSystem(self.spark, output_path)
        fs.create(fs.qualified(output_path), csv_text or rain.CSV_HEADER)


def serve_requests(
    warehouse: Warehouse, requests_df: DataFrame, view: str
) -> DataFrame:
    """Compute one of ``REQUEST_VIEWS`` for a batch of dashboard requests."""
    if view == "live":
        return dashboard.live_view(
            requests_df, readings.get_latest_per_city(warehouse.read("bronze"))
        )
    silver_df = warehouse.read("silver")
    if view == "hourly":
        return dashboard.hourly_view(
            requests_df, dashboard.prefilter_for_days(silver_df, requests_df)
        )
    build_view = {"daily": dashboard.daily_view, "dry-wet": dashboard.dry_wet_view}[
        view
    ]
    return build_view(
        requests_df,
        daily.sum_per_day(dashboard.prefilter_for_ranges(silver_df, requests_df)),
    )


def publish_overview(warehouse: Warehouse, overview_df: DataFrame) -> DataFrame:
    """Atomically replace the ``city_overview`` serving table and return its contents."""
    table = warehouse.table("city_overview")
    table.replace(overview_df)
    return table.read()
