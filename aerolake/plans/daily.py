"""Jobs over the hourly feeds: silver roll-ups, the scored gold join and its reports.

Each job takes the session and the folder holding the input tables and returns
a lazy DataFrame; nothing runs until the caller acts on it. Only ``describe_scores`` counts
its way to exact quantiles first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators import reports, rollups
from aerolake.operators.locations import points_as_of
from aerolake.operators.locations import resolve_locations as _resolve
from aerolake.schemas import HOURLY_FEEDS
from aerolake.sources.tables import read_input

INPUT_TABLES = [
    "historical_hourly",
    "forecast_hourly",
    "air_quality_hourly",
    "feed_payloads",
    "locations",
    "weather_stations",
    "stored_weather_summary",
    "feed_catalog",
]


def weather_summary(spark: SparkSession, data_dir: str, cities=None) -> DataFrame:
    """Daily past-weather summary per (date, city, geohash)."""
    return rollups.daily_weather(read_input(spark, data_dir, "historical_hourly"), cities)


def weather_forecast_daily(spark: SparkSession, data_dir: str, cities=None) -> DataFrame:
    """Daily forecast weather per (date, city, geohash)."""
    return rollups.daily_weather(read_input(spark, data_dir, "forecast_hourly"), cities)


def air_quality_daily(spark: SparkSession, data_dir: str, cities=None) -> DataFrame:
    """Daily air quality per (date, city, geohash) with the simplified AQI."""
    return rollups.air_quality_daily(read_input(spark, data_dir, "air_quality_hourly"), cities)


def hourly_profile(spark: SparkSession, data_dir: str, cities=None) -> DataFrame:
    """Hour-of-day past-weather profile per city."""
    return rollups.hourly_profile(read_input(spark, data_dir, "historical_hourly"), cities)


def weather_summary_latest(spark: SparkSession, data_dir: str, cities=None) -> DataFrame:
    """Daily past-weather summary counting each hour once, from its latest fetch."""
    return rollups.weather_summary_latest(read_input(spark, data_dir, "historical_hourly"), cities)


def forecast_combined(spark: SparkSession, data_dir: str, cities=None) -> DataFrame:
    """Scored gold rows: daily forecast weather joined with daily air quality."""
    return rollups.forecast_combined_from_hourly(
        read_input(spark, data_dir, "forecast_hourly"), read_input(spark, data_dir, "air_quality_hourly"), cities
    )


def alert_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.alert_days(forecast_combined(spark, data_dir))


def allergy_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.allergy_days(forecast_combined(spark, data_dir))


def hour_range_profile(spark: SparkSession, data_dir: str, city: str = "valmora", lo: int = 6, hi: int = 12) -> DataFrame:
    # Filtering by city before the roll-up lets the scan skip other cities' row groups.
    return reports.hour_range_profile(hourly_profile(spark, data_dir, [city]), city, lo, hi)


def city_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.city_comparison(forecast_combined(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_counts(forecast_combined(spark, data_dir))


def describe_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.describe_scores(forecast_combined(spark, data_dir))


def best_outdoor_days(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return reports.best_outdoor_days(forecast_combined(spark, data_dir), k)


def preview_forecast_combined(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return reports.preview_forecast_combined(forecast_combined(spark, data_dir), n)


def worst_air_days_per_city(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return reports.worst_air_days_per_city(air_quality_daily(spark, data_dir), k)


def alert_counts_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.alert_counts_by_city(forecast_combined(spark, data_dir))


def table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, city, column and non-null cell counts of every input table."""
    return reports.table_stats({name: read_input(spark, data_dir, name) for name in INPUT_TABLES})


def resolve_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry cities normalised and resolved to one point each."""
    return _resolve(read_input(spark, data_dir, "locations"))


def city_points_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registered point in force for each city on each day that a feed was fetched for it."""
    days = [read_input(spark, data_dir, f"{feed}_hourly").select("city", F.col("date_retrieved").alias("day")).distinct() for feed in HOURLY_FEEDS]
    found = points_as_of(read_input(spark, data_dir, "locations"), days[0].union(days[1]).union(days[2]))
    return found.withColumnRenamed("day", "date_retrieved")
