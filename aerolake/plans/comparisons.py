"""Jobs that compare forecasts, observations and station coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import comparisons
from aerolake.operators.locations import resolved_points
from aerolake.plans.daily import air_quality_daily
from aerolake.sources.tables import read_input


def official_aqi_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The official US air-quality index of every city, cell and day."""
    return comparisons.official_aqi_daily(air_quality_daily(spark, data_dir))


def station_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities with fewer stations nearby than a station search may return."""
    return comparisons.station_coverage_gaps(resolved_points(read_input(spark, data_dir, "locations")), read_input(spark, data_dir, "weather_stations"))


def daily_weather_by_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the daily forecast of each city was from what was observed."""
    return comparisons.weather_agreement(read_input(spark, data_dir, "forecast_hourly"), read_input(spark, data_dir, "historical_hourly"))


def alert_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How early each health alert was forecast, and whether it was withdrawn."""
    return comparisons.alert_lead_times(read_input(spark, data_dir, "forecast_hourly"), read_input(spark, data_dir, "air_quality_hourly"))


DAILY_WEATHER_BY_SOURCE_AGREEMENT_SQL = """
WITH f AS (SELECT DISTINCT * FROM (SELECT *, time::TIMESTAMP AS instant FROM forecast_hourly) QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY city, instant)),
     o AS (SELECT DISTINCT * FROM (SELECT *, time::TIMESTAMP AS instant FROM historical_hourly) QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY city, instant)),
     fd AS (SELECT city, instant::DATE AS date, min(temperature_2m) AS lo, max(temperature_2m) AS hi, avg(temperature_2m) AS mean, sum(precipitation) AS rain FROM f GROUP BY ALL),
     od AS (SELECT city, instant::DATE AS date, min(temperature_2m) AS lo, max(temperature_2m) AS hi, avg(temperature_2m) AS mean, sum(precipitation) AS rain,
                   count(DISTINCT instant) FILTER (temperature_2m IS NOT NULL) AS hours FROM o GROUP BY ALL)
SELECT city, date, round(fd.lo - od.lo, 6) AS temp_min_diff, round(fd.hi - od.hi, 6) AS temp_max_diff, round(fd.mean - od.mean, 6) AS temp_avg_diff,
       round(fd.rain - od.rain, 6) AS precipitation_diff, hours AS observed_hours
FROM fd JOIN od USING (city, date)
"""
