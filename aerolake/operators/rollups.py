"""Silver roll-ups of the hourly feeds and the scored gold join.

Each roll-up is one ``groupBy`` over all cities: Spark computes partial
aggregates before the shuffle, so a city holding a large share of the rows is
combined map-side and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.geo import with_geohash
from aerolake.functions import (
    aqi_simplified,
    allergy_risk,
    health_alert,
    local_time,
    null_if_nan,
    outdoor_score,
)
from aerolake.schemas import AIR_QUALITY_DAILY, DAILY_WEATHER, FORECAST_COMBINED, HOURLY_PROFILE, column_names

GEOHASH_PRECISION = 7


def filter_cities(df: DataFrame, cities: Iterable[str] | str | None = None) -> DataFrame:
    """Keep rows whose ``city`` is exactly one of ``cities``; ``None`` or ``""`` keeps all, an empty list none."""
    if cities is None or cities == "":
        return df
    cities = [cities] if isinstance(cities, str) else [c for c in cities if c]
    return df.where(F.col("city").isin(cities) if cities else F.lit(False))


def _with_cell(df: DataFrame) -> DataFrame:
    """Add the calendar date, station coordinates and their geohash cell."""
    lat = F.col("station_coordinates")[0]
    lon = F.col("station_coordinates")[1]
    df = df.withColumn("date", F.to_date(local_time("time"))).withColumn("latitude", lat).withColumn("longitude", lon)
    return with_geohash(df, "latitude", "longitude", "geohash", GEOHASH_PRECISION)


def daily_weather(hourly: DataFrame, cities: Iterable[str] | str | None = None) -> DataFrame:
    """Daily weather per (date, city, geohash cell) from hourly weather rows.

    Every row counts, so overlapping fetches of one hour all contribute and a
    day's rain sums every row. Rain is 0 for a day without any rain value;
    temperatures and wind stay NULL.
    """
    df = _with_cell(filter_cities(hourly, cities))
    t = null_if_nan("temperature_2m")
    out = df.groupBy("date", "city", "geohash").agg(
        F.min(t).alias("temp_min"),
        F.max(t).alias("temp_max"),
        F.avg(t).alias("temp_avg"),
        F.coalesce(F.sum(null_if_nan("precipitation")), F.lit(0.0)).alias("total_precipitation"),
        F.avg(null_if_nan("windspeed_10m")).alias("avg_windspeed"),
        F.min("latitude").alias("latitude"),
        F.min("longitude").alias("longitude"),
        F.min("date_retrieved").alias("date_retrieved"),
    )
    out = out.withColumn("temp_range", F.col("temp_max") - F.col("temp_min"))
    return out.select(*column_names(DAILY_WEATHER))


def air_quality_daily(hourly: DataFrame, cities: Iterable[str] | str | None = None) -> DataFrame:
    """Daily pollutant statistics per (date, city, geohash cell) plus the simplified AQI."""
    df = _with_cell(filter_cities(hourly, cities))
    aggs = []
    for src, prefix in (("pm10", "pm10"), ("pm2_5", "pm2_5"), ("carbon_monoxide", "co")):
        v = null_if_nan(src)
        aggs += [F.min(v).alias(f"{prefix}_min"), F.max(v).alias(f"{prefix}_max"), F.avg(v).alias(f"{prefix}_avg")]
    aggs += [
        F.min("latitude").alias("latitude"),
        F.min("longitude").alias("longitude"),
        F.min("date_retrieved").alias("date_retrieved"),
    ]
    out = df.groupBy("date", "city", "geohash").agg(*aggs)
    out = out.withColumn("aqi_simplified", aqi_simplified("pm2_5_avg"))
    return out.select(*column_names(AIR_QUALITY_DAILY))


def hourly_profile(hourly: DataFrame, cities: Iterable[str] | str | None = None, days: Column | None = None) -> DataFrame:
    """Hour-of-day weather profile per city, over every day on record (no cell grouping).

    ``days`` counts the distinct values of ``date`` in another way, as streams can't count distinct values.
    """
    ts = local_time("time")
    df = filter_cities(hourly, cities).select(
        F.hour(ts).alias("hour"),
        F.to_date(ts).alias("date"),
        "city",
        null_if_nan("temperature_2m").alias("t"),
        null_if_nan("precipitation").alias("p"),
        null_if_nan("windspeed_10m").alias("w"),
    )
    out = df.groupBy("hour", "city").agg(
        F.min("t").alias("temp_min"),
        F.max("t").alias("temp_max"),
        F.avg("t").alias("temp_avg"),
        F.avg("p").alias("precipitation_avg"),
        F.avg("w").alias("windspeed_avg"),
        (F.count_distinct("date") if days is None else days).alias("days_count"),
    )
    return out.select(*column_names(HOURLY_PROFILE))


def latest_fetch_rows(hourly: DataFrame) -> DataFrame:
    """Keep, per (city, hour instant), only the rows of the latest fetch, copies counted once.

    Both windows share one shuffle on (city, instant); a window group holds at
    most the handful of fetches that overlap one hour, however large a city is.
    """
    df = hourly.withColumn("_instant", local_time("time"))
    by_instant = Window.partitionBy("city", "_instant").orderBy(F.col("fetched_at").desc())
    copies = Window.partitionBy("city", "_instant", "time").orderBy(F.col("fetched_at").desc())
    latest = (
        df.withColumn("_fetch_rank", F.dense_rank().over(by_instant))
        .withColumn("_copy", F.row_number().over(copies))
        .where((F.col("_fetch_rank") == 1) & (F.col("_copy") == 1))
    )
    return latest.drop("_instant", "_fetch_rank", "_copy")


def weather_summary_latest(hourly: DataFrame, cities: Iterable[str] | str | None = None) -> DataFrame:
    """Daily past-weather summary counting each hour once, from its latest fetch."""
    return daily_weather(latest_fetch_rows(filter_cities(hourly, cities)), None)


def forecast_combined(weather_daily: DataFrame, air_daily: DataFrame) -> DataFrame:
    """Inner join of daily weather and air quality on (date, city), scored.

    The join ignores the geohash cell: a city-day with several cells on either
    side yields every pairing, as the key of the stored gold table is (date, city).
    """
    w = weather_daily.select(
        "date", "city", "geohash", "temp_min", "temp_max", "temp_avg", "temp_range",
        "total_precipitation", "avg_windspeed", "latitude", "longitude", "date_retrieved",
    )
    a = air_daily.select("date", "city", "pm10_avg", "pm2_5_avg", "co_avg", "aqi_simplified")
    j = w.join(a, ["date", "city"], "inner")
    scored = j.select(
        "*",
        health_alert("aqi_simplified", "temp_avg").alias("health_alert"),
        allergy_risk("pm10_avg", "pm2_5_avg", "avg_windspeed").alias("allergy_risk"),
        outdoor_score("aqi_simplified", "temp_avg", "total_precipitation", "avg_windspeed").alias("outdoor_score"),
    )
    return scored.select(*column_names(FORECAST_COMBINED))


def forecast_combined_from_hourly(
    forecast_hourly: DataFrame, air_quality_hourly: DataFrame, cities: Iterable[str] | str | None = None
) -> DataFrame:
    """Gold rows straight from the two hourly forecast feeds."""
    return forecast_combined(daily_weather(forecast_hourly, cities), air_quality_daily(air_quality_hourly, cities))


