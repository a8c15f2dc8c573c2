"""Forecasts held against what came later, and stations against what a search should find."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions import aqi_simplified, local_time, null_if_nan
from aerolake.operators import rollups
from aerolake.operators.spatial import nearest_stations

# Upper ends of the bands of the official US index, in tenths of µg/m³ for pm2_5 and in µg/m³ for pm10.
INDEX_BANDS = [50, 100, 150, 200, 300, 400, 500]
PM2_5_BANDS = [120, 354, 554, 1504, 2504, 3504, 5004]
PM10_BANDS = [54, 154, 254, 354, 424, 504, 604]
CATEGORIES = [(50, "Good"), (100, "Moderate"), (150, "Unhealthy for Sensitive Groups"), (200, "Unhealthy"), (300, "Very Unhealthy")]


def official_index(average: Column, bands: list[int], parts: int) -> Column:
    """Official index of a daily average that counts in ``1 / parts`` µg/m³; whole numbers keep it exact."""
    c = F.floor(F.round(average, 6).cast("decimal(20, 6)") * parts).cast("bigint")
    index = F.lit(500)
    for k in reversed(range(len(bands))):
        low, first = (bands[k - 1] + 1, INDEX_BANDS[k - 1] + 1) if k else (0, 0)
        width, rise = bands[k] - low, INDEX_BANDS[k] - first
        index = F.when(c <= bands[k], F.floor((2 * rise * (c - low) + width) / (2 * width)) + first).otherwise(index)
    return F.when(c < 0, 0).when(c.isNotNull(), index).cast("bigint")


def official_aqi_daily(air_daily: DataFrame) -> DataFrame:
    """Official air-quality index of each daily row: the larger of its particle indexes, with pollutant and category."""
    fine, coarse = official_index(F.col("pm2_5_avg"), PM2_5_BANDS, 10), official_index(F.col("pm10_avg"), PM10_BANDS, 1)
    rows = air_daily.select("date", "city", "geohash", fine.alias("fine"), coarse.alias("coarse")).withColumn("aqi", F.greatest("fine", "coarse"))
    category = F.when(F.col("aqi") > CATEGORIES[-1][0], "Hazardous")
    for limit, name in CATEGORIES:
        category = category.when(F.col("aqi") <= limit, name)
    pollutant = F.when(F.col("fine") == F.col("aqi"), "pm2_5").when(F.col("coarse") == F.col("aqi"), "pm10")
    return rows.select("date", "city", "geohash", "aqi", pollutant.alias("main_pollutant"), category.alias("category"))


def station_coverage_gaps(cities: DataFrame, stations: DataFrame, wanted: int = 50, radius_m: float = 100_000.0) -> DataFrame:
    """Cities with fewer than ``wanted`` stations within ``radius_m``, and how many are missing."""
    near = nearest_stations(cities, stations, wanted, radius_m).groupBy("city").agg(F.count(F.lit(1)).alias("stations"), F.min("distance_m").alias("nearest_m"))
    found = cities.select("city").join(near, "city", "left").withColumn("stations", F.coalesce("stations", F.lit(0)))
    return found.where(F.col("stations") < wanted).select("city", "stations", (F.lit(wanted) - F.col("stations")).alias("missing"), "nearest_m")


def weather_agreement(forecast_hourly: DataFrame, historical_hourly: DataFrame) -> DataFrame:
    """Forecast minus observed daily weather per city, each hour counted once from its latest fetch."""

    def daily(hourly: DataFrame, name: str) -> DataFrame:
        t, at = null_if_nan("temperature_2m"), local_time("time")
        rows = rollups.latest_fetch_rows(hourly).groupBy("city", F.to_date(at).alias("date"))
        return rows.agg(
            F.struct(F.min(t).alias("temp_min"), F.max(t).alias("temp_max"), F.avg(t).alias("temp_avg"), F.sum(null_if_nan("precipitation")).alias("precipitation"),
                     F.count_distinct(F.when(t.isNotNull(), at)).alias("hours")).alias(name)
        )

    both = daily(forecast_hourly, "f").join(daily(historical_hourly, "o"), ["city", "date"])
    measures = ("temp_min", "temp_max", "temp_avg", "precipitation")
    return both.select("city", "date", *[F.round(F.col(f"f.{m}") - F.col(f"o.{m}"), 6).alias(f"{m}_diff") for m in measures], F.col("o.hours").alias("observed_hours"))


def alert_lead_times(forecast_hourly: DataFrame, air_quality_hourly: DataFrame) -> DataFrame:
    """For each day with a health alert: the first run that forecast it, and whether the last run withdrew it.

    A run is a retrieval day; its days are scored from its own rows alone.
    """
    # Scoring goes by city, so a run's rows get a city name of their own.
    per_run = lambda hourly: hourly.withColumn("city", F.concat(F.date_format("date_retrieved", "yyyy-MM-dd"), "city"))
    rounded = lambda df, *columns: df.withColumns({c: F.round(c, 6) for c in columns})
    weather = rounded(rollups.daily_weather(per_run(forecast_hourly)), "temp_avg", "avg_windspeed")
    air = rounded(rollups.air_quality_daily(per_run(air_quality_hourly)), "pm10_avg", "pm2_5_avg", "co_avg").withColumn("aqi_simplified", aqi_simplified("pm2_5_avg"))
    scored = rollups.forecast_combined(weather, air).select("date", F.substr("city", F.lit(11)).alias("city"), F.to_date(F.left("city", F.lit(10))).alias("run"), "health_alert")
    runs = scored.groupBy("city", "date", "run").agg(F.max(F.col("health_alert").isin("HIGH_ALERT", "MODERATE_ALERT")).alias("alerts"))
    days = runs.groupBy("city", "date").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if("alerts").alias("alert_runs"),
        F.min(F.when(F.col("alerts"), F.col("run"))).alias("first_alert_run"),
        (~F.max_by("alerts", "run")).alias("withdrawn"),
    )
    return days.where(F.col("alert_runs") > 0).select("city", "date", "runs", "alert_runs", "first_alert_run", F.datediff("date", "first_alert_run").alias("lead_days"), "withdrawn")
