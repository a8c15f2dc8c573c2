"""One table with observed weather, forecast weather and air quality side by side, an hour a row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions import local_time, normalise_city, null_if_nan
from aerolake.schemas import HOURLY_FEEDS, column_names
from aerolake.session import new_store
from aerolake.sinks.tables import overwrite_partitions
from aerolake.sources.tables import read_input, read_table

MEASUREMENTS = {
    "historical": {"temperature": "temperature_2m", "precipitation": "precipitation", "windspeed": "windspeed_10m"},
    "forecast": {
        "forecast_temperature": "temperature_2m",
        "forecast_precipitation": "precipitation",
        "forecast_windspeed": "windspeed_10m",
    },
    "air_quality": {"pm10": "pm10", "pm2_5": "pm2_5", "carbon_monoxide": "carbon_monoxide"},
}
NAMES = [name for names in MEASUREMENTS.values() for name in names]
HOURLY_CITY_PANEL = "city string, time timestamp_ntz, " + ", ".join(f"{name} double" for name in NAMES)

HOURLY_CITY_PANEL_SQL = r"""
WITH landed AS (
  SELECT city, time, fetched_at, temperature_2m AS temperature, precipitation, windspeed_10m AS windspeed
  FROM historical_hourly
  UNION ALL BY NAME
  SELECT city, time, fetched_at, temperature_2m AS forecast_temperature, precipitation AS forecast_precipitation,
         windspeed_10m AS forecast_windspeed
  FROM forecast_hourly
  UNION ALL BY NAME
  SELECT city, time, fetched_at, pm10, pm2_5, carbon_monoxide FROM air_quality_hourly
), keyed AS (
  SELECT * REPLACE (regexp_replace(regexp_replace(lower(city), '^\s+|\s+$', '', 'g'), '\s+', '_', 'g') AS city,
                    CAST(time AS TIMESTAMP) AS time)
  FROM landed
), newest AS (
  SELECT city, time, name, value
  FROM keyed UNPIVOT INCLUDE NULLS (value FOR name IN (* EXCLUDE (city, time, fetched_at)))
  QUALIFY row_number() OVER (PARTITION BY city, time, name ORDER BY value IS NULL, fetched_at DESC, value DESC) = 1
)
SELECT city, time, max(value) FILTER (name = 'temperature'), max(value) FILTER (name = 'precipitation'),
       max(value) FILTER (name = 'windspeed'), max(value) FILTER (name = 'forecast_temperature'),
       max(value) FILTER (name = 'forecast_precipitation'), max(value) FILTER (name = 'forecast_windspeed'),
       max(value) FILTER (name = 'pm10'), max(value) FILTER (name = 'pm2_5'), max(value) FILTER (name = 'carbon_monoxide')
FROM newest
GROUP BY city, time
"""


def hourly_panel(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per city and hour found in any of the hourly ``feeds``, with the newest value of each measurement.

    A newer fetch without a value doesn't hide an older one. All feeds are combined in one
    aggregation, so overlapping fetches are reduced before the only shuffle.
    """
    landed = [
        df.select(
            normalise_city("city").alias("city"),
            local_time("time").alias("time"),
            "fetched_at",
            *[null_if_nan(source).alias(name) for name, source in MEASUREMENTS[feed].items()],
        )
        for feed, df in feeds.items()
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), landed)
    newest = [F.max(F.when(F.col(name).isNotNull(), F.struct("fetched_at", name))).getField(name).alias(name) for name in NAMES]
    return rows.groupBy("city", "time").agg(*newest)


def hourly_city_panel(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Store the panel of all cities partitioned by city, so that one city is read without the others."""
    path = f"{store or new_store(spark, 'panel')}/hourly_city_panel"
    panel = hourly_panel({feed: read_input(spark, data_dir, f"{feed}_hourly") for feed in HOURLY_FEEDS})
    overwrite_partitions(panel.select(*column_names(HOURLY_CITY_PANEL)), path, ["city"])
    return read_table(spark, path, HOURLY_CITY_PANEL)
