"""Declared schemas of the tables this library reads and writes.

Stored tables are always read back with these schemas, so a partition column
keeps its declared type instead of the one Spark would infer from a directory
name, and columns come back in the declared order.
"""

from __future__ import annotations

# Variables of the three hourly feeds, in catalogue order.
WEATHER_VARIABLES = ["temperature_2m", "precipitation", "windspeed_10m"]
AIR_QUALITY_VARIABLES = ["pm10", "pm2_5", "carbon_monoxide"]
FEED_VARIABLES = {
    "forecast": WEATHER_VARIABLES,
    "historical": WEATHER_VARIABLES,
    "air_quality": AIR_QUALITY_VARIABLES,
}
HOURLY_FEEDS = ["forecast", "historical", "air_quality"]
STATION_FEED = "nearest_stations"
ALL_FEEDS = HOURLY_FEEDS + [STATION_FEED]

_PROVENANCE = (
    "station_coordinates array<double>, requested_coordinates array<double>, date_retrieved date, city string"
)

WEATHER_HOURLY = (
    "time string, temperature_2m double, precipitation double, windspeed_10m double, "
    + _PROVENANCE
    + ", fetched_at timestamp_ntz"
)
AIR_QUALITY_HOURLY = "time string, pm10 double, pm2_5 double, carbon_monoxide double, " + _PROVENANCE + ", fetched_at timestamp_ntz"
STATIONS_BRONZE = (
    "id string, name string, distance double, generated_at string, name_language string, "
    "query_coordinates string, date_retrieved date, city string, fetched_at timestamp_ntz"
)
QUARANTINE = (
    "payload_id bigint, feed string, city string, run_date date, http_status int, reason string, "
    "fetched_at timestamp_ntz, body string"
)

BRONZE_SCHEMAS = {
    "forecast": WEATHER_HOURLY,
    "historical": WEATHER_HOURLY,
    "air_quality": AIR_QUALITY_HOURLY,
    "nearest_stations": STATIONS_BRONZE,
}

DAILY_WEATHER = (
    "date date, city string, geohash string, temp_min double, temp_max double, temp_avg double, "
    "total_precipitation double, avg_windspeed double, latitude double, longitude double, "
    "date_retrieved date, temp_range double"
)
AIR_QUALITY_DAILY = (
    "date date, city string, geohash string, pm10_min double, pm10_max double, pm10_avg double, "
    "pm2_5_min double, pm2_5_max double, pm2_5_avg double, co_min double, co_max double, co_avg double, "
    "latitude double, longitude double, date_retrieved date, aqi_simplified double"
)
HOURLY_PROFILE = (
    "hour int, city string, temp_min double, temp_max double, temp_avg double, "
    "precipitation_avg double, windspeed_avg double, days_count bigint"
)
FORECAST_COMBINED = (
    "date date, city string, geohash string, temp_min double, temp_max double, temp_avg double, "
    "temp_range double, total_precipitation double, avg_windspeed double, pm10_avg double, "
    "pm2_5_avg double, co_avg double, aqi_simplified double, latitude double, longitude double, "
    "date_retrieved date, health_alert string, allergy_risk string, outdoor_score bigint"
)


def column_names(ddl: str) -> list[str]:
    """Column names of a DDL schema string, in order."""
    names = []
    depth = 0
    field = ""
    for ch in ddl + ",":
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            names.append(field.strip().split(" ")[0])
            field = ""
        else:
            field += ch
    return names
