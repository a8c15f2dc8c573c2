"""DuckDB SQL stating what the roll-up, gold and report jobs return.

Each constant reads the input tables registered as views under their own names
and is an independent statement of the job's result, used to test the Spark plans.
"""

from __future__ import annotations

from aerolake.functions.geo import geohash_sql

_GEOHASH = geohash_sql("latitude", "longitude", 7)


def _cells(table: str, measures: str) -> str:
    return f"""
    SELECT CAST(CAST(time AS TIMESTAMP) AS DATE) AS date, city, {measures},
           station_coordinates[1] AS latitude, station_coordinates[2] AS longitude,
           date_retrieved, {_GEOHASH.replace('latitude', 'station_coordinates[1]').replace('longitude', 'station_coordinates[2]')} AS geohash
    FROM {table}"""


def _daily_weather(table: str) -> str:
    return f"""
    SELECT date, city, geohash, min(temperature_2m) AS temp_min, max(temperature_2m) AS temp_max,
           avg(temperature_2m) AS temp_avg, coalesce(sum(precipitation), 0.0) AS total_precipitation,
           avg(windspeed_10m) AS avg_windspeed, min(latitude) AS latitude, min(longitude) AS longitude,
           min(date_retrieved) AS date_retrieved, max(temperature_2m) - min(temperature_2m) AS temp_range
    FROM ({_cells(table, 'temperature_2m, precipitation, windspeed_10m')}) h
    GROUP BY date, city, geohash"""


WEATHER_SUMMARY_SQL = _daily_weather("historical_hourly")
WEATHER_FORECAST_DAILY_SQL = _daily_weather("forecast_hourly")

AIR_QUALITY_DAILY_SQL = f"""
    SELECT date, city, geohash,
           min(pm10) AS pm10_min, max(pm10) AS pm10_max, avg(pm10) AS pm10_avg,
           min(pm2_5) AS pm2_5_min, max(pm2_5) AS pm2_5_max, avg(pm2_5) AS pm2_5_avg,
           min(carbon_monoxide) AS co_min, max(carbon_monoxide) AS co_max, avg(carbon_monoxide) AS co_avg,
           min(latitude) AS latitude, min(longitude) AS longitude, min(date_retrieved) AS date_retrieved,
           CASE WHEN avg(pm2_5) IS NULL THEN NULL ELSE least(100.0, avg(pm2_5) / 25.0 * 100.0) END AS aqi_simplified
    FROM ({_cells('air_quality_hourly', 'pm10, pm2_5, carbon_monoxide')}) h
    GROUP BY date, city, geohash"""

HOURLY_PROFILE_SQL = """
    SELECT CAST(hour(CAST(time AS TIMESTAMP)) AS INTEGER) AS hour, city,
           min(temperature_2m) AS temp_min, max(temperature_2m) AS temp_max, avg(temperature_2m) AS temp_avg,
           avg(precipitation) AS precipitation_avg, avg(windspeed_10m) AS windspeed_avg,
           CAST(count(DISTINCT CAST(CAST(time AS TIMESTAMP) AS DATE)) AS BIGINT) AS days_count
    FROM historical_hourly
    GROUP BY 1, 2"""

WEATHER_SUMMARY_LATEST_SQL = WEATHER_SUMMARY_SQL.replace(
    "FROM historical_hourly",
    """FROM (SELECT DISTINCT h.* FROM historical_hourly h
          JOIN (SELECT city, CAST(time AS TIMESTAMP) AS instant, max(fetched_at) AS latest
                FROM historical_hourly GROUP BY 1, 2) m
            ON h.city = m.city AND CAST(h.time AS TIMESTAMP) = m.instant AND h.fetched_at = m.latest)""",
)

FORECAST_COMBINED_SQL = f"""
    WITH w AS ({WEATHER_FORECAST_DAILY_SQL}), a AS ({AIR_QUALITY_DAILY_SQL}),
    j AS (
      SELECT w.date, w.city, w.geohash, w.temp_min, w.temp_max, w.temp_avg, w.temp_range,
             w.total_precipitation, w.avg_windspeed, a.pm10_avg, a.pm2_5_avg, a.co_avg, a.aqi_simplified,
             w.latitude, w.longitude, w.date_retrieved
      FROM w JOIN a ON w.date = a.date AND w.city = a.city)
    SELECT *,
      CASE WHEN aqi_simplified >= 75 THEN 'HIGH_ALERT'
           WHEN aqi_simplified >= 50 AND (temp_avg > 30 OR temp_avg < 10) THEN 'MODERATE_ALERT'
           WHEN aqi_simplified >= 50 OR temp_avg > 35 OR temp_avg < 5 THEN 'LOW_ALERT'
           ELSE 'GOOD' END AS health_alert,
      CASE WHEN pm10_avg > 50 AND avg_windspeed > 20 THEN 'HIGH'
           WHEN pm2_5_avg > 15 OR (pm10_avg > 30 AND avg_windspeed > 10) THEN 'MODERATE'
           ELSE 'LOW' END AS allergy_risk,
      CASE WHEN aqi_simplified IS NULL THEN NULL ELSE CAST(greatest(0, least(100, floor(
          100.0 - aqi_simplified * 0.5
          - (CASE WHEN temp_avg > 30 THEN (temp_avg - 30.0) * 2.0 ELSE 0.0 END)
          - (CASE WHEN temp_avg < 15 THEN (15.0 - temp_avg) * 1.5 ELSE 0.0 END)
          - (CASE WHEN total_precipitation > 0 THEN least(20.0, total_precipitation * 10.0) ELSE 0.0 END)
          - (CASE WHEN avg_windspeed > 30 THEN avg_windspeed - 30.0 ELSE 0.0 END)))) AS BIGINT) END AS outdoor_score
    FROM j"""

_GOLD = f"({FORECAST_COMBINED_SQL}) g"

ALERT_DAYS_SQL = f"""
    SELECT date, city, temp_avg, aqi_simplified, health_alert FROM {_GOLD}
    WHERE health_alert IN ('HIGH_ALERT', 'MODERATE_ALERT')"""

ALLERGY_DAYS_SQL = f"""
    SELECT date, city, allergy_risk, pm10_avg, pm2_5_avg, avg_windspeed FROM {_GOLD}
    WHERE allergy_risk IN ('HIGH', 'MODERATE')"""

HOUR_RANGE_PROFILE_SQL = f"""
    SELECT hour, city, temp_min, temp_max, temp_avg, days_count FROM ({HOURLY_PROFILE_SQL}) p
    WHERE city = 'valmora' AND hour BETWEEN 6 AND 12"""

CITY_COMPARISON_SQL = f"""
    SELECT city, round_even(avg(temp_avg), 2) AS avg_temp, round_even(avg(aqi_simplified), 2) AS avg_aqi,
           round_even(avg(outdoor_score), 2) AS avg_outdoor_score,
           round_even(coalesce(sum(total_precipitation), 0.0), 2) AS total_precip
    FROM {_GOLD} GROUP BY city"""

CATEGORY_COUNTS_SQL = f"""
    SELECT 'health_alert' AS measure, health_alert AS level, count(*) AS rows FROM {_GOLD}
    WHERE health_alert IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'allergy_risk', allergy_risk, count(*) FROM {_GOLD} WHERE allergy_risk IS NOT NULL GROUP BY 2"""


def _describe(col: str) -> str:
    v = f"CAST({col} AS DOUBLE)"
    return f"""
    SELECT '{col}' AS measure, count({v}) AS count, avg({v}) AS mean, stddev_samp({v}) AS std,
           min({v}) AS min, quantile_cont({v}, 0.25) AS p25, quantile_cont({v}, 0.5) AS p50,
           quantile_cont({v}, 0.75) AS p75, max({v}) AS max
    FROM {_GOLD}"""


DESCRIBE_SCORES_SQL = _describe("aqi_simplified") + " UNION ALL " + _describe("outdoor_score")

BEST_OUTDOOR_DAYS_SQL = f"""
    SELECT date, city, outdoor_score, temp_avg, aqi_simplified, total_precipitation, health_alert
    FROM {_GOLD} WHERE outdoor_score IS NOT NULL
    ORDER BY outdoor_score DESC, date NULLS FIRST, city NULLS FIRST, temp_avg NULLS FIRST,
             aqi_simplified NULLS FIRST, total_precipitation NULLS FIRST, health_alert NULLS FIRST
    LIMIT 5"""

PREVIEW_FORECAST_COMBINED_SQL = f"""
    SELECT date, city, geohash, temp_avg, aqi_simplified, health_alert, outdoor_score FROM {_GOLD}
    ORDER BY date NULLS FIRST, city NULLS FIRST, geohash NULLS FIRST, temp_avg NULLS FIRST,
             aqi_simplified NULLS FIRST, health_alert NULLS FIRST, outdoor_score NULLS FIRST
    LIMIT 10"""

WORST_AIR_DAYS_PER_CITY_SQL = f"""
    SELECT city, CAST(rank AS INTEGER) AS rank, date, geohash, aqi_simplified, pm2_5_avg FROM (
      SELECT *, row_number() OVER (PARTITION BY city ORDER BY aqi_simplified DESC, date, geohash) AS rank
      FROM ({AIR_QUALITY_DAILY_SQL}) a WHERE aqi_simplified IS NOT NULL) r
    WHERE rank <= 3"""

ALERT_COUNTS_BY_CITY_SQL = f"""
    SELECT city, count(*) FILTER (WHERE health_alert = 'GOOD') AS good,
           count(*) FILTER (WHERE health_alert = 'LOW_ALERT') AS low_alert,
           count(*) FILTER (WHERE health_alert = 'MODERATE_ALERT') AS moderate_alert,
           count(*) FILTER (WHERE health_alert = 'HIGH_ALERT') AS high_alert, count(*) AS rows
    FROM {_GOLD} GROUP BY city"""

RESOLVE_LOCATIONS_SQL = """
    WITH n AS (
      SELECT regexp_replace(regexp_replace(lower(city), '^\\s+|\\s+$', '', 'g'), '\\s+', '_', 'g') AS city,
             point_id, latitude, longitude FROM locations),
    c AS (SELECT city, count(*) AS registrations,
                 min(point_id) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS point_id
          FROM n GROUP BY city)
    SELECT c.city, c.point_id, n.latitude, n.longitude, c.registrations, c.point_id IS NOT NULL AS resolved
    FROM c LEFT JOIN n ON n.point_id = c.point_id"""
