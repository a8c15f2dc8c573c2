"""DuckDB statements of several analytics jobs, stated independently of their Spark plans."""

from aerolake.plans.daily_sql import WEATHER_SUMMARY_SQL

_INSTANT = "CAST(time AS TIMESTAMP)"

FORECAST_VERIFICATION_SQL = f"""
    WITH o AS (SELECT city, {_INSTANT} AS instant, avg(temperature_2m) AS observed
               FROM historical_hourly WHERE temperature_2m IS NOT NULL GROUP BY 1, 2),
    p AS (SELECT f.city, CAST(date_diff('day', f.date_retrieved, CAST({_INSTANT} AS DATE)) AS INTEGER) AS lead,
                 f.temperature_2m - o.observed AS e
          FROM forecast_hourly f JOIN o ON f.city = o.city AND {_INSTANT} = o.instant
          WHERE f.temperature_2m IS NOT NULL)
    SELECT city, lead, count(*) AS pairs, avg(e) AS bias, avg(abs(e)) AS mae, max(abs(e)) AS max_abs_error
    FROM p GROUP BY 1, 2"""

EXCEEDANCE_HOURS_SQL = f"""
    WITH l AS (SELECT city, {_INSTANT} AS instant, avg(pm2_5) AS level FROM air_quality_hourly GROUP BY 1, 2)
    SELECT city, CAST(instant AS DATE) AS date, count(level) AS hours,
           count(*) FILTER (WHERE level > 15) AS exceeding, max(level) AS peak
    FROM l GROUP BY 1, 2"""

DEGREE_DAYS_MONTHLY_SQL = f"""
    SELECT city, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS days,
           sum(greatest(0.0, 18.0 - temp_avg)) AS heating, sum(greatest(0.0, temp_avg - 18.0)) AS cooling
    FROM ({WEATHER_SUMMARY_SQL}) s WHERE temp_avg IS NOT NULL GROUP BY 1, 2"""

ROLLING_7DAY_WEATHER_SQL = f"""
    SELECT date, city, geohash,
           count(*) OVER w AS days, avg(temp_avg) OVER w AS temp_avg_7d, sum(total_precipitation) OVER w AS precipitation_7d
    FROM ({WEATHER_SUMMARY_SQL}) s
    WINDOW w AS (PARTITION BY city, geohash ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

REGIONAL_DAILY_WEATHER_SQL = f"""
    SELECT date, substr(geohash, 1, 4) AS region, count(DISTINCT city) AS cities, min(temp_min) AS temp_min,
           max(temp_max) AS temp_max, avg(temp_avg) AS temp_avg, avg(total_precipitation) AS precipitation_avg
    FROM ({WEATHER_SUMMARY_SQL}) s GROUP BY 1, 2"""

SNAPSHOT_OVERLAP_DEPTH_SQL = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, city, CAST(instant AS DATE) AS date, max(f) AS max_fetches, min(f) AS min_fetches,
           sum(n) AS rows
    FROM (SELECT city, {_INSTANT} AS instant, count(DISTINCT fetched_at) AS f, count(*) AS n
          FROM {feed}_hourly GROUP BY 1, 2) h GROUP BY 1, 2, 3"""
    for feed in ("historical", "forecast", "air_quality")
)

HEAT_WAVE_SPELLS_SQL = f"""
    WITH h AS (SELECT city, geohash, date, temp_max,
                      date - CAST(row_number() OVER (PARTITION BY city, geohash ORDER BY date) AS INTEGER) AS grp
               FROM ({WEATHER_SUMMARY_SQL}) s WHERE temp_max > 30)
    SELECT city, geohash, min(date) AS start_date, max(date) AS end_date, count(*) AS days, max(temp_max) AS peak_temp_max
    FROM h GROUP BY city, geohash, grp HAVING count(*) >= 3"""
