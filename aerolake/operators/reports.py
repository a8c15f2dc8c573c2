"""Reports over the scored gold table and over the hourly profile.

Most are single-pass aggregations, filters or top-k plans over the gold rows. None
collects rows to the Spark driver; exact quantiles bring counts of buckets there.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions import ALERT_LEVELS, aqi_simplified, normalise_city
from aerolake.operators import rollups


def alert_days(gold: DataFrame) -> DataFrame:
    """Scored days with a high or moderate health alert; repeated rows stay repeated."""
    return gold.where(F.col("health_alert").isin("HIGH_ALERT", "MODERATE_ALERT")).select(
        "date", "city", "temp_avg", "aqi_simplified", "health_alert"
    )


def allergy_days(gold: DataFrame) -> DataFrame:
    """Scored days with a high or moderate allergy risk, with the values behind it."""
    return gold.where(F.col("allergy_risk").isin("HIGH", "MODERATE")).select(
        "date", "city", "allergy_risk", "pm10_avg", "pm2_5_avg", "avg_windspeed"
    )


def hour_range_profile(profile: DataFrame, city: str = "valmora", lo: int = 6, hi: int = 12) -> DataFrame:
    """One city's hour-of-day profile for hours ``lo..hi`` inclusive."""
    return profile.where((F.col("city") == city) & F.col("hour").between(lo, hi)).select(
        "hour", "city", "temp_min", "temp_max", "temp_avg", "days_count"
    )


def city_comparison(gold: DataFrame) -> DataFrame:
    """Per city: mean daily temperature, AQI and outdoor score, total rain; 2 decimals, ties to even."""
    return gold.groupBy("city").agg(
        F.bround(F.avg("temp_avg"), 2).alias("avg_temp"),
        F.bround(F.avg("aqi_simplified"), 2).alias("avg_aqi"),
        F.bround(F.avg("outdoor_score"), 2).alias("avg_outdoor_score"),
        F.bround(F.coalesce(F.sum("total_precipitation"), F.lit(0.0)), 2).alias("total_precip"),
    )


def category_counts(gold: DataFrame) -> DataFrame:
    """Rows per health-alert level and per allergy-risk level, in one shuffle."""
    pairs = gold.select(
        F.inline(
            F.array(
                F.struct(F.lit("health_alert").alias("measure"), F.col("health_alert").alias("level")),
                F.struct(F.lit("allergy_risk").alias("measure"), F.col("allergy_risk").alias("level")),
            )
        )
    )
    return pairs.where(F.col("level").isNotNull()).groupBy("measure", "level").agg(F.count(F.lit(1)).alias("rows"))


def exact_quantiles(values: DataFrame, fractions: Sequence[float], buckets: int = 1_000) -> dict[str, list[float]]:
    """Interpolated quantiles of each ``measure`` in ``values`` (measure, value), at position ``q * (n - 1)``.

    The rows at these positions are found by counting. A range that holds one is cut into buckets, their counts
    tell in which it lies, and that bucket's least and greatest value are the next range, until
    both are the same. No task or buffer holds more than the counts. Values are finite; null ones are left out.
    """
    values = values.where(F.col("value").isNotNull()).select("measure", F.col("value").cast("double").alias("value")).checkpoint()
    whole = {r.measure: r for r in values.groupBy("measure").agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).collect()}
    positions = {m: [q * (r.n - 1) for q in fractions] for m, r in whole.items()}
    # Range of each wanted row, and how many rows come before the range.
    ranges = {(m, row): (r.low, r.high, 0) for m, r in whole.items() for p in positions[m] for row in (math.floor(p), math.ceil(p))}
    while wide := sorted({(m, low, high) for (m, _), (low, high, _) in ranges.items() if low < high}):
        asked = F.broadcast(values.sparkSession.createDataFrame(wide, "measure string, low double, high double"))  # two a fraction at most
        inside = values.join(asked, "measure").where(F.col("value").between(F.col("low"), F.col("high")))
        bucket = F.floor((F.col("value") / 2 - F.col("low") / 2) / (F.col("high") / 2 - F.col("low") / 2) * buckets)
        counted = inside.groupBy("measure", "low", "high", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("first"), F.max("value").alias("last"))
        parts = defaultdict(list)
        for r in counted.orderBy("bucket").collect():
            parts[r.measure, r.low, r.high].append(r)
        for (m, row), (low, high, before) in list(ranges.items()):
            for part in parts.get((m, low, high), []):
                if row < before + part.n:
                    ranges[m, row] = (part.first, part.last, before)
                    break
                before += part.n
    at = lambda m, row: ranges[m, row][0]
    return {m: [at(m, math.floor(p)) + (p - math.floor(p)) * (at(m, math.ceil(p)) - at(m, math.floor(p))) for p in own] for m, own in positions.items()}


def describe_scores(gold: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of AQI and outdoor score."""
    measures = ("aqi_simplified", "outdoor_score")
    each = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    values = gold.select(F.inline(each)).checkpoint()
    quartiles = exact_quantiles(values, (0.25, 0.5, 0.75))
    known = values.sparkSession.createDataFrame([(m, *quartiles.get(m, [None] * 3)) for m in measures], "measure string, p25 double, p50 double, p75 double")
    stats = values.groupBy("measure").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max")
    )
    return known.join(stats, "measure", "left").select("measure", F.coalesce("count", F.lit(0)).alias("count"), "mean", "std", "min", "p25", "p50", "p75", "max")


def best_outdoor_days(gold: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` scored days with the highest outdoor score, ties broken by the listed columns."""
    cols = ["date", "city", "outdoor_score", "temp_avg", "aqi_simplified", "total_precipitation", "health_alert"]
    return (
        gold.where(F.col("outdoor_score").isNotNull())
        .orderBy(
            F.col("outdoor_score").desc(),
            *[F.col(c).asc_nulls_first() for c in ("date", "city", "temp_avg", "aqi_simplified", "total_precipitation", "health_alert")],
        )
        .limit(k)
        .select(*cols)
    )


def preview_forecast_combined(gold: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` gold rows in a stable order, for inspection."""
    cols = ["date", "city", "geohash", "temp_avg", "aqi_simplified", "health_alert", "outdoor_score"]
    return gold.select(*cols).orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)


def worst_air_days_per_city(air_daily: DataFrame, k: int = 3) -> DataFrame:
    """Per city, the ``k`` days with the highest simplified AQI.

    A city's window holds its daily rows only (days times cells), which the
    fixed time span of the feeds bounds.
    """
    w = Window.partitionBy("city").orderBy(F.col("aqi_simplified").desc(), F.col("date").asc(), F.col("geohash").asc())
    ranked = air_daily.where(F.col("aqi_simplified").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "city", "rank", "date", "geohash", "aqi_simplified", "pm2_5_avg"
    )


def alert_counts_by_city(gold: DataFrame) -> DataFrame:
    """Health-alert levels pivoted into columns, counted per city."""
    out = gold.groupBy("city").agg(
        *[F.count_if(F.col("health_alert") == lvl).alias(lvl.lower()) for lvl in ALERT_LEVELS],
        F.count(F.lit(1)).alias("rows"),
    )
    return out.select("city", "good", "low_alert", "moderate_alert", "high_alert", "rows")


def table_stats(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct cities (NULL without a city column), columns, non-null cells.

    Each table is scanned once; the per-table rows are unioned.
    """
    parts = []
    for name, df in tables.items():
        non_null = None
        for c in df.columns:
            term = F.count(F.col(c))
            non_null = term if non_null is None else non_null + term
        cities = F.count_distinct(F.col("city")) if "city" in df.columns else F.lit(None).cast("bigint")
        parts.append(
            df.agg(
                F.lit(name).alias("table"),
                F.count(F.lit(1)).alias("rows"),
                cities.alias("cities"),
                F.lit(len(df.columns)).alias("columns"),
                (non_null if non_null is not None else F.lit(0)).cast("bigint").alias("non_null_cells"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def newest_fetch(hourly: DataFrame) -> DataFrame:
    """Rows of each city's newest fetch, copies counted once, with normalised city names."""
    rows = hourly.withColumn("city", normalise_city("city"))
    newest = rows.groupBy("city").agg(F.max("fetched_at").alias("fetched_at"))
    return rows.join(newest, ["city", "fetched_at"]).select(*hourly.columns).distinct()


def city_bulletins(forecast_hourly: DataFrame, air_quality_hourly: DataFrame) -> DataFrame:
    """The scored forecast of each city's newest fetches, one row per city.

    Averages and rain are rounded before scoring, so that the order of summation cannot move a
    day over a threshold.
    """
    forecast, air = newest_fetch(forecast_hourly), newest_fetch(air_quality_hourly)
    weather = rollups.daily_weather(forecast)
    air_daily = rollups.air_quality_daily(air)
    weather = weather.withColumns({c: F.round(c, 6) for c in ("temp_avg", "total_precipitation", "avg_windspeed")})
    air_daily = air_daily.withColumns({c: F.round(c, 6) for c in ("pm10_avg", "pm2_5_avg", "co_avg")})
    scored = rollups.forecast_combined(weather, air_daily.withColumn("aqi_simplified", aqi_simplified("pm2_5_avg")))
    day = F.struct(
        "date", "temp_min", "temp_max", F.round("total_precipitation", 1).alias("rain"), "health_alert", "allergy_risk", "outdoor_score"
    )
    best = F.when(F.col("outdoor_score").isNotNull(), F.struct("outdoor_score", (-F.unix_date("date")).alias("day")))
    issued = forecast.groupBy("city").agg(F.max("fetched_at").alias("issued_at"))
    return (
        scored.groupBy("city")
        .agg(F.date_from_unix_date(-F.max(best)["day"]).alias("best_date"), F.sort_array(F.collect_list(day)).alias("days"))
        .join(issued, "city")
        .select("city", "issued_at", "best_date", "days")
    )
