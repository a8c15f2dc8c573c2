"""Data-quality profiles of the hourly feeds: overlap depth, completeness, copies and grid cells."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions import local_time, normalise_city
from aerolake.functions.geo import with_geohash

FEED_MEASURE = {"historical": "temperature_2m", "forecast": "temperature_2m", "air_quality": "pm2_5"}


def tagged(feeds: dict[str, DataFrame], *cols) -> DataFrame:
    """Union of the hourly feeds with a ``feed`` column, keeping ``cols``."""
    parts = [df.select(F.lit(feed).alias("feed"), *cols) for feed, df in feeds.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def snapshot_overlap_depth(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed, city and day: most and fewest distinct fetches covering one hour, and all rows."""
    df = tagged(feeds, "city", local_time("time").alias("instant"), "fetched_at")
    per_hour = df.groupBy("feed", "city", "instant").agg(
        F.count_distinct("fetched_at").alias("fetches"), F.count(F.lit(1)).alias("rows")
    )
    return per_hour.groupBy("feed", "city", F.to_date("instant").alias("date")).agg(
        F.max("fetches").alias("max_fetches"), F.min("fetches").alias("min_fetches"), F.sum("rows").alias("rows")
    )


def exceedance_hours(air_quality_hourly: DataFrame, limit: float = 15.0) -> DataFrame:
    """Per city and day: hours with a fine-particle level, hours above ``limit`` and the peak."""
    df = air_quality_hourly.select("city", local_time("time").alias("instant"), "pm2_5")
    per_hour = df.groupBy("city", "instant").agg(F.avg("pm2_5").alias("level"))
    return per_hour.groupBy("city", F.to_date("instant").alias("date")).agg(
        F.count("level").alias("hours"),
        F.count_if(F.col("level") > limit).alias("exceeding"),
        F.max("level").alias("peak"),
    )


def city_grid_cells(feeds: dict[str, DataFrame]) -> DataFrame:
    """Grid cells each city's feeds answered for, with first and last retrieval, fetches and rows."""
    df = tagged(
        feeds,
        "city",
        F.col("station_coordinates")[0].alias("latitude"),
        F.col("station_coordinates")[1].alias("longitude"),
        "date_retrieved",
        "fetched_at",
    )
    out = df.groupBy("feed", "city", "latitude", "longitude").agg(
        F.min("date_retrieved").alias("first_retrieved"),
        F.max("date_retrieved").alias("last_retrieved"),
        F.count_distinct("fetched_at").alias("fetches"),
        F.count(F.lit(1)).alias("rows"),
    )
    return with_geohash(out, "latitude", "longitude", "geohash", 7).select(
        "feed", "city", "latitude", "longitude", "geohash",
        "first_retrieved", "last_retrieved", "fetches", "rows",
    )


def city_cell_moves(daily_by_source: dict[str, DataFrame]) -> DataFrame:
    """City-days whose daily roll-up splits over more than one grid cell."""
    parts = [df.select(F.lit(src).alias("source"), "date", "city", "geohash") for src, df in daily_by_source.items()]
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    out = df.groupBy("source", "date", "city").agg(F.sort_array(F.collect_set("geohash")).alias("_cells"))
    return out.where(F.size("_cells") > 1).select(
        "source", "date", "city", F.size("_cells").cast("bigint").alias("cells"), F.array_join("_cells", ",").alias("geohashes")
    )


def _hour_bit(instant: str) -> Column:
    """The hour of an instant as one bit of a number."""
    return F.expr(f"shiftleft(1, hour({instant}))")


def _past_hour(instant: str) -> Column:
    """``past_hour``, how many seconds an instant lies after its full hour."""
    return F.expr(f"minute({instant}) * 60 + extract(second from {instant})").alias("past_hour")


def city_day_completeness(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed, city and day: rows, hours present and missing, hours with a value, fetches."""
    parts = []
    for feed, df in feeds.items():
        parts.append(
            df.select(
                F.lit(feed).alias("feed"),
                "city",
                local_time("time").alias("instant"),
                F.col(FEED_MEASURE[feed]).isNotNull().alias("measured"),
                "fetched_at",
            )
        )
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    # The instants of a fetch that lie equally far into their hours are bits of one number. So a day of a fetch
    # is one row before anything is shuffled, not 24.
    day, past_hour = ["feed", "city", "date"], _past_hour("instant")
    bit = _hour_bit("instant")
    per_fetch = df.groupBy("feed", "city", F.to_date("instant").alias("date"), "fetched_at", past_hour).agg(
        F.count(F.lit(1)).alias("rows"), F.bit_or(bit).alias("present"), F.bit_or(F.when(F.col("measured"), bit).otherwise(0)).alias("measured")
    )
    hours = per_fetch.groupBy(*day, "past_hour").agg(
        F.sum("rows").alias("rows"), F.bit_count(F.bit_or("present")).alias("present"), F.bit_count(F.bit_or("measured")).alias("measured")
    )
    hours = hours.groupBy(*day).agg(
        F.sum("rows").alias("rows"), F.sum("present").alias("hours_present"), F.sum("measured").alias("hours_measured")
    )
    fetches = per_fetch.select(*day, "fetched_at").distinct().groupBy(*day).agg(F.count(F.lit(1)).alias("fetches"))
    out = hours.join(fetches, ["feed", "city", "date"], "inner")
    return out.select(
        "feed", "city", "date", "rows", "hours_present",
        (F.lit(24) - F.col("hours_present")).alias("missing_hours"), "hours_measured", "fetches",
    )


def duplicate_landing_rows(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed, city and retrieval day with copies: rows, distinct rows and repeated rows.

    Only landings with more rows than hours can hold copies, so whole rows are compared in these alone.
    """
    parts = []
    for feed, df in feeds.items():
        landing, day = F.struct("city", "fetched_at").alias("_landing"), F.struct("city", "date_retrieved").alias("_day")
        times = df.select(landing, day, local_time("time").alias("instant"))
        per_day = times.groupBy("_landing", "_day", F.to_date("instant").alias("date"), _past_hour("instant")).agg(
            F.count(F.lit(1)).alias("rows"), F.coalesce(F.bit_count(F.bit_or(_hour_bit("instant"))), F.lit(0)).alias("hours")
        )
        crowded = per_day.where(F.col("rows") > F.col("hours")).select("_landing").distinct()
        compared = df.select("*", landing).join(crowded.hint("shuffle_hash"), "_landing", "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        repeated = compared.where("_n > 1").groupBy(day).agg(F.sum(F.col("_n") - 1).alias("repeated_rows"))
        rows = per_day.groupBy("_day").agg(F.sum("rows").alias("rows"))
        parts.append(rows.join(repeated, "_day").select(
            F.lit(feed).alias("feed"), "_day.*", "rows", (F.col("rows") - F.col("repeated_rows")).alias("distinct_rows"), "repeated_rows"
        ))
    return reduce(DataFrame.unionByName, parts)


def regional_daily_weather(daily: DataFrame) -> DataFrame:
    """Daily weather rolled up to regions given by the first four geohash characters."""
    return daily.groupBy("date", F.substring("geohash", 1, 4).alias("region")).agg(
        F.count_distinct("city").alias("cities"),
        F.min("temp_min").alias("temp_min"),
        F.max("temp_max").alias("temp_max"),
        F.avg("temp_avg").alias("temp_avg"),
        F.avg("total_precipitation").alias("precipitation_avg"),
    )


def backfill_requests(points: DataFrame, hourly: DataFrame, lookback_days: int = 8) -> DataFrame:
    """Runs of consecutive days on which a city of ``points`` has fewer than 24 observed hours.

    The span runs from the first retrieval day to ``lookback_days`` before the last one, as later
    days are fetched again anyway. The hours of a day are one bit each, so they are combined
    before the shuffle; a city then has one row per day, which bounds the window.
    """
    ts = local_time("time")
    observed = (
        hourly.where(F.col("temperature_2m").isNotNull())
        .select(normalise_city("city").alias("city"), F.to_date(ts).alias("date"), F.hour(ts).alias("hour"))
        .groupBy("city", "date")
        .agg(F.bit_count(F.bit_or(F.expr("shiftleft(1, hour)"))).alias("hours"))
    )
    span = hourly.agg(F.min("date_retrieved").alias("first"), F.date_sub(F.max("date_retrieved"), lookback_days).alias("last"))
    days = span.where("first <= last").select(F.explode(F.sequence("first", "last")).alias("date"))
    missing = (
        points.crossJoin(F.broadcast(days))  # calendar days of the span
        .join(observed, ["city", "date"], "left")
        .withColumn("missing", 24 - F.coalesce("hours", F.lit(0)))
        .where("missing > 0")
    )
    run = F.date_sub("date", F.row_number().over(Window.partitionBy("city").orderBy("date")))
    return (
        missing.withColumn("_run", run)
        .groupBy("city", "latitude", "longitude", "_run")
        .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.sum("missing").cast("bigint").alias("missing_hours"))
        .select("city", "start_date", "end_date", "missing_hours", "latitude", "longitude")
    )
