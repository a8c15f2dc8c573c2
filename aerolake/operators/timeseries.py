"""Time-series analytics over the hourly feeds and the daily roll-ups.

Windows are always partitioned by city (and cell): a partition holds one
city's days or hours, which the fixed time span of the feeds bounds, so no
window group grows with the number of fetches. Hourly values are first
reduced to one value per (city, hour instant), which collapses overlapping
fetches and copies before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions import ALERT_LEVELS, alert_severity, local_time, null_if_nan


def instant_means(hourly: DataFrame, measure: str, name: str) -> DataFrame:
    """Mean of the non-null ``measure`` per (city, hour instant); instants without a value are dropped."""
    return (
        hourly.select("city", local_time("time").alias("instant"), null_if_nan(measure).alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy("city", "instant")
        .agg(F.avg("_v").alias(name))
    )


def forecast_verification(forecast_hourly: DataFrame, historical_hourly: DataFrame) -> DataFrame:
    """Forecast temperature error against the observed mean, per city and lead day."""
    observed = instant_means(historical_hourly, "temperature_2m", "observed")
    fc = forecast_hourly.select(
        "city",
        local_time("time").alias("instant"),
        null_if_nan("temperature_2m").alias("forecast"),
        "date_retrieved",
    ).where(F.col("forecast").isNotNull())
    pairs = fc.join(observed, ["city", "instant"], "inner").withColumn(
        "lead", F.datediff(F.to_date("instant"), F.col("date_retrieved")).cast("int")
    )
    err = F.col("forecast") - F.col("observed")
    return pairs.groupBy("city", "lead").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(err).alias("bias"),
        F.avg(F.abs(err)).alias("mae"),
        F.max(F.abs(err)).alias("max_abs_error"),
    )


def forecast_revisions(forecast_hourly: DataFrame) -> DataFrame:
    """Change of each forecast fetch against the city's previous fetch, over hours both forecast."""
    values = (
        forecast_hourly.select(
            "city", "fetched_at", local_time("time").alias("instant"), null_if_nan("temperature_2m").alias("t")
        )
        .groupBy("city", "fetched_at", "instant")
        .agg(F.avg("t").alias("t"))
    )
    fetches = values.select("city", "fetched_at").distinct()
    w = Window.partitionBy("city").orderBy("fetched_at")
    with_prev = fetches.withColumn("previous_fetched_at", F.lag("fetched_at").over(w)).where(
        F.col("previous_fetched_at").isNotNull()
    )
    cur = values.where(F.col("t").isNotNull())
    prev = cur.select(
        "city", F.col("fetched_at").alias("previous_fetched_at"), "instant", F.col("t").alias("t_prev")
    )
    diffs = (
        cur.join(with_prev, ["city", "fetched_at"], "inner")
        .join(prev, ["city", "previous_fetched_at", "instant"], "inner")
        .groupBy("city", "fetched_at")
        .agg(
            F.count(F.lit(1)).alias("hours_compared"),
            F.avg(F.abs(F.col("t") - F.col("t_prev"))).alias("mean_abs_change"),
            F.max(F.abs(F.col("t") - F.col("t_prev"))).alias("max_abs_change"),
        )
    )
    out = with_prev.join(diffs, ["city", "fetched_at"], "left")
    return out.select(
        "city",
        "fetched_at",
        "previous_fetched_at",
        F.coalesce("hours_compared", F.lit(0)).cast("bigint").alias("hours_compared"),
        "mean_abs_change",
        "max_abs_change",
    )


def rolling_7day(daily: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day temperature mean and rain total per city and cell."""
    day = F.unix_date("date")
    w = Window.partitionBy("city", "geohash").orderBy(day).rangeBetween(-6, 0)
    return daily.select(
        "date",
        "city",
        "geohash",
        F.count(F.lit(1)).over(w).alias("days"),
        F.avg("temp_avg").over(w).alias("temp_avg_7d"),
        F.sum("total_precipitation").over(w).alias("precipitation_7d"),
    )


def temperature_anomaly(hourly: DataFrame, profile: DataFrame) -> DataFrame:
    """Daily mean, max and min departure of hourly temperatures from the city's hour-of-day mean.

    Temperatures are combined per city, day and hour before they meet the profile, so a city
    with many rows reaches the join with 24 rows a day.
    """
    ts = local_time("time")
    t = null_if_nan("temperature_2m")
    hours = (
        hourly.select("city", F.to_date(ts).alias("date"), F.hour(ts).alias("hour"), t.alias("t"))
        .where(F.col("t").isNotNull())
        .groupBy("city", "date", "hour")
        .agg(F.count("t").alias("n"), F.sum("t").alias("total"), F.max("t").alias("high"), F.min("t").alias("low"))
    )
    normal = F.col("temp_avg")
    return (
        hours.join(profile.select("hour", "city", "temp_avg"), ["hour", "city"])
        .groupBy("city", "date")
        .agg(
            F.sum("n").alias("rows"),
            (F.sum(F.col("total") - F.col("n") * normal) / F.sum("n")).alias("anomaly"),
            F.max(F.col("high") - normal).alias("max_anomaly"),
            F.min(F.col("low") - normal).alias("min_anomaly"),
        )
    )


def spells(daily: DataFrame, condition, min_days: int, with_peak: bool) -> DataFrame:
    """Maximal runs of consecutive calendar days meeting ``condition`` per city and cell.

    Consecutive dates share ``day number - row number`` within the qualifying
    rows of a city and cell, which labels each run without a self-join.
    """
    q = daily.where(condition).select("city", "geohash", "date", "temp_max")
    w = Window.partitionBy("city", "geohash").orderBy("date")
    runs = q.withColumn("_run", F.unix_date("date") - F.row_number().over(w))
    aggs = [F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).alias("days")]
    if with_peak:
        aggs.append(F.max("temp_max").alias("peak_temp_max"))
    out = runs.groupBy("city", "geohash", "_run").agg(*aggs).where(F.col("days") >= min_days)
    return out.drop("_run")


def heat_wave_spells(daily: DataFrame, threshold: float = 30.0, min_days: int = 3) -> DataFrame:
    return spells(daily, F.col("temp_max") > threshold, min_days, with_peak=True)


def dry_spells(daily: DataFrame, min_days: int = 5) -> DataFrame:
    return spells(daily, F.col("total_precipitation") == 0, min_days, with_peak=False)


def degree_days_monthly(daily: DataFrame, base: float = 18.0) -> DataFrame:
    """Heating and cooling degree days per city and month from daily mean temperatures."""
    t = F.col("temp_avg")
    return (
        daily.where(t.isNotNull())
        .withColumn("month", F.trunc("date", "month"))
        .groupBy("city", "month")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.sum(F.greatest(F.lit(0.0), F.lit(base) - t)).alias("heating"),
            F.sum(F.greatest(F.lit(0.0), t - F.lit(base))).alias("cooling"),
        )
    )


def pollution_wind_correlation(air_quality_hourly: DataFrame, forecast_hourly: DataFrame) -> DataFrame:
    """Pearson correlation of hourly fine particles with forecast wind, per city."""
    pm = instant_means(air_quality_hourly, "pm2_5", "pm")
    wind = instant_means(forecast_hourly, "windspeed_10m", "wind")
    pairs = pm.join(wind, ["city", "instant"], "inner")
    out = pairs.groupBy("city").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.corr("pm", "wind").alias("_r"),
        F.var_pop("pm").alias("_vp"),
        F.var_pop("wind").alias("_vw"),
    )
    defined = (F.col("pairs") >= 2) & (F.col("_vp") > 0) & (F.col("_vw") > 0)
    return out.select("city", "pairs", F.when(defined, F.col("_r")).alias("correlation"))


def alert_level_changes(gold: DataFrame) -> DataFrame:
    """Days on which a city's most severe health alert differs from its previous scored day."""
    levels = F.array(*[F.lit(x) for x in ALERT_LEVELS])
    daily = gold.groupBy("city", "date").agg(F.max(alert_severity("health_alert")).alias("sev"))
    w = Window.partitionBy("city").orderBy("date")
    changes = (
        daily.withColumn("prev_sev", F.lag("sev").over(w))
        .withColumn("previous_date", F.lag("date").over(w))
        .where(F.col("previous_date").isNotNull() & ~F.col("sev").eqNullSafe(F.col("prev_sev")))
    )
    return changes.select(
        "city",
        "date",
        "previous_date",
        F.get(levels, F.col("prev_sev")).alias("previous_level"),
        F.get(levels, F.col("sev")).alias("level"),
    )


def gap_fill_temperature(historical_hourly: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Hourly observed temperature per city with short gaps linearly interpolated.

    The hourly grid per city comes from ``sequence`` between its first and
    last observed instant; neighbouring observations come from running
    ``last``/``first`` ignoring NULLs over the city's ordered hours.
    """
    obs = instant_means(historical_hourly, "temperature_2m", "observed")
    bounds = obs.groupBy("city").agg(F.min("instant").alias("lo"), F.max("instant").alias("hi"))
    grid = bounds.select("city", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("time"))
    series = grid.join(obs.withColumnRenamed("instant", "time"), ["city", "time"], "left")
    # Both neighbours come from running frames (one per direction): a frame reaching
    # to the end of the partition would be recomputed for every row.
    before = Window.partitionBy("city").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("city").orderBy(F.col("time").desc()).rowsBetween(Window.unboundedPreceding, 0)
    seen_t = F.when(F.col("observed").isNotNull(), F.col("time"))
    s = (
        series.withColumn("t0", F.last(seen_t, ignorenulls=True).over(before))
        .withColumn("v0", F.last("observed", ignorenulls=True).over(before))
        .withColumn("t1", F.last(seen_t, ignorenulls=True).over(after))
        .withColumn("v1", F.last("observed", ignorenulls=True).over(after))
    )
    gap_s = F.timestamp_diff("SECOND", F.col("t0"), F.col("t1"))
    frac = F.timestamp_diff("SECOND", F.col("t0"), F.col("time")) / gap_s
    interp = F.col("v0") + (F.col("v1") - F.col("v0")) * frac
    short = gap_s <= F.lit(max_gap_hours * 3600)
    observed = F.col("observed").isNotNull()
    return s.select(
        "city",
        "time",
        F.when(observed, F.col("observed")).when(short, interp).alias("temperature"),
        F.when(observed, F.lit(False)).when(short, F.lit(True)).alias("filled"),
    )
