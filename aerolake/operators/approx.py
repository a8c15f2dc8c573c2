"""Approximate summaries and sampling of the hourly feeds.

Sketches (quantile summaries, HyperLogLog++) are merged map-side like any
partial aggregate, so a city holding a large share of the rows costs no more
than any other group.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions import local_time


def approx_percentiles(hourly: DataFrame, measure: str = "pm2_5", rank_error: float = 0.01) -> DataFrame:
    """Median, 90th and 99th percentile of ``measure`` per city within ``rank_error`` of rank.

    ``percentile_approx`` with accuracy ``a`` guarantees a relative rank error
    of ``1 / a``; the accuracy is set so that bound is at most ``rank_error / 2``.
    """
    accuracy = int(math.ceil(2.0 / rank_error))
    v = F.col(measure)
    out = hourly.where(v.isNotNull()).groupBy("city").agg(
        F.count(v).alias("n"),
        F.percentile_approx(v, [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return out.select("city", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_distinct_hours(feeds: dict[str, DataFrame], rsd: float = 0.005) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct hour instants per feed and city."""
    parts = [
        df.groupBy("city").agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct(local_time("time"), rsd).cast("double").alias("distinct_hours"),
        ).select(F.lit(feed).alias("feed"), "city", "rows", "distinct_hours")
        for feed, df in feeds.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def heavy_cities(hourly: DataFrame, share: float = 0.05) -> DataFrame:
    """Cities holding at least ``share`` of all rows, with their row counts and shares.

    Counting per city is a partial aggregation, combined map-side before the
    shuffle, so the counts are exact at the cost of one small shuffle; exact
    counts meet any error bound an approximate heavy-hitter sketch would give.
    """
    counts = hourly.groupBy("city").agg(F.count(F.lit(1)).alias("est_rows"))
    total = hourly.agg(F.count(F.lit(1)).alias("_n"))
    # The right side is a single-row aggregate, so this pairs each city with the total.
    j = counts.crossJoin(F.broadcast(total))
    return j.where(F.col("est_rows") >= F.lit(share) * F.col("_n")).select(
        "city", "est_rows", (F.col("est_rows") / F.col("_n")).alias("share")
    )


SAMPLE_BUCKETS = 4096


def sample_per_city(hourly: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A per-city random sample of exactly ``ceil(fraction * rows of the city)`` rows.

    A seeded hash of its content deals each row to one of its city's buckets. Buckets are taken
    whole, in order, until the sample is full; only of the last one some rows are left out. Rows
    are numbered within their bucket, so no task holds a whole city.
    """
    key = F.xxhash64(F.lit(seed), *hourly.columns)
    keyed = hourly.withColumn("_key", key).withColumn("_bucket", F.pmod("_key", F.lit(SAMPLE_BUCKETS)))
    counts = keyed.groupBy("city", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("city")
    size = F.ceil(F.lit(fraction) * F.sum("_n").over(w))
    before = F.sum("_n").over(w.orderBy("_bucket")) - F.col("_n")
    taken = counts.select("city", "_bucket", (size - before).alias("_wanted")).where("_wanted > 0")
    last = taken.groupBy(F.col("city").alias("_city")).agg(F.max(F.struct("_bucket", "_wanted")).alias("_last"))
    # One small row per city, so that only the sampled buckets' rows are shuffled.
    inside = F.col("city").eqNullSafe(F.col("_city")) & (F.col("_bucket") <= F.col("_last._bucket"))
    dealt = keyed.join(F.broadcast(last), inside).withColumn("_wanted", F.when(F.col("_bucket") == F.col("_last._bucket"), F.col("_last._wanted")))
    place = F.row_number().over(Window.partitionBy("city", "_bucket").orderBy("_key"))
    return dealt.withColumn("_place", place).where("_wanted IS NULL OR _place <= _wanted").select(*hourly.columns)
