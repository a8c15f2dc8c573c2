"""Approximate summaries and sampling jobs over the hourly feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import approx
from aerolake.plans.analytics import _feeds
from aerolake.sources.tables import read_input


def approx_pm25_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hourly fine particles per city."""
    return approx.approx_percentiles(read_input(spark, data_dir, "air_quality_hourly"), "pm2_5", 0.01)


def approx_distinct_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct hours per city in each hourly feed."""
    return approx.approx_distinct_hours(_feeds(spark, data_dir))


def approx_heavy_cities(spark: SparkSession, data_dir: str, share: float = 0.05) -> DataFrame:
    """Cities holding at least ``share`` of the past-weather rows."""
    return approx.heavy_cities(read_input(spark, data_dir, "historical_hourly"), share)


def sample_hourly_rows(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A per-city random sample of ``fraction`` of the past-weather rows."""
    return approx.sample_per_city(read_input(spark, data_dir, "historical_hourly"), fraction, seed)
