"""Learning jobs over the feeds, each evaluated on held-out later days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import models
from aerolake.plans import daily
from aerolake.sources.tables import read_input


def forecast_bias_model(spark: SparkSession, data_dir: str, test_from: str | None = None) -> DataFrame:
    """Per-city forecast temperature corrections, with held-out error before and after correcting."""
    return models.forecast_bias_model(
        read_input(spark, data_dir, "forecast_hourly"), read_input(spark, data_dir, "historical_hourly"), test_from
    )


def next_day_aqi_model(spark: SparkSession, data_dir: str, test_from: str | None = None) -> DataFrame:
    """Linear model of tomorrow's simplified AQI from today's roll-ups, with held-out error."""
    return models.next_day_aqi_model(daily.forecast_combined(spark, data_dir), test_from)
