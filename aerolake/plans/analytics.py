"""Analytics jobs over the hourly feeds and their roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import quality, rollups, timeseries
from aerolake.plans import daily
from aerolake.sources.tables import read_input


def _feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "historical": read_input(spark, data_dir, "historical_hourly"),
        "forecast": read_input(spark, data_dir, "forecast_hourly"),
        "air_quality": read_input(spark, data_dir, "air_quality_hourly"),
    }


def forecast_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast temperature bias, mean and largest absolute error by city and lead day."""
    return timeseries.forecast_verification(
        read_input(spark, data_dir, "forecast_hourly"), read_input(spark, data_dir, "historical_hourly")
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each forecast fetch changes the previous fetch of the same city."""
    return timeseries.forecast_revisions(read_input(spark, data_dir, "forecast_hourly"))


def rolling_7day_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-day temperature mean and rain total for each daily summary row."""
    return timeseries.rolling_7day(daily.weather_summary(spark, data_dir))


def temperature_anomaly_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily departure of each city's temperatures from its own hour-of-day profile."""
    hist = read_input(spark, data_dir, "historical_hourly")
    return timeseries.temperature_anomaly(hist, rollups.hourly_profile(hist))


def heat_wave_spells(spark: SparkSession, data_dir: str, threshold: float = 30.0, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days above ``threshold`` per city and cell."""
    return timeseries.heat_wave_spells(daily.weather_summary(spark, data_dir), threshold, min_days)


def dry_spells(spark: SparkSession, data_dir: str, min_days: int = 5) -> DataFrame:
    """Runs of at least ``min_days`` consecutive rainless days per city and cell."""
    return timeseries.dry_spells(daily.weather_summary(spark, data_dir), min_days)


def degree_days_monthly(spark: SparkSession, data_dir: str, base: float = 18.0) -> DataFrame:
    """Heating and cooling degree days per city and month."""
    return timeseries.degree_days_monthly(daily.weather_summary(spark, data_dir), base)


def pollution_wind_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of hourly fine particles with forecast wind speed per city."""
    return timeseries.pollution_wind_correlation(
        read_input(spark, data_dir, "air_quality_hourly"), read_input(spark, data_dir, "forecast_hourly")
    )


def alert_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a city's health alert level changes from its previous scored day."""
    return timeseries.alert_level_changes(daily.forecast_combined(spark, data_dir))


def gap_fill_hourly_temperature(spark: SparkSession, data_dir: str, max_gap_hours: int = 6) -> DataFrame:
    """Hourly observed temperature per city with gaps of up to ``max_gap_hours`` interpolated."""
    return timeseries.gap_fill_temperature(read_input(spark, data_dir, "historical_hourly"), max_gap_hours)


def snapshot_overlap_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many fetches cover each city's hours, per feed and day."""
    return quality.snapshot_overlap_depth(_feeds(spark, data_dir))


def exceedance_hours(spark: SparkSession, data_dir: str, limit: float = 15.0) -> DataFrame:
    """Hours per city and day whose fine-particle level exceeds ``limit``."""
    return quality.exceedance_hours(read_input(spark, data_dir, "air_quality_hourly"), limit)


def city_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model grid cells each city's feeds answered for."""
    return quality.city_grid_cells(_feeds(spark, data_dir))


def city_cell_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-days whose daily roll-up splits over more than one grid cell."""
    return quality.city_cell_moves(
        {"historical": daily.weather_summary(spark, data_dir), "forecast": daily.weather_forecast_daily(spark, data_dir)}
    )


def city_day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours present and measured per feed, city and day."""
    return quality.city_day_completeness(_feeds(spark, data_dir))


def duplicate_landing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows landed more than once, per feed, city and retrieval day."""
    return quality.duplicate_landing_rows(_feeds(spark, data_dir))


def regional_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather per four-character geohash region."""
    return quality.regional_daily_weather(daily.weather_summary(spark, data_dir))
