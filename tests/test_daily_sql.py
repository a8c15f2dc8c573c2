"""Roll-up, gold and report jobs against independent DuckDB statements at sf0.01."""

import pytest

from aerolake.plans import daily
from aerolake.plans import daily_sql as sql
from tests.conftest import sf_dir
from tests.helpers import assert_same_rows, duckdb_rows

CASES = [
    (daily.weather_summary, sql.WEATHER_SUMMARY_SQL),
    (daily.weather_forecast_daily, sql.WEATHER_FORECAST_DAILY_SQL),
    (daily.air_quality_daily, sql.AIR_QUALITY_DAILY_SQL),
    (daily.hourly_profile, sql.HOURLY_PROFILE_SQL),
    (daily.weather_summary_latest, sql.WEATHER_SUMMARY_LATEST_SQL),
    (daily.forecast_combined, sql.FORECAST_COMBINED_SQL),
    (daily.alert_days, sql.ALERT_DAYS_SQL),
    (daily.allergy_days, sql.ALLERGY_DAYS_SQL),
    (daily.hour_range_profile, sql.HOUR_RANGE_PROFILE_SQL),
    (daily.city_comparison, sql.CITY_COMPARISON_SQL),
    (daily.category_counts, sql.CATEGORY_COUNTS_SQL),
    (daily.describe_scores, sql.DESCRIBE_SCORES_SQL),
    (daily.best_outdoor_days, sql.BEST_OUTDOOR_DAYS_SQL),
    (daily.preview_forecast_combined, sql.PREVIEW_FORECAST_COMBINED_SQL),
    (daily.worst_air_days_per_city, sql.WORST_AIR_DAYS_PER_CITY_SQL),
    (daily.alert_counts_by_city, sql.ALERT_COUNTS_BY_CITY_SQL),
    (daily.resolve_locations, sql.RESOLVE_LOCATIONS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, statement, scale):
    actual = job(spark, sf_dir(scale)).collect()
    expected = duckdb_rows(statement, scale)
    assert_same_rows(actual, expected)
