"""Comparison jobs against SQL, brute force and known index values."""

import datetime
from decimal import ROUND_HALF_UP, Decimal

from aerolake.operators import comparisons as ops
from aerolake.plans import comparisons
from tests.conftest import sf_dir
from tests.helpers import assert_same_rows, duckdb_rows


def test_agreement_equals_sql(spark):
    found = comparisons.daily_weather_by_source_agreement(spark, sf_dir("sf0.01")).collect()
    assert len(found) > 100
    assert_same_rows(found, duckdb_rows(comparisons.DAILY_WEATHER_BY_SOURCE_AGREEMENT_SQL))


def index(c, bands):
    """The band's straight line in exact decimals."""
    for bl, bh, il, ih in bands:
        if Decimal(bl) <= c <= Decimal(bh):
            return int(((ih - il) / (Decimal(bh) - Decimal(bl)) * (c - Decimal(bl)) + il).quantize(Decimal(1), ROUND_HALF_UP))
    return 500


def test_official_index(spark):
    fine = [("0", "12", 0, 50), ("12.1", "35.4", 51, 100), ("35.5", "55.4", 101, 150), ("55.5", "150.4", 151, 200), ("150.5", "250.4", 201, 300)]
    values = [k / 10 for k in range(0, 2505, 3)]
    day = datetime.date(2026, 3, 2)
    rows = [(day, str(v), "g", v, None) for v in values] + [(day, "none", "g", None, None), (day, "coarse", "g", 5.0, 354.99), (day, "far", "g", 900.0, 1.0)]
    daily = spark.createDataFrame(rows, "date date, city string, geohash string, pm2_5_avg double, pm10_avg double")
    found = {r.city: (r.aqi, r.main_pollutant, r.category) for r in ops.official_aqi_daily(daily).collect()}
    assert {v: found[str(v)][0] for v in values} == {v: index(Decimal(str(v)), fine) for v in values}
    assert found["none"] == (None, None, None) and found["coarse"] == (200, "pm10", "Unhealthy") and found["far"] == (500, "pm2_5", "Hazardous")


def test_alert_lead_times(spark):
    day = datetime.date(2026, 3, 5)
    cell, at = [1.0, 2.0], datetime.datetime(2026, 3, 1)
    runs = {1: 30.0, 2: 5.0, 3: 40.0, 4: 5.0}  # fine particles that each run forecasts
    weather = [("2026-03-05T12:00", 20.0, 0.0, 5.0, cell, cell, datetime.date(2026, 3, r), "a", at) for r in runs]
    air = [("2026-03-05T12:00", 1.0, pm, None, cell, cell, datetime.date(2026, 3, r), "a", at) for r, pm in runs.items()]
    tail = "station_coordinates array<double>, requested_coordinates array<double>, date_retrieved date, city string, fetched_at timestamp_ntz"
    found = ops.alert_lead_times(
        spark.createDataFrame(weather, f"time string, temperature_2m double, precipitation double, windspeed_10m double, {tail}"),
        spark.createDataFrame(air, f"time string, pm10 double, pm2_5 double, carbon_monoxide double, {tail}"),
    )
    assert [tuple(r) for r in found.collect()] == [("a", day, 4, 2, datetime.date(2026, 3, 1), 4, True)]
