"""Layer jobs: idempotent reruns, resumable refresh, and silver/gold equal to the direct jobs."""

import datetime

from aerolake.plans import daily, layers
from aerolake.session import new_store
from aerolake.sources.tables import read_input
from tests.conftest import sf_dir
from tests.helpers import assert_same_rows

SCALE = "sf0.001"


def snapshot(spark, store):
    return {(layer, table): layers.read_stored(spark, store, layer, table).collect() for layer, table in layers.STORED_TABLES}


def assert_same_tables(a, b):
    """Same rows in every table; floating sums may differ in the last bits with summation order."""
    assert a.keys() == b.keys()
    for key in a:
        assert_same_rows(a[key], b[key], rel=1e-12)


def test_rerun_leaves_every_table_unchanged(spark):
    store = new_store(spark, "rerun-test")
    payloads = read_input(spark, sf_dir(SCALE), "feed_payloads")
    layers.daily_refresh(spark, payloads, store, "first")
    first = snapshot(spark, store)
    layers.daily_refresh(spark, payloads, store, "second")
    assert_same_tables(snapshot(spark, store), first)


def test_restart_after_any_step_equals_one_run(spark):
    payloads = read_input(spark, sf_dir(SCALE), "feed_payloads")
    whole = new_store(spark, "whole")
    layers.daily_refresh(spark, payloads, whole, "run")
    expected = snapshot(spark, whole)
    for stop in (1, 6, 9):
        store = new_store(spark, f"stop-{stop}")
        try:
            layers.daily_refresh(spark, payloads, store, "run", max_steps=stop)
        except layers.StopRefresh:
            pass
        layers.daily_refresh(spark, payloads, store, "run")
        assert_same_tables(snapshot(spark, store), expected)


def test_gold_refresh_equals_direct_join(spark):
    d = sf_dir("sf0.01")
    cols = ["date", "city", "geohash", "temp_avg", "aqi_simplified", "health_alert", "allergy_risk", "outdoor_score"]
    assert_same_rows(layers.gold_refresh_run(spark, d).collect(), daily.forecast_combined(spark, d).select(*cols).collect())


def test_silver_refresh_counts(spark):
    d = sf_dir("sf0.01")
    got = {r.table: (r.batch_rows, r.stored_rows) for r in layers.silver_refresh_run(spark, d).collect()}
    assert got["weather_summary"][0] == got["weather_summary"][1] == daily.weather_summary(spark, d).count()
    assert got["hourly_historical_analysis"][1] == daily.hourly_profile(spark, d).count()


PAYLOADS = (
    "payload_id bigint, feed string, city string, request_lat double, request_lon double, run_date date, "
    "fetched_at timestamp_ntz, http_status int, body string"
)


def station_payload(payload_id, hour, stations):
    """A made-up answer of the station service."""
    data = ", ".join('{"id": "%s", "name": {"en": "x"}, "distance": 1.0}' % s for s in stations)
    body = '{"meta": {"generated": "2026-03-02 00:00:00"}, "data": [%s]}' % data
    return (payload_id, "nearest_stations", "a", 1.0, 2.0, datetime.date(2026, 3, 2), datetime.datetime(2026, 3, 2, hour), 200, body)


def test_newer_empty_payload_clears_its_partition(spark):
    store = new_store(spark, "emptied")
    old = [station_payload(1, 1, ["s1", "s2"])]
    layers.run_bronze(spark, spark.createDataFrame(old, PAYLOADS), store)
    assert layers.read_stored(spark, store, "bronze", "nearest_stations").count() == 2
    layers.run_bronze(spark, spark.createDataFrame([*old, station_payload(2, 2, [])], PAYLOADS), store)
    assert layers.read_stored(spark, store, "bronze", "nearest_stations").count() == 0


def test_second_day_equals_a_fresh_run(spark, tmp_path):
    payloads = read_input(spark, sf_dir(SCALE), "feed_payloads")
    dates = sorted(r[0] for r in payloads.select("run_date").distinct().collect())
    first, both = str(tmp_path / "first"), str(tmp_path / "both")
    payloads.where(payloads.run_date <= dates[len(dates) // 2]).write.parquet(f"{first}/feed_payloads.parquet")
    payloads.write.parquet(f"{both}/feed_payloads.parquet")
    store, fresh = new_store(spark, "two-days"), new_store(spark, "fresh")
    layers.daily_refresh_run(spark, first, store=store)
    layers.daily_refresh_run(spark, both, store=store)
    layers.daily_refresh_run(spark, both, store=fresh)
    assert_same_tables(snapshot(spark, store), snapshot(spark, fresh))
