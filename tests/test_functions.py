"""Geohash vectors and the boundary cases of the scoring rules."""

import pytest
from pyspark.sql import functions as F

from aerolake.functions import aqi_simplified, allergy_risk, geohash, haversine_m, health_alert, outdoor_score
from aerolake.functions.geo import with_geohash

VECTORS = [
    (57.64911, 10.40744, "u4pruyd"),
    (42.6, -5.6, "ezs42e4"),
    (-34.611778, -58.417309, "69y7nej"),
    (-31.4135, -64.181056, "6d6m792"),
    (-32.944242, -60.639321, "6dhus4e"),
    (0.0, 0.0, "s000000"),
    (90.0, 180.0, "zzzzzzz"),
    (-90.0, -180.0, "0000000"),
]


def bisection_geohash(lat, lon, precision=7):
    alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"
    lat_r, lon_r = [-90.0, 90.0], [-180.0, 180.0]
    bits, even = [], True
    while len(bits) < 5 * precision:
        rng, v = (lon_r, lon) if even else (lat_r, lat)
        mid = (rng[0] + rng[1]) / 2
        if v >= mid:
            bits.append(1)
            rng[0] = mid
        else:
            bits.append(0)
            rng[1] = mid
        even = not even
    return "".join(alphabet[int("".join(map(str, bits[i : i + 5])), 2)] for i in range(0, len(bits), 5))


def test_geohash_vectors(spark):
    df = spark.createDataFrame([(a, b) for a, b, _ in VECTORS], "lat double, lon double")
    got = with_geohash(df, "lat", "lon", "g").select("g").collect()
    assert [r.g for r in got] == [g for _, _, g in VECTORS]
    got2 = df.select(geohash("lat", "lon").alias("g")).collect()
    assert [r.g for r in got2] == [g for _, _, g in VECTORS]


def test_geohash_matches_bisection_on_grid_edges(spark):
    # Points on and next to cell edges, where floating rounding would show.
    pts = []
    for i in range(-40, 41):
        for j in range(-40, 41, 7):
            lat = i * 180.0 / 2**17 * 1013
            lon = j * 360.0 / 2**18 * 2029
            pts += [(lat % 180 - 90, lon % 360 - 180), (lat * 0.999999 % 180 - 90, lon * 1.000001 % 360 - 180)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    for p in (5, 7):
        rows = with_geohash(df, "lat", "lon", "g", p).collect()
        for r in rows:
            assert r.g == bisection_geohash(r.lat, r.lon, p), (r.lat, r.lon)


def test_geohash_null(spark):
    df = spark.createDataFrame([(None, 1.0)], "lat double, lon double")
    assert with_geohash(df, "lat", "lon", "g").first().g is None


def test_aqi(spark):
    rows = [(0.0, 0.0), (12.5, 50.0), (18.75, 75.0), (25.0, 100.0), (40.0, 100.0), (None, None)]
    df = spark.createDataFrame([(r[0],) for r in rows], "pm double")
    got = [r.a for r in df.select(aqi_simplified("pm").alias("a")).collect()]
    assert got == [r[1] for r in rows]


@pytest.mark.parametrize(
    "aqi,t,expected",
    [
        (75, 20, "HIGH_ALERT"), (75, None, "HIGH_ALERT"),
        (74.9, 31, "MODERATE_ALERT"), (50, 9.9, "MODERATE_ALERT"),
        (50, 30, "LOW_ALERT"), (50, 10, "LOW_ALERT"), (49.9, 35.1, "LOW_ALERT"), (0, 4.9, "LOW_ALERT"),
        (60, None, "LOW_ALERT"), (None, 36, "LOW_ALERT"),
        (49.9, 35, "GOOD"), (0, 5, "GOOD"), (None, 20, "GOOD"),
    ],
)
def test_health_alert(spark, aqi, t, expected):
    df = spark.createDataFrame([(None if aqi is None else float(aqi), None if t is None else float(t))], "q double, t double")
    assert df.select(health_alert("q", "t").alias("x")).first().x == expected


@pytest.mark.parametrize(
    "pm10,pm25,w,expected",
    [
        (51, 0, 21, "HIGH"), (50, 0, 21, "MODERATE"), (51, 0, 20, "MODERATE"), (31, 0, 11, "MODERATE"),
        (0, 15.1, 0, "MODERATE"), (30, 15, 11, "LOW"), (31, 15, 10, "LOW"), (None, None, None, "LOW"),
    ],
)
def test_allergy_risk(spark, pm10, pm25, w, expected):
    vals = tuple(None if v is None else float(v) for v in (pm10, pm25, w))
    df = spark.createDataFrame([vals], "a double, b double, c double")
    assert df.select(allergy_risk("a", "b", "c").alias("x")).first().x == expected


@pytest.mark.parametrize(
    "aqi,t,r,w,expected",
    [
        (0, 15, 0, 30, 100), (0, 30, 0, 30, 100), (1, 20, 0, 0, 99), (40, 35, 0, 0, 70), (40, 10, 0, 0, 72),
        (0, 20, 0.5, 0, 95), (0, 20, 9, 0, 80), (0, 20, 0, 42, 88), (100, 45, 5, 60, 0),
        (40, None, 0, None, 80), (None, 20, 0, 0, None),
    ],
)
def test_outdoor_score(spark, aqi, t, r, w, expected):
    vals = tuple(None if v is None else float(v) for v in (aqi, t, r, w))
    df = spark.createDataFrame([vals], "q double, t double, r double, w double")
    assert df.select(outdoor_score("q", "t", "r", "w").alias("x")).first().x == expected


def test_haversine(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (10.0, 20.0, 10.0, 20.0)], "a double, b double, c double, d double")
    got = [r.x for r in df.select(haversine_m("a", "b", "c", "d").alias("x")).collect()]
    assert abs(got[0] - 111194.93) < 1.0
    assert got[1] == 0.0
    assert df.select(F.lit(1)).count() == 2
