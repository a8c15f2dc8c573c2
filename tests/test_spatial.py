"""Spatial jobs against brute-force searches over every pair."""

import math
import random

import pytest
from pyspark.sql import functions as F

from aerolake.operators import nearest
from aerolake.operators import spatial as ops
from aerolake.plans import spatial
from aerolake.plans import spatial_sql as sql
from tests.conftest import sf_dir
from tests.helpers import assert_same_rows, duckdb_rows


@pytest.mark.parametrize(
    "job,statement",
    [
        (spatial.nearest_stations, sql.NEAREST_STATIONS_SQL),
        (spatial.nearest_location_per_station, sql.NEAREST_LOCATION_PER_STATION_SQL),
        (spatial.nearby_city_pairs, sql.NEARBY_CITY_PAIRS_SQL),
        (spatial.station_primary_names, sql.STATION_PRIMARY_NAMES_SQL),
    ],
    ids=["nearest_stations", "nearest_location_per_station", "nearby_city_pairs", "station_primary_names"],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_brute_force(spark, job, statement, scale):
    assert_same_rows(job(spark, sf_dir(scale)).collect(), duckdb_rows(statement, scale), rel=1e-7)


def test_radius_join_broadcasts_no_fanned_out_points(spark, capsys):
    stations = ops.located_stations(spark.read.parquet(f"{sf_dir('sf0.01')}/weather_stations.parquet"))
    side = lambda name: stations.select(F.col("station_id").alias(name), F.col("latitude").alias(f"{name}_lat"), F.col("longitude").alias(f"{name}_lon"))
    ops.radius_join(side("q"), side("p"), 5_000.0).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_radius_join_near_pole_and_date_line(spark):
    # Made-up points around the date line and near the north pole.
    cities = spark.createDataFrame(
        [("east", 10.0, 179.95), ("pole", 89.9, 0.0), ("south", -60.0, -179.99)], "city string, latitude double, longitude double"
    )
    stations = spark.createDataFrame(
        [("s1", [], 10.0, -179.95), ("s2", [], 89.95, 179.0), ("s3", [], -60.01, 179.99), ("s4", [], 0.0, 0.0)],
        "station_id string, names array<struct<lang:string,name:string>>, latitude double, longitude double",
    )
    got = {(r.city, r.station_id) for r in ops.nearest_stations(cities, stations, 50, 100_000.0).collect()}
    assert got == {("east", "s1"), ("pole", "s2"), ("south", "s3")}


def made_points(rng, n):
    """Points all over the globe, at its seams, and most of them in one city or in the same place."""
    seams = [(90.0, 10.0), (90.0, -170.0), (-90.0, 0.0), (0.0, 180.0), (0.0, -180.0), (0.0, 179.999), (None, 3.0), (3.0, None)]
    spread = [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(n // 5)]
    return seams + spread + [(48.2 + rng.gauss(0, 0.05), 16.4 + rng.gauss(0, 0.05)) for _ in range(n)] + [(48.2, 16.4)] * 90


@pytest.mark.parametrize("k, radius_m", [(1, math.inf), (7, math.inf), (100, 3_000.0), (3, 2_000_000.0)])
def test_nearest_points_equal_brute_force(spark, k, radius_m):
    rng = random.Random(k)
    queries, points = made_points(rng, 60), made_points(rng, 1_500)
    frame = lambda rows, name, side: spark.createDataFrame([(i, *p) for i, p in enumerate(rows)], f"{name} int, {side}_lat double, {side}_lon double")
    found = {}
    for r in nearest.nearest_points(frame(queries, "query", "q"), frame(points, "point", "p"), k, radius_m).collect():
        found.setdefault(r["query"], {})[r["rank"]] = r.distance_m

    def distance(a, b):
        (la, lo), (lb, lp) = ([math.radians(v) for v in p] for p in (a, b))
        h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
        return 2 * 6_371_000.0 * math.asin(math.sqrt(min(1.0, h)))

    for i, q in enumerate(queries):
        own = sorted(distance(q, p) for p in points if None not in p) if None not in q else []
        assert [found.get(i, {}).get(r) for r in range(1, k + 1)][: len(found.get(i, {}))] == pytest.approx([d for d in own if d <= radius_m][:k], abs=1e-3)


def test_connected_regions_match_union_find(spark):
    stations = spark.read.parquet(f"{sf_dir('sf0.01')}/weather_stations.parquet")
    got = {r.station_id: (r.region, r.region_size) for r in spatial.connected_station_regions(spark, sf_dir("sf0.01")).collect()}
    pts = [(r.station_id, r.latitude, r.longitude) for r in stations.collect() if r.latitude is not None and r.longitude is not None]
    import math

    parent = {p[0]: p[0] for p in pts}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def dist(a, b):
        la1, lo1, la2, lo2 = map(math.radians, (a[1], a[2], b[1], b[2]))
        h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
        return 2 * 6371000.0 * math.asin(math.sqrt(min(1.0, h)))

    for i in range(len(pts)):
        for j in range(i + 1, len(pts)):
            if dist(pts[i], pts[j]) <= 5000.0:
                a, b = find(pts[i][0]), find(pts[j][0])
                if a != b:
                    parent[max(a, b)] = min(a, b)
    groups = {}
    for p in pts:
        groups.setdefault(find(p[0]), []).append(p[0])
    expected = {m: (min(g), len(g)) for g in groups.values() for m in g}
    assert got == expected


def test_location_clusters_settle(spark):
    rng = random.Random(5)
    points = [(f"c{i}", rng.uniform(-60, 60), rng.uniform(-180, 180)) for i in range(400)]
    cities = spark.createDataFrame(points, "city string, latitude double, longitude double").coalesce(1).checkpoint()
    centres = lambda steps: {r.city: (round(r.center_latitude, 6), round(r.center_longitude, 6)) for r in ops.location_clusters(cities, 5, max_iter=steps).collect()}
    assert centres(1) == centres(200)
