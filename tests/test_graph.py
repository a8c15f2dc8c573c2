"""Connected components, and the station regions built on them."""

import math

from aerolake.operators.graph import connected_components
from aerolake.operators.spatial import connected_station_regions, nearest_stations


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1000)] + [(2001, 2000), (2000, 2000), (5, None)], "src int, dst int")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1001)}, 2000: 2000, 2001: 2000}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "src int, dst int")).count() == 0


def _metres(a, b):
    p, q = map(math.radians, (a[0], b[0]))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def test_regions_equal_brute_force(spark):
    # Rows of stations 1 to 6 km apart, dense clumps, the equator, the date line and a pole.
    points = [(10 + i * 0.03, 20 + (i % 3) * 0.02) for i in range(40)] + [(50 + i * 1e-4, 8.0) for i in range(30)]
    points += [(0.01 * i - 0.05, 100.0) for i in range(10)] + [(5.0, 179.99), (5.0, -179.99), (90.0, 0.0), (89.99, 120.0), (89.99, -60.0)]
    rows = [(f"{i:03}", lat, lon) for i, (lat, lon) in enumerate(points)]
    label = list(range(len(points)))
    for _ in points:
        for i, a in enumerate(points):
            for j, b in enumerate(points[:i]):
                if label[i] != label[j] and _metres(a, b) <= 5_000:
                    label = [min(label[i], label[j]) if x in (label[i], label[j]) else x for x in label]
    stations = spark.createDataFrame(rows, "station_id string, latitude double, longitude double")
    found = {r.station_id: (r.region, r.region_size) for r in connected_station_regions(stations).collect()}
    assert found == {f"{i:03}": (f"{x:03}", label.count(x)) for i, x in enumerate(label)}


def test_station_at_the_pole_is_found(spark):
    stations = spark.createDataFrame([("a", [("en", "Pole")], 90.0, 0.0)], "station_id string, names array<struct<lang: string, name: string>>, latitude double, longitude double")
    cities = spark.createDataFrame([("north", 89.9, 10.0)], "city string, latitude double, longitude double")
    assert [r.station_id for r in nearest_stations(cities, stations).collect()] == ["a"]
