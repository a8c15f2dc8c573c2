"""Spatial search over cities and stations without cross joins.

Radius search is an equi-join on grid cells: each indexed point is keyed by
its cell, each query point is fanned out over the cells that can hold points
within the radius (wider in longitude towards the poles, wrapping at ±180°,
every longitude cell next to a pole), and only the candidates found that way
get an exact haversine test. Work grows with the number of points near each
query point, never with the product of the two tables.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions import EARTH_RADIUS_M, haversine_m
from aerolake.functions.geo import with_geohash
from aerolake.operators.graph import connected_components
from aerolake.operators.nearest import nearest_points


def _grid(radius_m: float) -> tuple[float, int]:
    """Cell size in degrees (at least the radius as an arc) and the number of longitude cells."""
    d = min(180.0, math.degrees(radius_m / EARTH_RADIUS_M))
    d = 180.0 / math.floor(180.0 / d)  # divide both axes evenly
    return d, int(round(360.0 / d))


def _cell_key(df: DataFrame, lat: str, lon: str, d: float, n_lon: int) -> DataFrame:
    last = int(round(180.0 / d)) - 1  # the pole itself belongs to the last row of cells
    return df.withColumn("_cy", F.least(F.floor((F.col(lat) + F.lit(90.0)) / F.lit(d)).cast("int"), F.lit(last))).withColumn(
        "_cx", F.pmod(F.floor((F.col(lon) + F.lit(180.0)) / F.lit(d)).cast("int"), F.lit(n_lon))
    )


def _probe_cells(df: DataFrame, lat: str, lon: str, radius_m: float, d: float, n_lon: int) -> DataFrame:
    """Fan each query point out over every cell that may hold a point within ``radius_m``."""
    n_lat = int(round(180.0 / d))
    dlat = math.degrees(radius_m / EARTH_RADIUS_M)
    lo = F.greatest(F.lit(0), F.floor((F.col(lat) - F.lit(dlat) + F.lit(90.0)) / F.lit(d)).cast("int"))
    hi = F.least(F.lit(n_lat - 1), F.floor((F.col(lat) + F.lit(dlat) + F.lit(90.0)) / F.lit(d)).cast("int"))
    # Widest parallel the disc reaches decides how many longitude cells it spans.
    max_abs_lat = F.least(F.lit(90.0), F.abs(F.col(lat)) + F.lit(dlat))
    cos_min = F.cos(F.radians(max_abs_lat))
    ratio = F.sin(F.lit(radius_m / EARTH_RADIUS_M)) / cos_min
    span_deg = F.when((cos_min <= 1e-12) | (ratio >= 1.0), F.lit(180.0)).otherwise(F.degrees(F.asin(ratio)))
    m = F.ceil(span_deg / F.lit(d)).cast("int") + 1
    cx = F.floor((F.col(lon) + F.lit(180.0)) / F.lit(d)).cast("int")
    all_lon = (2 * m + 1) >= n_lon
    lon_cells = F.when(all_lon, F.sequence(F.lit(0), F.lit(n_lon - 1))).otherwise(
        F.transform(F.sequence(cx - m, cx + m), lambda k: F.pmod(k, F.lit(n_lon)))
    )
    return (
        df.withColumn("_cy", F.explode(F.sequence(lo, hi)))
        .withColumn("_cx", F.explode(F.array_distinct(lon_cells)))
    )


def radius_join(
    queries: DataFrame,
    points: DataFrame,
    radius_m: float,
    q_lat: str = "q_lat",
    q_lon: str = "q_lon",
    p_lat: str = "p_lat",
    p_lon: str = "p_lon",
) -> DataFrame:
    """Every (query, point) pair within ``radius_m`` metres, with ``distance_m``.

    Column names of the two sides must not collide apart from the coordinates given.
    """
    d, n_lon = _grid(radius_m)
    q = _probe_cells(queries, q_lat, q_lon, radius_m, d, n_lon)
    p = _cell_key(points, p_lat, p_lon, d, n_lon)
    # Fanned out, the queries are many times larger than their table, which is what Spark goes by when it broadcasts a side.
    j = q.hint("merge").join(p, ["_cy", "_cx"], "inner").drop("_cy", "_cx")
    j = j.withColumn("distance_m", haversine_m(q_lat, q_lon, p_lat, p_lon))
    return j.where(F.col("distance_m") <= F.lit(float(radius_m)))


def located_stations(stations: DataFrame) -> DataFrame:
    return stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def nearest_stations(cities: DataFrame, stations: DataFrame, k: int = 50, radius_m: float = 100_000.0) -> DataFrame:
    """Per city the up to ``k`` nearest stations within ``radius_m``, ranked by distance then id."""
    q = cities.select(F.col("city").alias("query"), F.col("latitude").alias("q_lat"), F.col("longitude").alias("q_lon"))
    p = stations.select(F.col("station_id").alias("point"), F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"))
    near = nearest_points(q, p, k, radius_m)
    names = stations.select(F.col("station_id").alias("point"), F.get(F.col("names"), 0).getField("name").alias("name"))
    return near.join(names, "point").select(F.col("query").alias("city"), "rank", F.col("point").alias("station_id"), "distance_m", "name")


def nearest_location_per_station(cities: DataFrame, stations: DataFrame) -> DataFrame:
    """Assign every located station to its nearest city, however far away."""
    q = stations.select(F.col("station_id").alias("query"), F.col("latitude").alias("q_lat"), F.col("longitude").alias("q_lon"))
    p = cities.select(F.col("city").alias("point"), F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"))
    return nearest_points(q, p, 1).select(F.col("query").alias("station_id"), F.col("point").alias("city"), "distance_m")


def nearby_city_pairs(cities: DataFrame, radius_m: float = 25_000.0) -> DataFrame:
    """Unordered pairs of different cities within ``radius_m`` metres, ``city_a < city_b``."""
    q = cities.select(F.col("city").alias("city_a"), F.col("latitude").alias("q_lat"), F.col("longitude").alias("q_lon"))
    p = cities.select(F.col("city").alias("city_b"), F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"))
    return radius_join(q, p, radius_m).where(F.col("city_a") < F.col("city_b")).select("city_a", "city_b", "distance_m")


def _linked_cell(lat: str, lon: str, link_m: float) -> Column:
    """A cell so small that any two points in it lie within ``link_m`` of each other."""
    side = math.degrees(link_m / EARTH_RADIUS_M) * 0.7  # below 1 / sqrt(2), for the diagonal
    row = F.floor((F.col(lat) + F.lit(90.0)) / F.lit(side))
    # Longitude is widest at the row's edge that is nearer to the equator.
    south, north = row * side - 90.0, (row + 1) * side - 90.0
    nearest = F.when((south <= 0) & (north >= 0), F.lit(0.0)).otherwise(F.least(F.abs(south), F.abs(north)))
    step = F.lit(side) / F.greatest(F.cos(F.radians(nearest)), F.lit(1e-6))
    return F.xxhash64(row, F.floor((F.col(lon) + F.lit(180.0)) / step))


def connected_station_regions(stations: DataFrame, link_m: float = 5_000.0) -> DataFrame:
    """Regions of stations linked by chains of stations at most ``link_m`` apart.

    Stations of one small cell are all within ``link_m`` of each other, so each is linked to the
    cell's first station only, and two cells are linked by one of their pairs at most.
    A dense area thus adds a link per station, not per pair.
    """
    located = located_stations(stations).withColumn("cell", _linked_cell("latitude", "longitude", link_m))
    first = located.groupBy("cell").agg(F.min("station_id").alias("dst"))
    inside = located.join(first, "cell").select(F.col("station_id").alias("src"), "dst")
    side = lambda name, prefix: located.select(
        F.col("station_id").alias(name), F.col("cell").alias(f"{name}_cell"), F.col("latitude").alias(f"{prefix}_lat"), F.col("longitude").alias(f"{prefix}_lon")
    )
    across = radius_join(side("src", "q"), side("dst", "p"), link_m).where(F.col("src_cell") < F.col("dst_cell"))
    across = across.groupBy("src_cell", "dst_cell").agg(F.min(F.struct("src", "dst")).alias("link")).select("link.src", "link.dst")
    linked = connected_components(inside.unionByName(across)).withColumnRenamed("node", "station_id")
    regions = located.select("station_id").join(linked, "station_id", "left").select("station_id", F.coalesce("component", "station_id").alias("region"))
    sizes = regions.groupBy("region").agg(F.count(F.lit(1)).alias("region_size"))
    return regions.join(sizes, "region").select("station_id", "region", "region_size")


def station_density_cells(stations: DataFrame, precision: int = 5) -> DataFrame:
    """Stations per geohash cell of ``precision`` characters, and how many have an elevation."""
    located = with_geohash(located_stations(stations), "latitude", "longitude", "cell", precision)
    return located.groupBy("cell").agg(
        F.count(F.lit(1)).alias("stations"), F.count("elevation_m").alias("with_elevation")
    )


def station_primary_names(stations: DataFrame) -> DataFrame:
    """Each station's first listed name and its language, the number of names, and non-ASCII text."""
    first = F.get(F.col("names"), 0)
    name = first.getField("name")
    return stations.select(
        "station_id",
        first.getField("lang").alias("name_language"),
        name.alias("name"),
        F.size("names").alias("name_count"),
        F.when(name.isNotNull(), name.rlike("[^\\x00-\\x7F]")).alias("non_ascii"),
    )


def location_clusters(cities: DataFrame, k: int = 5, seed: int = 7, max_iter: int = 50) -> DataFrame:
    """Cluster city points into ``k`` groups with k-means on unit vectors of the sphere.

    Points are mapped to 3-D unit vectors, so clusters are not distorted near
    the poles or split at ±180°. Returns each city's cluster, the cluster
    centre as latitude and longitude, and the great-circle distance to it.
    Clusters still moving after ``max_iter`` steps get twice as many, until they settle.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    lat, lon = F.radians("latitude"), F.radians("longitude")
    xyz = cities.select(
        "city", "latitude", "longitude",
        (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"),
    )
    feats = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(xyz)
    fit = lambda steps: KMeans(k=k, seed=seed, maxIter=steps, featuresCol="features", predictionCol="cluster").fit(feats)
    model = fit(max_iter)
    while model.summary.numIter >= max_iter:  # the same seed takes the same steps again and goes on
        max_iter = max(1, 2 * max_iter)
        model = fit(max_iter)
    assigned = model.transform(feats)
    centres = model.clusterCenters()
    rows = []
    for i, c in enumerate(centres):
        norm = math.sqrt(sum(v * v for v in c)) or 1.0
        x, y, z = (v / norm for v in c)
        rows.append((i, math.degrees(math.asin(max(-1.0, min(1.0, z)))), math.degrees(math.atan2(y, x))))
    spark = cities.sparkSession
    centre_df = spark.createDataFrame(rows, "cluster int, center_latitude double, center_longitude double")
    out = assigned.join(F.broadcast(centre_df), "cluster")
    return out.select(
        "city",
        "cluster",
        "latitude",
        "longitude",
        "center_latitude",
        "center_longitude",
        haversine_m("latitude", "longitude", "center_latitude", "center_longitude").alias("distance_to_center_m"),
    )
