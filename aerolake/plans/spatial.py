"""Spatial jobs over the location registry and the station catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators import spatial
from aerolake.operators.locations import resolved_points
from aerolake.schemas import STATION_FEED
from aerolake.sources.tables import read_input


def _cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolved_points(read_input(spark, data_dir, "locations"))


def station_search_limits(spark: SparkSession, data_dir: str) -> tuple[int, float]:
    """(k, radius in metres) of the station search, from the feed catalogue."""
    row = (
        read_input(spark, data_dir, "feed_catalog")
        .where(F.col("feed") == STATION_FEED)
        .select("max_items", "radius_m")
        .first()
    )
    if row is None or row["max_items"] is None or row["radius_m"] is None:
        return 50, 100_000.0
    return int(row["max_items"]), float(row["radius_m"])


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each resolved city, the nearest stations within the catalogue's radius, nearest first."""
    k, radius = station_search_limits(spark, data_dir)
    return spatial.nearest_stations(_cities(spark, data_dir), read_input(spark, data_dir, "weather_stations"), k, radius)


def nearest_location_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every located station with its nearest resolved city."""
    return spatial.nearest_location_per_station(_cities(spark, data_dir), read_input(spark, data_dir, "weather_stations"))


def nearby_city_pairs(spark: SparkSession, data_dir: str, radius_m: float = 25_000.0) -> DataFrame:
    """Pairs of resolved cities within ``radius_m`` of each other."""
    return spatial.nearby_city_pairs(_cities(spark, data_dir), radius_m)


def connected_station_regions(spark: SparkSession, data_dir: str, link_m: float = 5_000.0) -> DataFrame:
    """Stations grouped into regions linked by chains of stations at most ``link_m`` apart."""
    return spatial.connected_station_regions(read_input(spark, data_dir, "weather_stations"), link_m)


def station_density_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations per five-character geohash cell."""
    return spatial.station_density_cells(read_input(spark, data_dir, "weather_stations"), 5)


def station_primary_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's primary name and language."""
    return spatial.station_primary_names(read_input(spark, data_dir, "weather_stations"))


def location_clusters(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Resolved city points clustered into ``k`` spatial groups."""
    return spatial.location_clusters(_cities(spark, data_dir), k)
