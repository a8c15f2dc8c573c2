"""Registered points as of a day against a plain search."""

from collections import defaultdict

import pytest

from aerolake.plans import daily
from tests.conftest import sf_dir

FEEDS = ("historical", "forecast", "air_quality")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_points_in_force_on_each_day(spark, scale):
    plain = lambda city: "_".join(city.lower().split())
    points = defaultdict(list)
    for r in spark.read.parquet(f"{sf_dir(scale)}/locations.parquet").collect():
        if r.latitude is not None and r.longitude is not None:
            points[plain(r.city)].append((r.added_on, r.point_id, r.latitude, r.longitude))
    days = {(plain(r.city), r.date_retrieved) for f in FEEDS for r in spark.read.parquet(f"{sf_dir(scale)}/{f}_hourly.parquet").select("city", "date_retrieved").distinct().collect()}
    wanted = {(city, day, *max((p for p in points[city] if p[0] <= day), default=(None,) * 4)[1:]) for city, day in days}
    found = [tuple(r) for r in daily.city_points_as_of(spark, sf_dir(scale)).collect()]
    assert len(found) == len(days) and set(found) == wanted
