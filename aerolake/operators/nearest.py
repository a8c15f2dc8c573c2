"""The nearest points of every query point, at any distance and in areas of any density.

Points lie on a grid that splits each cell into 16 from level to level. A search goes down level by level:
each query keeps the cells that may still hold one of its nearest points and drops all that are farther
away than enough points it has seen already. A cell with few points is not split further. So a
city with most of all points is searched in many small cells, a far point is found in a few
steps, and no step pairs all queries with all points.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions import EARTH_RADIUS_M, haversine_m

CELL_POINTS = 64  # cells with more points are split
DEEPEST = 12  # levels; the last one has cells of about a metre
AXES = ("x", "y", "z")


def _on_sphere(lat: str, lon: str) -> dict[str, Column]:
    """The point on a sphere of radius 1, whose straight distances grow with those along the surface."""
    a, b = F.radians(lat), F.radians(lon)
    return {"x": F.cos(a) * F.cos(b), "y": F.cos(a) * F.sin(b), "z": F.sin(a)}


def _cell(level: int) -> Column:
    """Number of a point's cell; it lies in the cell of the level above that has a quarter of its row and column."""
    side = 4**level
    row = F.least(F.floor((F.col("p_lat") + 90.0) / 180.0 * side), F.lit(side - 1))
    column = F.pmod(F.floor((F.col("p_lon") + 180.0) / 360.0 * side), F.lit(side))
    return row * (1 << 30) + column


def _distances() -> dict[str, Column]:
    """Squares of the least and the greatest distance that a point of a cell can have from the query point."""
    below, above = {a: F.col(f"low_{a}") - F.col(a) for a in AXES}, {a: F.col(a) - F.col(f"high_{a}") for a in AXES}
    square = lambda c: c * c
    add = lambda parts: reduce(lambda a, b: a + b, parts)
    return {
        "least": add(square(F.greatest(below[a], above[a], F.lit(0.0))) for a in AXES),
        "most": add(square(F.greatest(F.abs(below[a]), F.abs(above[a]))) for a in AXES),
    }


def nearest_points(queries: DataFrame, points: DataFrame, k: int, radius_m: float = math.inf) -> DataFrame:
    """Up to ``k`` nearest ``points`` of each query within ``radius_m``: ``query, point, distance_m, rank``.

    ``queries`` has a unique ``query`` with ``q_lat`` and ``q_lon``, ``points`` a unique ``point`` with ``p_lat``
    and ``p_lon``; rows without coordinates are left out. Points at the same distance rank by ``point``.
    """
    queries = queries.where(F.col("q_lat").isNotNull() & F.col("q_lon").isNotNull()).select("query", "q_lat", "q_lon")
    points = points.where(F.col("p_lat").isNotNull() & F.col("p_lon").isNotNull()).select("point", "p_lat", "p_lon")
    placed = points.withColumns(_on_sphere("p_lat", "p_lon"))
    reach = 4.0 if radius_m >= math.pi * EARTH_RADIUS_M else 4 * math.sin(radius_m / EARTH_RADIUS_M / 2) ** 2
    own = Window.partitionBy("query")
    nearer = own.orderBy("most").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = ["query", "q_lat", "q_lon", *AXES, "level", "cell", "n", "least", "most"]

    open_cells = queries.withColumns({**_on_sphere("q_lat", "q_lon"), "cell": F.lit(0).cast("bigint")})
    settled = None
    for level in range(1, DEEPEST + 1):
        box = [f(a).alias(f"{name}_{a}") for a in AXES for name, f in (("low", F.min), ("high", F.max))]
        cells = placed.groupBy(_cell(level - 1).alias("above"), _cell(level).alias("cell")).agg(F.count(F.lit(1)).alias("n"), *box)
        found = open_cells.withColumnRenamed("cell", "above").select("query", "q_lat", "q_lon", *AXES, "above").join(cells, "above")
        found = found.withColumns({**_distances(), "level": F.lit(level)}).select(*state)
        seen = found if settled is None else settled.unionByName(found)
        # The k nearest lie no farther away than the cells that hold k points together.
        seen = seen.withColumn("points_before", F.sum("n").over(nearer)).withColumn("enough", F.min(F.when(F.col("points_before") >= k, F.col("most"))).over(own))
        limit = F.least(F.coalesce("enough", F.lit(4.0)), F.lit(reach)) * (1 + 1e-9) + 1e-15  # room for rounding
        kept = seen.where(F.col("least") <= limit).select(*state).checkpoint()
        final = (F.col("n") <= CELL_POINTS) | (F.col("level") < level) | F.lit(level == DEEPEST)
        settled, open_cells = kept.where(final), kept.where(~final)
        if open_cells.isEmpty():
            break

    pairs = [settled.where(F.col("level") == i).join(placed.select("point", "p_lat", "p_lon", _cell(i).alias("cell")), "cell") for i in range(1, level + 1)]
    near = reduce(DataFrame.unionByName, pairs).select("query", "point", haversine_m("q_lat", "q_lon", "p_lat", "p_lon").alias("distance_m"))
    rank = F.row_number().over(own.orderBy("distance_m", "point"))
    return near.where(F.col("distance_m") <= radius_m).withColumn("rank", rank).where(F.col("rank") <= k)
