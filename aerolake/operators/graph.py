"""Connected components of link graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """Smallest id reachable from every linked node: ``node, component``.

    Alternates large-star and small-star steps: each node hands the smallest of its
    neighbours to its larger neighbours, then to its smaller ones, until every
    component is a star around its smallest node. The number of rounds grows with
    the logarithm of the longest chain, and the rounds end only when nothing changes.
    No round has more links than there were. Self links and links with a null end are
    ignored; nodes without links do not appear.
    """
    low, high = F.least(a, b), F.greatest(a, b)
    pairs = links.where(F.col(a) != F.col(b)).select(high.alias("u"), low.alias("v")).distinct().checkpoint()
    before = None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.expr("sum(cast(xxhash64(u, v) as decimal(38, 0)))")).first()
        if state == before:
            return _stars(pairs)
        before = state
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where(F.col("v") > F.col("u")).join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lower = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(lower, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = moved.unionByName(lower.select("u", F.col("m").alias("v"))).distinct().checkpoint()


def _stars(pairs: DataFrame) -> DataFrame:
    roots = pairs.select(F.col("v").alias("node")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))
