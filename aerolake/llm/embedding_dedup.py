"""Near-duplicate embeddings by Euclidean p-stable hashing.

Normalised vectors are projected on random normal directions, shifted and cut into steps
of a fixed width. The steps of several directions together are a bucket, and there are
several tables of buckets. Vectors that share a bucket in any table are compared by their
exact cosine. The number of directions follows from the number of vectors, so that buckets of
unrelated vectors stay small, and the number of tables from the recall that is wanted at the threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.operators.graph import connected_components

WIDTH = 1.5
RECALL = 0.95
TILE = 1024  # vectors that are compared with as many others at once
GROUP_ROWS = 8192  # rows that a task gets at once, on average
LEAST_DIRECTIONS = 8
BUCKET_STRANGERS = 32  # unrelated vectors that may share a bucket


def collision(distance: float, width: float = WIDTH) -> float:
    """Chance that two vectors at a Euclidean distance fall on the same step of one direction."""
    r = width / distance
    return math.erf(r / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


@dataclass(frozen=True)
class Tables:
    """How many tables there are, and how many directions each has."""

    directions: int
    tables: int

    @classmethod
    def suited_to(cls, n_vectors: int, threshold: float, recall: float = RECALL) -> Tables:
        near, far = collision(math.sqrt(2 - 2 * threshold)), collision(math.sqrt(2))
        directions = max(LEAST_DIRECTIONS, math.ceil(math.log(max(1, n_vectors / BUCKET_STRANGERS)) / -math.log(far)))
        return cls(directions, math.ceil(math.log(1 - recall) / math.log(1 - near**directions)))

    def buckets(self, unit: np.ndarray, seed: int = 5) -> np.ndarray:
        """The bucket of each vector in each table, as 64-bit numbers."""
        rng = np.random.default_rng([seed, unit.shape[1]])
        n = self.tables * self.directions
        steps = np.floor((unit @ rng.standard_normal((unit.shape[1], n)) + rng.uniform(0, WIDTH, n)) / WIDTH).astype(np.int64)
        mix = rng.integers(1, 1 << 62, self.directions, dtype=np.int64) | 1
        return (steps.reshape(len(unit), self.tables, self.directions) * mix).sum(axis=2)


def _unit(values: pd.Series) -> np.ndarray:
    x = np.stack(values.to_numpy()).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _local_groups(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest place that links (a, b) connect with each of n places."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(threshold: float):
    """Links that were first found in their table: how many each row has, and a row that they connect it with."""

    def bucket(row, unit, keys, tile, table: int, two: bool):
        near = unit @ unit.T >= threshold
        a, b = np.nonzero(np.triu(near, 1))
        if two:  # pairs within a tile are compared elsewhere
            across = tile[a] != tile[b]
            a, b = a[across], b[across]
        if table and len(a):
            blocks = range(0, len(a), 100_000)
            met = np.concatenate([(keys[a[i : i + 100_000], :table] == keys[b[i : i + 100_000], :table]).any(axis=1) for i in blocks])
            a, b = a[~met], b[~met]
        if not len(a):
            return None
        links = np.bincount(a, minlength=len(row)) + np.bincount(b, minlength=len(row))
        linked = links > 0
        return row[linked], links[linked], row[_local_groups(len(row), a, b)][linked]

    def run(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, same in group.groupby(group["v"].map(len)):
            same = same.sort_values("part")
            unit, keys = _unit(same["v"]), np.stack(same["keys"].to_numpy())
            row, part, tile, table, two = (same[c].to_numpy() for c in ("row", "part", "tile", "table", "two"))
            edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
            for i, j in zip(edges, edges[1:]):
                if j - i > 1 and (new := bucket(row[i:j], unit[i:j], keys[i:j], tile[i:j], int(table[i]), bool(two[i]))):
                    found.append(new)
        columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, np.int64)] * 3
        return pd.DataFrame(dict(zip(("row", "links", "peer"), columns)))

    return run


def near_duplicates(vectors: DataFrame, threshold: float = 0.9, recall: float = RECALL) -> DataFrame:
    """Links and group of every row of ``vectors`` (vec_id, embedding): ``vec_id, n_links, component_id``.

    Two rows are linked if their cosine, in double precision, is at least ``threshold``; a pair
    right at it is found with probability ``recall`` and nearer ones almost surely. ``n_links``
    counts the other rows linked directly, and ``component_id`` is the smallest vec_id that links reach.
    Vectors that are null, zero or hold null or non-finite components have no links, and
    vectors of different lengths aren't compared. Repeated rows are vectors of their own.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").alias("v")).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    sound = rows.where(F.coalesce(finite, F.lit(False)))
    n_sound = sound.count()
    tables = Tables.suited_to(n_sound, threshold, recall)

    @F.pandas_udf("array<bigint>")
    def buckets(v: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(v), dtype=object)
        for _, same in v.groupby(v.map(len)):
            for i, b in zip(same.index, tables.buckets(_unit(same))):
                out[i] = b
        return out

    keyed = sound.select("row", "v", buckets("v").alias("keys")).checkpoint()
    placed = keyed.select("row", "v", "keys", F.posexplode("keys").alias("table", "key")).withColumn("key", F.xxhash64("table", "key", F.size("v")))
    # A bucket of more than a tile's rows is compared tile by tile, in as many parts as it has pairs of tiles.
    counts = keyed.select(F.size("v").alias("size"), F.posexplode("keys").alias("table", "key")).groupBy(F.xxhash64("table", "key", "size").alias("key")).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.where(F.col("n") > 1).withColumn("tiles", F.ceil(F.col("n") / TILE).cast("int")).drop("n")
    dealt = placed.join(counts, "key").withColumn("tile", F.pmod(F.xxhash64("row"), F.col("tiles")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    part = F.xxhash64("key", F.least("tile", "other"), F.greatest("tile", "other"))
    dealt = dealt.select("row", "v", "keys", "table", "tile", (F.col("tile") != F.col("other")).alias("two"), part.alias("part"))
    n_groups = max(1, n_sound * tables.tables // GROUP_ROWS)
    found = dealt.groupBy(F.pmod("part", F.lit(n_groups))).applyInPandas(_compare(threshold), "row bigint, links bigint, peer bigint").checkpoint()

    links = found.groupBy("row").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found, "row", "peer")
    names = groups.join(rows.select(F.col("row").alias("node"), "vec_id"), "node").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    named = groups.join(names, "component").select(F.col("node").alias("row"), "component_id")
    out = rows.select("row", "vec_id").join(links, "row", "left").join(named, "row", "left")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
