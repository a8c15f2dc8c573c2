"""Ranks within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 64


def ranked(rows: DataFrame, groups: list[str], order: list[Column], item: str, limit: int | None = None) -> DataFrame:
    """``rows`` with their ``rank`` in each group, from 1, or only the first ``limit`` of each.

    With a limit, rows are first ranked within parts of their group, dealt by ``item``, so that no task has to sort
    a whole group. ``order`` must leave no ties for the ranks to be the same in every run.
    """
    rank = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    if limit is None:
        return rows.withColumn("rank", rank(*groups))
    first = rows.withColumn("rank", rank(*groups, F.pmod(F.xxhash64(item), F.lit(PARTS)))).where(F.col("rank") <= limit)
    return first.withColumn("rank", rank(*groups)).where(F.col("rank") <= limit)
