"""Mixing sources to target weights by Pareto order sampling.

A source's target over its size is the number of copies that each of its documents
should have on average. Every document gets the whole part for certain. The rest is the
chance of one copy more for a document of average length; the odds of longer ones are better in
proportion, so that the same words come from fewer documents taken again. Documents are ranked by their
random odds over the odds of their chance: u / (1 - u) over p / (1 - p). The first of this order are
taken, as many as fill the source's target in words.

The order is cut by a histogram of about as many cells as a cell has rows, so that no
task sorts a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most_copies: int) -> DataFrame:
    """``source, source_size, target`` for each source, of ``sizes`` (source, size).

    Sources in code-point order, null last, take the weights in turn. Together they get
    ``share`` of all sizes. No target exceeds ``most_copies`` times its source's size; what is
    over goes to the other sources by weight. All sources below their limit thus have the
    same target per weight, the level, and sources reach their limit in order of limit per
    weight, so running sums over the sources find it.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double")
    limits = totals.withColumn("weight", weight).withColumn("limit", (F.col("source_size") * most_copies).cast("double"))
    limits = limits.withColumn("ratio", F.col("limit") / F.col("weight"))
    order = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(whole) * F.lit(share) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    level = limits.withColumn("level", left / open_weight)
    # The first source whose limit is above the level that is left for it and all later ones sets the level.
    reached = F.min(F.when(F.col("ratio") >= F.col("level"), F.struct("ratio", "level"))).over(whole)["level"]
    return level.select("source", "source_size", F.least("limit", F.coalesce(reached, F.lit(float("inf"))) * F.col("weight")).alias("target"))


def _order(chance: Column, length: Column, doc_id: Column, seed: int) -> Column:
    """A document's place in the Pareto order, from 0 to 1: q / (1 + q) for the ratio q of random to inclusion odds.

    ``chance`` is that of a document of average length, and ``length`` this one's in proportion to it.
    """
    u = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    random_odds, odds = u / (1 - u), chance / (1 - chance) * length
    return F.when(chance > 0, random_odds / (random_odds + odds)).otherwise(F.lit(1.0))


def source_cuts(
    sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most_copies: int = 2, seed: int = 17
) -> DataFrame:
    """What the mix takes of each source, from ``sizes`` (doc_id, source, size).

    Gives ``source, source_size, target, whole`` (certain copies)``, chance`` (of one more) and
    where the Pareto order is cut: the last document taken, and one further document that
    brings the source nearest to its target, if any does.
    """
    targets = source_targets(sizes, weights, share, most_copies)
    average = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rows = sizes.groupBy(F.col("source").alias("s")).agg(
        F.ceil(F.sqrt(F.count(F.lit(1)) / 16)).alias("cells"), F.greatest(F.avg("size"), F.lit(1e-9)).alias("average")
    )
    targets = (
        targets.withColumn("whole", F.floor(average).cast("int"))
        .withColumn("chance", average - F.col("whole"))
        .withColumn("wanted", F.col("target") - F.col("whole") * F.col("source_size"))
        .join(rows, F.col("source").eqNullSafe(F.col("s")))
        .drop("s")
        .checkpoint()
    )
    by_source = targets.select(F.col("source").alias("s"), "chance", "wanted", "cells", "average").where(F.col("chance") > 0)
    ranked = sizes.join(by_source, F.col("source").eqNullSafe(F.col("s"))).withColumn("z", _order(F.col("chance"), F.col("size") / F.col("average"), F.col("doc_id"), seed))
    ranked = ranked.withColumn("cell", F.least(F.floor(F.col("z") * F.col("cells")), F.col("cells") - 1))

    per_cell = ranked.groupBy("s", "cell").agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
    upto = Window.partitionBy("s").orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_cell = per_cell.withColumn("before", F.sum("words").over(upto) - F.col("words"))
    # Cells fill up in order; the last one that begins at or below the wanted words is cut.
    cut = per_cell.where(F.col("before") <= F.col("wanted")).groupBy("s").agg(F.max(F.struct("cell", "before")).alias("c"))
    cut = cut.select(F.col("s").alias("cut_s"), F.col("c.cell").alias("cut_cell"), F.col("c.before").alias("before"))

    within = ranked.join(cut, F.col("s").eqNullSafe(F.col("cut_s")) & (F.col("cell") == F.col("cut_cell")))
    place = F.struct("z", "doc_id")
    source = Window.partitionBy("s")
    within = within.withColumn("sum", F.col("before") + F.sum("size").over(source.orderBy("z", "doc_id")))  # ties count together
    within = within.withColumn("taken", F.col("sum") <= F.col("wanted"))
    within = within.withColumn("gap", F.col("wanted") - F.coalesce(F.max(F.when(F.col("taken"), F.col("sum"))).over(source), F.col("before")))
    off = F.abs(F.col("gap") - F.col("size"))
    last = within.groupBy("s", "cut_cell").agg(
        F.max(F.when(F.col("taken"), place)).alias("last"),
        F.min(F.when(~F.col("taken") & (off < F.col("gap")), F.struct(off.alias("off"), "z", "doc_id"))).alias("extra"),
    )
    found = last.select(F.col("s").alias("cut_s"), "cut_cell", "last", F.struct("extra.z", "extra.doc_id").alias("extra"))
    joined = targets.join(found, F.col("source").eqNullSafe(F.col("cut_s")), "left")
    return joined.select("source", "source_size", "target", "whole", "chance", "cells", "average", "cut_cell", "last", "extra").checkpoint()


def with_copies(docs: DataFrame, cuts: DataFrame, seed: int = 17, size: Column | None = None) -> DataFrame:
    """``doc`` (a row of ``docs`` as a struct), ``cut`` (its source's) and ``copies``, how often the mix takes the row.

    A row's ``size`` is its column of that name unless given as an expression over ``doc``.
    """
    size = F.col("doc.size") if size is None else size
    cut = cuts.select(F.struct("*").alias("cut"))
    both = docs.select(F.struct("*").alias("doc")).join(cut, F.col("doc.source").eqNullSafe(F.col("cut.source")))
    both = both.withColumn("z", _order(F.col("cut.chance"), size / F.col("cut.average"), F.col("doc.doc_id"), seed))
    place = F.struct("z", F.col("doc.doc_id"))
    cell = F.least(F.floor(F.col("z") * F.col("cut.cells")), F.col("cut.cells") - 1)
    more = (cell < F.col("cut.cut_cell")) | ((cell == F.col("cut.cut_cell")) & (place <= F.col("cut.last")))
    more = F.coalesce(more, F.lit(False)) | (F.coalesce(F.col("cut.extra.z") == F.col("z"), F.lit(False)) & F.col("cut.extra.doc_id").eqNullSafe(F.col("doc.doc_id")))
    return both.select("doc", "cut", (F.col("cut.whole") + F.when((F.col("cut.chance") > 0) & more, 1).otherwise(0)).alias("copies"))


def mix(docs: DataFrame, seed: int = 17, **mixture) -> DataFrame:
    """``docs`` (doc_id, text, source and any other columns) with each row as often as the mix takes it.

    Random numbers depend on doc_id and ``seed`` alone, so reruns agree, and rows that
    share a doc_id are taken together. A null source is a source of its own, and a null text has
    no words. A source's words come within half a document of its target, mostly much
    nearer. ``mixture`` is passed on to ``source_cuts``. An empty table gives no rows.
    """
    sizes = docs.select("doc_id", "source", word_count("text").alias("size")).checkpoint()
    taken = with_copies(docs, source_cuts(sizes, seed=seed, **mixture), seed, word_count("doc.text")).where(F.col("copies") > 0)
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
