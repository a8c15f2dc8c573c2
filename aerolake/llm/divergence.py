"""How far the sources of a language differ in the terms they use.

A term is a run of letters: ASCII letters in lower case, and any character beyond ASCII.
``bytes.translate`` lowers letters and blanks everything else in one pass, ``bytes.split``
gives the terms, and a ``Counter`` per document says how often each occurs and, by its keys,
in which documents. Only terms found in enough documents of their language are kept.

Each source gives each kept term a probability in billionths, with one occurrence added so
that none is zero. Two sources differ by the sum over all kept terms of ``(p - q)^2 / q``.
All sums are whole numbers, so reruns and other partitions give the same result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.ranking import ranked
from aerolake.llm.tokens import slices
from aerolake.session import new_store

LEAST_DOCUMENTS = 3
SCALE = 1_000_000_000
COUNTED_TERMS = 400_000  # a task hands on its counts when it holds so many; they are added up afterwards
PROFILES_PER_SLICE = 20_000
CELLS = 2_000_000  # numbers that a comparison holds at a time

TERM_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))


def terms(text: str) -> list[bytes]:
    return text.encode().translate(TERM_BYTES).split()


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences and documents, in parts that are still to be added up."""

    def rows(counts: dict) -> pa.RecordBatch:
        flat = [(lang, source, term, n, d) for (lang, source), (occurrences, documents) in counts.items() for (term, n), d in zip(occurrences.items(), documents.values())]
        columns = zip(*flat) if flat else [[]] * 5
        kinds = (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["lang", "source", "term", "n", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held = defaultdict(lambda: (Counter(), Counter())), 0
        for whole in batches:
            for batch in slices(whole, "text"):
                for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
                    occurrences, documents = counts[lang, source]
                    held -= len(documents)
                    own = Counter(terms(text))
                    for term, n in own.items():
                        occurrences[term] += n
                    documents.update(own.keys())
                    held += len(documents)
                    if held > COUNTED_TERMS:
                        yield rows(counts)
                        counts.clear()
                        held = 0
        yield rows(counts)

    filled = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = filled.mapInArrow(run, "lang string, source string, term binary, n bigint, docs bigint")
    return counted.withColumn("term", F.col("term").cast("string"))


def kept_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """``lang, term, n, by_source``: terms found in at least ``least`` documents, with each source's occurrences."""
    # Dealt by language and term once; both sums then need no further exchange.
    by_source = term_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = by_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.array_sort(F.collect_list(F.struct("source", "n"))).alias("by_source"))
    return by_term.where(F.col("docs") >= least).drop("docs")


def source_totals(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """``lang, source, words, lang_words, terms`` for every source of every language, also those without kept terms."""
    groups = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    words = kept.select("lang", F.inline("by_source")).groupBy("lang", "source").agg(F.sum("n").alias("words"))
    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_words"), F.count(F.lit(1)).alias("terms"))
    zero = {c: F.coalesce(c, F.lit(0)) for c in ("words", "lang_words", "terms")}
    return groups.join(words, ["lang", "source"], "left").join(langs, "lang", "left").withColumns(zero)


def share(count: str, words: str) -> Column:
    """A term's probability in billionths, rounded down, plus one."""
    return F.expr(f"1 + ({SCALE} * ({count} + 1)) div ({words} + terms)")


def distances(p: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each two columns ``a, b`` the weighted sum over rows of ``(p[a] - p[b])^2 // p[b]``."""
    out = np.zeros((p.shape[1],) * 2, dtype=np.int64)
    for a in range(p.shape[1]):
        gap = p[:, a, None] - p
        out[a] = weights @ (gap * gap // p)
    return out


def source_pairs(kept: DataFrame, totals: DataFrame) -> DataFrame:
    """``lang, source, item, value``: each two sources of a language and how far they differ over all kept terms.

    Terms with the same counts in all sources count as one with a weight. They are dealt to
    slices, each of which compares all sources of its language over its own terms.
    """
    profiles = kept.groupBy("lang", "by_source").agg(F.count(F.lit(1)).alias("weight")).checkpoint()
    n_slices = profiles.count() // PROFILES_PER_SLICE + 1
    dealt = profiles.withColumn("slice", F.pmod(F.xxhash64("by_source"), F.lit(n_slices)))
    sources = totals.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(n_slices - 1)).cast("array<bigint>")))

    def compare(key: tuple, terms: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        sources = sources.sort_values("source", ignore_index=True)
        names, words = sources["source"].tolist(), sources["words"].to_numpy()
        place, value = {s: k for k, s in enumerate(names)}, np.zeros((len(names),) * 2, dtype=np.int64)
        step = max(1, CELLS // max(1, len(names)))
        for start in range(0, len(terms), step):
            part = terms.iloc[start : start + step]
            counts = np.zeros((len(part), len(names)), dtype=np.int64)
            for row, own in enumerate(part["by_source"]):
                for x in own:
                    counts[row, place[x["source"]]] = x["n"]
            value += distances(1 + SCALE * (counts + 1) // (words + sources["terms"].iloc[0]), part["weight"].to_numpy())
        a, b = np.nonzero(~np.eye(len(names), dtype=bool))
        named = np.array(names, dtype=object)
        return pd.DataFrame({"lang": key[0], "source": named[a], "item": named[b], "value": value[a, b]})

    parts = dealt.groupBy("lang", "slice").cogroup(sources.groupBy("lang", "slice")).applyInPandas(compare, "lang string, source string, item string, value bigint")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_terms(kept: DataFrame, totals: DataFrame) -> DataFrame:
    """``lang, source, item, value``: terms that a source uses more often than its language does."""
    used = kept.select("lang", "term", F.col("n").alias("lang_n"), F.inline("by_source")).join(totals, ["lang", "source"])
    rated = used.select("lang", "source", F.col("term").alias("item"), share("n", "words").alias("p"), share("lang_n", "lang_words").alias("q"))
    return rated.where("p > q").select("lang", "source", "item", F.expr("((p - q) * (p - q)) div q").alias("value"))


def audit(docs: DataFrame, top_terms: int = 200) -> DataFrame:
    """``lang, source, part, item, value, rank`` for ``docs`` (text, lang, source).

    Part ``pair`` ranks the other sources of the language by how far this one is from them. Part
    ``term`` ranks the ``top_terms`` terms that set it apart from its language. Null texts, languages and
    sources count as empty ones, repeated rows as further documents; other columns are ignored. A source without kept
    terms has pairs and no terms. No documents give no rows.
    """
    path = new_store(docs.sparkSession, "divergence")
    kept_terms(docs).write.parquet(f"{path}/terms")
    kept = docs.sparkSession.read.parquet(f"{path}/terms")
    # Stored, so that Spark knows its size when it picks the joins.
    source_totals(docs, kept).write.parquet(f"{path}/sources")
    totals = docs.sparkSession.read.parquet(f"{path}/sources")
    group, order = ["lang", "source"], [F.col("value").desc(), F.col("item")]
    pairs = ranked(source_pairs(kept, totals), group, order, "item").withColumn("part", F.lit("pair"))
    terms = ranked(source_terms(kept, totals), group, order, "item", top_terms).withColumn("part", F.lit("term"))
    return pairs.unionByName(terms).select("lang", "source", "part", "item", "value", "rank")
