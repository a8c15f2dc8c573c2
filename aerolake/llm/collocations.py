"""Phrases whose words occur together more often than their parts would suggest.

Phrases are counted by stripes: each prefix, the phrase without its last word, keys a counter
of next words. A task builds the stripes of its texts, Spark deals them by prefix and adds
them up element by element. A stripe's entries are the extensions of its prefix, and their
maximum tells whether a longer phrase stands for the prefix nearly every time.

Lengths are counted one after the other. A phrase can only be frequent if both its parts without the
first and without the last word are, so each pass leaves out phrases whose parts are known to be rare.
What a task knows of them is a bitmap of fixed size, in which a rare phrase may pass for a frequent
one but never the reverse: the counts stay exact and only the work grows with the misses.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.ranking import ranked
from aerolake.llm.tokens import slices
from aerolake.session import new_store

UNKNOWN_LANGUAGE = "und"
LEAST_COUNT = 10
SUBSUMED_PERCENT = 50
SCORE_SCALE = 1_000_000

BITS = 1 << 27  # of the bitmap of frequent phrases
STEP = 1_000_003
HOT_SHARE = 1_000  # a prefix with more than one in so many words has its stripe split,
HOT_PARTS = 256  # into so many parts

# What a byte is: part of a word (in lower case), space between words, or the end of a piece.
SPACE, BREAK = 0x20, 0x0A
BYTE_KINDS = np.array([BREAK if b in b".,;:!?\x0a\x0b\x0c\x0d" else SPACE if b in b" \t" else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)


@dataclass
class Words:
    """All words of some texts in a row: their codes, the distinct words, and which ones another follows in its piece."""

    codes: np.ndarray
    distinct: pa.Array
    followed: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts into pieces and words, on the bytes of all texts together."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    kinds, firsts = BYTE_KINDS[raw], offsets[:-1][np.diff(offsets) > 0] - offsets[0]
    inside = (kinds != SPACE) & (kinds != BREAK)
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[firsts] = inside[firsts]
    breaks = kinds == BREAK
    at = np.flatnonzero(starts)
    # A piece ends between two words where a break or the start of a text lies between them.
    piece = np.cumsum(breaks, dtype=np.int32)[at] + np.searchsorted(firsts, at, "right")
    letters = kinds[inside]
    bounds = np.append(np.cumsum(inside, dtype=np.int64)[at] - 1, len(letters))
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(bounds), pa.py_buffer(letters)]).dictionary_encode()
    return Words(words.indices.to_numpy(), words.dictionary, np.append(piece[1:] == piece[:-1], False)[: len(at)])


def phrase_bit(phrase: Column, lang: Column) -> Column:
    """The bit of a phrase in the bitmap: a polynomial over the checksums of its words."""
    words = F.split(phrase, " ", -1)
    return F.aggregate(words, F.crc32(lang.cast("binary")) % BITS, lambda bit, w: (bit * STEP + F.crc32(w.cast("binary"))) % BITS)


def bitmap_of(phrases: DataFrame) -> np.ndarray:
    """The bitmap of ``phrases`` (lang, phrase), whose size is the same for any number of them."""
    # Positions in these functions start at 1.
    bits = phrases.select((phrase_bit(F.col("phrase"), F.col("lang")) + 1).alias("bit"))
    parts = bits.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    bitmap = np.zeros(BITS // 8, np.uint8)
    for row in parts.toLocalIterator():  # at most 4,096 parts of 4 KB
        bitmap[(row.part - 1) * 4096 : row.part * 4096] = np.frombuffer(row.bits, np.uint8)
    return bitmap


def stripes(words: Words, lang: str, length: int, bitmap: np.ndarray | None, hot: set[bytes]) -> pa.RecordBatch:
    """The stripes of all phrases of ``length`` words but those with a part outside ``bitmap``."""
    codes, n = words.codes.astype(np.int64), len(words.distinct)
    sums = np.array([zlib.crc32(w) for w in words.distinct.to_pylist()], dtype=np.int64)
    found = np.ones(len(codes), dtype=bool)
    for k in range(length - 1):
        found[: len(codes) - k] &= words.followed[k:]
    if length > 1:
        bits = len(bitmap) * 8
        bit = np.full(len(codes), zlib.crc32(lang.encode()) % bits)
        for k in range(length - 1):
            bit[: len(codes) - k] = (bit[: len(codes) - k] * STEP + sums[codes[k:]]) % bits
        known = (bitmap[bit >> 3] >> (bit & 7) & 1).astype(bool)
        found[:-1] &= known[:-1] & known[1:]
    at = np.flatnonzero(found)
    prefix = np.zeros(len(at), np.int64)
    for k in range(length - 1):
        prefix = np.unique(prefix * n + codes[at + k], return_inverse=True)[1]
    first = at[np.unique(prefix, return_index=True)[1]]  # where each prefix first occurs
    pairs, counts = np.unique(prefix * n + codes[at + length - 1], return_counts=True)
    prefix, following = pairs // max(n, 1), pairs % max(n, 1)

    texts = [words.distinct.take(pa.array(codes[first + k])) for k in range(length - 1)]
    names = pc.binary_join_element_wise(*texts, pa.scalar(b" ", pa.large_binary())) if texts else pa.array([b""] * len(first), pa.large_binary())
    split = np.array([name in hot for name in names.to_pylist()], dtype=bool)
    part = np.where(split[prefix], 1 + sums[following] % HOT_PARTS, 0)
    order = np.lexsort((part, prefix))
    prefix, part, following = prefix[order], part[order], following[order]
    starts = np.flatnonzero(np.diff(prefix * (HOT_PARTS + 1) + part, prepend=-1))
    entries = pa.StructArray.from_arrays([words.distinct.take(pa.array(following)).cast(pa.binary()), pa.array(counts[order])], names=["next", "n"])
    columns = {
        "lang": pa.array([lang] * len(starts), pa.string()),
        "prefix": names.take(pa.array(prefix[starts])).cast(pa.binary()),
        "part": pa.array(part[starts]),
        "stripe": pa.ListArray.from_arrays(pa.array(np.append(starts, len(prefix)), pa.int32()), entries),
    }
    return pa.RecordBatch.from_pydict(columns)


def phrase_counts(docs: DataFrame, length: int, shorter: DataFrame | None = None) -> DataFrame:
    """``lang, phrase, n`` of all phrases of ``length`` words whose parts are in ``shorter`` (lang, phrase, n)."""
    bitmap, hot = None, {b""}
    if shorter is not None:
        bitmap = docs.sparkSession.sparkContext.broadcast(bitmap_of(shorter))  # its size is fixed
        total = shorter.agg(F.sum("n")).first()[0] or 0
        # A phrase of fixed length can't hold more than so many words' places: HOT_SHARE phrases at most.
        hot = {r.phrase.encode() for r in shorter.where(F.col("n") * HOT_SHARE > total).select("phrase").distinct().collect()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                for lang in batch["lang"].unique().to_pylist():
                    words = split_words(batch["text"].filter(pc.equal(batch["lang"], lang)))
                    yield stripes(words, lang, length, bitmap and bitmap.value, hot)

    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    built = texts.mapInArrow(run, "lang string, prefix binary, part bigint, stripe array<struct<next: binary, n: bigint>>")
    # Dealt as stripes; adding up their entries then needs no further exchange.
    entries = built.repartition("lang", "prefix", "part").select("lang", "prefix", "part", F.inline("stripe"))
    merged = entries.groupBy("lang", "prefix", "part", "next").agg(F.sum("n").alias("n"))
    text = lambda c: F.col(c).cast("string")
    phrase = text("next") if length == 1 else F.concat_ws(" ", text("prefix"), text("next"))
    return merged.select("lang", phrase.alias("phrase"), "n")


def part_of(first: Column | int, length: Column) -> Column:
    """Words of ``phrase`` from number ``first`` (from 1) on."""
    return F.array_join(F.slice(F.split("phrase", " ", -1), first, length), " ")


def without_subsumed(phrases: DataFrame, longer: DataFrame, percent: int) -> DataFrame:
    """``phrases`` but those that a phrase of ``longer``, one word more, holds in ``percent`` of their occurrences or more."""
    size = F.size(F.split("phrase", " ", -1)) - 1
    held = longer.select("lang", "n", F.explode(F.array(part_of(F.lit(1), size), part_of(F.lit(2), size))).alias("phrase"))
    most = held.groupBy("lang", "phrase").agg(F.max("n").alias("most"))
    return phrases.join(most, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("most") < percent * F.col("n"), F.lit(True))).drop("most")


def scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score``: each phrase with the cut that speaks most against it.

    ``a`` is the phrase's count, ``l`` and ``r`` those of its parts. The score is the rounded-down millionth part of
    ``a * a / (l * r)``; decimals keep products exact that pass 64 bits.
    """
    size = F.size(F.split("phrase", " ", -1))
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.select("lang", "phrase", F.col("n").alias("a"), "cut", part_of(F.lit(1), F.col("cut")).alias("left"), part_of(F.col("cut") + 1, size).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    wide = lambda c: f"cast({c} as decimal(19, 0))"
    score = F.expr(f"({SCORE_SCALE} * {wide('a')} * {wide('a')}) div ({wide('l')} * {wide('r')})")
    worst = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("worst"))
    return worst.select("lang", "phrase", "a", "worst.l", "worst.r", "worst.score")


def collocations(docs: DataFrame, longest: int = 3, least: int = LEAST_COUNT, percent: int = SUBSUMED_PERCENT, top: int = 2_000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of 2 to ``longest`` words of each language.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored. Null texts count as empty, a null language as
    ``und``, repeated rows as further text. ``n`` is the number of all words of the language. Ties go to the more
    frequent phrase and then by the phrase's bytes. Without phrases that occur ``least`` times there are no rows.
    """
    spark, path = docs.sparkSession, new_store(docs.sparkSession, "phrases")
    levels: list[DataFrame] = []
    for length in range(1, longest + 1):
        found = phrase_counts(docs, length, levels[-1] if levels else None)
        # Rare words stay in the first table, which also gives the number of all words.
        (found.where(F.col("n") >= least) if length > 1 else found).write.parquet(f"{path}/{length}")
        levels.append(spark.read.parquet(f"{path}/{length}").where(F.col("n") >= least))
    totals = spark.read.parquet(f"{path}/1").groupBy("lang").agg(F.sum("n").alias("n"))
    left = [without_subsumed(a, b, percent) for a, b in zip(levels[1:], levels[2:])] + levels[-1:]
    rated = scored(reduce(DataFrame.unionByName, left), reduce(DataFrame.unionByName, levels))
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    return ranked(rated, ["lang"], order, "phrase", top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
