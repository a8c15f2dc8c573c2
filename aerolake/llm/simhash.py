"""Near-duplicates by SimHash fingerprints and a table of distances to reference fingerprints.

Reference fingerprints (pivots) come in groups, and the pivots of a group look only at
the bits of that group. Fingerprints that differ in at most k bits differ in at most k
groups, so with k + 2 groups they have the same distances to all pivots of at least two
groups. Those distances are the key of an ordinary join. A pair is then discarded if any
of its distances to the pivots differ by more than k, since no distance can change by
more than the number of bits that differ, and the rest are verified bit by bit.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.tokens import slices
from aerolake.operators.graph import connected_components
from aerolake.session import new_store

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
PIVOTS_PER_GROUP = 8
SHINGLES_AT_ONCE = 200_000
ROW = "aerolake_row"  # column of row numbers, which tell rows apart that share a doc_id


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, ASCII letters in lower case.

    Bit i is set if it is set in more than half of the shingles' hashes, repeats
    included. Fewer words than a shingle has make one shingle; no words give zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    votes = np.zeros(64, dtype=np.int64)
    for k in range(0, n, SHINGLES_AT_ONCE):
        hashes = [digest(join(words[i : i + shingle_words]), HASH_SEED) for i in range(k, min(n, k + SHINGLES_AT_ONCE))]
        votes += np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<u8")[0])


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row in ``ROW``. Only once they are stored do the numbers stay the same."""
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def _ids(docs: DataFrame) -> list[str]:
    return ["doc_id", *(c for c in docs.columns if c == ROW)]


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (as a signed bigint) of every row of ``docs``, and its ``ROW`` if it has one; a null text counts as empty."""
    ids = _ids(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                found = np.array([fingerprint(t, shingle_words) for t in batch["text"].to_pylist()], dtype=np.uint64)
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in ids), pa.array(found.view(np.int64))], names=[*ids, "fingerprint"])

    texts = docs.select(*[F.col(c).cast("bigint").alias(c) for c in ids], F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(run, ", ".join(f"{c} bigint" for c in [*ids, "fingerprint"]))


def pivot_groups(max_bits: int, per_group: int = PIVOTS_PER_GROUP) -> list[tuple[int, list[int]]]:
    """For each group the mask of its bits and its pivots, which are random within the mask."""
    n, rng = max_bits + 2, random.Random(1)
    masks = [sum(1 << b for b in range(g, 64, n)) for g in range(n)]
    return [(m, [rng.getrandbits(64) & m for _ in range(per_group)]) for m in masks]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def near_pairs(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs of distinct fingerprints with at most ``max_bits`` differing bits: ``a, b`` with a < b."""
    groups = pivot_groups(max_bits)
    distance = lambda mask, pivot: F.bit_count(F.col("f").bitwiseAND(F.lit(_signed(mask))).bitwiseXOR(F.lit(_signed(pivot))))
    # One byte for each pivot: a group's eight distances fit into one long.
    table = marks.select(F.col("fingerprint").alias("f")).distinct()
    for g, (mask, pivots) in enumerate(groups):
        packed = F.lit(0).cast("bigint")
        for k, pivot in enumerate(pivots):
            packed = packed.bitwiseOR(F.shiftleft(distance(mask, pivot).cast("bigint"), 8 * k))
        table = table.withColumn(f"d{g}", packed)
    keys = F.array(*[F.xxhash64(F.lit(i * 64 + j), f"d{i}", f"d{j}") for i, j in combinations(range(len(groups)), 2)])
    table = table.withColumn("key", F.explode(keys))
    a, b = table.alias("a"), table.alias("b")
    near = F.col("a.key") == F.col("b.key")
    near &= F.col("a.f") < F.col("b.f")
    for g in range(len(groups)):
        for k in range(PIVOTS_PER_GROUP):
            byte = lambda side: F.shiftright(F.col(f"{side}.d{g}"), 8 * k).bitwiseAND(F.lit(0xFF))
            near &= F.abs(byte("a") - byte("b")) <= max_bits
    near &= F.bit_count(F.col("a.f").bitwiseXOR(F.col("b.f"))) <= max_bits
    return a.join(b, near).select(F.col("a.f").alias("a"), F.col("b.f").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each row's fingerprint and group: ``doc_id, fingerprint`` (16 hex digits)``, component_id``.

    A group holds all documents that chains of near fingerprints connect, and is named
    for its smallest doc_id. Documents with the same fingerprint are one node of that
    graph, so thousands of copies cost no more than one. Texts without words have the
    fingerprint zero and are linked like any other. Rows with a null doc_id take part
    but never name a group, unless it has no other row. A column ``ROW`` is passed on.
    """
    marks = fingerprints(docs, shingle_words).checkpoint()
    linked = connected_components(near_pairs(marks, max_bits), "a", "b")
    first = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    named = first.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = named.groupBy("component").agg(F.min("first").alias("component_id"))
    by_mark = named.join(names, "component").select("fingerprint", "component_id")
    return marks.join(by_mark, "fingerprint").select(*_ids(docs), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group of ``near_duplicates``, with all its columns: that with the smallest doc_id.

    Rows without a doc_id stay, and so do all rows of the group that share the doc_id that stays.
    Other groups may have the same doc_ids. Rows are told apart by their stored number in ``ROW``,
    which the result leaves out; ``docs`` without that column are numbered and stored first.
    """
    if ROW not in docs.columns:
        path = new_store(docs.sparkSession, "numbered")
        numbered(docs).write.option("compression", "zstd").parquet(path)
        docs = docs.sparkSession.read.parquet(path)
    groups = near_duplicates(docs, shingle_words, max_bits)
    gone = groups.where(F.col("doc_id") != F.col("component_id")).select(ROW)
    return docs.join(gone, ROW, "left_anti").drop(ROW)
