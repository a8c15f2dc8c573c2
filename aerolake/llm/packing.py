"""Packing documents into training sequences of a fixed length.

A grouping genetic algorithm packs pieces of documents into bins. It works on
blocks of a few thousand pieces. A best-fit packing seeds each block, and a block
that reaches the least possible number of bins is finished. The others go to
several islands, each with a population of packings of its own. Crossover puts
whole well-filled bins of one parent into a copy of the other, takes out the bins
that hold any of the same pieces, and best-fits the pieces this displaces. Between
epochs each island gets the best packing of its neighbour.

The emptiest bins of all blocks are then opened and their pieces packed again in at
most half as many blocks, until one block is left. No task holds more than a block.
"""

from __future__ import annotations

import random
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.tokens import slices, text_encoder
from aerolake.session import new_store

BLOCK_PIECES = 4096
OPENED_SHARE = 64  # one in so many bins of a block, the emptiest, is packed again
ROW_GROUP_BYTES = 16 << 20  # pieces with ids are large, and a writer or reader holds a row group
ISLANDS, POPULATION, GENERATIONS, EPOCHS = 4, 6, 30, 2

Bins = list[list[int]]


def best_fit(items: list[int], sizes: list[int], capacity: int, bins: Bins) -> Bins:
    """Put ``items``, largest first, each into the fullest bin that still has room, or into a new one."""
    bins = [list(b) for b in bins]
    room = sorted((capacity - sum(sizes[i] for i in b), k) for k, b in enumerate(bins))
    for i in sorted(items, key=lambda i: -sizes[i]):
        at = bisect_left(room, (sizes[i], -1))
        if at < len(room):
            free, k = room.pop(at)
            bins[k].append(i)
        else:
            free, k = capacity, len(bins)
            bins.append([i])
        insort(room, (free - sizes[i], k))
    return bins


def fitness(bins: Bins, sizes: list[int], capacity: int) -> float:
    """Mean squared fill of the bins: higher for fewer bins, and for full bins beside one nearly empty."""
    return sum((sum(sizes[i] for i in b) / capacity) ** 2 for b in bins) / len(bins)


def crossover(giver: Bins, taker: Bins, sizes: list[int], capacity: int, rng: random.Random) -> Bins:
    """The taker with some of the giver's fullest bins injected whole and everything displaced best-fitted."""
    fullest = sorted(giver, key=lambda b: -sum(sizes[i] for i in b))[: max(1, len(giver) // 2)]
    injected = rng.sample(fullest, rng.randint(1, len(fullest)))
    moved = {i for b in injected for i in b}
    kept = [b for b in taker if moved.isdisjoint(b)]
    displaced = [i for b in taker if not moved.isdisjoint(b) for i in b if i not in moved]
    return best_fit(displaced, sizes, capacity, injected + kept)


def evolve(population: list[Bins], sizes: list[int], capacity: int, generations: int, rng: random.Random) -> list[Bins]:
    """The population after some generations, best first; it stops at the least possible number of bins."""
    least = -(-sum(sizes) // capacity)
    while len(population) < POPULATION:  # reopen random bins of the best packing to get others
        bins = list(population[0])
        rng.shuffle(bins)
        cut = max(1, len(bins) // 4)
        population.append(best_fit([i for b in bins[:cut] for i in b], sizes, capacity, bins[cut:]))
    score = lambda b: fitness(b, sizes, capacity)
    ranked = sorted(((score(b), b) for b in population), key=lambda x: -x[0])
    for _ in range(generations):
        if len(ranked[0][1]) <= least:
            break
        (_, giver), (_, taker) = rng.sample(ranked, 2)
        child = crossover(giver, taker, sizes, capacity, rng)
        ranked[-1] = (score(child), child)
        ranked.sort(key=lambda x: -x[0])
    return [b for _, b in ranked]


def _labels(bins: Bins, n: int) -> list[int]:
    label = [0] * n
    for k, b in enumerate(bins):
        for i in b:
            label[i] = k
    return label


def _bins(labels) -> Bins:
    out: dict[int, list[int]] = {}
    for i, k in enumerate(labels):
        out.setdefault(int(k), []).append(i)
    return list(out.values())


BLOCK_SCHEMA = "block bigint, rows array<bigint>, sizes array<int>, island int, packings array<array<int>>, n_bins int, done boolean"


def _epoch(capacity: int, generations: int, epoch: int):
    """One epoch on every island; with no generations, the best-fit packing that seeds a block."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for x in frame.itertuples():
                sizes = [int(s) for s in x.sizes]
                population = [_bins(p) for p in x.packings] or [best_fit(list(range(len(sizes))), sizes, capacity, [])]
                if generations:
                    population = evolve(population, sizes, capacity, generations, random.Random(f"{x.block}/{x.island}/{epoch}"))
                done = len(population[0]) <= -(-sum(sizes) // capacity)
                out.append((x.block, x.rows, sizes, x.island, [_labels(b, len(sizes)) for b in population], len(population[0]), done))
            yield pd.DataFrame(out, columns=["block", "rows", "sizes", "island", "packings", "n_bins", "done"])

    return run


def _pack_blocks(pieces: DataFrame, n_blocks: int, capacity: int, level: int) -> DataFrame:
    """``row, size, level, block, bin, offset, open`` of each piece (row, size), packed within its block."""
    dealt = pieces.groupBy(F.pmod(F.xxhash64("row", F.lit(level)), F.lit(n_blocks)).alias("block"))
    blocks = dealt.agg(F.sort_array(F.collect_list(F.struct("row", "size"))).alias("p")).select(
        "block", F.col("p.row").alias("rows"), F.col("p.size").alias("sizes"), F.lit(0).alias("island"), F.array().cast("array<array<int>>").alias("packings")
    )
    packed = blocks.mapInPandas(_epoch(capacity, 0, 0), BLOCK_SCHEMA).checkpoint()
    rest = packed.where(~F.col("done"))
    if not rest.isEmpty():
        islands = rest.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
        ring = Window.partitionBy("block").orderBy("island")
        whole = ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        for epoch in range(1, EPOCHS + 1):
            islands = islands.mapInPandas(_epoch(capacity, GENERATIONS, epoch), BLOCK_SCHEMA).checkpoint()
            elite = F.get("packings", F.lit(0))
            guest = F.coalesce(F.lag(elite).over(ring), F.last(elite).over(whole))
            if epoch < EPOCHS:
                islands = islands.withColumn("packings", F.concat(F.slice("packings", 1, POPULATION - 1), F.array(guest)))
        best = islands.groupBy("block").agg(F.min_by(F.struct("rows", "sizes", "packings"), F.struct("n_bins", "island")).alias("b")).select("block", "b.*")
        packed = packed.where("done").select("block", "rows", "sizes", "packings").unionByName(best)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for x in frame.itertuples():
                size, label = np.asarray(x.sizes, dtype=np.int64), np.asarray(x.packings[0])
                order = np.argsort(label, kind="stable")
                size, label = size[order], label[order]
                fill = np.bincount(label, weights=size).astype(np.int64)
                offset = np.cumsum(size) - size - (np.cumsum(fill) - fill)[label]
                opened = np.zeros(len(fill), dtype=bool)
                opened[np.argsort(fill, kind="stable")[: max(1, len(fill) // OPENED_SHARE)]] = True
                yield pd.DataFrame({"row": np.asarray(x.rows)[order], "size": size, "level": level, "block": x.block, "bin": label, "offset": offset, "open": opened[label]})

    return packed.select("block", "rows", "sizes", "packings").mapInPandas(place, "row bigint, size int, level int, block bigint, bin int, offset bigint, open boolean")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Sequence and place of every piece: ``row, sequence_id, offset``.

    ``pieces`` has a unique ``row`` and a ``size`` from 1 to ``capacity``. The pieces
    of a sequence follow one another without gaps from offset 0. No pieces give no rows.
    """
    placed = []
    open_pieces = pieces.where(F.col("size") < capacity).select("row", F.col("size").cast("int").alias("size"))
    level, n_blocks = 0, -(-open_pieces.count() // BLOCK_PIECES)
    while n_blocks:
        result = _pack_blocks(open_pieces, n_blocks, capacity, level).checkpoint()
        placed.append(result if n_blocks == 1 else result.where(~F.col("open")))
        if n_blocks == 1:
            break
        open_pieces, level = result.where("open").select("row", "size"), level + 1
        # Where a block fits into one bin, that bin stays open, so fewer pieces alone would not bring fewer blocks.
        n_blocks = min(-(-open_pieces.count() // BLOCK_PIECES), -(-n_blocks // 2))
    # Numbers are even for packed sequences and odd for those that one piece fills.
    full = pieces.where(F.col("size") >= capacity).select("row", (2 * F.col("row") + 1).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    number = 2 * ((F.col("level").cast("bigint") * (1 << 40) + F.col("block")) * BLOCK_PIECES * 4 + F.col("bin"))
    for p in placed:
        full = full.unionByName(p.select("row", number.alias("sequence_id"), "offset"))
    return full


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Token pieces of ``docs`` (doc_id, text): ``doc_id, piece, start, length, ids``.

    Each document is its ids and ``end_id``. Only a document of more than ``capacity``
    ids is cut, into pieces of ``capacity`` and a last one that may be shorter;
    ``start`` counts its ids before the piece. A null text counts as empty. Rows that
    share a doc_id, and rows without one, are documents of their own.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        for whole in batches:
            for batch in slices(whole, "text", 4_000_000):
                ids, offsets = encoder.encode_documents(batch["text"], end_id)
                sizes = np.diff(offsets)
                per_doc = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), per_doc)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)
                start = piece * capacity
                length = np.minimum(sizes[doc] - start, capacity)
                edges = np.append(offsets[doc] + start, offsets[-1]) * 4  # pieces follow one another in ids
                blob = pa.Array.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(edges.astype("<i8")), pa.py_buffer(ids.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), blob.cast(pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )
        encoder.forget()  # what follows needs the memory for its exchanges

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (with a ``length``) and the ``sequence_id`` and ``offset`` of each, in as few sequences as it can.

    All columns of ``pieces`` but ``row`` are kept. The pieces are stored once in the
    session's shared folder, so that no text is encoded twice.
    """
    spark = pieces.sparkSession
    path = new_store(spark, "pieces")
    pieces.drop("row").withColumn("row", F.monotonically_increasing_id()).write.options(**{"compression": "zstd", "parquet.block.size": ROW_GROUP_BYTES}).parquet(path)
    stored = spark.read.parquet(path)
    places = pack(stored.select("row", F.col("length").alias("size")), capacity)
    return stored.join(places, "row").drop("row")


def sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves from packed pieces with their ``ids``: ``sequence_id, length, ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    whole = packed.groupBy("sequence_id").agg(parts.alias("p"))
    joined = F.aggregate("p", F.lit(b"").cast("binary"), lambda acc, x: F.concat(acc, x["ids"]))
    return whole.select("sequence_id", F.aggregate("p", F.lit(0).cast("bigint"), lambda n, x: n + x["length"]).alias("length"), joined.alias("ids"))
