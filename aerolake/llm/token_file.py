"""Token files with random access: directly addressable codes.

Each id is cut into chunks of eight bits, lowest first. Level 0 holds the first
chunk of every id, level 1 the second chunk of those ids that have one, and so
on. A bitmap per level says which ids go on to the next level, and a rank
directory counts its set bits up to every 64th byte, so the place of id ``i`` on
the next level costs one table look-up and the bits of at most 64 bytes. Frequent
(small) ids take one byte, and any id is read without decoding its neighbours.

A file set is a Parquet table of segments, one row for about a million ids, with
the documents' ids and lengths beside the levels, and a table with the number of
ids before each file part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.llm.tokens import slices, text_encoder

RANK_BYTES = 64
SEGMENT_TOKENS = 1_000_000
LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
SEGMENT_SCHEMA = (
    "part int, segment int, first_token bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
    "levels array<struct<chunks: binary, more: binary, ranks: binary>>"
)


@dataclass
class AddressableCodes:
    """A sequence of unsigned 32-bit integers as chunk levels: (chunks, continuation bitmap, rank directory)."""

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, ids: np.ndarray) -> AddressableCodes:
        levels, rest = [], np.asarray(ids, dtype=np.uint32)
        while len(rest) or not levels:
            more = np.packbits(rest > 0xFF, bitorder="little")
            per_block = np.add.reduceat(np.bitwise_count(more), np.arange(0, len(more), RANK_BYTES), dtype=np.uint32) if len(more) else np.empty(0, np.uint32)
            levels.append(((rest & 0xFF).astype(np.uint8), more, np.cumsum(per_block, dtype=np.uint32) - per_block))
            rest = rest[rest > 0xFF] >> 8
        return cls(levels)

    def to_rows(self) -> list[dict[str, bytes]]:
        return [{"chunks": c.tobytes(), "more": m.tobytes(), "ranks": r.astype("<u4").tobytes()} for c, m, r in self.levels]

    @classmethod
    def from_rows(cls, rows) -> AddressableCodes:
        return cls([(np.frombuffer(x["chunks"], np.uint8), np.frombuffer(x["more"], np.uint8), np.frombuffer(x["ranks"], "<u4")) for x in rows])

    @staticmethod
    def _rank(level, i: int) -> int:
        """Ids before place ``i`` that go on to the next level."""
        _, more, ranks = level
        byte, bit = divmod(i, 8)
        block = byte // RANK_BYTES
        if block >= len(ranks):  # i is the end of a level that fills its last block
            return int(ranks[-1]) + int(np.bitwise_count(more[(len(ranks) - 1) * RANK_BYTES :]).sum()) if len(ranks) else 0
        count = int(ranks[block]) + int(np.bitwise_count(more[block * RANK_BYTES : byte]).sum())
        return count + (int(more[byte]) & ((1 << bit) - 1)).bit_count() if bit else count

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        """The id at place ``i``."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for depth, level in enumerate(self.levels):
            value |= int(level[0][i]) << (8 * depth)
            if not (level[1][i // 8] >> (i % 8)) & 1:
                break
            i = self._rank(level, i)
        return value

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``, reading only their own part of each level."""
        out = np.zeros(stop - start, dtype="<u4")
        places = np.arange(stop - start)
        for depth, level in enumerate(self.levels):
            if start >= stop:
                break
            out[places] |= level[0][start:stop].astype(np.uint32) << np.uint32(8 * depth)
            byte = start // 8
            more = np.unpackbits(level[1][byte : (stop + 7) // 8], bitorder="little")[start - 8 * byte :][: stop - start]
            places = places[more.astype(bool)]
            start = self._rank(level, start)
            stop = start + len(places)
        return out


def _segments(tokenizer_path: str, end_id: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(tokenizer_path), TaskContext.get().partitionId()
        done = number = 0
        docs, sizes, ids, held = [], [], [], 0

        def segment() -> pa.RecordBatch:
            codes = AddressableCodes.of(np.concatenate(ids))
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([done], pa.int64()), pa.array([held], pa.int64()),
                 pa.array([[d for x in docs for d in x]], pa.list_(pa.int64())), pa.array([np.concatenate(sizes)], pa.list_(pa.int64())),
                 pa.array([codes.to_rows()], pa.list_(LEVEL))],
                names=["part", "segment", "first_token", "n_tokens", "doc_ids", "doc_tokens", "levels"],
            )

        for whole in batches:
            for batch in slices(whole, "text", 4_000_000):
                new, offsets = encoder.encode_documents(batch["text"], end_id)
                docs.append(batch["doc_id"].to_pylist())
                sizes.append(np.diff(offsets))
                ids.append(new)
                held += len(new)
                if held >= SEGMENT_TOKENS:
                    yield segment()
                    done, number = done + held, number + 1
                    docs, sizes, ids, held = [], [], [], 0
        if docs:
            yield segment()

    return build


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) and write them below ``path`` in ascending doc_id order.

    A null text counts as empty, so its document is the end id alone. A null
    doc_id comes first, and rows that share a doc_id follow one another, each with
    ids of its own. Other columns are ignored. An empty table gives a file set
    without documents.
    """
    ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_segments(tokenizer_path, end_id), SEGMENT_SCHEMA).write.parquet(f"{path}/segments")
    spark = docs.sparkSession
    # One row per file part, which the number of writing tasks bounds.
    totals = spark.read.schema(SEGMENT_SCHEMA).parquet(f"{path}/segments").groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    totals.select("part", F.coalesce(before, F.lit(0)).alias("tokens_before")).coalesce(1).write.parquet(f"{path}/parts")


def _located_segments(spark: SparkSession, path: str) -> DataFrame:
    parts = spark.read.schema("part int, tokens_before bigint").parquet(f"{path}/parts")
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(f"{path}/segments")
    return segments.join(F.broadcast(parts), "part").withColumn("first_token", F.col("first_token") + F.col("tokens_before"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: ``doc_id, start`` (ids before it in the whole file set), ``n_tokens, ids``.

    ``ids`` are unsigned 32-bit little-endian integers in one binary value.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                first, docs, sizes, levels = (batch[c][row].as_py() for c in ("first_token", "doc_ids", "doc_tokens", "levels"))
                codes = AddressableCodes.from_rows(levels)
                ends = np.cumsum(sizes)
                for k in range(0, len(docs), 2_000):
                    ids = [codes.read(e - n, e).tobytes() for e, n in zip(ends[k : k + 2_000].tolist(), sizes[k : k + 2_000])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(docs[k : k + 2_000], pa.int64()), pa.array(first + ends[k : k + 2_000] - sizes[k : k + 2_000], pa.int64()),
                         pa.array(sizes[k : k + 2_000], pa.int64()), pa.array(ids, pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"],
                    )

    located = _located_segments(spark, path).select("first_token", "doc_ids", "doc_tokens", "levels")
    return located.mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def tokens_at(spark: SparkSession, path: str, positions: list[int]) -> dict[int, int]:
    """The ids at some positions of the whole file set, each read directly from its segment."""
    at = F.filter(F.array(*map(F.lit, positions)), lambda p: (p >= F.col("first_token")) & (p < F.col("first_token") + F.col("n_tokens")))
    rows = _located_segments(spark, path).withColumn("at", at).where(F.size("at") > 0).select("first_token", "levels", "at")

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in batch.to_pylist():
                codes = AddressableCodes.from_rows(x["levels"])
                yield pa.RecordBatch.from_pydict({"position": x["at"], "id": [codes[p - x["first_token"]] for p in x["at"]]})

    return {r.position: r.id for r in rows.mapInArrow(pick, "position bigint, id bigint").collect()}

