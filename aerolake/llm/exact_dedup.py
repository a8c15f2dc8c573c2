"""Exact duplicates found by Patricia tries.

Each task first merges the copies within its own part of the table, so a text that
half of the rows share travels once per part. The texts that are left are dealt out by
length and content hash, and each partition inserts their full byte strings into a
compressed radix trie. The terminal node of a text holds the row that stays. No hash
decides about equality.

A trie that outgrows its memory gives up its largest subtree: those texts go back to
Spark and are dealt out again, over more partitions, in the next pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from aerolake.llm.tokens import slices
from aerolake.session import new_store

TRIE_BYTES = 128_000_000  # of texts and nodes that one task holds
NODE_BYTES = 400  # of a node and its entry, beside the text


@dataclass(slots=True)
class Node:
    """A node whose incoming edge carries ``label``; a terminal node has an ``owner``."""

    label: bytes
    owner: list | None = None
    children: dict[int, Node] = field(default_factory=dict)


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    if b.startswith(a):
        return len(a)
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class PatriciaTrie:
    """Byte strings in a compressed radix trie, each with an owner."""

    def __init__(self):
        self.root = Node(b"")
        self.bytes = 0

    def terminal(self, text: bytes) -> Node:
        """The terminal node of ``text``, made if there is none yet (then without an owner)."""
        node = self.root
        while text:
            child = node.children.get(text[0])
            if child is None:
                child = node.children[text[0]] = Node(text)
                self.bytes += len(text) + NODE_BYTES
                return child
            n = _common(child.label, text)
            if n < len(child.label):  # the edge forks, or ends here
                upper = Node(child.label[:n])
                child.label = child.label[n:]
                upper.children[child.label[0]] = child
                node.children[upper.label[0]] = upper
                self.bytes += NODE_BYTES
                child = upper
            node, text = child, text[n:]
        return node

    def take(self, node: Node | None = None, prefix: bytes = b"") -> Iterator[tuple[bytes, list]]:
        """All texts below a node with their owners."""
        stack = [(node or self.root, prefix)]
        while stack:
            node, prefix = stack.pop()
            text = prefix + node.label
            if node.owner is not None:
                yield text, node.owner
            stack.extend((child, text) for child in node.children.values())

    def spill(self) -> tuple[bytes, list[tuple[bytes, list]]]:
        """Remove the largest subtree: the prefix its texts share, and the texts with their owners.

        A trie without a fork has no subtree to give up and returns nothing.
        """
        size = lambda n: sum(len(t) + NODE_BYTES for t, _ in self.take(n))
        node, prefix = self.root, b""
        while len(node.children) == 1 and node.owner is None:
            (node,) = node.children.values()
            prefix += node.label
        if not node.children:
            return prefix, []
        first = max(node.children, key=lambda k: size(node.children[k]))
        out = list(self.take(node.children.pop(first), prefix))
        self.bytes = size(self.root)
        return prefix + bytes([first]), out


def _order(owner: tuple[int | None, int]) -> tuple:
    """Larger ids stay; a null id is the smallest, and of rows with the same id the first stays."""
    doc_id, row = owner
    return (doc_id is not None, doc_id or 0, -row)


def _merge_local(schema: pa.Schema, memory: int):
    """A row for each document with the representative of its text in this task, and a row for each such text."""

    def texts(trie: PatriciaTrie) -> Iterator[pa.RecordBatch]:
        rows = []
        for text, (rep, (doc_id, row), copies) in trie.take():
            rows.append({"rep": rep, "text": text, "top_id": doc_id, "top_row": row, "copies": copies})
            if len(rows) == 500:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        trie = PatriciaTrie()
        for whole in batches:
            for batch in slices(whole, "text"):
                reps, hashes, first = [], [], row
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                    node = trie.terminal(text)
                    if node.owner is None:
                        node.owner = [row, (doc_id, row), 0]
                    owner = node.owner
                    owner[1] = max(owner[1], (doc_id, row), key=_order)
                    owner[2] += 1
                    reps.append(owner[0])
                    hashes.append(hashlib.sha256(text).hexdigest())
                    row += 1
                known = {"doc_id": batch["doc_id"], "rest": batch["rest"], "row": pa.array(range(first, row), pa.int64()),
                         "text_sha256": pa.array(hashes, pa.string()), "rep": pa.array(reps, pa.int64())}
                yield pa.RecordBatch.from_arrays([known[f.name].cast(f.type) if f.name in known else pa.nulls(len(reps), f.type) for f in schema], schema=schema)
                if trie.bytes > memory:  # later copies get a representative of their own
                    yield from texts(trie)
                    trie = PatriciaTrie()
        yield from texts(trie)

    return run


OWNED = pa.schema([("rep", pa.int64()), ("keep_id", pa.int64()), ("keep_row", pa.int64()), ("group_size", pa.int64()),
                   ("text", pa.binary()), ("top_id", pa.int64()), ("top_row", pa.int64()), ("copies", pa.int64())])


def _own(memory: int):
    """The owner of each representative's text; a spilled text comes back as it was, without an owner."""

    def unsettled(text: bytes, members: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"rep": m[0], "text": text, "top_id": m[1], "top_row": m[2], "copies": m[3]} for m in members], OWNED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, gone = PatriciaTrie(), ()
        for whole in batches:
            for batch in slices(whole, "text"):
                for text, *member in zip(*(batch[c].to_pylist() for c in ("text", "rep", "top_id", "top_row", "copies"))):
                    if gone and text.startswith(gone):
                        yield unsettled(text, [member])
                        continue
                    node = trie.terminal(text)
                    if node.owner is None:
                        node.owner = []
                    node.owner.append(member)
                while trie.bytes > memory and (spilled := trie.spill())[1]:
                    gone += (spilled[0],)
                    for text, members in spilled[1]:
                        yield unsettled(text, members)
        rows = []
        for _, members in trie.take():
            keep_id, keep_row = max(((m[1], m[2]) for m in members), key=_order)
            size = sum(m[3] for m in members)
            rows.extend({"rep": m[0], "keep_id": keep_id, "keep_row": keep_row, "group_size": size} for m in members)
            if len(rows) > 5_000:
                yield pa.RecordBatch.from_pylist(rows, OWNED)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, OWNED)

    return run


def _classes(docs: DataFrame, memory: int) -> tuple[DataFrame, DataFrame]:
    """Every row of ``docs`` with its class, and the stored texts of the representatives."""
    spark = docs.sparkSession
    rest = F.struct(*[docs[c] for c in docs.columns if c != "text"], docs["text"].isNull().alias("null text"))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(docs["text"], F.lit("")).cast("binary").alias("text"), rest.alias("rest"))
    stored_type = StructType(rows.schema.fields[:2]).add("rest", rows.schema["rest"].dataType)
    for name in ("row", "rep", "top_id", "top_row", "copies"):
        stored_type.add(name, "long")
    stored_type.add("text_sha256", "string")
    for f in stored_type:
        f.nullable = True
    path = new_store(spark, "texts")
    rows.mapInArrow(_merge_local(to_arrow_schema(stored_type), memory), stored_type).write.parquet(f"{path}/local")
    stored = spark.read.schema(stored_type).parquet(f"{path}/local")

    left = stored.where(F.col("text").isNotNull()).select("rep", "text", "top_id", "top_row", "copies")
    deal = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    owners, number = None, 0
    while True:
        dealt = left.repartition(deal, F.length("text"), F.xxhash64("text", F.lit(number)))
        dealt.mapInArrow(_own(memory), from_arrow_schema(OWNED)).write.parquet(f"{path}/owners{number}")
        found = spark.read.schema(from_arrow_schema(OWNED)).parquet(f"{path}/owners{number}")
        settled = found.where(F.col("text").isNull()).select("rep", "keep_id", "keep_row", "group_size")
        owners = settled if owners is None else owners.unionByName(settled)
        left = found.where(F.col("text").isNotNull()).select("rep", "text", "top_id", "top_row", "copies")
        if left.isEmpty():
            break
        deal, number = deal * 4, number + 1
    members = stored.where(F.col("text").isNull()).select("doc_id", "row", "rep", "text_sha256", "rest")
    return members.join(owners, "rep"), stored.where(F.col("text").isNotNull()).select("rep", "text")


def exact_duplicates(docs: DataFrame, memory: int = TRIE_BYTES) -> DataFrame:
    """Which row stays of all with the same text: ``doc_id, keep_id, group_size, kept, text_sha256``.

    One row for each row of ``docs``. Texts are equal if all their bytes are; a null
    text counts as empty. The largest doc_id stays, a null one only if there is no
    other, and one row only where rows share that doc_id. An empty table gives no rows;
    other columns don't matter.
    """
    rows, _ = _classes(docs.select("doc_id", "text"), memory)
    return rows.select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")


def without_exact_duplicates(docs: DataFrame, memory: int = TRIE_BYTES) -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, with all their columns."""
    rows, texts = _classes(docs, memory)
    kept = rows.where(F.col("row") == F.col("keep_row")).join(texts, "rep")
    text = F.when(~F.col("rest")["null text"], F.col("text").cast("string"))
    return kept.select(*[text.alias(c) if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns])
