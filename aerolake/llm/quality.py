"""Text quality by a factorisation machine.

A document is described by hashed words, by statistics of its structure (shares of capitals, digits,
symbols and so on, word lengths, repeated words and lines) and by its metadata. Each feature has a weight
and a short vector, and each two features interact by the product of their vectors: capitals mean
something else beside a pipe than in a heading. The interactions of all pairs are half the difference
between the square of the sum and the sum of the squares, so that scoring takes linear time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.tokens import slices

SAMPLE = 2_500  # labelled documents of each class that a model is trained on, at most
WORD_FEATURES = 1 << 13
FACTORS = 8
METADATA = ("n_chars",)

# Kinds of bytes whose shares describe a text.
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:!?'\"()-", b" \t", b"\n\r", b"#$%&*+/<=>@[\\]^_`{|}~", bytes(range(128, 256))]
KIND_OF = np.full(256, len(KINDS), np.uint8)
for _k, _kind in enumerate(KINDS):
    KIND_OF[list(_kind)] = _k


def per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between offsets; zero for an empty range."""
    return np.diff(np.append(0, np.cumsum(values))[offsets])


def distinct_share(parts: pa.ListArray) -> np.ndarray:
    """How many different elements each list has, of all its elements; 1 for an empty list."""
    codes, counts = parts.flatten().dictionary_encode(), np.diff(parts.offsets.to_numpy())
    owner = np.repeat(np.arange(len(parts)), counts)
    pairs = np.unique(owner * max(1, len(codes.dictionary)) + codes.indices.to_numpy(zero_copy_only=False))
    return np.where(counts == 0, 1, np.bincount(pairs // max(1, len(codes.dictionary)), minlength=len(parts)) / np.maximum(counts, 1))


@dataclass
class Features:
    """Hashed words as ``(text, feature, value)`` triples by text, each text's values of length 1, and dense statistics."""

    text: np.ndarray
    word: np.ndarray
    value: np.ndarray
    statistics: np.ndarray


def features(batch: pa.RecordBatch) -> Features:
    """The features of a batch with ``text`` and the columns of ``METADATA``."""
    texts = pc.fill_null(batch["text"], "")
    raw = texts.cast(pa.large_binary())
    offsets = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1]
    kinds = KIND_OF[np.frombuffer(raw.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]]
    size = np.diff(offsets)
    shares = [per_text(kinds == k, offsets - offsets[0]) / np.maximum(size, 1) for k in range(len(KINDS))]

    words = pc.ascii_split_whitespace(texts)
    coded = words.flatten().dictionary_encode()
    counts = np.diff(words.offsets.to_numpy())
    hashed = np.array([zlib.crc32(w.encode()) % WORD_FEATURES for w in coded.dictionary.to_pylist()], np.int64)
    owner = np.repeat(np.arange(len(texts)), counts)
    triples, n = np.unique(owner * WORD_FEATURES + hashed[coded.indices.to_numpy(zero_copy_only=False)], return_counts=True)
    owner = triples // WORD_FEATURES
    length = np.sqrt(np.bincount(owner, n.astype(float) ** 2, minlength=len(texts)))
    metadata = [np.log1p(np.maximum(pc.fill_null(batch[c].cast(pa.float64()), 0).to_numpy(), 0)) for c in METADATA]
    lines = pc.split_pattern(texts, "\n")
    rest = [np.log1p(counts), size / np.maximum(counts, 1), distinct_share(words), distinct_share(lines)]
    return Features(owner, triples % WORD_FEATURES, n / length[owner], np.column_stack([*shares, *rest, *metadata]))


@dataclass
class FactorisationMachine:
    """Weights and vectors of the word features and, after them, of the statistics; small enough to go to every task."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    def scaled(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip((statistics - self.centre) / self.spread, -4, 4) / 2

    def scores(self, batch: pa.RecordBatch) -> np.ndarray:
        x, n = features(batch), batch.num_rows
        dense = self.scaled(x.statistics)
        at = np.searchsorted(x.text, np.arange(n + 1))
        sums = lambda values: per_text(values, at)
        out = self.bias + sums(self.weights[x.word] * x.value) + dense @ self.weights[WORD_FEATURES:]
        for v in self.vectors.T:
            each, rest = v[x.word] * x.value, v[WORD_FEATURES:]
            out += ((sums(each) + dense @ rest) ** 2 - sums(each**2) - dense**2 @ rest**2) / 2
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def fit(rows: list, share: float, epochs: int = 30, batch: int = 128, rate: float = 0.01, decay: float = 1e-4) -> FactorisationMachine:
    """Logistic loss by Adam on ``rows`` (label, words, values, statistics); classes weigh as ``share`` says."""
    rng, size = np.random.default_rng(1), WORD_FEATURES + len(rows[0].statistics)
    statistics, y = np.array([r.statistics for r in rows]), np.array([r.label for r in rows], float)
    model = FactorisationMachine(0.0, None, None, statistics.mean(axis=0), statistics.std(axis=0) + 1e-3)
    dense = model.scaled(statistics)
    weight = np.where(y == 1, share / max(y.mean(), 1e-9), (1 - share) / max(1 - y.mean(), 1e-9))
    # Bias and weights in the first column, vectors in the others.
    table = np.column_stack([np.zeros(size + 1), rng.normal(0, 0.02, (size + 1, FACTORS))])
    table[size, 0] = np.log((share + 1e-3) / (1 - share + 1e-3))
    mean, square, step = np.zeros_like(table), np.zeros_like(table), 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for start in range(0, len(rows), batch):
            own = order[start : start + batch]
            x = np.zeros((len(own), size))
            for k, i in enumerate(own):
                x[k, rows[i].words] = rows[i].values
            x[:, WORD_FEATURES:] = dense[own]
            w, v = table[:size, 0], table[:size, 1:]
            sums = x @ v
            out = table[size, 0] + x @ w + ((sums**2).sum(axis=1) - (x**2 @ v**2).sum(axis=1)) / 2
            error = weight[own] * (1 / (1 + np.exp(-np.clip(out, -30, 30))) - y[own]) / len(own)
            slope = np.zeros_like(table)
            slope[size, 0] = error.sum()
            slope[:size, 0] = x.T @ error
            slope[:size, 1:] = x.T @ (error[:, None] * sums) - v * (x**2).T.dot(error)[:, None]
            slope[:size] += decay * table[:size]
            step += 1
            mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
            table -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    model.bias, model.weights, model.vectors = float(table[size, 0]), table[:size, 0].copy(), table[:size, 1:].copy()
    return model


def _inputs(docs: DataFrame, *more: str) -> DataFrame:
    """``docs`` with the columns that scores are made from; metadata that it lacks is null."""
    return docs.select(*more, "text", *(F.col(c).cast("double").alias(c) if c in docs.columns else F.lit(None).cast("double").alias(c) for c in METADATA))


def train(docs: DataFrame, labels: DataFrame) -> FactorisationMachine:
    """A model from ``docs`` (doc_id, text, metadata) and ``labels`` (doc_id, quality 0 or 1).

    It is fitted on at most ``SAMPLE`` labelled documents of each class, drawn by a hash of doc_id. Spark makes
    their features; whole texts stay there, and a document has at most ``WORD_FEATURES`` words in its features. Rows
    without a label teach nothing. Without any, every score is one half.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").alias("id"), F.col("quality").cast("int").alias("label"))
    share = known.agg(F.avg("label")).first()[0]
    pick = lambda value: known.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(SAMPLE)
    sample = F.broadcast(pick(0).unionByName(pick(1)))  # bounded by SAMPLE

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                x, n = features(batch), batch.num_rows
                at = pa.array(np.searchsorted(x.text, np.arange(n + 1)), pa.int32())
                words, values = (pa.ListArray.from_arrays(at, pa.array(a)) for a in (x.word.astype(np.int32), x.value))
                yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], words, values, pa.array(list(x.statistics))], names=["id", "label", "words", "values", "statistics"])

    labelled = _inputs(docs, "doc_id").join(sample, F.col("doc_id") == F.col("id")).drop("doc_id")
    rows = labelled.mapInArrow(run, "id bigint, label int, words array<int>, values array<double>, statistics array<double>").collect()
    if not rows:
        none = np.zeros(len(KINDS) + 4 + len(METADATA))
        return FactorisationMachine(0.0, np.zeros(WORD_FEATURES + len(none)), np.zeros((WORD_FEATURES + len(none), 0)), none, none + 1)
    return fit(sorted(rows, key=lambda r: (r.id, r.statistics)), share)


def score(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id, score`` of every row of ``docs``, from 0 to 1; a null text scores like an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.scores(batch), pa.float64())], names=["doc_id", "score"])

    return _inputs(docs.withColumn("doc_id", F.col("doc_id").cast("bigint")), "doc_id").mapInArrow(run, "doc_id bigint, score double")
