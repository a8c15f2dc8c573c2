"""Toxic documents by compression distance.

Two zstandard dictionaries are trained from labelled texts: one holds word beginnings
that toxic texts use far more often than ordinary ones, the other the reverse. Each
window, one word by default, is compressed with both. The toxic dictionary saves bytes
only where a window looks like toxic text, so the difference of the two lengths tells
them apart, even for word forms that no training text had. How many windows of a document
pass each threshold becomes its score, by a logistic calibration on the training texts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.tokens import CACHED_WORDS, slices

TOXIC_SAMPLE, ORDINARY_SAMPLE = 1_500, 2_000  # labelled texts that a model is trained on, at most
THRESHOLDS = (1, 2, 3, 4)  # saved bytes
CUTOFF = 0.7
SHORTEST, LONGEST = 5, 14  # bytes of a word beginning, with the space before it
LEAST_CONTEXTS, CONTEXTS_SHARE = 6, 50_000  # a beginning counts from so many contexts on, or one in so many
# Both dictionaries end with these bytes and every window begins with them, so that the
# fixed cost of a compressed block is the same for both.
LEAD = bytes([1, 2, 3, 4, 5, 6, 7, 8, 14, 15, 16, 17, 18, 19, 20, 21])
# Zstandard starts no match in the last eight bytes of its input, where most short words would lie whole.
TAIL = bytes([22, 23, 24, 25, 26, 27, 28, 29])


def _beginnings(texts: list[str]) -> tuple[Counter, int]:
    """How many different contexts (a word and the next one) have each word beginning; copies of a text add none."""
    seen, words = set(), Counter()
    for text in texts:
        own = text.lower().split()
        for word, after in zip(own, [*own[1:], ""]):
            if (context := hash((word, after))) not in seen:  # a number takes far less memory than the words
                seen.add(context)
                words[word] += 1
    count = Counter()
    for word, n in words.items():
        b = f" {word}".encode()
        for k in range(SHORTEST, min(len(b), LONGEST) + 1):
            count[b[:k]] += n
    return count, len(seen)


def distinctive(of: tuple[Counter, int], against: tuple[Counter, int], times: float, most_bytes: int = 4_000) -> list[bytes]:
    """Beginnings at least ``times`` as frequent in one class as in the other, the most telling first."""
    (here, n), (there, m) = of, against
    if not n or not m:
        return []
    least = max(LEAST_CONTEXTS, n / CONTEXTS_SHARE)
    rate = {f: c / n for f, c in here.items() if c >= least and c / n >= times * (there[f] + 1) / m}
    value = {f: r * math.log(r * m / (there[f] + 0.5)) for f, r in rate.items()}
    chosen: dict[bytes, None] = {}
    for f in sorted(value, key=lambda f: (-value[f], -len(f), f)):
        if any(f[:k] in chosen for k in range(SHORTEST, len(f) + 1)):
            continue
        while longer := [x for x in (f + bytes([b]) for b in range(256)) if here[x] >= 0.9 * here[f]]:
            f = longer[0]
        chosen[f] = None
        if sum(map(len, chosen)) > most_bytes:
            break
    return list(chosen)


@dataclass
class ToxicityModel:
    """Dictionary contents, and the weights of the calibration; small enough to go to every task."""

    toxic: list[bytes]
    ordinary: list[bytes]
    weights: np.ndarray
    saved: dict[str, int] = field(default_factory=dict)

    def __getstate__(self):
        return {"toxic": self.toxic, "ordinary": self.ordinary, "weights": self.weights, "saved": {}}

    def _compressor(self, parts: list[bytes]) -> zstandard.ZstdCompressor:
        # The nearer the end of a dictionary, the cheaper a match, which short parts need most.
        content = b"".join(sorted(parts, key=len, reverse=True)) + LEAD
        shape = zstandard.ZstdCompressionParameters.from_level(
            9, source_size=64, min_match=4, write_content_size=0, write_dict_id=0, write_checksum=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS
        )
        return zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT), compression_params=shape)

    def _learn(self, windows: list[str]) -> None:
        toxic, ordinary = self._compressor(self.toxic).compress, self._compressor(self.ordinary).compress
        for w in windows:
            window = LEAD + f" {w.lower()}".encode() + TAIL
            self.saved[w] = len(ordinary(window)) - len(toxic(window))

    def features(self, texts: pa.Array) -> np.ndarray:
        """For each text a constant, and logarithms of the windows beyond each threshold and of all windows."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.saved) > CACHED_WORDS:
            self.saved.clear()
        self._learn([w for w in distinct if w not in self.saved])
        saved = np.fromiter((self.saved[w] for w in distinct), np.int64, len(distinct))[coded.indices.to_numpy(zero_copy_only=False)]
        at = words.offsets.to_numpy() - words.offsets[0].as_py()
        counts = [np.diff(np.concatenate([[0], np.cumsum(saved >= t)])[at]) for t in THRESHOLDS]
        return np.column_stack([np.ones(len(texts)), *[np.log1p(c) for c in counts], np.log1p(np.diff(at))])

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.weights, -30, 30)))


def _calibrate(x: np.ndarray, y: np.ndarray, share: float, penalty: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method; each class weighs as much as its share of the labelled rows."""
    weight = np.where(y == 1, share / max(y.mean(), 1e-9), (1 - share) / max(1 - y.mean(), 1e-9))
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        w += np.linalg.solve(curve, x.T @ (weight * (y - p)) - penalty * w)
    return w


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    It is fitted on at most ``TOXIC_SAMPLE`` and ``ORDINARY_SAMPLE`` labelled texts, drawn by a
    hash of doc_id. Rows without a label or text teach nothing. With one class only,
    the dictionaries are empty and every score is near that class's share.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select(F.col("doc_id").alias("id"), "toxic")
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    pick = lambda value, n: known.where(F.col("toxic") == value).orderBy(F.xxhash64("id"), "id").limit(n)
    sample = F.broadcast(pick(1, TOXIC_SAMPLE).unionByName(pick(0, ORDINARY_SAMPLE)))  # bounded by the limits
    rows = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(sample, F.col("doc_id") == F.col("id")).select("text", "toxic", "id").collect()
    rows.sort(key=lambda r: (r.id, r.text))
    toxic, ordinary = (_beginnings([r.text for r in rows if r.toxic == value]) for value in (1, 0))
    model = ToxicityModel(distinctive(toxic, ordinary, 10), distinctive(ordinary, toxic, 1.5, 400), np.zeros(len(THRESHOLDS) + 2))
    del toxic, ordinary  # they take more memory than all that follows
    if rows:
        y = np.array([r.toxic for r in rows], dtype=float)
        model.weights = _calibrate(model.features(pa.array([r.text for r in rows], pa.string())), y, share)
    else:
        model.weights[0] = -30
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` of every row of ``docs``, from 0 to 1; a null text scores like an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.scores(batch["text"]), pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, cutoff: float = CUTOFF) -> DataFrame:
    """The rows of ``docs`` that score below ``cutoff``, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                yield batch.filter(pa.array(model.scores(batch["text"]) < cutoff))

    return docs.mapInArrow(run, docs.schema)
