"""The quality model against plain sums over pairs and on held-out texts made up here."""

import random

import numpy as np
import pyarrow as pa
import pytest

from aerolake.llm import quality

COLUMNS = "doc_id bigint, text string, n_chars int, id bigint, label int, words string"


def made_rows(n=600):
    """Good texts, and bad ones that shout, repeat a word or end words in symbols."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("aeioulnrstéß", k=rng.randint(2, 9)))
    spoil = [lambda ws: [w.upper() + "!!" for w in ws], lambda ws: ws[:1] * len(ws), lambda ws: [w + rng.choice(["%%%", "###"]) for w in ws]]
    rows = []
    for i in range(n):
        words = [word() for _ in range(rng.randint(5, 200))]
        text = " ".join(words if i % 3 else spoil[i // 3 % 3](words))
        rows.append((i, text, len(text), None, 5, "x"))
    return rows


def test_scores_equal_sums_over_pairs():
    rng, texts = np.random.default_rng(4), ["one two two THREE", "", None, "é\n\n$$ 1", "one " * 500]
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts), "n_chars": pa.array([17.0, 0.0, None, 7.0, 2000.0])}).slice(1)
    x = quality.features(batch)
    size = quality.WORD_FEATURES + x.statistics.shape[1]
    model = quality.FactorisationMachine(0.2, rng.normal(size=size), rng.normal(size=(size, 3)), x.statistics.mean(axis=0), x.statistics.std(axis=0) + 0.1)
    for k, got in enumerate(model.scores(batch)):
        own = dict(zip(x.word[x.text == k].tolist(), x.value[x.text == k])) | {quality.WORD_FEATURES + j: v for j, v in enumerate(model.scaled(x.statistics)[k])}
        pairs = sum(own[i] * own[j] * (model.vectors[i] @ model.vectors[j]) for i in own for j in own if i < j)
        assert got == pytest.approx(1 / (1 + np.exp(-(0.2 + sum(v * model.weights[i] for i, v in own.items()) + pairs))))


def test_quality_on_held_out_texts(spark):
    rows = made_rows()
    docs = spark.createDataFrame(rows, COLUMNS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(900, None)], "doc_id bigint, quality int")
    model = quality.train(docs, labels)
    odd = [(900, None, None, None, None, None), (901, "", 0, None, None, None), (902, "word " * 50_000, None, None, None, None), rows[1], rows[1]]
    scores = quality.score(spark.createDataFrame(rows[400:] + odd, COLUMNS), model).collect()
    assert len(scores) == 205 and all(0 <= r.score <= 1 for r in scores)
    by_id = {r.doc_id: r.score for r in scores}
    assert by_id[900] == by_id[901]
    assert sum((by_id[i] >= 0.5) == (i % 3 > 0) for i in range(400, 600)) >= 195
    assert quality.score(docs.drop("n_chars"), model).count() == 600


def test_quality_without_rows_or_labels(spark):
    docs = spark.createDataFrame(made_rows(3), COLUMNS)
    model = quality.train(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert {r.score for r in quality.score(docs, model).collect()} == {0.5}
    assert quality.score(docs.limit(0), model).count() == 0
