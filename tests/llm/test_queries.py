"""The jobs on a folder's tables, and the whole pipeline, against plain code over the same rows."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from aerolake.llm import queries
from aerolake.llm.tokens import tokenizer_file
from tests.conftest import sf_dir
from tests.llm.test_operators import plain_fingerprint
from tests.llm.test_term_statistics import plain_collocations, plain_divergence

ODD = "odd"  # tables with nulls, repeated rows and repeated keys


@pytest.fixture(scope="module")
def documents(spark):
    return [(r.doc_id, r.text, r.lang, r.source) for r in spark.read.parquet(f"{sf_dir(ODD)}/documents.parquet").collect()]


@pytest.fixture(scope="module")
def ids(documents):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return [np.array([*e.ids, 1], "<u4") for e in tokenizer.encode_batch([text or "" for _, text, *_ in documents], add_special_tokens=False)]


def test_stored_tokens(spark, documents, ids):
    found = sorted(queries.stored_document_tokens(spark, sf_dir(ODD)).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted(d[0] for d in documents)
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == Counter((d[0], len(x), zlib.crc32(x.tobytes())) for d, x in zip(documents, ids))


def test_packed_pieces(spark, documents, ids):
    found = queries.packed_documents(spark, sf_dir(ODD)).collect()
    wanted = Counter((d[0], k // 4096, k, len(x[k : k + 4096]), zlib.crc32(x[k : k + 4096].tobytes())) for d, x in zip(documents, ids) for k in range(0, len(x), 4096))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == wanted
    places = defaultdict(list)
    for r in found:
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist() and sum(n for _, n in own) <= 4096
    assert len(places) <= -(-sum(map(len, ids)) // 4096) + 1


def test_near_duplicates(spark, documents):
    found = queries.near_duplicate_documents(spark, sf_dir(ODD)).collect()
    marks = defaultdict(list)
    for doc_id, text, *_ in documents:
        marks[plain_fingerprint(text)].append(doc_id)
    assert Counter((r.doc_id, r.fingerprint) for r in found) == Counter((i, f"{m:016x}") for m, own in marks.items() for i in own)
    group = {m: m for m in marks}

    def root(m):
        while group[m] != m:
            m = group[m]
        return m

    for a in marks:
        for b in marks:
            if a < b and (a ^ b).bit_count() <= 2:
                group[root(a)] = root(b)
    least = defaultdict(lambda: float("inf"))
    for m, own in marks.items():
        least[root(m)] = min(least[root(m)], *own)
    assert {(r.fingerprint, r.component_id) for r in found} == {(f"{m:016x}", least[root(m)]) for m in marks}


def test_duplicates(spark, documents):
    groups = defaultdict(list)
    for doc_id, text, *_ in documents:
        groups[text or ""].append(doc_id)
    found = queries.duplicate_documents(spark, sf_dir(ODD)).collect()
    wanted = Counter((i, max(own), len(own), hashlib.sha256(text.encode()).hexdigest()) for text, own in groups.items() for i in own)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == wanted and sum(r.kept for r in found) == len(groups)


def test_mix(spark, documents):
    found = queries.mixed_documents(spark, sf_dir(ODD)).collect()
    size, source = defaultdict(int), {d[0]: d[3] for d in documents}
    for _, text, _, s in documents:
        size[s] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    taken, target = defaultdict(int), {}
    for r in found:
        assert r.source_size == size[source[r.doc_id]] and r.taken <= 2 * r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert len(found) == len(documents) and sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    longest = max(r.size for r in found)
    assert all(abs(taken[s] - target[s]) <= longest / 2 for s in size)


def test_base_secrets(spark, documents):
    patterns = [
        ("assign", r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 6),
        ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    ]
    wanted = Counter()
    for doc_id, text, *_ in documents:
        spans = [(m.start(), k, m.end()) for k, (_, p, fits) in enumerate(patterns) for m in re.finditer(p, text or "") if fits(m)]
        described = ",".join(f"{patterns[k][0]}:{a}:{b}" for a, k, b in sorted(spans))
        kinds = Counter(k for _, k, _ in spans)
        wanted[doc_id, kinds[0], kinds[1], kinds[2], hashlib.sha256(described.encode()).hexdigest()] += 1
    found = queries.document_secrets(spark, sf_dir(ODD)).collect()
    assert Counter((r.doc_id, r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in found) == wanted


def test_term_and_phrase_statistics(spark, documents):
    assert sorted(map(tuple, queries.source_divergence(spark, sf_dir(ODD)).collect())) == sorted(plain_divergence(documents, 200))
    assert sorted(map(tuple, queries.phrase_collocations(spark, sf_dir(ODD)).collect())) == sorted(plain_collocations(documents, 3, 10, 2_000))


@pytest.mark.parametrize("job, remainders, cutoff", [(queries.document_toxicity, (3, 1), 0.7), (queries.document_quality, (5, 0), 0.3)])
def test_scores_and_held_out_rows(spark, documents, job, remainders, cutoff):
    found = job(spark, sf_dir(ODD)).collect()
    assert Counter(r.doc_id for r in found) == Counter(d[0] for d in documents)
    for r in found:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % remainders[0] == remainders[1])
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= cutoff)


def made_folder(spark, path, rows):
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (2, 0, 1)], "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_pipeline_on_odd_rows(spark, tmp_path):
    """Nulls, empty texts, repeated rows and ids, and copies go through all stages."""
    story = " ".join(f"word{k} of the story" for k in range(200))
    rows = [(1, story, "en", "a", 5), (2, story, "en", "a", 5), (3, f"{story} end", None, None, None), (4, None, "en", "a", 0), (5, "", None, "b", 0), (5, "another text", "de", "b", 12), (6, "x " * 9_000, "de", None, 18_000)]
    packed = corpus_pipeline.run(spark, made_folder(spark, tmp_path / "odd", rows + rows[:1])).collect()
    assert {r.doc_id for r in packed} <= {d[0] for d in rows} and {5, 6} <= {r.doc_id for r in packed}
    assert len({r.doc_id for r in packed} & {1, 2, 3}) == 1
    assert all(len(r.ids) == 4 * r.length <= 4 * 4096 for r in packed)


def test_pipeline_without_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, made_folder(spark, tmp_path / "none", [])).count() == 0
