"""Term and phrase statistics against plain counting, on small rows made up here."""

import random
import re
from collections import Counter, defaultdict

import pytest

from aerolake.llm import collocations, divergence

COLUMNS = "doc_id bigint, text string, lang string, source string, term string, n int, part int, rank int"


def made_rows(seed=1):
    """Texts of a few words with odd separators, nulls, copies and a language with rare terms only."""
    rng = random.Random(seed)
    words = ["The", "the", "of", "Größe", "x-y", "it's", "año", "日本", "a1b", "end.", "go,", "\0", "ÄÖ", "new york", "New\tYork city", " ", "!", "x\x0by"]
    rows = [(i, "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", "\n", ""]) for _ in range(rng.randint(0, 60))), rng.choice(["en", "en", "de", None, ""]), rng.choice(["a", "b", "c", None])) for i in range(300)]
    rows += [(400, None, "en", "empty"), (401, "", "none", "a"), (402, "once", "none", "b"), (403, "the new york " * 4_000, "en", "a"), rows[0], rows[0]]
    return [(*r, "t", 1, 2, 3) for r in rows]


def plain_divergence(rows, top):
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = []
    for lang in {lang for lang, _ in groups}:
        kept = [t for t, n in docs[lang].items() if n >= 3]
        own = {s: c for (other, s), c in groups.items() if other == lang}

        def shares(counts):
            words = sum(counts[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 1) // (words + len(kept)) for t in kept}

        whole, by_source = shares(sum(own.values(), Counter())), {s: shares(c) for s, c in own.items()}
        distance = lambda p, q: (p - q) * (p - q) // q
        for source, p in by_source.items():
            pairs = [(sum(distance(p[t], q[t]) for t in kept), other) for other, q in by_source.items() if other != source]
            terms = [(distance(p[t], whole[t]), t) for t in kept if own[source][t] and p[t] > whole[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, source, part, item, value, k) for k, (value, item) in enumerate(items[:limit], 1)]
    return out


@pytest.mark.parametrize("top, held", [(200, 400_000), (3, 20)])
def test_divergence_equals_plain_counting(spark, monkeypatch, top, held):
    monkeypatch.setattr(divergence, "COUNTED_TERMS", held)
    monkeypatch.setattr(divergence, "PROFILES_PER_SLICE", 5)
    monkeypatch.setattr(divergence, "CELLS", 12)
    rows = made_rows()
    found = divergence.audit(spark.createDataFrame(rows, COLUMNS).repartition(3), top)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == sorted(plain_divergence(rows, top))


def plain_collocations(rows, longest, least, top):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: n for p, n in f.items() if n >= least and len(p) > 1}
        inside = lambda p, q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
        found = []
        for p, a in candidates.items():
            if any(inside(p, q) and 100 * n >= 50 * a for q, n in candidates.items()):
                continue
            score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, total[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return out


@pytest.mark.parametrize("longest, least, top, bits, hot", [(3, 10, 2_000, 1 << 27, 1_000), (4, 3, 7, 1 << 15, 5)])
def test_collocations_equal_plain_counting(spark, monkeypatch, longest, least, top, bits, hot):
    monkeypatch.setattr(collocations, "BITS", bits)
    monkeypatch.setattr(collocations, "HOT_SHARE", hot)
    rows = made_rows(2)
    found = collocations.collocations(spark.createDataFrame(rows, COLUMNS).repartition(3), longest, least, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(plain_collocations(rows, longest, least, top))


def test_scores_of_large_counts_are_exact(spark):
    n = [3_000_000_000_019, 2_900_000_000_003, 2_800_000_000_037]
    counts = spark.createDataFrame([("en", "a b", n[2]), ("en", "a", n[0]), ("en", "b", n[1])], "lang string, phrase string, n bigint")
    row = collocations.scored(counts.where("phrase = 'a b'"), counts).first()
    assert row.score == 1_000_000 * n[2] ** 2 // (n[0] * n[1])


def test_empty_tables(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert divergence.audit(none).count() == collocations.collocations(none).count() == 0
