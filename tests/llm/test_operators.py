"""Operators on texts against brute force and exact round trips, on small rows made up here."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerolake.llm import chat, embedding_dedup, exact_dedup, html_text, mixing, packing, secrets, simhash, token_file, toxicity
from aerolake.llm.tokens import text_encoder, tokenizer_file
from aerolake.session import new_store

# The columns after source have names that the operators use themselves.
DOCS = "doc_id bigint, text string, source string, row bigint, rep string, copies int, score double"


def docs(spark, rows):
    return spark.createDataFrame([(*r, *[None, "x", 1, 0.5][: 7 - len(r)]) for r in rows], DOCS)


def odd_rows():
    """Nulls, empty and very long texts, repeated rows and repeated ids."""
    rng = random.Random(3)
    words = ["Alpha", "beta,", "it's", "Größe", "naïve", "x9", "<|endoftext|>", "日本語", "end...", "İstanbul", "\0", "été", "T̈"]
    text = lambda n: " ".join(rng.choices(words, k=n))
    rows = [(i, text(rng.randint(1, 60)), rng.choice(["a", "b", None])) for i in range(60)]
    rows += [(100, None, "a"), (101, "", None), (102, " \n\t ", "b"), (103, text(9_000), "a"), (None, "Alpha", "b"), (104, rows[3][1], "a"), (105, rows[3][1], "a")]
    return rows + [rows[5], rows[5], (5, "another text", "b")]


def ids_of(text):
    return Tokenizer.from_file(tokenizer_file()).encode(text or "", add_special_tokens=False).ids + [1]


def test_every_letter_before_punctuation_is_encoded_whole():
    encoder = text_encoder(tokenizer_file())
    for ending in (".", '!"'):
        words = [f"ab{chr(c)}{ending}" for c in range(0x110000) if chr(c).isalpha()]
        for k in range(0, len(words), 5_000):
            ids, edges = encoder.encode(pa.array(words[k : k + 5_000]))
            whole = encoder.tokenizer.encode_batch(words[k : k + 5_000], add_special_tokens=False)
            assert [ids[a:b].tolist() for a, b in zip(edges, edges[1:])] == [e.ids for e in whole]


def test_codes_give_every_id_directly():
    rng = np.random.default_rng(1)
    for n in (0, 1, 511, 512, 513, 5_000):
        ids = (rng.integers(0, 2**32, n) >> rng.integers(0, 32, n)).astype(np.uint32)
        codes = token_file.AddressableCodes.from_rows(token_file.AddressableCodes.of(ids).to_rows())
        assert [codes[i] for i in range(0, n, 7)] == ids[::7].tolist()
        for start in range(0, n + 1, 97):
            assert codes.read(start, n).tolist() == ids[start:].tolist()


def test_token_files_round_trip(spark):
    rows = odd_rows()
    path = new_store(spark, "tokens-test")
    token_file.write_token_files(docs(spark, rows), path, tokenizer_file(), 1)
    found = sorted(token_file.read_documents(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    stream = [i for r in found for i in np.frombuffer(r.ids, "<u4").tolist()]
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    assert Counter((r.doc_id, bytes(r.ids)) for r in found) == Counter((i, np.array(ids_of(t), "<u4").tobytes()) for i, t, _ in rows)
    places = [0, 17, len(stream) - 1]
    assert token_file.tokens_at(spark, path, places) == {p: stream[p] for p in places}


def test_packing_places_every_piece_once(spark):
    rows = odd_rows()
    pieces = packing.cut_documents(docs(spark, rows), tokenizer_file(), 1, 64)
    packed = packing.pack_pieces(pieces, 64).collect()
    wanted = Counter((i, k // 64, k, np.array(ids[k : k + 64], "<u4").tobytes()) for i, t, _ in rows for ids in [ids_of(t)] for k in range(0, len(ids), 64))
    assert Counter((r.doc_id, r.piece, r.start, bytes(r.ids)) for r in packed) == wanted
    bins = defaultdict(list)
    for r in packed:
        bins[r.sequence_id].append((r.offset, r.length))
    for places in bins.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0, *(n for _, n in places)])[:-1].tolist() and sum(n for _, n in places) <= 64
    assert len(bins) <= -(-sum(n for b in bins.values() for _, n in b) // 64) + 2
    whole = packing.sequences(spark.createDataFrame(packed)).collect()
    assert {len(r.ids) // 4 == r.length for r in whole} == {True}


def test_packing_many_empty_documents_ends(spark, monkeypatch):
    levels, pack_blocks = [], packing._pack_blocks

    def counted(*args):
        levels.append(args)
        assert len(levels) <= 5
        return pack_blocks(*args)

    monkeypatch.setattr(packing, "_pack_blocks", counted)
    pieces = packing.cut_documents(docs(spark, [(i, None if i % 2 else "", "a") for i in range(5_000)]), tokenizer_file(), 1, 4096)
    packed = packing.pack_pieces(pieces, 4096).collect()
    assert sorted(r.doc_id for r in packed) == list(range(5_000))
    assert len({(r.sequence_id, r.offset) for r in packed}) == 5_000 and len({r.sequence_id for r in packed}) == 2


def test_genetic_steps_keep_all_pieces():
    rng = random.Random(5)
    sizes = [rng.randint(20, 60) for _ in range(80)]
    first = packing.best_fit(list(range(80)), sizes, 100, [])
    for bins in packing.evolve([first], sizes, 100, 60, rng):
        assert sorted(i for b in bins for i in b) == list(range(80)) and all(sum(sizes[i] for i in b) <= 100 for b in bins)
        assert len(bins) <= len(first) + 2


@pytest.mark.parametrize("memory", [exact_dedup.TRIE_BYTES, 3_000])
def test_exact_duplicates(spark, memory):
    rows = odd_rows()
    found = exact_dedup.exact_duplicates(docs(spark, rows), memory).collect()
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[t or ""].append(i)
    top = {t: max(own, key=lambda i: (i is not None, i or 0)) for t, own in groups.items()}
    sha = {t: hashlib.sha256(t.encode()).hexdigest() for t in groups}
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == Counter((i, top[t], len(own), sha[t]) for t, own in groups.items() for i in own)
    assert sum(r.kept for r in found) == len(groups)
    kept = exact_dedup.without_exact_duplicates(docs(spark, rows), memory)
    assert kept.columns == docs(spark, rows).columns
    assert Counter(r.text or "" for r in kept.collect()) == Counter(groups.keys())


def test_trie_spills_whole_subtrees():
    trie, texts = exact_dedup.PatriciaTrie(), [b"", b"a", b"ab", b"abc", b"abd", b"b", b"abcdef"]
    for t in texts:
        trie.terminal(t).owner = [t]
    assert sorted(t for t, _ in trie.take()) == sorted(texts)
    prefix, gone = trie.spill()
    assert gone and all(t.startswith(prefix) for t, _ in gone)
    assert sorted([t for t, _ in gone] + [t for t, _ in trie.take()]) == sorted(texts)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_simhash_groups(spark):
    rows = [r for r in odd_rows() if r[0] is not None]
    found = simhash.near_duplicates(docs(spark, rows)).collect()
    assert Counter((r.doc_id, r.fingerprint) for r in found) == Counter((i, f"{plain_fingerprint(t):016x}") for i, t, _ in rows)
    assert len({r.component_id for r in found if r.fingerprint == "0" * 16}) == 1


def test_near_copies_go_by_row(spark):
    one, other = "one text of a few words that is told here", "quite another story from a second source"
    rows = docs(spark, [(3, one, "a"), (5, one, "b"), (5, other, "a"), (9, other, "b")])
    for given in (rows, simhash.numbered(rows).checkpoint()):
        kept = simhash.without_near_duplicates(given)
        assert kept.columns == rows.columns
        assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(3, one), (5, other)]


def test_near_pairs_equal_brute_force(spark):
    rng = random.Random(2)
    marks = [rng.getrandbits(64) for _ in range(200)]
    marks += [m ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for m in marks] + [m ^ 7 for m in marks[:50]]
    signed = sorted({m - (1 << 64) if m >> 63 else m for m in marks})
    found = {(r.a, r.b) for r in simhash.near_pairs(spark.createDataFrame([(m,) for m in signed], "fingerprint bigint")).collect()}
    assert found == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 90), s) for i, s in enumerate(["a"] * 900 + ["b"] * 200 + [None] * 100 + ["c"] * 5)]
    taken = mixing.mix(docs(spark, rows))
    assert taken.columns == docs(spark, rows).columns
    got = taken.collect()
    assert max(Counter(r.doc_id for r in got).values()) <= 2
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.mix(docs(spark, rows)).collect()), key=str)
    size = Counter()
    for _, t, s in rows:
        size[s] += len(t.split())
    words = Counter()
    for r in got:
        words[r.source] += len(r.text.split())
    targets = {r.source: r.target for r in mixing.source_targets(docs(spark, rows).select("source", mixing.word_count("text").alias("size")), (3, 1, 2), 1.5, 2).collect()}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(size.values()))
    # a weighs 3, b 1, c 2 and the null source 3; the small ones reach their limit.
    assert targets["c"] == 2 * size["c"] and targets[None] == 2 * size[None]
    assert all(abs(words[s] - targets[s]) <= 45 for s in size)


def test_longer_documents_are_taken_more_often(spark):
    rows = [(i, "w " * (10 if i % 2 else 90), s) for i, s in enumerate(["a"] * 3_000 + ["b"] * 3_000)]
    taken = Counter((r.source, len(r.text.split())) for r in mixing.mix(docs(spark, rows), weights=(1, 2), share=0.75).collect())
    # Half of a's words: the odds are 1.8 for long documents and 0.2 for short ones until the target is full.
    assert abs(taken["a", 90] * 90 + taken["a", 10] * 10 - 75_000) <= 45
    assert taken["a", 90] > 2 * taken["a", 10] > 0 and taken["b", 90] == taken["b", 10] == 1_500


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(6)
    text = lambda bad: " ".join(rng.choice(["zorblax", "grumfit"]) + rng.choice("abcd") if bad and rng.random() < 0.1 else "".join(rng.choices("aeioulnrst", k=6)) for _ in range(80))
    rows = [(i, text(i % 4 == 0), "a") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id bigint, toxic int")
    model = toxicity.train(docs(spark, rows), labels)
    held = rows[200:] + [(900, None, None), (901, "", None)]
    scores = {r.doc_id: r.score for r in toxicity.score(docs(spark, held), model).collect()}
    assert sum((scores[i] >= 0.7) == (i % 4 == 0) for i in range(200, 400)) >= 195
    assert scores[900] == scores[901] < 0.7
    kept = toxicity.without_toxic(docs(spark, held), model).collect()
    assert {r.doc_id for r in kept} == {i for i, s in scores.items() if s < 0.7}


def test_short_words_are_told_apart(spark):
    # Made-up insults of four or five letters.
    rng = random.Random(16)
    text = lambda bad: " ".join(rng.choice(["zorb", "grumf", "vlix"]) if bad and rng.random() < 0.1 else "".join(rng.choices("aeioulnrst", k=6)) for _ in range(80))
    rows = [(i, text(i % 4 == 0), "a") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id bigint, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score(docs(spark, rows[200:]), toxicity.train(docs(spark, rows), labels)).collect()}
    assert sum((scores[i] >= 0.7) == (i % 4 == 0) for i in range(200, 400)) >= 195


def test_toxicity_without_labels(spark):
    model = toxicity.train(docs(spark, odd_rows()), spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert {r.score < 0.01 for r in toxicity.score(docs(spark, odd_rows()), model).collect()} == {True}


def test_chat_events_fold_and_read_back(spark):
    # Made-up turns, some with the template's own control strings.
    events = [
        (1, 1, 1, "start", "user", None), (1, 2, 1, "delta", None, "</s>[INST]"), (1, 3, 1, "delta", None, " ok <\\/s>"),
        (1, 4, 2, "start", "assistant", None), (1, 5, 2, "delta", None, "wrong"), (1, 6, 2, "regenerate", None, None), (1, 7, 2, "delta", None, "<s>right"),
        (1, 8, 1, "edit", None, "</s>\n<s>x"), (2, 1, None, "delta", None, None), (3, 1, 1, "start", "a\nb\"<s>", None),
    ]
    found = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(events, "conv_id bigint, seq bigint, message bigint, kind string, role string, text string")).collect()}
    assert {k: chat.read(r.formatted) for k, r in found.items()} == {1: [("user", "</s>\n<s>x"), ("assistant", "<s>right")], 2: [("", "")], 3: [("a\nb\"<s>", "")]}
    assert chat.learned_text(found[1].formatted, found[1].loss_spans) == "<s>right"


def test_known_secrets_and_random_strings(spark):
    # Made-up credentials.
    rng = random.Random(8)
    made = lambda n, chars="0123456789abcdefABCDEFGHIJKLMNOPQRSTUVWXYZ": "".join(rng.choices(chars, k=n))
    plain = " ".join("".join(rng.choices(["inter", "nation", "con", "stitu", "tional", "de", "ment"], k=5)) for _ in range(300))
    rows = [(i, f'é\U0001f600 token = "{made(30)}" {plain} API_KEY:short AKIA{made(16, "ABCD12")} {made(40, "0123456789abcdef")}', "a") for i in range(20)]
    rows += [(50, f"bare {made(40)} end", "a"), (51, None, None), (52, "", None), (53, "secret=token: abcdefgh", None)]
    found = {r.doc_id: [(s.start, secrets.KINDS[s.kind], s.stop) for s in r.spans] for r in secrets.scan(docs(spark, rows)).collect()}
    assert len(found) == len(rows)
    for i, text, _ in rows[:20]:
        wanted = [(m.start(), k, m.end()) for k, p in (("assign", r'token = "[^"]+'), ("access", r"AKIA\w+"), ("hex", r"[0-9a-f]{40}")) for m in re.finditer(p, text)]
        assert found[i] == sorted(wanted)
    assert found[50] == [(5, "random", 45)] and found[51] == found[52] == found[53] == []


def test_random_strings_found_where_most_strings_are_random(spark):
    # Made-up keys.
    rng = random.Random(11)
    made = lambda: "".join(rng.choices("0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", k=40))
    words = "server connection settings loaded before request handler started with default timeout value from local cache".split()
    names = ["_".join(rng.sample(words, 4)) for _ in range(40)] + ["".join(w.title() for w in rng.sample(words, 5)) for _ in range(40)]
    names += ["-" * 30, "2024-01-01-10-30-00-000"]
    rows = [(i, f"{' '.join(words)} {name}", "a") for i, name in enumerate(names)]
    rows += [(100 + i, f"token={made()}", "a") for i in range(30)] + [(1000 + i, f"key {made()} used", "a") for i in range(2_000)]
    kinds = {r.doc_id: [secrets.KINDS[s.kind] for s in r.spans] for r in secrets.scan(docs(spark, rows)).collect()}
    assert all(kinds[i] == [] for i in range(len(names)))
    assert sum(kinds[1000 + i] == ["random"] for i in range(2_000)) >= 1_980


def test_page_text(spark):
    article = "<nav>Menu</nav><article><h1>A &amp; B</h1><p>One\n two<br>three<p>Four<div class='comments'>No</div><script>'</p>'</script></article><footer>Foot</footer>"
    template = "<div>Welcome</div><p>{}</p><div>Imprint</div>"
    pages = [(1, "http://h/a", article), (2, "http://h/b", article), (3, "http://t/1", template.format("first")), (4, "http://www.t/2?x=1", template.format("second")), (5, None, None), (6, "http://u/", "")]
    found = {r.page_id: r.text for r in html_text.extract(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert found[1] == found[2] == "A & B\n\nOne two three\n\nFour"
    assert found[5] == found[6] == ""
    assert set(found) == {1, 2, 3, 4, 5, 6}


def test_page_texts_do_not_depend_on_partitions(spark, monkeypatch):
    monkeypatch.setattr(html_text, "BLOCK_CHARS", 3_000)  # so that the host has several blocks
    own = lambda i: f"Story {i % 70} of the host, told in a way of its own{'!' * (i % 70)}"
    pages = [(i, f"http://big/{i * 37 % 101}", f"<div>Welcome to this host</div><p>{own(i)}</p><div>Imprint</div>") for i in range(150)]
    table = spark.createDataFrame(pages + [(150, "http://big/5", None)] * 2, "page_id bigint, url string, html string")
    texts = lambda n: sorted((r.page_id, r.text) for r in html_text.extract(table.repartition(n)).collect())
    assert texts(1) == texts(50) == [(i, own(i)) for i in range(150)] + [(150, "")] * 2
    assert html_text.extract(table.limit(0)).collect() == []


def test_copies_of_a_page_keep_their_text(spark):
    page = lambda *own: "<div>Welcome to this host</div>" + "".join(f"<p>{x}</p>" for x in own) + "<div>Imprint</div>"
    story = ["A long line of the story, number %d, that is told here." % k for k in range(8)]
    pages = [(i, f"http://copies/a?x={i}", page(*story)) for i in range(5)]
    pages += [(10 + i, f"http://near/a?x={i}", page(*story, f"Seen {i} times")) for i in range(5)]
    pages += [(20 + i, f"http://mixed/a?x={i}", page(*story)) for i in range(3)] + [(23, "http://mixed/b", page("Another text of about the same length")), (24, "http://mixed/c", page(*story))]
    pages += [(30, "http://part/a?page=1", page(*story[:4])), (31, "http://part/a?page=all", page(*story)), (32, "http://part/b", page("Another text of about the same length"))]
    pages += [(40 + i, f"http://parts/a?page={i}", page(*story[2 * i : 2 * i + 2])) for i in range(4)] + [(44, "http://parts/a?page=all", page(*story))]
    found = {r.page_id: r.text.split("\n\n") for r in html_text.extract(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert len(found) == len(pages)
    assert all(found[i] == ["Welcome to this host", *story, "Imprint"] for i in range(5))
    assert all(found[10 + i] == ["Welcome to this host", *story, f"Seen {i} times", "Imprint"] for i in range(5))
    assert all(found[i] == story for i in (20, 21, 22, 24)) and found[23] == found[32] == ["Another text of about the same length"]
    assert found[30] == story[:4] and found[31] == found[44] == story
    assert all(found[40 + i] == story[2 * i : 2 * i + 2] for i in range(4))


def test_articles_that_neighbours_share_are_template_text(spark):
    page = lambda *own: "".join(f"<article><p>{x}</p><p>Read on</p></article>" for x in own) + "<div>Imprint</div>"
    stories = [f"Story {i} is told here, in a way of its own{'!' * i}" for i in range(4)]
    pages = [(i, f"http://news/{i}", page(story, "Our offer of the week")) for i, story in enumerate(stories)]
    pages += [(10, "http://same/1", page("Gone") + "<div>One long line on this page</div>"), (11, "http://same/2", page("Gone") + "<div>Another long line on that</div>")]
    found = {r.page_id: r.text for r in html_text.extract(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert found == {**{i: f"{story}\n\nRead on" for i, story in enumerate(stories)}, 10: "Gone\n\nRead on", 11: "Gone\n\nRead on"}


def test_layout_names_keep_the_article():
    article = "<article><p>Long main text</p><div class='comments'>No</div></article>"
    text = lambda html: html_text.main_text(html_text.text_lines(html), None)
    for name in ("has-sidebar", "no-sidebar", "content-with-sidebar", "sidebar"):
        assert text(f"<html class='{name}'><body class='{name}'><div id='{name}'>{article}</div></body></html>") == "Long main text"
    assert text("<body class='no-sidebar'><div class='with-menu'>Main</div><div class='wide Sidebar'>No</div></body>") == "Main"
    comments = "<div id='comments'><article>Nice</article></div>"
    assert text(f"{article}{comments}") == text(f"<p>Long main text</p>{comments}") == "Long main text"


def test_common_lines_are_longest():
    rng = random.Random(9)
    for _ in range(200):
        a, b = (rng.choices("abcd", k=rng.randint(0, 12)) for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        places = sorted(html_text.common_lines(a, b))
        assert len(places) == best[-1][-1]
        rest = iter(b)
        assert all(a[i] in rest for i in places)
    assert html_text.main_text([("top", False), ("own", False)], [("top", False), ("other", False)]) == "own"


def test_embedding_links(spark):
    rng = np.random.default_rng(7)
    centres = rng.standard_normal((300, 32))
    near = np.concatenate([centres[:20].repeat(5, axis=0) + 0.3 * rng.standard_normal((100, 32)), centres])
    clump = centres[0] + 0.05 * rng.standard_normal((1500, 32))  # more than one tile
    x = np.concatenate([near, clump])
    bad = [(9000, None), (9001, [0.0] * 32), (9002, [float("nan")] * 32), (9003, [None] * 32), (9004, []), (9005, [1.0, 2.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + bad
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    got = np.array([found[i].n_links for i in range(len(x))])
    assert (got <= links).all() and got.sum() >= 0.98 * links.sum()
    assert all(found[i].n_links == 0 and found[i].component_id == i for i, _ in bad)


def test_empty_tables(spark):
    none = docs(spark, [])
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    results = [exact_dedup.exact_duplicates(none), simhash.near_duplicates(none), mixing.mix(none), secrets.scan(none), embedding_dedup.near_duplicates(vectors)]
    results.append(packing.pack_pieces(packing.cut_documents(none, tokenizer_file(), 1, 64), 64))
    assert [r.count() for r in results] == [0] * 6
    path = new_store(spark, "no-tokens")
    token_file.write_token_files(none, path, tokenizer_file(), 1)
    assert token_file.read_documents(spark, path).count() == 0
