"""Main text of web pages, by comparing each with a neighbour on the same host and by its tags.

Elements that never hold main text (menus, forms, scripts and the like, by tag or class) go.
All pages are then sorted by host and URL path and compared with a page near them that is no
copy. Their text lines are aligned by a longest common subsequence, and lines that both share
are template text. A page that marks articles keeps those with lines of its own, whole;
any other page keeps the lines that it doesn't share. A page that has only copies beside it
keeps its text. Pages with the same lines are compared once, and the result depends on the
pages alone, not on how their table is partitioned.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.tokens import slices

# Elements that end a line of text.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
# Elements whose content is never main text.
UNSEEN = set("head title script style noscript template iframe object svg math button select textarea".split())
# Elements that hold no main text, unless the article lies in one of them.
DROPPED = set("nav header footer aside form dialog menu".split())
# Whole names in class, id or role that say the same of any element. Parts of names don't: "no-sidebar" names a page's layout.
DROPPED_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent notice notices comment comments reply replies "
    "sidebar menu nav navbar navigation breadcrumb breadcrumbs footer header masthead related share social newsletter subscribe popup modal "
    "contentinfo complementary search".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
KEPT, SET_ASIDE, NEVER = range(3)

COPIED_SHARE = 0.8  # of a page's characters: another page that has as many of them is a copy or holds one
OTHERS = 4  # different pages of a host that are at hand for comparison
BLOCK_CHARS = 8_000_000  # of different pages of a host that are compared with one another, as one task holds them at once

Page = list[tuple[Hashable, int]]  # lines, each with the number of the article that it lies in, or 0


class _Lines(HTMLParser):
    """Collects the text lines of a page, and for each the article it lies in, and whether that is within a dropped element."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, bool]] = []
        self.open: list[tuple[str, int, int, bool]] = []  # tag, how far dropped, article, whether that is within a dropped element
        self.articles = 0
        self.parts: list[str] = []

    def _state(self) -> tuple[int, int, bool]:
        return self.open[-1][1:] if self.open else (KEPT, 0, False)

    def _end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.lines.append((text, *self._state()[1:]))
        self.parts.clear()

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            if tag in BLOCKS:
                self._end_line()
            else:
                self.parts.append(" " if tag == "br" else "")
            return
        if tag in BLOCKS:
            self._end_line()
            if tag == "p" and self.open and self.open[-1][0] == "p":  # a paragraph ends where the next begins
                self.open.pop()
        dropped, article, within = self._state()
        values = {k: v or "" for k, v in attrs}
        names = {name for k in ("class", "id", "role") for name in values.get(k, "").lower().split()}
        main = tag in ("article", "main") or values.get("role") in ("article", "main")
        # An article's own header and footer are no menus, but they aren't its text either.
        own = NEVER if tag in UNSEEN else SET_ASIDE if tag in DROPPED or "hidden" in values or (not main and names & DROPPED_NAMES) else KEPT
        if tag in ("html", "body"):
            own = KEPT
        if main and not article and dropped == SET_ASIDE:
            dropped, within = own, True
        if main and not article:
            self.articles += 1
            article = self.articles
        self.open.append((tag, max(dropped, own), article, within))

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self._end_line()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break

    def handle_data(self, data):
        if self._state()[0] == KEPT:
            self.parts.append(data)


def text_lines(html: str) -> Page:
    """The lines of a page that may be main text, in page order, each with the number of its article.

    Articles within dropped elements may be comments or teasers. They count only on a page without
    another article, if they hold more text than the rest of it, which then stays as well.
    """
    page = _Lines()
    page.feed(html)
    page.close()
    page._end_line()
    rest = [(line, article) for line, article, within in page.lines if not within]
    size = sum(len(line) for line, _ in rest)
    if any(article for _, article in rest) or sum(len(line) for line, _, _ in page.lines) <= 2 * size:
        return rest
    return [(line, 0 if size else article) for line, article, _ in page.lines]


def common_lines(a: list[Hashable], b: list[Hashable]) -> set[int]:
    """Places in ``a`` of a longest common subsequence of two lists of lines (Hunt and Szymanski's algorithm)."""
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    stop = 0
    while stop < min(len(a), len(b)) - start and a[-1 - stop] == b[-1 - stop]:
        stop += 1
    places = defaultdict(list)
    for j in range(len(b) - stop - 1, start - 1, -1):
        places[b[j]].append(j)
    ends: list[int] = []  # least last place in b of a common subsequence of each length
    chains: list[tuple] = []
    for i in range(start, len(a) - stop):
        for j in places.get(a[i], ()):
            k = bisect_left(ends, j)
            chain = (i, chains[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                chains.append(chain)
            else:
                ends[k], chains[k] = j, chain
    found = {*range(start), *range(len(a) - stop, len(a))}
    chain = chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def main_lines(page: Page, neighbour: Page | None) -> list[int]:
    """Places of a page's main text: the articles that have lines the neighbour lacks, or on a page without articles those lines.

    Articles that the neighbour has as well, such as teasers, are template text, unless nothing else is marked.
    """
    shared = common_lines([line for line, _ in page], [line for line, _ in neighbour]) if neighbour else set()
    own = [i for i in range(len(page)) if i not in shared]
    marked = {article for _, article in page} - {0}
    if not marked:
        return own
    kept = marked & {page[i][1] for i in own} or marked
    return [i for i, (_, article) in enumerate(page) if article in kept]


def main_text(page: Page, neighbour: Page | None) -> str:
    """A page's main text as :func:`main_lines` finds it, joined by blank lines."""
    return "\n\n".join(page[i][0] for i in main_lines(page, neighbour))


def copied_share(lines: Counter, other: Counter) -> float:
    """Share of a page's characters in lines that the other page has as well; both count lines, given as a hash and a length."""
    return sum(line[1] * min(n, other[line]) for line, n in lines.items()) / sum(line[1] * n for line, n in lines.items())


class _Block:
    """Finds the main text of neighbouring pages of a host, each as soon as a page to compare it with is known."""

    def __init__(self):
        self.others: deque[tuple[Counter, Page]] = deque(maxlen=OTHERS)  # no copies of one another, latest first
        self.waiting: list[tuple[tuple, Page]] = []

    def _found(self, page: Page, lines: Counter) -> list[int] | None:
        """Places of a page's main text, or None while all known pages are copies or parts of it, or it of them."""
        for other, neighbour in self.others:
            if max(copied_share(lines, other), copied_share(other, lines)) < COPIED_SHARE:
                return main_lines(page, neighbour)
        if len(self.others) < OTHERS:
            return None
        # Lines that so many different pages all have are template text.
        return main_lines(page, [line for line in page if all(line[0] in other for other, _ in self.others)])

    def _settle(self, pages: list[tuple[tuple, Page]]) -> Iterator[tuple]:
        for key, page in pages:
            found = self._found(page, Counter(line for line, _ in page))
            if found is None:
                self.waiting.append((key, page))
            else:
                yield *key, found

    def add(self, key: tuple, page: Page) -> Iterator[tuple]:
        """Keys of the pages that the next page settles, with the places of their main text."""
        yield from self._settle([(key, page)])
        lines = Counter(line for line, _ in page)
        if all(min(copied_share(lines, other), copied_share(other, lines)) < COPIED_SHARE for other, _ in self.others):
            self.others.appendleft((lines, page))
            if len(self.others) > 1:
                waiting, self.waiting = self.waiting, []
                yield from self._settle(waiting)

    def rest(self) -> Iterator[tuple]:
        """Keys of the pages that have no other page to be compared with, with the places of all their text."""
        for key, page in self.waiting:
            yield *key, main_lines(page, None)


def host_of(url: str) -> Column:
    """Lower-case host of a URL column, without a leading ``www.``; empty if it has none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:www\.)?([^/?#:]+)", 1)), F.lit(""))


def path_of(url: str) -> Column:
    """Path of a URL column without query, fragment and last slash."""
    return F.coalesce(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*?)/?(?:[?#].*)?$", 1), F.lit(""))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each page that may be main text, and the article of each."""
    for whole in batches:
        for batch in slices(whole, "html"):
            pages = [text_lines(html or "") for html in batch["html"].to_pylist()]
            lines = pa.array([[line for line, _ in page] for page in pages], pa.list_(pa.string()))
            articles = pa.array([[article for _, article in page] for page in pages], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], lines, articles], ["page_id", "url", "lines", "articles"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places of each page's main text, from pages that are sorted by host and block."""
    types = [pa.string(), pa.string(), pa.list_(pa.int32())]
    as_batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["host", "digest", "places"])
    block, name = _Block(), None
    for batch in batches:
        out = []
        for host, number, digest, *page in zip(*(batch[c].to_pylist() for c in ("host", "block", "digest", "hashes", "lengths", "articles"))):
            if (host, number) != name:
                out += block.rest()
                block, name = _Block(), (host, number)
            hashes, lengths, articles = page
            out += block.add((host, digest), list(zip(zip(hashes, lengths), articles)))
        if out:
            yield as_batch(out)
    if out := list(block.rest()):
        yield as_batch(out)


def _in_blocks(pages: DataFrame) -> DataFrame:
    """``pages`` (host, path, page_id, digest, lengths and others) with ``block``, which cuts the pages of a host, in order, by their size.

    The pages are sorted in ranges. A range needs only the sizes of those before it, so no task holds a whole host.
    A very long page counts as a quarter of a block, and the end of a host belongs to its last full
    block, so that every page has others beside it.
    """
    order = ["host", "path", "page_id", "digest"]
    chars = F.least(F.aggregate("lengths", F.lit(0), lambda size, n: size + n), F.lit(BLOCK_CHARS // 4)).alias("chars")
    placed = pages.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = placed.select("*", chars, F.monotonically_increasing_id().alias("place"), F.spark_partition_id().alias("range")).checkpoint()
    before = lambda size, w: F.coalesce(F.sum(size).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    host = Window.partitionBy("host")
    ranges = placed.groupBy("host", "range").agg(F.sum("chars").alias("size"))
    ranges = ranges.select("host", "range", before("size", host.orderBy("range")).alias("earlier"), F.sum("size").over(host).alias("total"))
    within = placed.withColumn("within", before("chars", Window.partitionBy("host", "range").orderBy("place")))
    last = F.greatest(F.floor(F.col("total") / BLOCK_CHARS) - 1, F.lit(0))
    return within.join(ranges, ["host", "range"]).withColumn("block", F.least(F.floor((F.col("earlier") + F.col("within")) / BLOCK_CHARS), last))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every row of ``pages`` (page_id, url, html).

    Each page is compared with the latest different page before it on its
    host, or else with the first after it. Copies don't count, nor do pages of which one holds the
    other; if there are several different ones of these, lines that all of them have go.
    A page without any to compare it with keeps its text. Pages are compared within blocks of
    neighbouring paths, so a host may span many tasks; only hosts with more than ``BLOCK_CHARS`` of
    different text have several. A null or empty html gives an empty text; all pages without a
    url count as one host. An empty table gives an empty result.
    """
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html")
    read = rows.mapInArrow(_read, "page_id bigint, url string, lines array<string>, articles array<int>")
    read = read.withColumns({"host": host_of("url"), "digest": F.sha2(F.to_json(F.struct("lines", "articles")), 256)})
    # Hashes of the lines are compared, so that the texts themselves move once.
    outline = [F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"), F.transform("lines", lambda line: F.length(line)).alias("lengths"), "articles"]
    filled = read.where(F.size("lines") > 0).select("host", "digest", path_of("url").alias("path"), "page_id", F.struct(*outline).alias("outline"))
    different = filled.groupBy("host", "digest").agg(F.min(F.struct("path", "page_id")).alias("first"), F.first("outline").alias("outline"))
    sorted_ = _in_blocks(different.select("host", "first.*", "digest", "outline.*")).repartition("host", "block").sortWithinPartitions("host", "block", "range", "place")
    found = sorted_.select("host", "block", "digest", "hashes", "lengths", "articles").mapInArrow(_compare, "host string, digest string, places array<int>")
    text = F.array_join(F.transform("places", lambda i: F.get("lines", i)), "\n\n")
    return read.join(found, ["host", "digest"], "left").select("page_id", "url", F.coalesce(text, F.lit("")).alias("text"))
