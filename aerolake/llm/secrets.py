"""Secrets in texts: known formats, and strings that look random.

Three patterns find assignments of passwords and keys, cloud access keys and long
hexadecimal strings. Two Markov models of characters, one of random strings and one of
ordinary identifiers, then judge every other long unbroken string: it counts as a secret
if the first model makes it likelier by more than a set log-likelihood ratio. Both are
trained from labelled samples, which ``scan`` takes from the texts themselves. A string is a sample
of ordinary identifiers only if it is made of words that the texts also use by themselves, so
keys that no format matches don't teach the model that they are ordinary. All work on rows
runs in Spark's own functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"  # a run of these characters is taken whole, so a shorter one can't match
UNBROKEN = r"[A-Za-z0-9+/_=-]{20,}"
WORD = r"(?<![A-Za-z0-9+/_=-])[A-Za-z]{4,19}(?![A-Za-z0-9+/_=-])"  # stands by itself, not in a longer string
PART = r"[A-Z]?[a-z]{3,}|[A-Z]{4,}"
# Ordinary strings to start from, so that texts with hardly any, such as logs, have something to tell keys from.
NAMES = (
    "get_user_account_by_name find_all_open_orders_for_customer default_connection_timeout_seconds max_number_of_retries_per_request "
    "AbstractRequestHandlerFactory IllegalArgumentException readConfigurationFromFile updateShippingAddressForOrder isFeatureEnabledByDefault "
    "MAXIMUM_CONNECTION_COUNT DEFAULT_CHARACTER_ENCODING /usr/share/locale/en/messages src/main/java/org/example/service/common "
    "images/2019/03/summer-holiday-photo-1024x768 articles/2021/11/how-to-write-better-letters state-of-the-art-technology "
    "application/x-www-form-urlencoded internationalization misunderstandings/clarifications test_parser_with_empty_input_2 "
    "content-security-policy-report-only once-in-a-lifetime-opportunity library/python/site-packages/numbers version-10-release-notes "
    "----------------------------- ============================= _____________________________ 2020-01-31-23-59-59-000000"
).split()
KINDS = ("assign", "access", "hex", "random")

# The models see classes of characters: each lower-case letter, any capital, any digit, any sign.
CLASSES = "abcdefghijklmnopqrstuvwxyzA0+"
CLASS_SIZES = [1] * 26 + [26, 10, 5]
SMOOTHING = 50.0  # characters drawn evenly from all, added to each row of counts
LEAST_RATIO = 12.0


def _classes(text: Column) -> Column:
    return F.translate(text, "BCDEFGHIJKLMNOPQRSTUVWXYZ123456789/_=-", "A" * 25 + "0" * 9 + "+" * 4)


def _steps(text: Column) -> Column:
    """Numbers of the character pairs of a string."""
    n, classes = len(CLASSES), _classes(text)
    at = lambda i: F.instr(F.lit(CLASSES), F.substring(classes, i, F.lit(1))) - 1
    return F.transform(F.sequence(F.lit(1), F.length(text) - 1), lambda i: at(i) * n + at(i + 1))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of all character pairs, from ``samples`` (value, is_random).

    Every sample counts. What reaches the driver is one number per pair and label. A label without
    samples leaves its model at an even choice of characters.
    """
    n = len(CLASSES)
    pairs = samples.where(F.length("value") > 1).select("is_random", F.explode(_steps(F.col("value"))).alias("step"))
    counts = {(r.is_random, r.step): r.n for r in pairs.groupBy("is_random", "step").agg(F.count(F.lit(1)).alias("n")).collect()}
    even = [s / sum(CLASS_SIZES) * SMOOTHING for s in CLASS_SIZES]

    def log_rate(label: bool, a: int, b: int) -> float:
        return math.log((counts.get((label, a * n + b), 0) + even[b]) / (sum(counts.get((label, a * n + c), 0) for c in range(n)) + SMOOTHING))

    return [log_rate(True, a, b) - log_rate(False, a, b) for a in range(n) for b in range(n)]


def ordinary(strings: DataFrame, docs: DataFrame) -> DataFrame:
    """``NAMES`` and the distinct ``strings`` (value) that are known to be ordinary: ``value``.

    The latter have no letters at all, or at least half of their letters and digits belong to words
    of four letters or more that stand by themselves in the texts of ``docs``.
    """
    found = lambda text, pattern: F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.lower))
    words = docs.select(F.explode(found(F.col("text"), WORD)).alias("word")).distinct()
    values = strings.select("value").distinct()
    parts = F.regexp_extract_all("value", F.lit(PART), F.lit(0))
    each = values.select("value", F.explode(parts).alias("part")).where(F.length("part") >= 4)
    known = each.join(words, F.lower("part") == F.col("word")).groupBy("value").agg(F.sum(F.length("part")).alias("known"))
    worded = known.where(2 * F.col("known") >= F.length(F.regexp_replace("value", "[^A-Za-z0-9]", ""))).select("value")
    names = docs.sparkSession.range(1).select(F.explode(F.lit(NAMES)).alias("value"))
    return names.unionByName(worded).unionByName(values.where(~F.col("value").rlike("[A-Za-z]")))


def likelihood_ratio(text: Column, model: list[float]) -> Column:
    """Log of how much likelier the model of random strings makes ``text``."""
    table = F.lit(model)
    return F.aggregate(_steps(text), F.lit(0.0), lambda total, step: total + F.get(table, step))


def _matches(text: Column, kind: int, pattern: str) -> Column:
    """All matches of a pattern: kind, place among them, characters since the last one, and the match."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)
    rows = F.transform(F.arrays_zip(found.alias("value"), between.alias("gap")), lambda x, i: F.struct(F.lit(kind).alias("kind"), i.alias("place"), x["gap"].alias("gap"), x["value"].alias("value")))
    return F.when(text.rlike(pattern), F.filter(rows, lambda x: x["value"].isNotNull())).otherwise(F.array().cast(f"array<{ROW}>"))


ROW = "struct<kind: int, place: int, gap: int, value: string>"


def findings(docs: DataFrame) -> DataFrame:
    """``row, doc_id, kind, start, stop, value`` of every match in ``docs`` (doc_id, text), in code points.

    Rows without matches appear once, without a kind. ``value`` is the secret itself.
    """
    text = F.coalesce("text", F.lit(""))
    patterns = enumerate((ASSIGN, ACCESS, HEX, UNBROKEN))
    found = docs.select("doc_id", F.concat(*[_matches(text, k, p) for k, p in patterns]).alias("found")).withColumn("row", F.monotonically_increasing_id())
    each = found.select("row", "doc_id", F.explode_outer("found").alias("f")).select("row", "doc_id", "f.*").checkpoint()
    so_far = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    each = each.withColumn("stop", F.sum(F.col("gap") + F.length("value")).over(so_far))
    secret = F.when(F.col("kind") == 0, F.regexp_extract("value", ASSIGN, 2)).otherwise(F.col("value"))
    long_enough = F.element_at(F.array(*map(F.lit, (6, 20, 24, 20))), F.col("kind") + 1)
    spans = each.select("row", "doc_id", "kind", (F.col("stop") - F.length("value")).alias("start"), "stop", secret.alias("value"))
    return spans.withColumn("kind", F.when(F.length("value") >= long_enough, F.col("kind")))


SPAN = ("start", "kind", "stop", "value")


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs``: its secrets as (start, kind, stop, value), by start and kind.

    ``kind`` numbers ``KINDS``. Known formats are always reported. A random string is reported
    where no known format overlaps it. The models learn random strings from what the known
    formats found, and ordinary identifiers from the other unbroken strings that ``ordinary``
    gives. A null text counts as empty, and rows that share a doc_id are scanned each for itself.
    """
    by_row = findings(docs).groupBy("row", "doc_id").agg(F.collect_list(F.when(F.col("kind").isNotNull(), F.struct(*SPAN))).alias("all"))
    known = F.filter("all", lambda s: s["kind"] < 3)
    overlaps = lambda s: F.exists(known, lambda k: (k["start"] < s["stop"]) & (s["start"] < k["stop"]))
    parted = by_row.select("doc_id", known.alias("known"), F.filter("all", lambda s: (s["kind"] == 3) & ~overlaps(s)).alias("others")).checkpoint()
    values = lambda column: parted.select(F.explode(column).alias("s")).select("s.value")
    labelled = lambda samples, is_random: samples.withColumn("is_random", F.lit(is_random))
    model = train(labelled(values("known"), True).unionByName(labelled(ordinary(values("others"), docs), False)))
    random = F.filter("others", lambda s: likelihood_ratio(s["value"], model) >= LEAST_RATIO)
    return parted.select("doc_id", F.sort_array(F.concat("known", random)).alias("spans"))


def described(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, joined by commas."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["stop"])), ",")
