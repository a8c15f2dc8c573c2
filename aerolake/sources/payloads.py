"""Raw feed payloads: decide which can be landed and turn them into bronze rows.

Bodies are parsed once into Spark's VARIANT type, which records each JSON
value's kind, so one pass both checks a payload (status, body, JSON validity,
fields, array lengths) and extracts its arrays. Hourly feeds hold parallel
arrays under ``hourly``; ``arrays_zip`` + ``inline`` turns them into one row
per hour without Python. Station payloads are read with ``from_json`` into a
map so the multilingual name keeps its document order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions import pair_text
from aerolake.schemas import BRONZE_SCHEMAS, FEED_VARIABLES, HOURLY_FEEDS, STATION_FEED, column_names

# Reasons a payload cannot be landed, in the order they are checked.
REASONS = ["no_response", "http_status", "no_body", "bad_json", "missing_field", "length_mismatch"]

_NUMERIC_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

STATION_BODY_SCHEMA = (
    "meta struct<generated: string>, "
    "data array<struct<id: string, name: map<string, string>, distance: double>>"
)


def _path(v: Column, path: str, kind: str) -> Column:
    return F.try_variant_get(v, path, kind)


def _is_number(v: Column, path: str) -> Column:
    return F.coalesce(F.schema_of_variant(_path(v, path, "variant")).rlike(_NUMERIC_KINDS), F.lit(False))


def _is_array(v: Column, path: str) -> Column:
    return _path(v, path, "array<variant>").isNotNull()


def _is_number_array(v: Column, path: str) -> Column:
    """True for an array of numbers and nulls."""
    kind = F.schema_of_variant(_path(v, path, "variant"))
    return F.coalesce(kind.rlike(_NUMERIC_KINDS.replace("^(", "^ARRAY<(VOID|").replace(")$", ")>$")), F.lit(False))


def _array_size(v: Column, path: str) -> Column:
    return F.size(_path(v, path, "array<variant>"))


def _fields_and_lengths(v: Column, feed: Column) -> tuple[Column, Column]:
    """(fields present, arrays of equal length) for the payload's feed."""
    fields_ok = F.lit(False)
    lengths_ok = F.lit(False)
    for name, variables in FEED_VARIABLES.items():
        present = _is_number(v, "$.latitude") & _is_number(v, "$.longitude") & _is_array(v, "$.hourly.time")
        equal = F.lit(True)
        for var in variables:
            present = present & _is_number_array(v, f"$.hourly.{var}")
            equal = equal & (_array_size(v, f"$.hourly.{var}") == _array_size(v, "$.hourly.time"))
        fields_ok = F.when(feed == name, present).otherwise(fields_ok)
        lengths_ok = F.when(feed == name, equal).otherwise(lengths_ok)
    generated = _path(v, "$.meta.generated", "variant")
    station_present = generated.isNotNull() & ~F.is_variant_null(generated) & _is_array(v, "$.data")
    fields_ok = F.when(feed == STATION_FEED, station_present).otherwise(fields_ok)
    lengths_ok = F.when(feed == STATION_FEED, F.lit(True)).otherwise(lengths_ok)
    return fields_ok, lengths_ok


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``reason`` (first failed check, NULL when usable) and the parsed body ``_v``."""
    v = F.try_parse_json("body")
    df = payloads.withColumn("_v", v)
    fields_ok, lengths_ok = _fields_and_lengths(F.col("_v"), F.col("feed"))
    reason = (
        F.when(F.col("http_status").isNull(), "no_response")
        .when(F.col("http_status") != 200, "http_status")
        .when(F.col("body").isNull() | (F.length("body") == 0), "no_body")
        .when(F.col("_v").isNull(), "bad_json")
        .when(~fields_ok, "missing_field")
        .when(~lengths_ok, "length_mismatch")
    )
    return df.withColumn("reason", reason)


def quarantine(payloads: DataFrame) -> DataFrame:
    """Payloads that cannot be landed, with the first reason each fails."""
    return (
        classify_payloads(payloads)
        .where(F.col("reason").isNotNull())
        .select("payload_id", "feed", "city", "run_date", "http_status", "reason")
    )


def latest_payload_per_request(payloads: DataFrame) -> DataFrame:
    """Per (feed, city, run_date): attempts, usable attempts and the usable payload that landed last.

    A ``max`` over a (fetched_at, payload_id) struct picks the winner inside the
    aggregation, so retries of a request are combined map-side.
    """
    df = classify_payloads(payloads)
    usable = F.col("reason").isNull()
    out = df.groupBy("feed", "city", "run_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(usable).alias("usable_attempts"),
        F.max(F.when(usable, F.struct("fetched_at", "payload_id"))).alias("_win"),
    )
    return out.select(
        "feed", "city", "run_date", "attempts", "usable_attempts",
        F.col("_win.payload_id").alias("payload_id"), F.col("_win.fetched_at").alias("fetched_at"),
    )


REQUEST_KEY = ["feed", "city", "run_date"]


def rank_requests(payloads: DataFrame) -> DataFrame:
    """Classify payloads and flag the winner of each request in ``_winner``.

    The winner is the usable payload with the latest ``fetched_at`` (ties: the
    larger ``payload_id``). Raw payloads are hash-partitioned by request
    first, so bodies are parsed in parallel after a single shuffle and the
    ranking window reuses that partitioning; a window holds one request's retries.
    """
    df = classify_payloads(payloads.repartition(*REQUEST_KEY))
    usable = F.col("reason").isNull()
    w = Window.partitionBy(*REQUEST_KEY).orderBy(usable.desc(), F.col("fetched_at").desc(), F.col("payload_id").desc())
    return df.withColumn("_winner", usable & (F.row_number().over(w) == 1))


def chosen_payloads(payloads: DataFrame) -> DataFrame:
    """Usable payloads that win their request: latest ``fetched_at``, ties to the larger ``payload_id``."""
    return rank_requests(payloads).where("_winner").drop("_winner")


def hourly_rows(classified: DataFrame, feed: str, keep: list[str] | None = None) -> DataFrame:
    """One bronze row per element of ``hourly.time`` of each usable payload of ``feed``.

    ``classified`` comes from :func:`classify_payloads`; unusable payloads give no rows.
    ``keep`` names extra payload columns to carry (for example ``fetched_at``).
    """
    if feed not in HOURLY_FEEDS:
        raise ValueError(f"not an hourly feed: {feed}")
    variables = FEED_VARIABLES[feed]
    keep = keep or []
    v = F.col("_v")
    df = classified.where((F.col("feed") == feed) & F.col("reason").isNull()).select(
        "payload_id",
        F.variant_get(v, "$.hourly.time", "array<string>").alias("time"),
        *[F.variant_get(v, f"$.hourly.{var}", "array<double>").alias(var) for var in variables],
        F.array(F.variant_get(v, "$.latitude", "double"), F.variant_get(v, "$.longitude", "double")).alias(
            "station_coordinates"
        ),
        F.array(F.col("request_lat"), F.col("request_lon")).alias("requested_coordinates"),
        F.col("run_date").alias("date_retrieved"),
        "city",
        *keep,
    )
    zipped = F.arrays_zip(F.col("time"), *[F.col(var) for var in variables]).alias("_hours")
    exploded = df.select("*", F.inline(zipped).alias("_t", *[f"_{var}" for var in variables]))
    return exploded.select(
        "payload_id",
        F.col("_t").alias("time"),
        *[F.col(f"_{var}").alias(var) for var in variables],
        "station_coordinates",
        "requested_coordinates",
        "date_retrieved",
        "city",
        *keep,
    )


def _members(path: str) -> Column:
    return F.try_variant_get("_v", path, "map<string, variant>")


def classify_measurements(payloads: DataFrame) -> DataFrame:
    """Like :func:`classify_payloads` for hourly payloads with any variables.

    The hourly object needs a ``time`` array of texts; every other member must be an array
    of numbers and nulls of the same length.
    """
    hourly = payloads.where(F.col("feed").isin(HOURLY_FEEDS))
    df = hourly.withColumn("_v", F.try_parse_json("body")).withColumn("_hourly", _members("$.hourly"))
    times = F.try_variant_get("_v", "$.hourly.time", "array<variant>")
    others = F.map_values(F.map_filter("_hourly", lambda name, _: name != "time"))
    numbers = _NUMERIC_KINDS.replace("^(", "^ARRAY<(VOID|").replace(")$", ")>$")
    texts_ok = F.forall(times, lambda t: F.coalesce(F.schema_of_variant(t) == "STRING", F.lit(False)))
    arrays_ok = F.forall(others, lambda v: F.coalesce(F.schema_of_variant(v).rlike(numbers), F.lit(False)))
    lengths_ok = F.forall(others, lambda v: F.size(F.try_variant_get(v, "$", "array<variant>")) == F.size(times))
    reason = (
        F.when(F.col("http_status").isNull(), "no_response")
        .when(F.col("http_status") != 200, "http_status")
        .when(F.col("body").isNull() | (F.length("body") == 0), "no_body")
        .when(F.col("_v").isNull(), "bad_json")
        .when(~F.coalesce(texts_ok & arrays_ok, F.lit(False)), "missing_field")
        .when(~lengths_ok, "length_mismatch")
    )
    return df.withColumn("reason", reason)


def measurement_rows(classified: DataFrame, variables: list[str] | None = None) -> DataFrame:
    """One row per payload, hourly variable and hour; ``variables`` keeps those names only."""
    wanted = F.lit(True) if variables is None else F.col("variable").isin(variables)
    series = (
        classified.where(F.col("reason").isNull())
        .withColumn("_times", F.variant_get("_v", "$.hourly.time", "array<string>"))
        .withColumn("_units", _members("$.hourly_units"))
        .select("payload_id", "feed", "city", "run_date", "_times", "_units", F.explode("_hourly").alias("variable", "_values"))
        .where((F.col("variable") != "time") & wanted)
    )
    unit = F.try_element_at("_units", F.col("variable"))
    hours = series.select(
        "*",
        F.when(F.schema_of_variant(unit) == "STRING", F.try_variant_get(unit, "$", "string")).alias("unit"),
        F.posexplode(F.arrays_zip("_times", F.variant_get("_values", "$", "array<double>").alias("_numbers"))).alias("position", "_hour"),
    )
    return hours.select(
        "payload_id",
        "variable",
        "position",
        "feed",
        "city",
        F.col("run_date").alias("date_retrieved"),
        F.col("_hour._times").alias("time"),
        F.col("_hour._numbers").alias("value"),
        "unit",
    )


def item_count() -> Column:
    """Hours or stations that a classified payload lists."""
    hours = F.size(F.try_variant_get("_v", "$.hourly.time", "array<variant>"))
    items = F.coalesce(F.size(F.from_json("body", STATION_BODY_SCHEMA).getField("data")), F.lit(0))
    return F.when(F.col("feed") == STATION_FEED, items).otherwise(hours).cast("bigint")


def landed_rows(winners: DataFrame, feed: str) -> DataFrame:
    """Bronze rows of the payloads that won their request.

    A winner that lists nothing gives one row with its partition's key alone, so that an
    overwrite of partitions replaces what an older payload left there. Readers of stored
    bronze tables skip rows without ``fetched_at``.
    """
    rows = station_rows(winners, keep=["fetched_at"]) if feed == STATION_FEED else hourly_rows(winners, feed, keep=["fetched_at"])
    emptied = winners.where((F.col("feed") == feed) & (item_count() == 0)).select(F.col("run_date").alias("date_retrieved"), "city")
    return rows.drop("payload_id").unionByName(emptied, allowMissingColumns=True).select(*column_names(BRONZE_SCHEMAS[feed]))


def station_rows(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per listed station of each usable nearest-station payload.

    The name is the first entry of the element's name object, in document
    order, with its language key; both are NULL for an empty or absent object.
    """
    keep = keep or []
    df = classified.where((F.col("feed") == STATION_FEED) & F.col("reason").isNull()).select(
        "payload_id",
        F.from_json("body", STATION_BODY_SCHEMA).alias("_b"),
        "request_lat",
        "request_lon",
        "run_date",
        "city",
        *keep,
    )
    items = df.select("*", F.explode(F.col("_b.data")).alias("_s"))
    names = F.col("_s.name")
    return items.select(
        "payload_id",
        F.col("_s.id").alias("id"),
        F.get(F.map_values(names), 0).alias("name"),
        F.get(F.map_keys(names), 0).alias("name_language"),
        F.col("_s.distance").alias("distance"),
        F.col("_b.meta.generated").alias("generated_at"),
        pair_text("request_lat", "request_lon").alias("query_coordinates"),
        F.col("run_date").alias("date_retrieved"),
        "city",
        *keep,
    )
