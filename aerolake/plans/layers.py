"""Layer jobs: land bronze, refresh silver, refresh gold, and the daily refresh of all three.

Tables live at ``{store}/{layer}/{table}``. Each layer reads the stored tables
of the layer before it. Every write is idempotent (partition overwrite or keyed
merge), and the daily refresh records each finished step in a progress table
so a stopped run resumes without redoing or duplicating work.
"""

from __future__ import annotations

import datetime
import hashlib
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators import rollups
from aerolake.schemas import (
    AIR_QUALITY_DAILY,
    BRONZE_SCHEMAS,
    DAILY_WEATHER,
    FORECAST_COMBINED,
    HOURLY_FEEDS,
    HOURLY_PROFILE,
    QUARANTINE,
    STATION_FEED,
    column_names,
)
from aerolake.session import new_store
from aerolake.sinks.tables import overwrite_partitions, remove_own, upsert_stored
from aerolake.sources import payloads as P
from aerolake.sources.tables import read_input, read_table, read_table_or_empty

BRONZE_PARTITIONS = ["date_retrieved", "city"]

# Silver tables: (name, schema, merge key, source bronze table).
SILVER_TABLES = [
    ("weather_summary", DAILY_WEATHER, ["date", "city"], "historical"),
    ("weather_forecast", DAILY_WEATHER, ["date", "city"], "forecast"),
    ("air_quality_daily", AIR_QUALITY_DAILY, ["date", "city"], "air_quality"),
    ("hourly_historical_analysis", HOURLY_PROFILE, ["hour", "city"], "historical"),
]
GOLD_TABLE = "forecast_combined"
STORED_TABLES = [
    ("bronze", "forecast"),
    ("bronze", "historical"),
    ("bronze", "air_quality"),
    ("bronze", "nearest_stations"),
    ("silver", "weather_summary"),
    ("silver", "weather_forecast"),
    ("silver", "air_quality_daily"),
    ("silver", "hourly_historical_analysis"),
    ("gold", "forecast_combined"),
]
TABLE_SCHEMAS = {
    **{("bronze", k): v for k, v in BRONZE_SCHEMAS.items()},
    **{("silver", name): schema for name, schema, _, _ in SILVER_TABLES},
    ("gold", GOLD_TABLE): FORECAST_COMBINED,
}
FINISHED = "finished"
PROGRESS_SCHEMA = "run_id string, step string, finished_at timestamp_ntz"


def table_path(store: str, layer: str, table: str) -> str:
    return f"{store}/{layer}/{table}"


def read_stored(spark: SparkSession, store: str, layer: str, table: str) -> DataFrame:
    """A stored table, or an empty frame with its schema when nothing was written yet."""
    rows = read_table_or_empty(spark, table_path(store, layer, table), TABLE_SCHEMAS[(layer, table)])
    own = "fetched_at" if layer == "bronze" else "hour" if "hour" in rows.columns else "date"
    return rows.where(F.col(own).isNotNull())  # others mark emptied partitions


# ---------------------------------------------------------------- bronze


def _run_date_filter(payloads: DataFrame, run_dates: Iterable[str] | None) -> DataFrame:
    if run_dates is None:
        return payloads
    dates = [datetime.date.fromisoformat(str(d)) for d in run_dates]
    return payloads.where(F.col("run_date").isin(dates) if dates else F.lit(False))


STAGED_PAYLOADS = (
    "payload_id bigint, feed string, city string, request_lat double, request_lon double, run_date date, "
    "fetched_at timestamp_ntz, http_status int, body string, _v variant, reason string, _winner boolean"
)


def stage_payloads(spark: SparkSession, payloads: DataFrame, path: str) -> DataFrame:
    """Classify and rank the batch once and keep the result, partitioned by feed.

    Every later landing step reads only its feed's slice of this table instead
    of parsing and ranking all payloads again.
    """
    ranked = P.rank_requests(payloads)
    ranked.write.mode("overwrite").partitionBy("feed").parquet(path)
    return read_table(spark, path, STAGED_PAYLOADS)


def land_feed(spark: SparkSession, staged: DataFrame, store: str, feed: str) -> None:
    """Replace the bronze partitions of ``feed`` that the winning payloads touch."""
    rows = P.landed_rows(staged.where((F.col("feed") == feed) & F.col("_winner")), feed)
    overwrite_partitions(rows, table_path(store, "bronze", feed), BRONZE_PARTITIONS)


def land_quarantine(spark: SparkSession, staged: DataFrame, store: str) -> None:
    """Keep unusable payloads aside with their reason, partitioned by run date."""
    bad = staged.where(F.col("reason").isNotNull()).select(*column_names(QUARANTINE))
    overwrite_partitions(bad, table_path(store, "bronze", "quarantine"), ["run_date"])


def landing_summary(staged: DataFrame) -> DataFrame:
    """Rows landed per (feed, date_retrieved, city) for each request with a winning payload."""
    winners = staged.where("_winner")
    return winners.select("feed", F.col("run_date").alias("date_retrieved"), "city", P.item_count().alias("rows"))


def staging_path(store: str, tag: str) -> str:
    return f"{store}/_staging/payloads/{tag}"


def land_payloads(
    spark: SparkSession, payloads: DataFrame, store: str, run_dates: Iterable[str] | None = None, steps=None
) -> DataFrame:
    """Land raw payloads as four bronze tables plus a quarantine table.

    Only partitions present in the batch are replaced, so a rerun with the same
    input changes nothing. Returns the batch with each payload's ``reason`` and ``_winner``.
    """
    batch = _run_date_filter(payloads, run_dates)
    path = staging_path(store, steps.run_id if steps is not None else uuid.uuid4().hex[:12])
    _step(steps, "bronze:stage", lambda: stage_payloads(spark, batch, path))
    staged = read_table_or_empty(spark, path, STAGED_PAYLOADS)  # a finished run has removed it
    for feed in HOURLY_FEEDS + [STATION_FEED]:
        _step(steps, f"bronze:{feed}", lambda feed=feed: land_feed(spark, staged, store, feed))
    _step(steps, "bronze:quarantine", lambda: land_quarantine(spark, staged, store))
    return staged


def run_bronze(
    spark: SparkSession, payloads: DataFrame, store: str, run_dates: Iterable[str] | None = None, steps=None
) -> DataFrame:
    """:func:`land_payloads`, returning the rows landed per request."""
    return landing_summary(land_payloads(spark, payloads, store, run_dates, steps))


# ---------------------------------------------------------------- silver


def silver_batches(
    spark: SparkSession, store: str, cities=None, bronze: dict[str, DataFrame] | None = None
) -> dict[str, DataFrame]:
    """The four silver roll-ups over all bronze rows: the stored bronze tables, or ``bronze`` when given."""
    bronze = bronze or {feed: read_stored(spark, store, "bronze", feed) for feed in HOURLY_FEEDS}
    hist, fc, aq = bronze["historical"], bronze["forecast"], bronze["air_quality"]
    return {
        "weather_summary": rollups.daily_weather(hist, cities),
        "weather_forecast": rollups.daily_weather(fc, cities),
        "air_quality_daily": rollups.air_quality_daily(aq, cities),
        "hourly_historical_analysis": rollups.hourly_profile(hist, cities),
    }


def refresh_silver_table(spark: SparkSession, store: str, name: str, batch: DataFrame) -> None:
    schema, keys = {n: (s, k) for n, s, k, _ in SILVER_TABLES}[name]
    # Materialise the batch once so the emptiness check and the merge read the same rows.
    path = table_path(store, "silver", name)
    staged = f"{store}/_staging/silver/{name}"
    batch.write.mode("overwrite").parquet(staged)
    staged_rows = read_table(spark, staged, schema)
    if staged_rows.isEmpty():
        return
    upsert_stored(spark, staged_rows, path, schema, keys, ["city"])


def run_silver(spark: SparkSession, store: str, cities=None, steps=None, bronze=None) -> None:
    """Recompute the four roll-ups from all of bronze and merge each into its silver table."""
    batches = silver_batches(spark, store, cities, bronze)
    for name, _, _, _ in SILVER_TABLES:
        _step(steps, f"silver:{name}", lambda name=name: refresh_silver_table(spark, store, name, batches[name]))


# ---------------------------------------------------------------- gold


def gold_batch(spark: SparkSession, store: str, cities=None) -> DataFrame:
    """Scored rows from the stored daily forecast and air-quality tables."""
    w = rollups.filter_cities(read_stored(spark, store, "silver", "weather_forecast"), cities)
    a = rollups.filter_cities(read_stored(spark, store, "silver", "air_quality_daily"), cities)
    return rollups.forecast_combined(w, a)


def run_gold(spark: SparkSession, store: str, cities=None, steps=None) -> None:
    """Join, score and merge into the gold table on (date, city); an empty join writes nothing."""

    def write():
        path = table_path(store, "gold", GOLD_TABLE)
        staged = f"{store}/_staging/gold/{GOLD_TABLE}"
        gold_batch(spark, store, cities).write.mode("overwrite").parquet(staged)
        rows = read_table(spark, staged, FORECAST_COMBINED)
        if not rows.isEmpty():
            upsert_stored(spark, rows, path, FORECAST_COMBINED, ["date", "city"], ["city"])

    _step(steps, f"gold:{GOLD_TABLE}", write)


# ---------------------------------------------------------------- progress and the daily refresh


class Progress:
    """Durable record of finished steps of one run, stored as a small Parquet table.

    ``limit`` stops the run after that many newly executed steps, which lets a
    refresh be run in bounded slices and resumed later.
    """

    def __init__(self, spark: SparkSession, store: str, run_id: str, limit: int | None = None):
        self.spark = spark
        self.path = f"{store}/_progress"
        self.run_id = run_id
        self.limit = limit
        self.executed: list[str] = []
        done = read_table_or_empty(spark, self.path, PROGRESS_SCHEMA).where(F.col("run_id") == run_id)
        self.done = {r["step"] for r in done.select("step").distinct().collect()}

    def run(self, name: str, fn) -> None:
        if name in self.done:
            return
        if self.limit is not None and len(self.executed) >= self.limit:
            raise StopRefresh(name)
        fn()
        marker = self.spark.createDataFrame(
            [(self.run_id, name, datetime.datetime.now(datetime.UTC).replace(tzinfo=None))], PROGRESS_SCHEMA
        )
        marker.coalesce(1).write.mode("append").parquet(self.path)
        self.done.add(name)
        self.executed.append(name)


class StopRefresh(Exception):
    """Raised when a refresh stops at its step limit before ``step``."""

    def __init__(self, step: str):
        super().__init__(f"refresh stopped before step {step}")
        self.step = step


def _step(steps: Progress | None, name: str, fn) -> None:
    if steps is None:
        fn()
    else:
        steps.run(name, fn)


def run_id_for(payloads_source: str, run_dates: Sequence[str] | None, cities=None, attempt: str = "") -> str:
    key = f"{payloads_source}|{sorted(map(str, run_dates)) if run_dates else 'all'}|{cities}|{attempt}"
    return hashlib.sha256(key.encode()).hexdigest()[:16]


def next_run_id(spark: SparkSession, store: str, payloads: DataFrame, run_dates: Iterable[str] | None = None) -> str:
    """The id of a stopped run with the same dates and the same payloads, or else a new one."""
    batch = _run_date_filter(payloads, run_dates)
    seen = batch.agg(F.count(F.lit(1)), F.expr("sum(cast(xxhash64(payload_id, fetched_at, http_status) as decimal(38, 0)))")).first()
    key = run_id_for(f"{seen[0]}|{seen[1]}", list(run_dates) if run_dates is not None else None)
    steps = read_table_or_empty(spark, f"{store}/_progress", PROGRESS_SCHEMA)
    finished = steps.where(F.col("run_id").startswith(key) & (F.col("step") == FINISHED)).count()
    return f"{key}-{finished}"


def daily_refresh(
    spark: SparkSession,
    payloads: DataFrame,
    store: str,
    run_id: str,
    run_dates: Iterable[str] | None = None,
    cities=None,
    max_steps: int | None = None,
) -> None:
    """Land bronze, then refresh silver from stored bronze, then gold from stored silver.

    Finished steps are recorded under ``run_id``; calling again with the same
    ``run_id`` skips them and carries on where the previous call stopped.
    """
    steps = Progress(spark, store, run_id, max_steps)
    run_bronze(spark, payloads, store, run_dates, steps)
    run_silver(spark, store, cities, steps)
    run_gold(spark, store, cities, steps)
    steps.run(FINISHED, lambda: None)
    if "bronze:stage" in steps.executed:  # a copy that an earlier, stopped call staged stays
        remove_own(spark, staging_path(store, run_id))


def stored_counts(spark: SparkSession, store: str) -> DataFrame:
    """Rows held by each stored table; 0 for a table never written."""
    parts = [
        read_stored(spark, store, layer, table).agg(
            F.lit(layer).alias("layer"), F.lit(table).alias("table"), F.count(F.lit(1)).alias("rows")
        )
        for layer, table in STORED_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- jobs over the input folder


def bronze_landing_run(spark: SparkSession, data_dir: str, run_dates=None, store: str | None = None) -> DataFrame:
    """Land all payloads (or those of ``run_dates``) and report rows landed per request."""
    store = store or new_store(spark, "bronze")
    summary = run_bronze(spark, read_input(spark, data_dir, "feed_payloads"), store, run_dates)
    return summary


def _hourly_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {feed: read_input(spark, data_dir, f"{feed}_hourly") for feed in HOURLY_FEEDS}


def silver_refresh_run(spark: SparkSession, data_dir: str, cities=None, store: str | None = None) -> DataFrame:
    """Refresh the four silver tables from the hourly tables, starting from empty silver tables.

    The hourly input tables stand in for bronze. Returns per silver table the
    batch rows and the rows stored after the merge.
    """
    store = store or new_store(spark, "silver")
    run_silver(spark, store, cities, bronze=_hourly_inputs(spark, data_dir))
    parts = []
    for name, _, _, _ in SILVER_TABLES:
        staged = read_table_or_empty(spark, f"{store}/_staging/silver/{name}", TABLE_SCHEMAS[("silver", name)])
        stored = read_stored(spark, store, "silver", name)
        parts.append(
            staged.agg(F.count(F.lit(1)).alias("batch_rows"))
            .crossJoin(stored.agg(F.count(F.lit(1)).alias("stored_rows")))
            .select(F.lit(name).alias("table"), "batch_rows", "stored_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gold_refresh_run(spark: SparkSession, data_dir: str, cities=None, store: str | None = None) -> DataFrame:
    """Store the two daily forecast roll-ups, then score and merge gold twice; return the gold table."""
    store = store or new_store(spark, "gold")
    batches = silver_batches(spark, store, cities, _hourly_inputs(spark, data_dir))
    refresh_silver_table(spark, store, "weather_forecast", batches["weather_forecast"])
    refresh_silver_table(spark, store, "air_quality_daily", batches["air_quality_daily"])
    run_gold(spark, store, cities)
    run_gold(spark, store, cities)
    return read_stored(spark, store, "gold", GOLD_TABLE).select(
        "date", "city", "geohash", "temp_avg", "aqi_simplified", "health_alert", "allergy_risk", "outdoor_score"
    )


def daily_refresh_run(spark: SparkSession, data_dir: str, run_dates=None, store: str | None = None) -> DataFrame:
    """Land, refresh silver and gold, and report the rows of each stored table.

    A call after new payloads arrived, or after a finished run, is a run of its own. A call
    after a run that stopped carries on where it did.
    """
    store = store or new_store(spark, "daily")
    payloads = read_input(spark, data_dir, "feed_payloads")
    daily_refresh(spark, payloads, store, next_run_id(spark, store, payloads, run_dates), run_dates)
    return stored_counts(spark, store)


def refresh_restart_after_stop(spark: SparkSession, data_dir: str, stop_after: int = 5, store: str | None = None) -> DataFrame:
    """Stop a daily refresh after ``stop_after`` writes, start it again, and report rows per table.

    The second call skips the steps the progress table records as finished,
    so every table ends exactly as after one uninterrupted refresh.
    """
    store = store or new_store(spark, "restart")
    payloads = read_input(spark, data_dir, "feed_payloads")
    run_id = run_id_for(data_dir, None)
    try:
        daily_refresh(spark, payloads, store, run_id, max_steps=stop_after)
    except StopRefresh:
        pass
    daily_refresh(spark, payloads, store, run_id)
    return stored_counts(spark, store)


def rerun_reconcile_counts(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Run the whole refresh twice on the same input and compare stored row counts.

    Counts after the first run are materialised before the second run starts.
    """
    store = store or new_store(spark, "rerun")
    payloads = read_input(spark, data_dir, "feed_payloads")
    daily_refresh(spark, payloads, store, run_id_for(data_dir, None, attempt="first"))
    before_path = f"{store}/_reconcile/before"
    stored_counts(spark, store).write.mode("overwrite").parquet(before_path)
    daily_refresh(spark, payloads, store, run_id_for(data_dir, None, attempt="second"))
    before = spark.read.parquet(before_path).select("table", F.col("rows").alias("rows_before"))
    after = stored_counts(spark, store).select("table", F.col("rows").alias("rows_after"))
    j = before.join(after, "table", "full_outer")
    return j.select(
        "table",
        "rows_before",
        "rows_after",
        F.when(F.col("rows_before") == F.col("rows_after"), "IDENTICAL").otherwise("CHANGED").alias("status"),
    )
