"""A stored queue of requests that never got a usable answer, and runs that send them again.

The wait doubles with each failure, and requests to one service keep a gap between them.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.plans.ingest import store_answers
from aerolake.plans.layers import land_payloads
from aerolake.schemas import column_names
from aerolake.session import new_store
from aerolake.sinks.tables import overwrite_partitions, present_rows, replace_keys
from aerolake.sources import payloads as P
from aerolake.sources.requests import Sender, request_rows
from aerolake.sources.tables import read_input, read_table

REQUEST = ["feed", "city", "run_date"]
QUEUE = (
    "feed string, city string, run_date date, latitude double, longitude double, failures bigint, reason string, "
    "last_attempt timestamp_ntz"
)


def _seconds(value: Column) -> Column:
    return F.make_dt_interval(secs=value.cast("decimal(18, 6)"))


def failed_requests(payloads: DataFrame) -> DataFrame:
    """Requests for which every attempt in ``payloads`` is unusable, with the reason of the last one."""
    last = F.max(F.struct("fetched_at", "payload_id", "reason", "request_lat", "request_lon")).alias("last")
    requests = P.classify_payloads(payloads).groupBy(*REQUEST).agg(
        F.count(F.lit(1)).alias("failures"), F.count_if(F.col("reason").isNull()).alias("usable"), last
    )
    return requests.where("usable = 0").select(
        *REQUEST,
        F.col("last.request_lat").alias("latitude"),
        F.col("last.request_lon").alias("longitude"),
        "failures",
        "last.reason",
        F.col("last.fetched_at").alias("last_attempt"),
    )


def schedule(spark: SparkSession, queue: DataFrame, path: str, starts_at: datetime.datetime, first_wait: float, gap: float) -> DataFrame:
    """``queue`` with ``due_at`` and ``send_at``, stored at ``path`` in between.

    Each request is sent at the latest of ``starts_at``, its own due time and ``gap`` seconds after the one before
    it in its feed. The queue is cut into ranges of that order; a range needs only the sizes and
    the largest delays of those before it, so no task holds a whole feed.
    """
    start, order = F.lit(starts_at).cast("timestamp_ntz"), ["due_at", "city", "run_date"]
    due = queue.withColumn("due_at", F.col("last_attempt") + _seconds(first_wait * F.pow(F.lit(2.0), F.col("failures") - 1)))
    due.repartitionByRange("feed", *order).withColumn("range", F.spark_partition_id()).write.parquet(path)
    within = Window.partitionBy("feed", "range").orderBy(*order)
    step = int(gap * 1_000_000)
    waits = F.greatest(F.timestamp_diff("MICROSECOND", start, F.col("due_at")), F.lit(0))
    rows = spark.read.parquet(path).withColumn("place", F.row_number().over(within) - 1).withColumn("delay", waits - F.col("place") * step)
    before = Window.partitionBy("feed").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        rows.groupBy("feed", "range")
        .agg(F.count(F.lit(1)).alias("size"), F.max("delay").alias("most"))
        .withColumn("earlier", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .withColumn("delay_before", F.max(F.col("most") - F.col("earlier") * step).over(before))
        .select("feed", "range", "earlier", "delay_before")
    )
    own = F.max("delay").over(within) - F.col("earlier") * step
    micros = (F.col("earlier") + F.col("place")) * step + F.greatest(own, "delay_before")
    return rows.join(ranges, ["feed", "range"]).withColumn("send_at", start + _seconds(micros / 1_000_000)).select(*queue.columns, "due_at", "send_at")


def queue_failures(payloads: DataFrame, store: str) -> None:
    """Store the queue of failed requests."""
    overwrite_partitions(failed_requests(payloads), f"{store}/retry_queue", ["feed"])


def read_queue(spark: SparkSession, store: str) -> DataFrame:
    return present_rows(read_table(spark, f"{store}/retry_queue", QUEUE), ["feed"])


def send_again(spark: SparkSession, store: str, catalog: DataFrame, planned: DataFrame, send: Sender, until: datetime.datetime) -> None:
    """Send the ``planned`` requests with ``send_at`` up to ``until``, land usable answers and update the queue.

    ``send`` gets the requests with their ``send_at``. Requests with a usable answer leave the queue, the others
    count another failure. An answer that the queue has counted already changes nothing.
    """
    run = new_store(spark, "retry")
    requests = request_rows(planned.where(F.col("send_at") <= F.lit(until).cast("timestamp_ntz")), catalog, "send_at")
    answers = store_answers(spark, requests, send, run)
    land_payloads(spark, answers, store)
    counted = P.classify_payloads(answers).select(*REQUEST, F.col("reason").alias("_reason"), F.col("fetched_at").alias("_at"))
    new = read_queue(spark, store).join(counted, REQUEST).where(F.col("_at") > F.col("last_attempt"))
    new.withColumns({"failures": F.col("failures") + 1, "reason": F.col("_reason"), "last_attempt": F.col("_at")}).select(
        *column_names(QUEUE)
    ).write.parquet(f"{run}/counted")
    done = read_table(spark, f"{run}/counted", QUEUE)
    replace_keys(spark, done.where(F.col("reason").isNotNull()), done.select(*REQUEST), f"{store}/retry_queue", QUEUE, ["feed"])


def retry_failed_requests(
    spark: SparkSession,
    data_dir: str,
    starts_at: datetime.datetime = datetime.datetime(2026, 4, 27, 6),
    first_wait: float = 300,
    gap: float = 1,
    send: Sender | None = None,
    until: datetime.datetime | None = None,
    store: str | None = None,
) -> DataFrame:
    """Queue the failed requests of the recorded payloads and return when each is sent again.

    With ``send``, those up to ``until`` are sent too, and the stored queue is brought up to date.
    """
    store = store or new_store(spark, "retries")
    queue_failures(read_input(spark, data_dir, "feed_payloads"), store)
    planned = schedule(spark, read_queue(spark, store), f"{new_store(spark, 'schedule')}/queue", starts_at, first_wait, gap)
    if send:
        send_again(spark, store, read_input(spark, data_dir, "feed_catalog"), planned, send, until or starts_at)
    return planned.select(*REQUEST, "failures", "reason", "due_at", "send_at")
