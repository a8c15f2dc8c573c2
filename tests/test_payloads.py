"""Payload checks and parsing on small payloads built here, and an exact round trip."""

import datetime
import json

from pyspark.sql import functions as F

from aerolake.sources import payloads as P
from aerolake.sources.tables import read_input
from tests.conftest import sf_dir

SCHEMA = (
    "payload_id bigint, feed string, city string, request_lat double, request_lon double, run_date date, "
    "fetched_at timestamp_ntz, http_status int, body string"
)
RUN = datetime.date(2026, 3, 2)
AT = datetime.datetime(2026, 3, 2, 6, 0)


def hourly(times, **arrays):
    return json.dumps({"latitude": -27.4375, "longitude": -61.8125, "hourly": {"time": times, **arrays}})


# Payload bodies below are made up for the test.
CASES = [
    (1, "forecast", 200, hourly(["2026-03-02T00:00", "2026-03-02T01:00"], temperature_2m=[21.5, None], precipitation=[0.0, 0.5], windspeed_10m=[12, 14.5]), None),
    (2, "forecast", 503, '{"error": true}', "http_status"),
    (3, "historical", 200, None, "no_body"),
    (4, "historical", 200, "", "no_body"),
    (5, "historical", 200, '{"latitude": 1, "hourly": {"time": [', "bad_json"),
    (6, "historical", 200, json.dumps({"latitude": 1.0, "longitude": 2.0}), "missing_field"),
    (7, "historical", 200, json.dumps({"latitude": "1", "longitude": 2.0, "hourly": {"time": [], "temperature_2m": [], "precipitation": [], "windspeed_10m": []}}), "missing_field"),
    (8, "air_quality", 200, hourly(["t1", "t2"], pm10=[1, 2], pm2_5=[1], carbon_monoxide=[1, 2]), "length_mismatch"),
    (9, "air_quality", 200, hourly(["t1"], pm10=[1.25], pm2_5=[None], carbon_monoxide=[3]), None),
    (10, "nearest_stations", 200, json.dumps({"meta": {"generated": "2026-03-02 05:00:00"}, "data": [{"id": "00000007", "name": {"gn": "Renda", "en": "Station"}, "distance": 650}, {"id": "00000008", "name": {}, "distance": 900.5}]}), None),
    (11, "nearest_stations", 200, json.dumps({"meta": {"generated": "x"}, "data": []}), None),
    (12, "nearest_stations", 200, json.dumps({"data": []}), "missing_field"),
]


def frame(spark):
    return spark.createDataFrame(
        [(i, f, "testville", -27.436512, -61.803371, RUN, AT, s, b) for i, f, s, b, _ in CASES], SCHEMA
    )


def test_reasons(spark):
    got = {r.payload_id: r.reason for r in P.classify_payloads(frame(spark)).select("payload_id", "reason").collect()}
    assert got == {i: reason for i, _, _, _, reason in CASES}


def test_hourly_rows_parse_values_exactly(spark):
    rows = P.hourly_rows(P.classify_payloads(frame(spark)), "forecast").orderBy("time").collect()
    assert [(r.time, r.temperature_2m, r.precipitation, r.windspeed_10m) for r in rows] == [
        ("2026-03-02T00:00", 21.5, 0.0, 12.0),
        ("2026-03-02T01:00", None, 0.5, 14.5),
    ]
    assert rows[0].station_coordinates == [-27.4375, -61.8125]
    assert rows[0].requested_coordinates == [-27.436512, -61.803371]
    assert rows[0].date_retrieved == RUN
    assert P.hourly_rows(P.classify_payloads(frame(spark)), "air_quality").count() == 1


def test_station_rows_keep_document_order(spark):
    rows = P.station_rows(P.classify_payloads(frame(spark))).orderBy("id").collect()
    assert [(r.id, r.name, r.name_language, r.distance) for r in rows] == [
        ("00000007", "Renda", "gn", 650.0),
        ("00000008", None, None, 900.5),
    ]
    assert rows[0].query_coordinates == "(-27.436512, -61.803371)"
    assert rows[0].generated_at == "2026-03-02 05:00:00"


def test_latest_payload_prefers_later_then_larger_id(spark):
    body = hourly(["t"], temperature_2m=[1], precipitation=[1], windspeed_10m=[1])
    df = spark.createDataFrame(
        [
            (1, "forecast", "c", 0.0, 0.0, RUN, AT, 200, body),
            (2, "forecast", "c", 0.0, 0.0, RUN, AT, 200, body),
            (3, "forecast", "c", 0.0, 0.0, RUN, AT + datetime.timedelta(hours=1), 500, body),
        ],
        SCHEMA,
    )
    r = P.latest_payload_per_request(df).first()
    assert (r.attempts, r.usable_attempts, r.payload_id) == (3, 2, 2)


def test_round_trip_of_hourly_table_through_json(spark):
    """Bronze rows packed into payload JSON with Spark and parsed back are unchanged."""
    hist = read_input(spark, sf_dir("sf0.01"), "historical_hourly")
    fetches = hist.groupBy("city", "fetched_at", "date_retrieved", "station_coordinates", "requested_coordinates").agg(
        F.sort_array(F.collect_list(F.struct("time", "temperature_2m", "precipitation", "windspeed_10m"))).alias("h")
    )
    packed = fetches.select(
        F.monotonically_increasing_id().alias("payload_id"),
        F.lit("historical").alias("feed"),
        "city",
        F.col("requested_coordinates")[0].alias("request_lat"),
        F.col("requested_coordinates")[1].alias("request_lon"),
        F.col("date_retrieved").alias("run_date"),
        "fetched_at",
        F.lit(200).alias("http_status"),
        F.to_json(
            F.struct(
                F.col("station_coordinates")[0].alias("latitude"),
                F.col("station_coordinates")[1].alias("longitude"),
                F.struct(
                    F.col("h.time").alias("time"),
                    F.col("h.temperature_2m").alias("temperature_2m"),
                    F.col("h.precipitation").alias("precipitation"),
                    F.col("h.windspeed_10m").alias("windspeed_10m"),
                ).alias("hourly"),
            ),
            {"ignoreNullFields": "false"},
        ).alias("body"),
    )
    back = P.hourly_rows(P.classify_payloads(packed), "historical", keep=["fetched_at"]).drop("payload_id")
    cols = hist.columns
    assert back.select(*cols).exceptAll(hist).isEmpty()
    assert hist.exceptAll(back.select(*cols)).isEmpty()
