"""The retry queue, with failed requests and services made up for the test."""

import datetime

from aerolake.plans import retries
from aerolake.session import new_store

START = datetime.datetime(2026, 4, 27, 6)
GOOD = '{"latitude": 1, "longitude": 2, "hourly": {"time": ["2026-04-26T00:00"], "temperature_2m": [1], "precipitation": [0], "windspeed_10m": [2]}}'


def test_send_times_equal_a_plain_loop(spark):
    day = datetime.date(2026, 4, 26)
    rows = [
        (feed, f"c{k:02d}", day, 1.0, 2.0, 1 + k % 3, "http_status", START + datetime.timedelta(seconds=(k * 7) % 11 - 303))
        for feed in ("forecast", "historical")
        for k in range(40)
    ]
    queue = spark.createDataFrame(rows, retries.QUEUE)
    got = retries.schedule(spark, queue, new_store(spark, "schedule-test"), START, 300, 1).collect()
    assert len(got) == 80
    for feed in ("forecast", "historical"):
        last = datetime.datetime.min
        for r in sorted((r for r in got if r.feed == feed), key=lambda r: (r.due_at, r.city)):
            assert r.due_at == r.last_attempt + datetime.timedelta(seconds=300 * 2 ** (r.failures - 1))
            last = max(START, r.due_at, last + datetime.timedelta(seconds=1))
            assert r.send_at == last
