"""Training data ends before the held-out days begin."""

import datetime

from aerolake.operators import models
from aerolake.operators.rollups import filter_cities


def test_no_observation_is_trained_on_and_tested(spark):
    day = lambda n: datetime.date(2026, 3, 1) + datetime.timedelta(n)
    fetched = [("a", day(d), f"{day(d + lead)}T12:00", 10.0 + d + lead) for d in range(20) for lead in range(5)]
    forecast = spark.createDataFrame(fetched, "city string, date_retrieved date, time string, temperature_2m double")
    seen = [("a", f"{day(d)}T12:00", 10.0 + d) for d in range(25)]
    observed = spark.createDataFrame(seen, "city string, time string, temperature_2m double")
    row = models.forecast_bias_model(forecast, observed, "2026-03-11").first()
    assert row.train_pairs == sum(d + lead < 10 for d in range(20) for lead in range(5))
    assert row.test_pairs == 50


def test_empty_city_list_selects_nothing(spark):
    rows = spark.createDataFrame([("a",), ("b",)], "city string")
    assert [filter_cities(rows, c).count() for c in (None, "", [], [""], ["a"], "b")] == [2, 2, 0, 0, 1, 1]
