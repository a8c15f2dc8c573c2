"""Quantiles found by counting equal those of the sorted values."""

import random

import numpy as np
import pytest

from aerolake.operators import reports


@pytest.mark.parametrize("buckets", [2, 1_000])
def test_quantiles_equal_sorted_values(spark, buckets):
    rng = random.Random(buckets)
    values = {
        "even": [float(i) for i in range(101)],
        "skewed": [rng.lognormvariate(0, 3) for _ in range(400)] + [-1e9, 1e12],
        "ties": [1.5] * 300 + [2.5] * 2,
        "one": [7.0],
    }
    rows = [(m, v) for m, own in values.items() for v in own] + [("ties", None), ("empty", None)]
    fractions = (0.0, 0.25, 0.5, 0.9, 1.0)
    found = reports.exact_quantiles(spark.createDataFrame(rows, "measure string, value double"), fractions, buckets)
    assert set(found) >= set(values)
    for m, own in values.items():
        assert found[m] == pytest.approx([float(np.quantile(own, q)) for q in fractions], rel=1e-12)


def test_scores_without_rows(spark):
    none = spark.createDataFrame([], "aqi_simplified double, outdoor_score bigint")
    assert {(r.measure, r["count"], r.p50) for r in reports.describe_scores(none).collect()} == {("aqi_simplified", 0, None), ("outdoor_score", 0, None)}
