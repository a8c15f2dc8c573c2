"""Analytics jobs against DuckDB statements and a brute-force interpolation."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from aerolake.operators import quality
from aerolake.plans import analytics, approx
from aerolake.plans import analytics_sql as sql
from tests.conftest import sf_dir
from tests.helpers import assert_same_rows, duckdb_rows

CASES = [
    (analytics.forecast_verification, sql.FORECAST_VERIFICATION_SQL),
    (analytics.exceedance_hours, sql.EXCEEDANCE_HOURS_SQL),
    (analytics.degree_days_monthly, sql.DEGREE_DAYS_MONTHLY_SQL),
    (analytics.rolling_7day_weather, sql.ROLLING_7DAY_WEATHER_SQL),
    (analytics.regional_daily_weather, sql.REGIONAL_DAILY_WEATHER_SQL),
    (analytics.snapshot_overlap_depth, sql.SNAPSHOT_OVERLAP_DEPTH_SQL),
    (analytics.heat_wave_spells, sql.HEAT_WAVE_SPELLS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, statement, scale):
    assert_same_rows(job(spark, sf_dir(scale)).collect(), duckdb_rows(statement, scale), rel=1e-7)


def test_gap_fill_matches_brute_force(spark):
    d = sf_dir("sf0.01")
    got = analytics.gap_fill_hourly_temperature(spark, d).toPandas()
    h = (
        spark.read.parquet(f"{d}/historical_hourly.parquet")
        .select("city", F.col("time").cast("timestamp_ntz").alias("t"), "temperature_2m")
        .toPandas()
    )
    obs = h.dropna().groupby(["city", "t"]).temperature_2m.mean()
    for city, g in got.groupby("city"):
        o = obs.loc[city]
        s = pd.Series(np.nan, index=pd.date_range(o.index.min(), o.index.max(), freq="h"))
        s.loc[o.index] = o.values
        assert len(g) == len(s)
        for ts, v, filled in zip(g.time, g.temperature, g.filled):
            if not pd.isna(s.loc[ts]):
                assert filled is False and math.isclose(v, s.loc[ts])
                continue
            prev, nxt = s.loc[:ts].dropna(), s.loc[ts:].dropna()
            t0, t1 = prev.index[-1], nxt.index[0]
            if t1 - t0 <= pd.Timedelta(hours=6):
                expected = prev.iloc[-1] + (nxt.iloc[0] - prev.iloc[-1]) * ((ts - t0) / (t1 - t0))
                assert filled is True and math.isclose(v, expected, abs_tol=1e-9)
            else:
                assert pd.isna(v) and pd.isna(filled)


def test_sample_sizes_are_exact(spark):
    d = sf_dir("sf0.01")
    sample = approx.sample_hourly_rows(spark, d)
    counts = spark.read.parquet(f"{d}/historical_hourly.parquet").groupBy("city").count().collect()
    got = {r.city: r["count"] for r in sample.groupBy("city").count().collect()}
    assert got == {r.city: math.ceil(0.01 * r["count"]) for r in counts}
    full = spark.read.parquet(f"{d}/historical_hourly.parquet")
    assert sample.exceptAll(full).isEmpty()


def test_sampling_joins_large_tables_without_shuffling_them(spark, capsys):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        approx.sample_hourly_rows(spark, sf_dir("sf0.01")).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


HOURLY = "time string, temperature_2m double, city string, date_retrieved date, fetched_at timestamp_ntz"


def hourly(spark, rows):
    """Made-up hourly rows of one landing for each day in ``rows`` (minutes past the hour, value, day of landing)."""
    days = [[(f"2026-03-01T{h:02d}:{minute:02d}", value, "a", f"2026-03-{day:02d}", f"2026-03-{day:02d} 06:00:00") for h in range(24)] for minute, value, day in rows]
    names = ["time", "temperature_2m", "city", "date_retrieved", "fetched_at"]
    return spark.createDataFrame(sum(days, []), "time string, temperature_2m double, city string, date_retrieved string, fetched_at string").select(
        *[F.col(n).cast(kind.rsplit(" ", 1)[1]).alias(n) for n, kind in zip(names, HOURLY.split(", "))]
    )


def exchanges(capsys, df):
    df.explain()
    return [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]


def test_completeness_shuffles_days_and_no_hours(spark, capsys):
    shuffled = exchanges(capsys, quality.city_day_completeness({"historical": hourly(spark, [(0, 1.0, 2)])}))
    assert shuffled and not any("instant" in line for line in shuffled)


def test_completeness_counts_instants_and_fetches(spark):
    df = hourly(spark, [(0, 1.0, 2), (0, None, 3), (30, None, 3), (0, 1.0, 3)])
    got = quality.city_day_completeness({"historical": df}).collect()
    assert [tuple(r)[3:] for r in got] == [(96, 48, -24, 24, 2)]


def test_copies_are_equal_in_every_column(spark):
    df = hourly(spark, [(0, 1.0, 2), (0, 2.0, 2), (0, None, 3), (0, None, 3), (0, 1.0, 3), (0, 1.0, 4)])
    unknown = df.where("date_retrieved = '2026-03-03'").withColumns({"city": F.lit(None).cast("string"), "fetched_at": F.lit(None).cast("timestamp_ntz")})
    got = quality.duplicate_landing_rows({"historical": df.union(unknown)}).collect()
    assert sorted((r.city or "", r.date_retrieved.day, *r[3:]) for r in got) == [("", 3, 72, 48, 24), ("a", 3, 72, 48, 24)]


def test_only_landings_with_more_rows_than_hours_are_compared(spark, capsys):
    quality.duplicate_landing_rows({"historical": hourly(spark, [(0, 1.0, 2)])}).explain()
    assert "LeftSemi" in capsys.readouterr().out
