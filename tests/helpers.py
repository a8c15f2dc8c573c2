"""Order-insensitive comparison of Spark results with DuckDB statements."""

from __future__ import annotations

import datetime
import math

import duckdb

from tests.conftest import sf_dir

VIEWS = [
    "historical_hourly",
    "forecast_hourly",
    "air_quality_hourly",
    "feed_payloads",
    "locations",
    "weather_stations",
    "stored_weather_summary",
    "feed_catalog",
]


def duckdb_rows(sql: str, scale: str = "sf0.01") -> list[tuple]:
    con = duckdb.connect()
    for t in VIEWS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir(scale)}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    def part(x):
        if isinstance(x, float) and not isinstance(x, bool):
            return (False, "float", round(x, 4))
        return (x is None, str(type(x)), x if x is not None else 0)

    return tuple(part(x) for x in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(actual, expected, rel: float = 1e-9):
    a = normalise(actual)
    e = normalise(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), (ra, re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (ra, re_)
            else:
                assert x == y, (ra, re_)
