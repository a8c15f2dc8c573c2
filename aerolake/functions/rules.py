"""Scoring rules for a forecast day, as native column expressions.

A comparison with a NULL input is false, so a day with missing values falls
through to the mildest label. ``least`` and ``greatest`` skip NULLs in Spark,
so every rule that uses them guards NULL inputs explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Health alert levels, mildest first.
ALERT_LEVELS = ["GOOD", "LOW_ALERT", "MODERATE_ALERT", "HIGH_ALERT"]
# Allergy risk levels, mildest first.
RISK_LEVELS = ["LOW", "MODERATE", "HIGH"]


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_nan(c: Column | str) -> Column:
    """NaN reads as missing, as it does in pandas; Spark would order it above every number."""
    c = _c(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def aqi_simplified(pm2_5_avg: Column | str) -> Column:
    """Simplified air-quality index: ``min(100, pm2_5_avg / 25 * 100)``; NULL stays NULL."""
    pm = _c(pm2_5_avg)
    return F.when(pm.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.lit(100.0), pm / F.lit(25.0) * F.lit(100.0))
    )


def health_alert(aqi: Column | str, temp_avg: Column | str) -> Column:
    q, t = _c(aqi), _c(temp_avg)
    return (
        F.when(q >= 75, "HIGH_ALERT")
        .when((q >= 50) & ((t > 30) | (t < 10)), "MODERATE_ALERT")
        .when((q >= 50) | (t > 35) | (t < 5), "LOW_ALERT")
        .otherwise("GOOD")
    )


def allergy_risk(pm10_avg: Column | str, pm2_5_avg: Column | str, avg_windspeed: Column | str) -> Column:
    pm10, pm25, w = _c(pm10_avg), _c(pm2_5_avg), _c(avg_windspeed)
    return (
        F.when((pm10 > 50) & (w > 20), "HIGH")
        .when((pm25 > 15) | ((pm10 > 30) & (w > 10)), "MODERATE")
        .otherwise("LOW")
    )


def outdoor_score(
    aqi: Column | str, temp_avg: Column | str, total_precipitation: Column | str, avg_windspeed: Column | str
) -> Column:
    """Outdoor-activity score 0..100, NULL when the air-quality index is NULL.

    Penalties are subtracted one after another in a fixed order (air, heat or
    cold, rain, wind) because the final truncation makes the result sensitive
    to the last bit. A missing temperature, rain or wind value costs nothing.
    """
    q, t, r, w = _c(aqi), _c(temp_avg), _c(total_precipitation), _c(avg_windspeed)
    zero = F.lit(0.0)
    s = F.lit(100.0) - q * F.lit(0.5)
    s = s - F.when(t > 30, (t - F.lit(30.0)) * F.lit(2.0)).otherwise(zero)
    s = s - F.when(t < 15, (F.lit(15.0) - t) * F.lit(1.5)).otherwise(zero)
    s = s - F.when(r > 0, F.least(F.lit(20.0), r * F.lit(10.0))).otherwise(zero)
    s = s - F.when(w > 30, w - F.lit(30.0)).otherwise(zero)
    # Truncation toward zero equals floor once the result is clamped at 0.
    clamped = F.greatest(F.lit(0), F.least(F.lit(100), F.floor(s)))
    return F.when(q.isNull(), F.lit(None).cast("bigint")).otherwise(clamped.cast("bigint"))


def alert_severity(level: Column | str) -> Column:
    """Rank of a health alert level: GOOD 0 up to HIGH_ALERT 3; NULL for unknown text."""
    lv = _c(level)
    expr = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(ALERT_LEVELS))):
        expr = F.when(lv == name, F.lit(i)).otherwise(expr)
    return expr
