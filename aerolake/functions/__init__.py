"""Column expressions shared by the operators: geohash, distance, rules, text and time."""

from aerolake.functions.geo import EARTH_RADIUS_M, GEOHASH_ALPHABET, geohash, haversine_m
from aerolake.functions.rules import (
    ALERT_LEVELS,
    RISK_LEVELS,
    allergy_risk,
    alert_severity,
    aqi_simplified,
    health_alert,
    null_if_nan,
    outdoor_score,
)
from aerolake.functions.text import local_time, normalise_city, pair_text

__all__ = [
    "ALERT_LEVELS",
    "EARTH_RADIUS_M",
    "GEOHASH_ALPHABET",
    "RISK_LEVELS",
    "allergy_risk",
    "alert_severity",
    "aqi_simplified",
    "geohash",
    "haversine_m",
    "health_alert",
    "local_time",
    "normalise_city",
    "null_if_nan",
    "outdoor_score",
    "pair_text",
]
