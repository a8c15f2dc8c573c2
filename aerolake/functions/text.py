"""Text and time column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalise_city(c: Column | str) -> Column:
    """City slug: lower case, outer white space removed, inner white-space runs to one '_'."""
    lowered = F.lower(_c(c))
    stripped = F.regexp_replace(lowered, r"^\s+|\s+$", "")
    return F.regexp_replace(stripped, r"\s+", "_")


def local_time(c: Column | str = "time") -> Column:
    """Parse local ``yyyy-MM-ddTHH:mm`` text, with or without seconds, to TIMESTAMP_NTZ.

    Malformed text raises under ANSI mode instead of silently becoming NULL.
    """
    return _c(c).cast("timestamp_ntz")


def pair_text(a: Column | str, b: Column | str) -> Column:
    """A coordinate pair as text, ``(a, b)``, each number in its shortest round-trip form."""
    return F.concat(F.lit("("), _c(a).cast("string"), F.lit(", "), _c(b).cast("string"), F.lit(")"))
