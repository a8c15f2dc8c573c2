"""Spatial column expressions: geohash cells and great-circle distance.

Everything here builds native Spark ``Column`` expressions, so it runs inside
whole-stage code generation with no Python in the executor path.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Standard geohash base-32 digits, in value order 0..31.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

# Mean Earth radius used for haversine distances, in metres.
EARTH_RADIUS_M = 6_371_000.0


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _raw_index(value: Column, low: float, span: float, bits: int) -> Column:
    n = 1 << bits
    return F.floor((value - F.lit(low)) / F.lit(span) * F.lit(float(n)))


def _fixed_index(value: Column, raw: Column, low: float, span: float, bits: int) -> Column:
    """Index of the ``2**bits`` equal slices of ``[low, low + span]`` holding ``value``.

    Equivalent to ``bits`` rounds of bisection where a value on a midpoint goes to
    the upper half. The floor estimate ``raw`` is corrected against the exact
    slice edges (dyadic fractions, so representable exactly) to undo
    floating-point rounding in the division.
    """
    n = 1 << bits
    width = span / n

    def edge(i: Column) -> Column:
        return F.lit(low) + i.cast("double") * F.lit(width)

    fixed = F.when(value < edge(raw), raw - 1).when(value >= edge(raw + 1), raw + 1).otherwise(raw)
    # least and greatest skip NULLs, so a missing coordinate is kept NULL explicitly.
    return F.when(value.isNull(), F.lit(None).cast("long")).otherwise(F.least(F.greatest(fixed, F.lit(0)), F.lit(n - 1)))


def _bits(precision: int) -> tuple[int, int]:
    total_bits = 5 * precision
    return (total_bits + 1) // 2, total_bits // 2


def _chars(x: Column, y: Column, precision: int) -> Column:
    lon_bits, lat_bits = _bits(precision)

    def stream_bit(k: int) -> Column:
        # Bit k of the interleaved stream, counted from the most significant end.
        if k % 2 == 0:
            return F.shiftright(x, lon_bits - 1 - k // 2).bitwiseAND(1)
        return F.shiftright(y, lat_bits - 1 - k // 2).bitwiseAND(1)

    alphabet = F.lit(GEOHASH_ALPHABET)
    chars = []
    for c in range(precision):
        digit = None
        for j in range(5):
            term = F.shiftleft(stream_bit(5 * c + j), 4 - j)
            digit = term if digit is None else digit + term
        chars.append(alphabet.substr(digit.cast("int") + 1, F.lit(1)))
    return F.concat(*chars)


def with_geohash(df: DataFrame, lat: str, lon: str, out: str = "geohash", precision: int = 7) -> DataFrame:
    """Add column ``out``: the standard geohash of columns ``lat``, ``lon`` with ``precision`` characters.

    The ``5 * precision`` bits alternate longitude and latitude halvings,
    longitude first, 1 for the upper half; NULL when either coordinate is NULL.
    The cell indices are computed in their own projections so that each is
    evaluated once per row and the generated code stays compact.
    """
    lon_bits, lat_bits = _bits(precision)
    tmp = [f"_{out}_{k}" for k in ("rx", "ry", "x", "y")]
    staged = (
        df.withColumn(tmp[0], _raw_index(F.col(lon), -180.0, 360.0, lon_bits))
        .withColumn(tmp[1], _raw_index(F.col(lat), -90.0, 180.0, lat_bits))
        .withColumn(tmp[2], _fixed_index(F.col(lon), F.col(tmp[0]), -180.0, 360.0, lon_bits))
        .withColumn(tmp[3], _fixed_index(F.col(lat), F.col(tmp[1]), -90.0, 180.0, lat_bits))
    )
    return staged.withColumn(out, _chars(F.col(tmp[2]), F.col(tmp[3]), precision)).drop(*tmp)


def geohash(lat: Column | str, lon: Column | str, precision: int = 7) -> Column:
    """Standard geohash as a single column expression.

    Convenient for a handful of literal points; over tables prefer
    :func:`with_geohash`, whose staged projections keep generated code small.
    """
    lat, lon = _as_col(lat), _as_col(lon)
    lon_bits, lat_bits = _bits(precision)
    x = _fixed_index(lon, _raw_index(lon, -180.0, 360.0, lon_bits), -180.0, 360.0, lon_bits)
    y = _fixed_index(lat, _raw_index(lat, -90.0, 180.0, lat_bits), -90.0, 180.0, lat_bits)
    return _chars(x, y, precision)


def haversine_m(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str) -> Column:
    """Great-circle distance in metres on a sphere of radius ``EARTH_RADIUS_M``."""
    lat1, lon1, lat2, lon2 = map(_as_col, (lat1, lon1, lat2, lon2))
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    a = F.least(F.lit(1.0), a)
    return F.lit(2.0 * EARTH_RADIUS_M) * F.asin(F.sqrt(a))


def geohash_sql(lat: str, lon: str, precision: int = 7) -> str:
    """The same geohash rule as :func:`geohash`, as DuckDB SQL text over two numeric expressions.

    Used by the SQL statements that state independently what a roll-up returns.
    """
    total_bits = 5 * precision
    lon_bits = (total_bits + 1) // 2
    lat_bits = total_bits // 2

    def index(value: str, low: float, span: float, bits: int) -> str:
        n = 1 << bits
        width = span / n
        raw = f"CAST(floor(({value} - ({low})) / {span} * {float(n)}) AS BIGINT)"
        fixed = (
            f"(CASE WHEN {value} < ({low}) + {raw} * {width!r} THEN {raw} - 1 "
            f"WHEN {value} >= ({low}) + ({raw} + 1) * {width!r} THEN {raw} + 1 ELSE {raw} END)"
        )
        return f"(CASE WHEN {value} IS NULL THEN NULL ELSE least(greatest({fixed}, 0), {n - 1}) END)"

    x = index(lon, -180.0, 360.0, lon_bits)
    y = index(lat, -90.0, 180.0, lat_bits)
    chars = []
    for c in range(precision):
        terms = []
        for j in range(5):
            k = 5 * c + j
            src, width = (x, lon_bits) if k % 2 == 0 else (y, lat_bits)
            terms.append(f"(((({src}) >> {width - 1 - k // 2}) & 1) << {4 - j})")
        chars.append(f"substr('{GEOHASH_ALPHABET}', CAST(({' + '.join(terms)}) AS INTEGER) + 1, 1)")
    return "(" + " || ".join(chars) + ")"
