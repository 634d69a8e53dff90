"""Hashed surrogate keys of the star schema.

Keys are MD5 digests of the natural key's text, computed by the same
expression for a dimension and for the fact, so the fact never needs a
lookup join to find its dimension key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text standing in for a NULL part of a key.
NULL_TEXT_KEY = "NI"
NULL_NUMBER_KEY = "0"


def normalize_zero(c: Column) -> Column:
    """Map -0.0 to 0.0 so that both spell and group the same."""
    return F.when(c == 0, F.lit(0.0)).otherwise(c)


def plain_double_text(c: Column) -> Column:
    """Shortest round-trip decimal text of a double, always in plain notation.

    Spark prints a double like Java (``45.0``, ``1.0E-4``, ``1.0E7``).  The
    scientific forms are rewritten through a decimal built from those same
    digits, then trailing zeros are dropped while keeping one digit after
    the point.  -0.0 is written as ``0.0``.
    """
    v = normalize_zero(c)
    s = v.cast("string")
    magnitude = F.abs(v)
    # A decimal wide enough for the value keeps every printed digit.
    exact = (
        F.when(magnitude < 1, v.try_cast("decimal(38,37)").cast("string"))
        .when(magnitude < 1e20, v.try_cast("decimal(38,18)").cast("string"))
        .otherwise(v.try_cast("decimal(38,0)").cast("string"))
    )
    plain = F.regexp_replace(F.regexp_replace(exact, r"(\.[0-9]*?)0+$", "$1"), r"\.$", ".0")
    plain = F.when(plain.contains("."), plain).otherwise(F.concat(plain, F.lit(".0")))
    return F.when(s.contains("E"), F.coalesce(plain, s)).otherwise(s)


def location_key(uf: Column, latitude: Column, longitude: Column) -> Column:
    """MD5 of ``uf_latitude_longitude``; NULL state as ``NI``, NULL coordinate as ``0``."""
    return F.md5(
        F.concat_ws(
            "_",
            F.coalesce(uf, F.lit(NULL_TEXT_KEY)),
            F.coalesce(plain_double_text(latitude), F.lit(NULL_NUMBER_KEY)),
            F.coalesce(plain_double_text(longitude), F.lit(NULL_NUMBER_KEY)),
        )
    )


def role_key(role: Column) -> Column:
    """MD5 of the cleaned role; a NULL role as ``NI``."""
    return F.md5(F.coalesce(role, F.lit(NULL_TEXT_KEY)))
