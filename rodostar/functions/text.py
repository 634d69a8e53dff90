"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rodostar import domain


def col_or_null(df: DataFrame, name: str) -> Column:
    """The column ``name`` of ``df``, or a NULL string when the file lacked it."""
    if name in df.columns:
        return F.col(name)
    return F.lit(None).cast("string")


def trim_blank(c: Column) -> Column:
    """Remove spaces and no-break spaces at both ends."""
    return F.trim(c, F.lit(domain.TRIM_CHARS))


def is_missing_raw(c: Column) -> Column:
    """True when untrimmed raw text is NULL, empty or exactly ``NA``; never NULL."""
    return c.isNull() | c.isin(*domain.MISSING_TOKENS)


def missing_to_null(c: Column) -> Column:
    """Trimmed text, or NULL when it is empty or ``NA`` after trimming."""
    t = trim_blank(c)
    return F.when(~t.isin(*domain.MISSING_TOKENS), t)


def normalize_identifier(c: Column) -> Column:
    """Vehicle and person ids: trimmed text, the placeholder ``'0'`` when missing."""
    return F.coalesce(missing_to_null(c), F.lit(domain.ID_PLACEHOLDER))


def normalize_code(c: Column) -> Column:
    """State code: trimmed and lower-cased; NULL stays NULL."""
    return F.lower(trim_blank(c))


def normalize_numeric_code(c: Column) -> Column:
    """Highway number as integer text (``'116.0'`` -> ``'116'``), ``'0'`` when not a number."""
    from rodostar.functions.numbers import parse_integer

    return F.coalesce(parse_integer(c, "bigint").cast("string"), F.lit(domain.ID_PLACEHOLDER))


def normalize_category(c: Column, default: str = domain.CATEGORY_PLACEHOLDER) -> Column:
    """Category: the default when the *untrimmed* text is missing, then trimmed and lower-cased.

    The missing test runs before trimming, so ``' NA '`` becomes ``'na'`` and
    blanks become ``''``; this mirrors how the feed has always been cleaned.
    """
    return F.lower(trim_blank(F.when(is_missing_raw(c), F.lit(default)).otherwise(c)))


def capitalize_first(c: Column) -> Column:
    """First character upper-cased, the rest lower-cased (unlike ``initcap``, per text not per word)."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def road_label(c: Column) -> Column:
    """``'BR-'`` followed by the highway number left-padded with zeros to three characters.

    Like SQL ``LPAD``, a longer number keeps only its first three characters.
    """
    return F.concat(F.lit("BR-"), F.lpad(c, 3, "0"))
