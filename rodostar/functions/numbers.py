"""Number parsing and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rodostar.functions.text import missing_to_null, trim_blank

# Signed decimal with an optional exponent: 12, 12.0, .5, 1e5, -3.5E+2.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Signed decimal in plain notation: 12, -2.5, .5.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Wide enough for every 64-bit integer, with room for a fraction to round.
_EXACT_DECIMAL = "decimal(38,18)"


def parse_integer(c: Column, to_type: str = "bigint") -> Column:
    """Trimmed number text rounded half away from zero; NULL if not a number or out of range.

    Text is read as a wide decimal, never a double, so long ids keep every
    digit and ``'12.0'``, ``'1e5'`` and ``' 7 '`` all parse.
    """
    t = trim_blank(c)
    exact = t.try_cast(_EXACT_DECIMAL)
    general = F.when(t.rlike(NUMBER_PATTERN), F.round(exact, 0).try_cast(to_type))
    # Plain integer text, the common case, parses directly without a decimal.
    # Casts alone would also accept control characters around a number.
    return F.coalesce(F.when(t.rlike(INTEGER_PATTERN), t.try_cast(to_type)), general)


def parse_id(c: Column) -> Column:
    """Accident id as bigint; NULL when the text is not a number."""
    return parse_integer(c, "bigint")


def parse_counter(c: Column) -> Column:
    """Counter as bigint within the 32-bit range, 0 when missing or unparsable; negatives kept."""
    return F.coalesce(parse_integer(c, "int").cast("bigint"), F.lit(0).cast("bigint"))


def parse_count(c: Column) -> Column:
    """Count read for profiling: trimmed number rounded half away from zero, 0 when missing or unparsable."""
    return F.coalesce(parse_integer(c, "bigint"), F.lit(0).cast("bigint"))


def parse_decimal_comma(c: Column) -> Column:
    """Coordinate: comma read as a decimal point; NULL if missing or not a plain signed decimal."""
    t = F.translate(missing_to_null(c), ",", ".")
    return F.when(t.rlike(PLAIN_DECIMAL_PATTERN), t.try_cast("double"))


def _half_up_quotient(num: Column, den: Column, multiplier: int) -> Column:
    """round_half_away_from_zero(num * multiplier / den) as an exact integer; NULL when den is 0.

    Computed in integer decimal arithmetic on magnitudes, so a ratio sitting
    exactly on a half is rounded away from zero and no floating-point error
    can move it.  ``den`` must be positive or zero.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    x = F.abs(n) * F.lit(2 * multiplier).cast("decimal(38,0)") + d
    y = d * F.lit(2).cast("decimal(38,0)")
    q = ((x - x % y) / y).cast("bigint")
    return F.when(den != 0, F.when(n < 0, -q).otherwise(q))


def ratio_half_up(num: Column, den: Column, digits: int) -> Column:
    """num / den rounded half up to ``digits`` decimals, as a double; NULL when den is 0.

    Both inputs are integers (counts or sums of counts), ``den`` not negative.
    """
    scale = 10**digits
    return _half_up_quotient(num, den, scale) / F.lit(float(scale))


def pct_half_up(num: Column, den: Column, digits: int) -> Column:
    """num * 100 / den rounded half up to ``digits`` decimals, as a double; NULL when den is 0."""
    scale = 10**digits
    return _half_up_quotient(num, den, 100 * scale) / F.lit(float(scale))
