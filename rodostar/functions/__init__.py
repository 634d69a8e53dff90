"""Column expressions shared by the jobs.

Every function here takes and returns ``pyspark.sql.Column`` objects built
from Spark's own SQL functions, so they stay inside whole-stage code
generation and never call back into Python.
"""

from rodostar.functions.dates import parse_date
from rodostar.functions.keys import location_key, plain_double_text, role_key
from rodostar.functions.numbers import (
    parse_count,
    parse_counter,
    parse_decimal_comma,
    parse_id,
    parse_integer,
    pct_half_up,
    ratio_half_up,
)
from rodostar.functions.text import (
    capitalize_first,
    col_or_null,
    is_missing_raw,
    missing_to_null,
    normalize_category,
    normalize_code,
    normalize_identifier,
    normalize_numeric_code,
    road_label,
    trim_blank,
)

__all__ = [
    "capitalize_first",
    "col_or_null",
    "is_missing_raw",
    "location_key",
    "missing_to_null",
    "normalize_category",
    "normalize_code",
    "normalize_identifier",
    "normalize_numeric_code",
    "parse_count",
    "parse_counter",
    "parse_date",
    "parse_decimal_comma",
    "parse_id",
    "parse_integer",
    "pct_half_up",
    "plain_double_text",
    "ratio_half_up",
    "road_label",
    "role_key",
    "trim_blank",
]
