"""Column expressions on hand-picked inputs, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rodostar.functions import (
    capitalize_first,
    normalize_category,
    normalize_code,
    normalize_identifier,
    normalize_numeric_code,
    parse_counter,
    parse_date,
    parse_decimal_comma,
    parse_id,
    pct_half_up,
    plain_double_text,
    ratio_half_up,
    road_label,
)


def _apply(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_parse_id(spark):
    assert _apply(spark, ["12", "12.0", "1e5", "NA", " 7 ", "12.5", "-3.5", "1d", "NaN", None, " 9 "], parse_id) == [
        12, 12, 100000, None, 7, 13, -4, None, None, None, 9,
    ]


def test_identifiers(spark):
    assert _apply(spark, [" 7 ", " NA ", "", "na", None], normalize_identifier) == ["7", "0", "0", "na", "0"]


def test_parse_date(spark):
    values = ["2021-03-04", "04/03/2021", "4/3/2021", "2021/3/4", "31/02/2021", "2021", "junk", None, "29/02/2024", "2021-02-29"]
    expected = [dt.date(2021, 3, 4)] * 4 + [None] * 4 + [dt.date(2024, 2, 29), None]
    assert _apply(spark, values, parse_date) == expected


def test_numeric_code(spark):
    assert _apply(spark, ["116.0", "010", "116.7", "NA", "BR-116", "", None, " 101 "], normalize_numeric_code) == [
        "116", "10", "117", "0", "0", "0", "0", "101",
    ]


def test_decimal_comma(spark):
    assert _apply(spark, ["-2,5", "-2.5", "1.234,5", "NaN", "NA", "1e5", " -3,25 ", "0"], parse_decimal_comma) == [
        -2.5, -2.5, None, None, None, None, -3.25, 0.0,
    ]


def test_category(spark):
    assert _apply(spark, [" ÓBITO ", "NA", " NA ", "  ", None, "Céu Claro"], normalize_category) == [
        "óbito", "nao_informado", "na", "", "nao_informado", "céu claro",
    ]


def test_counter(spark):
    assert _apply(spark, ["3", "NA", "-1", "abc", "34.0", "99999999999", None, "2.5"], parse_counter) == [3, 0, -1, 0, 34, 0, 0, 3]


def test_state_code(spark):
    assert _apply(spark, [" SP ", "Rj", None, " mg"], normalize_code) == ["sp", "rj", None, "mg"]


def test_plain_double_text(spark):
    values = [45.0, -0.0, 0.0001, 1e7, -24.436901, 1.5e-5, 123456789.125]
    assert _apply(spark, values, plain_double_text, "double") == [
        "45.0", "0.0", "0.0001", "10000000.0", "-24.436901", "0.000015", "123456789.125",
    ]


def test_capitalize_and_road(spark):
    assert _apply(spark, ["não informado", "PEDESTRE", "condutor de moto"], capitalize_first) == [
        "Não informado", "Pedestre", "Condutor de moto",
    ]
    assert _apply(spark, ["0", "116", "1160", "5"], road_label) == ["BR-000", "BR-116", "BR-116", "BR-005"]


@pytest.mark.parametrize(
    "num, den, digits, expected",
    [(1, 8, 1, 12.5), (1, 3, 2, 33.33), (2, 3, 2, 66.67), (1, 200, 1, 0.5), (1, 2000, 2, 0.05), (0, 5, 1, 0.0), (3, 0, 1, None), (201, 2000, 1, 10.1)],
)
def test_pct_half_up(spark, num, den, digits, expected):
    row = spark.range(1).select(pct_half_up(F.lit(num), F.lit(den), digits).alias("p")).first()
    assert row["p"] == expected


def test_ratio_half_up(spark):
    row = spark.range(1).select(ratio_half_up(F.lit(5), F.lit(2), 0).alias("a"), ratio_half_up(F.lit(1005), F.lit(1000), 2).alias("b")).first()
    assert (row["a"], row["b"]) == (3.0, 1.01)


def test_hour_of_day(spark):
    from rodostar.operators.circumstances import hour_of_day

    assert _apply(spark, ["07:27:00", "23:59", " 00:05:00 ", "24:00:00", "7:05", "NA", None], hour_of_day) == [7, 23, 0, None, None, None, None]


def test_no_break_spaces_are_trimmed(spark):
    # Made-up values padded with U+00A0, as Latin-1 files can hold them.
    nbsp = " "
    assert _apply(spark, [f"{nbsp}SP ", f" {nbsp}NA{nbsp}", f"{nbsp}12{nbsp}"], normalize_code) == ["sp", "na", "12"]
    assert _apply(spark, [f"{nbsp}12{nbsp}", f"{nbsp}NA"], parse_id) == [12, None]
    assert _apply(spark, [f"{nbsp}NA{nbsp}", f"{nbsp}7"], normalize_identifier) == ["0", "7"]
