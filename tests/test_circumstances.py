"""Causes, road stretches, holidays and trends on a few rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from rodostar.operators import circumstances, cleanse, mart, profile
from tests.conftest import raw_rows


def test_severity_factors(spark):
    # Made-up accidents: 1 is fatal and has two causes, 2 and 4 are fatal without rain, 3 is not fatal.
    base = {"data_inversa": "2021-03-01", "tipo_pista": "Simples"}
    raw = raw_rows(
        spark,
        [
            base | {"id": "1", "causa_acidente": "Chuva", "estado_fisico": "Óbito"},
            base | {"id": "1", "causa_acidente": "Sono ", "estado_fisico": "Ileso"},
            base | {"id": "1", "causa_acidente": "Sono", "estado_fisico": "Ileso"},
            base | {"id": "2", "causa_acidente": "Sono", "estado_fisico": "Morto"},
            base | {"id": "3", "causa_acidente": "Chuva", "estado_fisico": None},
            base | {"id": "4", "causa_acidente": "NA", "estado_fisico": "obito"},
            {"id": "5", "data_inversa": "sem data", "causa_acidente": "Chuva"},
        ],
    )
    rows = circumstances.severity_factors(cleanse.accepted_rows(raw, circumstances.RAW_FACTORS)).collect()
    got = {(r.fator, r.valor): tuple(r)[2:] for r in rows}
    assert got["causa_acidente", "chuva"] == (2, 1, 50.0, 0.5)
    assert got["causa_acidente", "sono"] == (2, 2, 100.0, 2.0)
    assert got["tipo_pista", "simples"] == (4, 3, 75.0, None)
    assert got["uso_solo", "nao_informado"] == (4, 3, 75.0, None)
    assert {f for f, _ in got} == set(circumstances.FACTORS)


def test_road_hotspots(spark):
    base = {"data_inversa": "2021-03-01", "uf": "SP", "br": "116"}
    raw = raw_rows(
        spark,
        [
            base | {"id": "1", "km": "9,9", "latitude": "-10", "longitude": "-40"},
            base | {"id": "1", "km": "9,9", "latitude": "-12", "longitude": "-44", "estado_fisico": "Óbito"},
            base | {"id": "2", "km": "0", "latitude": "0", "longitude": "-40"},
            base | {"id": "3", "km": "10,0"},
            base | {"id": "4", "km": "25", "uf": None},
            base | {"id": "5", "km": "-1"},
            base | {"id": "6", "km": "NA"},
            base | {"id": "7", "km": "5", "br": "NA"},
        ],
    )
    rows = circumstances.road_hotspots(cleanse.accepted_rows(raw, ("km",))).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [
            ("sp", "116", 0, 2, 1, -11.0, -42.0, 1),
            ("sp", "116", 10, 1, 0, None, None, 2),
            (None, "116", 20, 1, 0, None, None, 2),
        ],
        key=str,
    )


def test_holiday_periods(spark):
    star = spark.createDataFrame(
        [
            (1, dt.date(2021, 12, 31), 0),
            (1, dt.date(2021, 12, 31), 1),
            (2, dt.date(2025, 12, 31), 0),
            (3, dt.date(2024, 2, 13), 0),  # 47 days before Easter, 31 March
            (4, dt.date(2024, 2, 15), 1),
        ],
        "id_acidente_original long, id_data date, is_fatal int",
    )
    got = {r.periodo: tuple(r)[1:] for r in circumstances.holiday_periods(star, mart.dim_calendar(spark)).collect()}
    assert len(got) == 11
    assert got["Ano Novo"] == (15, 2, 1, 2 / 15, 50.0)
    assert got["Carnaval"] == (15, 1, 0, 1 / 15, 0.0)
    assert got["Natal"] == (15, 0, 0, 0.0, 0.0)
    assert got["Dia comum"] == (1826 - 150, 1, 1, 1 / 1676, 100.0)


def test_completeness_trend_by_state(spark):
    years = [("sp", "2021-01-01", "NA"), (" SP", "01/02/2021", "30"), ("SP", "2023-01-01", "30"), ("sp", "sem data", ""), (None, "2023-01-01", None)]
    raw = raw_rows(spark, [{"uf": uf, "data_inversa": d, "idade": age} for uf, d, age in years])
    got = {(r.uf, r.ano): tuple(r)[2:] for r in profile.completeness_trend_by_state(raw).collect()}
    assert got == {
        ("sp", 2021): (2, 1, 50.0, None),
        ("sp", 2023): (1, 0, 0.0, -50.0),
        ("sp", None): (1, 1, 100.0, None),
        (None, 2023): (1, 1, 100.0, None),
    }


def test_person_id_under_another_name(spark):
    raw = raw_rows(spark, [{"id": "1", "pesid": p} for p in ("7", "7", "8")])
    person = {r.chave: (r.media, r.maximo) for r in profile.key_repetition(raw.withColumnRenamed("pesid", "id_envolvido")).collect()}
    assert person["pessoa"] == (1.5, 2)
    without = {r.chave: (r.media, r.maximo) for r in profile.key_repetition(raw.drop("pesid")).collect()}
    assert without["pessoa"] == (1.0, 1)
