"""Dimensions, fact and the cyclic date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rodostar.operators import cleanse, mart
from rodostar.plans import queries
from tests.conftest import raw_rows


def test_calendar(spark):
    cal = mart.dim_calendar(spark)
    assert cal.count() == 1826
    row = cal.where(F.col("id_data") == F.lit(dt.date(2021, 1, 3))).first()
    assert (row.dia_da_semana, row.nome_dia_semana, row.mes_ano, row.trimestre) == (0, "Domingo", "01/2021", 1)
    assert dict(cal.dtypes)["data_completa"] == "timestamp_ntz"


def test_vehicles_per_accident_counts_placeholder_once(spark):
    raw = raw_rows(
        spark,
        [
            {"id": "1", "data_inversa": "2021-01-01", "id_veiculo": "1"},
            {"id": "1", "data_inversa": "2021-01-01", "id_veiculo": "1"},
            {"id": "1", "data_inversa": "2021-01-01", "id_veiculo": "NA"},
            {"id": "2", "data_inversa": "2021-01-01", "id_veiculo": "0"},
        ],
    )
    fact = mart.fact_incidents(cleanse.accepted_rows(raw))
    got = sorted((r.id_acidente_original, r.total_veiculos_no_acidente) for r in fact.collect())
    assert got == [(1, 2), (1, 2), (1, 2), (2, 1)]


def test_location_keys_unique_and_zero_signs_merged(spark):
    raw = raw_rows(
        spark,
        [
            {"id": "1", "data_inversa": "2021-01-01", "uf": "sp", "latitude": "0", "longitude": "-46"},
            {"id": "2", "data_inversa": "2021-01-01", "uf": "sp", "latitude": "-0", "longitude": "-46"},
            {"id": "3", "data_inversa": "2021-01-01", "uf": None, "latitude": None, "longitude": None},
        ],
    )
    accepted = cleanse.accepted_rows(raw)
    loc = mart.dim_location(accepted)
    assert loc.count() == 2 and loc.select("id_localidade").distinct().count() == 2
    fact = mart.fact_incidents(accepted)
    assert fact.join(loc, "id_localidade", "left_anti").count() == 0
    import hashlib

    keys = {r.id_localidade for r in loc.collect()}
    assert hashlib.md5(b"sp_0.0_-46.0").hexdigest() in keys
    assert hashlib.md5(b"NI_0_0").hexdigest() in keys


def test_cyclic_date_positions_and_partitioning(spark):
    n = 1830
    rows = [{"id": str(1 + i % 7), "data_inversa": "2021-06-01", "arquivo": "f.csv"} for i in range(n)]
    raw = raw_rows(spark, rows)
    # made-up copies: line 3 delivered twice
    raw = raw.unionByName(raw.where("num_linha = 3"))
    accepted = cleanse.accepted_rows(raw, keep=("arquivo", "num_linha"))
    first = mart.cyclic_date_fact(accepted).groupBy("id_data").count()
    spread = mart.cyclic_date_fact(accepted.repartition(7)).groupBy("id_data").count()
    assert sorted(first.collect()) == sorted(spread.collect())
    dates = dict((r.id_data, r["count"]) for r in first.collect())
    start = dt.date(2021, 1, 1)
    # positions 1..1831: 1 -> Jan 2, 1824 -> Dec 30 2025, 1825 -> Jan 1, 1826.. -> Jan 2..
    assert dates[start + dt.timedelta(days=1)] == 2  # positions 1 and 1826
    assert dates[dt.date(2025, 12, 30)] == 1
    assert dates[start] == 1
    assert dt.date(2025, 12, 31) not in dates
    assert sum(dates.values()) == n + 1


def test_fact_rows_equal_accepted_rows(spark, odd_dir):
    fact = queries.fact_incidents(spark, odd_dir)
    accepted = cleanse.accepted_rows(spark.read.parquet(f"{odd_dir}/envolvidos_brutos.parquet"))
    assert fact.count() == accepted.count()
    loc = queries.dim_location(spark, odd_dir)
    assert loc.count() == loc.select("id_localidade").distinct().count()
    role = queries.dim_role(spark, odd_dir)
    assert role.count() == role.select("id_envolvido").distinct().count()
    assert fact.join(role, "id_envolvido", "left_anti").count() == 0


def test_cyclic_dates_join_before_the_long_keys(spark):
    raw = raw_rows(spark, [{"id": "1", "data_inversa": "2021-06-01"}] * 3)
    fact = mart.cyclic_date_fact(cleanse.accepted_rows(raw, keep=("arquivo", "num_linha")))
    plan = fact._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("md5") < plan.index("Join")  # printed from the last step to the first
    assert plan.rindex("md5") < plan.index("Join")
