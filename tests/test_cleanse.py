"""Cleansing, quarantine, run report and the contract gate."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rodostar import domain
from rodostar.operators import cleanse
from rodostar.plans import jobs
from tests.conftest import raw_rows, states_table


def _sample(spark):
    return raw_rows(
        spark,
        [
            {"id": "1", "data_inversa": "2021-03-04", "uf": " SP ", "br": "116.0", "latitude": "-23,5", "longitude": "-46,6",
             "estado_fisico": "Óbito", "tipo_envolvido": "Condutor", "mortos": "1", "idade": "40", "id_veiculo": "10"},
            {"id": "1.0", "data_inversa": "04/03/2021", "uf": "sp", "br": "116", "estado_fisico": "Ileso", "idade": "NA", "id_veiculo": "NA"},
            {"id": "NA", "data_inversa": "2021-03-04", "uf": "rj"},
            {"id": "2", "data_inversa": "sem data", "uf": "rj"},
            {"id": "3", "data_inversa": "2021-05-06", "uf": "XX", "ilesos": "-1"},
        ],
    )


def test_accepted_and_quarantine_partition_the_raw_rows(spark):
    raw = _sample(spark)
    accepted = cleanse.accepted_rows(raw)
    rejected = cleanse.quarantine_rows(raw)
    assert accepted.count() + rejected.count() == raw.count()
    assert rejected.select(domain.QUARANTINE_REASON_COLUMN).distinct().collect()[0][0] == domain.QUARANTINE_REASON
    assert [c for c, _ in accepted.dtypes] == list(domain.TRUSTED_NAMES)
    assert dict(accepted.dtypes) == dict(domain.TRUSTED_COLUMNS)
    first = accepted.where("id = 1").orderBy(F.col("idade").desc()).first()
    assert (first.uf, first.br, first.latitude, first.estado_fisico, first.tipo_envolvido) == ("sp", "116", -23.5, "óbito", "condutor")
    assert first.condicao_meteorologica == "nao_informado"
    second = accepted.where("id = 1").orderBy("idade").first()
    assert (second.id_veiculo, second.idade, second.pesid) == ("0", 0, "0")


def test_run_stats(spark):
    row = cleanse.run_stats(_sample(spark)).first()
    assert row.asDict() == {"total_lidos": 5, "total_aprovados": 3, "total_quarentena": 2, "quarentena_temporalidade": 2}


def test_contract_lists_all_26_checks_and_finds_failures(spark):
    failures = cleanse.validate_contract(cleanse.accepted_rows(_sample(spark)), states_table(spark))
    rows = {(r.coluna, r.regra): r.falhas for r in failures.collect()}
    assert len(rows) == 26
    assert rows[("uf", "in_states")] == 1
    assert rows[("ilesos", "non_negative")] == 1
    assert sum(rows.values()) == 2


def test_gate_keeps_old_trusted_and_replaces_quarantine(spark, scratch_dir):
    states = states_table(spark)
    trusted = os.path.join(scratch_dir, "trusted")
    quarantine = os.path.join(scratch_dir, "quarantine")
    reports = os.path.join(scratch_dir, "reports")
    good = raw_rows(spark, [{"id": "5", "data_inversa": "2021-01-01", "uf": "sp"}, {"id": "NA", "data_inversa": "2021-01-01"}])
    run = jobs.run_cleansing(good, states, trusted, quarantine, reports)
    assert run.trusted_written and spark.read.parquet(trusted).count() == 1
    assert spark.read.parquet(quarantine).count() == 1

    with pytest.raises(jobs.ContractViolation) as failure:
        jobs.run_cleansing(_sample(spark), states, trusted, quarantine, reports)
    assert {(c, r) for c, r, _ in failure.value.failures} == {("uf", "in_states"), ("ilesos", "non_negative")}
    assert spark.read.parquet(trusted).count() == 1  # the earlier trusted table stays
    assert spark.read.parquet(quarantine).count() == 2

    clean = raw_rows(spark, [{"id": "7", "data_inversa": "2022-01-01", "uf": "mg"}])
    jobs.run_cleansing(clean, states, trusted, quarantine, reports)
    assert spark.read.parquet(quarantine).count() == 0
    assert spark.read.parquet(trusted).count() == 1
    report = spark.read.json(run.paths["report"]).first()
    assert report.total_lidos == report.total_aprovados + report.total_quarentena


def test_missing_columns_read_as_null(spark):
    raw = spark.createDataFrame([("1", "2021-01-01", "sp")], "id string, data_inversa string, uf string")
    row = cleanse.accepted_rows(raw).first()
    assert (row.mortos, row.idade, row.causa_acidente, row.id_veiculo) == (0, 0, "nao_informado", "0")


def test_weather_prefers_older_spelling(spark):
    raw = raw_rows(
        spark,
        [
            {"id": "1", "data_inversa": "2021-01-01", "condicao_metereologica": "Chuva", "condicao_meteorologica": "Sol"},
            {"id": "2", "data_inversa": "2021-01-01", "condicao_meteorologica": "Nublado"},
        ],
    )
    got = {r.id: r.condicao_meteorologica for r in cleanse.accepted_rows(raw).collect()}
    assert got == {1: "chuva", 2: "nublado"}
