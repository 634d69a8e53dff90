"""Incremental loads, the refresh from archives, person ids by file, and adjusted odds."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import numpy as np
import pytest

from rodostar.operators import circumstances, cleanse, profile
from rodostar.plans import loads
from rodostar.plans import queries as q
from tests.conftest import raw_rows, states_table


def _files(folder: str) -> set[str]:
    return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_new_lines_are_added_once(spark, scratch_dir):
    raw = raw_rows(
        spark,
        [
            {"id": "1", "data_inversa": "2021-03-01"},
            {"id": "2", "data_inversa": "sem data"},
            {"id": "3", "data_inversa": "2022-03-01"},
            {"id": "4", "data_inversa": "01/02/1999"},
            {"id": None, "data_inversa": "2022-03-01"},
        ],
    )
    raw = raw.union(raw.where("num_linha IN (2, 4, 6)"))  # lines delivered twice
    trusted, quarantine = f"{scratch_dir}/trusted", f"{scratch_dir}/quarantine"
    before = loads.load_new_lines(raw.where("num_linha < 4"), trusted, quarantine)
    year_2021 = _files(f"{trusted}/ano=2021")
    added = loads.load_new_lines(raw, trusted, quarantine)
    got = loads.growth_by_year(before, added, loads.trusted_lines(spark, trusted)).collect()
    assert sorted(map(tuple, got)) == [(1999, 0, 1, 1), (2021, 1, 0, 1), (2022, 0, 1, 1)]
    assert sorted(r.num_linha for r in loads.rejected_lines(spark, quarantine).collect()) == [3, 6]
    assert _files(f"{trusted}/ano=2021") == year_2021

    files = _files(scratch_dir)
    assert loads.load_new_lines(raw, trusted, quarantine).isEmpty()
    assert _files(scratch_dir) == files


@pytest.mark.parametrize("state, saved", [("SP", True), ("XX", False)])
def test_refresh_saves_trusted_and_star_only_within_the_contract(spark, scratch_dir, state, saved):
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as z:
        z.writestr("a.csv", f"id;data_inversa;uf\n1;2021-01-01;{state}\n1;2021-01-01;{state}\n2;;SP\n".encode("latin-1"))
    now = dt.datetime(2022, 1, 1)
    landed = [("a.zip", bytearray(content.getvalue()), now), ("b.zip", bytearray(b"not an archive"), now)]
    archives = spark.createDataFrame(landed, "caminho string, conteudo binary, modificado_em timestamp").selectExpr(
        "*", "octet_length(conteudo) AS tamanho"
    )
    got = {r.tabela: (r.linhas, r.gravada) for r in loads.refresh_from_archives(archives, states_table(spark), scratch_dir).collect()}
    assert got == {
        "raw": (3, True),
        "quarentena": (1, True),
        "trusted": (2, saved),
        "dim_calendario": (1826, saved),
        "dim_localidade": (1, saved),
        "dim_envolvido": (1, saved),
        "fato_acidentes_veiculos": (2, saved),
    }
    assert os.path.exists(f"{scratch_dir}/trusted") == os.path.exists(f"{scratch_dir}/mart") == saved
    report = spark.read.json(f"{scratch_dir}/reports/*").first().asDict()
    assert (report["total_lidos"], report["total_quarentena"], "csv_mb" in report) == (3, 1, saved)


def test_person_repetition_by_layout(spark):
    rows = raw_rows(spark, [{"pesid": p} for p in ("7", "7", None, None, None, "0")])
    files = {"a": rows, "b": rows.withColumnRenamed("pesid", "id_envolvido"), "c": rows.drop("pesid")}
    got = sorted(map(tuple, profile.person_repetition_by_layout(files).collect()))
    assert got == [("a", 6, "pesid", 2.0, 3), ("b", 6, "id_envolvido", 2.0, 3), ("c", 6, None, 1.0, 1)]


def _accepted(spark, people):
    rows = [{"id": "1", "data_inversa": "2021-01-01", "causa_acidente": c, "tipo_pista": t, "estado_fisico": s} for c, t, s in people]
    return cleanse.accepted_rows(raw_rows(spark, rows), ("tipo_pista", "tracado_via"))


def test_adjusted_odds_are_the_minimum(spark):
    # Made-up persons: cause, road, outcome.
    people = [("Sono", "Dupla", "Morto")] * 5 + [("Sono", "Simples", "Ileso")] * 4 + [("a=b", "Dupla", "Ileso")] * 7 + [("a=b", " ", "Óbito")]
    got = {(r.fator, r.valor): r for r in circumstances.adjusted_fatality_odds(_accepted(spark, people)).collect()}

    names = [("causa_acidente", "sono"), ("causa_acidente", "a=b"), ("tipo_pista", "dupla"), ("tipo_pista", "simples"), ("tipo_pista", "")]
    x = np.array([[1, c == "Sono", c == "a=b", t == "Dupla", t == "Simples", t == " "] for c, t, _ in people], float)
    y = np.array([s != "Ileso" for *_, s in people], float)
    w, penalty = np.zeros(6), np.diag([0, *[0.001] * 5])
    for _ in range(200):  # damped Newton steps
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (p - y) / len(y) + penalty @ w
        w -= 0.5 * np.linalg.solve((x.T * (p * (1 - p))) @ x / len(y) + penalty, slope)
    for name, weight in zip(names, w[1:]):
        assert got[name].razao_chances == pytest.approx(np.exp(weight), rel=0.01)
    assert (got["causa_acidente", "sono"].registros, got["causa_acidente", "sono"].fatais) == (9, 5)
    assert got["fase_dia", "nao_informado"].razao_chances == pytest.approx(1)


def test_adjusted_odds_without_contrast(spark):
    alive = _accepted(spark, [("Sono", "Dupla", "Ileso"), ("Chuva", "Dupla", "Ileso")])
    assert {r.razao_chances for r in circumstances.adjusted_fatality_odds(alive).collect()} == {1.0}
    assert circumstances.adjusted_fatality_odds(alive.limit(0)).count() == 0


def test_new_issue_replaces_the_file(spark, scratch_dir):
    # Made-up rows: the new issue drops accident 1, corrects 2, keeps 3 with its repeated line and adds 4.
    base = {"data_inversa": "2021-03-01", "uf": "sp", "arquivo": "b.csv"}
    other = [base | {"id": "9", "arquivo": "a.csv"}, {"arquivo": "a.csv", "id": "sem id"}]
    same = [base | {"id": "3", "num_linha": 7}] * 2
    first = [base | {"id": "1"}, base | {"id": "2", "idade": "NA"}, *same, base | {"id": "x"}]
    second = [*same, base | {"id": "2", "idade": "30"}, base | {"id": "4"}]
    tables = [os.path.join(scratch_dir, name) for name in ("trusted", "quarantine")]
    loads.load_files(raw_rows(spark, other + first), *tables)
    assert sorted(r.arquivo for r in spark.read.parquet(tables[1]).collect()) == ["a.csv", "b.csv"]
    issue = raw_rows(spark, second)
    for expected in (
        {1: ("removido", 1, 0), 2: ("alterado", 1, 1), 3: ("igual", 2, 2), 4: ("novo", 0, 1)},
        {2: ("igual", 1, 1), 3: ("igual", 2, 2), 4: ("igual", 1, 1)},  # loading it again
    ):
        report = loads.replace_issue(issue, "b.csv", *tables, os.path.join(scratch_dir, "mart"))
        assert {r.id: tuple(r)[1:] for r in report.collect()} == expected
        assert sorted(r.id for r in spark.read.parquet(tables[0]).collect()) == [2, 3, 3, 4, 9]
        assert [r.arquivo for r in spark.read.parquet(tables[1]).collect()] == ["a.csv"]
        fact = spark.read.parquet(os.path.join(scratch_dir, "mart", "fato_acidentes_veiculos"))
        assert sorted(r.id_acidente_original for r in fact.collect()) == [2, 3, 3, 4, 9]


def test_reruns_into_one_folder(spark, small_dir, scratch_dir):
    landing, fact = f"{scratch_dir}/landing", f"{scratch_dir}/fact"
    rows = q.ingest_yearly_archives(spark, small_dir, landing).count()
    snapshots = [(at, sorted(names)) for at, _, names in os.walk(f"{landing}/snapshots")]
    assert any(names for _, names in snapshots)
    assert q.ingest_yearly_archives(spark, small_dir, landing).count() == rows
    assert [(at, sorted(names)) for at, _, names in os.walk(f"{landing}/snapshots")] == snapshots
    first = q.fact_incidents(spark, small_dir, fact).count()
    assert q.fact_incidents(spark, small_dir, fact).count() == first == spark.read.parquet(fact).count()


def test_large_files_are_written_by_several_tasks(spark, scratch_dir):
    rows = spark.range(60_000).selectExpr("id", "'2021-03-01' AS data_inversa", "'a.csv' AS arquivo", "id AS num_linha", "uuid() AS marca", "uuid() AS id_veiculo")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "200KB")
    try:
        loads.load_files(rows.repartition(8), f"{scratch_dir}/trusted", f"{scratch_dir}/quarantine")
    finally:
        spark.conf.unset(size)
    written = spark.read.parquet(f"{scratch_dir}/trusted")
    assert written.count() == 60_000 and len(written.inputFiles()) > 1
