"""Raw profiling against brute-force pandas computations and hand-made cases."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from rodostar.operators import profile, quantiles
from tests.conftest import raw_rows, states_table


@pytest.fixture(scope="module")
def raw_pd(odd_dir):
    return pd.read_parquet(f"{odd_dir}/envolvidos_brutos.parquet").astype(object).where(lambda d: d.notna(), None)


@pytest.fixture(scope="module")
def raw_df(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/envolvidos_brutos.parquet")


def test_key_repetition_matches_brute_force(raw_df, raw_pd):
    got = {r.chave: (r.media, r.maximo) for r in profile.key_repetition(raw_df).collect()}

    def sizes(series):
        return series.fillna("<null>").value_counts()

    acc = sizes(raw_pd["id"])
    veh = sizes(raw_pd["id_veiculo"][raw_pd["id_veiculo"].notna() & (raw_pd["id_veiculo"] != "0")])
    per = sizes(raw_pd["pesid"])
    for key, s in (("acidente", acc), ("veiculo", veh), ("pessoa", per)):
        assert got[key][1] == s.max()
        assert got[key][0] == pytest.approx(s.mean())


def test_completeness_matches_brute_force(raw_df, raw_pd):
    got = {r.coluna: r.ausentes for r in profile.completeness(raw_df).collect()}
    assert len(got) == 40
    for col, n in got.items():
        series = raw_pd[col]
        assert n == int((series.isna() | series.isin(["", "NA"])).sum()), col


def test_duplicates_match_brute_force(raw_df, raw_pd):
    got = {r.arquivo: (r.linhas, r.linhas_distintas) for r in profile.duplicate_raw_rows(raw_df).collect()}
    frame = raw_pd.astype(str)
    for name, part in frame.groupby("arquivo"):
        assert got[name] == (len(part), len(part.drop_duplicates()))


def test_domain_violations(spark):
    raw = raw_rows(spark, [{"uf": v} for v in [" sp", "XX", "XX", "Sp ", "", None, "br", "NA"]])
    from tests.conftest import states_table

    got = {r.valor: r.linhas for r in profile.domain_violations(raw, states_table(spark)).collect()}
    assert got == {"XX": 2, "": 1, "br": 1, "NA": 1}


def test_consistency_rules_on_made_up_rows(spark):
    raw = raw_rows(
        spark,
        [
            {"mortos": "-1", "pessoas": "1"},
            {"mortos": "1", "id_veiculo": " NA ", "pessoas": "1", "classificacao_acidente": "Com Vítimas Mortas"},
            {"feridos_leves": "1", "feridos": "0", "pessoas": "1", "classificacao_acidente": "Sem Vítimas", "id_veiculo": "4"},
            {"classificacao_acidente": "com vitimas mortas", "ilesos": "1", "pessoas": "1", "latitude": "0", "longitude": "-50"},
            {"ilesos": "1", "pessoas": "1", "latitude": "10,5", "longitude": None, "id_veiculo": "3"},
        ],
    )
    got = {r.regra: r.violacoes for r in profile.consistency_rules(raw).collect()}
    assert got == {
        "contadores_negativos": 1,
        "vitima_sem_veiculo": 1,
        "soma_feridos": 1,
        "soma_pessoas": 1,
        "morta_sem_mortos": 1,
        "sem_vitima_com_vitima": 1,
        "coordenada_fora": 2,
    }
    without = raw.drop("feridos")
    assert {r.regra: r.violacoes for r in profile.consistency_rules(without).collect()}["soma_feridos"] is None


def test_quartiles_and_fences(spark):
    values = spark.createDataFrame([("pessoas", float(v)) for v in (1, 2, 3, 10)], "metrica string, valor double")
    row = quantiles.iqr_outliers(values, metrics=("pessoas", "veiculos")).orderBy("metrica").collect()
    assert (row[0].q1, row[0].q3, row[0].limite, row[0].outliers) == (1.75, 4.75, 13.75, 0)
    assert (row[1].metrica, row[1].q1, row[1].outliers) == ("veiculos", None, 0)
    box = quantiles.boxplot_stats(values, metrics=("pessoas",)).first()
    assert (box.mediana, box.bigode_inferior, box.bigode_superior) == (2.5, 1.0, 3.0)


def test_calendar_gaps(spark):
    raw = raw_rows(spark, [{"data_inversa": d} for d in ["2021-01-01", "02/01/2021", "2021-01-05", "junk", None]])
    assert sorted(r.dia for r in profile.calendar_gaps(raw).collect()) == [dt.date(2021, 1, 3), dt.date(2021, 1, 4)]
    single = raw_rows(spark, [{"data_inversa": "2021-01-01"}])
    assert profile.calendar_gaps(single).count() == 0


def test_timeliness(spark):
    raw = raw_rows(
        spark,
        [
            {"data_inversa": "2021-12-30", "arquivo": "ocorrencias_pessoas_2022.csv"},
            {"data_inversa": "14/07/2052", "arquivo": "ocorrencias_pessoas_2022.csv"},
            {"data_inversa": "31/02/2022", "arquivo": "ocorrencias_pessoas_2022.csv"},
            {"data_inversa": "2022-03-01", "arquivo": "ocorrencias_pessoas_2022.csv"},
        ],
    )
    late = profile.late_records_by_batch(raw).first()
    assert (late.ano_arquivo, late.linhas, late.atrasadas, late.adiantadas, late.sem_data) == (2022, 4, 1, 1, 1)
    future = profile.future_dates(raw, dt.date(2026, 1, 1)).collect()
    assert [(r.data_inversa, r.linhas) for r in future] == [("14/07/2052", 1)]
    inv = profile.invalid_dates(raw).first()
    assert (inv.invalidas, inv.total) == (1, 4)


def test_approximations_within_bounds(spark, raw_df):
    exact = profile.key_cardinality(raw_df).first()
    approx = profile.approx_key_cardinality(raw_df).first()
    assert abs(approx.acidentes_distintos_aprox - exact.acidentes_distintos) <= 0.05 * exact.acidentes_distintos
    assert abs(approx.veiculos_distintos_aprox - exact.veiculos_distintos) <= 0.05 * exact.veiculos_distintos
    assert approx.total_registros == exact.total_registros


def test_duplicates_shuffle_digests_only(spark):
    # Made-up rows: the same texts in other columns, and NULL next to empty text, are no repeats.
    base = {"num_linha": 2}
    rows = [base | {"uf": "a", "br": None}, base | {"uf": None, "br": "a"}, base | {"uf": "a", "br": ""}, base | {"uf": "a:", "br": "1"}, base | {"uf": "a"}]
    found = profile.duplicate_raw_rows(raw_rows(spark, rows))
    assert [tuple(r)[1:] for r in found.collect()] == [(5, 4, 1)]
    exchanges = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]
    assert exchanges and not any("municipio" in line for line in exchanges)


def test_audit_never_shuffles_whole_rows(spark):
    from rodostar.plans.reports import quality_audit

    raw = raw_rows(spark, [{"id": "1", "data_inversa": "2021-03-01"}])
    for name, panel in quality_audit(raw, states_table(spark)).items():
        lines = panel._jdf.queryExecution().executedPlan().toString().splitlines()
        assert not any("Exchange" in line and "municipio" in line for line in lines), name
