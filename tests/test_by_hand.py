"""Reports and profiles of a few rows, with every figure worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rodostar.operators import circumstances, cleanse, dashboard, mart, profile, reports, star
from rodostar.plans.mart_plan import mart_from_accepted
from tests.conftest import raw_rows, states_table


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_reports(spark):
    # Made-up persons: 1 and 2 lie in Maranhão, 3 before the calendar in an unknown state, 4 in no state.
    first = {"id": "1", "data_inversa": "2021-01-05", "uf": "MA", "br": "316", "latitude": "-2,5", "longitude": "-44"}
    raw = raw_rows(
        spark,
        [
            first | {"tipo_envolvido": "Condutor", "estado_fisico": "Morto", "id_veiculo": "1"},
            first | {"tipo_envolvido": "Passageiro", "estado_fisico": "Ileso", "id_veiculo": "2"},
            {"id": "2", "data_inversa": "2021-01-20", "uf": "ma", "tipo_envolvido": "Testemunha"},
            {"id": "3", "data_inversa": "1999-05-01", "uf": "XX", "tipo_envolvido": "Condutor", "id_veiculo": "1"},
            {"id": "4", "data_inversa": "2021-02-01", "tipo_envolvido": "condutor", "estado_fisico": "Óbito", "id_veiculo": "3"},
        ],
    )
    m, states = mart_from_accepted(spark, cleanse.accepted_rows(raw)), states_table(spark)
    assert _rows(reports.national_state_share(m.fact, m.location)) == [("MA", 3, 60.0), ("XX", 1, 20.0), (None, 1, 20.0)]
    assert _rows(reports.monthly_accidents(m.fact, m.calendar)) == [(2021, 1, "01/2021", 2), (2021, 2, "02/2021", 1)]
    assert _rows(reports.avg_vehicles_by_role(m.fact, m.role)) == [("passageiro", 2.0), ("condutor", 1.33), ("testemunha", 1.0)]
    assert _rows(reports.fatality_by_role(m.fact, m.role)) == [("Passageiro", 1, 0, 0.0), ("Condutor", 3, 2, 66.67)]
    assert _rows(reports.segment_vs_national(m.fact, m.location)) == [
        ("Maranhão", 3, 1, 33.33),
        ("Brasil (média nacional)", 5, 2, 40.0),
    ]
    assert set(_rows(mart.kpi_by_state(m.fact, m.location))) == {("ma", 2, 3), ("xx", 1, 1), (None, 1, 1)}

    sliced = star.slice_star(m.fact, m.location, m.calendar, star.resolve_states(states, m.location))
    assert _rows(dashboard.fatal_density(sliced)) == [(-2.5, -44.0, "ma", 1)]
    assert _rows(dashboard.top_fatal_roads(sliced)) == [("316", 1)]
    assert _rows(dashboard.region_summary(sliced, states)) == [("Nordeste", 2, 1, 3, 50.0)]


def test_profiles(spark):
    old, new = "ocorrencias_pessoas_2021.csv", "ocorrencias_pessoas_2022.csv"
    raw = raw_rows(
        spark,
        [
            {"arquivo": old, "id": "1", "id_veiculo": "1", "uf": "SP", "data_inversa": "2021-01-01", "idade": "30", "condicao_metereologica": "Sol", "pessoas": ""},
            {"arquivo": old, "id": "1", "uf": "SP", "data_inversa": "01/02/2021", "idade": " "},
            {"arquivo": new, "id": "2", "id_veiculo": "1", "uf": "sp", "data_inversa": "sem data", "idade": "NA", "condicao_meteorologica": "sol"},
        ],
    )
    assert _rows(profile.key_cardinality(raw)) == [(2, 1, 3)]
    assert _rows(profile.missing_by_year(raw)) == [("2021", 0.0), (None, 100.0)]
    assert _rows(profile.missing_by_group(raw)) == [("sp", 100.0), ("SP", 0.0)]
    assert _rows(profile.date_coverage(raw)) == [(dt.date(2021, 1, 1), dt.date(2021, 2, 1))]
    assert _rows(profile.monthly_volume(raw)) == [("2021-01", 1), ("2021-02", 1)]
    assert _rows(profile.batch_row_counts(raw)) == [(old, 2), (new, 1), (None, 3)]
    assert _rows(profile.schema_drift_by_batch(raw)) == [
        (old, 2, 1, 0, 1, 0, "condicao_metereologica"),
        (new, 1, 0, 1, 0, 0, "condicao_meteorologica"),
    ]
    assert dict(_rows(profile.category_cardinality(raw)))["condicao_meteorologica"] == 2


def test_missing_values(spark):
    old, new = "ocorrencias_pessoas_2021.csv", "ocorrencias_pessoas_2022.csv"
    raw = raw_rows(
        spark,
        [
            {"arquivo": old, "idade": "NA", "sexo": "M", "uf": "SP"},
            {"arquivo": old, "idade": " ", "sexo": "", "uf": "SP"},
            {"arquivo": new, "sexo": "NA", "uf": "na"},
        ],
    )
    columns = ("pesid", "sexo", "idade", "uf")
    assert _rows(profile.most_missing_column(profile.completeness(raw, columns))) == [("idade", 2, 66.67)]
    assert _rows(profile.most_missing_column(profile.completeness(raw, ("pesid", "uf")))) == []
    for table in (raw, raw.limit(0), raw.drop("pesid").union(raw.drop("pesid").withColumn("arquivo", F.lit(None)))):
        assert _rows(profile.completeness_of_files(profile.missing_by_file(table))) == _rows(profile.completeness(table))
    assert set(_rows(profile.completeness_by_batch(raw, columns))) == {
        (old, "pesid", 2, 100.0), (old, "sexo", 1, 50.0), (old, "idade", 1, 50.0), (old, "uf", 0, 0.0),
        (new, "pesid", 1, 100.0), (new, "sexo", 1, 100.0), (new, "idade", 1, 100.0), (new, "uf", 0, 0.0),
    }


def test_severity_ratios(spark):
    # Made-up injuries: accident 1 is spread over two rows, 3 has no victim.
    raw = raw_rows(
        spark,
        [
            {"id": "1", "mortos": "1", "feridos_graves": "1", "feridos_leves": "3"},
            {"id": "1", "mortos": "0", "feridos_graves": "1", "feridos_leves": "1"},
            {"id": "2", "mortos": "2", "feridos_graves": "0", "feridos_leves": "0"},
            {"id": "3", "mortos": "0", "feridos_graves": "0", "feridos_leves": "0"},
        ],
    )
    assert set(_rows(profile.severity_ratios(profile.accident_rollup(raw)))) == {("1", 0.25, 0.5, 0.5), ("2", None, None, None)}


def test_hours_and_weather(spark):
    day = {"data_inversa": "2021-01-05"}
    raw = raw_rows(
        spark,
        [
            day | {"id": "1", "horario": "08:15:00", "estado_fisico": "Óbito", "condicao_metereologica": "Céu Claro"},
            day | {"id": "1", "horario": "08:15:00", "estado_fisico": "Ileso", "condicao_metereologica": "céu claro "},
            day | {"id": "2", "horario": "08:59", "condicao_metereologica": "Chuva"},
            day | {"id": "3", "horario": "25:00", "condicao_metereologica": "Chuva"},
        ],
    )
    by_hour = circumstances.accidents_by_hour(cleanse.accepted_rows(raw, ("horario",)))
    assert _rows(by_hour) == [(8, 2, 3, 1, 33.33), (None, 1, 1, 0, 0.0)]
    by_weather = circumstances.lethality_by_weather(cleanse.accepted_rows(raw.drop("condicao_meteorologica")))
    assert _rows(by_weather) == [("céu claro", 2, 1, 50.0), ("chuva", 2, 0, 0.0)]
