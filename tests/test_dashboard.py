"""Dashboard panels on small stars built here, including an empty slice."""

from __future__ import annotations

import datetime as dt

import pytest

from rodostar.operators import cleanse, dashboard, star
from rodostar.plans.mart_plan import mart_from_accepted
from tests.conftest import raw_rows, states_table


def _mart(spark, rows):
    return mart_from_accepted(spark, cleanse.accepted_rows(raw_rows(spark, rows)))


def _star(spark, rows, **kw):
    m = _mart(spark, rows)
    offered = star.resolve_states(states_table(spark), m.location)
    return star.slice_star(m.fact, m.location, m.calendar, offered, **kw), m


ONE_ACCIDENT = [
    {"id": "9", "data_inversa": "2023-05-01", "uf": "MA", "estado_fisico": "Óbito", "tipo_envolvido": "Pedestre", "latitude": "-2,5", "longitude": "-44,3", "br": "135"},
    {"id": "9", "data_inversa": "2023-05-01", "uf": "MA", "estado_fisico": "morto", "tipo_envolvido": "Condutor", "latitude": "-2,5", "longitude": "-44,3", "br": "135"},
    {"id": "9", "data_inversa": "2023-05-01", "uf": "MA", "estado_fisico": "Ileso", "tipo_envolvido": "Condutor", "latitude": "-2,5", "longitude": "-44,3", "br": "135"},
    {"id": "9", "data_inversa": "2023-05-01", "uf": "MA", "estado_fisico": "Lesões Leves", "tipo_envolvido": "Passageiro", "latitude": "-2,5", "longitude": "-44,3", "br": "135"},
]


def test_accident_and_row_lethality(spark):
    s, _ = _star(spark, ONE_ACCIDENT)
    kpi = dashboard.kpi_summary(s).first().asDict()
    assert kpi == {"total_acidentes": 1, "acidentes_fatais": 1, "total_envolvidos": 4, "registros_veiculo": 4, "letalidade_pct": 100.0}
    by_state = dashboard.lethality_by_state(s).first()
    assert (by_state.estado, by_state.acidentes_fatais, by_state.total_acidentes, by_state.percentual_fatal) == ("ma", 2, 4, 50.0)
    overall = dashboard.overall_fatality_rate(dashboard.lethality_by_state(s)).first()
    assert overall.percentual_fatal == 50.0


def test_empty_slice_gives_zeros(spark):
    s, _ = _star(spark, ONE_ACCIDENT, years=[2021])
    assert s.count() == 0
    assert dashboard.kpi_summary(s).first().asDict() == {
        "total_acidentes": 0, "acidentes_fatais": 0, "total_envolvidos": 0, "registros_veiculo": 0, "letalidade_pct": 0.0,
    }
    assert dashboard.overall_fatality_rate(dashboard.lethality_by_state(s)).first().percentual_fatal == 0.0
    assert dashboard.top_states_share(s).count() == 0


def test_empty_year_selection_is_refused(spark):
    with pytest.raises(ValueError):
        _star(spark, ONE_ACCIDENT, years=[])


def test_rows_outside_calendar_or_states_drop_out(spark):
    rows = ONE_ACCIDENT + [
        {"id": "10", "data_inversa": "2030-01-01", "uf": "sp"},
        {"id": "11", "data_inversa": "2022-01-01", "uf": "XX"},
        {"id": "12", "data_inversa": "2022-01-01", "uf": None},
    ]
    s, _ = _star(spark, rows)
    assert {r.id_acidente_original for r in s.collect()} == {9}


def test_severity_roads_and_points(spark):
    s, m = _star(spark, ONE_ACCIDENT)
    sev = {(r.papel_envolvido, r.severidade): (r.total_pessoas, r.percentual_papel) for r in dashboard.severity_by_role(s, m.role).collect()}
    assert sev[("Condutor", "Fatal (Óbito)")] == (1, 50.0)
    assert sev[("Pedestre", "Fatal (Óbito)")] == (1, 100.0)
    roads = dashboard.top_roads(s).collect()
    assert [(r.rodovia, r.estados, r.valor_indicador) for r in roads] == [("BR-135", "MA", 1)]
    points = dashboard.accident_points(s).collect()
    assert [(p.estado, p.rodovia, p.numero_acidentes) for p in points] == [("MA", "BR-135", 1)]
    months = dashboard.monthly_seasonality(s).collect()
    assert [(r.ano, r.mes, r.nome_mes, r.total_acidentes) for r in months] == [("2023", 5, "Mai", 1)]


def test_region_resolution(spark):
    rows = [
        {"id": "1", "data_inversa": "2022-01-01", "uf": "ap"},
        {"id": "2", "data_inversa": "2022-01-01", "uf": "sp"},
        {"id": "3", "data_inversa": "2022-01-01", "uf": "xx"},
    ]
    m = _mart(spark, rows)
    states = states_table(spark)
    assert sorted(r.uf for r in star.resolve_states(states, m.location).collect()) == ["ap", "sp"]
    assert [r.uf for r in star.resolve_states(states, m.location, regions=["Norte"]).collect()] == ["ap"]
    assert sorted(r.uf for r in star.resolve_states(states, m.location, regions=[]).collect()) == ["ap", "sp", "xx"]
    assert [r.uf for r in star.resolve_states(states, m.location, selected=["sp", "rj"]).collect()] == ["sp"]
    opts = star.filter_options(m.calendar, star.resolve_states(states, m.location))
    assert sorted(r.valor for r in opts.where("dimensao = 'ano'").collect()) == ["2021", "2022", "2023", "2024", "2025"]


def test_weekday_panel(spark):
    s, m = _star(spark, ONE_ACCIDENT)
    day = dashboard.accidents_by_weekday(s, m.calendar).first()
    assert dt.date(2023, 5, 1).isoweekday() == 1
    assert (day.dia_da_semana, day.nome_dia_semana, day.total_acidentes, day.registros_fatais) == (1, "Segunda-feira", 1, 2)


def test_saved_mart_prunes_years(spark, small_dir, scratch_dir):
    from rodostar import domain
    from rodostar.plans import jobs
    from rodostar.plans.mart_plan import load_mart

    raw = spark.read.parquet(f"{small_dir}/envolvidos_brutos.parquet")
    counts, _ = jobs.build_star_mart(spark, cleanse.accepted_rows(raw), scratch_dir)
    saved = load_mart(spark, scratch_dir)
    assert domain.FACT_YEAR_PARTITION in saved.fact.columns
    assert saved.fact.count() == dict((r.tabela, r.linhas) for r in counts.collect())[domain.FACT_TABLE]
    offered = star.resolve_states(states_table(spark), saved.location)
    sliced = star.slice_star(saved.fact, saved.location, saved.calendar, offered, years=[2023])
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ano_fato" in plan
    assert {r.ano for r in sliced.select("ano").distinct().collect()} <= {2023}
    lazy_offered = star.resolve_states(states_table(spark), saved.location)
    from rodostar.plans.mart_plan import mart_from_accepted

    lazy = mart_from_accepted(spark, cleanse.accepted_rows(raw))
    expected = star.slice_star(lazy.fact, lazy.location, lazy.calendar, lazy_offered, years=[2023])
    assert sorted(map(tuple, sliced.collect())) == sorted(map(tuple, expected.collect()))
    from rodostar.plans.mart_plan import register_views

    register_views(saved)
    assert spark.sql(f"SELECT count(*) AS n FROM {domain.DIM_CALENDAR}").first().n == 1826


def test_explicit_selection_equals_filtered_default_star(spark, small_dir):
    from pyspark.sql import functions as F

    from rodostar.plans.reports import dashboard_refresh

    raw = spark.read.parquet(f"{small_dir}/envolvidos_brutos.parquet")
    states = spark.read.parquet(f"{small_dir}/unidades_federativas.parquet")
    m = mart_from_accepted(spark, cleanse.accepted_rows(raw))
    panels = dashboard_refresh(m, states, years=[2023], regions=["Sul"])
    default = star.slice_star(m.fact, m.location, m.calendar, star.resolve_states(states, m.location))
    south = [r.uf for r in states.where("regiao = 'Sul'").collect()]
    by_hand = default.where((F.col("ano") == 2023) & F.col("uf").isin(*south))
    assert panels["kpi_summary"].first() == dashboard.kpi_summary(by_hand).first()
    assert sorted(map(tuple, panels["top_states_share"].collect())) == sorted(map(tuple, dashboard.top_states_share(by_hand).collect()))
    assert {r.estado for r in panels["lethality_by_state"].collect()} <= set(south)
