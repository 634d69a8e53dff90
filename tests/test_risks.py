"""Circumstances, roads, patrols and forecasts against plain calculations over all accidents."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from rodostar.operators import forecast, risks
from rodostar.plans import queries
from rodostar.session import materialize
from tests.conftest import states_table

SCHEMA = (
    "id long, data date, horario string, uf string, br string, km double, condicao_meteorologica string, fase_dia string, "
    "tipo_acidente string, tipo_pista string, tracado_via string, uso_solo string, causas array<string>, mortos long"
)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    made = []
    for i in range(900):
        causes = sorted({rng.choice(["sono", "chuva", "álcool", "a=b", f"raro {i}"]) for _ in range(rng.randint(0, 3))})
        kind = [rng.choice(values) for values in (["sol", None], ["dia", "noite"], ["colisão", "queda", None], ["dupla", "simples", None], ["reta", "curva"], ["sim"])]
        deaths = int(rng.random() < 0.1 + 0.3 * ("sono" in causes and kind[1] == "noite") + 0.2 * (kind[3] == "simples"))
        day = dt.date(rng.randint(2021, 2025), rng.randint(1, 12), 5)
        made.append((i, day, f"{rng.randint(0, 23):02}:10", rng.choice(["sp", "rj", "ac", None]), rng.choice(["116", "20"]), rng.choice([3.5, 12.0, 29.9, -1.0]), *kind, causes, deaths))
    return made


@pytest.fixture(scope="module")
def accidents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_frequent_circumstances(accidents, rows):
    names = ("condicao_meteorologica", "fase_dia", "tipo_acidente", "tipo_pista", "tracado_via", "uso_solo")
    parts = [{("causa_acidente", c) for c in r[12]} | {(n, v) for n, v in zip(names, r[6:12]) if v} for r in rows]
    counts = defaultdict(lambda: [0, 0])
    for own, row in zip(parts, rows):
        for size in range(4):
            for chosen in combinations(sorted(own), size):
                if len({factor for factor, _ in chosen}) == size:
                    counts[frozenset(chosen)][0] += 1
                    counts[frozenset(chosen)][1] += row[13]
    share = {key: Fraction(dead, n) for key, (n, dead) in counts.items()}
    expected = {}
    for key, (n, dead) in counts.items():
        within = [frozenset(c) for size in range(len(key)) for c in combinations(key, size)]
        if len(key) > 1 and n * 20 >= len(rows) and all(share[key] > share[part] for part in within):
            name = " + ".join(sorted(f"{factor}={value}" for factor, value in key))
            expected[name] = (len(key), n, dead, pytest.approx(float(share[key] / share[frozenset()])))
    found = risks.frequent_circumstances(accidents, materialize, min_share=0.05).collect()
    assert {r.combinacao: tuple(r)[1:] for r in found} == expected and len(expected) > 5
    assert risks.frequent_circumstances(accidents.limit(0), materialize).count() == 0


def test_lethality_by_road_mix(accidents, rows):
    classes, states = defaultdict(list), defaultdict(list)
    for r in rows:
        if r[3]:
            classes[r[9:12]].append(r[13])
            states[r[3]].append(r)
    everywhere = np.mean([dead for own in classes.values() for dead in own])
    for found in risks.lethality_by_road_mix(accidents).collect():
        own = states.pop(found.uf)
        expected = sum(np.mean(classes[r[9:12]]) for r in own)
        assert (found.acidentes, found.acidentes_fatais) == (len(own), sum(r[13] for r in own))
        assert found.fatais_esperados == pytest.approx(expected)
        assert found.efeito_vias * found.efeito_restante == pytest.approx(found.acidentes_fatais / found.acidentes / everywhere)
    assert not states


def test_patrol_priorities(accidents, rows):
    slots = defaultdict(lambda: [0, 0, 0])
    for _, day, time, uf, br, km, *_, dead in rows:
        if uf and km >= 0:
            slot = slots[uf, br, int(km // 10 * 10), int(time[:2]) // 6 * 6]
            slot[0] += day.year < 2025
            slot[1] += day.year < 2025 and dead
            slot[2] += day.year == 2025 and dead
    expected = {}
    for state in ("sp", "rj", "ac"):
        own = {key: n for key, n in slots.items() if key[0] == state}
        ranked = sorted((key for key in own if own[key][0]), key=lambda k: (-own[k][1], -own[k][0], int(k[1]), *k[2:]))
        covered, total = 0, sum(n[2] for n in own.values())
        for place, key in enumerate(ranked, 1):
            covered += own[key][2]
            expected[key] = (*own[key], place, pytest.approx(100 * covered / total))
    assert {tuple(r)[:4]: tuple(r)[4:] for r in risks.patrol_priorities(accidents).collect()} == expected


def test_forecast_is_at_the_minimum():
    counts = np.array([20 + 5 * (k % 12 == 6) + k // 6 for k in range(60)], float)
    weights, design = forecast.fit_counts(counts), forecast.month_design(np.arange(60))
    slope = design.T @ (np.exp(design @ weights) - counts) + np.append(0, weights[1:])
    assert np.abs(slope).max() < 1e-6
    expected, margin = forecast.forecast_state(counts)
    assert expected[6] == expected.max() and expected[0] > counts[:12].mean() and (margin >= 1.96 * np.sqrt(expected) - 1e-9).all()


def test_forecast_of_every_state(spark, accidents):
    found = forecast.monthly_forecast(accidents, states_table(spark)).collect()
    assert len({(r.uf, r.mes) for r in found}) == 27 * 12 and {r.ano for r in found} == {2026}
    assert all((r.esperado > 0) == (r.uf in ("sp", "rj", "ac")) == (r.margem > 0) for r in found)


def test_dashboard_conditions(spark, small_dir):
    everything = {"years": range(2021, 2026), "regions": ["Norte", "Nordeste", "Centro-Oeste", "Sudeste", "Sul"], "selected": []}
    found = {(r.nivel, r.hora, r.clima): r for r in queries.dashboard_conditions(spark, small_dir, **everything).collect()}
    total, headline = found["total", None, None], queries.kpi_summary(spark, small_dir).first()
    assert (total.total_acidentes, total.acidentes_fatais, total.letalidade_pct) == (headline.total_acidentes, headline.acidentes_fatais, headline.letalidade_pct)
    by_hour = {hour: r.total_acidentes for (level, hour, _), r in found.items() if level == "hora"}
    assert set(by_hour) <= {None, *range(24)} and sum(by_hour.values()) >= total.total_acidentes >= max(by_hour.values())
    for years, selected in (([], ["ma"]), ([2023], ["sp"])):
        with pytest.raises(ValueError):
            queries.dashboard_conditions(spark, small_dir, years=years, selected=selected)
