"""The accident table by hand, and what is found on it against comparing all accidents."""

from __future__ import annotations

import datetime as dt
import math
import random

from rodostar.operators import accidents, clusters
from rodostar.session import materialize
from tests.conftest import raw_rows, states_table


def test_accident_table(spark):
    # Made-up accidents: 1 has two causes, so its driver appears twice; 2 has rows that know nothing.
    base = {"id": "1", "data_inversa": "2021-03-01", "uf": "SP", "br": "116.0", "horario": "7:05:00", "km": "12,5", "id_veiculo": "9"}
    driver = base | {"pesid": "5", "tipo_envolvido": "Condutor", "estado_fisico": "Ileso", "latitude": "-10,5", "longitude": "-40"}
    rider = base | {"pesid": "0", "tipo_envolvido": "Passageiro", "estado_fisico": "Óbito", "idade": "30", "latitude": "-10,5", "longitude": "-41"}
    rows = [
        driver | {"causa_acidente": "Sono", "tipo_pista": "Simples"},
        driver | {"causa_acidente": "Chuva ", "tipo_pista": "Dupla"},
        rider | {"causa_acidente": "Sono", "tipo_pista": "Dupla"},
        rider | {"causa_acidente": "Chuva", "tipo_pista": "NA", "horario": "25:00"},
        rider | {"causa_acidente": "NA", "idade": "31", "estado_fisico": "Ileso", "horario": "07:06", "id_veiculo": "8"},
        {"id": "2", "data_inversa": "01/04/2021", "uf": "xx", "latitude": "0", "longitude": "-40", "horario": "noite"},
        {"id": "3", "data_inversa": "sem data"},
    ]
    raw = raw_rows(spark, rows)
    found = {r.id: r.asDict() for r in accidents.accident_table(raw.union(raw), states_table(spark)).collect()}
    assert found[1] == {
        "id": 1, "data": dt.date(2021, 3, 1), "horario": "07:05", "uf": "sp", "br": "116", "km": 12.5, "latitude": -10.5, "longitude": -41.0,
        "condicao_meteorologica": None, "fase_dia": None, "tipo_acidente": None, "tipo_pista": "dupla", "tracado_via": None, "uso_solo": None,
        "causas": ["chuva", "sono"], "pessoas": 3, "mortos": 1, "veiculos": 2,
    }
    nothing = {c: None for c in accidents.COLUMNS} | {"causas": [], "pessoas": 1, "mortos": 0, "veiculos": 0}
    assert found[2] == nothing | {"id": 2, "data": dt.date(2021, 4, 1)}
    assert found.keys() == {1, 2}


def test_only_disagreeing_accidents_vote(spark, monkeypatch):
    """Rows alike are counted, each line once, and weigh as many as they are."""
    monkeypatch.setattr(accidents, "ROW_CHUNK", 2)
    row = {"id": "1", "data_inversa": "2021-03-01", "uf": "SP", "pesid": "7"}
    lines = [{**row, "br": br, "num_linha": n} for n, br in enumerate(["116"] * 3 + ["101"] * 5)]
    lines += [{**row, "id": "2", "br": "40", "num_linha": n} for n in (20, 20, 21)]
    staged = {}

    def stage(df, label):
        staged[label] = df
        return df

    table = accidents.accident_table(raw_rows(spark, lines), states_table(spark), stage)
    assert {r["id"]: r["br"] for r in table.collect()} == {1: "101", 2: "40"}
    assert sorted((r["id"], r["br"], r["n"]) for r in staged["alike_rows"].collect()) == [(1, "101", 5), (1, "116", 3), (2, "40", 2)]


def test_secondary_accidents(spark):
    rng = random.Random(2)
    start = dt.datetime(2021, 12, 31, 20)
    rows = []
    for i in range(600):
        when = start + dt.timedelta(minutes=rng.randint(0, 600))
        km = rng.choice([rng.randint(0, 120) / 10, 1.9999, 4.0003, -0.5, None])
        rows.append((i, when.date(), when.strftime("%H:%M") if i % 50 else None, rng.choice(["sp", "rj", None]), rng.choice(["116", "101"]), km, i % 3))
    table = spark.createDataFrame(rows, "id long, data date, horario string, uf string, br string, km double, mortos long")
    known = {r[0]: (dt.datetime.combine(r[1], dt.time.fromisoformat(r[2])), *r[3:]) for r in rows if None not in r}
    expected = {}
    for b, (when, uf, br, km, deaths) in known.items():
        before = []
        for a, other in known.items():
            minutes, distance = (when - other[0]).total_seconds() / 60, abs(round(km - other[3], 3))
            if other[1:3] == (uf, br) and 0 < minutes <= 120 and distance <= 2:
                before.append((minutes, distance, a))
        if before:
            minutes, distance, a = min(before)
            expected[b] = (uf, br, km, deaths, len(before), a, minutes, distance)
    assert {r.id: tuple(r)[1:] for r in accidents.secondary_accidents(table).collect()} == expected


def apart(a, b):
    (lat, lon), (other_lat, other_lon) = [map(math.radians, p) for p in (a, b)]
    h = math.sin((other_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(other_lat) * math.sin((other_lon - lon) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_accident_clusters(spark):
    rng = random.Random(8)
    places = [(-10 + 0.006 * k, -40 + 0.003 * (k % 3)) for k in range(25)] + [(-20.0, -50.0)] * 9 + [(-33.0, 179.9999), (-33.0, -179.9999)] * 6
    places += [(rng.uniform(-33, 5), rng.uniform(-70, -35)) for _ in range(60)]
    rows = [(i, *place, rng.choice(["116", "20", None]), i % 2) for i, place in enumerate(places)] + [(999, None, -40.0, "1", 0)]
    table = spark.createDataFrame(rows, "id long, latitude double, longitude double, br string, mortos long")
    near = {i: [j for j, q in enumerate(places) if j != i and apart(p, q) <= 1] for i, p in enumerate(places)}
    for densest in (0.01, 0.15, 1.0):
        more = {i: sum(len(near[j]) > len(near[i]) for j in near) for i in near}
        dense = {i for i in near if near[i] and more[i] < densest * len(places)}
        expected, left = set(), set(dense)
        while left:
            group, edge = set(), {min(left)}
            while edge:
                group |= edge
                edge = {j for i in edge for j in near[i] if j in dense} - group
            left -= group
            roads = sorted({rows[i][3] for i in group if rows[i][3]}, key=int)
            expected.add((min(group), len(group), sum(i % 2 for i in group), ", ".join(roads)))
        found = clusters.accident_clusters(table, materialize, densest=densest).collect()
        assert {(r.grupo, r.acidentes, r.acidentes_fatais, r.rodovias) for r in found} == expected
    assert clusters.accident_clusters(table.limit(0), materialize).count() == 0


def test_clusters_broadcast_nothing_that_grows(spark):
    table = spark.createDataFrame([(i, -10 + i / 1000, -40.0, "1", 0) for i in range(30)], "id long, latitude double, longitude double, br string, mortos long")
    plans = []

    def stage(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, label)

    plans.append(clusters.accident_clusters(table, stage)._jdf.queryExecution().executedPlan().toString())
    assert len(plans) > 5 and not any("BroadcastHashJoin" in plan for plan in plans)
