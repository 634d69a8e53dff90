"""Changes of level against every division of short series, and in made-up accidents with known changes."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from rodostar.operators import levels
from rodostar.session import materialize


def misfit(counts, usual, edges):
    total = 0.0
    for a, b in zip(edges, edges[1:]):
        inside = counts[a:b].sum()
        total -= 2 * inside * np.log(inside / usual[a:b].sum()) if inside else 0
    return total


def test_the_best_division_is_found():
    rng = np.random.default_rng(4)
    for shortest, price in itertools.product((1, 3), (0.5, 4, 30)):
        for _ in range(10):
            n = int(rng.integers(1, 12))
            usual = rng.uniform(0.5, 2, n)
            counts = rng.poisson(usual * np.where(np.arange(n) < n // 2, 2, 20)).astype(float)
            divisions = [
                [0, *inner, n]
                for k in range(n)
                for inner in itertools.combinations(range(1, n), k)
                if k == 0 or min(np.diff([0, *inner, n])) >= shortest
            ]
            least = min(misfit(counts, usual, d) + price * (len(d) - 2) for d in divisions)
            found = [0, *levels.change_months(counts, usual, shortest, price), n]
            assert found in divisions
            assert misfit(counts, usual, found) + price * (len(found) - 2) == pytest.approx(least)


def monthly_accidents(spark, per_month):
    """As many made-up accidents on the tenth of each month as given per state."""
    rows = [(uf, k, int(n)) for uf, series in per_month.items() for k, n in enumerate(series)]
    table = spark.createDataFrame(rows, "uf string, k int, n int")
    return table.selectExpr("uf", "make_date(2021 + k div 12, k % 12 + 1, 10) AS data", "explode(array_repeat(0, n)) AS x")


def test_changes_of_states(spark):
    rng = np.random.default_rng(9)
    month = np.arange(60)
    season = np.where(month % 12 == 11, 2.0, 1.0)
    series = {
        "sp": rng.poisson(80 * season),
        "mg": rng.poisson(60 * season),
        "rj": rng.poisson(season * np.where(month < 27, 50, 25)),
        "ba": rng.poisson(season * np.select([month < 20, month < 40], [20, 60], 30)),
        "ac": np.where(month < 30, 0, 12),
        "rr": np.eye(60)[7],
        None: rng.poisson(5 * season),
    }
    accidents = monthly_accidents(spark, series)
    other_years = accidents.limit(500).selectExpr("uf", "make_date(1999, 1, 1) AS data", "x")
    undated = accidents.limit(500).selectExpr("uf", "CAST(NULL AS date) AS data", "x")
    found = levels.volume_breaks(accidents.union(other_years).union(undated), materialize).collect()
    assert {r.uf for r in found} == {"rj", "ba", "ac"}
    months = {uf: sorted((r.ano - 2021) * 12 + r.mes - 1 for r in found if r.uf == uf) for uf in ("rj", "ba", "ac")}
    for uf, planted in {"rj": [27], "ba": [20, 40], "ac": [30]}.items():
        assert len(months[uf]) == len(planted)
        assert all(abs(a - b) <= 1 for a, b in zip(months[uf], planted))
    change = {r.uf: r.variacao_pct for r in found}
    assert change["rj"] == pytest.approx(-50, abs=10)
    assert change["ac"] is None


def test_no_accidents(spark):
    assert levels.volume_breaks(monthly_accidents(spark, {"sp": [0]}), materialize).count() == 0
