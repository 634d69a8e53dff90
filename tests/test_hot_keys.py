"""Hot keys and heavy copies: answers stay exact when one key holds a large share of rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rodostar.operators import cleanse, mart, profile
from rodostar.operators.mart import COPY_CHUNK
from tests.conftest import raw_rows


def _hot_raw(spark):
    # Made-up rows: accident 1 holds most rows; line 2 is delivered many times over.
    rows = [{"id": "1", "data_inversa": "2021-02-01", "id_veiculo": str(i % 5), "pesid": "0", "arquivo": "a.csv"} for i in range(300)]
    rows += [{"id": str(100 + i), "data_inversa": "2021-02-02", "id_veiculo": "9", "arquivo": "b.csv"} for i in range(40)]
    raw = raw_rows(spark, rows)
    copies = COPY_CHUNK + 1500
    heavy = raw.where("arquivo = 'a.csv' AND num_linha = 2").withColumn(
        "_k", F.explode(F.sequence(F.lit(1), F.lit(copies - 1)))
    ).drop("_k")
    return raw.unionByName(heavy), copies


def test_cyclic_positions_with_heavy_copies(spark):
    raw, copies = _hot_raw(spark)
    accepted = cleanse.accepted_rows(raw, keep=("arquivo", "num_linha"))
    dated = mart.cyclic_date_fact(accepted)
    total = raw.count()
    assert dated.count() == total
    # Brute force: positions 1..total in (arquivo, num_linha) order; line 2 of a.csv takes positions 1..copies.
    expected: dict[dt.date, int] = {}
    for n in range(1, total + 1):
        d = dt.date(2021, 1, 1) + dt.timedelta(days=n % 1825)
        expected[d] = expected.get(d, 0) + 1
    got = {r.id_data: r["count"] for r in dated.groupBy("id_data").count().collect()}
    assert got == expected
    first_line = dated.where("id_acidente_original = 1").groupBy("id_data").count()
    assert first_line.agg(F.sum("count")).first()[0] == copies + 299


def test_hot_accident_distinct_counts(spark):
    raw, copies = _hot_raw(spark)
    accepted = cleanse.accepted_rows(raw)
    fact = mart.fact_incidents(accepted)
    per = {r.id_acidente_original: r.total_veiculos_no_acidente for r in fact.select("id_acidente_original", "total_veiculos_no_acidente").distinct().collect()}
    assert per[1] == 5 and per[100] == 1
    rep = {r.chave: r.maximo for r in profile.key_repetition(raw).collect()}
    assert rep["acidente"] == 300 + copies - 1
    rollup = {r.id: (r.pessoas, r.veiculos) for r in profile.accident_rollup(raw).collect()}
    assert rollup["1"] == (1, 5)
