"""Approximate answers stay within their stated bounds of the exact ones."""

from __future__ import annotations

from rodostar.operators import profile, quantiles
from rodostar.plans import queries


def test_approx_accidents_by_state(spark, odd_dir):
    exact = {r.uf: (r.total_acidentes, r.total_envolvidos_afetados) for r in queries.kpi_by_state(spark, odd_dir).collect()}
    approx = {r.uf: (r.total_acidentes_aprox, r.total_envolvidos_afetados) for r in queries.approx_accidents_by_state(spark, odd_dir).collect()}
    assert set(exact) == set(approx)
    for uf, (n, people) in exact.items():
        est, approx_people = approx[uf]
        assert approx_people == people
        if n < 100:
            assert est == n
        assert abs(est - n) <= 0.05 * n


def test_approx_fences_rank_bound(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/envolvidos_brutos.parquet")
    rollup = profile.accident_rollup(raw)
    values = quantiles.metric_values(rollup, quantiles.ROLLUP_METRICS)
    result = {r.metrica: r for r in quantiles.approx_iqr_fences(values).collect()}
    for metric in quantiles.ROLLUP_METRICS:
        column = sorted(r.valor for r in values.where(f"metrica = '{metric}'").collect())
        n = len(column)
        row = result[metric]
        for q, p in ((row.q1, 0.25), (row.q3, 0.75)):
            ranks = [i + 1 for i, v in enumerate(column) if v == q]
            assert ranks, "quartile must be a value of the column"
            assert min(abs(r - p * n) for r in ranks) <= 0.01 * n
        assert row.limite == row.q3 + 3 * (row.q3 - row.q1)
        assert row.outliers == sum(1 for v in column if v > row.limite)


def test_cyclic_mart_build(spark, small_dir, scratch_dir):
    from rodostar import domain
    from rodostar.operators import cleanse
    from rodostar.plans import jobs

    raw = spark.read.parquet(f"{small_dir}/envolvidos_brutos.parquet")
    accepted = cleanse.accepted_rows(raw, keep=(domain.SOURCE_FILE, domain.SOURCE_LINE))
    counts, saved = jobs.build_star_mart(spark, accepted, scratch_dir, date_mode="cyclic")
    rows = dict((r.tabela, r.linhas) for r in counts.collect())
    assert rows[domain.FACT_TABLE] == accepted.count()
    assert saved.fact.where("id_data > date'2025-12-30' or id_data < date'2021-01-01'").count() == 0
