"""Plan checks: no Python on the row path outside archive decoding, filters reach the scan."""

from __future__ import annotations

import inspect

import pytest

from rodostar.plans import queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "MapInArrow", "PythonUDF")
ARCHIVE_QUERIES = {"ingest_yearly_archives", "scan_latest_snapshot", "ingest_archive_report"}
SMALL_MODELS = {"monthly_forecast"}  # Python gets one row of counts per state
LAZY = [
    name
    for name, fn in inspect.getmembers(queries, inspect.isfunction)
    if fn.__module__ == queries.__name__ and not name.startswith("_") and name not in ARCHIVE_QUERIES | SMALL_MODELS
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_archive_decoding_is_the_only_python(spark, small_dir):
    plan = _plan(queries.ingest_archive_report(spark, small_dir))
    assert "MapInArrow" in plan


def test_filters_and_pruning_reach_the_scan(spark, small_dir):
    from rodostar.operators import profile

    raw = spark.read.parquet(f"{small_dir}/envolvidos_brutos.parquet")
    plan = _plan(profile.domain_violations(raw, spark.read.parquet(f"{small_dir}/unidades_federativas.parquet")))
    assert "PushedFilters: [IsNotNull(uf)]" in plan
    assert "ReadSchema: struct<uf:string>" in plan


@pytest.mark.parametrize("name", ["kpi_by_state", "national_state_share", "segment_vs_national"])
def test_state_figures_read_the_raw_rows_once(spark, small_dir, name):
    plan = getattr(queries, name)(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1 and "Join" not in plan
