"""Each query against its SQL restatement run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pytest

from rodostar.operators import circumstances, cleanse, dashboard, mart, profile, quantiles, reports, star
from rodostar.plans import queries as q

PAIRS = {
    "accidents_by_hour": (q.accidents_by_hour, circumstances.ACCIDENTS_BY_HOUR_SQL),
    "lethality_by_weather": (q.lethality_by_weather, circumstances.LETHALITY_BY_WEATHER_SQL),
    "kpi_summary": (q.kpi_summary, dashboard.KPI_SUMMARY_SQL),
    "top_states_share": (q.top_states_share, dashboard.TOP_STATES_SHARE_SQL),
    "national_state_share": (q.national_state_share, reports.NATIONAL_STATE_SHARE_SQL),
    "accident_points": (q.accident_points, dashboard.ACCIDENT_POINTS_SQL),
    "top_roads": (q.top_roads, dashboard.TOP_ROADS_SQL),
    "severity_by_role": (q.severity_by_role, dashboard.SEVERITY_BY_ROLE_SQL),
    "fatal_density": (q.fatal_density, dashboard.FATAL_DENSITY_SQL),
    "top_fatal_roads": (q.top_fatal_roads, dashboard.TOP_FATAL_ROADS_SQL),
    "lethality_by_state": (q.lethality_by_state, dashboard.LETHALITY_BY_STATE_SQL),
    "overall_fatality_rate": (q.overall_fatality_rate, dashboard.OVERALL_FATALITY_RATE_SQL),
    "monthly_seasonality": (q.monthly_seasonality, dashboard.MONTHLY_SEASONALITY_SQL),
    "region_summary": (q.region_summary, dashboard.REGION_SUMMARY_SQL),
    "accidents_by_weekday": (q.accidents_by_weekday, dashboard.ACCIDENTS_BY_WEEKDAY_SQL),
    "monthly_accidents": (q.monthly_accidents, reports.MONTHLY_ACCIDENTS_SQL),
    "avg_vehicles_by_role": (q.avg_vehicles_by_role, reports.AVG_VEHICLES_BY_ROLE_SQL),
    "segment_vs_national": (q.segment_vs_national, reports.SEGMENT_VS_NATIONAL_SQL),
    "fatality_by_role": (q.fatality_by_role, reports.FATALITY_BY_ROLE_SQL),
    "cleanse_to_trusted": (q.cleanse_to_trusted, cleanse.ACCEPTED_ROWS_SQL),
    "quarantine_rejects": (q.quarantine_rejects, cleanse.QUARANTINE_ROWS_SQL),
    "transform_run_report": (q.transform_run_report, cleanse.RUN_STATS_SQL),
    "validate_trusted_contract": (q.validate_trusted_contract, cleanse.CONTRACT_FAILURES_SQL),
    "build_star_mart": (q.build_star_mart, mart.BUILD_STAR_MART_SQL),
    "dim_location": (q.dim_location, mart.DIM_LOCATION_SQL),
    "dim_role": (q.dim_role, mart.DIM_ROLE_SQL),
    "fact_incidents": (q.fact_incidents, mart.FACT_INCIDENTS_SQL),
    "cyclic_date_fact": (q.cyclic_date_fact, mart.CYCLIC_DATE_FACT_SQL),
    "kpi_by_state": (q.kpi_by_state, mart.KPI_BY_STATE_SQL),
    "resolve_states": (q.resolve_states, star.RESOLVE_STATES_SQL),
    "filter_options": (q.filter_options, star.FILTER_OPTIONS_SQL),
    "slice_star": (q.slice_star, star.SLICE_STAR_SQL),
    "key_cardinality": (q.key_cardinality, profile.KEY_CARDINALITY_SQL),
    "key_repetition": (q.key_repetition, profile.KEY_REPETITION_SQL),
    "completeness": (q.completeness, profile.COMPLETENESS_SQL),
    "most_missing_column": (q.most_missing_column, profile.MOST_MISSING_COLUMN_SQL),
    "missing_by_year": (q.missing_by_year, profile.MISSING_BY_YEAR_SQL),
    "missing_by_group": (q.missing_by_group, profile.MISSING_BY_GROUP_SQL),
    "consistency_rules": (q.consistency_rules, profile.CONSISTENCY_RULES_SQL),
    "domain_violations": (q.domain_violations, profile.DOMAIN_VIOLATIONS_SQL),
    "category_cardinality": (q.category_cardinality, profile.CATEGORY_CARDINALITY_SQL),
    "accident_rollup": (q.accident_rollup, profile.ACCIDENT_ROLLUP_SQL),
    "severity_ratios": (q.severity_ratios, profile.SEVERITY_RATIOS_SQL),
    "iqr_outliers": (q.iqr_outliers, quantiles.IQR_OUTLIERS_SQL),
    "boxplot_stats": (q.boxplot_stats, quantiles.BOXPLOT_STATS_SQL),
    "invalid_dates": (q.invalid_dates, profile.INVALID_DATES_SQL),
    "date_coverage": (q.date_coverage, profile.DATE_COVERAGE_SQL),
    "future_dates": (q.future_dates, profile.FUTURE_DATES_SQL),
    "calendar_gaps": (q.calendar_gaps, profile.CALENDAR_GAPS_SQL),
    "monthly_volume": (q.monthly_volume, profile.MONTHLY_VOLUME_SQL),
    "batch_row_counts": (q.batch_row_counts, profile.BATCH_ROW_COUNTS_SQL),
    "schema_drift_by_batch": (q.schema_drift_by_batch, profile.SCHEMA_DRIFT_BY_BATCH_SQL),
    "duplicate_raw_rows": (q.duplicate_raw_rows, profile.DUPLICATE_RAW_ROWS_SQL),
    "late_records_by_batch": (q.late_records_by_batch, profile.LATE_RECORDS_BY_BATCH_SQL),
    "completeness_by_batch": (q.completeness_by_batch, profile.COMPLETENESS_BY_BATCH_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(odd_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("envolvidos_brutos", "unidades_federativas", "arquivos_zip"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_sql(spark, odd_dir, duck, name):
    query, sql = PAIRS[name]
    df = query(spark, odd_dir)
    result = duck.sql(sql)
    assert df.columns == result.columns
    assert _rows(df.collect()) == _rows(result.fetchall())
