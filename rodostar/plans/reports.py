"""Bundles of panels: the dashboard refresh, the quality audit and the two reports.

A bundle returns its panels as named DataFrames.  ``as_long`` turns them
into one table of (painel, linha) with each row as JSON, which is how a
bundle is saved or shipped as a single result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rodostar.operators import dashboard, profile, quantiles, reports
from rodostar.operators.star import resolve_states, slice_star
from rodostar.plans.mart_plan import Mart


def as_long(panels: dict[str, DataFrame]) -> DataFrame:
    """One (painel, linha) row per panel row, the row serialised as JSON."""
    parts = [df.select(F.lit(name).alias("painel"), F.to_json(F.struct(*df.columns)).alias("linha")) for name, df in panels.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def as_wide(panels: dict[str, DataFrame]) -> DataFrame:
    """All panels' rows under ``painel`` and the union of their columns."""
    named = [df.select(F.lit(name).alias("painel"), "*") for name, df in panels.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)


def dashboard_refresh(
    mart: Mart,
    states: DataFrame,
    years: Sequence[int] | None = None,
    regions: Sequence[str] | None = None,
    selected: Sequence[str] | None = None,
    stage: Callable[[DataFrame, str], DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """The nine panels for one selection, all computed from one shared star slice.

    The slice is kept once for all panels: written through ``stage`` when
    given (for example :func:`rodostar.session.materialize`), else persisted
    in executor memory and disk.
    """
    offered = resolve_states(states, mart.fact if "uf" in mart.fact.columns else mart.location, regions, selected)
    star = slice_star(mart.fact, mart.location, mart.calendar, offered, years)
    star = stage(star, "star") if stage else star.persist(StorageLevel.MEMORY_AND_DISK)
    by_state = dashboard.lethality_by_state(star)
    return {
        "kpi_summary": dashboard.kpi_summary(star),
        "top_states_share": dashboard.top_states_share(star),
        "accident_points": dashboard.accident_points(star),
        "top_roads": dashboard.top_roads(star),
        "severity_by_role": dashboard.severity_by_role(star, mart.role),
        "fatal_density": dashboard.fatal_density(star),
        "top_fatal_roads": dashboard.top_fatal_roads(star),
        "lethality_by_state": by_state,
        "overall_fatality_rate": dashboard.overall_fatality_rate(by_state),
        "monthly_seasonality": dashboard.monthly_seasonality(star),
    }


def executive_report(mart: Mart) -> dict[str, DataFrame]:
    """National state share, one state against the country, and fatality by role."""
    return {
        "national_state_share": reports.national_state_share(mart.fact, mart.location),
        "segment_vs_national": reports.segment_vs_national(mart.fact, mart.location),
        "fatality_by_role": reports.fatality_by_role(mart.fact, mart.role),
    }


def modelling_report(mart: Mart) -> dict[str, DataFrame]:
    """State share, mean vehicles per role and the unfiltered monthly accident series."""
    return {
        "national_state_share": reports.national_state_share(mart.fact, mart.location),
        "avg_vehicles_by_role": reports.avg_vehicles_by_role(mart.fact, mart.role),
        "monthly_accidents": reports.monthly_accidents(mart.fact, mart.calendar),
    }


def quality_audit(
    raw: DataFrame,
    states: DataFrame,
    as_of: dt.date = dt.date(2026, 1, 1),
    stage: Callable[[DataFrame, str], DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Completeness, consistency, accuracy and timeliness panels of the raw records.

    The per-accident metric values feed both the outlier and the box-plot
    panels, and the missing values per file feed all completeness panels;
    ``stage``, when given, writes each of them once.
    """
    values = quantiles.metric_values(profile.accident_rollup(raw))
    missing = profile.missing_by_file(raw)
    if stage:
        values, missing = stage(values, "audit_metrics"), stage(missing, "missing_by_file")
    completeness = profile.completeness_of_files(missing)
    return {
        "key_cardinality": profile.key_cardinality(raw),
        "key_repetition": profile.key_repetition(raw),
        "completeness": completeness,
        "most_missing_column": profile.most_missing_column(completeness),
        "missing_by_year": profile.missing_by_year(raw),
        "missing_by_group": profile.missing_by_group(raw),
        "consistency_rules": profile.consistency_rules(raw),
        "domain_violations": profile.domain_violations(raw, states),
        "category_cardinality": profile.category_cardinality(raw),
        "iqr_outliers": quantiles.iqr_outliers(values),
        "invalid_dates": profile.invalid_dates(raw),
        "date_coverage": profile.date_coverage(raw),
        "future_dates": profile.future_dates(raw, as_of),
        "calendar_gaps": profile.calendar_gaps(raw).agg(F.count(F.lit(1)).alias("dias_sem_registro")),
        "monthly_volume": profile.monthly_volume(raw),
        "batch_row_counts": profile.batch_row_counts(raw),
        "schema_drift_by_batch": profile.schema_drift_by_batch(raw),
        "duplicate_raw_rows": profile.duplicate_raw_rows(raw),
        "late_records_by_batch": profile.late_records_by_batch(raw),
        "completeness_by_batch": profile.completeness_per_file(missing),
        "boxplot_stats": quantiles.boxplot_stats(values),
    }
