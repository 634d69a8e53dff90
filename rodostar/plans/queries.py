"""Named queries over a folder of tables: each takes (spark, folder) and returns a DataFrame.

The folder holds the raw person rows, the landed archives and the states
table as Parquet, side by side.  Queries on the mart build it lazily from
the raw rows, so each one is a single Spark plan from the files to the
answer; jobs that write (cleansing, mart build) put their output in the
shared work folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rodostar import domain
from rodostar.operators import accidents, circumstances, cleanse, clusters, dashboard, forecast, levels, mart, profile, quantiles, reports, risks, star
from rodostar.plans import jobs, loads
from rodostar.plans import reports as bundles
from rodostar.plans.mart_plan import Mart, mart_from_accepted
from rodostar.session import materialize, read_table, work_dir

log = logging.getLogger(__name__)

DEFAULT_AS_OF = dt.date(2026, 1, 1)


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, domain.RAW_TABLE)


def _accepted(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return cleanse.accepted_rows(_raw(spark, folder), keep)


def _staged(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted rows saved once, for plans with several branches that need most of their columns."""
    return materialize(_accepted(spark, folder, keep), "accepted")


def _states(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, domain.STATE_TABLE)


def _mart(spark: SparkSession, folder: str) -> Mart:
    return mart_from_accepted(spark, _accepted(spark, folder))


def _star(spark: SparkSession, folder: str) -> tuple[DataFrame, Mart]:
    m = _mart(spark, folder)
    offered = star.resolve_states(_states(spark, folder), m.fact)
    return star.slice_star(m.fact, m.location, m.calendar, offered), m


# --- cleansing -------------------------------------------------------------


def cleanse_to_trusted(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the cleansing job into ``out``, by default in the work folder, and return the accepted rows.

    The run writes the quarantine and a dated report, and writes trusted
    only if the contract holds; a contract failure is logged, since the
    accepted rows are the answer either way.
    """
    out = out or work_dir(spark, "cleansing", fresh=True)
    run = jobs.run_cleansing(
        _raw(spark, folder),
        _states(spark, folder),
        os.path.join(out, "trusted"),
        os.path.join(out, "quarantine"),
        os.path.join(out, "reports"),
        raise_on_failure=False,
    )
    if not run.trusted_written:
        log.warning("%s", jobs.ContractViolation(run.failures, run.schema))
    return run.accepted


def quarantine_rejects(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the rejects as the quarantine table at ``path`` (replacing it, empty or not), by default in the work folder, and return it."""
    path = path or os.path.join(work_dir(spark, "quarantine", fresh=True), "quarentena")
    return jobs.write_table(cleanse.quarantine_rows(_raw(spark, folder)), path)


def transform_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count a cleansing run, write the dated report, and return the counts."""
    stats = materialize(cleanse.run_stats(_raw(spark, folder)), "run_report")
    jobs.write_run_report(stats, work_dir(spark, "reports", fresh=True))
    return stats


def validate_trusted_contract(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse.validate_contract(_accepted(spark, folder), _states(spark, folder))


FIRST_LOAD_BEFORE = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def incremental_trusted_load(spark: SparkSession, folder: str, first_load_before: dt.datetime = FIRST_LOAD_BEFORE) -> DataFrame:
    """Load the lines received before a day, then everything again, and show what the second load added per year."""
    raw, out = _raw(spark, folder), work_dir(spark, "incremental", fresh=True)
    tables = os.path.join(out, "trusted"), os.path.join(out, "quarentena")
    before = loads.load_new_lines(raw.where(F.col(domain.RECEIVED_AT) < F.lit(first_load_before)), *tables)
    added = loads.load_new_lines(raw, *tables)
    return loads.growth_by_year(before, added, loads.trusted_lines(spark, tables[0]))


# --- mart ------------------------------------------------------------------


def build_star_mart(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the star tables into ``out``, replacing earlier ones, by default in the work folder, and return their row counts."""
    accepted = cleanse.accepted_rows(_raw(spark, folder))
    counts, _ = jobs.build_star_mart(spark, accepted, out or work_dir(spark, "mart", fresh=True))
    return counts


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    return mart.dim_location(_accepted(spark, folder))


def dim_role(spark: SparkSession, folder: str) -> DataFrame:
    return mart.dim_role(_accepted(spark, folder))


def fact_incidents(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the fact as Parquet at ``path`` (replacing an earlier one), by default in the work folder, and return it."""
    path = path or os.path.join(work_dir(spark, "fact", fresh=True), domain.FACT_TABLE)
    return jobs.write_table(mart.fact_incidents(_staged(spark, folder)), path)


def cyclic_date_fact(spark: SparkSession, folder: str) -> DataFrame:
    accepted = _staged(spark, folder, keep=(domain.SOURCE_FILE, domain.SOURCE_LINE))
    return mart.cyclic_date_fact(accepted, stage=materialize)


def kpi_by_state(spark: SparkSession, folder: str) -> DataFrame:
    m = _mart(spark, folder)
    return mart.kpi_by_state(m.fact, m.location)


def approx_accidents_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return mart.approx_accidents_by_state(_accepted(spark, folder))


# --- dashboard -------------------------------------------------------------


def resolve_states(spark: SparkSession, folder: str) -> DataFrame:
    return star.resolve_states(_states(spark, folder), _accepted(spark, folder))


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    m = _mart(spark, folder)
    return star.filter_options(m.calendar, star.resolve_states(_states(spark, folder), m.fact))


def slice_star(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder)[0]


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.kpi_summary(_star(spark, folder)[0])


def top_states_share(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.top_states_share(_star(spark, folder)[0])


def accident_points(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.accident_points(_star(spark, folder)[0])


def top_roads(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.top_roads(_star(spark, folder)[0])


def severity_by_role(spark: SparkSession, folder: str) -> DataFrame:
    s, m = _star(spark, folder)
    return dashboard.severity_by_role(s, m.role)


def fatal_density(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.fatal_density(_star(spark, folder)[0])


def top_fatal_roads(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.top_fatal_roads(_star(spark, folder)[0])


def lethality_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.lethality_by_state(_star(spark, folder)[0])


def overall_fatality_rate(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.overall_fatality_rate(dashboard.lethality_by_state(_star(spark, folder)[0]))


def monthly_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.monthly_seasonality(_star(spark, folder)[0])


def region_summary(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.region_summary(_star(spark, folder)[0], _states(spark, folder))


def accidents_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    s, m = _star(spark, folder)
    return dashboard.accidents_by_weekday(s, m.calendar)


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """All nine panels for the default selection, as (painel, linha) rows."""
    panels = bundles.dashboard_refresh(_mart(spark, folder), _states(spark, folder), stage=materialize)
    return bundles.as_long(panels)


SELECTED_YEARS = (2023, 2024)
SELECTED_REGIONS = ("Nordeste",)
SELECTED_STATES = ("ma", "ba", "pe", "sp")


def dashboard_selection(
    spark: SparkSession,
    folder: str,
    years: Sequence[int] = SELECTED_YEARS,
    regions: Sequence[str] = SELECTED_REGIONS,
    selected: Sequence[str] = SELECTED_STATES,
) -> DataFrame:
    """Nine panels for one selection in one table; a panel's rows hold NULL in the columns of others.

    Selected states outside the selected regions drop out.  A selection without
    years or states is refused.
    """
    m, states = _mart(spark, folder), _states(spark, folder)
    if star.resolve_states(states, m.fact, regions, selected).isEmpty():
        raise ValueError("the selection leaves no state")
    panels = bundles.dashboard_refresh(m, states, years, regions, selected, stage=materialize)
    del panels["overall_fatality_rate"]
    return bundles.as_wide(panels)


# --- whole-fact reports ----------------------------------------------------


def national_state_share(spark: SparkSession, folder: str) -> DataFrame:
    m = _mart(spark, folder)
    return reports.national_state_share(m.fact, m.location)


def monthly_accidents(spark: SparkSession, folder: str) -> DataFrame:
    m = _mart(spark, folder)
    return reports.monthly_accidents(m.fact, m.calendar)


def avg_vehicles_by_role(spark: SparkSession, folder: str) -> DataFrame:
    m = _mart(spark, folder)
    return reports.avg_vehicles_by_role(m.fact, m.role)


def segment_vs_national(spark: SparkSession, folder: str) -> DataFrame:
    m = _mart(spark, folder)
    return reports.segment_vs_national(m.fact, m.location)


def fatality_by_role(spark: SparkSession, folder: str) -> DataFrame:
    m = _mart(spark, folder)
    return reports.fatality_by_role(m.fact, m.role)


def executive_report(spark: SparkSession, folder: str) -> DataFrame:
    return bundles.as_long(bundles.executive_report(_mart(spark, folder)))


def modelling_report(spark: SparkSession, folder: str) -> DataFrame:
    return bundles.as_long(bundles.modelling_report(_mart(spark, folder)))


# --- raw profiling ---------------------------------------------------------


def key_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return profile.key_cardinality(_raw(spark, folder))


def approx_key_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_key_cardinality(_raw(spark, folder))


def key_repetition(spark: SparkSession, folder: str) -> DataFrame:
    return profile.key_repetition(_raw(spark, folder))


def completeness(spark: SparkSession, folder: str) -> DataFrame:
    return profile.completeness(_raw(spark, folder))


def most_missing_column(spark: SparkSession, folder: str) -> DataFrame:
    return profile.most_missing_column(profile.completeness(_raw(spark, folder)))


def missing_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return profile.missing_by_year(_raw(spark, folder))


def completeness_trend_by_state(spark: SparkSession, folder: str, column: str = "idade") -> DataFrame:
    """Whether a column's gaps close over the years, state by state."""
    return profile.completeness_trend_by_state(_raw(spark, folder), column)


def missing_by_group(spark: SparkSession, folder: str) -> DataFrame:
    return profile.missing_by_group(_raw(spark, folder))


def consistency_rules(spark: SparkSession, folder: str) -> DataFrame:
    return profile.consistency_rules(_raw(spark, folder))


def domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    return profile.domain_violations(_raw(spark, folder), _states(spark, folder))


def category_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return profile.category_cardinality(_raw(spark, folder))


def accident_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return profile.accident_rollup(_raw(spark, folder))


def severity_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return profile.severity_ratios(profile.accident_rollup(_raw(spark, folder)))


def _metric_values(spark: SparkSession, folder: str) -> DataFrame:
    return quantiles.metric_values(profile.accident_rollup(_raw(spark, folder)))


def iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return quantiles.iqr_outliers(_metric_values(spark, folder))


def boxplot_stats(spark: SparkSession, folder: str) -> DataFrame:
    return quantiles.boxplot_stats(_metric_values(spark, folder))


def approx_iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    rollup = profile.accident_rollup(_raw(spark, folder))
    return quantiles.approx_iqr_fences(quantiles.metric_values(rollup, quantiles.ROLLUP_METRICS))


def invalid_dates(spark: SparkSession, folder: str) -> DataFrame:
    return profile.invalid_dates(_raw(spark, folder))


def date_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return profile.date_coverage(_raw(spark, folder))


def future_dates(spark: SparkSession, folder: str) -> DataFrame:
    return profile.future_dates(_raw(spark, folder), DEFAULT_AS_OF)


def calendar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return profile.calendar_gaps(_raw(spark, folder))


def monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return profile.monthly_volume(_raw(spark, folder))


def batch_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.batch_row_counts(_raw(spark, folder))


def schema_drift_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    return profile.schema_drift_by_batch(_raw(spark, folder))


def duplicate_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profile.duplicate_raw_rows(_raw(spark, folder))


def late_records_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    return profile.late_records_by_batch(_raw(spark, folder))


def completeness_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    return profile.completeness_by_batch(_raw(spark, folder))


def quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every audit panel of the raw records as (painel, linha) rows."""
    panels = bundles.quality_audit(_raw(spark, folder), _states(spark, folder), DEFAULT_AS_OF, stage=materialize)
    return bundles.as_long(panels)


# --- landed archives -------------------------------------------------------


def ingest_yearly_archives(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Land every archive of the archive table: report, write the snapshot, return the raw rows.

    Both go into ``out``, by default in the work folder.  If it holds a snapshot already, none is written.
    """
    out = out or work_dir(spark, "landing", fresh=True)
    run = jobs.ingest_yearly_archives(read_table(spark, folder, domain.ARCHIVE_TABLE), os.path.join(out, "snapshots"))
    run.status.write.mode("overwrite").parquet(os.path.join(out, "situacao_arquivos"))
    log.info("landed %d data lines; snapshot %s", run.total_lines, run.snapshot)
    return run.rows


def scan_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    from rodostar.sources.archives import latest_archive

    return latest_archive(read_table(spark, folder, domain.ARCHIVE_TABLE))


def ingest_archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed archive: read, corrupt or without CSV, and its data lines."""
    from rodostar.sources.archives import archive_status, decode_archives

    return archive_status(decode_archives(read_table(spark, folder, domain.ARCHIVE_TABLE)))


def refresh_from_archives(spark: SparkSession, folder: str) -> DataFrame:
    """From landed archives to raw, quarantine, trusted and star tables: what each holds and whether it was saved."""
    archives = read_table(spark, folder, domain.ARCHIVE_TABLE)
    return loads.refresh_from_archives(archives, _states(spark, folder), work_dir(spark, "refresh", fresh=True))


# --- circumstances ---------------------------------------------------------


def accidents_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct accidents, person rows and fatal rows per hour of day of the accepted rows."""
    return circumstances.accidents_by_hour(_accepted(spark, folder, keep=("horario",)))


def lethality_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Per-person lethality per cleaned weather condition of the accepted rows."""
    return circumstances.lethality_by_weather(_accepted(spark, folder))


def severity_factors(spark: SparkSession, folder: str) -> DataFrame:
    """How deadly accidents are by cause, kind, road, daylight and weather."""
    return circumstances.severity_factors(_accepted(spark, folder, keep=circumstances.RAW_FACTORS))


def adjusted_fatality_odds(spark: SparkSession, folder: str) -> DataFrame:
    """What each cause, road, weather, daylight and role does to a person's odds of death by itself."""
    accepted = _accepted(spark, folder, keep=("tipo_pista", "tracado_via"))
    return circumstances.adjusted_fatality_odds(accepted, stage=materialize)


def road_hotspots(spark: SparkSession, folder: str, stretch_km: int = 10) -> DataFrame:
    """Highway stretches ranked by their accidents."""
    return circumstances.road_hotspots(_accepted(spark, folder, keep=("km",)), stretch_km)


def holiday_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents around national holidays in the default dashboard slice."""
    slice_, m = _star(spark, folder)
    return circumstances.holiday_periods(slice_, m.calendar)


# --- accidents -------------------------------------------------------------


def _accidents(spark: SparkSession, folder: str) -> DataFrame:
    return accidents.accident_table(_raw(spark, folder), _states(spark, folder))


def accident_table(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Save one row per accident at ``path``, replacing an earlier table there, by default in the work folder."""
    path = path or os.path.join(work_dir(spark, "accidents", fresh=True), "acidentes")
    return jobs.write_table(accidents.accident_table(_raw(spark, folder), _states(spark, folder), materialize), path)


def secondary_accidents(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents soon after and close to an earlier one, where faster clearance may prevent the next."""
    table = materialize(_accidents(spark, folder).select("id", "data", "horario", "uf", "br", "km", "mortos"), "accidents")
    return accidents.secondary_accidents(table)


def accident_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Dense groups of accidents on the map, across highways and state borders."""
    return clusters.accident_clusters(_accidents(spark, folder), materialize)


def frequent_circumstances(spark: SparkSession, folder: str) -> DataFrame:
    """Causes, roads and conditions that are deadlier together than any of them alone."""
    return risks.frequent_circumstances(_accidents(spark, folder), materialize)


def lethality_by_road_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's lethality, divided into the part of its roads and the rest."""
    return risks.lethality_by_road_mix(_accidents(spark, folder))


def patrol_priorities(spark: SparkSession, folder: str, test_year: int = 2025) -> DataFrame:
    """Where and in which shift each state should patrol, by past deaths."""
    return risks.patrol_priorities(_accidents(spark, folder), test_year)


def monthly_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents to expect per state and month of the coming year."""
    return forecast.monthly_forecast(_accidents(spark, folder), _states(spark, folder))


def volume_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Months in which a state's accident level changed for good."""
    return levels.volume_breaks(_accidents(spark, folder), materialize)


def dashboard_conditions(
    spark: SparkSession,
    folder: str,
    years: Sequence[int] = SELECTED_YEARS,
    regions: Sequence[str] = SELECTED_REGIONS,
    selected: Sequence[str] = SELECTED_STATES,
) -> DataFrame:
    """At what hours and in what weather accidents happen and kill, for one selection of the dashboard."""
    conditions = ("horario", "condicao_meteorologica")
    accepted = _accepted(spark, folder, keep=("horario",)).withColumn("horario", accidents.clock_time(F.col("horario")))
    fact = mart.fact_incidents(accepted, keep=("uf", *conditions))
    offered = materialize(star.resolve_states(_states(spark, folder), fact, regions, selected), "offered_states")
    if not years or offered.isEmpty():
        raise ValueError("the selection leaves no year or no state")
    slice_ = star.slice_star(fact, mart.dim_location(accepted), mart.dim_calendar(spark), offered, years, carry=conditions)
    return risks.dashboard_conditions(materialize(slice_, "star"))
