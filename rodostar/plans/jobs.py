"""Jobs that write: the cleansing run with its contract gate, and the mart build."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rodostar import domain
from rodostar.operators.cleanse import (
    ACCEPTED,
    clean_records,
    contract_checks,
    is_accepted,
    run_stats_columns,
    schema_problems,
    with_known_state,
)
from rodostar.operators.mart import cyclic_date_fact, kpi_by_state
from rodostar.plans.mart_plan import Mart, mart_from_accepted
from rodostar.session import materialize

KPI_VIEW = "v_kpi_envolvidos_por_uf"


class ContractViolation(RuntimeError):
    """The accepted rows broke the trusted contract; the trusted table was left as it was."""

    def __init__(self, failures: list[tuple[str, str, int]], schema: list[str]):
        self.failures = failures
        self.schema = schema
        lines = [f"{c}.{r}: {n} rows" for c, r, n in failures] + [f"schema {p}" for p in schema]
        super().__init__("trusted contract failed:\n  " + "\n  ".join(lines))


@dataclass
class CleansingRun:
    """Outcome of a cleansing run."""

    report: dict[str, int]
    failures: list[tuple[str, str, int]]
    schema: list[str]
    accepted: DataFrame
    rejected: DataFrame
    trusted_written: bool = False
    paths: dict[str, str] = field(default_factory=dict)


def run_cleansing(
    raw: DataFrame,
    states: DataFrame,
    trusted_path: str,
    quarantine_path: str,
    report_dir: str,
    run_date: dt.date | None = None,
    raise_on_failure: bool = True,
) -> CleansingRun:
    """Raw rows to trusted and quarantine, gated by the data contract.

    The raw rows are cleaned once and staged as Parquet in the shared folder;
    the run report and every contract check are then one aggregation over
    that copy.  Rejects always replace the previous quarantine (an empty run
    leaves it empty).  The trusted table is overwritten only when no check
    fails; otherwise the old table stays and the run fails listing every
    failed check.
    """
    spark = raw.sparkSession
    run_date = run_date or dt.date.today()
    cleaned = clean_records(raw)
    flagged = with_known_state(cleaned, states).withColumn(ACCEPTED, is_accepted(cleaned))
    staged = materialize(flagged, "cleansing")

    checks = contract_checks()
    ok = F.col(ACCEPTED)
    aggregates = run_stats_columns(ok) + [
        F.count_if(ok & check.fails).alias(f"{check.column}|{check.rule}") for check in checks
    ]
    row = staged.agg(*aggregates).first().asDict()
    report = {k: int(row[k]) for k in ("total_lidos", "total_aprovados", "total_quarentena", "quarentena_temporalidade")}
    failures = [(c.column, c.rule, int(row[f"{c.column}|{c.rule}"])) for c in checks if row[f"{c.column}|{c.rule}"] > 0]
    schema = schema_problems(cleaned)

    accepted = staged.where(ok).select(*domain.TRUSTED_NAMES)
    rejected = staged.where(~ok).select(*domain.TRUSTED_NAMES).withColumn(
        domain.QUARANTINE_REASON_COLUMN, F.lit(domain.QUARANTINE_REASON)
    )
    rejected.write.mode("overwrite").parquet(quarantine_path)

    report_path = write_run_report(staged.agg(*run_stats_columns(ok)), report_dir, run_date)

    run = CleansingRun(report, failures, schema, accepted, rejected,
                       paths={"trusted": trusted_path, "quarantine": quarantine_path, "report": report_path})
    if failures or schema:
        if raise_on_failure:
            raise ContractViolation(failures, schema)
        return run
    accepted.write.mode("overwrite").parquet(trusted_path)
    run.trusted_written = True
    return run


def write_run_report(stats: DataFrame, report_dir: str, run_date: dt.date | None = None) -> str:
    """Write the one-row run report as JSON in a folder named after the run date."""
    run_date = run_date or dt.date.today()
    path = os.path.join(report_dir, f"relatorio_transformacao_{run_date.isoformat()}")
    stats.coalesce(1).write.mode("overwrite").json(path)
    return path


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the table as written."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def build_star_mart(
    spark: SparkSession,
    accepted: DataFrame,
    out_dir: str,
    start: dt.date = domain.CALENDAR_START,
    end: dt.date = domain.CALENDAR_END,
    date_mode: str = "real",
) -> tuple[DataFrame, Mart]:
    """Write the four mart tables as Parquet and return (tabela, linhas) plus the mart as written.

    Accepted rows are staged once as Parquet and feed the three data-dependent
    tables; each table's row count is observed while it is written, so no
    table is read twice.  The per-state view is registered, not saved.
    ``date_mode='cyclic'`` dates the fact with the legacy synthetic date,
    which needs the source file and line columns in ``accepted``.
    """
    if date_mode not in ("real", "cyclic"):
        raise ValueError("date_mode must be 'real' or 'cyclic'")
    staged = materialize(accepted, "mart_input")
    mart = mart_from_accepted(spark, staged, start, end)
    if date_mode == "cyclic":
        mart = Mart(mart.calendar, mart.location, mart.role, cyclic_date_fact(staged, stage=materialize))
    counts = []
    written: dict[str, DataFrame] = {}
    for name, table in mart.tables().items():
        observation = Observation(f"rows_{name}")
        path = os.path.join(out_dir, name)
        folders = []
        if name == domain.FACT_TABLE:
            # One folder per accident year, so a year selection prunes whole folders;
            # date order over all files keeps row-group date ranges narrow.
            folders, order = [domain.FACT_YEAR_PARTITION], [domain.FACT_YEAR_PARTITION, "id_data"]
            table = table.withColumn(domain.FACT_YEAR_PARTITION, F.year("id_data"))
            table = table.repartitionByRange(*order).sortWithinPartitions(*order)
        # Observed last: range partitioning reads its input twice.
        observed = table.observe(observation, F.count(F.lit(1)).alias("rows"))
        observed.write.mode("overwrite").partitionBy(*folders).parquet(path)
        counts.append((name, int(observation.get["rows"])))
        written[name] = spark.read.parquet(path)
    saved = Mart(
        calendar=written[domain.DIM_CALENDAR],
        location=written[domain.DIM_LOCATION],
        role=written[domain.DIM_ROLE],
        fact=written[domain.FACT_TABLE],
    )
    kpi_by_state(saved.fact, saved.location).createOrReplaceTempView(KPI_VIEW)
    return spark.createDataFrame(counts, "tabela string, linhas bigint"), saved


@dataclass
class IngestRun:
    """Outcome of landing archives: rows, per-archive status, total and the snapshot written."""

    rows: DataFrame
    status: DataFrame
    total_lines: int
    snapshot: str | None


def ingest_yearly_archives(archives: DataFrame, snapshot_dir: str, stamp: dt.date | None = None) -> IngestRun:
    """Decode every archive once, report each one, and write one dated raw snapshot.

    The decoded rows are staged as Parquet so that the status report, the total
    and the snapshot all read the same decoding.  A rerun writes no snapshot
    when one of any date is already there.
    """
    from rodostar.sources.archives import archive_rows, archive_status, decode_archives
    from rodostar.sources.csv import write_raw_snapshot

    decoded = materialize(decode_archives(archives), "archives")
    rows = archive_rows(decoded)
    status = archive_status(decoded)
    total = status.agg(F.coalesce(F.sum("linhas"), F.lit(0)).alias("t")).first()["t"]
    snapshot = write_raw_snapshot(rows, snapshot_dir, stamp)
    return IngestRun(rows=rows, status=status, total_lines=int(total), snapshot=snapshot)
