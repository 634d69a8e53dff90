"""Jobs that keep saved tables current: adding newly delivered lines, and the whole refresh from archives."""

from __future__ import annotations

import datetime as dt
import logging
import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rodostar import domain
from rodostar.operators.cleanse import ACCEPTED, clean_records, is_accepted
from rodostar.plans import jobs
from rodostar.plans.mart_plan import mart_from_accepted
from rodostar.session import materialize
from rodostar.sources.csv import latest_snapshot
from rodostar.sources.storage import storage_report

log = logging.getLogger(__name__)

LINE = (domain.SOURCE_FILE, domain.SOURCE_LINE)
YEAR = "ano"
_LINE_SCHEMA = f"{domain.SOURCE_FILE} string, {domain.SOURCE_LINE} bigint, "
_TRUSTED_SCHEMA = _LINE_SCHEMA + ", ".join(f"{name} {kind}" for name, kind in domain.TRUSTED_COLUMNS)


def _table(spark: SparkSession, path: str, schema: str, *partitions: str) -> DataFrame:
    """The table at ``path``, created empty if there is none."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*partitions).parquet(path)
    return spark.read.schema(schema).parquet(path)


def trusted_lines(spark: SparkSession, path: str) -> DataFrame:
    """Trusted rows with their source line, in a folder per accident year."""
    return _table(spark, path, f"{_TRUSTED_SCHEMA}, {YEAR} int", YEAR)


def rejected_lines(spark: SparkSession, path: str) -> DataFrame:
    return _table(spark, path, f"{_TRUSTED_SCHEMA}, {domain.QUARANTINE_REASON_COLUMN} string")


def load_new_lines(delivered: DataFrame, trusted_path: str, quarantine_path: str) -> DataFrame:
    """Clean the delivered lines that neither table holds yet, add them, and return the accepted ones.

    A line is a source file and line number; copies of it count once.  New files
    are only written for years with new lines.  A load that stopped between the
    two tables is completed by running it again.
    """
    spark = delivered.sparkSession
    held = trusted_lines(spark, trusted_path).select(*LINE).union(rejected_lines(spark, quarantine_path).select(*LINE))
    # Dealt by line first, lines are compared with the tables and with each other after one shuffle, and only new ones are cleaned.
    lines = delivered.repartition(*LINE).join(held, [*LINE], "left_anti").dropDuplicates([*LINE])
    new = clean_records(lines, keep=LINE)
    new = materialize(new.withColumn(ACCEPTED, is_accepted(new)), "new_lines")

    accepted = new.where(ACCEPTED).select(*LINE, *domain.TRUSTED_NAMES, F.year("data_inversa").alias(YEAR))
    if not accepted.isEmpty():
        ordered = accepted.repartitionByRange(YEAR, "data_inversa").sortWithinPartitions(YEAR, "data_inversa")
        ordered.write.mode("append").partitionBy(YEAR).parquet(trusted_path)
    reason = F.lit(domain.QUARANTINE_REASON).alias(domain.QUARANTINE_REASON_COLUMN)
    rejected = new.where(~F.col(ACCEPTED)).select(*LINE, *domain.TRUSTED_NAMES, reason)
    if not rejected.isEmpty():
        rejected.write.mode("append").parquet(quarantine_path)
    return accepted


def growth_by_year(before: DataFrame, added: DataFrame, trusted: DataFrame) -> DataFrame:
    """Lines per accident year before a load, added by it, and in the trusted table now."""

    def lines(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy(YEAR).agg(F.count(F.lit(1)).alias(name))

    now = lines(trusted, "linhas_depois").join(lines(before, "linhas_antes"), YEAR, "left")
    counts = now.join(lines(added, "linhas_novas"), YEAR, "left").fillna(0)
    return counts.select(YEAR, "linhas_antes", "linhas_novas", "linhas_depois")


def _replace_files(rows: DataFrame, files: Sequence[str], path: str) -> None:
    """Put ``rows`` in the place of everything that the table at ``path`` holds of ``files``.

    The table has a folder per source file, so other files are not touched, unless
    a file has no rows left in the table; then the table is written anew without it.
    """
    spark = rows.sparkSession
    rows = materialize(rows, "file_rows")
    filled = {row[0] for row in rows.select(domain.SOURCE_FILE).distinct().collect()}
    if filled == set(files):
        by_file = rows.hint("rebalance", domain.SOURCE_FILE)  # large files are shared by several tasks
        by_file.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(domain.SOURCE_FILE).parquet(path)
        return
    held = _table(spark, path, ", ".join(f"{name} {kind}" for name, kind in rows.dtypes), domain.SOURCE_FILE)
    others = materialize(held.where(~F.col(domain.SOURCE_FILE).isin(*files)), "other_files")
    others.unionByName(rows).write.mode("overwrite").partitionBy(domain.SOURCE_FILE).parquet(path)


def load_files(delivered: DataFrame, trusted_path: str, quarantine_path: str) -> None:
    """Clean whole source files and save them, each replacing what an earlier issue of it left in either table.

    Repeated lines are kept.  Loading the same issue again changes nothing.
    """
    cleaned = clean_records(delivered, keep=LINE)
    files = [row[0] for row in delivered.select(domain.SOURCE_FILE).distinct().collect()]
    rejected = cleaned.where(~is_accepted(cleaned)).withColumn(domain.QUARANTINE_REASON_COLUMN, F.lit(domain.QUARANTINE_REASON))
    _replace_files(cleaned.where(is_accepted(cleaned)), files, trusted_path)
    _replace_files(rejected, files, quarantine_path)


def compare_issues(before: DataFrame, after: DataFrame) -> DataFrame:
    """Accidents of two issues of a file: new, gone, changed or the same, with their rows in each.

    An accident is the same if both issues hold the same cleaned rows equally often.
    """
    sides = [rows.select(*domain.TRUSTED_NAMES, F.lit(a).alias("a"), F.lit(b).alias("b")) for rows, a, b in ((before, 1, 0), (after, 0, 1))]
    alike = sides[0].union(sides[1]).groupBy(*domain.TRUSTED_NAMES).agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    accidents = alike.groupBy("id").agg(F.sum("a").alias("linhas_antes"), F.sum("b").alias("linhas_depois"), F.bool_and(F.col("a") == F.col("b")).alias("same"))
    state = (
        F.when(F.col("linhas_antes") == 0, "novo").when(F.col("linhas_depois") == 0, "removido").when(F.col("same"), "igual").otherwise("alterado")
    )
    return accidents.select("id", state.alias("situacao"), "linhas_antes", "linhas_depois")


def replace_issue(issue: DataFrame, file: str, trusted_path: str, quarantine_path: str, mart_path: str) -> DataFrame:
    """Replace a file by its new issue in the trusted, quarantine and star tables, and report each accident's change."""
    spark = issue.sparkSession
    of_file = F.col(domain.SOURCE_FILE) == file
    before = materialize(spark.read.parquet(trusted_path).where(of_file), "earlier_issue")
    load_files(issue, trusted_path, quarantine_path)
    trusted = spark.read.parquet(trusted_path)
    jobs.build_star_mart(spark, trusted.select(*domain.TRUSTED_NAMES), mart_path)
    return compare_issues(before, trusted.where(of_file))


def refresh_from_archives(archives: DataFrame, states: DataFrame, out_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Land archives, cleanse their rows and build the star; returns rows and ``gravada`` (saved or not) per table.

    Under ``out_dir`` the run saves the state of every archive, the raw snapshot,
    the quarantine and a dated report.  Trusted and star tables are saved only if
    the accepted rows keep the contract; else every failed check is logged.  The
    report then also holds the sizes of the raw snapshot and the trusted table.
    """
    spark = archives.sparkSession
    snapshots, trusted, reports = (os.path.join(out_dir, name) for name in ("snapshots", "trusted", "reports"))
    landed = jobs.ingest_yearly_archives(archives, snapshots, run_date)
    landed.status.write.mode("overwrite").parquet(os.path.join(out_dir, "situacao_arquivos"))
    run = jobs.run_cleansing(
        landed.rows, states, trusted, os.path.join(out_dir, "quarentena"), reports, run_date, raise_on_failure=False
    )
    if run.trusted_written:
        star, _ = jobs.build_star_mart(spark, run.accepted, os.path.join(out_dir, "mart"))
        sizes = storage_report(spark, landed.snapshot or latest_snapshot(spark, snapshots), trusted)
        jobs.write_run_report(sizes.select(*(F.lit(n).alias(k) for k, n in run.report.items()), "*"), reports, run_date)
    else:
        log.warning("%s", jobs.ContractViolation(run.failures, run.schema))
        tables = mart_from_accepted(spark, run.accepted).tables()
        counted = [t.agg(F.count(F.lit(1)).alias("linhas")).select(F.lit(name).alias("tabela"), "linhas") for name, t in tables.items()]
        star = reduce(DataFrame.union, counted)
    rows = [
        ("raw", run.report["total_lidos"], True),
        ("quarentena", run.report["total_quarentena"], True),
        ("trusted", run.report["total_aprovados"], run.trusted_written),
    ]
    saved = spark.createDataFrame(rows, "tabela string, linhas bigint, gravada boolean")
    return saved.union(star.withColumn("gravada", F.lit(run.trusted_written)))
