"""Command line for the batch jobs, for ``spark-submit rodostar/cli.py <job> ...``.

Jobs: ``ingest`` (land archives), ``cleanse`` (raw to trusted with the
contract gate), ``load`` (add newly delivered lines to trusted), ``refresh``
(archives to star schema in one run), ``mart`` (trusted to the star schema), ``audit`` (raw
quality report), ``dashboard`` and ``reports`` (panels from a saved mart).
Bundles of panels are written as one JSON-lines table of (painel, linha).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession


def _read(spark: SparkSession, path: str):
    return spark.read.parquet(path)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rodostar")
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("ingest", help="decode landed ZIP archives and write a dated raw snapshot")
    p.add_argument("--archives", required=True, help="glob of landed .zip files, or a Parquet archive table with --table")
    p.add_argument("--table", action="store_true")
    p.add_argument("--snapshots", required=True)

    p = sub.add_parser("cleanse", help="raw rows to trusted and quarantine, gated by the contract")
    p.add_argument("--raw", required=True, help="Parquet raw table, or a CSV snapshot folder with --csv")
    p.add_argument("--csv", action="store_true")
    p.add_argument("--states", required=True)
    p.add_argument("--trusted", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--reports", required=True)
    p.add_argument("--run-date", type=dt.date.fromisoformat)

    p = sub.add_parser("load", help="add raw lines that trusted and quarantine don't hold yet")
    p.add_argument("--raw", required=True)
    p.add_argument("--trusted", required=True)
    p.add_argument("--quarantine", required=True)

    p = sub.add_parser("refresh", help="landed archives to raw, quarantine, trusted and star tables")
    p.add_argument("--archives", required=True, help="glob of landed .zip files")
    p.add_argument("--states", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("mart", help="trusted rows to the star schema")
    p.add_argument("--trusted", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("audit", help="quality audit of raw rows")
    p.add_argument("--raw", required=True)
    p.add_argument("--states", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date(2026, 1, 1))

    p = sub.add_parser("dashboard", help="the nine dashboard panels for one selection")
    p.add_argument("--mart", required=True)
    p.add_argument("--states", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--years", type=int, nargs="*")
    p.add_argument("--regions", nargs="*")
    p.add_argument("--ufs", nargs="*")

    p = sub.add_parser("reports", help="executive and modelling report tables")
    p.add_argument("--mart", required=True)
    p.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"rodostar-{args.job}").getOrCreate()

    from rodostar.plans import jobs, loads
    from rodostar.plans import reports as bundles
    from rodostar.plans.mart_plan import load_mart
    from rodostar.sources import archives, csv

    if args.job == "ingest":
        landed = _read(spark, args.archives) if args.table else archives.read_landed_archives(spark, args.archives)
        run = jobs.ingest_yearly_archives(landed, args.snapshots)
        run.status.show(truncate=False)
        print(f"data lines: {run.total_lines}; snapshot: {run.snapshot or 'kept the existing one'}")
    elif args.job == "cleanse":
        raw = csv.read_csv_strings(spark, args.raw) if args.csv else _read(spark, args.raw)
        run = jobs.run_cleansing(raw, _read(spark, args.states), args.trusted, args.quarantine, args.reports, args.run_date)
        print(run.report)
    elif args.job == "load":
        print(f"new trusted lines: {loads.load_new_lines(_read(spark, args.raw), args.trusted, args.quarantine).count()}")
    elif args.job == "refresh":
        landed = archives.read_landed_archives(spark, args.archives)
        loads.refresh_from_archives(landed, _read(spark, args.states), args.out).show()
    elif args.job == "mart":
        counts, _ = jobs.build_star_mart(spark, _read(spark, args.trusted), args.out)
        counts.show()
    elif args.job == "audit":
        panels = bundles.quality_audit(_read(spark, args.raw), _read(spark, args.states), args.as_of)
        bundles.as_long(panels).write.mode("overwrite").json(args.out)
    elif args.job == "dashboard":
        panels = bundles.dashboard_refresh(
            load_mart(spark, args.mart), _read(spark, args.states), args.years, args.regions, args.ufs
        )
        bundles.as_long(panels).write.mode("overwrite").json(args.out)
    elif args.job == "reports":
        mart = load_mart(spark, args.mart)
        panels = {**bundles.executive_report(mart), **bundles.modelling_report(mart)}
        bundles.as_long(panels).write.mode("overwrite").json(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
