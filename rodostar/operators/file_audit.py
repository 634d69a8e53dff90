"""Audit of one delivered file at a time, whatever columns it has."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rodostar import domain
from rodostar.functions import is_missing_raw, parse_date
from rodostar.operators import profile, quantiles

# What cannot be told without a column; anything else reads an absent column as NULL.
NEEDED = {"soma_feridos": "feridos", "soma_pessoas": "pessoas", "pessoas_fora": "pesid"}


def audit_file(rows: DataFrame) -> DataFrame:
    """(medida, valor) of one file: rows, accidents, missing values, dates, outliers and broken consistency rules.

    The person id may have either of its names.  Missing values are counted over
    the text columns that the file has.
    """
    person = profile.person_column(rows)
    rows = rows.withColumnRenamed(person, "pesid") if person else rows
    own = [c for c in domain.RAW_TEXT_COLUMNS if c in rows.columns]
    filled = rows.withColumns({c: F.lit(None).cast("string") for c in domain.RAW_TEXT_COLUMNS if c not in own})

    missing = reduce(lambda a, b: a + b, (is_missing_raw(F.col(c)).cast("int") for c in own), F.lit(0))
    counts = filled.agg(
        F.count(F.lit(1)).alias("linhas"),
        F.countDistinct("id").alias("acidentes"),
        F.coalesce(F.sum(missing), F.lit(0)).cast("bigint").alias("valores_ausentes"),
        F.count_if(parse_date(F.col("data_inversa")).isNull()).alias("datas_invalidas"),
    )
    late = profile.late_records_by_batch(filled).agg(F.coalesce(F.sum(F.col("atrasadas") + F.col("adiantadas")), F.lit(0)).alias("fora_do_ano"))
    values = quantiles.metric_values(profile.accident_rollup(filled), quantiles.ROLLUP_METRICS)
    outliers = quantiles.iqr_outliers(values, metrics=quantiles.ROLLUP_METRICS)

    measures = (
        counts.unpivot([], counts.columns, "medida", "valor")
        .union(late.unpivot([], late.columns, "medida", "valor"))
        .union(outliers.select(F.concat("metrica", F.lit("_fora")), "outliers"))
        .union(profile.consistency_rules(filled))
    )
    untold = [measure for measure, column in NEEDED.items() if column not in own]
    return measures.withColumn("valor", F.when(~F.col("medida").isin(untold), F.col("valor")))


def audit_by_file(files: Mapping[str, DataFrame]) -> DataFrame:
    """The audit of every named file, each on its own, so that a faulty delivery shows before it is loaded."""
    audits = [audit_file(rows).select(F.lit(name).alias(domain.SOURCE_FILE), "medida", "valor") for name, rows in files.items()]
    return reduce(DataFrame.union, audits)
