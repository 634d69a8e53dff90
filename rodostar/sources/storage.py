"""Storage figures of a raw snapshot against its Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rodostar.functions import pct_half_up

MIB = 1024 * 1024


def folder_bytes(spark: SparkSession, path: str, glob: str) -> DataFrame:
    """One row: total bytes of the files under ``path`` matching ``glob``, contents never read."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(path)
        .select("length")
    )
    return files.agg(F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"))


def storage_report(spark: SparkSession, csv_path: str, parquet_path: str) -> DataFrame:
    """Raw CSV and Parquet sizes in MiB (2 decimals) and the reduction percentage."""
    csv_bytes = folder_bytes(spark, csv_path, "*.csv").withColumnRenamed("bytes", "_csv")
    pq_bytes = folder_bytes(spark, parquet_path, "*.parquet").withColumnRenamed("bytes", "_pq")
    both = csv_bytes.unionByName(pq_bytes, allowMissingColumns=True).agg(
        F.max("_csv").alias("_csv"), F.max("_pq").alias("_pq")
    )
    return both.select(
        (F.round(F.col("_csv") / F.lit(MIB), 2)).alias("csv_mb"),
        (F.round(F.col("_pq") / F.lit(MIB), 2)).alias("parquet_mb"),
        pct_half_up(F.col("_csv") - F.col("_pq"), F.col("_csv"), 2).alias("reducao_pct"),
    )
