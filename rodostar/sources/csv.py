"""Raw CSV snapshots: ``;``-separated Latin-1 text with a header."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Options shared by the reader and the writer of raw snapshots: Latin-1,
# ';' between fields, fields quoted with '"' and inner quotes doubled,
# surrounding spaces kept, an empty field standing for a missing value.
RAW_CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "encoding": "ISO-8859-1",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}

SNAPSHOT_PREFIX = "envolvidos_brutos_"
# A file is read by one task, since its records may span lines; this many raw rows are about 100 MB.
ROWS_PER_FILE = 200_000


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw snapshot (file, folder or glob) with every column as text.

    Quoted fields may hold ``;``, quotes and line breaks, so records may span
    lines; each file is then read by one task and files are read in
    parallel.  An empty field reads as NULL.
    """
    return spark.read.options(**RAW_CSV_OPTIONS).option("multiLine", "true").option("inferSchema", "false").csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw snapshot with column types inferred from the data (one extra pass)."""
    return spark.read.options(**RAW_CSV_OPTIONS).option("multiLine", "true").option("inferSchema", "true").csv(path)


def inferred_types(df: DataFrame) -> DataFrame:
    """(column_name, column_type) for each column of ``df``, in column order."""
    spark = df.sparkSession
    rows = [(i, name, dtype) for i, (name, dtype) in enumerate(df.dtypes)]
    listing = spark.createDataFrame(rows, "posicao int, column_name string, column_type string")
    return listing.orderBy("posicao").select("column_name", "column_type")


def snapshot_exists(spark: SparkSession, folder: str) -> bool:
    """Whether any snapshot, of any date, already lies in ``folder`` (one with a data file)."""
    pattern = os.path.join(folder, f"{SNAPSHOT_PREFIX}*", "*.csv")
    try:
        return spark.read.format("binaryFile").load(pattern).select("path").limit(1).count() > 0
    except AnalysisException:
        return False


def write_raw_snapshot(df: DataFrame, folder: str, stamp: dt.date | None = None) -> str | None:
    """Write ``df`` as a date-stamped raw snapshot unless one already exists.

    Returns the snapshot path, or None when an earlier snapshot (whatever its
    date) made this run a no-op.  Each task writes its own part files with
    the header, of at most ``ROWS_PER_FILE`` rows, so write and read are parallel;
    readers take the folder as one snapshot.  NULL and empty text are both written as an empty field.
    """
    spark = df.sparkSession
    if snapshot_exists(spark, folder):
        return None
    stamp = stamp or dt.date.today()
    path = os.path.join(folder, f"{SNAPSHOT_PREFIX}{stamp.strftime('%Y%m%d')}")
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    writer = text.write.options(**RAW_CSV_OPTIONS).option("emptyValue", "").option("quoteAll", "false")
    writer.option("maxRecordsPerFile", ROWS_PER_FILE).mode("errorifexists").csv(path)
    return path


def latest_snapshot(spark: SparkSession, folder: str) -> str:
    """Path of the newest snapshot in ``folder`` by file modification time, ties by path.

    Only the file listing is read (no contents).  Fails when the folder
    holds no snapshot.
    """
    pattern = os.path.join(folder, f"{SNAPSHOT_PREFIX}*", "*.csv")
    try:
        files = spark.read.format("binaryFile").load(pattern).select("path", "modificationTime")
    except AnalysisException as missing:
        raise FileNotFoundError(f"no raw snapshot under {folder}") from missing
    snapshot = F.regexp_extract(F.col("path"), rf"^(.*/{SNAPSHOT_PREFIX}[^/]*)/[^/]*$", 1)
    newest = files.select(F.max(F.struct("modificationTime", snapshot.alias("snapshot"))).alias("m")).first()
    if newest is None or newest["m"] is None:
        raise FileNotFoundError(f"no raw snapshot under {folder}")
    return newest["m"]["snapshot"]


def consolidate_batches(batches: list[DataFrame]) -> DataFrame:
    """Stack yearly batches by column name; a column a batch lacks is NULL there, repeats are kept."""
    if not batches:
        raise ValueError("no batch to consolidate")
    stacked = batches[0]
    for batch in batches[1:]:
        stacked = stacked.unionByName(batch, allowMissingColumns=True)
    return stacked
