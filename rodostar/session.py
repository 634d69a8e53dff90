"""Session helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present, since executors need a folder
    they all see.  Only a local session without it gets a fresh folder of
    its own, so tests and single-machine runs work out of the box.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="rodostar-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder under the shared checkpoint root; ``fresh`` appends a unique run id."""
    path = os.path.join(checkpoint_root(spark), "rodostar", *parts)
    if fresh:
        path = os.path.join(path, uuid.uuid4().hex)
    return path


@contextmanager
def session_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Run the block with one session setting changed, then put the earlier value back."""
    before = spark.conf.get(name)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.set(name, before)


# Row bounds of the small reference tables that may be broadcast.
STATES_MAX_ROWS = 1_000
CALENDAR_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The count is taken on the small side only; beyond the bound the join is
    left to a shuffle join planned by Spark.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder holding tables side by side."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


_SHIPPED_TO: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers in a local session, once per application.

    Operators that run Python inside tasks (archive decoding) need the
    package on every executor.  On a cluster it is shipped with the job
    (``--py-files``), so nothing is done there; a local session gets the
    package zipped and handed to ``SparkContext.addPyFile``.
    """
    import shutil

    import rodostar

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED_TO or not sc.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(rodostar.__file__))
    staging = tempfile.mkdtemp(prefix="rodostar-py-")
    archive = shutil.make_archive(
        os.path.join(staging, "rodostar"), "zip", root_dir=os.path.dirname(package_dir), base_dir="rodostar"
    )
    sc.addPyFile(archive)
    _SHIPPED_TO.add(sc.applicationId)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared work folder and return the written table.

    Used where several branches of a plan read the same derived rows: they
    then read a columnar copy, each pruning its own columns, instead of each
    recomputing the rows from the source.  This also cuts the lineage, so a
    lost executor never forces the derivation to run again.
    """
    spark = df.sparkSession
    path = work_dir(spark, "staged", label, fresh=True)
    df.write.parquet(path)
    return spark.read.parquet(path)
