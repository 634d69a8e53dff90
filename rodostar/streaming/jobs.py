"""Streaming jobs over raw lines as they land.

Each job takes a streaming DataFrame of raw rows (for example a file
source over a landing folder) and keeps its progress in a checkpoint, so a
stopped job resumes where it left off.  Sinks are exactly-once: the
cleansing writes through Spark's file sink, whose commit log ignores a
replayed batch, and the aggregates write each micro-batch's updates to a
folder keyed by the batch id, so a replay overwrites instead of adding.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rodostar import domain
from rodostar.functions import parse_date
from rodostar.operators.cleanse import clean_records, is_accepted
from rodostar.session import session_setting

BATCH_COLUMN = "lote"
# HotSpot only interprets methods of more bytecode than this.  Cleansing all columns in one
# generated method exceeds it; under this limit Spark generates smaller methods instead.
METHOD_LIMIT = ("spark.sql.codegen.hugeMethodLimit", 8000)


@dataclass(frozen=True)
class Trigger:
    """How a streaming job is driven: ``available_now`` drains what has landed, then stops."""

    available_now: bool = True
    processing_time: str | None = None

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.processing_time or "1 minute")


def start_cleanse_stream(
    stream: DataFrame,
    trusted_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    trigger: Trigger = Trigger(),
) -> list[StreamingQuery]:
    """Append accepted rows to trusted and rejects to quarantine as lines land.

    Cleansing is a per-row projection, so no state is kept and a late line
    is cleansed like any other.  Two file-sink queries share the source;
    each has its own checkpoint and commit log.
    """
    cleaned = clean_records(stream)
    accepted = cleaned.where(is_accepted(cleaned))
    rejected = cleaned.where(~is_accepted(cleaned)).withColumn(
        domain.QUARANTINE_REASON_COLUMN, F.lit(domain.QUARANTINE_REASON)
    )
    queries = []
    for name, df, path in (("trusted", accepted, trusted_path), ("quarantine", rejected, quarantine_path)):
        writer = (
            df.writeStream.format("parquet")
            .option("checkpointLocation", os.path.join(checkpoint_dir, name))
            .outputMode("append")
        )
        # A stream keeps the settings it was started with.
        with session_setting(stream.sparkSession, *METHOD_LIMIT):
            queries.append(trigger.apply(writer).start(path))
    return queries


def _write_batch_updates(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        target = os.path.join(path, f"{BATCH_COLUMN}={batch_id}")
        batch.write.mode("overwrite").parquet(target)

    return write


def latest_values(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame:
    """The newest written value of each key across the per-batch update folders."""
    updates = spark.read.parquet(path)
    newest = updates.groupBy(*keys).agg(
        *[F.max_by(F.col(v), F.col(BATCH_COLUMN)).alias(v) for v in values]
    )
    return newest


def start_monthly_volume_stream(
    stream: DataFrame, sink_path: str, checkpoint_dir: str, trigger: Trigger = Trigger()
) -> StreamingQuery:
    """Running raw row counts per accident month, updated when a late line arrives.

    Counts live in the checkpointed state store, one entry per month; every
    micro-batch writes the months it changed.
    """
    d = parse_date(F.col("data_inversa"))
    counts = (
        stream.where(d.isNotNull())
        .groupBy(F.date_format(d, "yyyy-MM").alias("ano_mes"))
        .agg(F.count(F.lit(1)).alias("linhas"))
    )
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(checkpoint_dir, "monthly_volume"))
        .foreachBatch(_write_batch_updates(sink_path))
    )
    return trigger.apply(writer).start()


def monthly_volume_result(spark: SparkSession, sink_path: str) -> DataFrame:
    """Current (ano_mes, linhas) of the streaming monthly volume, in time order."""
    return latest_values(spark, sink_path, ["ano_mes"], ["linhas"]).select(
        "ano_mes", F.col("linhas").cast("bigint")
    ).orderBy("ano_mes")


def start_kpi_by_state_stream(
    stream: DataFrame, sink_path: str, checkpoint_dir: str, trigger: Trigger = Trigger()
) -> StreamingQuery:
    """People per (state, accident) kept in checkpointed state as accepted lines land.

    The state key is (state, accident), so accident identities are spread
    over the state store's partitions instead of forming one set per state,
    and an accident whose lines arrive in several batches is still one key.
    """
    cleaned = clean_records(stream)
    people = (
        cleaned.where(is_accepted(cleaned))
        .groupBy("uf", "id")
        .agg(F.count(F.lit(1)).alias("envolvidos"))
    )
    writer = (
        people.writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(checkpoint_dir, "kpi_by_state"))
        .foreachBatch(_write_batch_updates(sink_path))
    )
    return trigger.apply(writer).start()


def kpi_by_state_result(spark: SparkSession, sink_path: str) -> DataFrame:
    """Current (uf, total_acidentes, total_envolvidos_afetados) of the streaming state KPI."""
    per_accident = latest_values(spark, sink_path, ["uf", "id"], ["envolvidos"])
    return per_accident.groupBy("uf").agg(
        F.count(F.lit(1)).alias("total_acidentes"),
        F.sum("envolvidos").cast("bigint").alias("total_envolvidos_afetados"),
    )


def trusted_result(spark: SparkSession, path: str) -> DataFrame:
    """Rows committed so far by a streaming file sink (its commit log hides partial batches)."""
    return spark.read.parquet(path)
