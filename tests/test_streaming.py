"""Streaming jobs stopped and restarted between landings give the batch answer."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rodostar.operators import cleanse, mart, profile
from rodostar.plans.mart_plan import mart_from_accepted
from rodostar.streaming import jobs


def _land(raw, landing, part):
    raw.write.mode("overwrite").parquet(os.path.join(landing, f"parte={part:03d}"))


def _stream(spark, schema, landing):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(landing)


def _run(queries):
    for q in queries:
        q.awaitTermination()
        assert q.exception() is None


def _pieces(raw):
    """Three arrival pieces by recebido_em; the last one holds rows for earlier months."""
    ordered = raw.withColumn("_k", F.unix_micros(F.col("recebido_em")))
    cuts = ordered.approxQuantile("_k", [0.4, 0.8], 0.0)
    return [
        ordered.where(F.col("_k") <= cuts[0]).drop("_k"),
        ordered.where((F.col("_k") > cuts[0]) & (F.col("_k") <= cuts[1])).drop("_k"),
        ordered.where(F.col("_k") > cuts[1]).drop("_k"),
    ]


def test_streams_survive_restarts(spark, odd_dir, scratch_dir):
    raw = spark.read.parquet(f"{odd_dir}/envolvidos_brutos.parquet")
    landing = os.path.join(scratch_dir, "landing")
    ckpt = os.path.join(scratch_dir, "checkpoint")
    trusted, quarantine = os.path.join(scratch_dir, "trusted"), os.path.join(scratch_dir, "quarantine")
    months, kpi = os.path.join(scratch_dir, "months"), os.path.join(scratch_dir, "kpi")
    pieces = _pieces(raw)
    for i, piece in enumerate(pieces):
        _land(piece, landing, i)
        stream = _stream(spark, raw.schema, landing)
        _run(jobs.start_cleanse_stream(stream, trusted, quarantine, ckpt))
        _run([jobs.start_monthly_volume_stream(stream, months, ckpt)])
        _run([jobs.start_kpi_by_state_stream(stream, kpi, ckpt)])
        if i == 0:
            # a replayed start with nothing new must not add rows
            _run(jobs.start_cleanse_stream(_stream(spark, raw.schema, landing), trusted, quarantine, ckpt))

    def same(a, b):
        return sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)

    assert same(jobs.trusted_result(spark, trusted), cleanse.accepted_rows(raw))
    assert same(spark.read.parquet(quarantine), cleanse.quarantine_rows(raw))
    assert same(jobs.monthly_volume_result(spark, months), profile.monthly_volume(raw))
    m = mart_from_accepted(spark, cleanse.accepted_rows(raw))
    assert same(jobs.kpi_by_state_result(spark, kpi), mart.kpi_by_state(m.fact, m.location))


def test_cleansing_streams_start_with_small_methods(spark, odd_dir, scratch_dir):
    name, limit = "spark.sql.codegen.hugeMethodLimit", spark.conf.get("spark.sql.codegen.hugeMethodLimit")
    started_with = []

    class Noted(jobs.Trigger):
        def apply(self, writer):
            started_with.append(int(spark.conf.get(name)))
            return super().apply(writer)

    raw = spark.read.parquet(f"{odd_dir}/envolvidos_brutos.parquet")
    _land(raw, os.path.join(scratch_dir, "landing"), 0)
    paths = [os.path.join(scratch_dir, part) for part in ("trusted", "quarantine", "checkpoint")]
    _run(jobs.start_cleanse_stream(_stream(spark, raw.schema, os.path.join(scratch_dir, "landing")), *paths, Noted()))
    assert started_with == [8000, 8000] and spark.conf.get(name) == limit
    assert jobs.trusted_result(spark, paths[0]).count() == cleanse.accepted_rows(raw).count()
