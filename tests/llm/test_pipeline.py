"""The whole corpus pipeline on a small folder."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from corpus_pipeline import STAGES, run

from .texts import SCHEMA, documents, made_up_words


def test_every_stage_keeps_the_columns(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    ids = [docs.count()]
    for name, stage in STAGES[:-1]:
        kept = corpus_pipeline.materialize(stage(spark, docs, small_dir), "test")
        assert kept.schema.names == docs.schema.names
        ids.append(kept.select("doc_id").distinct().count())
        assert ids[-1] == kept.count()
        docs = kept
    assert ids == sorted(ids, reverse=True) and ids[-1] > 0.5 * ids[0]


def test_run(spark, odd_dir):
    packed = run(spark, odd_dir)
    assert {"doc_id", "sequence_id", "offset", "length"} <= set(packed.columns)
    assert packed.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 2048


def test_stages_drop_what_they_should(spark):
    rng = random.Random(3)
    texts = [" ".join(made_up_words(rng, 120)) for _ in range(12)]
    texts += [texts[0], texts[1] + " end", "too short", None, "12 34 !!", texts[2] + "\n" + " ".join(made_up_words(rng, 120))]
    docs = documents(spark, texts)
    dropped = {}
    for name, stage in STAGES[:-1]:
        kept = corpus_pipeline.materialize(stage(spark, docs, ""), "test")
        dropped[name] = {r.doc_id for r in docs.select("doc_id").subtract(kept.select("doc_id")).collect()}
        docs = kept
    assert dropped == {"language ID": {15, 16}, "quality rules": {14}, "line dedup": {12}, "n-gram Jaccard join": {13}}
    shortened = docs.where("doc_id = 17").first().text.strip()
    assert shortened == texts[17].split("\n")[1]


def test_stages_of_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA).selectExpr("*", "1 AS links", "true AS kept", "2 AS class_id", "3 AS line", "4 AS piece")
    for _, stage in STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and kept.isEmpty()
    assert STAGES[-1][1](spark, docs, "").isEmpty()
