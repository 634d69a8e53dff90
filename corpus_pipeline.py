"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with the
columns of ``documents``; the last returns the packed token pieces.  Between stages
the result is written as Parquet, so a lost executor repeats one stage at most.

Documents with a null text go in the first stage.  Repeated rows get the same verdict,
so they stay or go together.  The stages that drop documents by id (quality rules and
near copies) keep rows without one, and line dedup leaves their texts as they are.
Other columns stay until packing, whatever their names, and an empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rodostar.llm import language_id, line_dedup, ngram_join, packing, quality
from rodostar.llm.queries import WORD_VOCABULARY
from rodostar.llm.tokenizing import tokenizer_file
from rodostar.session import materialize, read_table


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` from the text; documents without a recognisable language go."""
    predicted = language_id.predict_languages(docs, language_id.fit_languages(docs))
    return docs.withColumn("lang", predicted["lang"]).where(F.col("lang") != language_id.UNKNOWN)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return docs.join(quality.judge_documents(docs).where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def delete_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take later copies of passages out of the texts; documents with no words left go."""
    cleaned = line_dedup.delete_repeated_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id."""
    copies = ngram_join.join_similar(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of the remaining documents in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, tokenizer_file(WORD_VOCABULARY), capacity=2048, end_id=0)


STAGES = [
    ("language ID", identify_languages),
    ("quality rules", apply_quality_rules),
    ("line dedup", delete_repeated_passages),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
