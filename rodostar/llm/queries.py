"""Named queries over a folder that holds ``documents`` and ``conversations`` as Parquet."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rodostar.llm import (
    bpe,
    byte_dedup,
    chat,
    conversation_repair,
    exact_dedup,
    importance,
    language_id,
    licences,
    line_dedup,
    ngram_join,
    packing,
    quality,
    token_files,
)
from rodostar.llm.tokenizing import tokenizer_file
from rodostar.session import read_table, work_dir

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every text's ids and of the text decoded from them."""
    path = tokenizer_file(BYTE_VOCABULARY)
    tokens = bpe.decode_documents(bpe.encode_documents(read_table(spark, folder, "documents"), path), path)
    return tokens.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every token piece of every document with its place in sequences of 2,048 tokens."""
    docs = read_table(spark, folder, "documents")
    return packing.pack_documents(docs, tokenizer_file(WORD_VOCABULARY), capacity=2048, end_id=0)


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Digests of turns and loss-masked text read back from formatted conversations."""
    read = chat.read_conversations(chat.format_conversations(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files and list each one as read back from them."""
    docs, target = read_table(spark, folder, "documents"), work_dir(spark, "token_files", uuid.uuid4().hex)
    files = token_files.write_token_files(docs, tokenizer_file(WORD_VOCABULARY), target, end_id=1)
    return token_files.read_token_files(files, target).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the first one whose text equals its own up to white space."""
    return exact_dedup.find_exact_duplicates(read_table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 50 words or more that stood in the corpus before."""
    cleaned = line_dedup.delete_repeated_lines(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "removed_lines", "text")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs of documents that state a licence, with its family."""
    return licences.find_licences(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of those with a known one."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    predicted = language_id.predict_languages(docs, language_id.fit_languages(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), predicted.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies and its number of links."""
    return ngram_join.join_similar(read_table(spark, folder, "documents"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return quality.judge_documents(read_table(spark, folder, "documents"))


def without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes and digests of every document without the 100-byte strings that occurred earlier."""
    cleaned = byte_dedup.delete_repeated_bytes(read_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns of every conversation."""
    return conversation_repair.summarise_repairs(conversation_repair.repair_conversations(turns))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its likeness to the benchmark texts, and the quarter drawn by it."""
    drawn = importance.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
