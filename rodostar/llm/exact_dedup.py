"""Exact duplicates of whole texts through an extendible-hash index on shared storage.

Every document belongs to a bucket, named by the leading bits of a 64-bit hash of
its text.  The directory doubles (looks at one more bit) as long as a bucket holds
too many hashes, and only those buckets split.  Inside its bucket, a document is
compared byte by byte with the texts of the same hash.  Different texts that share
a hash form a chain, and each bucket is a range of hashes that one task owns and
writes in order.  A document finds its entry by bucket and hash, then along the chain.

Copies meet in partial aggregations before anything is shuffled, so a text that
makes up a third of all rows costs no more than any other.  Everything is built-in
Spark functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rodostar.llm.words import SPACES
from rodostar.session import materialize

BUCKET_KEYS = 500_000


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; a null text is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), SPACES, " ")


def text_key(text: Column) -> Column:
    return F.xxhash64(text)


def _slot(depth: int) -> Column:
    """The first ``depth`` bits of the hash."""
    return F.shiftrightunsigned("key", 64 - depth)


def split_buckets(keys: DataFrame, bucket_keys: int) -> list[tuple[int, int]]:
    """The directory: buckets as (bits, depth), so that none holds more than ``bucket_keys`` of the distinct ``keys``.

    The driver sees one count per bucket, never keys.
    """
    buckets: list[tuple[int, int]] = []
    depth = max(1, math.ceil(math.log2(max(1, keys.count()) / bucket_keys)))
    overfull: set[int] | None = None  # None: all slots of the first depth
    while overfull is None or overfull:
        counts = keys.groupBy(_slot(depth).alias("slot")).count().collect()
        sizes = {row["slot"]: row["count"] for row in counts}
        slots = range(1 << depth) if overfull is None else sorted(2 * s + half for s in overfull for half in (0, 1))
        overfull = {s for s in slots if sizes.get(s, 0) > bucket_keys and depth < 63}
        buckets += [(s, depth) for s in slots if s not in overfull]
        depth += 1
    return buckets


def _in_buckets(rows: DataFrame, buckets: list[tuple[int, int]]) -> DataFrame:
    """Adds the ``bucket`` that the directory names for each row's ``key``."""
    depth = max(d for _, d in buckets)
    # The directory has a row per slot, a few times the number of buckets.
    directory = rows.sparkSession.createDataFrame(
        [((bits << (depth - d)) + k, number) for number, (bits, d) in enumerate(buckets) for k in range(1 << (depth - d))],
        "slot long, bucket int",
    )
    return rows.join(F.broadcast(directory), _slot(depth) == F.col("slot")).drop("slot")


def build_index(docs: DataFrame, buckets: list[tuple[int, int]]) -> DataFrame:
    """One row per hash, saved by bucket in hash order: ``bucket``, ``key`` and the ``chain`` of its different texts.

    Each link of a chain holds a text's ``text_sha256``, ``keep_id`` (smallest
    ``doc_id``) and ``group_size``.
    """
    text = normalised(F.col("text"))
    placed = _in_buckets(docs.select("doc_id", text.alias("text"), text_key(text).alias("key")), buckets)
    compared = placed.groupBy("bucket", "key", "text").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    entries = compared.select("bucket", "key", F.struct(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size").alias("link"))
    # Saved first, since dealing by range reads its input twice.
    owned = materialize(entries, "distinct_texts").repartitionByRange(len(buckets), "bucket", "key")
    chains = owned.groupBy("bucket", "key").agg(F.sort_array(F.collect_list("link")).alias("chain"))
    return materialize(chains.sortWithinPartitions("bucket", "key"), "text_index")


def find_exact_duplicates(docs: DataFrame, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Every document with the one that stands for its text.

    Returns ``doc_id``, ``keep_id`` (smallest id with an equal text),
    ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text).  Null
    texts count as empty.  Rows that share a ``doc_id`` and text are kept or
    dropped together; rows without a ``doc_id`` are kept only where no equal text
    has one.  Other columns are ignored, and an empty table gives an empty result.
    """
    text = normalised(F.col("text"))
    hashed = materialize(docs.select("doc_id", text_key(text).alias("key"), F.sha2(text, 256).alias("text_sha256")), "hashed_texts")
    buckets = split_buckets(materialize(hashed.select("key").distinct(), "hashes"), bucket_keys)
    own = F.filter("chain", lambda link: link["text_sha256"] == F.col("text_sha256"))[0]
    found = _in_buckets(hashed, buckets).join(build_index(docs, buckets), ["bucket", "key"]).withColumn("link", own)
    return found.select(
        "doc_id",
        "link.keep_id",
        "link.group_size",
        F.col("doc_id").eqNullSafe(F.col("link.keep_id")).alias("kept"),
        "text_sha256",
    )
