"""Pairs of documents whose word n-gram sets overlap, by MinHash banding.

Documents with equal n-gram sets form a class that is compared once.  Each
class gets MinHash values in bands; two classes that agree on a whole band meet
in its bucket.  The number of bands follows from the recall wanted at the
threshold.  Buckets with the same members count once, and a pair is judged only
in the first band that its members share.

Within a bucket, every pair is judged on the full n-gram sets, as a product of
0/1 matrices.  Large buckets are cut into blocks, and each pair of blocks is its
own piece of work.  What leaves a task is a link count per member and one edge to
the smallest member it is linked with, directly or through others, so the output
does not grow with the number of pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rodostar.llm.graph import connected_components
from rodostar.llm.words import Memo, held, portions, values
from rodostar.session import materialize

NGRAM_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
BAND_ROWS = 5
BLOCK_MEMBERS = 256
BLOCK_NGRAMS = 2_000_000

_MIX = np.random.default_rng(20).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def bands_for(threshold: float, recall: float, rows: int) -> int:
    """Bands of ``rows`` MinHash values so that a pair at ``threshold`` shares one with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))


def word_hashes() -> Memo:
    import xxhash

    return held("word hashes", lambda: Memo(xxhash.xxh3_64_intdigest))


def ngram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word n-grams; a shorter text is one n-gram of all its words."""
    words = (text or "").encode().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(word_hashes().__getitem__, words), np.uint64, len(words))
    n = min(n, len(words))
    grams = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        grams = (grams ^ (grams >> np.uint64(31))) * _MIX[0] + hashes[k : k + len(grams)]
    return np.unique((grams ^ (grams >> np.uint64(29))) * _MIX[1])


def min_hashes(grams: np.ndarray, count: int) -> np.ndarray:
    """The smallest value of the set under ``count`` hash functions."""
    factors = np.random.default_rng(7).integers(1, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    lowest = np.full(count, np.iinfo(np.uint64).max)
    for at in range(0, len(grams), 4096):
        lowest = np.minimum(lowest, (factors[:, None] * grams[None, at : at + 4096]).min(axis=1))
    return lowest


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _fingerprint(grams: np.ndarray) -> tuple[int, int]:
    import xxhash

    value = xxhash.xxh3_128_intdigest(grams.tobytes())
    return _signed(value >> 64), _signed(value & (1 << 64) - 1)


def _signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    schema = "doc_id long, ngrams long, set_high long, set_low long, bands array<long>"

    def sign(batches):
        import xxhash

        for batch in portions(batches):
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), values(batch.column(1))):
                grams = ngram_set(text, n)
                lowest = min_hashes(grams, bands * rows).reshape(bands, rows) if len(grams) else ()
                keys = [_signed(xxhash.xxh3_64_intdigest(row.tobytes(), seed=b)) for b, row in enumerate(lowest)]
                out.append((doc_id, len(grams), *_fingerprint(grams), keys))
            columns = list(zip(*out)) or [()] * 5
            types = [pa.int64()] * 4 + [pa.list_(pa.int64())]
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "ngrams", "set_high", "set_low", "bands"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sign, schema)


def _meetings(classes: DataFrame) -> DataFrame:
    """Members of every bucket with company, once per pair of blocks they belong to."""
    members = classes.select("class_id", "ngrams", F.posexplode("bands").alias("band", "bucket"))
    same_members = ["members", "total", "low", "high", "mixed"]
    buckets = (
        members.groupBy("band", "bucket")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.sum("ngrams").alias("total"),
            F.min("class_id").alias("low"),
            F.max("class_id").alias("high"),
            F.bit_xor(F.xxhash64("class_id")).alias("mixed"),
        )
        .where("members > 1")
        .groupBy(*same_members)
        .agg(F.min(F.struct("band", "bucket")).alias("first"))
    )
    blocks = F.ceil(F.greatest(F.col("members") / BLOCK_MEMBERS, F.col("total") / BLOCK_NGRAMS)).cast("int")
    buckets = materialize(buckets.select("first.band", "first.bucket", blocks.alias("blocks")), "buckets")
    block = F.pmod(F.xxhash64("class_id", "bucket"), F.col("blocks")).cast("int")
    return (
        members.join(buckets, ["band", "bucket"])
        .select("class_id", "bucket", "blocks", block.alias("block"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("class_id", "bucket", "block", F.least("block", "other").alias("b1"), F.greatest("block", "other").alias("b2"))
    )


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections of the sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    in_several = count[column] > 1
    owner, column = owner[in_several], (np.cumsum(count > 1) - 1)[column[in_several]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float64)
    width = 4096
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [at, at + width])
        block = np.zeros((len(sets), width), np.float32)
        block[owner[low:high], column[low:high] - at] = 1
        shared += block @ block.T
    return shared


def judge(members: list[dict], bucket: int, n: int, threshold: float) -> list[tuple[int, int, int]]:
    """Links among members that first meet in this bucket: (class_id, linked documents, smallest linked class)."""
    found = {}
    for m in members:  # an id may come with several texts; the fingerprint tells which one is meant
        grams = ngram_set(m["text"], n)
        if _fingerprint(grams) == (m["set_high"], m["set_low"]):
            found[m["class_id"]] = (m, grams)
    if len(found) < 2:
        return []
    rows = [found[k] for k in sorted(found)]
    ids = np.array(sorted(found))
    sizes = np.array([len(grams) for _, grams in rows], np.float64)
    shared = shared_counts([grams for _, grams in rows])
    linked = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-9
    np.fill_diagonal(linked, False)
    if rows[0][0]["b1"] != rows[0][0]["b2"]:
        block = np.array([m["block"] for m, _ in rows])
        linked &= block[:, None] != block[None, :]
    bands = np.array([m["bands"] for m, _ in rows])
    for i in np.flatnonzero(linked.any(axis=1)):
        others = np.flatnonzero(linked[i])
        first = np.argmax(bands[others] == bands[i], axis=1)
        linked[i, others] = bands[i][first] == bucket
    copies = np.array([m["copies"] for m, _ in rows])
    counts = linked @ copies
    smallest = np.arange(len(ids))
    while True:
        nearest = np.minimum(smallest, np.where(linked, smallest[None, :], len(ids)).min(axis=1))
        if (nearest == smallest).all():
            break
        smallest = nearest
    return [(int(ids[i]), int(counts[i]), int(ids[smallest[i]])) for i in np.flatnonzero(counts)]


def _links(meetings: DataFrame, classes: DataFrame, docs: DataFrame, n: int, threshold: float) -> DataFrame:
    unit = ["bucket", "b1", "b2"]
    details = classes.select("class_id", "copies", "set_high", "set_low", "bands")
    texts = docs.select(F.col("doc_id").cast("long").alias("class_id"), F.col("text").cast("string").alias("text"))
    rows = materialize(meetings.join(details, "class_id"), "meetings").join(texts, "class_id")

    def verify(batches):
        members, current = [], None
        for batch in portions(batches):
            out = []
            for row in batch.to_pylist():
                key = tuple(row[c] for c in unit)
                if key != current:
                    out += judge(members, current[0], n, threshold) if members else []
                    members, current = [], key
                members.append(row)
            yield _link_rows(out)
        yield _link_rows(judge(members, current[0], n, threshold) if members else [])

    return rows.repartition(*unit).sortWithinPartitions(*unit).mapInArrow(verify, "class_id long, links long, nearest long")


def _link_rows(rows: list) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 3
    return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["class_id", "links", "nearest"])


def join_similar(
    docs: DataFrame, threshold: float = THRESHOLD, n: int = NGRAM_WORDS, recall: float = RECALL, rows: int = BAND_ROWS
) -> DataFrame:
    """Every document with the group it is linked to and its number of links.

    Two documents are linked when the Jaccard similarity of their sets of
    ``n``-word sequences is at least ``threshold``.  Returns ``doc_id``,
    ``same_id`` (smallest id with an equal set), ``class_id`` (smallest id
    reachable over links) and ``links`` (documents linked to this one, copies
    included).  Words are separated by ASCII white space; a text of fewer than
    ``n`` words is one sequence.

    Null texts and texts without words link to nothing, nor do rows without a
    ``doc_id``, whose ``class_id`` is null.  Repeated rows count as copies.  An id
    is taken to name one text; of several texts under one id, links are sure to be
    found for one only.  Other columns are ignored, and an empty table gives an empty result.
    """
    signed = materialize(_signatures(docs, n, bands_for(threshold, recall, rows), rows), "signatures")
    comparable = signed.where("ngrams > 0 AND doc_id IS NOT NULL")
    classes = materialize(
        comparable.groupBy("set_high", "set_low").agg(
            F.min("doc_id").alias("class_id"),
            F.count(F.lit(1)).alias("copies"),
            F.first("ngrams").alias("ngrams"),
            F.first("bands").alias("bands"),
        ),
        "ngram_sets",
    )
    links = materialize(_links(_meetings(classes), classes, docs, n, threshold), "links")
    groups = connected_components(links.where("class_id <> nearest").select(F.col("class_id").alias("a"), F.col("nearest").alias("b")))
    counted = links.groupBy("class_id").agg(F.sum("links").alias("links"))
    known = materialize(
        classes.join(counted, "class_id", "left")
        .join(groups, F.col("class_id") == F.col("node"), "left")
        .select(
            "set_high",
            "set_low",
            F.col("class_id").alias("same_id"),
            F.coalesce("component", "class_id").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
        ),
        "groups",
    )
    alone = signed.where("ngrams = 0 OR doc_id IS NULL").select(
        "doc_id", F.col("doc_id").alias("same_id"), F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("links")
    )
    return comparable.join(known, ["set_high", "set_low"]).select("doc_id", "same_id", "class_id", "links").union(alone)
