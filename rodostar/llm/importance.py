"""Draw documents that resemble a target corpus, by importance weights over hashed word features.

Features are words and pairs of neighbouring words; each falls into a bucket by
the CRC-32 of its bytes.  A bucket weighs more the more often the target uses it
compared with the corpus, and a document weighs the mean of its buckets.  A
random term that depends on the document alone turns the highest scores into a
draw without replacement in proportion to the weights.

Frequent words make up most of all text.  A head vocabulary of fixed size is
broadcast with the exact CRC state behind each of them, from which the CRC of a
pair goes on, and with the buckets of all pairs of the most frequent ones, so
whole arrays of features are looked up at once.  Words outside it, the long tail,
are hashed where they occur, and so are their pairs.  Both ways give the same
bucket: the vocabulary only affects speed, never a count or a weight.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rodostar.llm.words import values
from rodostar.session import materialize

BUCKETS = 10_000
# Words of the head, so many bytes long at most, and those of them whose pairs have stored buckets.
HEAD_WORDS, HEAD_BYTES, PAIRED_WORDS = 100_000, 48, 300
# A task counts so many different words at a time, then lets go of the rare ones.
COUNTED = 200_000

# A-Z become a-z; of the other ASCII characters only digits and a-z belong to words.
LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
SLICE = 1 << 20


def word_slices(text: str):
    """Words of a text, some hundred thousand at a time; from the second slice on the first word is the last of the slice before."""
    data, begin, last = text.encode().translate(LETTERS), 0, []
    while begin < len(data):
        end = data.find(b" ", begin + SLICE)
        end = len(data) if end < 0 else end
        words = last + data[begin:end].split()
        if len(words) > len(last):
            yield words, len(last)
        begin, last = end, words[-1:]


def frequent_words(docs: DataFrame, most: int = HEAD_WORDS) -> list[bytes]:
    """About the most frequent words of all texts, the first ones first."""

    def count(batches):
        counts, least = Counter(), 1
        for batch in batches:
            for text in values(batch.column(0)):
                for words, shared in word_slices(text):
                    counts.update(islice(words, shared, None))
                    while len(counts) > COUNTED:
                        counts = Counter({word: n for word, n in counts.items() if n > least})
                        least *= 2
        rows = sorted(((n, word) for word, n in counts.items() if len(word) <= HEAD_BYTES), reverse=True)[:most]
        yield pa.record_batch([pa.array([w for _, w in rows], pa.binary()), pa.array([n for n, _ in rows], pa.int64())], names=["word", "n"])

    counted = docs.select(F.col("text").cast("string")).where("text IS NOT NULL").mapInArrow(count, "word binary, n long")
    totals = counted.groupBy("word").agg(F.sum("n").alias("n"))
    return [bytes(row.word) for row in totals.orderBy(F.desc("n"), "word").limit(most).collect()]


class Features:
    """Buckets of the words and word pairs of texts, through a head vocabulary."""

    def __init__(self, words: list[bytes], buckets: int):
        self.buckets = buckets
        self._numbers = {word: number for number, word in enumerate(words)}
        self._crcs = np.array([crc32(word) for word in words], np.uint32)
        self._states = np.array([crc32(word + b" ") for word in words], np.uint32)
        self._sizes = np.array([len(word) for word in words], np.int64)
        # What a state becomes over so many bytes, by its own four bytes; the bytes read are then added by XOR.
        zeros = [bytes(size) for size in range(max(self._sizes, default=0) + 1)]
        moved = [[[crc32(z, b << shift) ^ crc32(z) for b in range(256)] for shift in (0, 8, 16, 24)] for z in zeros]
        self._moved = np.array(moved, np.uint32)
        paired = np.arange(min(len(words), PAIRED_WORDS))
        self._pairs = self._follow(np.repeat(paired, len(paired)), np.tile(paired, len(paired))).reshape(len(paired), len(paired))

    def _follow(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Buckets of pairs of head words, from the state behind the first."""
        state, size = self._states[first], self._sizes[second]
        crc = self._crcs[second]
        for k in range(4):
            crc = crc ^ self._moved[size, k, (state >> np.uint32(8 * k)) & np.uint32(255)]
        return crc % np.uint32(self.buckets)

    def slices(self, text: str | None):
        """Number of words and all buckets, for each slice of a text."""
        number, known = self._numbers.get, len(self._numbers)
        for words, shared in word_slices(text or ""):
            numbers = np.array([number(word, known) for word in words], np.int64)
            singles, pairs = np.empty(len(words), np.int64), np.empty(len(words) - 1, np.int64)
            head = numbers < known
            singles[head] = self._crcs[numbers[head]] % np.uint32(self.buckets)
            singles[~head] = [crc32(words[k]) % self.buckets for k in np.flatnonzero(~head).tolist()]
            first, second = numbers[:-1], numbers[1:]
            larger = np.maximum(first, second)
            stored, tail = larger < len(self._pairs), larger == known
            others = ~stored & ~tail
            pairs[stored] = self._pairs[first[stored], second[stored]]
            pairs[others] = self._follow(first[others], second[others])
            pairs[tail] = [crc32(words[k] + b" " + words[k + 1]) % self.buckets for k in np.flatnonzero(tail).tolist()]
            yield len(words) - shared, np.concatenate([singles[shared:], pairs])


def bucket_totals(docs: DataFrame, head) -> list[int]:
    """How many features of all texts fall into each bucket; one small array per task is added up."""
    buckets = head.value.buckets

    def count(batches):
        features, totals = head.value, np.zeros(buckets, np.int64)
        for batch in batches:
            for text in values(batch.column(0)):
                for _, found in features.slices(text):
                    totals += np.bincount(found, minlength=buckets)
        yield pa.record_batch([pa.array(np.arange(buckets)), pa.array(totals)], names=["bucket", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long")
    found = {row.bucket: row.n for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect()}
    return [found.get(bucket, 0) for bucket in range(buckets)]


def bucket_gains(target: list[int], corpus: list[int]) -> list[int]:
    """Thousandths of the logarithm by which the target uses each bucket more than the corpus, rounded down."""
    of_target, of_corpus = float(sum(target) + len(target)), float(sum(corpus) + len(corpus))
    return [math.floor(1000 * math.log((t + 1.0) * of_corpus / ((s + 1.0) * of_target))) for t, s in zip(target, corpus)]


def weigh_documents(docs: DataFrame, head, gains: list[int]) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain of a document's features rounded down."""

    def weigh(batches):
        features, gain = head.value, np.array(gains, np.int64)
        for batch in batches:
            rows = []
            for text in values(batch["text"]):
                words = count = total = 0
                for found, buckets in features.slices(text):
                    words, count, total = words + found, count + len(buckets), total + int(gain[buckets].sum())
                rows.append((words, count, total // count if count else 0))
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)] or [pa.array([], pa.int64())] * 3
            yield pa.record_batch([batch["doc_id"], *columns], names=["doc_id", "n_words", "n_features", "weight"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7, buckets: int = BUCKETS) -> DataFrame:
    """Every document with its weight, and the place in the draw of those drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn.
    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` (weight
    plus a random term fixed by ``seed`` and ``doc_id``) and ``rank`` from 1, null
    where not drawn.  Equal scores go to the smaller ``doc_id`` first.

    Null texts have no words.  Rows without a ``doc_id`` count towards the
    statistics but have no score and are never drawn; repeated rows are drawn each
    for itself.  Other columns are ignored.  An empty table gives an empty result,
    and with an empty target all features that the corpus uses weigh little.
    """
    head = docs.sparkSession.sparkContext.broadcast(Features(frequent_words(docs), buckets))
    gains = bucket_gains(bucket_totals(target, head), bucket_totals(docs, head))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    luck = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    weighed = weigh_documents(docs, head, gains).withColumn("score", F.col("weight") + luck)
    able = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    weighed = materialize(weighed.withColumn("able", able), "weights")
    return _rank(weighed, percent).select("doc_id", "n_words", "n_features", "weight", "score", "rank")


def _rank(weighed: DataFrame, percent: int) -> DataFrame:
    """Places of the highest scores.

    Scores are whole numbers within some ten thousand of each other, so counts per
    score are a small table at any size; the order within a score is settled apart.
    """
    scores = weighed.where("able").groupBy("score").count()
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    ahead = scores.select("score", F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("ahead"), F.sum("count").over(Window.partitionBy()).alias("all"))
    drawn = ahead.select("score", "ahead", F.floor(F.col("all") * percent / 100).alias("places")).where("ahead < places")
    within = Window.partitionBy("score", "able").orderBy("doc_id")
    placed = weighed.join(drawn, "score", "left").withColumn("rank", F.when(F.col("able") & F.col("ahead").isNotNull(), 1))
    # Only rows that may be drawn are put in order.
    chosen = placed.where("rank IS NOT NULL").withColumn("rank", F.col("ahead") + F.row_number().over(within))
    chosen = chosen.withColumn("rank", F.when(F.col("rank") <= F.col("places"), F.col("rank")))
    return chosen.unionByName(placed.where("rank IS NULL"))
