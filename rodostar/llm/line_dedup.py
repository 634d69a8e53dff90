"""Delete passages of whole lines that stood earlier in the corpus.

The lines with words of all documents, one after another, are the text of a
suffix array.  Prefix doubling ranks suffixes by their first 1, 2, 4, ... lines:
each round sorts pairs of ranks from the round before.  Suffixes whose prefix
occurs once are settled and leave the next round, which is most of them.

A passage counts from ``min_words`` words.  For every line, the shortest such
passage that starts there and the shortest that ends there are looked up; two
overlapping ranks of a power-of-two length name a passage of any length.
Suffixes that share such a prefix form a longest-common-prefix interval; all of
its members but the first in corpus order are later copies.  Every longer
repeated run is exactly covered by these shortest passages, so doubling ends at
``min_words`` lines however long the runs are.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rodostar.llm.words import portions, release_held, values
from rodostar.session import materialize

MIN_WORDS = 50
DOCUMENT = ["doc_id", "text_id"]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def text_id(text: str) -> int:
    """Tells apart different texts under one ``doc_id``."""
    import xxhash

    return _signed(xxhash.xxh3_64_intdigest(text.encode()))


def lines_with_words(text: str) -> tuple[list[int], list[int]]:
    """Numbers of the lines that hold a word, and how many words each holds."""
    counts = [len(line.split()) for line in text.encode().split(b"\n")]
    numbers = [i for i, n in enumerate(counts) if n]
    return numbers, [counts[i] for i in numbers]


def shortest_passages(words: list[int], min_words: int) -> list[set[int]]:
    """Per line, the lengths in lines of passages starting there that have ``min_words`` words and none to spare.

    None to spare means that they lose the minimum without their first, or without their last line.
    """
    starts: list[set[int]] = [set() for _ in words]
    total = np.cumsum([0, *words])
    ends = np.searchsorted(total, total[:-1] + min_words)  # the first end that reaches the minimum
    for start, end in enumerate(ends.tolist()):
        if end < len(total):
            starts[start].add(end - start)
    begins = np.searchsorted(total, total[1:] - min_words, side="right") - 1  # the last start that does
    for end, start in enumerate(begins.tolist(), 1):
        if start >= 0:
            starts[start].add(end - start)
    return starts


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    schema = "doc_id long, text_id long, line int, high long, low long, passages array<int>"

    def split(batches):
        import xxhash

        release_held()
        for batch in portions(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), values(batch.column(1))):
                numbers, words = lines_with_words(text)
                lines, own = text.split("\n"), text_id(text)
                for k, (number, passages) in enumerate(zip(numbers, shortest_passages(words, min_words))):
                    value = xxhash.xxh3_128_intdigest(lines[number].encode())
                    rows.append((doc_id, own, k, _signed(value >> 64), _signed(value & (1 << 64) - 1), [*passages]))
            columns = list(zip(*rows)) or [()] * 6
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "text_id", "line", "high", "low", "passages"]
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.where("doc_id IS NOT NULL AND text IS NOT NULL").mapInArrow(split, schema)


def _rank(prefixes: DataFrame, keys: list[str]) -> DataFrame:
    """Suffixes whose prefix occurs more than once, with the prefix's rank in the order of ``keys``."""
    repeated = prefixes.groupBy(*keys).count().where("count > 1").orderBy(*keys)
    # Ids follow the sorted order; saving them keeps them the same in every later use.
    ranks = materialize(repeated.select(*keys, F.monotonically_increasing_id().alias("place")), "ranks")
    return materialize(prefixes.join(ranks, keys).select(*DOCUMENT, "line", F.col("place").alias("rank")), "suffixes")


def _ahead(suffixes: DataFrame, lines, name: str) -> DataFrame:
    """Ranks keyed by the line that stands ``lines`` before."""
    return suffixes.select(*DOCUMENT, (F.col("line") - lines).alias("line"), F.col("rank").alias(name))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Later copies of passages: ``doc_id``, ``text_id``, ``line`` (among lines with words) and ``length``."""
    lines = materialize(_lines(docs, min_words), "lines")
    passages = lines.select(*DOCUMENT, "line", F.explode("passages").alias("length"))
    suffixes = _rank(lines, ["high", "low"])
    found = None
    for level in range(int(math.log2(min_words)) + 1):
        span = 1 << level
        if level:
            suffixes = _rank(suffixes.join(_ahead(suffixes, span // 2, "next"), [*DOCUMENT, "line"]), ["rank", "next"])
        if suffixes.isEmpty():
            break
        whole = passages.where(F.col("length").between(span, 2 * span - 1))
        ends = suffixes.select(*DOCUMENT, F.col("line").alias("last"), F.col("rank").alias("end_rank"))
        named = (
            whole.join(suffixes, [*DOCUMENT, "line"])
            .withColumn("last", F.col("line") + F.col("length") - span)
            .join(ends, [*DOCUMENT, "last"])
            .select(*DOCUMENT, "line", "length", "rank", "end_rank")
        )
        found = named if found is None else found.union(named)
    if found is None:
        return passages.limit(0)
    found = materialize(found, "passages")
    interval = ["length", "rank", "end_rank"]
    place = F.struct(*DOCUMENT, "line")
    intervals = materialize(
        found.groupBy(*interval).agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
        "intervals",
    )
    return found.join(intervals, interval).where(place != F.col("first")).select(*DOCUMENT, "line", "length")


def drop_lines(text: str, passages) -> tuple[str, int]:
    """The text without the lines of the passages found in it, and how many lines that were."""
    numbers, _ = lines_with_words(text)
    own, gone = text_id(text), set()
    for p in passages:
        if p["text_id"] == own:
            gone.update(numbers[p["line"] : p["line"] + p["length"]])
    return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone), len(gone)


def _unused(docs: DataFrame, name: str) -> str:
    """A column name like ``name`` that the documents do not have."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def delete_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with every passage of at least ``min_words`` words that occurred earlier taken out of ``text``.

    Passages are runs of whole lines, compared exactly; lines without words are
    skipped in the comparison and stay.  Earlier means a smaller ``doc_id`` or,
    within a document, a smaller line number, so the first copy always stays.  A
    column ``removed_lines`` (replacing one of that name) counts the lines taken out.

    Null texts stay null, and rows without a ``doc_id`` stay as they are.  Repeated
    rows are the same document and do not count as copies of each other.  Other
    columns stay, whatever their names, and an empty table gives an empty result.
    """
    later = repeated_passages(docs, min_words)
    found_in, passages = _unused(docs, "found_in"), _unused(docs, "passages")
    by_document = materialize(
        later.groupBy("doc_id").agg(F.collect_set(F.struct("text_id", "line", "length")).alias("passages")), "repeated_lines"
    ).toDF(found_in, passages)

    @F.arrow_udf("text string, removed int")
    def without(texts: pa.Array, found: pa.Array) -> pa.Array:
        release_held()
        kept, removed = [], []
        for start in range(0, len(texts), 500):  # so that the texts of a whole batch are never held as Python strings
            pairs = zip(values(texts.slice(start, 500)), values(found.slice(start, 500)))
            rows = [(t, 0) if p is None or t is None else drop_lines(t, p) for t, p in pairs]
            kept.append(pa.array([t for t, _ in rows], pa.string()))
            removed += [n for _, n in rows]
        text = pa.concat_arrays(kept) if kept else pa.array([], pa.string())
        return pa.StructArray.from_arrays([text, pa.array(removed, pa.int32())], ["text", "removed"])

    # Spark repeats deterministic functions in filters on their results, each time with Python workers of their own.
    without = without.asNondeterministic()
    text, changes = F.col("text").cast("string"), F.col(passages).isNotNull()
    # The table of passages grows with the corpus, so the join is a merge join at every size.
    # Only texts that lose lines travel to Python.
    return (
        docs.join(by_document.hint("merge"), F.col("doc_id") == F.col(found_in), "left")
        .withColumn(found_in, without(F.when(changes, text), F.col(passages)))
        .withColumns(
            {
                "text": F.when(changes, F.col(f"{found_in}.text")).otherwise(text),
                "removed_lines": F.coalesce(F.col(f"{found_in}.removed"), F.lit(0)),
            }
        )
        .drop(found_in, passages)
    )
