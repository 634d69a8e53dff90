"""Delete every byte that belongs to a long string found earlier in the corpus.

A suffix array finds repeated strings, but one over the whole corpus would send
each byte a hundred times.  So texts are first cut into pieces by content: every
window of ``length`` bytes goes to the piece named by its anchor, the substring
of ``ANCHORS[0]`` bytes in it with the smallest hash.  Equal windows have equal
anchors, so they meet however the texts around them differ.

Sorted by anchor, a piece falls into one of three cases.  If it equals an earlier
piece, all its windows are repeated.  If nothing else has its anchor, none is.
Only the rest, different pieces with one anchor, need a comparison: their bytes
go into suffix arrays, each of which holds all pieces of its anchors, and
adjacent common prefixes show the windows that occur more than once.

Where too many pieces share one anchor, as at the edge of a passage that a
third of all documents quote, they are cut again by longer anchors.  The longest
anchor is the window itself, so every group ends up small.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rodostar.llm.suffix_array import common_prefixes, sort_suffixes
from rodostar.llm.words import values
from rodostar.session import materialize

LENGTH = 100
# Bytes of pieces that one suffix array may hold.
GROUP_BYTES = 1_000_000
# Windows hashed at a time, and the most that one piece holds.
BLOCK, PIECE = 1 << 16, 512

PLACE = ["anchor", "content", "doc_id", "start"]
FACTOR = 0x9E3779B97F4A7C15


def anchor_lengths(length: int) -> list[int]:
    """From about a quarter of the window up to all of it, each time half of the way that is left."""
    lengths = [max(1, length // 4)]
    while lengths[-1] < length:
        lengths.append(length - (length - lengths[-1]) // 2)
    return lengths


@lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's factor and of its inverse, modulo 2**64."""
    ups, downs = (np.full(count, f % (1 << 64), np.uint64) for f in (FACTOR, pow(FACTOR, -1, 1 << 64)))
    ups[0] = downs[0] = 1
    return np.cumprod(ups), np.cumprod(downs)


def substring_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each substring of ``size`` bytes."""
    ups, downs = _powers(2 * BLOCK)
    total = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((text + np.uint64(1)) * ups[: len(text)], out=total[1:])
    hashes = (total[size:] - total[:-size]) * downs[: len(text) - size + 1]
    for shift in (32, 29):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def sliding_minimum(numbers: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    count = len(numbers) - width + 1
    rows = np.concatenate([numbers, np.full(width + -len(numbers) % width, ~np.uint64(0))]).reshape(-1, width)
    left = np.minimum.accumulate(rows, axis=1).ravel()
    right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:count], left[width - 1 : width - 1 + count])


def blocks(texts, length: int):
    """Lists of (row, offset, bytes) of about ``BLOCK`` bytes; longer texts are divided so that no window is lost."""
    held, size = [], 0
    for row, text in texts:
        for offset in range(0, len(text) - length + 1, BLOCK):
            part = text[offset : offset + BLOCK + length - 1]
            if size + len(part) > BLOCK + length - 1:
                yield held
                held, size = [], 0
            held.append((row, offset, part))
            size += len(part)
    if held:
        yield held


def cut(parts: list[bytes], length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Pieces of texts, as arrays: text number, first window, number of windows, anchor hash, and whether windows may repeat inside.

    The windows of a piece follow each other and share their anchor; each window is in exactly one piece.
    """
    sizes = np.array([len(part) for part in parts])
    offsets, width = np.cumsum(sizes) - sizes, length - anchor + 1
    hashes = substring_hashes(np.frombuffer(b"".join(parts), np.uint8), anchor)
    least = sliding_minimum(hashes, width)
    cuts = np.append(True, least[1:] != least[:-1])
    cuts[offsets] = True
    cuts[(offsets + sizes - length + 1)[:-1]] = True  # from here on windows would reach into the next text
    starts = np.flatnonzero(cuts)
    counts = np.diff(starts, append=len(least))
    long = counts > PIECE
    if long.any():
        more = [np.arange(s + PIECE, s + n, PIECE) for s, n in zip(starts[long], counts[long])]
        starts = np.sort(np.concatenate([starts, *more]))
        counts = np.diff(starts, append=len(least))
    numbers = np.searchsorted(offsets, starts, side="right") - 1
    inside = starts - offsets[numbers] <= sizes[numbers] - length
    starts, counts, numbers = starts[inside], counts[inside], numbers[inside]
    anchors, ends = least[starts], starts + counts - 1
    # A window can only return within its piece if its anchor does.
    around = np.lib.stride_tricks.sliding_window_view(hashes, width)
    first = starts + (around[starts] == anchors[:, None]).argmax(axis=1)
    last = ends + width - 1 - (around[ends][:, ::-1] == anchors[:, None]).argmax(axis=1)
    return numbers, starts - offsets[numbers], counts, anchors.view(np.int64), first != last


def _cut_pieces(texts: DataFrame, length: int, anchor: int, with_bytes: bool) -> DataFrame:
    """Pieces of ``text`` (binary, its first byte at ``start``) in rows of ``doc_id``, sorted by anchor and content."""
    fields = [("anchor", pa.int64()), ("content", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("size", pa.int64())]
    schema = pa.schema(fields + [("text", pa.binary())] * with_bytes)

    def pieces(batches):
        import xxhash

        for batch in batches:
            doc_ids, bases = batch["doc_id"].to_numpy(), batch["start"].to_numpy()
            for block in blocks(enumerate(values(batch["text"])), length):
                rows, offsets, parts = zip(*block)
                numbers, starts, counts, anchors, inside = cut(parts, length, anchor)
                cuts = zip(numbers.tolist(), starts.tolist(), (starts + counts + length - 1).tolist())
                strings = [parts[k][begin:end] for k, begin, end in cuts]
                content = np.array([xxhash.xxh3_64_intdigest(string) for string in strings], np.uint64).view(np.int64)
                row = np.array(rows)[numbers]
                columns = [anchors, content, doc_ids[row], starts + np.array(offsets)[numbers] + bases[row], 2 * counts + inside]
                yield pa.record_batch([*columns, *[pa.array(strings, pa.binary())] * with_bytes], schema=schema)

    columns = "anchor long, content long, doc_id long, start long, size long" + ", text binary" * with_bytes
    # Ranges may divide the pieces of a common anchor, so no task gets more than its share.
    return texts.mapInArrow(pieces, columns).repartitionByRange(*PLACE).sortWithinPartitions(*PLACE)


def _sort_out(pieces: DataFrame) -> DataFrame:
    """Pieces that equal an earlier one (``later``), and those to compare; the rest hold nothing repeated.

    The rows of an anchor may continue in the next partition.  The first and the
    last anchor of each partition are therefore always compared.
    """

    def judge(batches):
        held, last = None, None  # the last first copy, on which its successor decides, and the row before this batch
        for batch in batches:
            if not len(batch):
                continue
            rows = np.stack([batch[name].to_numpy() for name in PLACE])
            before = np.column_stack([rows[:, 0] if last is None else last, rows[:, :-1]])
            equal = rows == before
            later = equal[0] & equal[1]
            later[0] &= last is not None
            heads = np.flatnonzero(~later)
            related = equal[0][heads]
            if held and len(heads) and (held[1] or related[0]):
                yield held[0]
            if len(heads):
                compared = related | np.append(related[1:], False) | (batch["size"].to_numpy()[heads] % 2 == 1)
                yield _marked(batch.take(pa.array(heads[:-1][compared[:-1]])), False)
                held = _marked(batch.slice(heads[-1], 1), False), compared[-1]
            # Rows that come twice in the table are one document, not copies of each other.
            yield _marked(batch.filter(pa.array(later & ~equal.all(axis=0))), True)
            last = rows[:, -1]
        if held:
            yield held[0]

    return pieces.mapInArrow(judge, ", ".join(f"{n} {t}" for n, t in pieces.dtypes) + ", later boolean")


def _marked(batch: pa.RecordBatch, later: bool) -> pa.RecordBatch:
    return pa.record_batch([*batch.columns, pa.array(np.full(len(batch), later))], names=[*batch.schema.names, "later"])


def repeated_windows(parts: list[tuple[int, int, int, bytes]], length: int) -> list[tuple[int, int, int]]:
    """Spans (document, begin, end) whose windows start earlier too, among pieces (document, first window, windows, bytes)."""
    parts = sorted(set(parts))
    text = np.frombuffer(b"".join(part[3] for part in parts), np.uint8)
    offsets = np.cumsum([0] + [len(part[3]) for part in parts])
    valid = np.zeros(len(text), bool)
    for offset, part in zip(offsets, parts):
        valid[offset : offset + part[2]] = True
    order = sort_suffixes(text, length)
    order = order[valid[order]]
    groups = np.flatnonzero(common_prefixes(text, order, length) < length)
    # Text positions follow the order of documents and starts, so the least of equal windows is the first copy.
    repeated = np.zeros(len(text), bool)
    repeated[order] = True
    repeated[np.minimum.reduceat(order, groups)] = False
    edges = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]])))
    spans = []
    for begin, end in edges.reshape(-1, 2):
        k = np.searchsorted(offsets, begin, side="right") - 1
        doc_id, start = parts[k][:2]
        spans.append((doc_id, int(start + begin - offsets[k]), int(start + end - offsets[k] + length - 1)))
    return spans


def _compare(pieces: DataFrame, length: int, group_bytes: int) -> DataFrame:
    """Spans of windows that start earlier in another piece with the same anchor."""

    def compare(batches):
        held, size, anchor = [], 0, None
        for batch in batches:
            columns = [batch[name].to_pylist() for name in ("anchor", "doc_id", "start", "size")]
            for key, doc_id, start, count, text in zip(*columns, values(batch["text"])):
                if key != anchor and size >= group_bytes:
                    yield _spans(repeated_windows(held, length))
                    held, size = [], 0
                held.append((doc_id, start, count // 2, text))
                size, anchor = size + len(text), key
        if held:
            yield _spans(repeated_windows(held, length))

    grouped = pieces.select("anchor", "doc_id", "start", "size", "text").repartition("anchor").sortWithinPartitions("anchor")
    return grouped.mapInArrow(compare, "doc_id long, begin long, end long")


def _spans(spans: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = list(zip(*spans)) or [()] * 3
    return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "begin", "end"])


def _read_pieces(texts: DataFrame, pieces: DataFrame, length: int) -> DataFrame:
    """``pieces`` with their bytes, cut out of the texts."""
    wanted = pieces.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "size")).alias("pieces"))
    found = texts.join(wanted.hint("merge"), "doc_id").select("doc_id", "text", "pieces")
    piece = F.explode(
        F.transform(
            "pieces",
            lambda p: F.struct(
                p["anchor"].alias("anchor"),
                p["start"].alias("start"),
                p["size"].alias("size"),
                F.substring("text", (p["start"] + 1).cast("int"), (F.shiftright(p["size"], 1) + length - 1).cast("int")).alias("text"),
            ),
        )
    )
    return found.select("doc_id", piece.alias("piece")).select("doc_id", "piece.*")


def repeated_spans(docs: DataFrame, length: int = LENGTH, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Byte ranges (``doc_id``, ``begin``, ``end``; they may overlap) covered by strings of ``length`` bytes that also start earlier."""
    texts = docs.select(F.col("doc_id").cast("long"), F.lit(0).cast("long").alias("start"), F.col("text").cast("string").cast("binary").alias("text"))
    texts = texts.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length))
    later = F.expr(f"start + shiftright(size, 1) + {length - 1}").alias("end")
    spans = []
    for level, anchor in enumerate(anchor_lengths(length)):
        sorted_out = materialize(_sort_out(_cut_pieces(texts, length, anchor, with_bytes=level > 0)), "pieces")
        spans.append(sorted_out.where("later").select("doc_id", F.col("start").alias("begin"), later))
        pieces = sorted_out.where("NOT later").drop("later", "content")
        if not level:
            pieces = materialize(_read_pieces(texts, pieces, length), "pieces_with_text")
        sizes = pieces.groupBy("anchor").agg(F.sum(F.octet_length("text")).alias("bytes"))
        crowded = materialize(sizes.where(F.col("bytes") > group_bytes).select("anchor"), "crowded_anchors")
        if anchor == length or crowded.isEmpty():
            spans.append(materialize(_compare(pieces, length, group_bytes), "repeated_windows"))
            break
        spans.append(materialize(_compare(pieces.join(crowded, "anchor", "left_anti"), length, group_bytes), "repeated_windows"))
        texts = pieces.join(crowded, "anchor", "left_semi").select("doc_id", "start", "text")
    found = spans[0]
    for more in spans[1:]:
        found = found.union(more)
    return found


def without_spans(text: bytes, spans) -> tuple[bytes, list[tuple[int, int]]]:
    """What is left of a text, and the maximal ranges taken out."""
    merged: list[list[int]] = []
    for begin, end in sorted(spans):
        end = min(end, len(text))
        if merged and begin <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        elif begin < end:
            merged.append([begin, end])
    edges = [0, *(edge for span in merged for edge in span), len(text)]
    return b"".join(text[b:e] for b, e in zip(edges[::2], edges[1::2])), [(b, e) for b, e in merged]


def delete_repeated_bytes(docs: DataFrame, length: int = LENGTH, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Every document without the bytes covered by strings of ``length`` bytes that occurred earlier.

    Returns ``doc_id``, ``n_bytes`` of the UTF-8 text, ``removed`` (maximal ranges
    of bytes, ``begin`` to before ``end``) and ``kept`` (the other bytes, joined;
    a character may be cut).  Earlier means a smaller ``doc_id`` or, within a
    document, an earlier start; overlapping copies count.  Strings are compared
    in the input, not in what is left of it, and never cross documents.

    A null text is empty.  Rows without a ``doc_id`` stay whole and do not count
    as earlier.  Repeated rows are one document; where different texts share a
    ``doc_id``, ranges found in one are taken out of all.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    spans = repeated_spans(docs, length, group_bytes)
    by_document = spans.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    ranges = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))

    def remove(batches):
        for batch in batches:
            sizes, kept, removed = [], [], []
            for text, found in zip(values(batch["text"]), values(batch["spans"])):
                rest, gone = without_spans(text, [(s["begin"], s["end"]) for s in found or ()])
                sizes.append(len(text))
                kept.append(rest)
                removed.append([{"begin": b, "end": e} for b, e in gone])
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, ranges), pa.array(kept, pa.binary())]
            yield pa.record_batch(columns, names=["doc_id", "n_bytes", "removed", "kept"])

    return texts.join(by_document.hint("merge"), "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        remove, "doc_id long, n_bytes long, removed array<struct<begin: long, end: long>>, kept binary"
    )
