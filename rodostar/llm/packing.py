"""Pack tokenised documents into as few fixed-length training sequences as possible.

Packing is hierarchical.  Each task first packs its own pieces best-fit, the
longest first.  Sequences with room left then travel up a tree as single
items: tasks merge eight to one per round, and best-fit puts the small ones
into the gaps of the others.

Best-fit leaves each task at most one sequence that is no more than half full,
since two of them would have been put together.  So a merge of eight tasks
places at most eight items, and per gap size no more than eight equal hosts a
round can ever be used.  A task sends up just those; further sequences with the
same gap are final.  This loses nothing and bounds what any task receives.
"""

from __future__ import annotations

import math
import struct
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rodostar.llm.tokenizing import chunk_encoder, encode_text, share_tokenizer
from rodostar.llm.words import portions, values
from rodostar.session import materialize

PIECES_PER_TASK = 100_000
FAN_IN = 8


def cut_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Token pieces of every whole text: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    ``end_id`` closes each document, so null and empty texts have one id.  Only
    documents over ``capacity`` ids are cut; their last piece may be shorter.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer_path)
    end, step = struct.pack("<I", end_id), 4 * capacity

    def cut(batches):
        chunks = chunk_encoder(shared.value)
        for batch in portions(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), values(batch.column(1))):
                ids = encode_text(text, chunks) + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


class BestFit:
    """Bins of one capacity; each item goes to the open bin with the smallest gap that holds it."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._gaps = 0  # bit g is set while a bin with gap g is open

    def place(self, item: int, size: int) -> tuple[int, int]:
        """The bin's name (its first item) and the item's offset in it."""
        fitting = self._gaps >> size
        if fitting:
            gap = size + (fitting & -fitting).bit_length() - 1
            name = self.by_gap[gap].pop()
            if not self.by_gap[gap]:
                self._gaps ^= 1 << gap
        else:
            gap, name = self.capacity, item
        if left := gap - size:
            self.by_gap[left].append(name)
            self._gaps |= 1 << left
        return name, self.capacity - gap


def _pack_round(items: DataFrame, tasks: int, capacity: int, hosts: int, label: str) -> DataFrame:
    """Best-fit within each of ``tasks`` tasks; rows with ``bin`` place an item, rows without send a bin up."""

    def pack(batches):
        bins = BestFit(capacity)
        for batch in batches:
            names, sizes = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            placed = [bins.place(item, size) for item, size in zip(names, sizes)]
            yield _round_rows(names, sizes, [b for b, _ in placed], [o for _, o in placed])
        up = [(name, capacity - gap) for gap, names in enumerate(bins.by_gap) for name in sorted(names)[:hosts]]
        yield _round_rows([n for n, _ in up], [s for _, s in up], [None] * len(up), [None] * len(up))

    ordered = items.repartition(tasks, "item").sortWithinPartitions(F.desc("size"), "item")
    return materialize(ordered.mapInArrow(pack, "item long, size long, bin long, offset long"), label)


def _round_rows(*columns: list) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["item", "size", "bin", "offset"])


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0, pieces_per_task: int = PIECES_PER_TASK
) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset`` in that sequence.

    Repeated rows are packed like any others, rows without a ``doc_id`` keep
    their null, and an empty table gives an empty result.  Other columns are ignored.
    """
    pieces = cut_pieces(docs, tokenizer_path, end_id, capacity).withColumn("item", F.monotonically_increasing_id())
    pieces = materialize(pieces, "pieces")
    tasks = max(1, math.ceil(pieces.count() / pieces_per_task))
    rounds = math.ceil(math.log(tasks, FAN_IN)) if tasks > 1 else 0
    hosts = FAN_IN * rounds
    packed = _pack_round(pieces.select("item", F.col("length").alias("size")), tasks, capacity, hosts, "packing")
    placed = packed.where("bin IS NOT NULL").select("item", "bin", "offset")
    while tasks > 1:
        tasks = math.ceil(tasks / FAN_IN)
        packed = _pack_round(packed.where("bin IS NULL").select("item", "size"), tasks, capacity, hosts, "packing")
        # At most one sequence per task of the round before moves into another.
        moved = packed.where("bin <> item").select(
            F.col("item").alias("bin"), F.col("bin").alias("host"), F.col("offset").alias("shift")
        )
        placed = placed.join(F.broadcast(moved), "bin", "left").select(
            "item",
            F.coalesce("host", "bin").alias("bin"),
            (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
        )
    placed = placed.select("item", F.col("bin").alias("sequence_id"), "offset")
    return pieces.join(placed, "item").drop("item")
