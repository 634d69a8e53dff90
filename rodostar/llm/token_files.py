"""Token-id files: one zstandard frame per document, closed by a seek table.

A file is a sequence of independent zstandard frames in ascending ``doc_id``
order, each holding one document's ids (little-endian, 16 or 32 bits wide).
Two skippable frames end it: an index with every document's id and token
count, and a seek table as the zstandard seekable format defines it, with
every frame's sizes and checksum.  Readers fetch the two tables from the end
of the file and then decompress only the documents they want; other tools
read the file as an ordinary zstandard stream.

Files are written by tasks into a folder that all executors share.  A task
returns one row per file, and only files listed in the saved rows count, so a
retried task leaves no half-written or doubled documents behind.
"""

from __future__ import annotations

import struct
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rodostar.llm.tokenizing import chunk_encoder, encode_text, share_tokenizer
from rodostar.llm.words import values
from rodostar.session import materialize

SKIPPABLE_INDEX = 0x184D2A50
SKIPPABLE_SEEK_TABLE = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUMS = 0x80  # descriptor bit: the table's entries carry checksums
FOOTER = struct.Struct("<IBI")  # frames, descriptor, magic
SEEK_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("tokens", "<i8")])
INDEX_HEADER = struct.Struct("<IIB")  # skippable magic, size, bytes per id

FILES_SCHEMA = "file string, first_id long, last_id long, documents long, tokens long"


def _filesystem(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder)


def write_file(target, documents, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Write (doc_id, ids as little-endian 32-bit) pairs to a binary stream; the file's two tables."""
    import xxhash
    import zstandard

    compressor = zstandard.ZstdCompressor(level=1)
    frames, index = [], []
    for doc_id, ids in documents:
        plain = np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes()
        frame = compressor.compress(plain)
        target.write(frame)
        frames.append((len(frame), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
        index.append((doc_id, len(plain) // width))
    entries, table = np.array(index, INDEX_ENTRY), np.array(frames, SEEK_ENTRY)
    target.write(INDEX_HEADER.pack(SKIPPABLE_INDEX, entries.nbytes + 1, width) + entries.tobytes())
    target.write(struct.pack("<II", SKIPPABLE_SEEK_TABLE, table.nbytes + FOOTER.size) + table.tobytes())
    target.write(FOOTER.pack(len(frames), CHECKSUMS, SEEKABLE_MAGIC))
    return entries, table


def read_file(source, wanted: np.ndarray | None = None):
    """Documents of one file as (doc_id, tokens before it in the file, ids), decompressing only ``wanted`` ids."""
    import xxhash
    import zstandard

    end = source.seek(0, 2)
    source.seek(end - FOOTER.size)
    frames, _, magic = FOOTER.unpack(source.read(FOOTER.size))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the file has no seek table")
    table_at = end - FOOTER.size - frames * SEEK_ENTRY.itemsize
    source.seek(table_at)
    table = np.frombuffer(source.read(frames * SEEK_ENTRY.itemsize), SEEK_ENTRY)
    index_at = table_at - 8 - frames * INDEX_ENTRY.itemsize
    source.seek(index_at - 1)
    width = source.read(1)[0]
    index = np.frombuffer(source.read(frames * INDEX_ENTRY.itemsize), INDEX_ENTRY)
    places = np.cumsum(table["packed"], dtype=np.int64) - table["packed"]
    before = np.cumsum(index["tokens"]) - index["tokens"]
    decompressor = zstandard.ZstdDecompressor()
    for k in range(frames) if wanted is None else np.flatnonzero(np.isin(index["doc_id"], wanted)):
        source.seek(int(places[k]))
        plain = decompressor.decompress(source.read(int(table["packed"][k])), max_output_size=int(table["plain"][k]))
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != table["checksum"][k]:
            raise ValueError(f"checksum of document {index['doc_id'][k]} does not match")
        yield int(index["doc_id"][k]), int(before[k]), np.frombuffer(plain, f"<u{width}").astype("<u4").tobytes()


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, wide: bool = False) -> DataFrame:
    """Encode every whole text and write the ids in ascending ``doc_id`` order; one row per file written.

    ``end_id`` closes each document, so null and empty texts hold just that id.
    Rows without a ``doc_id`` are stored first, under id -1; repeated rows are
    all stored.  ``wide`` stores 32-bit ids, for vocabularies over 65,536 tokens.
    Other columns are ignored, and an empty table writes no file.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer_path)
    end = struct.pack("<I", end_id)

    def write(batches):
        chunks = chunk_encoder(shared.value)
        documents = (
            (doc_id, encode_text(text, chunks) + end)
            for batch in batches
            for doc_id, text in zip(batch.column(0).to_pylist(), values(batch.column(1)))
        )
        first = next(documents, None)
        if first is None:
            return
        filesystem, path = _filesystem(folder)
        filesystem.create_dir(path)
        name = f"{uuid.uuid4().hex}.tokens"

        def all_documents():
            yield first
            yield from documents

        with filesystem.open_output_stream(f"{path}/{name}") as target:
            index, _ = write_file(target, all_documents(), 4 if wide else 2)
        ids = index["doc_id"]
        row = [name, int(ids[0]), int(ids[-1]), len(ids), int(index["tokens"].sum())]
        yield pa.RecordBatch.from_pylist([dict(zip(("file", "first_id", "last_id", "documents", "tokens"), row))])

    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), F.col("text").cast("string"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return materialize(ordered.mapInArrow(write, FILES_SCHEMA), "token_files")


def read_token_files(files: DataFrame, folder: str, requested: DataFrame | None = None) -> DataFrame:
    """Documents stored in ``files``: ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (binary).

    ``requested`` is a table of ``doc_id``; only those documents are decompressed.
    """
    # One row per file is all that this window orders.
    before = F.sum("tokens").over(Window.orderBy("first_id", "last_id", "file").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("file", "first_id", "last_id", F.coalesce(before, F.lit(0)).alias("before"))
    if requested is None:
        chosen = placed.select("file", "before", F.lit(None).cast("array<bigint>").alias("wanted"))
    else:
        ids = requested.select(F.col("doc_id").cast("long")).distinct()
        chosen = (
            ids.join(F.broadcast(placed), F.col("doc_id").between(F.col("first_id"), F.col("last_id")))
            .groupBy("file", "before")
            .agg(F.collect_list("doc_id").alias("wanted"))
        )

    def read(batches):
        filesystem, path = _filesystem(folder)
        for batch in batches:
            for row in batch.to_pylist():
                wanted = None if row["wanted"] is None else np.array(row["wanted"])
                with filesystem.open_input_file(f"{path}/{row['file']}") as source:
                    rows = []
                    for doc_id, before_it, ids in read_file(source, wanted):
                        rows.append((doc_id, row["before"] + before_it, ids))
                        if len(rows) == 2_000:
                            yield _documents(rows)
                            rows = []
                    yield _documents(rows)

    spread = chosen.repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")


def _documents(rows: list) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.record_batch(
        [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.binary())],
        names=["doc_id", "start", "ids"],
    )
