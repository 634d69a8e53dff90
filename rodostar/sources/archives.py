"""Landed yearly ZIP archives to raw person rows.

Each archive is one row (path, modification time, size, bytes).  Archives are
spread over tasks and decoded with ``mapInArrow``: the first member whose name
ends in ``.csv`` (any case) is parsed as Latin-1 ``;``-separated text and its
fields are matched to the raw columns by header name.  Members are unpacked and
parsed as a stream and rows leave the task in bounded batches, so memory does not
grow with the member.  Each archive also yields one status row, so unreadable
archives are reported without stopping the job.
"""

from __future__ import annotations

import csv
import io
import lzma
import math
import struct
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rodostar import domain
from rodostar.session import ship_package

STATUS_READ = "lido"
STATUS_CORRUPT = "corrompido"
STATUS_NO_CSV = "sem_csv"

KIND_LINE = "linha"
KIND_ARCHIVE = "arquivo"

BATCH_ROWS = 10_000
PIECE_BYTES = 1 << 20
TASK_BYTES = 64 << 20

# What a damaged, encrypted or oddly compressed archive raises.
UNREADABLE = (
    zipfile.BadZipFile,
    zipfile.LargeZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    csv.Error,
    EOFError,
    OSError,
    ValueError,
    KeyError,
    RuntimeError,
)

DECODED_SCHEMA = StructType(
    [
        StructField("_tipo", StringType(), False),
        StructField("arquivo", StringType(), False),
        StructField("num_linha", LongType(), True),
        *[StructField(c, StringType(), True) for c in domain.RAW_TEXT_COLUMNS],
        StructField("situacao", StringType(), True),
        StructField("linhas", LongType(), True),
    ]
)
_ARROW_SCHEMA = pa.schema([(f.name, pa.int64() if f.dataType == LongType() else pa.string()) for f in DECODED_SCHEMA.fields])


def first_csv_member(zf: zipfile.ZipFile) -> str | None:
    """Name of the first member, in archive order, ending in ``.csv`` in any case."""
    for info in zf.infolist():
        if not info.is_dir() and info.filename.lower().endswith(".csv"):
            return info.filename
    return None


def _check_member(content: bytes) -> tuple[str, str | None]:
    """(status, member name); the member is unpacked piece by piece up to its checksum, so damage shows before any row leaves."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            name = first_csv_member(zf)
            if name is None:
                return STATUS_NO_CSV, None
            with zf.open(name) as member:
                while member.read(PIECE_BYTES):
                    pass
        return STATUS_READ, name
    except UNREADABLE:
        return STATUS_CORRUPT, None


def parse_member(member: BinaryIO, rows: int = BATCH_ROWS) -> Iterator[tuple[list[int], dict[str, list[str]]]]:
    """Up to ``rows`` data records at a time of an unpacked CSV stream: line numbers, and fields by header name.

    A record's number is the physical line where it starts; the header is line 1
    and blank lines are not records.  Of two columns with one name the first
    counts, and fields that a record lacks are empty.
    """
    csv.field_size_limit(2**63 - 1)  # a field may be as long as the member
    text = io.TextIOWrapper(member, "latin-1", newline="")
    reader = csv.reader(text, delimiter=";", quotechar='"', doublequote=True)
    header = [name.strip() for name in next(reader, [])]
    lines, records, end = [], [], reader.line_num

    def columns() -> dict[str, list[str]]:
        by_position = zip(*(record[: len(header)] + [""] * (len(header) - len(record)) for record in records))
        found = dict(zip(reversed(header), reversed([*by_position])))
        return {name: found[name] for name in domain.RAW_TEXT_COLUMNS if name in found}

    for record in reader:
        start, end = end + 1, reader.line_num
        if record and record != [""]:
            lines.append(start)
            records.append(record)
        if len(records) >= rows:
            yield lines, columns()
            lines, records = [], []
    if records:
        yield lines, columns()


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch(size: int, **given) -> pa.RecordBatch:
        nulls = {kind: pa.nulls(size, kind) for kind in (pa.string(), pa.int64())}
        return pa.record_batch([given.get(field.name, nulls[field.type]) for field in _ARROW_SCHEMA], schema=_ARROW_SCHEMA)

    for archives in batches:
        for path, content in zip(archives["caminho"].to_pylist(), archives["conteudo"]):
            content = content.as_py()
            status, name = _check_member(content)
            count = 0
            if name is not None:
                with zipfile.ZipFile(io.BytesIO(content)) as zf, zf.open(name) as member:
                    for lines, fields in parse_member(member):
                        texts = {c: pa.array(v, pa.string()) for c, v in fields.items()}
                        texts = {c: pc.if_else(pc.equal(v, ""), None, v) for c, v in texts.items()}
                        size = len(lines)
                        count += size
                        yield batch(size, _tipo=pa.array([KIND_LINE] * size), arquivo=pa.array([path] * size), num_linha=pa.array(lines), **texts)
            found = pa.array([count if name is not None else None], pa.int64())
            yield batch(1, _tipo=pa.array([KIND_ARCHIVE]), arquivo=pa.array([path]), situacao=pa.array([status]), linhas=found)


def decode_archives(archives: DataFrame, partitions: int | None = None) -> DataFrame:
    """Data rows and per-archive status rows of every archive, told apart by ``_tipo``.

    Archives are hash-spread over ``partitions`` tasks, by default one per
    ``TASK_BYTES`` of archives and at least the session's parallelism, so that
    large archives decode side by side and tasks stay small as archives grow.
    """
    spark = archives.sparkSession
    ship_package(spark)
    if partitions is None:
        size = archives.agg(F.sum("tamanho" if "tamanho" in archives.columns else F.octet_length("conteudo"))).first()[0] or 0
        partitions = max(spark.sparkContext.defaultParallelism, math.ceil(size / TASK_BYTES))
    spread = archives.select("caminho", "conteudo").repartition(partitions, "caminho")
    return spread.mapInArrow(_decode_batches, DECODED_SCHEMA)


def archive_rows(decoded: DataFrame) -> DataFrame:
    """The raw person rows of decoded archives: arquivo, num_linha and the 39 text columns."""
    return decoded.where(F.col("_tipo") == KIND_LINE).select("arquivo", "num_linha", *domain.RAW_TEXT_COLUMNS)


def archive_status(decoded: DataFrame) -> DataFrame:
    """One row per archive: arquivo, situacao (lido, corrompido, sem_csv) and its data lines."""
    return decoded.where(F.col("_tipo") == KIND_ARCHIVE).select("arquivo", "situacao", "linhas")


def ingest_archives(archives: DataFrame) -> DataFrame:
    """Raw person rows of every readable archive, columns matched by header name."""
    return archive_rows(decode_archives(archives))


def read_landed_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Archives from a landing folder, in the same shape as the archive table."""
    files = spark.read.format("binaryFile").load(pattern)
    return files.select(
        F.col("path").alias("caminho"),
        F.col("modificationTime").alias("modificado_em"),
        F.col("length").alias("tamanho"),
        F.col("content").alias("conteudo"),
    )


def latest_archive(archives: DataFrame) -> DataFrame:
    """The newest archive (ties: greatest path) with the data lines of its first CSV member.

    The choice reads only paths and times; the bytes of the one chosen
    archive are then read through a filter on its path.  Fails when there
    is no archive at all.
    """
    newest = archives.select(F.max(F.struct("modificado_em", "caminho")).alias("m")).first()
    if newest is None or newest["m"] is None:
        raise ValueError("no landed archive to choose from")
    path = newest["m"]["caminho"]
    chosen = archives.where(F.col("caminho") == F.lit(path))
    status = archive_status(decode_archives(chosen, partitions=1))
    meta = chosen.select("caminho", "modificado_em")
    return meta.join(status, meta["caminho"] == status["arquivo"], "left").select(
        "caminho",
        "modificado_em",
        F.when(F.col("situacao") == STATUS_READ, F.col("linhas")).cast("bigint").alias("linhas"),
    )
