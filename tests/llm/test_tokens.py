"""Encoders, packing and token files against the tokenizers library and plain re-implementations."""

from __future__ import annotations

import os
import random
import struct

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rodostar.llm import bpe, packing, token_files
from rodostar.llm.tokenizing import tokenizer_file
from rodostar.session import work_dir

from .texts import ODD_TEXTS, SCHEMA, documents, made_up_words

BYTES = tokenizer_file("byte_bpe_50k.json")
WORDS = tokenizer_file("word_bpe_49k.json")


def library_ids(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def unpack(data):
    return list(struct.unpack(f"<{len(data) // 4}I", data))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    letters = list("aabcdeth '\t\n  .,!?é中Σ1") + ["the", "ing", "'ll", "   ", "　"]
    noise = ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(300)]
    prose = [" ".join(made_up_words(rng, rng.randint(1, 1500))) for _ in range(60)]
    return ODD_TEXTS + noise + prose


def test_byte_pairs_match_the_library(spark, texts):
    tokens = bpe.decode_documents(bpe.encode_documents(documents(spark, texts), BYTES), BYTES)
    rows = {r.doc_id: r for r in tokens.collect()}
    tokenizer = Tokenizer.from_file(BYTES)
    for i, expected in enumerate(library_ids(BYTES, texts)):
        assert unpack(rows[i].ids) == expected
        assert rows[i].text == tokenizer.decode(expected, skip_special_tokens=False) == (texts[i] or "")


@pytest.mark.parametrize("pieces_per_task", [100_000, 7])
def test_packing(spark, texts, pieces_per_task):
    packed = packing.pack_documents(documents(spark, texts), WORDS, 256, 0, pieces_per_task).collect()
    ids = [x + [0] for x in library_ids(WORDS, texts)]
    pieces = sorted((r.doc_id, r.piece, r.start, r.length) for r in packed)
    assert pieces == [
        (d, k, at, min(256, len(x) - at)) for d, x in enumerate(ids) for k, at in enumerate(range(0, len(x), 256))
    ]
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    full = sum(map(len, ids)) / 256
    assert full <= len(sequences) <= 1.05 * full + (1 if pieces_per_task > 7 else 0.25 * len(pieces))


def test_best_fit_takes_the_smallest_gap():
    bins = packing.BestFit(10)
    assert [bins.place(i, s) for i, s in enumerate([7, 6, 4, 3, 10, 1])] == [(0, 0), (1, 0), (1, 6), (0, 7), (4, 0), (5, 0)]


def test_token_files_round_trip(spark, texts):
    folder = work_dir(spark, "tests", fresh=True)
    files = token_files.write_token_files(documents(spark, texts).repartition(3), WORDS, folder, end_id=1)
    ids = [x + [1] for x in library_ids(WORDS, texts)]
    rows = token_files.read_token_files(files, folder).orderBy("doc_id").collect()
    assert [unpack(r.ids) for r in rows] == ids
    assert [r.start for r in rows] == [sum(map(len, ids[:i])) for i in range(len(ids))]
    wanted = spark.createDataFrame([(3,), (3,), (70,), (10**6,)], "doc_id long")
    some = token_files.read_token_files(files, folder, wanted).orderBy("doc_id").collect()
    assert [(r.doc_id, unpack(r.ids)) for r in some] == [(3, ids[3]), (70, ids[70])]


def test_a_damaged_frame_is_noticed(spark, tmp_path):
    import zstandard

    path = os.path.join(tmp_path, "one.tokens")
    with open(path, "wb") as target:
        token_files.write_file(target, [(5, struct.pack("<3I", 7, 8, 9)), (6, struct.pack("<2I", 1, 2))], 2)
    with open(path, "rb") as source:
        assert [(d, s, unpack(i)) for d, s, i in token_files.read_file(source)] == [(5, 0, [7, 8, 9]), (6, 3, [1, 2])]
        source.seek(0)
        assert zstandard.ZstdDecompressor().stream_reader(source, read_across_frames=True).read(10) == struct.pack("<5H", 7, 8, 9, 1, 2)
    data = bytearray(open(path, "rb").read())
    data[data.index(struct.pack("<3H", 7, 8, 9))] ^= 1
    with open(path, "wb") as target:
        target.write(data)
    with open(path, "rb") as source, pytest.raises(Exception):
        list(token_files.read_file(source))


def test_empty_tables_and_missing_ids(spark):
    empty = spark.createDataFrame([], SCHEMA)
    folder = work_dir(spark, "tests", fresh=True)
    assert bpe.encode_documents(empty, BYTES).count() == 0
    assert packing.pack_documents(empty, WORDS).count() == 0
    assert token_files.read_token_files(token_files.write_token_files(empty, WORDS, folder, 1), folder).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b")], "doc_id long, text string").withColumn("ids", F.lit(0))
    read = token_files.read_token_files(token_files.write_token_files(rows, WORDS, folder, 1), folder)
    assert sorted(r.doc_id for r in read.collect()) == [-1, 4, 4]
    assert packing.pack_documents(rows, WORDS).count() == 3


def test_characters_of_newer_unicode_versions_split_as_in_the_library():
    with open(BYTES, encoding="utf-8") as f:
        spec = f.read()
    library, codec = Tokenizer.from_str(spec), bpe.BytePairCodec(spec)
    for character in map(chr, (0x558, 0x560, 0x8B5, 0x1C89, 0xA7CB, 0x10EC2, 0x1E4D0, 0x31350)):
        for text in (character + "'t", f"a{character}'s {character}1", character * 3):
            ids = library.encode(text, add_special_tokens=False).ids
            assert codec.encode(text) == struct.pack(f"<{len(ids)}I", *ids)
