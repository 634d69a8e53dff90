"""Byte-pair encoding by longest matches with backtracking, and decoding through an offset table.

A word's merges are exact when every neighbouring pair of its tokens is
*compatible*: merging the pair's bytes from scratch would leave those same two
tokens.  The encoder takes the longest token at each position (an
Aho-Corasick automaton over the vocabulary), checks it against the token
before, and falls back to the token's next shorter prefix, or a step back,
when the pair is not compatible.  Positions found to be dead ends are never
tried again, so the time is linear in the word.

Decoding keeps the bytes of all tokens in one array with their offsets and
gathers a whole document's bytes at once.
"""

from __future__ import annotations

import json
import re
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rodostar.llm.tokenizing import share_tokenizer
from rodostar.llm.words import Memo, byte_letters, held, values

# How the vocabulary splits text before merging (a public byte-level pattern).
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Unicode white space.  No piece runs from a visible character into white space,
# so a run of white space with the visible characters after it can be encoded alone.
_WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
CHUNKS = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")


class BytePairCodec:
    """Encoder and decoder for one byte-level vocabulary given as ``tokenizers`` JSON.

    Tokens are numbered by the order in which merges make them, single bytes
    first; ``_ids`` maps these numbers to the vocabulary's ids.
    """

    def __init__(self, tokenizer_json: str):
        import ahocorasick
        import regex
        from tokenizers.pre_tokenizers import ByteLevel

        spec = json.loads(tokenizer_json)
        vocabulary = spec["model"]["vocab"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        letters = byte_letters()
        names = letters + [a + b for a, b in merges]
        number = {name: i for i, name in enumerate(names)}
        self._size = [len(name) for name in names]
        self._ids = [vocabulary[name] for name in names]
        self._halves = [(i, i) for i in range(256)] + [(number[a], number[b]) for a, b in merges]
        self._merged = {halves: i for i, halves in enumerate(self._halves) if i >= 256}
        self._longest = ahocorasick.Automaton()
        for name, i in number.items():
            self._longest.add_word(name, i)
        self._longest.make_automaton()
        # The longest shorter token that each token starts with, -1 for single bytes.
        self._shorter = [
            next((number[name[:k]] for k in range(len(name) - 1, 0, -1) if name[:k] in number), -1) for name in names
        ]
        self._compatible = Memo(lambda pair: self._check(*pair))
        self._letters = dict(enumerate(letters))
        self._pieces = regex.compile(PIECES)
        self._split = ByteLevel(add_prefix_space=False)
        self._chunks = Memo(self._encode_chunk)
        self._special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self._special_split = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None

        values = {letter: b for b, letter in enumerate(letters)}
        spelled = {i: bytes(values[c] for c in name) for name, i in vocabulary.items()}
        spelled |= {i: content.encode() for content, i in self._special.items()}
        parts = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self._bytes = np.frombuffer(b"".join(parts), dtype=np.uint8)
        self._offsets = np.cumsum([0, *map(len, parts)])

    def _check(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens survive each other's merges.

        Merges are undone at the border, the latest first.  If the two inner
        parts have a merge of their own that comes before the one just undone,
        it would have happened instead, and the pair cannot stand.
        """
        before = len(self._halves)
        while True:
            merged = self._merged.get((left, right))
            if merged is not None and merged < before:
                return False
            if left < 256 and right < 256:
                return True
            if left > right:
                before, left = left, self._halves[left][1]
            else:
                before, right = right + 1, self._halves[right][0]

    def _encode_piece(self, piece: str) -> list[int]:
        tokens: list[int] = []
        dead: set[int] = set()
        at, token = 0, -1
        while at < len(piece):
            if token < 0:
                token = next(self._longest.iter_long(piece, at))[1]
            while token >= 0:
                end = at + self._size[token]
                if end not in dead and (not tokens or self._compatible[tokens[-1], token]):
                    break
                token = self._shorter[token]
            if token >= 0:
                tokens.append(token)
                at, token = end, -1
            else:
                dead.add(at)
                last = tokens.pop()
                at -= self._size[last]
                token = self._shorter[last]
                if token < 0:
                    token = last  # its end is dead now, so the next turn steps further back
        return tokens

    def _encode_chunk(self, chunk: str) -> bytes:
        if chunk.isascii():
            pieces = ["".join(map(self._letters.__getitem__, piece.encode())) for piece in self._pieces.findall(chunk)]
        else:  # which characters are letters depends on the library's own Unicode version
            pieces = [piece for piece, _ in self._split.pre_tokenize_str(chunk)]
        ids = [self._ids[token] for piece in pieces for token in self._encode_piece(piece)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        parts = self._special_split.split(text) if self._special_split else [text]
        return b"".join(
            struct.pack("<I", self._special[part])
            if k % 2
            else b"".join(map(self._chunks.__getitem__, CHUNKS.findall(part)))
            for k, part in enumerate(parts)
        )

    def decode(self, ids: bytes) -> str:
        """Text of ids as ``encode`` returns them; bytes that are not UTF-8 become U+FFFD."""
        tokens = np.frombuffer(ids, dtype="<u4")
        starts = self._offsets[tokens]
        sizes = self._offsets[tokens + np.uint32(1)] - starts
        places = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return self._bytes[places].tobytes().decode("utf-8", errors="replace")


def codec(tokenizer_json: str) -> BytePairCodec:
    """One codec per worker and vocabulary."""
    return held(("codec", tokenizer_json), lambda: BytePairCodec(tokenizer_json))


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (binary, little-endian unsigned 32-bit) of every whole text.

    A null or empty text has no ids.  Special tokens spelled out in a text
    become their ids.  Every row gives one row, repeated rows included; other
    columns are ignored.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer_path)

    def encode(batches):
        encoder = codec(shared.value)
        for batch in batches:
            ids = [encoder.encode(text) if text else b"" for text in values(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, ids binary"
    )


def decode_documents(tokens: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and the decoded ``text`` of rows that ``encode_documents`` made."""
    shared = share_tokenizer(tokens.sparkSession, tokenizer_path)

    def decode(batches):
        decoder = codec(shared.value)
        for batch in batches:
            texts = [decoder.decode(ids) if ids else "" for ids in batch.column(1).to_pylist()]
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["doc_id", "ids", "text"]
            )

    return tokens.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")
