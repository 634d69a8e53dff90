"""Whole texts to token ids with a ``tokenizers`` vocabulary that lower-cases and drops white space.

Such a vocabulary never looks across white space, so a text's ids are the ids
of its white-space-separated chunks in order.  Each worker therefore asks the
library once per distinct chunk and joins the answers, several times faster
than encoding every text from the start.
"""

from __future__ import annotations

import os
import struct

from pyspark.sql import SparkSession

from rodostar.llm.words import Memo, byte_letters, held

# Encoded chunks that a worker keeps, about 150 bytes each: large corpora have millions of words.
CHUNKS = 1_200_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str):
    """The vocabulary file's text, broadcast so that executors need no copy of the file (a few MB)."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def chunk_encoder(tokenizer_json: str) -> Memo:
    """Memo from a chunk without ASCII white space (UTF-8) to its ids (little-endian unsigned 32-bit)."""
    return held(("chunks", tokenizer_json), lambda: _new_encoder(tokenizer_json))


def _new_encoder(tokenizer_json: str) -> Memo:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(chunk: bytes) -> bytes:
        if chunk[-1:] in (b".", b",") and len(chunk) > 1 and chunk[-2:-1] not in b".,":
            word, mark = chunk[:-1], marks[chunk[-1:]]
        else:
            word, mark = chunk, b""
        text = word.decode()
        lower = text.lower()
        # Latin letters alone are one word, and normalising only changes their case.
        if lower.isalpha() and max(text) < "\u0250":
            if mark or lower != text:
                return memo[lower.encode()] + mark
            spelled = lower if lower.isascii() else "".join(map(letters.__getitem__, word))
            return packed([token.id for token in model.tokenize(spelled)])
        return packed(tokenizer.encode(chunk.decode(), add_special_tokens=False).ids)

    model = tokenizer.model
    letters = dict(enumerate(byte_letters()))
    marks = {mark: packed(tokenizer.encode(mark.decode(), add_special_tokens=False).ids) for mark in (b".", b",")}
    memo = Memo(encode, CHUNKS)
    return memo


def encode_text(text: str | None, chunks: Memo) -> bytes:
    """Ids of a whole text as little-endian unsigned 32-bit integers; a null text has none."""
    return b"".join(map(chunks.__getitem__, text.encode().split())) if text else b""
