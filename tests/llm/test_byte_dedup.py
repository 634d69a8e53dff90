"""Suffix arrays, and byte ranges that occurred earlier, against a search over every window."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rodostar.llm import byte_dedup
from rodostar.llm.suffix_array import common_prefixes, sort_suffixes

from .texts import ODD_TEXTS, SCHEMA, documents, made_up_words


def removed_bytes(texts, length):
    """Per text, the positions covered by a string of ``length`` bytes that starts earlier, trying all windows."""
    seen, gone = set(), []
    for text in texts:
        data, covered = (text or "").encode(), set()
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                covered.update(range(i, i + length))
            seen.add(data[i : i + length])
        gone.append(covered)
    return gone


@settings(max_examples=200, deadline=None)
@given(st.binary(max_size=60) | st.text("ab", max_size=60).map(str.encode), st.integers(1, 20))
def test_suffix_array(data, depth):
    text = np.frombuffer(data, np.uint8)
    order = sort_suffixes(text, depth)
    assert sorted(order) == list(range(len(data)))
    prefixes = [data[i:].ljust(depth, b"\0")[:depth] for i in order]
    assert prefixes == sorted(prefixes)
    for k, length in enumerate(common_prefixes(text, order, depth)[1:], 1):
        a, b = prefixes[k - 1], prefixes[k]
        assert a[:length] == b[:length] and (length == depth or a[length] != b[length])


def check(spark, texts, length, group_bytes):
    docs = documents(spark, texts).repartition(5)
    rows = byte_dedup.delete_repeated_bytes(docs, length, group_bytes).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for row, text, gone in zip(rows, texts, removed_bytes(texts, length)):
        data = (text or "").encode()
        assert row.n_bytes == len(data)
        assert bytes(row.kept) == bytes(b for i, b in enumerate(data) if i not in gone)
        assert {i for span in row.removed for i in range(span.begin, span.end)} == gone
        assert all(a.end < b.begin for a, b in zip(row.removed, row.removed[1:]))


def test_every_repeated_window_goes(spark):
    rng = random.Random(3)
    words = made_up_words(rng, 30)
    passage = " ".join(rng.choices(words, k=40))
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(60)]
    # Passages with other words around them, near copies, and runs that repeat inside one text.
    texts += [f"{w} {passage} {v}" for w in words[:8] for v in words[8:14]]
    texts += [texts[7].replace(" ", "  ", 1), texts[7], "=" * 700, "=" * 130, "ab" * 90, "é" * 80, *ODD_TEXTS[:-1], "word " * 900]
    check(spark, texts, 100, byte_dedup.GROUP_BYTES)
    check(spark, texts, 100, 3_000)  # groups that are too large are cut again


def test_odd_tables(spark):
    assert byte_dedup.delete_repeated_bytes(spark.createDataFrame([], SCHEMA)).count() == 0
    passage = "".join(chr(200 + i) for i in range(90))
    rows = [(1, passage, 9), (1, passage, 9), (None, passage, 9), (2, "a" + passage, 9), (3, None, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    kept = sorted((r.doc_id or 0, bytes(r.kept).decode(), len(r.removed)) for r in byte_dedup.delete_repeated_bytes(docs).collect())
    assert kept == [(0, passage, 0), (1, passage, 0), (1, passage, 0), (2, "a", 1), (3, "", 0)]
