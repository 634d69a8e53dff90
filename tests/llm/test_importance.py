"""Weights and draws against the definition, worked out feature by feature."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from rodostar.llm import importance

from .texts import ODD_TEXTS, SCHEMA, documents, made_up_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lower)
    features = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in features]


def expected(texts, target, percent=25):
    own = {i: buckets(t) for i, t in enumerate(texts)}
    s = Counter(b for _, found in own.values() for b in found)
    t = Counter(b for text in target for b in buckets(text)[1])
    big_s, big_t = sum(s.values()), sum(t.values())
    rows = {}
    for i, (n_words, found) in own.items():
        gains = [math.floor(1000 * math.log((t[b] + 1) * (big_s + 10_000) / ((s[b] + 1) * (big_t + 10_000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((i for i, row in rows.items() if row[0] >= 20), key=lambda i: (-rows[i][3], i))
    for rank, i in enumerate(able[: len(able) * percent // 100], 1):
        rows[i][4] = rank
    return rows


def test_weights_and_draw(spark, monkeypatch):
    rng = random.Random(6)
    words = made_up_words(rng, 300) + ["Ünï", "A1", "x-y", "ÀB"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 80))) for _ in range(400)] + ODD_TEXTS
    target = [" ".join(rng.choices(words[:60], k=40)) for _ in range(30)] + [None]
    for head in (importance.HEAD_WORDS, 5):  # with nearly all features in the tail
        monkeypatch.setattr(importance.frequent_words, "__defaults__", (head,))
        drawn = importance.resample(documents(spark, texts).repartition(4), documents(spark, target))
        assert {row.doc_id: [*row][1:] for row in drawn.collect()} == expected(texts, target)


def test_long_texts_are_read_in_slices(monkeypatch):
    text = " ".join(made_up_words(random.Random(1), 500))
    whole = sorted(buckets(text)[1])
    monkeypatch.setattr(importance, "SLICE", 50)
    found = [*importance.Features([b"ka", b"lo"], 10_000).slices(text)]
    assert len(found) > 10 and sum(n for n, _ in found) == 500
    assert sorted(b for _, part in found for b in part) == whole


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert importance.resample(empty, empty).count() == 0
    rows = [(1, "w " * 30, 1), (1, "w " * 30, 1), (None, "w " * 30, 1), (2, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rank int")
    drawn = importance.resample(docs, empty, percent=50).collect()
    assert sorted((row.doc_id or 0, row.rank or 0) for row in drawn) == [(0, 0), (1, 0), (1, 1), (2, 0)]
