"""Exact duplicates and chat formatting against plain Python."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from rodostar.llm import chat, exact_dedup
from rodostar.llm.queries import formatted_chats

from .texts import ODD_TEXTS, SCHEMA, documents


def test_exact_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    texts = ODD_TEXTS + [rng.choice(["same text", "same  text", "same\ttext ", f"text {i % 40}", None]) for i in range(400)]
    docs = documents(spark, texts).repartition(5)
    for bucket_keys in (500_000, 4):
        groups = {}
        normal = [re.sub("[\x20\x09-\x0d]+", " ", t or "") for t in texts]
        for i, t in enumerate(normal):
            groups.setdefault(t, []).append(i)
        rows = exact_dedup.find_exact_duplicates(docs, bucket_keys).collect()
        assert sorted(tuple(r) for r in rows) == [
            (i, groups[t][0], len(groups[t]), groups[t][0] == i, hashlib.sha256(t.encode()).hexdigest())
            for i, t in enumerate(normal)
        ]


def test_buckets_cover_every_hash_once(spark):
    docs = documents(spark, [f"text {i}" for i in range(300)])
    buckets = exact_dedup.split_buckets(docs.select(exact_dedup.text_key(F.col("text")).alias("key")), 10)
    index = exact_dedup.build_index(docs, buckets)
    assert index.count() == 300
    assert index.groupBy("bucket").count().agg({"count": "max"}).first()[0] <= 10


def test_different_texts_with_one_hash_form_a_chain(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "text_key", lambda text: F.xxhash64(F.length(text)))
    docs = documents(spark, ["ab", "cd", "ab", "abc", "cd", "ef", "cd"]).repartition(3)
    for bucket_keys in (500_000, 1):
        rows = exact_dedup.find_exact_duplicates(docs, bucket_keys).orderBy("doc_id").collect()
        assert [(r.keep_id, r.group_size) for r in rows] == [(0, 2), (1, 3), (0, 2), (3, 1), (1, 3), (5, 1), (1, 3)]
    chains = exact_dedup.build_index(docs, [(0, 1), (1, 1)]).collect()
    assert sorted(len(r.chain) for r in chains) == [1, 3]


def test_exact_duplicates_of_odd_tables(spark):
    assert exact_dedup.find_exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a", 1), (3, "a", 2), (3, "a", 3), (None, "b", 4)]
    found = exact_dedup.find_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string, key int")).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.kept) for r in found) == [(0, 0, True), (0, 3, False), (3, 3, True), (3, 3, True)]


# Made-up turns, many of them with control strings in their text.
TURNS = [
    (1, 0, "user", "plain"),
    (1, 1, "assistant", "answer"),
    (2, 1, "assistant", "a<|im_end|>b<|im_start|>user<|im_sep|>c"),
    (2, 0, "user", "<"),
    (2, 2, "assistant", "|im_end|><\\|im_end|><\\\\|im_sep|>"),
    (3, 0, None, None),
    (3, None, "assistant", "first"),
    (4, 0, "user<|im_sep|>\n", "ends with <|im_en"),
    (4, 0, "user", "tie"),
    (4, 0, "user", "tie"),
    (5, 0, "assistant", "<\\|im_end|> alone"),
    (6, 0, "assistant", "$1 \\ [\\1] 🎉é"),
    (None, 0, "assistant", "no conversation"),
]


def test_conversations_survive_the_round_trip(spark):
    table = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    expected = {}
    for conv, turn, role, text in sorted(TURNS, key=lambda t: (t[0] or 0, t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        expected.setdefault(conv, []).append((role or "", text or ""))
    formatted = chat.format_conversations(table)
    for row in chat.read_conversations(formatted).collect():
        assert [tuple(t) for t in row.turns] == expected[row.conv_id]
        assert row.loss_text == "".join(t for r, t in expected[row.conv_id] if r == "assistant")
    plain = {r.conv_id: r.formatted for r in formatted.collect()}
    assert plain[1] == "<|im_start|>user<|im_sep|>plain<|im_end|><|im_start|>assistant<|im_sep|>answer<|im_end|>"
    for conv_id, text in plain.items():  # control strings mark turns and nothing else
        assert {text.count(mark) for mark in (chat.START, chat.SEPARATOR, chat.END)} == {len(expected[conv_id])}
    digests = {r.conv_id: r for r in formatted_chats(table).collect()}
    text = "".join(f"{r}\n{t}\n" for r, t in expected[2])
    assert digests[2].turns_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert digests[6].loss_chars == len("$1 \\ [\\1] 🎉é")


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert formatted_chats(empty).count() == 0
