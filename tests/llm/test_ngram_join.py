"""Links between similar texts against all pairs."""

from __future__ import annotations

import random

from rodostar.llm import ngram_join
from rodostar.llm.graph import connected_components

from .texts import ODD_TEXTS, SCHEMA, documents, made_up_words


def ngrams(text, n=5):
    words = (text or "").encode().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def all_pairs(texts, threshold=0.8):
    sets = [ngrams(t) for t in texts]
    links = [set() for _ in texts]
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= threshold * len(a | sets[j]):
                links[i].add(j)
                links[j].add(i)
    group = list(range(len(texts)))
    for _ in texts:
        group = [min([group[i], *(group[j] for j in links[i])]) for i in range(len(texts))]
    return group, [len(x) for x in links]


def near_copies():
    """A chain of edits, a crowd around one text, plain copies, and unrelated texts (all made up)."""
    rng = random.Random(8)
    texts = list(ODD_TEXTS)
    base = made_up_words(rng, 200)
    for k in range(90):
        copy = list(base)
        for _ in range(rng.randint(0, 5)):
            copy[rng.randrange(200)] = f"edit{k}"
        texts.append(" ".join(copy))
        if k % 3 == 0:
            texts.append(texts[-1].replace(" ", "\n"))
    step = made_up_words(rng, 120)
    for k in range(12):
        step[5 * k % 120] = f"step{k}"
        texts.append(" ".join(step))
    return texts + [" ".join(made_up_words(rng, 80)) for _ in range(60)]


def test_links_match_all_pairs(spark, monkeypatch):
    texts = near_copies()
    group, links = all_pairs(texts)
    for block in (256, 16):
        monkeypatch.setattr(ngram_join, "BLOCK_MEMBERS", block)
        rows = ngram_join.join_similar(documents(spark, texts).repartition(4), recall=0.999999).orderBy("doc_id").collect()
        assert [r.doc_id for r in rows] == list(range(len(texts)))
        assert [r.links for r in rows] == links
        assert [r.class_id for r in rows] == group


def test_bands_follow_from_recall():
    assert ngram_join.bands_for(0.8, 0.999, 5) == 18
    assert 1 - (1 - 0.8**5) ** 18 >= 0.999


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 50), (100, 77), (7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == dict.fromkeys(range(41), 0) | {50: 50, 77: 50, 100: 50}


def test_odd_tables(spark):
    assert ngram_join.join_similar(spark.createDataFrame([], SCHEMA)).count() == 0
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, text), (5, text), (5, text), (9, text + " end"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS links", "2 AS class_id")
    found = sorted(((r.doc_id or 0, r.class_id, r.links) for r in ngram_join.join_similar(docs).collect()), key=str)
    assert found == [(0, None, 0), (3, 3, 0), (5, 5, 2), (5, 5, 2), (9, 5, 2)]
