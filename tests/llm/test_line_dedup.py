"""Repeated passages against a search over every run of lines."""

from __future__ import annotations

import random

import pytest

from rodostar.llm import line_dedup, words
from rodostar.llm.quality import document_statistics

from .texts import SCHEMA, documents


def without_repeats(texts, min_words):
    """Delete each run of lines with enough words that starts earlier elsewhere, trying all runs."""
    lines = [[(i, x) for i, x in enumerate((t or "").split("\n")) if x.split()] for t in texts]
    first, gone = {}, [set() for _ in texts]
    for d, own in enumerate(lines):
        for start in range(len(own)):
            for end in range(start + 1, len(own) + 1):
                run = tuple(x for _, x in own[start:end])
                if sum(len(x.split()) for x in run) >= min_words and first.setdefault(run, (d, start)) != (d, start):
                    gone[d].update(i for i, _ in own[start:end])
    return [
        t and "\n".join(x for i, x in enumerate(t.split("\n")) if i not in gone[d]) for d, t in enumerate(texts)
    ], [len(g) for g in gone]


def test_all_later_copies_go(spark):
    rng = random.Random(4)
    pool = ["a", "b c", "d e f", "g h i j k l m n", "", " \t", "o p", "q"]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(0, 12))) for _ in range(60)]
    texts += [None, "", "x y\nz", "a\na\na\na\na\na\na\na\na", texts[5], "one two three four five six seven"]
    for min_words in (1, 7):
        cleaned = line_dedup.delete_repeated_lines(documents(spark, texts).repartition(4), min_words)
        rows = cleaned.orderBy("doc_id").collect()
        expected, removed = without_repeats(texts, min_words)
        assert [r.text for r in rows] == expected
        assert [r.removed_lines for r in rows] == removed


def test_odd_tables(spark):
    assert line_dedup.delete_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(1, passage, 9), (1, passage, 9), (1, "other\n" + passage, 9), (None, passage, 9), (2, passage + "\nend", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line int")
    cleaned = line_dedup.delete_repeated_lines(docs)
    assert cleaned.columns == ["doc_id", "text", "line", "removed_lines"]
    by_id = {}
    for r in cleaned.collect():
        by_id.setdefault(r.doc_id, []).append(r.text)
    assert by_id[2] == ["end"] and by_id[None] == [passage]
    # Different texts under one id are different documents: one of them keeps the passage.
    assert len({text for text in by_id[1] if passage in text}) == 1


def test_helper_columns_leave_those_of_the_documents_alone(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(1, passage, "a", 1, 2), (2, passage + "\nend", "b", 3, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, passages string, found_in int, removed_lines int")
    cleaned = line_dedup.delete_repeated_lines(docs)
    assert cleaned.columns == docs.columns
    assert sorted(map(tuple, cleaned.collect())) == [(1, passage, "a", 1, 0), (2, "end", "b", 3, 1)]


def test_a_filter_on_the_new_texts_runs_python_once(spark):
    """Twice would take twice the time, and twice the workers with all that they keep."""
    cleaned = line_dedup.delete_repeated_lines(documents(spark, ["a b", "a b\nc"]), 1).where("text RLIKE '[a-z]'")
    assert cleaned._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


@pytest.mark.parametrize("operator", [lambda docs: line_dedup._lines(docs, 50), document_statistics])
def test_memory_of_earlier_operators_is_freed(spark, monkeypatch, operator):
    """A worker serves one operator after another and must not carry the first one's memo along."""
    docs = spark.createDataFrame([(1, "pt", "a", "um dois")], "doc_id long, lang string, source string, text string")
    in_task = []
    monkeypatch.setattr(type(docs), "mapInArrow", lambda df, work, schema: in_task.append(work) or df.selectExpr("0L AS n_words", "0L AS n_repeat_words"))
    operator(docs)
    words.held("encoded words", dict)["um"] = 1
    assert list(in_task[0](iter(()))) == []
    assert words.held("encoded words", dict) == {}
