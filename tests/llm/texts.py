"""Made-up documents for the tests, odd rows among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

ODD_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "one two  three",
    "tab\tand  two spaces\r\nnew line ",
    "Café café ≠ ≠ ß İstanbul Σίσυφος",
    "<|endoftext|> spelled <|endoftext|>out <|startoftext|>",
    "it's WE'LL they're, 'so' 100,000.00% 中文字 🎉🎉",
    "control \x1c\x1d characters \x85 here",
    "word " * 40_000,
]


def made_up_words(rng: random.Random, n: int) -> list[str]:
    parts = ["ka", "lo", "mi", "ren", "tu", "sa", "vi", "do", "pe", "nor"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n)]


def documents(spark, texts, **columns):
    """Documents with ids from 0 and the given texts; keyword arguments are column values by position."""
    rows = [
        (i, text, columns.get("lang", {}).get(i, "en"), columns.get("source", {}).get(i, "web"), None if text is None else len(text))
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)
