"""Quality rules for documents: fixed minimums, then outliers among documents of the same language and source.

Each document becomes four measures: the logarithm of its mean word length, and
its shares of symbols, of repeated lines and of repeated eight-word passages.
Per language and source, the minimum covariance determinant gives the centre and
spread of the ordinary documents: from medians on, every round keeps the three
quarters of the documents nearest to the centre and takes mean and covariance
anew, which never enlarges the determinant.  A document too far from the centre
for that spread is rejected.  Every group's estimate is blended with that of its
language, and the language's with that of all documents.  The fewer documents an
estimate rests on, the more the wider one counts.

A round is one aggregation over all documents.  Documents are added up in narrow
rings of distance, so the nearest three quarters are the innermost rings and no
task sees a whole group, whatever its size.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rodostar.llm.words import portions, release_held, values
from rodostar.session import materialize

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8

MEASURES = ["word_length", "symbol_share", "line_share", "repeat_share"]
# The least standard deviation taken for each measure.  Most documents have no
# symbols or repeats at all, and one of either does not make a document odd.  Good
# documents repeat up to a third of their lines, and more than a quarter of their
# words in passages; half of the lines is too much.
LEAST_SPREAD = [0.08, 0.01, 0.07, 0.08]
CORE_SHARE = 0.75
ROUNDS = 3
REJECTED_SHARE = 1e-7  # of documents that follow the normal distribution
EVEN_GROUP = 40  # documents with which a group's own estimate counts as much as the wider one

GROUP = ["lang", "source"]


def chi_square_share(x: float, degrees: int) -> float:
    """Share of the chi-square distribution below ``x``, for an even number of degrees."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))


def chi_square_point(share: float, degrees: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_share(middle, degrees) < share else (low, middle)
    return high


CUT_OFF = chi_square_point(1 - REJECTED_SHARE, len(MEASURES))
# Mean and covariance of the core are narrower than those of all; this factor makes up for it.
CORE_FACTOR = CORE_SHARE / chi_square_share(chi_square_point(CORE_SHARE, len(MEASURES)), len(MEASURES) + 2)


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words that lie in a run of ``window`` words found twice or more, the first one included."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    names = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    if len(numbers) == len(words):
        return 0
    span = 1
    while span < window:  # names of runs of 1, 2, 4 and 8 words
        step = min(span, window - span)
        pairs = names[:-step] * len(words) + names[step:]
        _, names, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        span += step
    covered = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(counts[names] > 1)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + window, -1)
    return int((np.cumsum(covered) > 0).sum())


def measure(text: str | None) -> tuple[int, int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, repeated words, and lines with a word."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    characters = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    return len(words), characters, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words), len(lines)


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source``, the counts of ``measure`` and ``base_failed`` for every document."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
    names = ["doc_id", *GROUP, *counts]

    def count(batches):
        release_held()
        for batch in portions(batches):
            rows = [measure(text) for text in values(batch.column(3))]
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 6
            yield pa.record_batch([batch.column(0), batch.column(1), batch.column(2), *columns], names=names)

    texts = docs.select(F.col("doc_id").cast("long"), *(F.col(c).cast("string") for c in (*GROUP, "text")))
    schema = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in counts)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return texts.mapInArrow(count, schema).withColumn("base_failed", failed)


def _measures(statistics: DataFrame) -> DataFrame:
    """Adds the four measures, which are null for documents without words."""
    share = F.try_divide
    return statistics.withColumns(
        {
            "word_length": F.log(share(F.col("word_chars"), F.col("n_words"))),
            "symbol_share": share(F.col("n_symbols"), F.col("word_chars")),
            "line_share": share(F.col("n_dup_lines"), F.col("n_lines")),
            "repeat_share": share(F.col("n_repeat_words"), F.col("n_words")),
        }
    )


def _with_spreads(rows: DataFrame, spreads: DataFrame, keys: list[str]) -> DataFrame:
    """Adds the columns of ``spreads`` with the same ``keys``, null ones included, as ``its_...``."""
    same = F.lit(True)
    for c in keys:
        same &= F.col(c).eqNullSafe(F.col(f"its_{c}"))
    return rows.join(spreads.withColumnsRenamed({c: f"its_{c}" for c in spreads.columns}), same, "left")


def _with_distance(measures: DataFrame, spreads: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``distance``, the squared Mahalanobis distance from the centre of the row's group."""
    off = [F.col(m) - F.col("its_centre")[i] for i, m in enumerate(MEASURES)]
    p = len(MEASURES)
    distance = sum(off[i] * off[j] * F.col("its_inverse")[i * p + j] for i in range(p) for j in range(p))
    return _with_spreads(measures, spreads, keys).select(*measures.columns, distance.alias("distance"))


def _first_spreads(measures: DataFrame, keys: list[str]) -> DataFrame:
    """Medians, and a spread from the quartiles of each measure alone."""
    quartiles = measures.groupBy(*keys).agg(
        *(F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(m) for m in MEASURES)
    )
    zero, inverse = F.lit(0.0), []
    for i, m in enumerate(MEASURES):
        spread = F.greatest((F.col(m)[2] - F.col(m)[0]) / 1.349, F.lit(LEAST_SPREAD[i]))
        inverse += [1 / (spread * spread) if i == j else zero for j in range(len(MEASURES))]
    return quartiles.select(*keys, F.array(*(F.col(m)[1] for m in MEASURES)).alias("centre"), F.array(*inverse).alias("inverse"))


def core_spread(rings: pd.DataFrame) -> pd.DataFrame:
    """Centre and inverse covariance of a group's innermost rings that hold three quarters of it."""
    rings = rings.sort_values("ring")
    before = rings["n"].cumsum() - rings["n"]
    core = rings[before < CORE_SHARE * rings["n"].sum()]
    n, p = core["n"].sum(), len(MEASURES)
    centre = np.array([core[f"s{i}"].sum() for i in range(p)]) / n
    products = np.array([[core[f"s{min(i, j)}{max(i, j)}"].sum() for j in range(p)] for i in range(p)]) / n
    covariance = CORE_FACTOR * (products - np.outer(centre, centre)) + np.diag(np.square(LEAST_SPREAD))
    row = {c: rings[c].iloc[0] for c in GROUP if c in rings}
    return pd.DataFrame([row | {"documents": rings["n"].sum(), "centre": centre, "inverse": np.linalg.inv(covariance).ravel()}])


def core_spreads(measures: DataFrame, keys: list[str]) -> DataFrame:
    """Number of documents, centre and inverse covariance of the ordinary ones, for every value of ``keys``."""
    spreads = materialize(_first_spreads(measures, keys), "spreads")
    p = range(len(MEASURES))
    sums = [F.sum(MEASURES[i]).alias(f"s{i}") for i in p]
    products = [F.sum(F.col(MEASURES[i]) * F.col(MEASURES[j])).alias(f"s{i}{j}") for i in p for j in p if i <= j]
    schema = "".join(f"{c} string, " for c in keys) + "documents long, centre array<double>, inverse array<double>"
    for _ in range(ROUNDS):
        # Rings are an eighth of a doubling of 1 + distance wide, so there are at most a few hundred.
        ring = F.floor(8 * F.log2(1 + F.least("distance", F.lit(1e12)))).alias("ring")
        rings = _with_distance(measures, spreads, keys).groupBy(*keys, ring).agg(F.count(F.lit(1)).alias("n"), *sums, *products)
        spreads = materialize(rings.groupBy(*keys).applyInPandas(core_spread, schema), "spreads")
    return spreads


def blend(own: tuple, wider: tuple, documents: int) -> tuple[np.ndarray, np.ndarray]:
    """Centre and covariance of two estimates mixed, the own one resting on so many ``documents``."""
    weight = documents**2 / (documents**2 + EVEN_GROUP**2)
    centre = weight * own[0] + (1 - weight) * wider[0]
    apart = own[0] - wider[0]
    return centre, weight * own[1] + (1 - weight) * wider[1] + weight * (1 - weight) * np.outer(apart, apart)


def group_spreads(measures: DataFrame) -> DataFrame:
    """Centre and inverse covariance by which to judge every language and source."""
    p = len(MEASURES)

    def estimate(centre, inverse):
        return np.asarray(centre), np.linalg.inv(np.asarray(inverse).reshape(p, p))

    def blended(tables):
        for table in tables:
            columns = ["documents", "centre", "inverse", "its_centre", "its_inverse"]
            for i, (n, *sides) in enumerate(table[columns].itertuples(index=False)):
                centre, covariance = blend(estimate(*sides[:2]), estimate(*sides[2:]), n)
                table.at[table.index[i], "centre"] = centre
                table.at[table.index[i], "inverse"] = np.linalg.inv(covariance).ravel()
            yield table

    spreads, shared = core_spreads(measures, []), []
    for keys in (["lang"], GROUP):
        both = _with_spreads(core_spreads(measures, keys), spreads, shared)
        spreads = materialize(both.mapInPandas(blended, both.schema).select(*keys, "documents", "centre", "inverse"), "spreads")
        shared = keys
    return spreads


def judge_documents(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every document.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept`` and ``distance``.  Documents under
    the fixed minimums are rejected, have no distance and stay out of all estimates;
    every other document is judged by its distance, however small its group is.

    A null text has no words.  Null languages and sources are groups of their own.
    Repeated rows are judged alike, each one counting in the estimates, and so are
    rows without a ``doc_id``.  Other columns are ignored, and an empty table gives
    an empty result.
    """
    measures = _measures(materialize(document_statistics(docs), "statistics"))
    judged = _with_distance(measures, group_spreads(measures.where("NOT base_failed")), GROUP)
    distance = F.when(~F.col("base_failed"), F.col("distance"))
    kept = ~F.col("base_failed") & (distance <= CUT_OFF)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", kept.alias("kept"), distance.alias("distance"))
