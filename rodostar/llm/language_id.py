"""Language of a text: first its language family, then a vote between the family's languages.

Texts become frequencies of hashed letter pairs and triples.  One linear support
vector machine per family picks the family against all others; within it, one
machine per pair of languages casts a vote, so closely related languages are told
apart on what differs between them.  The machines are fitted on a bounded sample
of labelled texts, the same number per language however large the corpus is.
"""

from __future__ import annotations

import itertools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rodostar.llm.words import portions, release_held, values

UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 600
FEATURES = 4096

# Language codes by family; a code not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no nb nn sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "indic": "as bn gu hi mr ne or pa si ur",
    "semitic": "am ar he mt",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

_LETTER = re.compile(r"[^\W\d_]")


def has_letter(text: str | None) -> bool:
    return any(m[0].isalpha() for m in _LETTER.finditer(text or ""))


def features(text: str) -> np.ndarray:
    """Root frequencies of the letter pairs and triples of a whole text, hashed; a vector of length 1."""
    letters = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    pairs = letters[:-1] * np.uint32(0x9E3779B1) + letters[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + letters[2:] * np.uint32(0x27D4EB2F)
    shift = np.uint32(32 - (FEATURES.bit_length() - 1))
    counts = np.bincount(pairs >> shift, minlength=FEATURES) + np.bincount(triples >> shift, minlength=FEATURES)
    roots = np.sqrt(counts, dtype=np.float64)
    return (roots / max(np.sqrt(counts.sum()), 1.0)).astype(np.float32)


def fit_machine(vectors: np.ndarray, positive: np.ndarray, steps: int = 400, decay: float = 1e-3) -> np.ndarray:
    """Weights and bias of a linear support vector machine (squared hinge loss), both sides weighing the same."""
    x = np.hstack([vectors, np.ones((len(vectors), 1), np.float32)])
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    weight = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):  # accelerated gradient descent; the loss curves by at most 2 * |x|^2 = 4
        slack = np.maximum(0, 1 - y * (x @ ahead))
        following = ahead - 0.25 * (decay * ahead - 2 * x.T @ (weight * y * slack))
        ahead = following + step / (step + 3) * (following - w)
        w = following
    return w


class LanguageModel:
    """Machines for families and for the language pairs within them."""

    def __init__(self, vectors: np.ndarray, languages: list[str]):
        languages = np.array(languages, dtype=object)
        families = np.array([FAMILY_OF.get(code, code) for code in languages], dtype=object)
        self.families = sorted(set(families))
        self.members = {f: sorted(set(languages[families == f])) for f in self.families}
        self.family_machines = np.array([fit_machine(vectors, families == f) for f in self.families])
        self.pair_machines = {}
        for members in self.members.values():
            for a, b in itertools.combinations(members, 2):
                either = (languages == a) | (languages == b)
                self.pair_machines[a, b] = fit_machine(vectors[either], languages[either] == a)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a text and how clear the decision was, from 0 to 1."""
        if not self.families or not has_letter(text):
            return UNKNOWN, 0.0
        x = np.append(features(text), np.float32(1))
        margins = self.family_machines @ x
        best = int(np.argmax(margins))
        score = _clear(margins[best]) if len(margins) > 1 else 1.0
        members = self.members[self.families[best]]
        votes, sums = dict.fromkeys(members, 0), dict.fromkeys(members, 0.0)
        for a, b in itertools.combinations(members, 2):
            margin = float(self.pair_machines[a, b] @ x)
            votes[a if margin >= 0 else b] += 1
            sums[a] += margin
            sums[b] -= margin
        language = max(members, key=lambda code: (votes[code], sums[code]))
        for a, b in self.pair_machines:
            if language in (a, b):
                margin = float(self.pair_machines[a, b] @ x)
                score = min(score, _clear(margin if language == a else -margin))
        return language, score


def _clear(margin: float) -> float:
    return float(1 / (1 + np.exp(-4 * np.clip(margin, -20, 20))))


def fit_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``per_language`` texts of every language in ``labelled`` (columns ``text`` and ``lang``).

    The sample goes by a hash of the text, so it does not depend on how the table is laid out.
    Copies of a text count once, however many there are.
    """
    texts = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).where("text IS NOT NULL AND lang IS NOT NULL")
    different = texts.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"))
    counts = {row["lang"]: row["texts"] for row in different.collect()}
    if not counts:
        return LanguageModel(np.empty((0, FEATURES), np.float32), [])
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, per_language / n))])
    drawn = (F.pmod(F.xxhash64("text", F.lit(11)), F.lit(1_000_003)) / 1_000_003) < share[F.col("lang")]

    def vectors(batches):
        release_held()
        for batch in portions(batches):
            pairs = [(t, code) for t, code in zip(values(batch.column(0)), batch.column(1).to_pylist()) if has_letter(t)]
            yield pa.record_batch(
                [pa.array([features(t).tobytes() for t, _ in pairs], pa.binary()), pa.array([c for _, c in pairs], pa.string())],
                names=["vector", "lang"],
            )

    sample = texts.where(drawn).distinct().mapInArrow(vectors, "vector binary, lang string").collect()
    sample.sort(key=lambda row: (row["lang"], bytes(row["vector"])))
    matrix = np.array([np.frombuffer(row["vector"], np.float32) for row in sample]).reshape(-1, FEATURES)
    return LanguageModel(matrix, [row["lang"] for row in sample])


def predict_languages(docs: DataFrame, model: LanguageModel) -> Column:
    """Column expression ``struct<lang, score>`` for the ``text`` of ``docs``.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when nothing was labelled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        release_held()
        found = [shared.value.predict(text) for text in values(texts)]
        languages, scores = pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())
        return pa.StructArray.from_arrays([languages, scores], ["lang", "score"])

    # Spark repeats deterministic functions in filters on their results.
    return predict.asNondeterministic()(docs["text"].cast("string"))
