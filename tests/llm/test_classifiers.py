"""Language, licence and quality verdicts on made-up corpora with known answers."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rodostar.llm import language_id, licences, quality
from rodostar.llm.queries import document_languages

from .texts import ODD_TEXTS, SCHEMA, documents

# Made-up languages: two pairs of relatives that share most syllables.
SYLLABLES = {
    "de": "sch en ung ich ein der ber",
    "nl": "sch en ing ik een de ber",
    "fr": "eau ou le ment que oi tion",
    "es": "ado or el mente que ia cion",
    "xx": "zub qor xip vaz",
}


@pytest.fixture(scope="module")
def texts_by_language():
    rng = random.Random(2)
    word = lambda parts: "".join(rng.choices(parts.split(), k=rng.randint(1, 3)))
    return [(lang, " ".join(word(parts) for _ in range(rng.randint(5, 200)))) for _ in range(60) for lang, parts in SYLLABLES.items()]


def test_languages_of_unseen_texts(spark, texts_by_language):
    learned, unseen = texts_by_language[:200], texts_by_language[200:]
    model = language_id.fit_languages(spark.createDataFrame(learned, "lang string, text string"))
    docs = spark.createDataFrame(unseen, "lang string, text string")
    rows = docs.withColumn("found", language_id.predict_languages(docs, model)).collect()
    assert np.mean([r.found.lang == r.lang for r in rows]) >= 0.98
    assert all(0 <= r.found.score <= 1 for r in rows)


def test_copies_take_no_place_in_the_sample(spark, texts_by_language):
    labelled = spark.createDataFrame(texts_by_language, "lang string, text string")
    copies = spark.range(50_000).select(F.lit("nl").alias("lang"), F.lit("ingik een ber").alias("text"))
    model = language_id.fit_languages(labelled.union(copies), per_language=30)
    assert model.members["germanic"] == ["de", "nl"]
    dutch = [text for lang, text in texts_by_language if lang == "nl"]
    assert np.mean([model.predict(text)[0] == "nl" for text in dutch]) >= 0.9


def test_texts_without_language(spark):
    docs = documents(spark, ODD_TEXTS + ["12 34 !!", "_ ² ½"], lang={1: None})
    model = language_id.fit_languages(docs)
    found = [r[0].lang for r in docs.orderBy("doc_id").select(language_id.predict_languages(docs, model)).collect()]
    assert [i for i, lang in enumerate(found) if lang == "und"] == [0, 1, 2, len(ODD_TEXTS), len(ODD_TEXTS) + 1]
    nothing = language_id.fit_languages(docs.where("false"))
    assert {r[0].lang for r in docs.select(language_id.predict_languages(docs, nothing)).collect()} == {"und"}


def test_held_out_languages_of_the_tables(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "lang")
    right = document_languages(spark, small_dir).where("held_out").join(docs, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] >= 0.95


def test_licences(spark):
    rng = random.Random(6)
    prose = [" ".join(rng.choices("the city park opened its gates under a clear sky and people came to see it".split(), k=30)) for _ in range(300)]
    prose[10] += "\nThis work is licensed under the GNU General Public License, version 3."
    prose[20] += "\n\n" + prose[21] + " Released under the MIT License."
    prose[30] += "\nYou need a licence to fish in the lake.\nThe permission was granted free of charge."
    prose[40] = "Licensed under CC BY-NC 4.0.\n" + prose[40]
    found = licences.find_licences(documents(spark, prose + [None, ""])).collect()
    assert sorted((r.doc_id, r.line, r.family) for r in found) == [(10, 1, "gpl"), (20, 2, "mit"), (40, 0, "cc-by-nc")]


def test_notices_of_other_licences_are_unknown(spark):
    rng = random.Random(7)
    prose = [" ".join(rng.choices("the city park opened its gates under a clear sky and people came to see it".split(), k=30)) for _ in range(300)]
    notices = [
        "All rights reserved.",
        "Licensed under the Eclipse Public License 2.0",
        "Licensed under the Eclipse Public License, Version 2.0",
        "Licensed under the Educational Community License, Version 2.0",
        "SPDX-License-Identifier: Zlib",
    ]
    texts = [f"{text}\n{notice}" for text, notice in zip(prose, notices)] + prose[len(notices) :]
    found = licences.find_licences(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.line, r.family) for r in found) == [(i, 1, "unknown") for i in range(len(notices))]


def test_wrapped_notices_give_one_row_each(spark):
    rng = random.Random(8)
    prose = [" ".join(rng.choices("the city park opened its gates under a clear sky and people came to see it".split(), k=30)) + "." for _ in range(300)]
    notices = {
        "mpl": "This Source Code Form is subject to the terms of the Mozilla\nPublic License, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "gpl": "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.",
        "cc-by-nc-sa": "Licensed under a Creative Commons Attribution-NonCommercial-\nShareAlike 4.0 International License.",
        "cc-by-nc": "Licensed under a Creative Commons\nAttribution-NonCommercial 4.0 International License.",
    }
    texts = [f"{text}\n\n{notice}\n{text}" for text, notice in zip(prose, notices.values())] + prose[len(notices) :]
    texts += [texts[0], "word " * 40_000 + "\n" + notices["gpl"], " \n\x01\x02\n" + notices["mpl"]]
    docs = documents(spark, texts).selectExpr("*", "1 AS line", "2 AS words", "3 AS family")
    found = sorted((r.doc_id, r.line, r.family) for r in licences.find_licences(docs).collect())
    assert found == [(i, 2, family) for i, family in enumerate(notices)] + [(300, 2, "mpl"), (301, 1, "gpl"), (302, 2, "mpl")]


def test_licences_of_an_empty_table(spark):
    assert licences.find_licences(spark.createDataFrame([], SCHEMA)).count() == 0


def repeated_by_search(words, window=8):
    runs = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
    inside = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(window)}
    return len(inside)


def test_counts_of_one_text():
    rng = random.Random(9)
    for _ in range(200):
        words = [str(rng.randint(0, 2)).encode() for _ in range(rng.randint(0, 40))]
        assert quality.repeated_words(words) == repeated_by_search(words)
    assert quality.measure("a #b\n\n \na #b\né$ a\t#b") == (7, 11, 4, 1, 0, 3)
    assert quality.measure(None) == (0, 0, 0, 0, 0, 0)


def test_outliers_go_and_ordinary_documents_stay(spark):
    rng = random.Random(12)
    clean = [" ".join("".join(rng.choices("aeiou", k=rng.randint(2, 8))) for _ in range(rng.randint(30, 300))) for _ in range(300)]
    noisy = [t.replace(" ", "$$$ ") for t in clean[:30]]
    texts = clean + noisy + ODD_TEXTS
    docs = documents(spark, texts, source={i: None for i in range(0, 400, 3)})
    rows = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    assert len(rows) == len(texts)
    assert all(rows[i].kept for i in range(300))
    assert not any(rows[i].kept for i in range(300, 330))
    assert all(rows[i].base_failed and not rows[i].kept for i in range(330, len(texts)))


def test_outliers_of_small_groups_go(spark):
    rng = random.Random(13)
    clean = [" ".join("".join(rng.choices("aeiou", k=rng.randint(2, 8))) for _ in range(rng.randint(30, 300))) for _ in range(120)]
    noisy = [t.replace(" ", "$$$ ") for t in clean[:6]]
    # Sources of a few documents each; the last language has too few in all of them together.
    source = {i: f"s{i % 20}" for i in range(126)}
    lang = {i: "fr" for i in (*range(100, 120), 125)}
    rows = {r.doc_id: r for r in quality.judge_documents(documents(spark, clean + noisy, source=source, lang=lang)).collect()}
    assert all(r.distance is not None for r in rows.values())
    assert [i for i, r in sorted(rows.items()) if not r.kept] == list(range(120, 126))


def test_one_more_document_hardly_moves_an_estimate(spark):
    rng = random.Random(15)
    text = lambda longest: " ".join("".join(rng.choices("aeiou", k=rng.randint(2, longest))) for _ in range(60))
    texts = [text(8) for _ in range(200)] + [text(5) for _ in range(41)]
    estimates = []
    for size in (39, 40, 41):
        docs = documents(spark, texts[: 200 + size], source={i: "short words" for i in range(200, 241)})
        spreads = quality.group_spreads(quality._measures(quality.document_statistics(docs)))
        estimates.append(spreads.where("source = 'short words'").first())
    for before, after in zip(estimates, estimates[1:]):
        assert np.allclose(before.centre, after.centre, atol=0.01)
        assert np.allclose(before.inverse, after.inverse, rtol=0.05, atol=1)


def test_half_of_the_lines_repeated_is_too_much(spark):
    rng = random.Random(14)
    line = lambda: " ".join("".join(rng.choices("aeiou", k=rng.randint(2, 8))) for _ in range(12))

    def text(menus):  # nine different lines, with a short one among them so many times
        return "\n".join(part for i in range(9) for part in [line()] + ["aeiou eio"] * len(range(i, menus, 9)))

    texts = [text(0) for _ in range(60)] + [text(6), text(11)]
    rows = {r.doc_id: r for r in quality.judge_documents(documents(spark, texts)).collect()}
    assert [i for i, r in sorted(rows.items()) if not r.kept] == [61]
    assert not rows[61].base_failed


def test_quality_of_odd_tables(spark):
    assert quality.judge_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    few = documents(spark, [" ".join(f"w{i}" for i in range(40))] * 2).withColumn("distance", F.lit(1)).withColumn("kept", F.lit(1))
    assert [r.kept for r in quality.judge_documents(few).collect()] == [True, True]


def test_chi_square_points():
    assert quality.chi_square_share(9.487729, 4) == pytest.approx(0.95, abs=1e-6)
    assert quality.chi_square_point(0.95, 4) == pytest.approx(9.487729, abs=1e-5)
