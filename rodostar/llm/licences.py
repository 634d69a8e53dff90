"""Find licence notices in documents, paragraph by paragraph.

A multinomial logistic regression over single words and word pairs (hashed)
tells licence and rights notices from ordinary text and names their licence family.
It is trained on known notices, alone and next to ordinary paragraphs, and on a
bounded sample of the corpus's own paragraphs.  A second sample sets how sure it must
be that a paragraph is a notice.  A family stands only if the paragraph also holds most
of a known notice of that family, with the words that set it apart from other families.
Notices of any other licence, or of none, are reported as unknown.

A paragraph is a line with the lines that it is wrapped into: short ones that end
without closing a sentence go on in the next.  Everything is Spark SQL and Spark ML,
with no Python in the tasks.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = 1 << 15
ORDINARY = "none"
UNKNOWN = "unknown"
SAMPLE_PARAGRAPHS = 3_000
FALSE_ALARMS = 0.001  # share of ordinary paragraphs that may pass for a licence before the comparison
NOTICE_SHARE = 0.6
OWN_SHARE = 0.5  # of the word pairs that a notice shares with no other family
WRAPPED_CHARS = 120  # longest line that may go on in the next

# Usual wordings of notices by licence family.
NOTICES = {
    "mit": [
        "Licensed under the MIT License",
        "Released under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
        "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "Released under the Apache License 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License',
    ],
    "gpl": [
        "Licensed under the GNU General Public License, version 3",
        "Released under the GPL version 2 or later",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License",
        "See the GNU General Public License for more details",
        "You should have received a copy of the GNU General Public License along with this program",
    ],
    "lgpl": [
        "Licensed under the GNU Lesser General Public License",
        "Released under the LGPL version 2.1 or later",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "See the GNU Lesser General Public License for more details",
        "You should have received a copy of the GNU Lesser General Public License along with this library",
    ],
    "agpl": [
        "Licensed under the GNU Affero General Public License",
        "Released under the AGPL version 3",
        "SPDX-License-Identifier: AGPL-3.0-only",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
        "See the GNU Affero General Public License for more details",
        "You should have received a copy of the GNU Affero General Public License along with this program",
    ],
    "bsd": [
        "Licensed under the BSD 3-Clause License",
        "Released under the BSD License",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",
    ],
    "mpl": [
        "Licensed under the Mozilla Public License, Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        "SPDX-License-Identifier: MPL-2.0",
        "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/",
    ],
    "isc": [
        "Released under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0",
        "Licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "cc-by-nd": [
        "Licensed under CC BY-ND 4.0",
        "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "cc-by-nc-sa": [
        "Licensed under CC BY-NC-SA 4.0",
        "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "cc-by-nc-nd": [
        "Licensed under CC BY-NC-ND 4.0",
        "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ],
    "public-domain": [
        "Released under CC0 1.0",
        "This is free and unencumbered software released into the public domain",
        "Dedicated to the public domain under the CC0 1.0 Universal Public Domain Dedication",
    ],
    # Licences of no family above, and notices that grant nothing.
    UNKNOWN: [
        "All rights reserved",
        "Some rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
        "Copyright (c) 2020 by the authors. All rights reserved",
        "Copyright 2015 the original author or authors",
        "Proprietary and confidential",
        "No part of this publication may be reproduced without the prior written permission of the publisher",
        "Licensed under the Eclipse Public License 2.0",
        "Licensed under the European Union Public Licence, Version 1.2",
        "Released under the Artistic License 2.0",
        "Released under the zlib License",
        "Distributed under the Boost Software License, Version 1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software",
        "This Font Software is licensed under the SIL Open Font License, Version 1.1",
        "Made available under the Open Database License",
        "SPDX-License-Identifier: EPL-2.0",
        "SPDX-License-Identifier",
        "Licensed under the",
        "This file is licensed under the Public License",
        "Distributed under the terms of the License, Version",
        "Use of this software is subject to the terms of the license agreement",
    ],
}
FAMILIES = [ORDINARY, *NOTICES]

# Sentences that use the words of notices without being one.
ORDINARY_USES = [
    "You need a licence to drive a car",
    "He lost his driving license after the accident",
    "The bar was licensed to sell beer until midnight",
    "The council gave its permission for the market",
    "Permission was refused and nobody was granted a visit",
    "Entry is free of charge for children",
    "The prisoners were released under a new law",
    "The copyright law was changed by the parliament",
    "A table was reserved for the guests",
    "They reserved the right to appeal",
    "All citizens have the same rights",
    "The public liked the new version of the software",
    "The terms of the agreement were kept confidential",
    "Copies of the notice were distributed to every person in the street",
]
# Paragraphs with these may be notices, so they are no examples of ordinary text.
NOTICE_WORDS = (
    "license licensed licence licenced copyright permission redistribution spdx reserved proprietary vorbehalten réservés reservados"
).split()


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def paragraphs(docs: DataFrame) -> DataFrame:
    """Every paragraph with a word: ``doc_id``, the ``line`` it starts in (from 0) and its ``words``."""
    # Every line is marked with its number, and lines that go on in the next keep a mark instead of their end.
    number_end, goes_on = "\x01", "\x02"

    def marked(line: Column, number: Column) -> Column:
        wrapped = (F.length(line) <= WRAPPED_CHARS) & line.rlike(r"[\p{L}\p{N},(/-]\s*$")
        return F.concat(number.cast("string"), F.lit(number_end), line, F.when(wrapped, goes_on).otherwise("\n"))

    lines = F.transform(F.split(F.col("text").cast("string"), "\n"), marked)
    joined = docs.select("doc_id", F.explode(F.split(F.array_join(lines, ""), "\n")).alias("paragraph"))
    line = F.substring_index("paragraph", number_end, 1).cast("int")
    text = F.regexp_replace("paragraph", f"(^|{goes_on})[0-9]+{number_end}", " ")
    return joined.where("paragraph <> ''").select("doc_id", line.alias("line"), words(text).alias("words")).where(F.size("words") > 0)


def _pairs(table: DataFrame) -> DataFrame:
    return NGram(n=2, inputCol="words", outputCol="pairs").transform(table)


def _features(table: DataFrame) -> DataFrame:
    """Adds ``pairs`` (neighbouring words) and the hashed ``features``."""
    grams = _pairs(table).withColumn("grams", F.concat("words", "pairs"))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(grams).drop("grams")


def notices(spark: SparkSession, wordings: dict[str, list[str]] = NOTICES) -> DataFrame:
    rows = [(family, text) for family, texts in wordings.items() for text in texts]
    return spark.createDataFrame(rows, "family string, notice string").select("family", words(F.col("notice")).alias("words"))


def _drawn(docs: DataFrame, seed: int, rows: int) -> DataFrame:
    """A bounded sample of the corpus's paragraphs that hold no word of notices, by a hash of their place.

    They come from about four times as many documents, so what is sorted does not grow with the corpus.
    """
    known = F.array(*map(F.lit, NOTICE_WORDS))
    share = min(1.0, 4 * rows / max(1, docs.count()))
    some = docs.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000_007)) < share * 1_000_000_007)
    return (
        paragraphs(some)
        .where(~F.arrays_overlap("words", known))
        .orderBy(F.xxhash64("doc_id", "line", F.lit(seed)), "doc_id", "line")
        .limit(rows)
        .select("words")
    )


def train(docs: DataFrame, rows: int = SAMPLE_PARAGRAPHS) -> tuple[LogisticRegressionModel, float]:
    """The classifier and the least probability at which a paragraph counts as a notice."""
    spark = docs.sparkSession
    sample = _drawn(docs, 1, 2 * rows).withColumn("part", F.monotonically_increasing_id() % 2).cache()
    ordinary, held_out = sample.where("part = 0").select("words"), sample.where("part = 1").select("words")
    known = notices(spark, NOTICES | {ORDINARY: ORDINARY_USES})
    surrounds = ordinary.limit(20).select(F.col("words").alias("around"))
    # Notices inside ordinary text; both sides have a few dozen rows.
    inside = known.crossJoin(F.broadcast(surrounds)).select("family", F.concat("around", "words").alias("words"))
    labelled = known.union(inside).union(ordinary.select(F.lit(ORDINARY).alias("family"), "words"))
    number = F.array_position(F.array(*map(F.lit, FAMILIES)), F.col("family")) - 1
    training = _features(labelled.coalesce(1)).select(number.cast("double").alias("label"), "features").cache()
    model = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=40).fit(training)
    notice = 1 - vector_to_array("probability")[0]
    quantile = model.transform(_features(held_out)).agg(F.percentile(notice, F.lit(1 - FALSE_ALARMS))).first()[0]
    training.unpersist()
    sample.unpersist()
    return model, max(0.5, quantile or 0.0)


def _known_pairs(spark: SparkSession) -> DataFrame:
    """Per family its notices as word pairs: ``all`` of each, and its ``own``, which no other family's notices have."""
    known = _pairs(notices(spark)).select("family", F.array_distinct("pairs").alias("all"))
    pairs = known.select("family", F.explode("all").alias("pair")).groupBy("pair").agg(F.count_distinct("family").alias("families"))
    shared = pairs.where("families > 1").agg(F.collect_list("pair").alias("shared"))
    notice = F.struct("all", F.array_except("all", "shared").alias("own"))
    return known.crossJoin(F.broadcast(shared)).groupBy("family").agg(F.collect_list(notice).alias("known"))


def find_licences(docs: DataFrame) -> DataFrame:
    """Paragraphs that state a licence or rights: ``doc_id``, ``line``, ``family``, ``probability`` and ``notice_share``.

    ``line`` is the one that the paragraph starts in.  ``family`` is ``unknown`` for notices of no listed family.  ``probability`` is that
    of being a notice at all.  ``notice_share`` is how much of the closest known notice
    (its word pairs) of the likeliest family the paragraph holds.  Null and empty texts
    have no paragraphs.  Every row is scanned, repeated rows and rows without a
    ``doc_id`` included.  Other columns are ignored.
    """
    model, least = train(docs)
    scored = model.transform(_features(paragraphs(docs))).withColumn("chances", vector_to_array("probability"))
    licences = F.slice("chances", 2, len(NOTICES))
    family = F.element_at(F.array(*map(F.lit, NOTICES)), F.array_position(licences, F.array_max(licences)).cast("int"))
    likely = scored.select("doc_id", "line", "pairs", family.alias("family"), (1 - F.col("chances")[0]).alias("probability"))

    def held(pairs: Column) -> Column:
        return F.size(F.array_intersect(pairs, F.col("pairs")))

    def holds(pairs: Column, share: float) -> Column:
        return held(pairs) >= share * F.size(pairs)

    fits = F.exists("known", lambda notice: holds(notice["all"], NOTICE_SHARE) & holds(notice["own"], OWN_SHARE))
    return (
        likely.where(F.col("probability") >= least)
        .join(F.broadcast(_known_pairs(docs.sparkSession)), "family")
        .select(
            "doc_id",
            "line",
            F.when(fits, F.col("family")).otherwise(UNKNOWN).alias("family"),
            "probability",
            F.array_max(F.transform("known", lambda notice: held(notice["all"]) / F.size(notice["all"]))).alias("notice_share"),
        )
    )
