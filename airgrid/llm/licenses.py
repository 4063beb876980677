"""Licence notices in documents, by a trained paragraph classifier.

Every line is a paragraph.  A sparse logistic regression over its words and word
pairs tells ordinary lines from notices and gives the licence family.  It is trained
with numpy on the notices below, with words lost and added, and on a bounded sample
of ordinary lines.  The least probability that counts as a finding is calibrated on
lines kept from training.  A finding is confirmed if most words of one of the family's
notices stand in the paragraph.

A line that reads like a licence or rights notice but belongs to none of the families
has the family ``unknown`` and is never confirmed.

Applying the model takes only DataFrame expressions: lines without any word that
licence notices have to themselves are dropped at once, and the others are
joined with the table of weights.  Null and empty texts hold no licence.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.common import documents, stored

# Usual short notices of common licence families.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "you may not use this file except in compliance with the License. http://www.apache.org/licenses/LICENSE-2.0"],
    "bsd": ["Use of this source code is governed by a BSD-style license.", "Licensed under the 3-Clause BSD License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "cc0": ["To the extent possible under law, the author has waived all copyright. CC0 1.0 Universal.",
            "Dedicated to the public domain under CC0."],
    "cc-by": ["Licensed under CC BY 4.0.", "Licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.",
                 "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.",
                 "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "under the terms of the GNU General Public License as published by the Free Software Foundation",
            "SPDX-License-Identifier: GPL-3.0-or-later"],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 2.1.", "SPDX-License-Identifier: LGPL-2.1-only"],
    "mit": ["Released under the MIT License.", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}
# Notices of no family above; any name may stand for the star.
UNNAMED = ["All rights reserved.", "Copyright (c) 2020 *. All rights reserved.", "Copyright 2020 by *.",
           "Copyright *.", "Copyright (c) *.",
           "Licensed under the * License.", "Released under the * License, version 2.0.", "Licensed under *.",
           "This work is licensed under the * Public License, version 1.0.", "SPDX-License-Identifier: *",
           "Distributed under the terms of the * licence.", "Use of this source code is governed by the * license.",
           "This file is subject to the terms of the * License.", "This software is available under the * License.",
           "Licensed under the GNU Affero General Public License, version 3.", "SPDX-License-Identifier: AGPL-3.0-only",
           "Licensed under CC BY-ND 4.0.", "Licensed under CC BY-NC-SA 4.0.", "Licensed under CC BY-NC-ND 4.0."]
# Talk of licences and rights that grants and reserves nothing.
OTHER = ["You need a driving license.", "A license is required for this software.", "A table is reserved for you.",
         "The license fee is due every year.", "Copyright notice and terms of use.", "They asked for permission.",
         "The law gives equal rights to all.", "The copyright office is closed."]
ORDINARY, UNKNOWN = "ordinary", "unknown"
SAMPLE_LINES = 2000
LINE_LENGTH = 1000
COPIES = 40
SPARSITY = 1e-3
MIN_OVERLAP = 0.7
SPLIT = "[^a-z0-9]+"


def _features(words: list[str]) -> set[str]:
    return {*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))}


def _tokens(line: str) -> list[str]:
    return [w for w in re.split(SPLIT, line.lower().replace("©", " copyright ")) if w]


def train(ordinary: list[str], seed: int = 0) -> tuple[list[tuple[str, str, float]], list[str], float]:
    """Weights as (feature, family, weight) with the bias as feature "", cue words, least probability."""
    rng = np.random.default_rng(seed)
    common = {w for line in ordinary for w in _tokens(line)}
    notices = {UNKNOWN: UNNAMED, **NOTICES}
    notice_words = [_tokens(t) for v in notices.values() for t in v]
    cues = sorted({w for t in notice_words for w in t if len(w) > 1} - common)
    # Only features that ordinary lines lack: those with a cue word, and pairs of common words not seen together.
    seen = {f for line in ordinary for f in _features(_tokens(line))}
    names = sorted({f for t in [*notice_words, *map(_tokens, OTHER)] for f in _features(t)
                    if set(f.split()) & set(cues) or " " in f and f not in seen})
    column, classes = {f: i for i, f in enumerate(names)}, [ORDINARY, *notices]
    filler = np.array(sorted(common) or ["text"])
    lines, y = [_tokens(t) for t in ordinary], [0] * len(ordinary)
    for k, texts in enumerate([OTHER, *notices.values()]):
        for t in texts:
            for copy in range(COPIES):
                name = " ".join(rng.choice(filler, rng.integers(1, 4)))
                own = [w for w in _tokens(t.replace("*", name)) if not copy or rng.random() > 0.1]
                lines.append([*rng.choice(filler, rng.integers(0, 8)), *own, *rng.choice(filler, rng.integers(0, 8))])
                y.append(k)
    x, y = np.zeros((len(lines), len(names) + 1)), np.array(y)
    x[:, -1] = 1
    for i, t in enumerate(lines):
        x[i, [column[f] for f in _features(t) if f in column]] = 1
    held = rng.random(len(y)) < 0.2
    target, w = np.eye(len(classes))[y], np.zeros((len(names) + 1, len(classes)))

    def probabilities(rows):
        z = np.exp((s := rows @ w) - s.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    fitted, wanted = x[~held], target[~held]
    for _ in range(400):
        w -= 2.0 * fitted.T @ (probabilities(fitted) - wanted) / len(fitted)
        w[:-1] = np.sign(w[:-1]) * np.maximum(np.abs(w[:-1]) - SPARSITY, 0)
    p, other = probabilities(x[held]), y[held] == 0
    least = max(0.5, float(1 - p[other, 0].min(initial=1.0)))
    weights = [(f, classes[k], float(w[i, k])) for i, f in enumerate([*names, ""]) for k in range(len(classes)) if w[i, k]]
    return weights, cues, min(least, 0.9)


def learn(docs: DataFrame, sample_lines: int = SAMPLE_LINES) -> tuple[list[tuple[str, str, float]], list[str], float]:
    """Train against up to ``sample_lines`` lines of the corpus that do not speak of licences or rights.

    The hashes of the lines are dealt into so many groups, and the least of each is
    taken.  Of a longer line, the first LINE_LENGTH characters are learnt from.
    """
    lines = (docs.select(F.explode(F.split("text", "\n")).alias("line"))
             .where(~F.col("line").rlike("(?i)licen[sc]|copyright|spdx|permission|creative commons|reserved|©"))
             .select(F.xxhash64("line").alias("hash"), F.substring("line", 1, LINE_LENGTH).alias("line")))
    least = lines.groupBy(F.pmod("hash", F.lit(sample_lines)).alias("group")).agg(F.min("hash").alias("hash"))
    chosen = lines.join(F.broadcast(least), "hash").dropDuplicates(["hash"]).select("hash", "line")
    return train([r["line"] for r in sorted(chosen.collect())])


def find_licenses(docs: DataFrame, model: tuple[list[tuple[str, str, float]], list[str], float]) -> DataFrame:
    """(doc_id, line, family, probability, confirmed) for every line that holds a licence notice.

    ``probability`` is that of the family, and for ``unknown`` that of any notice.
    """
    weights, cues, least = model
    spark = docs.sparkSession
    table = stored(spark.createDataFrame(weights, "feature string, class string, weight double"), "licence_weights")
    bias = {c: 0.0 for c in [ORDINARY, UNKNOWN, *NOTICES]} | {c: w for f, c, w in weights if not f}
    cue = F.array(*map(F.lit, cues))
    lines = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                         F.posexplode(F.split("text", "\n")).alias("line", "text"))
             .select("doc_id", "text_hash", "line", F.split(F.replace(F.lower("text"), F.lit("©"), F.lit(" copyright ")), SPLIT).alias("words"))
             .where(F.arrays_overlap("words", cue)).dropDuplicates(["doc_id", "text_hash", "line"])
             .withColumn("words", F.filter("words", lambda w: w != "")))
    pairs = F.zip_with(F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))), F.slice("words", 2, F.size("words")),
                       lambda a, b: F.concat_ws(" ", a, b))
    features = lines.select("doc_id", "text_hash", "line", "words",
                            F.explode(F.array_distinct(F.concat("words", pairs))).alias("feature"))
    logit = lambda c: (F.sum(F.when(F.col("class") == c, F.col("weight")).otherwise(0.0)) + bias[c]).alias(c)
    scored = (features.join(table.where("feature != ''"), "feature").groupBy("doc_id", "text_hash", "line")
              .agg(F.first("words").alias("words"), *[logit(c) for c in bias]))
    options = F.array(*[F.struct(F.col(f"`{c}`").alias("logit"), F.lit(c).alias("family")) for c in bias])
    total: Column = sum((F.exp(F.col(f"`{c}`") - F.col("best.logit")) for c in bias), F.lit(0.0))
    best = (scored.withColumn("best", F.array_max(options)).withColumn("of_best", 1 / total)
            .withColumn("of_notice", 1 - F.exp(F.col(ORDINARY) - F.col("best.logit")) / total))
    named = ~F.col("best.family").isin(ORDINARY, UNKNOWN) & (F.col("of_best") >= least)
    found = (best.where(named | (F.col("of_notice") >= least))
             .withColumn("family", F.when(named, F.col("best.family")).otherwise(UNKNOWN))
             .withColumn("probability", F.when(named, F.col("of_best")).otherwise(F.col("of_notice"))))
    overlap = {k: F.greatest(F.lit(0.0), *[_share(_tokens(t)) for t in v]) for k, v in NOTICES.items()}
    confirmed = F.coalesce(*[F.when(F.col("family") == k, v >= MIN_OVERLAP) for k, v in overlap.items()], F.lit(False))
    return found.select("doc_id", "line", "family", "probability", confirmed.alias("confirmed"))


def _share(notice: list[str]) -> Column:
    """Share of the notice's words that stand in the paragraph."""
    own = sorted(set(notice))
    return F.size(F.array_intersect(F.array(*map(F.lit, own)), F.col("words"))) / len(own)


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its line and family."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return find_licenses(docs, learn(docs))
