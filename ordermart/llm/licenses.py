"""Licence notices in texts, by a trained paragraph classifier.

A multinomial logistic regression over word n-grams names the licence family
of a paragraph. It is trained on pieces of known notices against ordinary
paragraphs. A name stands only where the model is as sure as it is on notices
held out from training and where the paragraph also shares enough n-grams
with one of the family's notices; other notices are "unknown". Every line is
classified, and so is every run of lines that may hold a wrapped notice. Lines
are only passed over where the model's own weights show that they can't be a
notice. Everything is DataFrame expressions and Spark's own classifier.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.session import staged

#: Notices of each licence family, as they are commonly worded.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License.",
        "Available under the Apache 2.0 license.",
        "Distributed under the terms of Apache 2.0.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license.",
    ],
    "cc-by": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "This text is available under CC BY 4.0.",
    ],
    "cc-by-nc": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
        "International License.",
        "Licensed under CC BY-NC 4.0.",
        "This text is available under CC BY-NC 4.0.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation.",
        "Available under the GNU GPL v3.",
        "Distributed under the terms of the GPL v3.",
    ],
    "lgpl": [
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation.",
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "Available under the GNU LGPL v3.",
        "Distributed under the terms of the LGPL v2.1.",
    ],
    "agpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation.",
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "Available under the GNU AGPL v3.",
        "Distributed under the terms of the AGPL v3.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction.",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
    "all-rights-reserved": [
        "Copyright. All rights reserved.",
        "All rights reserved. No part of this publication may be reproduced without the prior "
        "written permission of the publisher.",
    ],
}
#: Short names of licences in machine-readable notices.
SPDX_NAMES = {
    "apache": ["Apache-2.0"],
    "bsd": ["BSD-2-Clause", "BSD-3-Clause"],
    "cc-by": ["CC-BY-4.0"],
    "cc-by-nc": ["CC-BY-NC-4.0"],
    "gpl": ["GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later"],
    "lgpl": ["LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later"],
    "agpl": ["AGPL-3.0-only", "AGPL-3.0-or-later"],
    "mit": ["MIT"],
    "mpl": ["MPL-2.0"],
}
for _family, _names in SPDX_NAMES.items():
    NOTICES[_family] += [f"SPDX-License-Identifier: {name}" for name in _names]
#: Ordinary sentences with words that notices use.
OTHER = [
    "She asked for permission to leave the room early.",
    "His driving license expired in March and he had to renew it.",
    "The warranty covers repairs for two years after the date of purchase.",
    "The public library is free and open to any person in town.",
    "The software was slow, and version 3 of the file made it worse.",
    "Human rights groups reserved a table at the restaurant.",
    "The license plate of the car was hard to read.",
    "They met the conditions of the agreement and signed the form.",
    "This work is available in the library under the name of the author.",
]
#: Paragraphs with one of these may be notices, so none is taken as an ordinary example.
CUES = ["licen", "copyright", "permission", "permitted", "redistribut", "rights reserved",
        "creative commons", "public domain", "cc by", "gnu", "gpl", "apache", "mozilla", "spdx"]
NONE = "none"


def _words(text: Column) -> Column:
    """The words of a text in lower case, in order."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.+-]+|[.]+(?=\s|$)"), lambda w: w != "")


def _ngrams(words: Column) -> Column:
    """The distinct words and word pairs of an array of words."""
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, pairs))


def word_ngrams(paragraph: Column) -> Column:
    """The distinct words and word pairs of a paragraph, in lower case."""
    return _ngrams(_words(paragraph))


def _examples(spark: SparkSession) -> DataFrame:
    """Labelled training paragraphs: whole notices, and runs of their words."""
    rows = [F.struct(F.lit(family).alias("family"), F.lit(text).alias("text"))
            for family, texts in [*NOTICES.items(), (NONE, OTHER)] for text in texts]
    whole = spark.range(1).select(F.inline(F.array(*rows)))
    words, size = F.split("text", " "), F.size(F.split("text", " "))
    runs = (
        whole.withColumn("start", F.explode(F.sequence(F.lit(0), F.least(size / 3, F.lit(6))
                                                       .cast("int"))))
        .withColumn("cut", F.explode(F.sequence(F.lit(0), F.least(size / 4, F.lit(4)).cast("int"))))
        .select("family", F.array_join(F.slice(
            words, F.col("start") + 1, size - F.col("start") - F.col("cut")), " ").alias("text")))
    return whole.union(runs).distinct()


def _features(rows: DataFrame, grams: list[str]) -> DataFrame:
    counter = CountVectorizerModel.from_vocabulary(grams, inputCol="grams", outputCol="features")
    return counter.setBinary(True).transform(rows)


def _ordinary(docs: DataFrame, text_col: str, max_paragraphs: int) -> DataFrame:
    """One whole line from each of about ``max_paragraphs`` texts, both picked by the text's hash."""
    every = max(1, docs.count() // max_paragraphs)
    mark = F.xxhash64(text_col)
    lines = F.filter(F.split(text_col, "\n"), lambda line: F.trim(line) != "")
    return (docs.where(F.pmod(mark, F.lit(every)) == 0).withColumn("lines", lines)
            .where("size(lines) > 0")
            .select(F.get("lines", F.pmod(
                F.shiftright(mark, 20), F.greatest(F.size("lines"), F.lit(1))).cast("int"))
                    .alias("text"))
            .where(~has_cue(F.col("text"))).distinct())


def fit_license_model(docs: DataFrame, text_col: str = "text", max_paragraphs: int = 2_000,
                      ) -> tuple[LogisticRegressionModel, float, list[str], list[str]]:
    """The classifier, how sure it must be to name a family, its n-grams and its telling words.

    Ordinary paragraphs are lines without a cue word from about ``max_paragraphs`` texts.
    One in five pieces of longer notices is held out from training; nine in ten of these get
    at least the returned probability. Any paragraph that the classifier takes for a notice
    holds at least one telling word.
    """
    spark = docs.sparkSession
    families = F.array(*map(F.lit, [NONE, *NOTICES]))
    examples = _examples(spark).withColumn("grams", word_ngrams(F.col("text")))
    known = sorted(r[0] for r in examples.select(F.explode("grams")).distinct().collect())
    ordinary = staged(_ordinary(docs, text_col, max_paragraphs), "ordinary-paragraphs")
    labelled = examples.union(ordinary.select(
        F.lit(NONE), "text", word_ngrams(F.col("text"))))
    # Both parts are of bounded size.
    rows = staged(_features(labelled.coalesce(1), known).select(
        "family", "text", "features",
        (F.array_position(families, F.col("family")) - 1).cast("double").alias("label")),
        "license-examples")
    held_out = ((F.pmod(F.xxhash64("text"), F.lit(5)) == 0) & (F.col("family") != NONE)
                & (F.size(_words(F.col("text"))) > 4))
    model = LogisticRegression(maxIter=60, regParam=0.002, family="multinomial").fit(
        rows.where(~held_out))
    sure = model.transform(rows.where(held_out)).select(
        F.get(vector_to_array("probability"), F.col("label").cast("int")).alias("p"))
    sure = min(0.9, sure.agg(F.percentile("p", 0.1)).first()[0] or 0.5)
    words = [g for g in known if " " not in g]
    uses = ordinary.agg(*(F.count_if(F.lower("text").contains(w)) for w in words)).first()
    return model, sure, known, _deciding_words(model, known, dict(zip(words, uses, strict=True)))


def _deciding_words(model: LogisticRegressionModel, known: list[str],
                    uses: dict[str, int]) -> list[str]:
    """Words without which no paragraph can be a notice for the model.

    The words most used in ordinary text are set aside, as long as all n-grams made of them
    together can't lift any family above "none". The others are returned.
    """
    weights, start = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    lift = np.maximum(weights - weights[0], 0)[1:]
    reach = start[1:] - start[0]
    common: set[str] = set()
    for word in sorted(uses, key=lambda w: (-uses[w], len(w), w)):
        new = [i for i, gram in enumerate(known)
               if word in gram.split(" ") and common.issuperset(set(gram.split(" ")) - {word})]
        raised = reach + lift[:, new].sum(axis=1)
        if raised.max() < 0:
            reach = raised
            common.add(word)
    return sorted(set(uses) - common)


def _may_hold(text: Column, words: list[str]) -> Column:
    """Whether any of the words is found in a text, also within other words."""
    shortest = [w for w in words if not any(part in w for part in words if part != w)]
    found = F.exists(F.array(F.lower(text)), lambda low: reduce(
        lambda a, b: a | b, [low.contains(word) for word in shortest]))
    return F.coalesce(found, F.lit(False))


def has_cue(text: Column) -> Column:
    """Whether a text holds a word that is common in notices."""
    low = F.lower(text)
    return reduce(lambda a, b: a | b, [low.contains(cue) for cue in CUES])


def _notice_grams(spark: SparkSession) -> list[tuple[str, int, list[str]]]:
    """Family, number of words and n-grams of each known notice."""
    rows = F.array(*(F.struct(F.lit(family).alias("family"), F.lit(text).alias("text"))
                     for family, texts in NOTICES.items() for text in texts))
    notices = spark.range(1).select(F.inline(rows))
    return [tuple(r) for r in notices.select(
        "family", F.size(_words(F.col("text"))), word_ngrams(F.col("text"))).collect()]


def _telling_words(notices: list[tuple[str, int, list[str]]], min_similarity: float) -> list[str]:
    """Words of which any text as similar as that to a notice holds at least one.

    Of each notice these are its longest words, as many as it takes for the
    n-grams without them to be too few.
    """
    telling = set()
    for _, _, grams in notices:
        left = list(grams)
        for word in sorted((g for g in grams if " " not in g), key=lambda w: (-len(w), w)):
            if len(left) < min_similarity * len(grams):
                break
            telling.add(word)
            left = [g for g in left if word not in g.split(" ")]
    return sorted(telling)


def _likeness(grams: Column, own: list[str]) -> Column:
    """The share of a notice's n-grams that are found."""
    return F.size(F.array_intersect(grams, F.lit(own))) / len(own)


def _wrapped(texts: DataFrame, notices: list[tuple[str, int, list[str]]], telling: list[str],
             min_similarity: float) -> DataFrame:
    """Runs of lines that are together more similar to a notice than each line alone.

    From the start of each line, as many words are compared with a notice as it
    has. A notice that starts within a line has half of its words there, which
    the line alone shows, or the other half from the next line on.
    """
    longest = max(size for _, size, _ in notices)
    hits = F.filter(F.sequence(F.lit(0), F.size("words") - 1),
                    lambda at: F.arrays_overlap(F.get("words", at), F.lit(telling)))
    starts = F.array_distinct(F.flatten(F.transform(
        "hits", lambda at: F.sequence(F.greatest(at - longest + 1, F.lit(0)), at))))
    starts = (
        texts.withColumn("hits", hits).where("size(hits) > 0")
        .select("id", "mark", F.explode(F.transform(starts, lambda at: F.struct(
            at.alias("paragraph"), F.slice("lines", at + 1, longest).alias("lines"),
            F.slice("words", at + 1, longest).alias("by_line")))).alias("start"))
        .select("id", "mark", "start.*")
        .where(F.size(F.get("by_line", F.lit(0))) < longest)
        .withColumn("words", F.slice(F.flatten("by_line"), 1, longest))
        .where(F.arrays_overlap("words", F.lit(telling))))
    best = F.greatest(*(
        F.struct(_likeness(_ngrams(F.slice("words", 1, size)), own).alias("similarity"),
                 F.lit(size).alias("size"), F.lit(at).alias("at"))
        for at, (_, size, own) in enumerate(notices)))
    near = staged(starts.withColumn("best", best), "notice-starts").where(
        F.col("best.similarity") >= min_similarity)
    # The lines that the notice's words reach into.
    reach = F.aggregate(
        "by_line", F.struct(F.lit(0).alias("words"), F.lit(0).alias("lines")),
        lambda done, line: F.when(done["words"] >= F.col("best.size"), done).otherwise(F.struct(
            (done["words"] + F.size(line)).alias("words"), (done["lines"] + 1).alias("lines"))))["lines"]
    own = F.get(F.lit([grams for _, _, grams in notices]), F.col("best.at"))
    alone = F.array_max(F.transform(F.slice("by_line", 1, F.col("reach")), lambda line: F.size(
        F.array_intersect(_ngrams(line), own)) / F.size(own)))
    return (near.withColumn("reach", reach)
            .where((F.col("reach") > 1) & (alone < F.col("best.similarity")))
            .withColumn("lines", F.slice("lines", F.lit(1), F.col("reach")))
            .select("id", "mark", "paragraph", F.size("lines").alias("n_lines"),
                    F.array_join("lines", "\n").alias("text"),
                    _ngrams(F.slice("words", F.lit(1), F.col("best.size"))).alias("grams")))


def _without_overlaps(found: Column) -> Column:
    """Of notices in the order of their first lines, the most similar where some share lines."""

    def add(kept: Column, new: Column) -> Column:
        last = F.get(kept, F.size(kept) - 1)
        apart = F.size(kept).eqNullSafe(0) | (new["paragraph"] >= last["paragraph"] + last["n_lines"])
        return (F.when(apart, F.concat(kept, F.array(new)))
                .when(new["similarity"] > last["similarity"],
                      F.concat(F.slice(kept, 1, F.size(kept) - 1), F.array(new)))
                .otherwise(kept))

    return F.aggregate(found, F.slice(found, 1, 0), add)


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_similarity: float = 0.5) -> DataFrame:
    """The paragraphs of ``docs`` that are licence notices.

    Returns ``id_col``, paragraph (the first line's place in the text, from 0),
    n_lines (more than 1 for a notice wrapped over lines), family ("unknown"
    where the model is unsure or no known notice is similar), probability,
    similarity (the share of the best notice's n-grams found, of any family) and
    notice (the lines). Texts without notices, null and empty ones give no rows;
    repeated rows give theirs each time.
    """
    model, sure, known, deciding = fit_license_model(docs, text_col)
    notices = _notice_grams(docs.sparkSession)
    long = [n for n in notices if n[1] > 4]  # shorter ones aren't wrapped
    telling = _telling_words(long, min_similarity)
    # Lines are split into words once, in the texts that can hold a notice at all.
    texts = staged(
        docs.where(_may_hold(F.col(text_col), sorted({*deciding, *telling})))
        .select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("mark"),
                F.split(text_col, "\n").alias("lines"))
        .withColumn("words", F.transform("lines", _words)), "notice-texts")
    lines = (texts.select("id", "mark", F.posexplode(F.arrays_zip("lines", "words"))
                          .alias("paragraph", "line"))
             .where(_may_hold(F.col("line.lines"), deciding)))
    paragraphs = lines.select(
        "id", "mark", "paragraph", F.lit(1).alias("n_lines"), F.col("line.lines").alias("text"),
        _ngrams(F.col("line.words")).alias("grams")).union(
        _wrapped(texts, long, telling, min_similarity))
    paragraphs = staged(paragraphs, "notice-paragraphs")
    families = F.array(*map(F.lit, [NONE, *NOTICES]))
    scored = (
        model.transform(_features(paragraphs, known))
        .withColumn("family", F.get(families, F.col("prediction").cast("int")))
        .where(F.col("family") != NONE)
        .withColumn("probability", F.array_max(vector_to_array("probability"))))
    similarity = F.lit(0.0)
    for family in NOTICES:
        best = F.greatest(F.lit(0.0), *(
            _likeness(F.col("grams"), own) for name, _, own in notices if name == family))
        similarity = F.when(F.col("family") == family, best).otherwise(similarity)
    named = (F.col("probability") >= sure) & (F.col("similarity") >= min_similarity)
    found = scored.withColumn("similarity", similarity).select(
        "id", "mark", "paragraph", "n_lines",
        F.when(named, F.col("family")).otherwise("unknown").alias("family"),
        "probability", "similarity", F.col("text").alias("notice"))
    columns = found.columns[2:]
    # Equal rows of ``docs`` find the same notices: one of each is kept, with their number.
    return (
        found.groupBy("id", "mark", *columns).agg(F.count("*").alias("copies"))
        .groupBy("id", "mark").agg(F.sort_array(F.collect_list(
            F.struct(*columns, "copies"))).alias("found"))
        .select("id", F.explode(_without_overlaps(F.col("found"))).alias("found"))
        .select("id", "found.*")
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
        .select(F.col("id").alias(id_col), *columns))
