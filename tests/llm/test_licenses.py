from collections import Counter

from pyspark.sql import functions as F

from ordermart.llm import licenses, queries
from tests.conftest import data_dir


def test_notices_in_documents(spark):
    folder = data_dir("sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    planted = {"Released under the MIT License.": "mit", "Licensed under CC BY-NC 4.0.": "cc-by-nc",
               "Licensed under the Apache License, Version 2.0.": "apache",
               "This work is licensed under the GNU General Public License, version 3.": "gpl"}
    want = Counter()
    for doc, text in docs.select("doc_id", "text").collect():
        for at, line in enumerate(text.split("\n")):
            if line in planted:
                want[doc, at, planted[line]] += 1
    got = queries.license_notices(spark, folder).collect()
    assert want <= Counter((r.doc_id, r.paragraph, r.family) for r in got)


def test_families_unknown_and_odd_rows(spark):
    # Notices and sentences made up for the test.
    rows = [(1, "Text.\nThis project is released under the terms of the MIT License.\nMore text."),
            (2, "Our permission slips are due on Friday, and the copyright lesson is on Monday."),
            (3, "Licensed under the Foobar Community License, Version 7."), (4, None), (5, ""),
            (6, "no notice here " * 20_000), (7, "SPDX-License-Identifier: MIT"),
            (7, "SPDX-License-Identifier: MIT")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, family string")
    got = Counter((r.doc_id, r.paragraph, r.family) for r in licenses.find_licenses(docs).collect())
    assert got[1, 1, "mit"] == 1 and got[7, 0, "mit"] == 2 and got[3, 0, "unknown"] == 1
    assert not any(doc in (2, 4, 5, 6) for doc, _, _ in got)
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_notices_wrapped_over_lines(spark):
    # Texts made up for the test, around the usual file headers.
    gpl = ("# This program is free software: you can redistribute it and/or modify\n"
           "# it under the terms of the GNU General Public License as published by\n"
           "# the Free Software Foundation, either version 3 of the License, or\n"
           "# (at your option) any later version.")
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n"
           "of this software and associated documentation files (the \"Software\"), to deal\n"
           "in the Software without restriction, including without limitation the rights\n"
           "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell")
    bsd = ("Redistribution and use in source and\nbinary forms, with or without\n"
           "modification, are permitted provided\nthat the following conditions are met:")
    rows = [(i, f"A first line.\n{text}\nThe rest of the text goes on here.")
            for i, text in enumerate((gpl, mit, bsd, f"{bsd}\n{bsd}"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.paragraph, r.family) for r in licenses.find_licenses(docs).collect()
                 if r.n_lines > 1)
    assert got == [(0, 1, "gpl"), (1, 1, "mit"), (2, 1, "bsd"), (3, 1, "bsd"), (3, 5, "bsd")]


def test_notices_without_common_words(spark):
    # Notices made up for the test.
    rows = [(1, "Distributed under the GNU GPL v3."), (2, "Available under the terms of Apache 2.0."),
            (3, "This work is available under CC BY-NC 4.0.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.family for r in licenses.find_licenses(docs).collect()}
    assert got == {1: "gpl", 2: "apache", 3: "cc-by-nc"}


def test_short_names_and_related_licences(spark):
    """Machine-readable names, and the relatives of the GPL under their own names."""
    want = {"SPDX-License-Identifier: MPL-2.0": "mpl", "SPDX-License-Identifier: LGPL-2.1-only": "lgpl",
            "// SPDX-License-Identifier: BSD-2-Clause": "bsd", "SPDX-License-Identifier: AGPL-3.0-only": "agpl",
            "Available under the GNU AGPL v3.": "agpl",
            "This work is licensed under the GNU Lesser General Public License, version 3.": "lgpl",
            "This work is licensed under the GNU General Public License, version 2.": "gpl"}
    docs = spark.createDataFrame([(i, f"Some text.\n{line}") for i, line in enumerate(want)],
                                 "doc_id long, text string")
    got = {r.doc_id: r.family for r in licenses.find_licenses(docs).collect()}
    assert got == dict(enumerate(want.values()))


def test_skipped_lines_are_no_notices(spark):
    """The classifier takes no line for a notice that lacks every telling word."""
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    model, _, known, deciding = licenses.fit_license_model(docs)
    lines = docs.select(F.explode(F.split("text", "\n")).alias("text")).distinct()
    rows = licenses._features(lines.withColumn("grams", licenses.word_ngrams(F.col("text"))), known)
    notices = model.transform(rows).where("prediction > 0").select("text").collect()
    assert notices and all(any(w in r.text.lower() for w in deciding) for r in notices)
