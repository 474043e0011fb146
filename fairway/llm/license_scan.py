"""Licence notices in texts, found by a trained classifier of sentences.

A logistic regression over words and word pairs gives each sentence of each text a
probability for every licence family, for a notice of an unknown licence, and for no
notice at all.  These are calibrated on examples that the classifier has not seen.
Sentences that run over several lines are put together and judged again.  A family
is named only if the passage also resembles one of its templates; otherwise the
licence is ``unknown``.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairway.llm.common import stage

#: Usual notices of each licence family.
TEMPLATES = {
    "Apache": ("Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    "MIT": ("Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
            "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense."),
    "GPL": ("This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License."),
    "BSD": ("Released under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the conditions are met."),
    "MPL": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "Creative Commons": ("Licensed under CC BY-NC 4.0.", "Licensed under CC BY-SA 4.0.",
                         "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "All rights reserved": ("All rights reserved.", "Alle Rechte vorbehalten.", "Tous droits réservés.", "Todos los derechos reservados.",
                            "Tutti i diritti riservati.", "Todos os direitos reservados.", "Alle rechten voorbehouden.", "Все права защищены.",
                            "Wszelkie prawa zastrzeżone.", "版权所有", "保留所有权利", "無断転載を禁じます"),
}
UNKNOWN = "unknown"
FAMILIES = (None, *TEMPLATES, UNKNOWN)

#: What licences are called, and the sentences in which their names stand.
_NAMES = {
    "Apache": ("Apache License, Version 2.0", "Apache-2.0", "Apache 2 license"), "MIT": ("MIT License", "MIT license", "MIT"),
    "GPL": ("GNU General Public License, version 2", "GNU General Public License", "GPL-3.0-or-later", "GPLv3", "GNU GPL v2"),
    "BSD": ("BSD 2-Clause License", "BSD-3-Clause", "BSD license"), "MPL": ("Mozilla Public License 2.0", "MPL-2.0"),
    "Creative Commons": ("CC BY 4.0", "CC BY-NC-ND 3.0", "CC-BY-SA-4.0", "Creative Commons license", "CC0 1.0"),
    UNKNOWN: ("GNU Lesser General Public License", "LGPL-3.0", "GNU Affero General Public License", "Boost Software License", "Eclipse Public License",
              "ISC License", "Artistic License 2.0", "zlib license", "European Union Public Licence", "SIL Open Font License", "Open Database License",
              "license agreement", "licence that comes with it"),
}
_GRANTS = ("Licensed under the {}.", "Released under {}", "This work is licensed under the {}.", "distributed under the terms of the {}", "SPDX-License-Identifier: {}",
           "License: {}", "The {} applies to this file.", "This library is available under the {}.", "Use of this software is subject to the {}.",
           "You may use this package under the {}.", "Published under a {}.", "Veröffentlicht unter der {}.", "Publié sous licence {}.", "Publicado bajo la licencia {}.",
           "{} applies to all files here")
#: Notices that name no licence.
_STATEMENTS = ("Copyright 2021 by the authors.", "Copyright (c) 2011-2014 The Example Company", "© 2019 Example Ltd", "Copyright © 2003 Example Press", "(c) 1999 The Authors",
               "This file may not be copied or distributed without written permission.", "No part of this book may be reproduced without permission of the publisher.",
               "You may copy and share this text for private purposes only.", "You may not use this file for commercial purposes.", "Free for non-commercial use only.",
               "For personal, non-commercial use only.", "Commercial use is prohibited.", "This work has been released into the public domain.", "This text is in the public domain.",
               "Dieses Werk ist gemeinfrei.", "Permission is granted to copy and distribute verbatim copies of this document.", "Redistribution is not permitted.",
               "The software is provided as is, without warranty of any kind, express or implied.", "This document is confidential and proprietary.",
               "You are free to share and adapt this material with attribution.")
#: Ordinary sentences that use the same words, put together from their parts.
_ORDINARY = (
    (("She", "The driver", "His lawyer", "A court", "The city", "Our old neighbour", "The newspaper", "Nobody"),
     ("lost", "renewed", "talked about", "won", "wrote about", "changed", "was asked for", "published a story on"),
     ("the driving license last year.", "a fishing licence.", "the copyright case of 2018.", "a copyright dispute between two singers.", "all human rights.",
      "the rights of the workers.", "the rights to the film in 2020.", "permission to leave the room.", "the terms of the hunting licence.", "the terms of the contract.",
      "the general public.", "a public library.", "the free software.", "a warranty for the car.", "the version of the story.", "a seat that was reserved.", "the license plate.")),
    (("The permission", "The fishing licence", "The driving license", "The copyright", "The warranty", "The patent", "Her work permit"),
     ("was refused", "expired", "ended", "was taken away", "was given", "was questioned"), ("last week.", "by the council.", "by a judge.", "in the end.", "too late.")),
    (("They have", "You have", "We had", "The people have"), ("all rights", "every right", "the right", "no right", "all the rights"),
     ("to complain.", "to know.", "to vote.", "to be here.", "to be proud of it.", "that they need.")),
)
#: Most ordinary sentences of the corpus to learn from.
SAMPLE = 10_000


@dataclass(frozen=True)
class LicenseModel:
    classifier: PipelineModel
    slope: float
    offset: float


def paragraphs(docs: DataFrame) -> DataFrame:
    """``row, doc_id, paragraph, sentence, text``: every sentence of every whole text.

    ``row`` tells the rows of ``docs`` apart, ``paragraph`` is the number of the
    line and ``sentence`` that within the line, both counted from 0.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")  # numbered before they are cut
    lines = rows.select("row", "doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "line"))
    sentences = lines.select("row", "doc_id", "paragraph", F.posexplode(F.split("line", r"(?<=[.!?])\s+(?=\p{Lu})")).alias("sentence", "text"))
    return sentences.where(F.col("text").rlike(r"[\p{L}©]"))


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\d©]+", " ")), " ")


def _described(rows: DataFrame) -> DataFrame:
    """Add the words with a mark at both ends, and the pairs of neighbours, as one list."""
    marked = rows.withColumn("_words", F.concat(F.array(F.lit("^")), _words(F.col("text")), F.array(F.lit("$"))))
    pairs = F.zip_with(F.slice("_words", F.lit(1), F.size("_words") - 1), F.slice("_words", F.lit(2), F.size("_words")), lambda a, b: F.concat(a, F.lit(" "), b))
    return marked.withColumn("terms", F.concat("_words", pairs)).drop("_words")


def _likeness(text: Column) -> Column:
    """For each family, the largest share of a template's words that a passage has."""
    words = _words(text)
    of = lambda t: F.size(F.array_intersect(words, _words(F.lit(t)))) / F.size(F.array_distinct(_words(F.lit(t))))
    return F.array(F.lit(0.0), *(F.array_max(F.array(*map(of, texts))) for texts in TEMPLATES.values()))


def example_notices() -> list[tuple[str, str | None]]:
    """Made-up sentences with their family: notices, and ordinary sentences of the same words."""
    named = [(grant.format(name), family) for family, names in _NAMES.items() for name in names for grant in _GRANTS]
    whole = [(t, family) for family, texts in TEMPLATES.items() for t in texts] + [(t, UNKNOWN) for t in _STATEMENTS]
    # parts of long notices, as they stand on the lines of a wrapped text
    parts = [(" ".join(words[at:at + 9]), family) for t, family in whole if len(words := t.split()) > 9 for at in range(0, len(words) - 4, 4)]
    return named + (whole + parts) * 4 + [(" ".join(words), None) for parts in _ORDINARY for words in product(*parts)]


def train(spark: SparkSession, ordinary: DataFrame, sample: int = SAMPLE) -> LicenseModel:
    """Fit the classifier on example notices and on a bounded sample of the corpus's own sentences.

    ``ordinary`` has ``text``.  Equal sentences count once, and those that resemble a
    template are not taken for ordinary.  One example in four calibrates the
    probability that a sentence is a notice.
    """
    examples = spark.createDataFrame([(t, float(FAMILIES.index(f))) for t, f in example_notices()], "text string, label double")
    place = F.shiftrightunsigned(F.xxhash64("text"), 32)  # 32 bits
    n = ordinary.count()
    drawn = ordinary.where(place < int(min(1, 4 * sample / max(n, 1)) * (1 << 32))).select("text").distinct().orderBy(place, "text").limit(sample)
    drawn = stage(drawn.where(F.array_max(_likeness(F.col("text"))) < 0.5).select("text", F.lit(0.0).alias("label")), "ordinary")
    part = lambda seed, n: F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(n))
    # half of the sample only helps to find notices in the other half, which are not ordinary
    rows = examples.withColumn("kind", F.lit("example")).unionByName(drawn.withColumn("kind", F.when(part(2, 2) == 0, "helper").otherwise("ordinary")))
    rows = _described(rows.withColumn("part", part(1, 4)).coalesce(4))
    terms = CountVectorizer(inputCol="terms", outputCol="features", minDF=2, vocabSize=1 << 15, binary=True).fit(rows)
    described = terms.transform(rows).drop("terms", "text").cache()
    helper = LogisticRegression(regParam=1e-4, maxIter=30, labelCol="any").fit(
        described.where("kind != 'ordinary'").withColumn("any", (F.col("label") > 0).cast("double")))
    told = helper.transform(described.where("kind != 'helper'")).where("kind = 'example' OR prediction = 0").select("features", "label", "part")
    fitted = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=50).fit(told.where("part > 0"))
    unseen = fitted.transform(told.where("part = 0")).select(_odds(vector_to_array("probability")).alias("odds"), (F.col("label") > 0).cast("double").alias("label"))
    scale = LogisticRegression(regParam=1e-3).fit(VectorAssembler(inputCols=["odds"], outputCol="features").transform(unseen))
    described.unpersist()
    return LicenseModel(PipelineModel([terms, fitted]), float(scale.coefficients[0]), float(scale.intercept))


def _odds(probability: Column) -> Column:
    """Log odds that a sentence is a notice, of any family."""
    none = F.greatest(F.lit(1e-12), probability[0])
    return F.log(F.greatest(F.lit(1e-12), 1 - none) / none)


def _judged(rows: DataFrame, model: LicenseModel) -> DataFrame:
    """Add ``p`` (one probability a family, as the classifier gives them) and the calibrated ``notice``."""
    # a filter on a plain column would work the classifier out again for each mention; a generator does so once
    once = F.inline(F.array(F.struct(vector_to_array("probability").alias("p"))))
    found = model.classifier.transform(_described(rows)).select(*rows.columns, once)
    return found.withColumn("notice", 1 / (1 + F.exp(-(model.slope * _odds(F.col("p")) + model.offset))))


def passages(docs: DataFrame, model: LicenseModel, least: float = 0.3, least_likeness: float = 0.6) -> DataFrame:
    """``doc_id, paragraph, text``: sentences that may be notices, put together over line ends.

    A sentence goes on with the next line if it has no end of its own and the next
    line may be part of a notice, but not if that line resembles a whole one.
    """
    likely = _judged(paragraphs(docs), model).where(F.col("notice") >= least).drop("p", "notice")
    order = Window.partitionBy("row").orderBy("paragraph", "sentence")
    before = F.lag(F.struct("paragraph", "text")).over(order)
    goes_on = (before["paragraph"] == F.col("paragraph") - 1) & (F.col("sentence") == 0) & ~before["text"].rlike(r"[.!?][^\p{L}\d]*$") & (
        F.array_max(_likeness(F.col("text"))) < least_likeness)
    numbered = likely.withColumn("_new", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)).withColumn("_passage", F.sum("_new").over(order))
    parts = F.array_sort(F.collect_list(F.struct("paragraph", "sentence", "text")))
    return numbered.groupBy("row", "doc_id", "_passage").agg(parts.alias("parts")).select(
        "doc_id", F.col("parts")[0]["paragraph"].alias("paragraph"), F.array_join("parts.text", "\n").alias("text"))


def scan(docs: DataFrame, model: LicenseModel, least: float = 0.5, least_likeness: float = 0.6) -> DataFrame:
    """``doc_id, paragraph, family, probability, likeness, text`` of every licence notice.

    ``paragraph`` is the number of the notice's first line, and ``probability`` that
    of its being a notice, at least ``least``.  A passage that has all words of
    several families' templates has a row for each.  Null and empty texts have none;
    repeated rows are scanned each; other columns are ignored.
    """
    found = _judged(passages(docs, model, least_likeness=least_likeness), model).where(F.col("notice") >= least).withColumn("like", _likeness(F.col("text")))
    families = F.slice("p", 2, len(TEMPLATES))
    numbers = F.filter(F.sequence(F.lit(1), F.lit(len(TEMPLATES))), lambda i: (F.get("like", i) >= 1) | (
        (i == F.array_position(families, F.array_max(families))) & (F.get("like", i) >= least_likeness)))
    found = found.withColumn("numbers", numbers)
    found = found.withColumn("no", F.explode(F.when(F.size("numbers") > 0, F.col("numbers")).otherwise(F.array(F.lit(len(TEMPLATES) + 1)))))
    return found.select("doc_id", "paragraph", F.get(F.array(*map(F.lit, FAMILIES)), F.col("no")).alias("family"),
                        F.col("notice").alias("probability"), F.coalesce(F.get("like", F.col("no")), F.array_max("like")).alias("likeness"), "text")
