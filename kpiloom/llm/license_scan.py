"""Finds licence notices in texts and names their family.

Every line of a text is a paragraph. A sparse logistic regression over word pairs and triples,
trained on parts of known notices and on the corpus's own lines, names the likeliest family or
none. A prediction counts only if it is surer than almost any line without a notice, and if the
paragraph also shares enough word groups with a known notice of that family; otherwise the
licence stays `unknown`.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.storage import documents, stored

#: Usual notices of each licence family, as projects write them.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This project is released under the Apache License 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "CC-BY-4.0": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ],
    "CC-BY-NC-4.0": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
    ],
    "all-rights-reserved": [
        "All rights reserved. No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Copyright. All rights reserved.",
    ],
}
#: Sentences that speak of licences without granting one.
NO_NOTICES = [
    "The driver lost the license after the accident.",
    "You need a license to fish in this lake.",
    "The bank was licensed under the new law.",
    "The band released the album under its own label.",
    "This version of the work was released in spring.",
]
NO_LICENCE, UNKNOWN = "none", "unknown"
#: Lines of the corpus that stand for text without a notice while the model is trained.
TRAINING_LINES = 20_000
#: Share of a known notice's or the paragraph's word groups that must agree.
LEAST_SIMILARITY = 0.5
#: Names and conditions that set licences with similar notices apart, and where a notice has its version.
TELLING = (
    r"\b(affero|apache|artistic|boost|bsd|cddl|cecill|derivatives|eclipse|eupl|gnu|isc|lesser|library|mit|mozilla|nc|nd|"
    r"noderivatives|noderivs|noncommercial|openssl|python|sa|sharealike|unlicense|zero|zlib|[al]gpl)\b"
)
VERSION = r"\b(?:version|v|licen[cs]e|attribution|by|noncommercial|gpl|apache|nc|mpl|sa|sharealike)[ ,-]*([0-9]+)(?![0-9-]*-clause)"


def word_groups(line: Column) -> Column:
    """Distinct pairs and triples of lower-case words; digits, dots and hyphens belong to words."""
    words = F.regexp_extract_all(F.lower(line), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), 0)
    marked = F.concat(F.array(F.lit("^")), words, F.array(F.lit("$")))
    return F.array_distinct(F.concat(
        F.zip_with(marked, F.slice(marked, 2, 1 << 30), lambda a, b: F.concat_ws(" ", a, b)),
        F.zip_with(F.zip_with(marked, F.slice(marked, 2, 1 << 30), lambda a, b: F.concat_ws(" ", a, b)), F.slice(marked, 3, 1 << 30), lambda a, b: F.concat_ws(" ", a, b)),
    ))


def telling_words(notice: Column) -> Column:
    """The distinct names, conditions and main version numbers in a notice."""
    low = F.lower(notice)
    return F.array_distinct(F.concat(F.regexp_extract_all(low, F.lit(TELLING), 1), F.regexp_extract_all(low, F.lit(VERSION), 1)))


def _parts_of_notices(spark: SparkSession) -> DataFrame:
    """(family, words): each notice whole and every half of it or more, as lines break it."""
    rows = spark.createDataFrame([(f, n) for f, notices in NOTICES.items() for n in notices], "family string, notice string")
    split = rows.select("family", F.split("notice", " ").alias("w")).withColumn("n", F.size("w"))
    spans = F.expr("flatten(transform(sequence(1, n), i -> transform(sequence(greatest(3, cast(n / 2 AS int)), greatest(3, n)), k -> struct(i, k))))")
    return split.select("family", "w", "n", F.explode(spans).alias("s")).where("s.i + s.k <= n + 1").select("family", F.array_join(F.slice("w", F.col("s.i"), F.col("s.k")), " ").alias("line"))


class LicenceModel:
    """The vocabulary, the regression on it and the probability from which it is believed."""

    def __init__(self, vocabulary: CountVectorizerModel, regression: LogisticRegressionModel, families: list[str], threshold: float = 0.5):
        self.vocabulary, self.regression, self.families, self.threshold = vocabulary, regression, families, threshold

    def predict(self, lines: DataFrame) -> DataFrame:
        """Adds `family` and `probability` to rows with `groups`."""
        scored = self.regression.transform(self.vocabulary.transform(lines)).withColumn("probability", F.array_max(vector_to_array("probability")))
        names = F.array(*[F.lit(f) for f in self.families])
        return scored.withColumn("family", F.get(names, F.col("prediction").cast("int"))).drop("features", "rawPrediction", "prediction")


def train(docs: DataFrame) -> LicenceModel:
    """Trains on parts of the known notices and a bounded sample of the corpus's lines."""
    spark = docs.sparkSession
    families = [NO_LICENCE, *NOTICES]
    number = F.array_position(F.array(*[F.lit(f) for f in families]), F.col("family")).cast("double") - 1
    sample = docs.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_LINES // 20).select(F.explode(F.split("text", "\n")).alias("line")).limit(TRAINING_LINES)
    told = F.lower("line").rlike("licen[cs]e|copyright|rights reserved|redistribut")  # may be notices themselves
    plain = sample.where(~told).select(F.lit(NO_LICENCE).alias("family"), "line").union(spark.createDataFrame([(NO_LICENCE, x) for x in NO_NOTICES], "family string, line string"))
    notices = _parts_of_notices(spark)
    examples = stored(notices.union(plain).select("family", word_groups(F.col("line")).alias("groups"), number.alias("label")), "licence-examples")
    vocabulary = CountVectorizer(inputCol="groups", outputCol="features", binary=True, vocabSize=1 << 16).fit(examples.where(F.col("family") != NO_LICENCE))
    rows = vocabulary.transform(examples)
    weights = rows.groupBy("label").count().withColumn("weight", 1000 / F.col("count")).drop("count")
    regression = LogisticRegression(weightCol="weight", regParam=0.001, elasticNetParam=0.5, maxIter=60, family="multinomial").fit(rows.join(weights, "label"))
    model = LicenceModel(vocabulary, regression, families)
    wrong = model.predict(examples.where(F.col("family") == NO_LICENCE).select("groups")).where(F.col("family") != NO_LICENCE)
    model.threshold = max(0.5, wrong.agg(F.percentile("probability", 0.99)).first()[0] or 0.0)
    return model


def find_licences(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, licence, probability, similarity, notice, n_notices.

    `licence` is the family of the surest confirmed notice, `unknown` if notices were predicted but
    none confirmed, and null without any. A notice is confirmed if it is like a known one of its
    family and names nothing that this family's notices lack, such as another version. Null and empty texts have none. Rows that repeat a
    doc_id are taken as one document.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    model = train(docs)
    spark = docs.sparkSession
    notices = [(f, n) for f, texts in NOTICES.items() for n in texts]
    known = spark.createDataFrame(notices, "family string, notice string").select("family", word_groups(F.col("notice")).alias("g"), telling_words(F.col("notice")).alias("t"))
    known = known.groupBy("family").agg(F.collect_list("g").alias("templates"), F.flatten(F.collect_list("t")).alias("told"))

    lines = docs.select("doc_id", F.explode(F.split("text", "\n")).alias("notice")).withColumn("groups", word_groups(F.col("notice")))
    # A line that names a licence is a notice even if it is like none of the known families.
    named = F.col("notice").contains("icense") & (F.size(telling_words(F.col("notice"))) > 0)
    predicted = model.predict(lines).where(((F.col("family") != NO_LICENCE) & (F.col("probability") >= model.threshold)) | named)
    shared = "size(array_intersect(groups, t)) / greatest(1, least(size(groups), size(t)))"
    compared = predicted.join(F.broadcast(known), "family", "left").withColumn("similarity", F.expr(f"array_max(transform(templates, t -> {shared}))"))
    judged = compared.select("doc_id", F.struct(
        F.coalesce(
            (F.col("probability") >= model.threshold) & (F.col("similarity") >= LEAST_SIMILARITY)
            & (F.size(F.array_except(telling_words(F.col("notice")), "told")) == 0), F.lit(False),
        ).alias("confirmed"), "probability", "similarity", "family", "notice",
    ).alias("found"))
    best = judged.groupBy("doc_id").agg(F.max("found").alias("best"), F.count(F.lit(1)).alias("n_notices"))
    licence = F.when(F.col("best.confirmed"), F.col("best.family")).when(F.col("best").isNotNull(), UNKNOWN)
    return docs.select("doc_id").distinct().join(best, "doc_id", "left").select(
        "doc_id", licence.alias("licence"), "best.probability", "best.similarity", "best.notice", F.coalesce("n_notices", F.lit(0)).alias("n_notices")
    )


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the licence that a notice in its text names."""
    return find_licences(documents(spark, sf_dir))
