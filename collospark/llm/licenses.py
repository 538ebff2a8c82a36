"""Licence statements in text, found by a trained paragraph classifier.

A multinomial logistic regression learns licence families from published
licence sentences and all ordinary paragraphs of the corpus: three of four
teach it, the others set the bound.  It looks at the words, pairs and triples
of words that the sentences use.  A paragraph of any wording is a statement if
the classifier's doubt that it is ordinary passes the bound, which nearly all
ordinary paragraphs that it has not learned from stay below.  Its
family is accepted if that is as sure, if enough of the paragraph's words
stand in one of the family's sentences, and if it names the family by words
that no other licence uses; anything else is of unknown licence.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.llm import tables
from collospark.session import cut_lineage

# Sentences by which texts declare their licence, by family.
SENTENCES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
               "This project is released under the Apache 2.0 license.", "License: Apache-2.0", "Dual licensed: MIT/Apache-2.0"],
    "mit": ["Released under the MIT License.", "This project is licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
            "Released under the GPL, version 2 or later."],
    "bsd": ["Licensed under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
            "Use of this source code is governed by a BSD-style license."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "Licensed under the Mozilla Public License, version 2.0."],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "public-domain": ["This work is released into the public domain.", "This work has been dedicated to the public domain under CC0 1.0 Universal."],
    "reserved": ["All rights reserved.", "Copyright the authors. All rights reserved.", "No part of this publication may be reproduced without permission."],
}
#: Further terms of Creative Commons licences.
CC_TERMS = r"share.?alike|\bsa\b|non.?commercial|\bnc\b|no.?deriv|\bnd\b"
#: Words by which a statement, in lower case, names its family and no relative of it.
NAMED = {
    "apache": r"\bapache\b",
    "mit": r"\bmit\b|hereby granted, free of charge",
    "gpl": r"(?<!lesser |library |affero )general public licen[cs]e|\bgpl",
    "bsd": r"\bbsd\b|redistribution and use in source and binary forms",
    "mpl": r"\bmozilla public\b|\bmpl\b",
    "cc-by": rf"^(?!.*({CC_TERMS})).*(\bcc.by\b|creative commons attribution)",
    "cc-by-sa": r"^(?!.*(non.?commercial|\bnc\b)).*(\bcc.by.sa\b|attribution.share.?alike)",
    "cc-by-nc": r"^(?!.*(share.?alike|\bsa\b|no.?deriv|\bnd\b)).*(\bcc.by.nc\b|attribution.non.?commercial)",
    "public-domain": r"\bpublic domain\b|\bcc0\b",
    "reserved": r"\brights reserved\b|\bwithout\b.*\bpermission\b",
}
FAMILIES = ["none", *SENTENCES]
#: A paragraph with one of these terms and the words of a sentence above is no example of an ordinary one.
TERMS = r"(?i)licen[cs]|copyright|rights reserved|permi(t|ssion)|redistribut|public domain|creative commons|\b(GPL|CC|MIT|BSD|Apache|Mozilla)\b"
#: Parts of these terms in lower case; text without any of them is spared the slower pattern.
TERM_PARTS = ["licen", "copyright", "reserved", "permi", "redistribut", "public domain", "creative commons", "gpl", "cc", "mit", "bsd", "apache", "mozilla"]
COMMON = 10              # all ordinary paragraphs together weigh so many times as much as all statements
OVERLAP = 0.6
ACCEPTED = 0.001         # share of ordinary paragraphs that may pass the bound
WORD = r"[^a-z0-9]+"


def _words(text):
    return F.array_remove(F.split(F.lower(text), WORD), "")


def _overlap(sentences):
    """The largest share of the text's distinct words that one of the sentences holds."""
    own = F.array_distinct(_words(F.col("text")))
    # named once only: Spark computes repeated parts of a filter for every row, needed or not
    shares = F.transform(F.array(own), lambda o: F.array_max(F.transform(sentences, lambda s: F.size(F.array_intersect(o, s)) / F.size(o))))
    return F.coalesce(shares[0], F.lit(0.0))


def _examples(spark: SparkSession) -> DataFrame:
    """(text, label): the sentences, whole and with each single word left out."""
    rows = [(sentence, float(FAMILIES.index(family))) for family, known in SENTENCES.items() for sentence in known]
    whole = spark.createDataFrame(rows, "text string, label double")
    words = F.split("text", " ")
    partly = whole.select(F.posexplode(words).alias("i", "w"), "text", "label").select(
        F.array_join(F.filter(F.transform(words, lambda w, j: F.when(j != F.col("i"), w)), lambda w: w.isNotNull()), " ").alias("text"), "label")
    return whole.unionByName(partly)


def fit_features(stated: DataFrame) -> PipelineModel:
    """Steps that turn text into features: which words, pairs and triples of words of the statements it holds."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="w1", pattern=WORD),
        NGram(n=2, inputCol="w1", outputCol="w2"), NGram(n=3, inputCol="w1", outputCol="w3"),
        SQLTransformer(statement="SELECT *, concat(w1, w2, w3) AS grams FROM __THIS__"),
        CountVectorizer(inputCol="grams", outputCol="features", binary=True)]).fit(stated)


def ordinary_paragraphs(paragraphs: DataFrame) -> DataFrame:
    """(features, held, times) of all different ordinary paragraphs (text, features); one of four is held back from learning.

    Paragraphs with the same features are one row with their number.
    """
    every = F.array(*(_words(F.lit(s)) for sentences in SENTENCES.values() for s in sentences))
    hinted = reduce(or_, (F.contains(F.lower("text"), F.lit(part)) for part in TERM_PARTS))
    plain = paragraphs.where(~(hinted & F.col("text").rlike(TERMS) & (_overlap(every) >= OVERLAP)))
    return (plain.select(F.xxhash64("text").alias("key"), "features").distinct()
            .groupBy("features", (F.pmod("key", F.lit(4)) == 0).alias("held")).agg(F.count("*").alias("times")))


def fit(stated: DataFrame, ordinary: DataFrame) -> tuple[LogisticRegressionModel, float]:
    """(classifier, bound) learned from statements (features, label) and ordinary paragraphs (features, held, times)."""
    usual = ordinary.where("not held").select("features", F.lit(0.0).alias("label"), "times")
    weight = COMMON * stated.count() / (usual.agg(F.sum("times")).first()[0] or 1)
    learn = stated.select("features", "label", F.lit(1.0).alias("weight")).unionByName(
        usual.select("features", "label", (F.col("times") * weight).alias("weight")))
    model = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=60, weightCol="weight").fit(learn)
    # rounded, so that the percentile keeps few different values however large the corpus is
    other = (model.transform(ordinary.where("held")).select(F.round(1 - vector_to_array("probability")[0], 4).alias("p"), "times")
             .agg(F.percentile("p", F.lit(1 - ACCEPTED), F.col("times"))).first()[0])
    return model, max(0.5, min(other or 0.0, 0.95))


def paragraphs_of(docs: DataFrame) -> DataFrame:
    """(doc_id, paragraph, text): the lines of all texts that are not blank."""
    lines = docs.select("doc_id", F.posexplode(F.split(F.col("text").cast("string"), r"\R")).alias("paragraph", "text"))
    return lines.where(F.trim("text") != "")


def find_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, paragraph, text, family, probability, overlap) of every licence statement.

    ``family`` is 'unknown' where a statement speaks of a licence but fits no
    known family.  Null and empty texts have no statements; repeated rows
    repeat theirs.
    """
    examples = _examples(docs.sparkSession)
    features = fit_features(examples)
    # stored, so that the words of the corpus are taken once for learning and finding
    paragraphs = tables.store(features.transform(paragraphs_of(docs)).select("doc_id", "paragraph", "text", "features"))
    model, bound = fit(features.transform(examples), cut_lineage(ordinary_paragraphs(paragraphs)))
    found = (model.transform(paragraphs).withColumn("chances", vector_to_array("probability"))
             .where(1 - F.col("chances")[0] >= bound))
    families = F.array(*map(F.lit, FAMILIES))
    known = F.create_map(*(x for family, sentences in SENTENCES.items() for x in (
        F.lit(family), F.array(*(_words(F.lit(s)) for s in sentences)))))
    guess = F.element_at(families, F.col("prediction").cast("int") + 1)
    found = found.withColumn("probability", F.array_max("chances")).withColumn("overlap", _overlap(known[guess]))
    names = F.create_map(*(F.lit(x) for pair in NAMED.items() for x in pair))
    sure = (F.col("probability") >= bound) & (F.col("overlap") >= OVERLAP) & F.regexp_like(F.lower("text"), names[guess])
    return found.select("doc_id", "paragraph", "text", F.when(sure, guess).otherwise("unknown").alias("family"), "probability", "overlap")


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """(doc_id, families, statements) of the whole documents table; families is empty where no licence is named."""
    docs = tables.read_documents(spark, base)
    found = (find_licenses(docs).groupBy("doc_id")
             .agg(F.array_sort(F.collect_set("family")).alias("families"), F.count("*").alias("statements")))
    return (docs.select("doc_id").join(found, "doc_id", "left")
            .select("doc_id", F.coalesce("families", F.array().cast("array<string>")).alias("families"),
                    F.coalesce("statements", F.lit(0)).alias("statements")))
