"""Find licence statements in texts and name the licence family.

A logistic regression over hashed words and word pairs is trained on well-known
licence wordings against all ordinary paragraphs of the corpus.  Most of its
weights are zero.  A paragraph is a licence statement only if its probability exceeds
that of the corpus's ordinary paragraphs, or 0.9 where one of these comes higher, and
if it shares enough words and word pairs with a known wording.  It gets the
family if some of those belong to that family alone, and else is ``unknown``.

All work is done by DataFrame expressions and Spark's own machine learning.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framestream.llm.expressions import let
from framestream.sources.storage import materialize

UNKNOWN = "unknown"
ORDINARY = "ordinary"
FEATURES = 1 << 12
COMMON_SHARE = 0.5  # of the words and pairs of a wording, or of a line that quotes part of it
QUOTED = 12  # words and pairs that a quoted part holds at least
WRAP = 12  # words on a line of a wrapped notice
BLANKS = r"[^\p{L}\p{N}.]+"

#: family -> usual wordings of its notices and of its terms; those of the unknown
#: class name no licence
WORDINGS = {
    "apache": [
        "Apache License",
        "Apache License, Version 2.0",
        "License: Apache 2.0",
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "mit": [
        "MIT License",
        "The MIT License (MIT)",
        "License: MIT",
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ],
    "gpl": [
        "GNU General Public License",
        "License: GPL",
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU General Public License along with this program.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "bsd": [
        "BSD License",
        "BSD 3-Clause License",
        "License: BSD",
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "mpl": [
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "creative-commons": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Released under the Creative Commons Attribution-ShareAlike license.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ],
    "isc": [
        "ISC License",
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "SPDX-License-Identifier: ISC",
    ],
    "boost": [
        "Boost Software License - Version 1.0",
        "Distributed under the Boost Software License, Version 1.0.",
        "SPDX-License-Identifier: BSL-1.0",
    ],
    UNKNOWN: [
        "Released under the license.",
        "Licensed under the license.",
        "Distributed under the license.",
        "This project is licensed under the terms of the license.",
        "This work is licensed under the license.",
        "SPDX-License-Identifier:",
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "SPDX-License-Identifier: Unlicense",
    ],
}


def word_grams(text: Column) -> Column:
    """Distinct words and pairs of neighbouring words, in lower case."""
    words = F.filter(F.split(F.lower(text), BLANKS), lambda word: word != "")
    pairs = lambda w: F.zip_with(F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
    return let(words, lambda w: F.array_distinct(F.concat(w, pairs(w))))


def _wordings(spark: SparkSession) -> DataFrame:
    rows = [(family, text) for family, texts in WORDINGS.items() for text in texts]
    return spark.createDataFrame(rows, "family string, paragraph string").withColumn("grams", word_grams(F.col("paragraph")))


def _wording_grams(spark: SparkSession) -> list[str]:
    """All words and word pairs of the wordings, which are the only ones that the model looks at."""
    return sorted(r["gram"] for r in _wordings(spark).select(F.explode("grams").alias("gram")).distinct().collect())


def _known(grams: Column, vocabulary: list[str]) -> Column:
    return F.filter(grams, lambda gram: gram.isin(vocabulary))


def train_licence_model(lines: DataFrame) -> tuple[PipelineModel, list[str], float]:
    """The fitted model, its families in label order, and the probability that a
    paragraph must exceed.  ``lines`` has a column ``text``; all of them are
    ordinary text, but for those that speak of licences.

    Paragraphs that hold the same words and pairs of the wordings look alike to the
    model, so they are counted and trained on as one row with their number as weight."""
    spark = lines.sparkSession
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="known", outputCol="features")
    speaks = F.col("text").rlike("(?i)licen[sc]|permission|redistribut|spdx")
    known = lines.where(F.col("text").rlike(r"[\p{L}\p{N}]") & ~speaks).select(
        F.sort_array(_known(word_grams(F.col("text")), _wording_grams(spark))).alias("known")
    )
    plain = materialize(hashing.transform(known.groupBy("known").agg(F.count("*").alias("n"))).select("features", "n"))
    families = [ORDINARY, *sorted(WORDINGS)]
    # a wording also counts with every third part of it left out, as texts quote loosely
    gaps = F.explode(F.sequence(F.lit(0), F.lit(3))).alias("gap")
    # and line by line, as notices are wrapped
    words = F.split("paragraph", " ")
    line = F.explode(F.sequence(F.lit(1), F.size(words), F.lit(WRAP))).alias("first")
    wrapped = _wordings(spark).where(F.size(words) > WRAP).select("family", words.alias("words"), line).select(
        "family", word_grams(F.array_join(F.slice("words", F.col("first"), F.lit(WRAP)), " ")).alias("grams")
    )
    loose = _wordings(spark).select("family", "grams").union(wrapped).select("family", "grams", gaps).select(
        (F.array_position(F.array(*map(F.lit, families)), F.col("family")).cast("double") - 1).alias("label"),
        F.expr("filter(grams, (g, i) -> gap = 3 OR i % 3 != gap)").alias("known"),
    )
    stated = materialize(hashing.transform(loose).select("label", "features", F.lit(1.0).alias("weight")))
    # ordinary text weighs as much as all wordings, however long the corpus is
    each = stated.count() / (plain.agg(F.sum("n")).first()[0] or 1)
    rows = stated.union(plain.select(F.lit(0.0), "features", F.col("n") * each))
    regression = LogisticRegression(family="multinomial", regParam=0.001, elasticNetParam=0.5, maxIter=40, weightCol="weight").fit(rows)
    limit = regression.transform(plain).agg(F.max(1 - vector_to_array("probability")[0])).first()[0]
    return PipelineModel([hashing, regression]), families, min(max(limit or 0.0, 0.5), 0.9)


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, paragraph, text, family, probability, common_share) for every paragraph
    (line) that states a licence, with its number in the text from 0.

    ``common_share`` is the largest share of words and word pairs that the
    paragraph has in common with a wording of the likeliest family; a line may quote only part of a long one.
    ``family`` is ``unknown`` for statements that fit no known family.  Null and empty
    texts state nothing.  Null ids stay null, repeated rows are searched each, an
    empty table gives no rows, and other columns are ignored.
    """
    lines = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(F.col(text_col).cast("string"), "\n")).alias("paragraph", "text"))
    paragraphs = lines.withColumn("grams", word_grams(F.col("text"))).withColumn("known", _known(F.col("grams"), _wording_grams(docs.sparkSession)))
    model, families, limit = train_licence_model(lines)
    scored = model.transform(paragraphs.where(F.size("known") > 0)).withColumn("by_family", vector_to_array("probability"))
    named = F.slice("by_family", 2, len(families))
    likely = scored.where(1 - F.col("by_family")[0] > limit).select(
        "id", "paragraph", "text", "grams",
        F.get(F.array(*map(F.lit, families[1:])), (F.array_position(named, F.array_max(named)) - 1).cast("int")).alias("family"),
        F.array_max(named).alias("probability"),
    )
    wordings = _wordings(docs.sparkSession)
    # words and pairs that no other family's wordings hold
    own = (
        wordings.where(F.col("family") != UNKNOWN).select("family", F.explode("grams").alias("gram")).groupBy("gram").agg(F.collect_set("family").alias("by"))
        .where(F.size("by") == 1).groupBy(F.col("by")[0].alias("family")).agg(F.collect_list("gram").alias("own"))
    )
    known = wordings.groupBy("family").agg(F.collect_list("grams").alias("wordings")).join(own, "family", "left")
    fitting = lambda w: F.size(F.array_intersect(w, F.col("grams"))) / F.least(F.size(w), F.greatest(F.size("grams"), F.lit(QUOTED)))
    return (
        likely.join(F.broadcast(known), "family")  # a row per family
        .withColumn("common_share", F.array_max(F.transform("wordings", fitting)))
        .where(F.col("common_share") >= COMMON_SHARE)
        .select(
            F.col("id").alias(id_col), "paragraph", "text",
            F.when(F.arrays_overlap("own", "grams"), F.col("family")).otherwise(UNKNOWN).alias("family"),
            "probability", "common_share",
        )
    )
