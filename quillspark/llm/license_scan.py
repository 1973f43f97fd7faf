"""Find licence texts in documents by votes on diagonals.

The words of licence templates and of all documents are cut into rolling
k-grams.  A join on the grams' hashes gives (document position, template
position) hits; hits of one passage share the difference of the two, the
diagonal.  Votes are counted per diagonal, diagonals that lie close together
(words were added or dropped in between) are merged, and a merged span counts
if it covers enough of the template.  Licences borrow sentences from each other,
so where passages of two licences overlap, the better covered one counts.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.llm.documents import read_documents, text_or_empty
from quillspark.session import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A word of a text whose A-Z still stand.  Java matches a negated class of ranges several times slower.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


class Template(NamedTuple):
    label: str
    text: str
    phrase: bool  # a phrase counts only where all its words stand one after another


PHRASES = (
    Template("gpl", "gnu general public license", True),
    Template("apache", "apache license", True),
    Template("cc-by", "cc by", True),
    Template("mit", "mit license", True),
)
# Passages by which licence texts and notices are recognised when their name is missing.
PASSAGES = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software.",
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED "
        "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE "
        "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution.",
        "ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND "
        "FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."),
    "apache": (
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, "
        "irrevocable copyright license"),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License"),
    "lgpl": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License",
        "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General Public License"),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        "If a copy of the MPL was not distributed with this file, You can obtain one at"),
}
NOTICES = tuple(Template(label, text, False) for label, texts in PASSAGES.items() for text in texts)
TEMPLATES = PHRASES + NOTICES
PHRASE_GRAM, NOTICE_GRAM = 2, 5
DRIFT = 4          # diagonals this close belong to one passage
LEAST_COVER = 0.6  # share of a notice's grams that must be found
STRETCH = 64       # words; overlapping passages are looked for within stretches of this length


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters; only A-Z change case."""
    return F.filter(F.split(F.translate(text, UPPER, LOWER), BETWEEN_WORDS), lambda w: w != "")


def template_words(template: Template) -> list[str]:
    return re.sub(BETWEEN_WORDS, " ", template.text.lower()).split()


def _grams(column: str, k: int, known: set[str] | None = None) -> Column:
    """Place and hash of every run of ``k`` words; with ``known``, of the runs that hold no other words."""
    starts = F.when(F.size(column) >= k, F.sequence(F.lit(0), F.size(column) - k))
    if known is not None:
        starts = F.filter(starts, lambda i: reduce(and_, [F.get(column, i + j).isin(known) for j in range(k)]))
    return F.coalesce(F.transform(starts, lambda i: F.struct(
        i.alias("at"), F.lit(k).alias("k"),
        F.xxhash64(*[F.get(column, i + j) for j in range(k)]).alias("gram"))), F.array())


def template_grams(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """template, label, phrase, n (grams in the template), place, k, gram."""
    rows = [(i, t.label, t.phrase, template_words(t)) for i, t in enumerate(templates)]
    frame = spark.createDataFrame(rows, "template int, label string, phrase boolean, words array<string>")
    grams = F.when(F.col("phrase"), _grams("words", PHRASE_GRAM)).otherwise(_grams("words", NOTICE_GRAM))
    return (frame.withColumn("g", grams).withColumn("n", F.size("g"))
            .select("template", "label", "phrase", "n", F.explode("g").alias("g"))
            .select("template", "label", "phrase", "n", F.col("g.at").alias("place"), "g.k", "g.gram"))


def best_covered(spans: DataFrame) -> DataFrame:
    """``spans`` without the notices that overlap a better covered notice of another licence."""
    # Few passages share a stretch, however long a text is.
    stretch = F.explode(F.sequence(F.floor(F.col("first") / STRETCH), F.floor(F.col("last") / STRETCH)))
    notices = spans.where(~F.col("phrase")).withColumn("stretch", stretch)
    a, b = notices.alias("a"), notices.alias("b")
    beaten = a.join(b, (F.col("a.digest") == F.col("b.digest")) & (F.col("a.stretch") == F.col("b.stretch"))
                    & F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("a.label") != F.col("b.label"))
                    & (F.col("a.first") <= F.col("b.last")) & (F.col("b.first") <= F.col("a.last"))
                    & (F.col("a.cover") < F.col("b.cover"))).select("a.doc_id", "a.digest", "a.template", "a.first").distinct()
    s, x = spans.alias("s"), beaten.alias("x")
    return s.join(x, F.col("s.doc_id").eqNullSafe(F.col("x.doc_id")) & (F.col("s.digest") == F.col("x.digest"))
                  & (F.col("s.template") == F.col("x.template")) & (F.col("s.first") == F.col("x.first")), "left_anti")


def license_spans(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Verified passages: doc_id, digest (of the text), template, label, phrase, first, last, cover.

    ``first`` and ``last`` are word positions.  Rows that repeat in ``docs``
    give one set of passages.
    """
    # A run with a word that no template has cannot match, so it is not hashed.
    in_phrases, in_notices = ({w for t in templates if t.phrase == phrase for w in template_words(t)} for phrase in (True, False))
    grams = (docs.select("doc_id", text_or_empty().alias("text"))
             .select("doc_id", F.xxhash64("text").alias("digest"), words(F.col("text")).alias("words"))
             .select("doc_id", "digest", F.explode(F.concat(
                 _grams("words", PHRASE_GRAM, in_phrases), _grams("words", NOTICE_GRAM, in_notices))).alias("g"))
             .select("doc_id", "digest", "g.at", "g.k", "g.gram"))
    # The templates are a fixed list given by the caller, so this side is small.
    hits = grams.join(F.broadcast(template_grams(docs.sparkSession, templates)), ["k", "gram"])
    passage = ["doc_id", "digest", "template", "label", "phrase", "n", "k"]
    diagonals = (hits.withColumn("diagonal", F.col("at") - F.col("place")).groupBy(*passage, "diagonal")
                 .agg(F.countDistinct("place").alias("votes"), F.min("at").alias("first"),
                      F.max("at").alias("last")))
    order = Window.partitionBy(*passage).orderBy("diagonal")
    apart = F.when(F.col("phrase") | F.lag("diagonal").over(order).isNull()
                   | (F.col("diagonal") - F.lag("diagonal").over(order) > DRIFT), 1).otherwise(0)
    merged = (diagonals.withColumn("apart", apart).withColumn("run", F.sum("apart").over(order))
              .groupBy(*passage, "run").agg(F.sum("votes").alias("votes"), F.min("first").alias("first"),
                                            (F.max("last") + F.col("k") - 1).alias("last")))
    cover = F.least(F.lit(1.0), F.col("votes") / F.col("n"))
    # Drift and repeats can add votes but not length: a span must also fit its template.
    fits = F.col("last") - F.col("first") < 2 * (F.col("n") + F.col("k"))
    spans = (merged.withColumn("cover", cover)
             .where(F.when(F.col("phrase"), F.col("votes") == F.col("n"))
                    .otherwise((F.col("cover") >= LEAST_COVER) & fits))
             .select("doc_id", "digest", "template", "label", "phrase", "first", "last", "cover"))
    return best_covered(stored(spans, "license-spans"))   # used several times, and small


def scan_documents(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Licences of every document, one row each, repeated rows included.

    n_base, first_word, last_word and base_labels count the phrases; labels has
    those of the notices too; score is 1 where a phrase stands and else the
    largest share of a notice found.  Null and empty texts have no words.
    """
    phrase = F.col("phrase")
    names = lambda c: F.array_join(F.sort_array(F.collect_set(c)), ",")
    found = (license_spans(docs, templates)
             .groupBy(F.col("doc_id").alias("of_doc"), F.col("digest").alias("of_digest"))
             .agg(F.count_if(phrase).alias("n_base"),
                  F.min(F.when(phrase, F.col("first"))).cast("long").alias("first_word"),
                  F.max(F.when(phrase, F.col("first"))).cast("long").alias("last_word"),
                  names(F.when(phrase, F.col("label"))).alias("base_labels"),
                  names(F.col("label")).alias("labels"), F.max("cover").alias("score")))
    rows = docs.select("doc_id", F.xxhash64(text_or_empty()).alias("digest"),
                       F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("n_words"))
    return (rows.join(found, F.col("doc_id").eqNullSafe(F.col("of_doc"))
                      & (F.col("digest") == F.col("of_digest")), "left")
            .select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
                    "first_word", "last_word", F.coalesce("base_labels", F.lit("")).alias("base_labels"),
                    F.coalesce("labels", F.lit("")).alias("labels"),
                    F.coalesce("score", F.lit(0.0)).alias("score")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and notices in every document."""
    return scan_documents(read_documents(spark, data_dir))
