"""Languages for posts that lack one, learnt from the labelled posts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.functions.features import NUM_FEATURES, bucket_array
from quillspark.plans.feed import feed
from quillspark.session import ship_package, stored

UNDETERMINED = "und"
BLOCK = 4096       # texts that are scored at once
LANGUAGES = 2000   # that one pass over the texts compares; more take more passes


def learn_languages(posts: DataFrame) -> DataFrame:
    """lang, posts, terms and ``seen`` (how often each bucket occurs) for every language of ``posts``.

    ``posts`` has lang and buckets.  There is one small row for each language.
    """
    sizes = posts.groupBy("lang").agg(F.count("*").alias("posts"), F.sum(F.size("buckets")).alias("terms"))
    seen = (posts.select("lang", F.explode("buckets").alias("bucket")).groupBy("lang", "bucket").count()
            .groupBy(F.col("lang").alias("of")).agg(F.map_from_entries(F.collect_list(F.struct("bucket", "count"))).alias("seen")))
    return sizes.join(seen, F.col("lang") == F.col("of"), "left").drop("of")


def scorer(known: list, all_posts: int):
    """A function from texts' buckets to the likeliest of the ``known`` languages and its score."""
    names = [row["lang"] for row in known]
    weights = np.zeros((NUM_FEATURES, len(known)))
    for i, row in enumerate(known):
        for bucket, times in (row["seen"] or {}).items():
            weights[bucket, i] = times
    weights = np.log((weights + 1) / (np.array([row["terms"] for row in known]) + NUM_FEATURES))
    start = np.log(np.array([row["posts"] for row in known]) / all_posts)

    @F.arrow_udf("struct<score: double, label: string>")
    def likeliest(buckets: pa.Array) -> pa.Array:
        best, score = [np.zeros(0, int)], [np.zeros(0)]
        ends, terms = buckets.offsets.to_numpy(), buckets.values.to_numpy(zero_copy_only=False)
        for at in range(0, len(buckets), BLOCK):
            bounds = ends[at:at + BLOCK + 1]
            rows = len(bounds) - 1
            cell = np.repeat(np.arange(rows), np.diff(bounds)) * NUM_FEATURES + terms[bounds[0]:bounds[-1]]
            counts = np.bincount(cell, minlength=rows * NUM_FEATURES).reshape(rows, NUM_FEATURES)
            scores = counts @ weights + start
            best.append(scores.argmax(1))     # the first of equal ones
            score.append(scores.max(1))
        labels = pa.array(names, pa.string()).take(pa.array(np.concatenate(best)))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(score)), labels], ["score", "label"])

    return likeliest


def label_languages(posts: DataFrame, languages: int = LANGUAGES) -> DataFrame:
    """id, text and the likeliest language of every post whose ``lang`` is null or undetermined.

    ``posts`` has id, text, lang; rows that repeat count once, null texts take no
    part.  Languages are compared by naive Bayes over hashed character bigrams,
    ties going to the first in order.  Without labelled posts the label is null.
    """
    spark = posts.sparkSession
    ship_package(spark)
    rows = stored(posts.where("text is not null").select("id", "text", "lang").distinct()
                  .withColumn("buckets", bucket_array(F.col("text"))), "language-posts")
    is_open = F.col("lang").isNull() | (F.col("lang") == UNDETERMINED)
    model = stored(learn_languages(rows.where(~is_open)), "languages")
    left = rows.where(is_open).groupBy("id", "text").agg(F.first("buckets").alias("buckets"))
    names = [row["lang"] for row in model.select("lang").orderBy("lang").collect()]
    if not names:
        return left.select("id", "text", F.lit(None).cast("string").alias("label"))
    all_posts = model.agg(F.sum("posts")).first()[0]
    best = None
    for at in range(0, len(names), languages):
        part = names[at:at + languages]
        known = model.where(F.col("lang").between(part[0], part[-1])).orderBy("lang").collect()
        scored = left.select("id", "text", "buckets", scorer(known, all_posts)("buckets").alias("next"))
        if best is not None:
            scored = scored.join(best, ["id", "text"]).withColumn(
                "next", F.when(F.col("next.score") > F.col("best.score"), F.col("next")).otherwise(F.col("best")))
        best = scored.select("id", "text", F.col("next").alias("best"))
    return best.select("id", "text", "best.label")


def label_missing_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """A language for each feed text whose own is missing or undetermined."""
    return label_languages(feed(spark, data_dir))
