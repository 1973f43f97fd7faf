"""Hashed character-bigram count features.

A post's features count its bigrams per hash bucket: bucket = non-negative
remainder of Spark's 32-bit Murmur3 string hash (seed 42, over UTF-8 bytes)
modulo the feature width.  Collisions add up; there is no weighting.

A vector is kept as the ascending array of its terms' buckets, one entry per
term.  That form needs no shuffle to build.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quillspark.functions.text import CODE_POINT, bigrams

NUM_FEATURES = 1000
HASH_SEED = 42  # the seed Spark's hash() uses; stored with saved models


def term_bucket(term: Column, num_features: int = NUM_FEATURES) -> Column:
    """Bucket of one term: pmod(murmur3(term), num_features)."""
    return F.pmod(F.hash(term), F.lit(num_features))


def bucket_array(text: Column, num_features: int = NUM_FEATURES,
                 unit: str = CODE_POINT) -> Column:
    """Ascending buckets of a text's bigrams, repeats kept (the count vector)."""
    buckets = F.transform(bigrams(text, unit), lambda t: term_bucket(t, num_features))
    # array_sort would call an interpreted comparison for every pair.
    return F.sort_array(buckets)


def squared_norm(buckets: Column) -> Column:
    """Sum of squared counts of a sorted bucket array.

    Within a run of equal buckets the r-th entry adds 2r - 1, so a run of n
    adds n squared.
    """
    start = F.struct(F.lit(-1).alias("prev"), F.lit(0).alias("run"),
                     F.lit(0).cast("bigint").alias("sq"))

    def step(acc: Column, b: Column) -> Column:
        run = F.when(b == acc["prev"], acc["run"] + 1).otherwise(F.lit(1))
        return F.struct(b.alias("prev"), run.alias("run"),
                        (acc["sq"] + 2 * run - 1).cast("bigint").alias("sq"))

    return F.aggregate(buckets, start, step, lambda acc: acc["sq"].cast("double"))
