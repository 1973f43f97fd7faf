"""Influence of archive authors: being retweeted by influential authors counts for more."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.functions import compute_once
from quillspark.functions import json as J
from quillspark.plans.archive import parsed_archive
from quillspark.session import fresh_dir, stored

FOLLOW = 0.85   # the share of its influence that an author passes on
ROUNDS = 12     # that are combined at once


def passed_influence(endorsements: DataFrame, path: str, precision: float) -> DataFrame:
    """user_id and what reaches it when every author starts with 1 and passes FOLLOW of all it gets.

    ``endorsements`` (author, user_id, share) says which part of an author's
    influence goes to whom.  A round moves what arrived in the round before.  Adding
    up all rounds takes over a hundred, so after every ROUNDS of them the weighted sum
    that solves the equations best is taken (the minimal-residual method), and the
    next rounds start from what it leaves unsolved.  They end once the error, over
    all authors, is less than ``precision``.  All rounds are written below ``path``.
    """
    spark = endorsements.sparkSession
    left = endorsements.groupBy("user_id").agg((FOLLOW * F.sum("share")).alias("got"))
    part = 0
    while True:
        moved, solved = f"{path}/moved/part={part}", f"{path}/solved/part={part}"
        for step in range(ROUNDS + 1):
            left.write.parquet(f"{moved}/round={step}")
            before = spark.read.schema("user_id bigint, got double").parquet(f"{moved}/round={step}")
            left = (before.withColumnRenamed("user_id", "author").join(endorsements, "author")
                    .groupBy("user_id").agg((FOLLOW * F.sum(F.col("got") * F.col("share"))).alias("got")))
        rounds = spark.read.schema("user_id bigint, got double, round int").parquet(moved)
        weights = best_weights(rounds)
        # The first round less what the weighted rounds explain of it.
        unsolved = [float(i == 0) - w + v for i, (w, v) in enumerate(zip([*weights, 0.0], [0.0, *weights]))]
        weighted = lambda by: F.sum(F.col("got") * F.element_at(F.lit(by), F.col("round") + 1))
        rounds.groupBy("user_id").agg(weighted([*weights, 0.0]).alias("got"), weighted(unsolved).alias("left")).write.parquet(solved)
        done = spark.read.schema("user_id bigint, got double, left double").parquet(solved)
        if (done.agg(F.sum(F.abs("left"))).first()[0] or 0.0) < precision * (1 - FOLLOW):
            break
        left = done.select("user_id", F.col("left").alias("got"))
        part += 1
    return spark.read.schema("user_id bigint, got double").parquet(f"{path}/solved").groupBy("user_id").agg(
        F.sum("got").alias("got"))


def best_weights(rounds: DataFrame) -> list[float]:
    """Weights of all ``rounds`` but the last whose sum solves the equations best, by least squares."""
    moved = [f"m{i}" for i in range(ROUNDS + 1)]
    wide = rounds.groupBy("user_id").agg(*[F.sum(F.when(F.col("round") == i, F.col("got")).otherwise(0.0)).alias(m)
                                           for i, m in enumerate(moved)])
    products = wide.agg(*[F.sum(F.col(a) * F.col(b)) for a in moved for b in moved]).first()
    products = np.array([p or 0.0 for p in products]).reshape(len(moved), -1)
    # Round i solves for what it moved less what that moves on, which is round i + 1.
    steps = np.eye(len(moved), ROUNDS) - np.eye(len(moved), ROUNDS, -1)
    return np.linalg.lstsq(steps.T @ products @ steps, steps.T @ products[0], rcond=1e-14)[0].tolist()


def influence(seen: DataFrame, precision: float = 1e-7) -> DataFrame:
    """Influence of every author in ``seen`` (user_id, retweeted or null; all rows different).

    influence = 0.15 + 0.85 * (D / N + what endorsing authors pass on), where an
    author's influence is split evenly among those they retweet, D is that of
    authors who retweet nobody, and N is the number of authors.  D / N is the
    same for all, so the equations are solved once without it and scaled.
    """
    authors = seen.select("user_id").union(seen.where("retweeted is not null").select("retweeted")).distinct()
    pairs = seen.where("retweeted != user_id").select(F.col("user_id").alias("author"),
                                                      F.col("retweeted").alias("user_id"))
    endorsed = pairs.groupBy("author").agg((1 / F.count("*")).alias("share"))
    endorsements = stored(pairs.join(endorsed, "author"), "endorsements")

    passed = passed_influence(endorsements, fresh_dir(seen.sparkSession, "influence"), precision)
    endorsers = endorsements.groupBy("user_id").agg(F.count("*").alias("endorsers"))
    silent = endorsed.select(F.col("author").alias("user_id"), F.lit(False).alias("silent"))
    raw = stored(authors.join(passed, "user_id", "left").join(endorsers, "user_id", "left")
                 .join(silent, "user_id", "left").select(
                     "user_id", F.coalesce("endorsers", F.lit(0)).alias("endorsers"),
                     (1 + F.coalesce("got", F.lit(0.0))).alias("raw"),
                     F.coalesce("silent", F.lit(True)).alias("silent")), "raw-influence")
    n, ends = raw.agg(F.count("*"), F.sum(F.when(F.col("silent"), F.col("raw")))).first()
    # influence = s * raw with s = 0.15 + 0.85 * D / N and D = s * ends.
    scale = (1 - FOLLOW) / (1 - FOLLOW * (ends or 0.0) / n) if n else 1.0
    return raw.select("user_id", "endorsers", (F.lit(scale) * F.col("raw")).alias("influence"))


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influence of the archive's authors and the number of authors endorsing each."""
    lines = compute_once(parsed_archive(spark, data_dir).where("valid and user_id is not null").select(
        "user_id", "doc"), {"retweeted": J.json_long(F.col("doc"), "$.retweetedStatus.user.id")})
    seen = stored(lines.select("user_id", "retweeted").distinct(), "retweets")
    return influence(seen)
