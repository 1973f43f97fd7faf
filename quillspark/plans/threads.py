"""Reply threads of the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.plans.feed import feed
from quillspark.session import stored


def reply_targets(posts: DataFrame) -> DataFrame:
    """id and ``up``, the post it replies to, for every post that replies to a known, older one."""
    named = posts.where("in_reply_to_id < id").select("id", F.col("in_reply_to_id").alias("up")).distinct()
    known = posts.select(F.col("id").alias("up")).distinct()
    return named.join(known, "up", "left_semi").groupBy("id").agg(F.min("up").alias("up"))


def thread_roots(replies: DataFrame) -> DataFrame:
    """id, root and depth of every reply.

    Each round joins what a post knows with what the post above it knows, which
    doubles the distance covered: a chain of a million replies takes 20 rounds.
    """
    known = stored(replies.select("id", "up", F.lit(1).alias("hops")), "reply-links")
    while True:
        above = known.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("hops").alias("more"))
        joined = known.join(above, "up", "left")
        moved = stored(joined.select("id", F.coalesce("next", "up").alias("up"),
                                     (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"),
                                     F.col("next").isNotNull().alias("moved")), "reply-links")
        if moved.where("moved").isEmpty():
            return known.select("id", F.col("up").alias("root_id"), F.col("hops").alias("depth"))
        known = moved.drop("moved")


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's thread root, its depth below it and the number of posts in the thread."""
    posts = feed(spark, data_dir).select("id", "in_reply_to_id")
    roots = thread_roots(reply_targets(posts))
    placed = posts.select("id").distinct().join(roots, "id", "left").select(
        "id", F.coalesce("root_id", "id").alias("root_id"), F.coalesce("depth", F.lit(0)).alias("depth"))
    sizes = placed.groupBy("root_id").agg(F.count("*").alias("thread_posts"))
    return placed.join(sizes, "root_id").select("id", "root_id", "depth", "thread_posts")


# Reference SQL (DuckDB dialect).
REPLY_THREADS_SQL = """
WITH RECURSIVE p AS (
  SELECT id, min(CASE WHEN in_reply_to_id < id AND in_reply_to_id IN (SELECT id FROM feed_posts)
                      THEN in_reply_to_id END) AS up
  FROM feed_posts GROUP BY id),
t AS (
  SELECT id, id AS root_id, 0 AS depth FROM p WHERE up IS NULL
  UNION ALL SELECT p.id, t.root_id, t.depth + 1 FROM p JOIN t ON p.up = t.id)
SELECT id, root_id, depth, count(*) OVER (PARTITION BY root_id) AS thread_posts FROM t
"""
