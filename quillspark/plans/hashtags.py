"""How hashtags of the live feed occur together and rise from day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.operators.ranking import top_per_group
from quillspark.plans.archive import utc_date
from quillspark.plans.feed import feed


def written_tags():
    """A row's different hashtags as written, in code-point order, nulls left out."""
    return F.array_sort(F.array_distinct(F.filter("hashtags", lambda tag: tag.isNotNull())))


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pair of hashtags, the distinct posts that carry both in one row."""
    posts = feed(spark, data_dir).select("id", written_tags().alias("tags")).where(F.size("tags") > 1)
    # Redeliveries mostly repeat their tags, so they go before pairs are formed.
    firsts = posts.distinct().select("id", "tags", F.posexplode("tags").alias("at", "tag_a"))
    pairs = firsts.select("id", "tag_a", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("tag_b"))
    return pairs.groupBy("tag_a", "tag_b").agg(F.count_distinct("id").alias("posts"))


def trending_hashtags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per UTC day, the k hashtags whose distinct posts rose most over the day before."""
    rows = feed(spark, data_dir).select("id", utc_date(F.col("created_at")).alias("day"),
                                        F.explode(written_tags()).alias("tag"))
    daily = rows.groupBy("tag", "day").agg(F.count_distinct("id").alias("posts"))
    # The window holds one row per day of a tag, however often the tag is used.
    days = Window.partitionBy("tag").orderBy("day")
    before = F.when(F.lag("day").over(days) == F.date_sub("day", 1), F.lag("posts").over(days))
    rising = daily.withColumn("rise", F.col("posts") - F.coalesce(before, F.lit(0))).where("rise > 0")
    return top_per_group(rising, ["day"], [F.col("rise").desc(), F.col("tag").asc()], k).select(
        "day", "rank", "tag", "posts", "rise")


# Reference SQL (DuckDB dialect).
HASHTAG_PAIRS_SQL = """
WITH t AS (SELECT DISTINCT id, rid, tag FROM (
  SELECT id, rid, unnest(hashtags) AS tag FROM (SELECT id, hashtags, row_number() OVER () AS rid FROM feed_posts))
  WHERE tag IS NOT NULL)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(DISTINCT a.id) AS posts
FROM t a JOIN t b ON a.rid = b.rid AND a.tag < b.tag GROUP BY ALL
"""

TRENDING_HASHTAGS_SQL = """
WITH t AS (SELECT id, CAST(created_at AS DATE) AS day, unnest(hashtags) AS tag FROM feed_posts),
d AS (SELECT day, tag, count(DISTINCT id) AS posts FROM t WHERE tag IS NOT NULL GROUP BY ALL),
r AS (SELECT d.day, d.tag, d.posts, d.posts - coalesce(p.posts, 0) AS rise
      FROM d LEFT JOIN d p ON p.tag = d.tag AND p.day = d.day - 1)
SELECT day, rank, tag, posts, rise FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY rise DESC, tag) AS INTEGER) AS rank
  FROM r WHERE rise > 0) WHERE rank <= 10
"""
