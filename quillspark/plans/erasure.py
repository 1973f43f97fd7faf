"""Removing one author's posts from everything that is stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.functions import json as J
from quillspark.plans.keyed import keyed_posts_table, parse_keyed_posts
from quillspark.session import fresh_dir
from quillspark.sources.archive import parse_archive
from quillspark.tables import ARCHIVE_LINES, read_table


def holds_author(doc: Column, user_id: int) -> Column:
    """Whether a parsed post is by the author or retweets them."""
    return F.coalesce(J.json_long(doc, "$.user.id") == user_id, F.lit(False)) | F.coalesce(
        J.json_long(doc, "$.retweetedStatus.user.id") == user_id, F.lit(False))


def erase_author(lines: DataFrame, rows: DataFrame, user_id: int, path: str) -> DataFrame:
    """Write both stores anew without the author's posts, and return what was removed.

    ``path`` gets the remaining ``archive`` lines and ``keyed`` rows, unchanged,
    and the report ``removed``.  New files hold nothing of what was removed, as a
    mark of deletion beside the old ones would.  Rows that cannot be read stay,
    and their number is printed, as they may still hold the author's words.
    """
    archive = parse_archive(lines.select(F.struct(*lines.columns).alias("line"), "value")).select(
        "line", F.col("id").alias("post_id"), "valid", holds_author(F.col("doc"), user_id).alias("gone"))
    keyed = parse_keyed_posts(rows).select(
        *rows.columns, J.json_long(F.col("doc"), "$.id").alias("post_id"), "valid",
        holds_author(F.col("doc"), user_id).alias("gone"))

    line_place = F.concat_ws(":", "line.file_name", F.col("line.line_no").cast("string"))
    removed = archive.where("gone").select(F.lit("archive").alias("store"), line_place.alias("place"), "post_id")
    removed = removed.unionByName(keyed.where("gone").select(
        F.lit("keyed").alias("store"), F.col("id").alias("place"), "post_id"))
    removed.write.parquet(f"{path}/removed")
    archive.where("not gone").select("line.*").write.parquet(f"{path}/archive")
    keyed.where("not gone").select(*rows.columns).write.parquet(f"{path}/keyed")
    unreadable = archive.select("valid").unionAll(keyed.select("valid")).where("not valid").count()
    print(f"{unreadable} unreadable rows remain")
    return lines.sparkSession.read.parquet(f"{path}/removed")


def erase_author_posts(spark: SparkSession, data_dir: str, user_id: int = 3141592653,
                       path: str | None = None) -> DataFrame:
    """Every row removed from the archive and the keyed post table for one author's deletion request."""
    return erase_author(read_table(spark, data_dir, ARCHIVE_LINES), keyed_posts_table(spark, data_dir).scan(),
                        user_id, path or fresh_dir(spark, "erased"))


# Reference SQL (DuckDB dialect).
ERASE_AUTHOR_POSTS_SQL = """
WITH rows AS (
  SELECT 'archive' AS store, file_name || ':' || line_no AS place, value AS post FROM archive_lines
  UNION ALL SELECT 'keyed', id, tweet_text FROM keyed_posts),
posts AS (SELECT * FROM rows WHERE coalesce(json_valid(post) AND try(json_type(post)) = 'OBJECT', false))
SELECT store, place,
  CASE WHEN try(json_type(post, '$.id')) IN ('BIGINT', 'UBIGINT')
       THEN try_cast(json_extract_string(post, '$.id') AS BIGINT) END AS post_id
FROM posts WHERE try(json_extract_string(post, '$.user.id')) = '3141592653'
   OR try(json_extract_string(post, '$.retweetedStatus.user.id')) = '3141592653'
"""
