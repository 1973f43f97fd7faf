"""One table of posts over every place that stores them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.functions import compute_once
from quillspark.functions import json as J
from quillspark.functions.text import is_valid_utf8
from quillspark.plans.feed import feed
from quillspark.session import fresh_dir
from quillspark.tables import ARCHIVE_LINES, KEYED_POSTS, TOPIC_RECORDS, read_table

STORES = ("feed", "archive", "topic", "keyed")   # the first that holds a post describes it
FIELDS = ("text", "lang", "user_id", "user_lang")


def _post(doc: Column, path: str) -> Column:
    return F.struct(J.json_long(doc, f"{path}.id").alias("id"), J.json_string(doc, f"{path}.text").alias("text"),
                    J.json_string(doc, f"{path}.lang").alias("lang"), J.json_long(doc, f"{path}.user.id").alias("user_id"),
                    J.json_string(doc, f"{path}.user.lang").alias("user_lang"))


def posts_in_json(values: DataFrame) -> DataFrame:
    """Every post in a column ``value`` of JSON text, and the one that it retweets as ``embedded``.

    A post is exactly one JSON object with a 64-bit integer ``id``; other values are left out.
    """
    value = F.col("value")
    wrapped = compute_once(values.select("value"), {"wrapped": J.wrapped_document(value)})
    docs = compute_once(wrapped, {"doc": F.when(J.is_single_object(value, F.col("wrapped")), J.document(F.col("wrapped")))})
    both = compute_once(docs.select("doc"), {"own": _post(F.col("doc"), "$"), "inner": _post(F.col("doc"), "$.retweetedStatus")})
    each = F.explode(F.array(F.struct(F.lit(False).alias("embedded"), F.col("own").alias("post")),
                             F.struct(F.lit(True).alias("embedded"), F.col("inner").alias("post"))))
    return (both.where("own.id is not null").select(each.alias("p")).select("p.embedded", "p.post.*")
            .where("id is not null"))


def unify(stores: dict[str, DataFrame]) -> DataFrame:
    """One row for each post id, with how often each store holds it.

    ``stores`` gives embedded, id and FIELDS for each name in STORES.  Where copies
    differ, all fields come from one of them: a post of its own before an
    embedded one, then by store, then the least values, nulls last.
    """
    rows = reduce(DataFrame.unionByName, [df.withColumn("store", F.lit(STORES.index(name))) for name, df in stores.items()])
    values = [c for name in FIELDS for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    counts = [F.count_if(F.col("store") == i).alias(f"{name}_count") for i, name in enumerate(STORES)]
    best = F.min(F.struct("embedded", "store", *values)).alias("best")
    return rows.groupBy("id").agg(best, *counts).select(
        "id", *[f"best.{name}" for name in FIELDS], *[f"{name}_count" for name in STORES])


def unify_posts(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """All posts of the feed, the archive, the topics and the keyed table, written as one table."""
    json_values = {
        "archive": read_table(spark, data_dir, ARCHIVE_LINES).select("value"),
        "topic": read_table(spark, data_dir, TOPIC_RECORDS).where(is_valid_utf8(F.col("value"))).select(
            F.col("value").cast("string").alias("value")),
        "keyed": read_table(spark, data_dir, KEYED_POSTS).select(F.col("tweet_text").alias("value")),
    }
    live = feed(spark, data_dir).select(F.lit(False).alias("embedded"), "id", "text", "lang",
                                        F.col("user.id").alias("user_id"), F.col("user.lang").alias("user_lang"))
    target = path or fresh_dir(spark, "unified-posts")
    posts = unify({"feed": live} | {name: posts_in_json(values) for name, values in json_values.items()})
    posts.write.mode("errorifexists").parquet(target)
    return spark.read.schema(posts.schema).parquet(target)


# Reference SQL (DuckDB dialect).
UNIFY_POSTS_SQL = """
WITH v AS (
  SELECT 1 AS store, value AS v FROM archive_lines
  UNION ALL SELECT 2, try(decode(value)) FROM topic_records
  UNION ALL SELECT 3, tweet_text FROM keyed_posts),
d AS (SELECT store, CAST(CASE WHEN json_valid(v) THEN v END AS JSON) AS doc FROM v),
o AS (SELECT store, false AS embedded, doc FROM d WHERE json_type(doc) = 'OBJECT'
      AND json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT') AND try_cast(json_extract_string(doc, '$.id') AS BIGINT) IS NOT NULL),
e AS (SELECT * FROM o UNION ALL SELECT store, true, json_extract(doc, '$.retweetedStatus') FROM o),
p AS (
  SELECT store, embedded,
    CASE WHEN json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(doc, '$.id') AS BIGINT) END AS id,
    CASE WHEN json_type(doc, '$.text') = 'VARCHAR' THEN json_extract_string(doc, '$.text') END AS text,
    CASE WHEN json_type(doc, '$.lang') = 'VARCHAR' THEN json_extract_string(doc, '$.lang') END AS lang,
    CASE WHEN json_type(doc, '$.user.id') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(json_extract_string(doc, '$.user.id') AS BIGINT) END AS user_id,
    CASE WHEN json_type(doc, '$.user.lang') = 'VARCHAR' THEN json_extract_string(doc, '$.user.lang') END AS user_lang
  FROM e
  UNION ALL SELECT 0, false, id, text, lang, "user".id, "user".lang FROM feed_posts),
r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY embedded, store, text NULLS LAST, lang NULLS LAST,
                               user_id NULLS LAST, user_lang NULLS LAST) AS n,
         count(*) FILTER (store = 0) OVER w AS feed_count, count(*) FILTER (store = 1) OVER w AS archive_count,
         count(*) FILTER (store = 2) OVER w AS topic_count, count(*) FILTER (store = 3) OVER w AS keyed_count
  FROM p WHERE id IS NOT NULL WINDOW w AS (PARTITION BY id))
SELECT id, text, lang, user_id, user_lang, feed_count, archive_count, topic_count, keyed_count FROM r WHERE n = 1
"""
