"""Batch jobs over the live post feed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.functions.json import row_to_json
from quillspark.functions.text import code_points
from quillspark.operators.ranking import ranked_top, top_per_group
from quillspark.tables import FEED_POSTS, read_table

FEED_COLUMNS = ["id", "created_at", "text", "lang", "user", "hashtags", "in_reply_to_id",
                "retweet_of_id", "batch_id", "arrived_at"]

def batch_row_order() -> list:
    """Order of rows inside one feed batch for caps: id, text (null first), creation time."""
    return [F.col("id").asc(), F.col("text").asc_nulls_first(), F.col("created_at").asc()]


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED_POSTS)


def approx_text_length_quantiles(spark: SparkSession, data_dir: str,
                                 accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of text length (code points) per language.

    Quantile sketches merge map-side; ``accuracy`` bounds the rank error
    at 1/accuracy of the group's rows.
    """
    rows = feed(spark, data_dir).where(F.col("text").isNotNull()).select(
        "lang", code_points(F.col("text")).alias("len"))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "lang", "rows", F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))


def empty_and_short_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text quality per feed language: missing, blank, one-character, over 280."""
    t = F.col("text")
    length = code_points(t)
    blank = t.isNotNull() & F.regexp_like(t, F.lit("(?U)^\\s*$"))
    return feed(spark, data_dir).groupBy("lang").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(t.isNull(), 1)).alias("null_text"),
        F.count(F.when(blank, 1)).alias("blank_text"),
        F.count(F.when(length == 1, 1)).alias("one_char"),
        F.count(F.when(length > 280, 1)).alias("over_280"),
        F.max(length).alias("max_len"))


def top_hashtags(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Hashtags ranked by the number of distinct posts carrying them."""
    # Redeliveries of a post count once, with the tags of its first arrival.
    first = F.struct("batch_id", "arrived_at", "hashtags")
    per_post = feed(spark, data_dir).groupBy("id").agg(F.min(first).getField("hashtags").alias("tags"))
    tags = per_post.select("id", F.explode(F.array_distinct("tags")).alias("tag"))
    counts = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("posts"))
    return ranked_top(counts, [F.col("posts").desc(), F.col("tag").asc()], k).select(
        "rank", "tag", "posts")


def posts_to_compact_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed row as one compact JSON object, null fields left out."""
    df = feed(spark, data_dir)
    return df.select("id", row_to_json(FEED_COLUMNS).alias("json"))


def row_keys(df: DataFrame, scope: str = "row") -> DataFrame:
    """A stable string key per row: the post id, or the batch id for all rows of a batch."""
    if scope == "row":
        key = F.col("id").cast("string")
    elif scope == "batch":
        key = F.col("batch_id").cast("string")
    else:
        raise ValueError("scope must be 'row' or 'batch'")
    return df.withColumn("key", key)


def assign_row_keys(spark: SparkSession, data_dir: str, scope: str = "row") -> DataFrame:
    """Feed rows with the key the keyed sink writes them under."""
    return row_keys(feed(spark, data_dir), scope).select("batch_id", "id", "key")


def cap_per_batch(df: DataFrame, m: int, order=None) -> DataFrame:
    """The first m rows of every batch, ranked; the cap never spans batches."""
    return top_per_group(df, ["batch_id"], order or batch_row_order(), m)


def per_batch_cap(spark: SparkSession, data_dir: str, m: int = 50) -> DataFrame:
    """The first m rows of each feed batch by id, text, creation time."""
    return cap_per_batch(feed(spark, data_dir), m).select("batch_id", "rank", "id", "text")


def batch_totals(df: DataFrame) -> DataFrame:
    """Rows per batch and the rows in all earlier batches."""
    from quillspark.operators.ranking import prefix_sum
    per_batch = df.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    return prefix_sum(per_batch, "batch_id", "rows", "total_before", inclusive=False)


def keyed_stream_upsert_batch_keys(spark: SparkSession, data_dir: str, cap: int = 50) -> DataFrame:
    """The row that survives per batch when the first ``cap`` rows share one key.

    Rows are written in id order under the batch's key, so the last written
    (rank min(cap, rows)) remains.
    """
    df = feed(spark, data_dir)
    ranked = top_per_group(df, ["batch_id"], [F.col("id").asc()], cap)
    last = ranked.withColumn("_last", F.max("rank").over(Window.partitionBy("batch_id"))) \
        .where(F.col("rank") == F.col("_last"))
    return last.select(F.col("batch_id").cast("string").alias("key"), F.col("id").alias("post_id"),
                       row_to_json(FEED_COLUMNS).alias("tweet_text"))


def feed_arrival_latency(spark: SparkSession, data_dir: str, late_after_seconds: int = 3600,
                         accuracy: int = 10000) -> DataFrame:
    """Per UTC arrival day: posts, median and 90th-percentile delay from
    creation to arrival (whole seconds), and posts arriving over an hour late.

    Watches the collector's lag; quantiles merge map-side with rank error
    1/accuracy.
    """
    micros = F.unix_micros("arrived_at") - F.unix_micros("created_at")
    from quillspark.plans.archive import utc_date
    rows = feed(spark, data_dir).select(utc_date(F.col("arrived_at")).alias("day"),
                                        F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.9], accuracy)
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("posts"), q.alias("q"),
        F.count(F.when(F.col("delay") > late_after_seconds, 1)).alias("late_posts")).select(
        "day", "posts", F.col("q")[0].alias("p50_delay_seconds"),
        F.col("q")[1].alias("p90_delay_seconds"), "late_posts")


# Reference SQL (DuckDB dialect) for the feed jobs.
EMPTY_AND_SHORT_POSTS_SQL = """
SELECT lang, count(*) AS rows, count(*) FILTER (WHERE text IS NULL) AS null_text,
  count(*) FILTER (WHERE text IS NOT NULL AND regexp_matches(text, '^[\\s\\p{Z}\\x{85}\\x{0B}]*$')) AS blank_text,
  count(*) FILTER (WHERE length(text) = 1) AS one_char,
  count(*) FILTER (WHERE length(text) > 280) AS over_280,
  CAST(max(length(text)) AS INTEGER) AS max_len
FROM feed_posts GROUP BY lang
"""

ASSIGN_ROW_KEYS_SQL = "SELECT batch_id, id, CAST(id AS VARCHAR) AS key FROM feed_posts"

PER_BATCH_CAP_SQL = """
SELECT batch_id, rank, id, text FROM (
  SELECT batch_id, id, text, CAST(row_number() OVER (
    PARTITION BY batch_id ORDER BY id, text NULLS FIRST, created_at) AS INTEGER) AS rank
  FROM feed_posts) WHERE rank <= 50
"""

POST_CHAR_BIGRAMS_SQL = """
WITH t AS (SELECT DISTINCT id, text FROM feed_posts WHERE text IS NOT NULL),
g AS (
  SELECT id, CASE WHEN length(text) = 1 THEN [text]
                  ELSE [substring(text, i, 2) for i in range(1, length(text))] END AS grams
  FROM t
)
SELECT id, CAST(pos - 1 AS INTEGER) AS text_pos, grams[pos] AS term
FROM g, range(1, len(grams) + 1) r(pos)
"""

TOP_HASHTAGS_SQL = """
WITH f AS (SELECT id, min((batch_id, arrived_at, hashtags)) AS r FROM feed_posts GROUP BY id),
p AS (SELECT id, unnest(list_distinct(r[3])) AS tag FROM f)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, tag) AS INTEGER) AS rank, tag, count(*) AS posts
FROM p GROUP BY tag ORDER BY posts DESC, tag LIMIT 50
"""
