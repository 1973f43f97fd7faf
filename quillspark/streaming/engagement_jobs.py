"""Replies and retweets that the posts of the live feed receive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.session import fresh_dir
from quillspark.streaming.feed_jobs import feed_streams
from quillspark.streaming.runner import read_epochs, run_to_end, write_epoch

NEWS_SCHEMA = "id bigint, own timestamp, replies bigint, retweets bigint, first timestamp, epoch int"


def _targets() -> Column:
    return F.array(F.struct(F.lit("reply").alias("kind"), F.col("in_reply_to_id").alias("target")),
                   F.struct(F.lit("retweet").alias("kind"), F.col("retweet_of_id").alias("target")))


def count_responses(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Write, for each micro-batch, how many new replies and retweets each post got.

    The state has one row for each response, with the times of the first and the latest
    micro-batch that had it.  A response is new when these are equal.
    """
    now = F.current_timestamp()   # one value per micro-batch, the same when it is repeated
    seen = (stream.select("id", F.explode(_targets()).alias("to"), now.alias("now"))
            .where("to.target is not null and to.target != id")
            .groupBy("id", "to").agg(F.min("now").alias("since"), F.max("now").alias("latest")))

    def emit(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch.where("since = latest").groupBy(F.col("to.target").alias("id")).agg(
            F.count_if(F.col("to.kind") == "reply").alias("replies"),
            F.count_if(F.col("to.kind") == "retweet").alias("retweets")), out, epoch)

    run_to_end(seen.writeStream.outputMode("update").foreachBatch(emit), checkpoint)


def time_responses(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Write, for each micro-batch, the times of its posts and of the responses to each post.

    A post's time is the least of all its rows, so the state keeps that and whom the
    post responds to: seldom more than one other, however often the post is delivered.
    """
    posts = stream.groupBy("id").agg(F.min("created_at").alias("own"), F.collect_set("in_reply_to_id").alias("replied"),
                                     F.collect_set("retweet_of_id").alias("retweeted"))

    def emit(batch: DataFrame, epoch: int) -> None:
        to = F.array_union("replied", "retweeted")
        facts = F.concat(F.array(F.struct("id", "own", F.lit(None).cast("timestamp").alias("first"))),
                         F.transform(F.array_except(to, F.array("id")), lambda target: F.struct(
                             target.alias("id"), F.lit(None).cast("timestamp").alias("own"), F.col("own").alias("first"))))
        write_epoch(batch.select(F.inline(facts)).groupBy("id").agg(F.min("own").alias("own"), F.min("first").alias("first")),
                    out, epoch)

    run_to_end(posts.writeStream.outputMode("update").foreachBatch(emit), checkpoint)


def read_engagement(spark: SparkSession, work: str) -> DataFrame:
    """Current counts of every post that has any response: the sums and least times of all micro-batches."""
    news = [read_epochs(spark, f"{work}/{part}", schema=NEWS_SCHEMA) for part in ("counts", "times")]
    if None in news:
        return spark.createDataFrame([], "id bigint, replies bigint, retweets bigint, first_after_ms bigint")
    micros = F.unix_micros("first") - F.unix_micros("own")
    return (news[0].unionByName(news[1]).groupBy("id")
            .agg(F.min("own").alias("own"), F.sum("replies").alias("replies"), F.sum("retweets").alias("retweets"),
                 F.min("first").alias("first"))
            .where("own is not null and replies + retweets > 0")
            .select("id", "replies", "retweets", F.floor(micros / F.lit(1000)).cast("bigint").alias("first_after_ms")))


def post_engagement_stream(spark: SparkSession, data_dir: str, source_path: str | None = None,
                           work: str | None = None) -> DataFrame:
    """Replies and retweets of each feed post, and how soon the first came, kept by micro-batch.

    Deliveries that repeat change nothing, and responses may come before their post.
    A run with the same ``work`` goes on where the last one stopped.
    """
    work = work or fresh_dir(spark, "engagement")
    for stream in feed_streams(spark, data_dir, source_path):
        count_responses(stream, f"{work}/counts", f"{work}/_counts_checkpoint")
        time_responses(stream, f"{work}/times", f"{work}/_times_checkpoint")
    return read_engagement(spark, work)


# Reference SQL (DuckDB dialect).
POST_ENGAGEMENT_SQL = """
WITH t AS (SELECT id, min(created_at) AS at FROM feed_posts GROUP BY id),
r AS (SELECT DISTINCT id AS who, in_reply_to_id AS id, 'reply' AS kind FROM feed_posts
      UNION SELECT DISTINCT id, retweet_of_id, 'retweet' FROM feed_posts)
SELECT p.id, count(*) FILTER (kind = 'reply') AS replies, count(*) FILTER (kind = 'retweet') AS retweets,
       CAST(floor((min(epoch_us(w.at)) - min(epoch_us(p.at))) / 1000) AS BIGINT) AS first_after_ms
FROM r JOIN t p ON p.id = r.id JOIN t w ON w.id = r.who WHERE r.who <> r.id GROUP BY p.id
"""
