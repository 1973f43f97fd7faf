"""Publishing to topics: the message-broker sink, or topic folders of files.

Messages are rows of ``key``, ``value`` and ``topic`` plus ``headers``
carrying the source batch and post id.  With a broker, rows go through
Spark's ``kafka`` format; without one they land as Parquet under
``<root>/epoch=<micro-batch>``, which a replay overwrites.  A write error
fails the micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _with_headers(messages: DataFrame, topic: str) -> DataFrame:
    headers = F.array(
        F.struct(F.lit("batch_id").alias("key"), F.col("batch_id").cast("string").cast("binary").alias("value")),
        F.struct(F.lit("id").alias("key"), F.col("id").cast("string").cast("binary").alias("value")))
    return messages.select(F.col("key").cast("binary").alias("key"),
                           F.col("value").cast("binary").alias("value"),
                           F.lit(topic).alias("topic"), headers.alias("headers"))


def publish(messages: DataFrame, topic: str, root: str | None, epoch: int,
            broker_options: dict | None = None) -> None:
    """Send one micro-batch of (key, value, batch_id, id) rows to ``topic``."""
    rows = _with_headers(messages, topic)
    if broker_options:
        rows.write.format("kafka").options(**broker_options).option("includeHeaders", "true").save()
        return
    rows.write.mode("overwrite").parquet(f"{root}/epoch={epoch}")


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """Messages published to a topic folder, with header fields as columns."""
    df = spark.read.parquet(root)
    header = lambda name: F.filter("headers", lambda h: h["key"] == name)[0]["value"].cast("string")
    return df.select("topic", F.col("key").cast("string").alias("key"),
                     F.col("value").cast("string").alias("value"),
                     header("batch_id").cast("bigint").alias("batch_id"),
                     header("id").cast("bigint").alias("id"))
