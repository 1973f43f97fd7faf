"""Batch jobs over topic records and committed consumer positions."""

from __future__ import annotations

import re
import logging

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillspark.functions import compute_once
from quillspark.functions import json as J
from quillspark.functions.text import is_valid_utf8
from quillspark.session import fresh_dir, ship_package
from quillspark.sources.topics import envelope
from quillspark.tables import CONSUMER_OFFSETS, TOPIC_RECORDS, read_table

log = logging.getLogger(__name__)


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TOPIC_RECORDS)


def topic_envelopes_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record as one JSON envelope of its metadata, key and value."""
    df = records(spark, data_dir)
    return df.select("topic", "partition", "offset", envelope(df).alias("envelope"))


def payload_status(df: DataFrame) -> DataFrame:
    """Add ``status``: tombstone, bad_utf8, malformed or ok, and the decoded text."""
    text = F.col("value").cast("string")
    checked = compute_once(df, {
        "_utf8": is_valid_utf8(F.col("value")),
        "_wrapped": J.wrapped_document(text),
    })
    checked = compute_once(checked, {"_object": J.is_single_object(text, F.col("_wrapped"))})
    status = (F.when(F.col("value").isNull(), "tombstone")
              .when(~F.col("_utf8"), "bad_utf8")
              .when(~F.col("_object"), "malformed")
              .otherwise("ok"))
    return checked.withColumn("status", status)


def validate_topic_payloads(spark: SparkSession, data_dir: str,
                            quarantine_path: str | None = None) -> DataFrame:
    """Classify every payload; records that are not ok go to a quarantine with raw bytes."""
    checked = payload_status(records(spark, data_dir))
    post_id = F.when(F.col("status") == "ok", J.json_long(J.document(F.col("_wrapped")), "$.id"))
    out = checked.select("topic", "partition", "offset", "status", post_id.alias("post_id"),
                         "key", "value", "timestamp")
    target = quarantine_path or fresh_dir(spark, "topic-rejects")
    out.where(F.col("status") != "ok").drop("post_id").write.mode("errorifexists").parquet(target)
    return out.select("topic", "partition", "offset", "status", "post_id")


def topic_duplicate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads published two or more times to one topic, as retries leave them."""
    df = records(spark, data_dir).where(F.col("value").isNotNull())
    # Cheap 64-bit digests find candidate payloads; only those rows are then
    # grouped by their full bytes, so unique payloads never cross the network.
    digests = df.select("topic", F.xxhash64("value").alias("_h"))
    repeated = digests.groupBy("topic", "_h").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    candidates = df.withColumn("_h", F.xxhash64("value")).join(repeated.select("topic", "_h"),
                                                                ["topic", "_h"], "left_semi")
    grouped = candidates.groupBy("topic", "value").agg(
        F.min(F.struct("partition", "offset")).alias("first"),
        # Smallest partition first, then its greatest offset.
        F.min(F.struct(F.col("partition"), (-F.col("offset")).alias("neg"))).alias("last"),
        F.count(F.lit(1)).alias("copies"))
    return grouped.where(F.col("copies") >= 2).select(
        "topic", F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"), "copies",
        (-F.col("last.neg")).alias("last_offset"))


def topic_messages_per_batch(spark: SparkSession, data_dir: str, w_seconds: int = 2) -> DataFrame:
    """Records per topic in each fixed time slice of the log (the per-poll count)."""
    df = records(spark, data_dir)
    width = w_seconds * 1_000_000
    slice_start = F.timestamp_micros(F.floor(F.unix_micros("timestamp") / width) * width)
    return df.groupBy("topic", slice_start.alias("slice_start")).agg(
        F.count(F.lit(1)).alias("messages"))


def partition_bounds(recs: DataFrame) -> DataFrame:
    """Per topic partition: earliest offset and log end (greatest offset + 1)."""
    return recs.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest"), (F.max("offset") + 1).alias("end_offset"))


def start_positions(offsets: DataFrame, bounds: DataFrame) -> DataFrame:
    """Committed offsets with the log end; out-of-range ones restart at earliest."""
    joined = offsets.join(bounds, ["topic", "partition"], "left")
    out_of_range = F.coalesce(F.col("committed_offset") > F.col("end_offset"), F.lit(False))
    start = F.when(out_of_range, F.col("earliest")).otherwise(F.col("committed_offset"))
    return joined.withColumn("out_of_range", out_of_range).withColumn("start", start)


def topic_partition_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group and partition: committed position, log end, records still unread."""
    recs = records(spark, data_dir)
    offsets = read_table(spark, data_dir, CONSUMER_OFFSETS)
    starts = start_positions(offsets, partition_bounds(recs))
    # One row per (group, topic, partition): a small table joined to records.
    pos = starts.select("group_id", "topic", "partition", "start")
    unread = recs.select("topic", "partition", "offset").join(
        pos, ["topic", "partition"]).where(F.col("offset") >= F.col("start")).groupBy(
        "group_id", "topic", "partition").agg(F.count(F.lit(1)).alias("lag_records"))
    return starts.join(unread, ["group_id", "topic", "partition"], "left").select(
        "group_id", "topic", "partition", "committed_offset", "end_offset", "out_of_range",
        F.coalesce(F.col("lag_records"), F.lit(0)).cast("bigint").alias("lag_records"))


def group_start_positions(spark: SparkSession, data_dir: str, group: str,
                          all_topics: bool = False) -> DataFrame:
    """Where a group resumes in every partition.

    Covers the topics the group has committed (or every topic with
    ``all_topics``); a partition without a usable commit starts at its
    earliest record.
    """
    recs = records(spark, data_dir)
    offsets = read_table(spark, data_dir, CONSUMER_OFFSETS).where(F.col("group_id") == group)
    bounds = partition_bounds(recs)
    parts = bounds if all_topics else bounds.join(offsets.select("topic").distinct(), "topic", "left_semi")
    joined = parts.join(offsets.select("topic", "partition", "committed_offset"),
                        ["topic", "partition"], "left")
    in_range = F.col("committed_offset").isNotNull() & (F.col("committed_offset") <= F.col("end_offset"))
    return joined.select("topic", "partition",
                         F.when(in_range, F.col("committed_offset")).otherwise(F.col("earliest"))
                         .alias("start"), "end_offset")


def resume_from_committed_offsets(spark: SparkSession, data_dir: str, group: str = "console-consumer",
                                  commit_path: str | None = None) -> DataFrame:
    """Records a restarted group reads; once they are written, its new positions are committed."""
    recs = records(spark, data_dir)
    starts = group_start_positions(spark, data_dir, group)
    read = recs.select("topic", "partition", "offset", "timestamp").join(
        starts.select("topic", "partition", "start"), ["topic", "partition"]).where(
        F.col("offset") >= F.col("start")).select("topic", "partition", "offset", "timestamp")
    out = fresh_dir(spark, "resumed-records")
    read.write.parquet(out)
    written = spark.read.schema(read.schema).parquet(out)
    # Only what was written counts as read, so records that arrive meanwhile come next time.
    ends = written.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end"))
    commits = starts.join(ends, ["topic", "partition"], "left").select(
        F.lit(group).alias("group_id"), "topic", "partition", F.coalesce("end", "start").alias("committed_offset"),
        F.current_timestamp().alias("committed_at"))
    commits.write.mode("errorifexists").parquet(commit_path or fresh_dir(spark, "offsets-commit"))
    return written


# A string, a mark, or a number or word; white space between them is skipped.
_JSON_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|[{}\[\],:]|[^\s{}\[\],:"]+', re.S)


def indent_json(text: str) -> str:
    """Valid JSON with two-space indents; every string and number stays as it is written."""
    out: list[str] = []
    depth, before = 0, ""
    for token in _JSON_TOKEN.findall(text):
        if token in "}]":
            depth -= 1
            out.append(token if before in ("{", "[") else "\n" + "  " * depth + token)
        else:
            if before in ("{", "[", ","):
                out.append("\n" + "  " * depth)
            out.append(": " if token == ":" else token)
            depth += token in ("{", "[")
        before = token
    return "".join(out)


@F.pandas_udf(T.StringType())
def _indent_json(values: pd.Series) -> pd.Series:
    return values.map(indent_json, na_action="ignore")


def indented(text_col, valid_col):
    """Indented JSON of valid payloads (key order kept); null otherwise."""
    session = SparkSession.getActiveSession()
    if session is not None:
        ship_package(session)
    return F.when(valid_col, _indent_json(F.when(valid_col, text_col)))


class InvalidPayloadError(ValueError):
    """A payload that is not valid JSON, raised in fail-fast mode."""


def json_reformat(spark: SparkSession, data_dir: str, fail_fast: bool = False) -> DataFrame:
    """Each payload re-written as indented JSON, with a validity flag."""
    df = records(spark, data_dir)
    text = F.col("value").cast("string")
    checked = compute_once(df, {"_utf8": is_valid_utf8(F.col("value")),
                                "_wrapped": J.wrapped_document(text)})
    checked = compute_once(checked, {"valid": F.coalesce(
        F.col("_utf8") & J.is_single_value(text, F.col("_wrapped")), F.lit(False))})
    if fail_fast:
        bad = checked.where(F.col("value").isNotNull() & ~F.col("valid")).select(
            "topic", "partition", "offset").limit(1).collect()
        if bad:
            raise InvalidPayloadError(f"invalid JSON payload at {bad[0].asDict()}")
    return checked.select("topic", "partition", "offset", "valid",
                          indented(text, F.col("valid")).alias("pretty"))


# Reference SQL (DuckDB dialect) for the topic jobs.
TOPIC_MESSAGES_PER_BATCH_SQL = """
SELECT topic, make_timestamp(CAST(floor(epoch_us("timestamp") / 2000000) * 2000000 AS BIGINT)) AS slice_start,
       count(*) AS messages
FROM topic_records GROUP BY ALL
"""

TOPIC_DUPLICATE_PAYLOADS_SQL = """
WITH g AS (
  SELECT topic, value, min("partition") AS first_partition, count(*) AS copies
  FROM topic_records WHERE value IS NOT NULL GROUP BY topic, value HAVING count(*) >= 2
)
SELECT g.topic, g.first_partition, min(r."offset") AS first_offset, any_value(g.copies) AS copies,
       max(r."offset") AS last_offset
FROM g JOIN topic_records r ON r.topic = g.topic AND r.value = g.value AND r."partition" = g.first_partition
GROUP BY g.topic, g.value, g.first_partition
"""

TOPIC_PARTITION_LAG_SQL = """
WITH bounds AS (
  SELECT topic, "partition", min("offset") AS earliest, max("offset") + 1 AS end_offset
  FROM topic_records GROUP BY ALL
), s AS (
  SELECT o.group_id, o.topic, o."partition", o.committed_offset, b.end_offset,
         coalesce(o.committed_offset > b.end_offset, false) AS out_of_range,
         CASE WHEN o.committed_offset > b.end_offset THEN b.earliest ELSE o.committed_offset END AS start
  FROM consumer_offsets o LEFT JOIN bounds b USING (topic, "partition")
)
SELECT group_id, topic, "partition", committed_offset, end_offset, out_of_range,
  (SELECT count(*) FROM topic_records r
   WHERE r.topic = s.topic AND r."partition" = s."partition" AND r."offset" >= s.start) AS lag_records
FROM s
"""

RESUME_FROM_COMMITTED_OFFSETS_SQL = """
WITH o AS (SELECT * FROM consumer_offsets WHERE group_id = 'console-consumer'),
bounds AS (
  SELECT topic, "partition", min("offset") AS earliest, max("offset") + 1 AS end_offset
  FROM topic_records WHERE topic IN (SELECT topic FROM o) GROUP BY ALL
), starts AS (
  SELECT b.topic, b."partition",
         CASE WHEN o.committed_offset IS NOT NULL AND o.committed_offset <= b.end_offset
              THEN o.committed_offset ELSE b.earliest END AS start
  FROM bounds b LEFT JOIN o USING (topic, "partition")
)
SELECT r.topic, r."partition", r."offset", r."timestamp"
FROM topic_records r JOIN starts s USING (topic, "partition") WHERE r."offset" >= s.start
"""

VALIDATE_TOPIC_PAYLOADS_SQL = """
WITH d AS (SELECT *, try(decode(value)) AS txt FROM topic_records),
c AS (
  SELECT *, coalesce(json_valid(txt) AND try(json_type(txt)) = 'OBJECT', false) AS obj FROM d
)
SELECT topic, "partition", "offset",
  CASE WHEN value IS NULL THEN 'tombstone' WHEN txt IS NULL THEN 'bad_utf8'
       WHEN NOT obj THEN 'malformed' ELSE 'ok' END AS status,
  CASE WHEN value IS NOT NULL AND txt IS NOT NULL AND obj
        AND try(json_type(txt, '$.id')) IN ('BIGINT', 'UBIGINT')
       THEN try_cast(json_extract_string(txt, '$.id') AS BIGINT) END AS post_id
FROM c
"""
