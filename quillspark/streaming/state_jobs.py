"""Stateful streaming jobs: first arrivals, late-data windows, change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.operators.ranking import prefix_max
from quillspark.session import fresh_dir
from quillspark.streaming.feed_jobs import feed_streams
from quillspark.streaming.replay import replayed
from quillspark.streaming.runner import read_epochs, run_to_end, write_epoch
from quillspark.tables import KV_UPDATES, read_table


def write_first_arrivals(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Write each post id once, at its first arrival, to ``out``.

    The stream's state keeps every id's first row and the times of the first and
    the latest micro-batch that had the id.  An id is new when these are equal.
    """
    now = F.current_timestamp()   # one value per micro-batch, the same when it is repeated
    first = F.min(F.struct("batch_id", "created_at", "text"))
    seen = stream.withColumn("now", now).groupBy("id").agg(
        first.alias("first"), F.min("now").alias("since"), F.max("now").alias("latest"))

    def emit(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch.where("since = latest").select("id", "first.*"), out, epoch)

    run_to_end(seen.writeStream.outputMode("update").foreachBatch(emit), checkpoint)


def stream_dedupe_posts(spark: SparkSession, data_dir: str, source_path: str | None = None,
                        work: str | None = None) -> DataFrame:
    """Redelivered feed posts dropped; every id kept at its first arrival."""
    work = work or fresh_dir(spark, "dedupe")
    for stream in feed_streams(spark, data_dir, source_path):
        write_first_arrivals(stream, f"{work}/rows", f"{work}/_checkpoint")
    return read_epochs(spark, f"{work}/rows").drop("epoch")


WINDOW_COUNTS_SCHEMA = "window_start timestamp, lang string, posts bigint"


def windowed_counts(stream: DataFrame, out: str, checkpoint: str, window_seconds: int = 3600,
                    lateness_seconds: int = 7200) -> None:
    """Posts per (event-time window, language), dropping rows that arrive too late.

    A row is late when its ``created_at`` is at or before W minus the allowed
    lateness, W being the latest ``created_at`` of all earlier feed batches.
    W is tracked per feed batch, also inside a micro-batch that holds several,
    and carried between micro-batches in a one-row-per-micro-batch log.

    State stays bounded: each micro-batch adds its counts to the windows
    still open and writes them to ``open/epoch=<id>``; a window whose end is
    at or before W minus the lateness can receive no more rows, so it moves
    to ``final/epoch=<id>`` once and leaves the state.  A replayed micro-batch
    rewrites exactly its own folders.
    """
    spark = stream.sparkSession
    marks = f"{out}/_watermarks"
    lateness = F.expr(f"INTERVAL {lateness_seconds} SECONDS")

    def count(batch: DataFrame, epoch: int) -> None:
        # Each mark covers all micro-batches up to its own.
        w_prev = spark.read.parquet(f"{marks}/epoch={epoch - 1}").first()["w"] if epoch else None
        per_batch = batch.groupBy("batch_id").agg(F.max("created_at").alias("mx"))
        # W of each feed batch: the latest time of all earlier batches.
        limits = prefix_max(per_batch, "batch_id", "mx", "w", inclusive=False).select("batch_id", "w")
        if w_prev is not None:
            limits = limits.withColumn("w", F.greatest("w", F.lit(w_prev)))
        rows = batch.join(limits, "batch_id")
        on_time = rows.where(F.col("w").isNull() | (F.col("created_at") > F.col("w") - lateness))
        counts = on_time.groupBy(
            F.window("created_at", f"{window_seconds} seconds").start.alias("window_start"), "lang").agg(
            F.count(F.lit(1)).alias("posts"))
        still_open = read_epochs(spark, f"{out}/open/epoch={epoch - 1}", schema=WINDOW_COUNTS_SCHEMA)
        if still_open is not None:
            counts = still_open.unionByName(counts)
        merged = counts.groupBy("window_start", "lang").agg(F.sum("posts").cast("bigint").alias("posts"))
        latest = batch.agg(F.max("created_at")).first()[0]
        new_w = max([x for x in (w_prev, latest) if x is not None], default=None)
        if new_w is None:
            closed = F.lit(False)
        else:
            window_end = F.col("window_start") + F.expr(f"INTERVAL {window_seconds} SECONDS")
            closed = window_end <= F.lit(new_w) - lateness
        merged = merged.withColumn("_closed", closed).cache()
        write_epoch(merged.where("_closed").drop("_closed"), f"{out}/final", epoch)
        write_epoch(merged.where("not _closed").drop("_closed"), f"{out}/open", epoch)
        merged.unpersist()
        write_epoch(spark.createDataFrame([(new_w,)], "w timestamp"), marks, epoch)

    run_to_end(stream.writeStream.foreachBatch(count), checkpoint)


def read_window_counts(spark: SparkSession, out: str) -> DataFrame:
    """Final windows plus the windows still open after the last micro-batch."""
    final = read_epochs(spark, f"{out}/final", schema=WINDOW_COUNTS_SCHEMA + ", epoch int")
    opened = read_epochs(spark, f"{out}/open", schema=WINDOW_COUNTS_SCHEMA + ", epoch int")
    parts = []
    if final is not None:
        parts.append(final.drop("epoch"))
    if opened is not None:
        last = opened.agg(F.max("epoch")).first()[0]
        parts.append(opened.where(F.col("epoch") == last).drop("epoch"))
    if not parts:
        return spark.createDataFrame([], WINDOW_COUNTS_SCHEMA)
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def windowed_language_counts_stream(spark: SparkSession, data_dir: str,
                                    source_path: str | None = None, work: str | None = None) -> DataFrame:
    """Hourly event-time counts per language over the feed stream, late rows dropped."""
    work = work or fresh_dir(spark, "windowed")
    for stream in feed_streams(spark, data_dir, source_path):
        windowed_counts(stream, f"{work}/counts", f"{work}/_checkpoint")
    return read_window_counts(spark, f"{work}/counts").select("window_start", "lang", "posts")


def kv_updates_stream_upsert(spark: SparkSession, data_dir: str, source_path: str | None = None,
                             root: str | None = None, store: dict | None = None) -> DataFrame:
    """Apply the key/value change log as a stream, one merge per micro-batch."""
    from quillspark.plans.keyed import kv_table, latest_write_order
    table = kv_table(spark, data_dir, root, store)
    if source_path:
        schema = "key string, value int, version bigint, written_at timestamp"
        streams = iter([spark.readStream.schema(schema).parquet(source_path)])
    else:
        streams = replayed(read_table(spark, data_dir, KV_UPDATES), "written_at")

    def merge(batch: DataFrame, epoch: int) -> None:
        # Each write carries its version; the table keeps the greatest per key,
        # so late or replayed writes never replace newer ones.
        table.write_batch(batch, epoch, latest_write_order())

    for stream in streams:
        run_to_end(stream.writeStream.foreachBatch(merge), f"{table.root}/_checkpoint")
    return table.scan()


# Reference SQL (DuckDB dialect): the late-row rule stated per feed batch.
WINDOWED_LANGUAGE_COUNTS_SQL = """
WITH b AS (SELECT batch_id, max(created_at) AS mx FROM feed_posts GROUP BY 1),
w AS (SELECT batch_id, max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w
      FROM b)
SELECT make_timestamp(CAST(floor(epoch_us(created_at) / 3600000000) * 3600000000 AS BIGINT)) AS window_start,
       lang, count(*) AS posts
FROM feed_posts f JOIN w USING (batch_id)
WHERE w.w IS NULL OR f.created_at > w.w - INTERVAL 2 HOUR
GROUP BY ALL
"""

KV_UPDATES_STREAM_UPSERT_SQL = """
WITH winners AS (
  SELECT key, value FROM (
    SELECT key, value, row_number() OVER (
      PARTITION BY key ORDER BY version DESC, value IS NOT NULL DESC, value DESC) AS rn
    FROM kv_updates) WHERE rn = 1
)
SELECT key, value FROM kv_store WHERE key NOT IN (SELECT key FROM winners)
UNION ALL SELECT key, value FROM winners
"""

STREAM_DEDUPE_FIRST_BATCH_SQL = "SELECT id, min(batch_id) AS batch_id FROM feed_posts GROUP BY id"
