"""Streaming jobs over the live post feed.

Each job reads landed feed files as a stream.  A micro-batch holds one or
more whole feed batches (``batch_id``); per-batch rules (caps, previews,
bounds, keys) are applied per ``batch_id`` inside the micro-batch, so they
do not depend on how files were grouped into triggers.  Outputs are written
per micro-batch into folders a replay overwrites, so a restart from the
checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quillspark.functions.json import row_to_json, struct_to_json
from quillspark.plans.feed import batch_row_order, batch_totals
from quillspark.operators.model import CentreModel, assign
from quillspark.operators.ranking import top_per_group
from quillspark.session import fresh_dir
from quillspark.sources.feed import FEED_COLUMNS, read_feed_stream
from quillspark.sources.files import folder_value, path_exists, read_text_folders, write_text_folders
from quillspark.sources.keyed import KeyedTable
from quillspark.streaming.replay import replayed
from quillspark.streaming.runner import StopAfter, read_epochs, run_to_end, start, write_epoch
from quillspark.tables import ARCHIVE_LINES, FEED_POSTS, read_table

log = logging.getLogger(__name__)

FILE_ROWS = 1_000_000   # lines of one batch id that one task writes
LEDGER_SCHEMA = "total long, last long"


def feed_streams(spark: SparkSession, data_dir: str, source_path: str | None = None) -> Iterator[DataFrame]:
    """The feed as a stream; run the job's query on each one in turn, with one checkpoint.

    Files that a collector lands in ``source_path`` give one stream.  By default
    the feed table is replayed, which gives one for each wave of batches.
    """
    if source_path:
        yield read_feed_stream(spark, source_path)
    else:
        yield from replayed(read_table(spark, data_dir, FEED_POSTS), "batch_id")


def feed_stream_source(spark: SparkSession, data_dir: str, source_path: str | None = None,
                       out: str | None = None) -> DataFrame:
    """Every feed row delivered once, through a file sink; the sink read back."""
    work = out or fresh_dir(spark, "feed-stream")
    for stream in feed_streams(spark, data_dir, source_path):
        run_to_end(stream.writeStream.format("parquet").option("path", f"{work}/rows"), f"{work}/_checkpoint")
    return spark.read.parquet(f"{work}/rows").select(*FEED_COLUMNS)


def post_text_stream(spark: SparkSession, data_dir: str, source_path: str | None = None,
                     work: str | None = None) -> DataFrame:
    """Post id and text of every feed row, read as a stream."""
    work = work or fresh_dir(spark, "feed-text")
    for stream in feed_streams(spark, data_dir, source_path):
        run_to_end(stream.select("id", "text").writeStream.format("parquet").option("path", f"{work}/rows"),
                   f"{work}/_checkpoint")
    return spark.read.parquet(f"{work}/rows")


def stream_batch_preview(spark: SparkSession, data_dir: str, n: int = 10,
                         source_path: str | None = None,
                         work: str | None = None) -> DataFrame:
    """Up to n rows of every feed batch by id; shown per micro-batch and kept.

    With this module's log level at INFO or below, the tasks print the rows to
    their executors' logs.
    """
    work = work or fresh_dir(spark, "feed-preview")

    def show(rows: Iterator[Row]) -> None:
        for row in rows:
            print(f"batch {row['batch_id']} #{row['rank']}: {row['text']}", flush=True)

    def preview(batch: DataFrame, epoch: int) -> None:
        shown = top_per_group(batch, ["batch_id"], batch_row_order(), n).select(
            "batch_id", "rank", "id", "text")
        write_epoch(shown, f"{work}/preview", epoch)
        # Every feed batch shows its rows, however many there are, so none pass through the driver.
        if log.isEnabledFor(logging.INFO):
            kept = spark.read.parquet(f"{work}/preview/epoch={epoch}").orderBy("batch_id", "rank")
            kept.foreachPartition(show)

    for stream in feed_streams(spark, data_dir, source_path):
        run_to_end(stream.writeStream.foreachBatch(preview), f"{work}/_checkpoint")
    return read_epochs(spark, f"{work}/preview").select("batch_id", "rank", "id", "text")


def _json_lines(batch: DataFrame) -> DataFrame:
    return batch.select("batch_id", row_to_json(FEED_COLUMNS).alias("line"))


def write_archive_batches(lines: DataFrame, archive: str, epoch: int) -> None:
    """Write one micro-batch as JSON lines, one folder per batch id.

    The folders sit under ``epoch=<micro-batch>``; a replayed micro-batch
    overwrites exactly its own folder.  A batch id with more than
    ``FILE_ROWS`` rows is spread over as many tasks and files as it needs.
    """
    writers = lines.sparkSession.sparkContext.defaultParallelism
    # One row for each file's worth of lines at most.
    large = (lines.groupBy("batch_id").count().where(F.col("count") > FILE_ROWS)
             .select("batch_id", F.ceil(F.col("count") / FILE_ROWS).alias("files")))
    part = F.pmod(F.xxhash64("line"), F.coalesce("files", F.lit(1)))
    dealt = (lines.join(F.broadcast(large), "batch_id", "left").withColumn("part", part)
             .repartition(writers, "batch_id", "part").sortWithinPartitions("batch_id"))
    write_text_folders(dealt.select("batch_id", "line"), f"{archive}/epoch={epoch}", "batch_id", "overwrite")


def read_archive_batches(spark: SparkSession, archive: str) -> DataFrame:
    """batch_id, id and line of everything written; no rows if nothing was."""
    if not path_exists(spark, archive):
        return spark.createDataFrame([], "batch_id bigint, id bigint, line string")
    doc = F.try_parse_json(F.col("value"))
    return read_text_folders(spark, archive).select(
        folder_value("batch_id").cast("bigint").alias("batch_id"),
        F.variant_get(doc, "$.id", "bigint").alias("id"), F.col("value").alias("line"))


def archive_stream_sink(spark: SparkSession, data_dir: str, source_path: str | None = None,
                        out: str | None = None) -> DataFrame:
    """Write the feed stream as JSON lines, one folder per batch id; read it back."""
    work = out or fresh_dir(spark, "feed-archive")

    def sink(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        write_archive_batches(_json_lines(batch), f"{work}/archive", epoch)

    for stream in feed_streams(spark, data_dir, source_path):
        run_to_end(stream.writeStream.foreachBatch(sink), f"{work}/_checkpoint")
    return read_archive_batches(spark, f"{work}/archive")


def collect_bounded(stream: DataFrame, keep: Callable[[DataFrame, int], None] | None, ledger: str, checkpoint: str,
                    n: int, trigger: str | None = None) -> bool:
    """Hand whole batches to ``keep`` until the running total passes n, then stop the stream.

    A batch is kept when the rows of earlier kept batches number at most n.
    Each micro-batch records the running total after it and the last batch kept
    in ``ledger`` (one row, rewritten on replay), so the total survives a restart
    and a replayed micro-batch is not counted twice.  Returns whether the bound
    has been passed.
    """
    spark = stream.sparkSession
    done = StopAfter()

    def collect(batch: DataFrame, epoch: int) -> None:
        total, last = tuple(spark.read.parquet(f"{ledger}/epoch={epoch - 1}").first()) if epoch else (0, None)
        # Kept batches form a prefix of this trigger's batches.
        kept = (batch_totals(batch).where(F.col("total_before") + total <= n)
                .agg(F.max("batch_id").alias("last"), F.sum("rows").alias("rows")).first())
        if kept["rows"]:
            if keep:
                keep(batch.where(F.col("batch_id") <= kept["last"]), epoch)
            total, last = total + kept["rows"], kept["last"]
        write_epoch(spark.createDataFrame([(total, last)], LEDGER_SCHEMA), ledger, epoch)
        if total > n:
            done.set()   # only after this trigger's output is complete

    query = start(stream.writeStream.foreachBatch(collect), checkpoint, trigger)
    done.run_until_set(query)
    return done.event.is_set()


def collect_stream_to_archive(spark: SparkSession, data_dir: str, n: int = 10000,
                              source_path: str | None = None, out: str | None = None) -> DataFrame:
    """Collect the feed stream into a JSON-lines archive up to the bound; read it back."""
    work = out or fresh_dir(spark, "feed-collect")
    keep = lambda batch, epoch: write_archive_batches(_json_lines(batch), f"{work}/archive", epoch)
    for stream in feed_streams(spark, data_dir, source_path):
        if collect_bounded(stream, keep, f"{work}/ledger", f"{work}/_checkpoint", n):
            break
    return read_archive_batches(spark, f"{work}/archive")


def bounded_collect(spark: SparkSession, data_dir: str, n: int = 10000, source_path: str | None = None,
                    work: str | None = None) -> DataFrame:
    """Which feed batches a collection bounded at n keeps: the stream runs until it stops itself.

    Batches after that point are never read by it; their sizes come from the
    feed's table (or ``source_path``) alone.
    """
    work = work or fresh_dir(spark, "feed-bound")
    for stream in feed_streams(spark, data_dir, source_path):
        if collect_bounded(stream.select("batch_id"), None, f"{work}/ledger", f"{work}/_checkpoint", n):
            break
    last = read_epochs(spark, f"{work}/ledger", schema=LEDGER_SCHEMA).agg(F.max("last")).first()[0]
    feed = spark.read.parquet(source_path) if source_path else read_table(spark, data_dir, FEED_POSTS)
    kept = F.coalesce(F.col("batch_id") <= F.lit(last).cast("bigint"), F.lit(False))
    return batch_totals(feed).select("batch_id", "rows", "total_before", kept.alias("kept"))


def micro_batch_apply(spark: SparkSession, data_dir: str, transform=None, trigger: str | None = None,
                      source_path: str | None = None, out: str | None = None) -> DataFrame:
    """Apply a table transform to every micro-batch and keep each batch's result.

    The default transform counts posts per language in the batch.  Pass
    ``trigger`` (for example ``"2 seconds"``) to run on a processing-time
    schedule instead of draining what is available.
    """
    work = out or fresh_dir(spark, "micro-batch")
    fn = transform or (lambda df: df.groupBy("lang").agg(F.count(F.lit(1)).alias("posts")))

    def apply(batch: DataFrame, epoch: int) -> None:
        write_epoch(fn(batch).withColumn("epoch", F.lit(epoch)), f"{work}/out", epoch)

    for stream in feed_streams(spark, data_dir, source_path):
        query = start(stream.writeStream.foreachBatch(apply), f"{work}/_checkpoint", trigger)
        if trigger:
            query.processAllAvailable()
            query.stop()
        else:
            query.awaitTermination()
    return read_epochs(spark, f"{work}/out").drop("epoch")


def running_language_counts_stream(spark: SparkSession, data_dir: str,
                                   source_path: str | None = None,
                                   work: str | None = None) -> DataFrame:
    """Complete per-language counts after every micro-batch; the last one returned."""
    work = work or fresh_dir(spark, "running-langs")
    def emit(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch, f"{work}/counts", epoch)

    for stream in feed_streams(spark, data_dir, source_path):
        counts = stream.groupBy("lang").agg(F.count(F.lit(1)).alias("posts"))
        run_to_end(counts.writeStream.outputMode("complete").foreachBatch(emit), f"{work}/_checkpoint")
    written = read_epochs(spark, f"{work}/counts")
    last = written.agg(F.max("epoch")).first()[0]
    return written.where(F.col("epoch") == last).select("lang", "posts")


def score_stream(stream: DataFrame, model: CentreModel) -> DataFrame:
    """Nearest centre of each streamed post with text (featurized as in training)."""
    from quillspark.functions.features import bucket_array
    rows = stream.where(F.col("text").isNotNull()).withColumn(
        "buckets", bucket_array(F.col("text"), model.num_features, model.bigram_unit))
    return assign(rows, "buckets", model).drop("buckets")


def score_stream_by_cluster(spark: SparkSession, data_dir: str, model_id: str = "bigram-k10-a",
                            cluster: int = 0, source_path: str | None = None,
                            work: str | None = None) -> DataFrame:
    """Feed posts whose nearest centre is ``cluster``, scored as a stream."""
    from quillspark.plans.clustering import saved_model
    model = saved_model(spark, data_dir, model_id)   # loaded once, before the stream
    model.check_cluster(cluster)
    work = work or fresh_dir(spark, "score-stream")
    for stream in feed_streams(spark, data_dir, source_path):
        scored = score_stream(stream, model).where(F.col("cluster") == cluster).select(
            "id", "batch_id", "text", "cluster", "distance")
        run_to_end(scored.writeStream.format("parquet").option("path", f"{work}/rows"), f"{work}/_checkpoint")
    return spark.read.parquet(f"{work}/rows")


def cluster_counts_per_batch_stream(spark: SparkSession, data_dir: str, model_id: str = "bigram-k10-a",
                                    source_path: str | None = None,
                                    work: str | None = None) -> DataFrame:
    """Posts per (feed batch, nearest cluster), counted in each micro-batch."""
    from quillspark.plans.clustering import saved_model
    model = saved_model(spark, data_dir, model_id)
    work = work or fresh_dir(spark, "cluster-counts")

    def count(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch.groupBy("batch_id", "cluster").agg(F.count(F.lit(1)).alias("posts")),
                    f"{work}/counts", epoch)

    for stream in feed_streams(spark, data_dir, source_path):
        run_to_end(score_stream(stream, model).writeStream.foreachBatch(count), f"{work}/_checkpoint")
    return read_epochs(spark, f"{work}/counts").select("batch_id", "cluster", "posts")


def store_stream_in_keyed_table(spark: SparkSession, data_dir: str, source_path: str | None = None,
                                root: str | None = None, store: dict | None = None) -> DataFrame:
    """Upsert every feed row under its post id (one write per batch); scan after."""
    from quillspark.plans.keyed import keyed_posts_table
    table = keyed_posts_table(spark, data_dir, root, store)

    def upsert(batch: DataFrame, epoch: int) -> None:
        rows = batch.select(F.col("id").cast("string").alias("id"),
                            row_to_json(FEED_COLUMNS).alias("tweet_text"), "batch_id")
        table.write_batch(rows, epoch, F.col("batch_id"))

    for stream in feed_streams(spark, data_dir, source_path):
        run_to_end(stream.writeStream.foreachBatch(upsert), f"{table.root}/_checkpoint")
    return table.scan()


def keyed_stream_upsert_batch_keys(spark: SparkSession, data_dir: str, cap: int = 50,
                                   source_path: str | None = None, root: str | None = None) -> DataFrame:
    """The per-batch keyed store: the first ``cap`` rows of a batch share the batch's key.

    Rows are written in id order, so the last of them is what the table keeps.
    """
    table = KeyedTable(spark, root or fresh_dir(spark, "batch-keys"), ["key"], ["post_id", "tweet_text"])

    def upsert(batch: DataFrame, epoch: int) -> None:
        capped = top_per_group(batch, ["batch_id"], [F.col("id").asc()], cap)
        rows = capped.select(F.col("batch_id").cast("string").alias("key"),
                             F.col("id").alias("post_id"),
                             row_to_json(FEED_COLUMNS).alias("tweet_text"), "rank")
        table.write_batch(rows, epoch, F.col("rank"))

    for stream in feed_streams(spark, data_dir, source_path):
        run_to_end(stream.writeStream.foreachBatch(upsert), f"{table.root}/_checkpoint")
    return table.scan()


def publish_feed(stream: DataFrame, topic_root: str, checkpoint: str, topic: str = "tweets",
                 cap: int | None = None, pretty: bool = True, trigger: str | None = None,
                 broker: dict | None = None) -> None:
    """Publish feed rows as JSON messages with a null key; optional per-batch cap.

    The source batch and post id travel as message headers.  Each
    micro-batch is written whole or fails whole; a replayed micro-batch
    rewrites the same output.  With ``broker`` options, such as
    ``kafka.bootstrap.servers``, messages go there instead of to ``topic_root``.
    """
    from quillspark.streaming.topic_sink import publish

    def send(batch: DataFrame, epoch: int) -> None:
        rows = top_per_group(batch, ["batch_id"], [F.col("id").asc()], cap) if cap else batch
        value = struct_to_json(F.struct(*[F.col(c) for c in FEED_COLUMNS]), pretty=pretty)
        messages = rows.select(F.lit(None).cast("string").alias("key"), value.alias("value"),
                               "batch_id", "id")
        publish(messages, topic, topic_root, epoch, broker)

    query = start(stream.writeStream.foreachBatch(send), checkpoint, trigger)
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def publish_stream_to_topic(spark: SparkSession, data_dir: str, topic: str = "tweets",
                            cap: int | None = None, source_path: str | None = None,
                            work: str | None = None) -> DataFrame:
    """Publish the feed stream to a topic as indented JSON; the messages read back."""
    from quillspark.streaming.topic_sink import read_published
    work = work or fresh_dir(spark, "publish")
    for stream in feed_streams(spark, data_dir, source_path):
        publish_feed(stream, f"{work}/topic", f"{work}/_checkpoint", topic, cap, pretty=True)
    return read_published(spark, f"{work}/topic").select("topic", "batch_id", "id", "key", "value")


def topic_stream_sink(spark: SparkSession, data_dir: str, topic: str = "tweets",
                      source_path: str | None = None,
                      work: str | None = None) -> DataFrame:
    """Write the feed stream to a topic as compact JSON with a null key; read it back."""
    from quillspark.streaming.topic_sink import read_published
    work = work or fresh_dir(spark, "topic-sink")
    for stream in feed_streams(spark, data_dir, source_path):
        publish_feed(stream, f"{work}/topic", f"{work}/_checkpoint", topic, None, pretty=False)
    return read_published(spark, f"{work}/topic").select("topic", "id", "key", "value")


def archive_row_count_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Lines per collector batch counted as the archive streams in, and a null-batch row with the total."""
    from quillspark.operators.explore import with_total
    work = work or fresh_dir(spark, "archive-count")

    def count(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows")), f"{work}/counts", epoch)

    for stream in replayed(read_table(spark, data_dir, ARCHIVE_LINES), "batch_id"):
        run_to_end(stream.writeStream.foreachBatch(count), f"{work}/_checkpoint")
    return with_total(read_epochs(spark, f"{work}/counts").groupBy("batch_id").agg(F.sum("rows").alias("rows")))


# Reference SQL (DuckDB dialect) for stream jobs whose result is a plain table.
FEED_STREAM_SOURCE_SQL = """
SELECT id, created_at, text, lang, "user", hashtags, in_reply_to_id, retweet_of_id, batch_id, arrived_at
FROM feed_posts
"""

BOUNDED_COLLECT_SQL = """
SELECT batch_id, rows, total_before, total_before <= 10000 AS kept FROM (
  SELECT batch_id, rows,
         CAST(coalesce(sum(rows) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
              AS BIGINT) AS total_before
  FROM (SELECT batch_id, count(*) AS rows FROM feed_posts GROUP BY 1))
"""

RUNNING_LANGUAGE_COUNTS_SQL = "SELECT lang, count(*) AS posts FROM feed_posts GROUP BY lang"

STREAM_BATCH_PREVIEW_SQL = """
SELECT batch_id, rank, id, text FROM (
  SELECT batch_id, id, text, CAST(row_number() OVER (PARTITION BY batch_id ORDER BY id, text NULLS FIRST, created_at) AS INTEGER) AS rank
  FROM feed_posts) WHERE rank <= 10
"""

POST_TEXT_STREAM_SQL = "SELECT id, text FROM feed_posts"
