"""Names and readers of the input tables a data folder holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.sources.files import stored_bytes

ARCHIVE_LINES = "archive_lines"
FEED_POSTS = "feed_posts"
TOPIC_RECORDS = "topic_records"
KEYED_POSTS = "keyed_posts"
KV_STORE = "kv_store"
KV_UPDATES = "kv_updates"
RING_EVENTS = "ring_events"
MODEL_CENTRES = "model_centres"
CONSUMER_OFFSETS = "consumer_offsets"
TAIL_STARTS = "tail_starts"

# Tables whose rows carry per-row work (parsing, featurizing); the rest are
# small lookup tables.
WORK_TABLES = {ARCHIVE_LINES, FEED_POSTS, TOPIC_RECORDS, KEYED_POSTS, KV_UPDATES, RING_EVENTS}


# What one task takes of a stored table, about.  Rows grow when they are parsed,
# and how well a table is compressed says little about their number.
TASK_BYTES = 8 << 20
TASK_ROWS = 50_000


def spread(df: DataFrame, path: str) -> DataFrame:
    """Rebalance a scan of ``path`` that yields too few partitions for its size or the cluster's cores.

    A file written as one row group is read by one task however large it is.
    Rows are counted from the files' footers.  That task deals them out in
    turn and holds none of them back: Spark's own even dealing sorts
    all rows of a task in memory first, and so does any shuffle to more tasks
    than ``spark.shuffle.sort.bypassMergeThreshold``.
    """
    context = df.sparkSession.sparkContext
    unsorted = int(context.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    wanted = max(-(-stored_bytes(df.sparkSession, path) // TASK_BYTES), -(-df.count() // TASK_ROWS))
    tasks = max(context.defaultParallelism, min(wanted, unsorted))
    if df.rdd.getNumPartitions() >= tasks:
        return df
    # Ids count up within a reading task, so each deals its rows evenly.
    dealt = df.withColumn("_task", F.pmod(F.monotonically_increasing_id(), F.lit(tasks)).cast("int"))
    return dealt.repartitionById(tasks, "_task").drop("_task")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``.

    JSON objects in it may repeat a name; the last value then counts.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(path)
    return spread(df, path) if name in WORK_TABLES else df
