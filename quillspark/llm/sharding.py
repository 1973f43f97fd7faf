"""Write a corpus as shuffled shards, in two passes that each hold little in memory.

The first pass scatters records over memory-sized buckets: a seeded hash of
``doc_id`` ranks the shards for it and names the first, so one more shard takes
records only into itself; a second hash, of the record's place in the scan,
spreads a shard's records evenly over its buckets, however often a key repeats.
The second pass shuffles each bucket (Fisher-Yates) and writes it.  All steps
are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.llm.documents import packed, read_documents, text_or_empty
from quillspark.session import fresh_dir

SHARDS = 40
BUCKET_BYTES = 16 << 20
SEED = 20_611
ROW_BYTES = 16  # besides the text


def shard_of(shards: int, seed: int = SEED) -> Column:
    """The shard whose seeded hash with ``doc_id`` is largest (a null id is a key too)."""
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))
    ranks = [F.struct(F.xxhash64(F.lit(seed), F.lit(i), key), F.lit(i).alias("shard")) for i in range(shards)]
    return F.greatest(*ranks)["shard"]


def row_size() -> Column:
    return (F.octet_length(text_or_empty()) + ROW_BYTES).cast("long")


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = SEED,
                 bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``docs`` below ``path``, a new folder; return shard, bucket, place and the row as ``doc``.

    Rows of a shard stand in random order: by bucket, then by place from 0.
    """
    sized = docs.select(shard_of(shards, seed).alias("shard"), row_size().alias("size"))
    # One row for each shard: how many buckets of the wanted size its records need.
    buckets = {r["shard"]: max(1, -(-r["size"] // bucket_bytes))
               for r in sized.groupBy("shard").agg(F.sum("size").alias("size")).collect()}
    count = F.element_at(F.create_map(*[F.lit(x) for s in range(shards) for x in (s, buckets.get(s, 1))]),
                         F.col("shard"))
    spread = F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    scattered = (docs.select(packed(docs), shard_of(shards, seed).alias("shard"), spread.alias("spread"))
                 .withColumn("bucket", F.pmod("spread", count).cast("int")))
    # As many partitions as buckets, so a task holds a few of them whatever the corpus's size.
    # Sorted first, so that the same seed gives the same order whatever arrives first.
    mixed = (scattered.repartition(max(1, sum(buckets.values())), "shard", "bucket").groupBy("shard", "bucket")
             .agg(F.sort_array(F.collect_list(F.struct("spread", "doc"))).alias("rows"))
             .select("shard", "bucket", F.posexplode(F.shuffle("rows", F.lit(seed))).alias("place", "row")))
    rows = mixed.select("bucket", "place", "row.doc", "shard")
    rows.write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(rows.schema).parquet(path)


def shard_documents(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Where each row of ``docs`` went, read from the written shards.

    slot counts a shard's rows from 0 in their written order; grown_shard is the
    row's shard if there were one more.  A null text counts as an empty one.
    """
    written = write_shards(docs, path, shards, seed)
    # One row for each bucket of some megabytes, numbered within its shard.
    upto = Window.partitionBy("shard").orderBy("bucket")
    starts = (written.groupBy("shard", "bucket").count()
              .select("shard", "bucket", (F.sum("count").over(upto) - F.col("count")).alias("start")))
    rows = written.select("shard", "bucket", "place", F.col("doc.doc_id").alias("doc_id"),
                          F.col("doc.text").alias("text"))
    return (rows.select("shard", "bucket", "place", "doc_id", row_size().alias("size"),
                        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"))
            .join(starts, ["shard", "bucket"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), F.col("shard").cast("int").alias("shard"),
                    (F.col("start") + F.col("place")).alias("slot"),
                    shard_of(shards + 1, seed).alias("grown_shard")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shuffled shards."""
    return shard_documents(read_documents(spark, data_dir), fresh_dir(spark, "shards"))
