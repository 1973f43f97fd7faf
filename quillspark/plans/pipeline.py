"""The end-to-end flow: collect the feed, train on it, score the live feed."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.plans.clustering import TRAIN_K, TRAIN_MAX_ITER, save_model, train_model, with_buckets
from quillspark.session import fresh_dir
from quillspark.functions.json import row_to_json
from quillspark.sources.archive import posts_with_text
from quillspark.sources.feed import FEED_COLUMNS
from quillspark.streaming.feed_jobs import collect_bounded, feed_streams, score_stream
from quillspark.streaming.runner import read_epochs, run_to_end

SCORED_SCHEMA = "id bigint, batch_id bigint, cluster int, distance double"


def collect_train_score(spark: SparkSession, data_dir: str, n: int = 10000, k: int = TRAIN_K,
                        max_iter: int = TRAIN_MAX_ITER, seed: int = 42) -> DataFrame:
    """Archive the feed up to n posts, train k clusters on it, score the live feed.

    Returns every scored live post: id, batch_id, nearest cluster, distance; none
    without a text to train on.
    """
    work = fresh_dir(spark, "pipeline")

    def keep(batch: DataFrame, epoch: int) -> None:
        batch.select(row_to_json(FEED_COLUMNS)).write.mode("overwrite").text(f"{work}/archive/epoch={epoch}")

    for stream in feed_streams(spark, data_dir):
        if collect_bounded(stream, keep, f"{work}/ledger", f"{work}/_collect", n):
            break
    archive = read_epochs(spark, f"{work}/archive", "text", "value string, epoch int")
    if archive is None:
        return spark.createDataFrame([], SCORED_SCHEMA)
    texts = posts_with_text(archive)
    vectors = with_buckets(texts, "text").select("buckets").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model, _ = train_model(spark, vectors, k, max_iter, seed, model_id="collected")
    finally:
        vectors.unpersist()
    if model is None:
        return spark.createDataFrame([], SCORED_SCHEMA)
    save_model(spark, model, f"{work}/model")
    for stream in feed_streams(spark, data_dir):
        scored = score_stream(stream, model).select("id", "batch_id", "cluster", "distance")
        run_to_end(scored.writeStream.format("parquet").option("path", f"{work}/scored"), f"{work}/_score")
    return spark.read.parquet(f"{work}/scored")
