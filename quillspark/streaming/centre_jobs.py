"""Keeping a saved cluster model current with the live feed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.operators.model import CentreModel
from quillspark.plans.archive import utc_date
from quillspark.plans.clustering import DEFAULT_MODEL, save_model, saved_model, with_buckets
from quillspark.session import fresh_dir, ship_package
from quillspark.streaming.feed_jobs import feed_streams
from quillspark.streaming.runner import read_epochs, run_to_end, write_epoch

# One row per cluster: its centre and weight before ``day``, and what the posts
# of ``day`` seen so far add.  The size depends on the model alone.
STATE = "cluster int, center array<double>, weight double, day date, posts bigint, sums array<double>"


def folded(row: dict, decay: float) -> dict:
    """A cluster's state once its day is over: the day's posts moved into the centre."""
    kept, total = row["weight"] * decay, row["weight"] * decay + row["posts"]
    centre = [(kept * c + s) / total for c, s in zip(row["center"], row["sums"])] if total else row["center"]
    return {**row, "center": centre, "weight": total, "day": None, "posts": 0, "sums": [0.0] * len(centre)}


def day_sums(posts: DataFrame, model: CentreModel) -> DataFrame:
    """cluster, bucket, n: feature counts of the posts nearest to each centre; bucket -1 counts the posts."""
    ship_package(posts.sparkSession)
    centres = np.array(model.centres)
    norms = (centres ** 2).sum(axis=1)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, sizes = np.zeros(centres.shape, np.int64), np.zeros(len(centres), np.int64)
        for frame in frames:
            for at in range(0, len(frame), 1000):
                buckets = frame["buckets"].iloc[at:at + 1000]
                counts = np.stack([np.bincount(b, minlength=centres.shape[1]) for b in buckets])
                nearest = (norms - 2 * counts @ centres.T).argmin(axis=1)   # the lowest id wins ties
                np.add.at(sums, nearest, counts)
                np.add.at(sizes, nearest, 1)
        cluster, bucket = np.nonzero(sums)
        yield pd.DataFrame({"cluster": cluster, "bucket": bucket, "n": sums[cluster, bucket]})
        yield pd.DataFrame({"cluster": range(len(sizes)), "bucket": -1, "n": sizes})

    found = posts.select("buckets").mapInPandas(place, "cluster int, bucket int, n bigint")
    return found.groupBy("cluster", "bucket").agg(F.sum("n").alias("n"))


def add_day(rows: list[dict], posts: DataFrame, model: CentreModel) -> list[dict]:
    """The states with one day's posts (``buckets``) added to their nearest clusters."""
    rows = [{**r, "sums": list(r["sums"])} for r in rows]
    for cluster, bucket, n in day_sums(posts, model).collect():   # one row per cluster and feature
        if bucket < 0:
            rows[cluster]["posts"] += n
        else:
            rows[cluster]["sums"][bucket] += n
    return rows


def fold_stream(stream: DataFrame, model: CentreModel, decay: float, work: str) -> list[dict]:
    """Fold each UTC arrival day of ``stream`` into the model; the clusters' states after it.

    Posts of a day all count against the centres as they were before it, so a
    day may be spread over any number of micro-batches and runs.  Each
    micro-batch starts from the state that the one before it wrote, so one that
    is repeated adds its posts once.  A post that arrives for a day already
    folded counts for the open day.
    """
    spark = stream.sparkSession
    zeros = [0.0] * model.num_features
    start = [{"cluster": j, "center": c, "weight": 1.0, "day": None, "posts": 0, "sums": zeros}
             for j, c in enumerate(model.centres)]

    def state_after(epoch: int) -> list[dict]:
        if epoch < 0:
            return start
        saved = spark.read.schema(STATE).parquet(f"{work}/state/epoch={epoch}").collect()
        return sorted((r.asDict() for r in saved), key=lambda r: r["cluster"])

    def fold(batch: DataFrame, epoch: int) -> None:
        rows = state_after(epoch - 1)
        posts = with_buckets(batch.where("text is not null").select(
            utc_date(F.col("arrived_at")).alias("day"), "text"), "text", model).persist()
        for (day,) in sorted(posts.select("day").distinct().collect()):
            open_day = rows[0]["day"]
            if open_day is not None and day > open_day:
                rows = [folded(r, decay) for r in rows]
            rows = [{**r, "day": max(day, open_day or day)} for r in rows]
            centres = CentreModel([r["center"] for r in rows], model.model_id, model.num_features, model.bigram_unit)
            rows = add_day(rows, posts.where(F.col("day") == day), centres)
        posts.unpersist()
        write_epoch(spark.createDataFrame([tuple(r.values()) for r in rows], STATE), f"{work}/state", epoch)
        last["epoch"] = epoch

    last = {"epoch": -1}
    run_to_end(stream.writeStream.foreachBatch(fold), f"{work}/_checkpoint")
    if last["epoch"] < 0:   # nothing new since an earlier run
        last["epoch"] = latest_epoch(spark, f"{work}/state")
    return [folded(r, decay) if r["day"] else r for r in state_after(last["epoch"])]


def latest_epoch(spark: SparkSession, path: str) -> int:
    states = read_epochs(spark, path)
    return -1 if states is None else states.agg(F.max("epoch")).first()[0]


def update_centres_from_stream(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL,
                               decay: float = 0.5, source_path: str | None = None,
                               work: str | None = None) -> DataFrame:
    """A saved model after each day of the live feed has been folded in, older posts counting less.

    The updated centres are saved as a new model below ``work``; the old one stays.
    """
    model = saved_model(spark, data_dir, model_id)
    work = work or fresh_dir(spark, "updated-centres")
    for stream in feed_streams(spark, data_dir, source_path):
        rows = fold_stream(stream, model, decay, work)
    updated = CentreModel([r["center"] for r in rows], f"{model_id}-updated", model.num_features, model.bigram_unit)
    save_model(spark, updated, f"{work}/model", "overwrite")
    return spark.createDataFrame([(r["cluster"], r["center"], r["weight"]) for r in rows],
                                 "cluster int, center array<double>, weight double")
