"""Bounded samples of labelled documents to train on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 1 << 20


def in_fold(folds: int, fold: int, column: str = "doc_id"):
    """Whether a document belongs to one of ``folds`` parts, by its id alone."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(folds)) == fold


def sample_labels(labels: DataFrame, label: str, most: int) -> DataFrame:
    """doc_id, ``label`` (0 or 1) and weight of at most about ``most`` documents for each value.

    The weight is how many labelled documents of its value a sampled one stands for.

    Ids are taken by hash, so the sample is the same on every run.  Rows without
    an id or label are left out; a document labelled both ways is left out too.
    """
    agreed = (labels.where(f"doc_id is not null and `{label}` is not null").groupBy("doc_id")
              .agg(F.min(label).cast("int").alias("label"), F.max(label).cast("int").alias("other"))
              .where("label = other").drop("other"))
    counts = {r["label"]: r["count"] for r in agreed.groupBy("label").count().collect()}
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    taken, weight = F.lit(False), F.lit(1.0)
    for value, n in counts.items():
        kept = min(PARTS, int(PARTS * most / n))
        taken = taken | ((F.col("label") == value) & (part < kept))
        weight = F.when(F.col("label") == value, PARTS / kept).otherwise(weight)
    return agreed.where(taken).withColumn("weight", weight)
