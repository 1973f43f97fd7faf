"""Score document quality from its statistics.

Random Fourier features of a document's statistics approximate a Gaussian
kernel, so ridge regression on them is a kernel machine whose size does not
grow with the data.  Its normal equations are sums over rows: every partition
adds up its own, per fold, and the sums are merged.  Scores of documents that
a fold's model has not seen are then calibrated by isotonic regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm.documents import read_corpus_table, read_documents, text_or_empty
from quillspark.llm.labels import in_fold, sample_labels
from quillspark.llm.text_arrays import slices, word_hashes
from quillspark.session import fresh_dir, ship_package

MOST_LABELS = 20_000   # labelled documents of each kind that training uses
FEATURES, RIDGE, FOLDS = 256, 1e-3, 4
HELD_OUT = (4, 2)      # of so many parts of the ids, the one never trained on
ACCEPT = 0.7
# Byte classes, none of which overlap, whose shares describe a text.
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>", b"|", b"!", b".,;:?", b"\n", bytes(range(128, 256)))

CLASS_OF = np.zeros(256, np.uint8)
for _number, _bytes in enumerate(CLASSES, 1):
    CLASS_OF[list(_bytes)] = _number


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text; an empty text has only zeros."""
    rows = []
    for part in slices(texts):
        words, first = word_hashes(part)
        classes = CLASS_OF[part.raw]
        for i, (a, b) in enumerate(zip(part.bounds, part.bounds[1:])):
            own = words[first[i]:first[i + 1]]
            size, n = max(1, b - a), max(1, len(own))
            rows.append([np.log1p(len(own)), np.log1p(b - a), (b - a) / n if len(own) else 0,
                         len(np.unique(own)) / n, np.count_nonzero(own[1:] == own[:-1]) / n,
                         *np.bincount(classes[a:b], minlength=len(CLASSES) + 1)[1:] / size])
    return np.array(rows, float).reshape(len(texts), 5 + len(CLASSES))


class Model(NamedTuple):
    centre: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray  # a row for each fold left out, then that of all folds
    knots: np.ndarray
    levels: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.centre) / self.scale, -8, 8)
        return np.hstack([np.cos(z @ self.waves + self.phases), np.ones((len(x), 1))])

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.features(x) @ self.weights[-1], self.knots, self.levels)


def isotonic(value: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising levels closest to the labels, in order of value: knots and levels."""
    blocks: list[list[float]] = []
    for v, y, w in zip(value, label, weight):
        blocks.append([v * w, y * w, w])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            top = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], top)]
    sums = np.array(blocks)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = MOST_LABELS) -> Model:
    """Fit on at most about ``most`` labelled documents of each kind, none of the held-out part."""
    spark = docs.sparkSession
    ship_package(spark)
    # Bounded by ``most``, so it can go to every task and no text is shuffled.
    known = sample_labels(labels.where(~in_fold(*HELD_OUT)), label, most)
    table = fresh_dir(spark, "quality-statistics")
    (docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(known), "doc_id")
     .select(_statistics(F.col("text")).alias("x"), "label", "weight", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(FOLDS)).alias("fold"))
     .write.parquet(table))
    rows = spark.read.parquet(table).coalesce(32)  # a few numbers for each sampled text
    size = 5 + len(CLASSES)
    one = rows.select(*[f(F.get("x", F.lit(i))) for i in range(size) for f in (F.avg, F.stddev_pop)]).first()
    moments = np.array([v or 0.0 for v in one], float).reshape(size, 2)
    dice = np.random.default_rng(11)
    model = Model(moments[:, 0], np.maximum(moments[:, 1], 1e-6), dice.normal(size=(size, FEATURES)) / np.sqrt(size),
                  dice.uniform(0, 2 * np.pi, FEATURES), np.zeros((1, FEATURES + 1)), np.array([0.0]), np.array([0.5]))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = model.features(_matrix(batch))
            y, weight, fold = [batch[c].to_numpy() for c in ("label", "weight", "fold")]
            for f in range(FOLDS):
                own = z[fold == f]
                sums[f] += (own * weight[fold == f, None]).T @ np.column_stack([own, y[fold == f]])
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()])], ["sums"])

    # At most 32 partitions, each with sums of a fixed size.
    total = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
    for row in rows.mapInArrow(equations, "sums binary").toLocalIterator():
        total += np.frombuffer(row["sums"]).reshape(total.shape)
    if not total[:, -1, -2].sum():
        return model  # nothing to learn from: every score is a half

    def solve(sums: np.ndarray) -> np.ndarray:
        ridge = RIDGE * max(1.0, sums[-1, -2]) * np.eye(FEATURES + 1)
        ridge[-1, -1] *= 1e-6
        return np.linalg.solve(sums[:, :-1] + ridge, sums[:, -1])

    whole = total.sum(0)
    model = model._replace(weights=np.array([*[solve(whole - part) for part in total], solve(whole)]))

    def unseen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = np.einsum("ij,ij->i", model.features(_matrix(batch)), model.weights[batch["fold"].to_numpy()])
            yield pa.RecordBatch.from_arrays([pa.array(np.round(raw, 3)), batch["label"], batch["weight"]], ["value", "label", "weight"])

    # Rounded values: a few thousand rows at most.
    bins = (rows.mapInArrow(unseen, "value double, label int, weight double").groupBy("value")
            .agg((F.sum(F.col("label") * F.col("weight")) / F.sum("weight")).alias("label"), F.sum("weight").alias("n")).orderBy("value").toPandas())
    knots, levels = isotonic(*[bins[c].to_numpy(float) for c in ("value", "label", "n")])
    return model._replace(knots=knots, levels=levels)


def _statistics(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def run(texts: pa.Array) -> pa.Array:
        rows = statistics(texts)
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())
    return run(text)


def score(text: Column, model: Model) -> Column:
    """0 to 1, higher for better texts."""
    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(statistics(texts)), pa.float64())
    return run(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (score of 0.7 or more) for every row.

    A null text is scored as an empty one; a null id is never held out.
    """
    scored = docs.select("doc_id", F.coalesce(in_fold(*HELD_OUT), F.lit(False)).alias("held_out"),
                         score(text_or_empty(), train(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from ``labels``."""
    return score_documents(read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "labels"))
