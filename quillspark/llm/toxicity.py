"""Score toxicity with subword embeddings averaged into a linear softmax.

A text is a bag of its words' character n-grams (with the spaces around them),
each hashed to a bucket with a vector; their mean goes into a softmax.  Vectors
and softmax are trained together.  A misspelt word that training never saw
still shares most of its n-grams, and so its vectors, with the right spelling.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm.documents import read_corpus_table, read_documents, text_or_empty
from quillspark.llm.labels import in_fold, sample_labels
from quillspark.llm.text_arrays import SPACE, Slice, slices
from quillspark.session import fresh_dir, ship_package

MOST_LABELS = 2_500    # labelled documents of each kind that training uses
HELD_OUT = (5, 0)      # of so many parts of the ids, the one never trained on
SHORTEST, LONGEST = 4, 6
BUCKET_BITS, WIDTH = 16, 4
EPOCHS, BATCH, RATE, GAIN = 10, 32, 0.3, 40.0
SHRINK = 0.03          # draws the vectors of uninformative n-grams to zero
REJECT = 0.5


class Model(NamedTuple):
    """What each bucket adds to the odds of being toxic, and the odds without any."""

    margin: np.ndarray
    bias: float


def subwords(part: Slice) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Per n-gram length the buckets and whether each is one within a word; where texts begin."""
    data = np.insert(part.data, part.bounds, 32)
    first = part.bounds + np.arange(len(part.bounds))
    space, found = SPACE[data], []
    value, inside = data.astype(np.uint32), np.ones(len(data), bool)
    for n in range(2, LONGEST + 1):
        value = value[:-1] * np.uint32(0x01000193) ^ np.where(space, 32, data)[n - 1:].astype(np.uint32)
        inside = inside[:-1] & ~space[n - 2:-1] if n > 2 else inside[:-1]
        if n >= SHORTEST:
            bucket = value * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS)
            found.append((bucket, inside))
    return found, first


def _within(first: np.ndarray, i: int) -> slice:
    return slice(first[i], first[i + 1])


def bags(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets of each text and their shares of its n-grams."""
    out = []
    for part in slices(texts):
        found, first = subwords(part)
        for i in range(len(first) - 1):
            own = np.concatenate([b[_within(first, i)][ok[_within(first, i)]] for b, ok in found])
            bucket, count = np.unique(own, return_counts=True)
            out.append((bucket.astype(np.uint16), (count / max(1, len(own))).astype(np.float32)))
    return out


def fit(examples: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray) -> Model:
    """Train vectors and softmax together by adaptive gradient steps."""
    if len(set(toxic.tolist())) < 2:
        return Model(np.zeros(1 << BUCKET_BITS, np.float32), 0.0)
    dice = np.random.default_rng(5)
    vectors = np.zeros((1 << BUCKET_BITS, WIDTH), np.float32)
    softmax, bias = dice.normal(scale=0.5, size=(WIDTH, 2)).astype(np.float32), np.zeros(2, np.float32)
    seen = [np.full_like(x, 1e-3) for x in (vectors[:, :1], softmax, bias)]
    per_class = np.bincount(toxic, minlength=2)
    cost = (len(toxic) / 2 / per_class).astype(np.float32)[toxic]
    wanted = np.eye(2, dtype=np.float32)[toxic]
    for epoch in range(EPOCHS):
        rate, order = RATE * (1 - epoch / EPOCHS), dice.permutation(len(examples))
        for at in range(0, len(order), BATCH):
            rows = order[at:at + BATCH]
            sizes = np.array([len(examples[r][0]) for r in rows])
            text = np.repeat(np.arange(len(rows)), sizes)
            bucket = np.concatenate([examples[r][0] for r in rows])
            share = GAIN * np.concatenate([examples[r][1] for r in rows])
            mean = np.stack([np.bincount(text, share * vectors[bucket, d], len(rows)) for d in range(WIDTH)],
                            1).astype(np.float32)
            odds = np.exp(np.clip(mean @ softmax + bias, -30, 30))
            off = (odds / odds.sum(1, keepdims=True) - wanted[rows]) * cost[rows, None]
            back = off @ softmax.T
            touched, place = np.unique(bucket, return_inverse=True)
            slope = np.stack([np.bincount(place, share * back[text, d]) for d in range(WIDTH)], 1).astype(np.float32)
            steps = ((vectors, touched, slope, seen[0]), (softmax, slice(None), mean.T @ off, seen[1]),
                     (bias, slice(None), off.sum(0), seen[2]))
            for value, which, change, past in steps:
                past[which] += np.mean(change ** 2, 1, keepdims=True) if value is vectors else change ** 2
                value[which] -= rate * change / np.sqrt(past[which])
            size = np.linalg.norm(vectors[touched], axis=1, keepdims=True)
            vectors[touched] *= np.maximum(0, 1 - rate * SHRINK / np.maximum(size, 1e-9))
    return Model(GAIN * vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = MOST_LABELS) -> Model:
    """Fit on at most about ``most`` labelled documents of each kind, none of the held-out part."""
    spark = docs.sparkSession
    ship_package(spark)
    # Bounded by ``most``: the labels go to every task, the bags of those texts to the caller.
    known = sample_labels(labels.where(~in_fold(*HELD_OUT)), label, most)
    table = fresh_dir(spark, "toxicity-bags")

    @F.arrow_udf("struct<bucket: binary, share: binary>")
    def bag(texts: pa.Array) -> pa.Array:
        found = bags(texts)
        return pa.StructArray.from_arrays([pa.array([x[k].tobytes() for x in found], pa.binary()) for k in (0, 1)],
                                          ["bucket", "share"])

    (docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(known), "doc_id")
     .select("doc_id", "label", bag("text").alias("bag")).write.parquet(table))
    examples, toxic = [], []
    for row in spark.read.parquet(table).orderBy("doc_id").toLocalIterator():
        examples.append((np.frombuffer(row["bag"]["bucket"], np.uint16), np.frombuffer(row["bag"]["share"], np.float32)))
        toxic.append(row["label"])
    return fit(examples, np.array(toxic, int))


def rate(texts: pa.Array, model: Model) -> np.ndarray:
    """Chance that each text is toxic."""
    out = []
    for part in slices(texts):
        found, first = subwords(part)
        total = np.zeros((2, len(first) - 1))
        for bucket, inside in found:
            sums = [np.concatenate(([0], np.cumsum(x))) for x in (np.where(inside, model.margin[bucket], 0.0), inside)]
            ends = np.minimum(first, len(bucket))
            total += [s[ends[1:]] - s[ends[:-1]] for s in sums]
        out.append(total[0] / np.maximum(total[1], 1))
    odds = np.concatenate(out) + model.bias if out else np.empty(0)
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def score(text: Column, model: Model) -> Column:
    """0 to 1, higher for toxic texts."""
    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(rate(texts, model), pa.float64())
    return run(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (score of 0.5 or more) for every row.

    A null text is scored as an empty one; a null id is never held out.
    """
    scored = docs.select("doc_id", F.coalesce(in_fold(*HELD_OUT), F.lit(False)).alias("held_out"),
                         score(text_or_empty(), train(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= REJECT).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from ``labels``."""
    return score_documents(read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "labels"))
