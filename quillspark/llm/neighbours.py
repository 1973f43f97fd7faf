"""Approximate nearest neighbours by inner product, in learned partitions.

A bounded sample of vectors is joined into a neighbour graph, the graph is cut
into balanced partitions with few edges between them, and a small softmax
classifier learns in which partitions a vector's neighbours lie.  Every vector
is filed under its most probable partition; a query searches the several most
probable ones, whose vectors are ranked by their exact inner product.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.llm.documents import read_corpus_table
from quillspark.session import fresh_dir, ship_package

NEAREST = 20
MOST_SAMPLED = 8_192    # vectors the partitions are learnt from
PER_PARTITION = 6_000   # vectors a partition should hold, within the bounds below
FEWEST, MOST = 8, 128
EDGES, ROUNDS, STEPS = 16, 8, 300
COVERED = 0.97          # probability that the searched partitions hold a neighbour
BLOCK = 16_384          # vectors or queries that one task compares at once


class Router(NamedTuple):
    weights: np.ndarray  # one row for each dimension, and the bias

    def chances(self, vectors: np.ndarray) -> np.ndarray:
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        odds = np.hstack([unit, np.ones((len(unit), 1))]) @ self.weights
        odds = np.exp(odds - odds.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)


def neighbour_graph(vectors: np.ndarray, edges: int = EDGES) -> np.ndarray:
    """The ``edges`` rows with the largest inner product for each row, itself left out."""
    found = []
    for at in range(0, len(vectors), 1024):
        product = vectors[at:at + 1024] @ vectors.T
        product[np.arange(len(product)), np.arange(at, at + len(product))] = -np.inf
        found.append(np.argpartition(-product, edges - 1, axis=1)[:, :edges].copy())
    return np.concatenate(found)


def balanced_partitions(graph: np.ndarray, vectors: np.ndarray, parts: int) -> np.ndarray:
    """A partition for each node: each in turn joins most of its neighbours, while there is room."""
    dice, n = np.random.default_rng(3), len(graph)
    room = int(np.ceil(1.1 * n / parts))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    pull = unit @ unit[dice.choice(n, parts, replace=False)].T
    back = np.bincount(graph.ravel(), minlength=n)
    for _ in range(ROUNDS):
        part, left = np.full(n, -1), np.full(parts, room)
        preferred = np.argsort(-pull, axis=1)
        for node in np.argsort(-(pull.max(1) - pull.mean(1)), kind="stable"):
            choice = preferred[node][left[preferred[node]] > 0][0]
            part[node], left[choice] = choice, left[choice] - 1
        near = np.zeros((n, parts))
        for k in range(graph.shape[1]):
            near[np.arange(n), part[graph[:, k]]] += 1
            np.add.at(near, (graph[:, k], part), 1 / np.maximum(1, back[graph[:, k]]))
        centres = np.stack([unit[part == p].mean(0) if (part == p).any() else unit[p] for p in range(parts)])
        pull = near / graph.shape[1] + unit @ centres.T
    return part


def learn_router(vectors: np.ndarray, parts: int) -> Router:
    """Softmax weights that tell in which partitions the neighbours of a vector lie."""
    dimensions = vectors.shape[1]
    if parts == 1:
        return Router(np.zeros((dimensions + 1, 1)))
    graph = neighbour_graph(vectors, min(EDGES, len(vectors) - 1))
    part = balanced_partitions(graph, vectors, parts)
    wanted = np.zeros((len(vectors), parts))
    wanted[np.arange(len(vectors)), part] = 1
    for k in range(graph.shape[1]):
        wanted[np.arange(len(vectors)), part[graph[:, k]]] += 1
    wanted /= wanted.sum(1, keepdims=True)
    router = Router(np.zeros((dimensions + 1, parts)))
    x = np.hstack([vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.ones((len(vectors), 1))])
    mean, square = np.zeros_like(router.weights), np.zeros_like(router.weights)
    for step in range(1, STEPS + 1):
        slope = x.T @ (router.chances(vectors) - wanted) / len(x)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        router.weights[:] -= 0.2 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return router


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding once for each id, without null, zero, non-finite or odd-sized vectors.

    An id with several vectors keeps the smallest one.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    good = (vectors.select("vec_id", "embedding").where("vec_id is not null and size(embedding) > 0").where(finite)
            .where(F.exists("embedding", lambda x: x != 0)))
    usual = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return (good.where(F.size("embedding") == (usual["n"] if usual else 0))
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def nearest(vectors: DataFrame, is_query: Column, k: int = NEAREST, fewest: int = FEWEST,
            per_partition: int = PER_PARTITION) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` nearest found for every query, ties to smaller ids.

    Vectors that ``usable`` leaves out take no part.  Every query gets ``k``
    rows, or all other vectors if there are fewer.  There are at least ``fewest``
    partitions (as far as the sample can tell so many apart); with one, every
    vector is compared.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    table = fresh_dir(spark, "vectors")
    usable(vectors).write.parquet(table)
    rows = spark.read.parquet(table)
    total = rows.count()
    share = min(1.0, MOST_SAMPLED / max(1, total))
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < int(share * (1 << 20))).orderBy("vec_id")
    learnt = _matrix(sample.select("embedding").toArrow()["embedding"]) if total else np.zeros((0, 1))
    parts = min(MOST, max(fewest, total // per_partition), max(1, len(learnt) // (2 * EDGES)))
    router = learn_router(learnt, parts)

    @F.arrow_udf("int")
    def file_under(column: pa.Array) -> pa.Array:
        return pa.array(router.chances(_matrix(column)).argmax(1), pa.int32())

    filed_at = fresh_dir(spark, "partitions")
    rows.select("vec_id", "embedding", file_under("embedding").alias("part")).write.parquet(filed_at)
    filed = spark.read.parquet(filed_at)
    held = np.zeros(parts, int)  # one number for each partition
    for row in filed.groupBy("part").count().collect():
        held[row["part"]] = row["count"]
    blocks = np.maximum(1, -(-held // BLOCK))

    @F.arrow_udf("array<int>")
    def search_in(column: pa.Array) -> pa.Array:
        chances = router.chances(_matrix(column))
        order = np.argsort(-chances, axis=1)
        before = np.cumsum(np.take_along_axis(chances, order, 1), 1) - np.take_along_axis(chances, order, 1)
        enough = np.cumsum(held[order], 1) - held[order] > k  # the query itself may be among them
        return pa.array([o[:np.count_nonzero((b < COVERED) | ~e)] for o, b, e in zip(order, before, enough)],
                        pa.list_(pa.int32()))

    per_part = F.element_at(F.array(*[F.lit(int(b)) for b in blocks]), F.col("part") + 1)
    queries = filed.where(is_query).select(F.col("vec_id").alias("query_id"), "embedding", search_in("embedding").alias("parts"))
    query_blocks = max(1, -(-queries.count() // BLOCK))
    groups = ["part", "block", "queries"]
    asked = (queries.select("query_id", "embedding", F.explode("parts").alias("part"))
             .withColumn("queries", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)))
             .withColumn("block", F.explode(F.sequence(F.lit(0), per_part - 1))))
    stored = (filed.withColumn("block", F.pmod(F.xxhash64("vec_id"), per_part).cast("int"))
              .withColumn("queries", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long")))))

    def rank(asked: pa.Table, stored: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if len(asked) and len(stored):
            ids = stored["vec_id"].to_numpy()
            order = np.argsort(ids)
            ids, known = ids[order], _matrix(stored["embedding"])[order]
            size = np.linalg.norm(known, axis=1).max()
            wanted = _matrix(asked["embedding"])
            for at in range(0, len(wanted), 256):
                rough = wanted[at:at + 256] @ known.T
                for query, vector, near in zip(asked["query_id"].to_numpy()[at:at + 256], wanted[at:], rough):
                    near[ids == query] = -np.inf
                    least = np.partition(near, -k)[-k] if len(near) > k else -np.inf
                    # A product of matrices rounds by position, so scores are summed anew, near ties included.
                    close = np.flatnonzero((near >= least - 1e-12 * size * np.linalg.norm(vector)) & (near > -np.inf))
                    score = (known[close] * vector).sum(1)
                    best = np.argsort(-score, kind="stable")[:k]
                    out.append((np.full(len(best), query), ids[close][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, int), np.empty(0, int), np.empty(0)]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    found = (asked.groupBy(*groups).cogroup(stored.groupBy(*groups))
             .applyInArrow(rank, "query_id bigint, vec_id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors to each whose id is divisible by 20."""
    return nearest(read_corpus_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
