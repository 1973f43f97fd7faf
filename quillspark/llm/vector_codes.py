"""Compress vectors to short codes: one codebook entry for each part of a vector.

Codebooks are learnt by k-means in whole numbers, so a run can be repeated
exactly.  The nearest entry is looked up in a geometric near-neighbour access
tree: every node has a few split points and, for each of them, the range of its
distances to every subtree.  A distance from the query to a split point then
rules out whole subtrees.  Ranges and distances are rounded so that no subtree
with an equally near entry is lost; ties are settled in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm.documents import read_corpus_table
from quillspark.llm.vectors import matrix, scaled_vectors
from quillspark.session import ship_package, stored

SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6
SPLITS = 4
SLACK = 1e-9          # far above the rounding of a square root in double precision
LARGEST = 1 << 28     # components below this keep squared distances within 64 bits


class Node(NamedTuple):
    """``nearest[i, j]`` and ``farthest[i, j]`` bound the distances from split i to subtree j, its split included."""

    splits: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    below: list[Node | None]


def squares(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return ((points - point) ** 2).sum(-1)


def grow(entries: np.ndarray, members: np.ndarray) -> Node | None:
    """The tree over some rows of ``entries``: split points lie far apart, others go to the nearest."""
    if not len(members):
        return None
    splits, away = [0], [squares(entries[members], entries[members[0]])]
    while len(splits) < min(SPLITS, len(members)):
        spread = np.min(away, 0)
        spread[splits] = -1
        splits.append(int(spread.argmax()))
        away.append(squares(entries[members], entries[members[splits[-1]]]))
    distance, home = np.sqrt(np.array(away, float)), np.argmin(away, 0)
    home[splits] = np.arange(len(splits))
    groups = [home == i for i in range(len(splits))]
    below = [grow(entries, np.setdiff1d(members[own], members[splits])) for own in groups]
    return Node(members[splits], np.stack([distance[:, own].min(1) for own in groups], 1),
                np.stack([distance[:, own].max(1) for own in groups], 1), below)


def _search(node: Node, entries: np.ndarray, wanted: np.ndarray, rows: np.ndarray, square: np.ndarray, code: np.ndarray) -> None:
    open_ = np.ones((len(rows), len(node.splits)), bool)
    for i, split in enumerate(node.splits):
        asked = np.flatnonzero(open_[:, i])
        at = rows[asked]
        found = squares(wanted[at], entries[split])
        better = (found < square[at]) | (found == square[at]) & (split < code[at])
        square[at[better]], code[at[better]] = found[better], split
        away, reach = np.sqrt(found.astype(float)), np.sqrt(square[at].astype(float))
        slack = SLACK * (away + reach + node.farthest[i].max())
        open_[asked] &= (((away - reach - slack)[:, None] <= node.farthest[i])
                         & ((away + reach + slack)[:, None] >= node.nearest[i]))
    for i, child in enumerate(node.below):
        if child and open_[:, i].any():
            _search(child, entries, wanted, rows[open_[:, i]], square, code)


def nearest_entries(entries: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``wanted`` its nearest entry (the first of equally near ones) and the squared distance."""
    square, code = np.full(len(wanted), np.iinfo(np.int64).max), np.full(len(wanted), len(entries))
    _search(grow(entries, np.arange(len(entries))), entries, wanted, np.arange(len(wanted)), square, code)
    return code, square


def encode(books: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes and squared distances (a column for each part), and the parts themselves."""
    if np.abs(vectors).max(initial=0) >= LARGEST:
        raise ValueError(f"scaled components must be below {LARGEST}")
    parts = vectors.reshape(len(vectors), len(books), -1)
    found = [nearest_entries(book, parts[:, p]) for p, book in enumerate(books)]
    return np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1), parts


def train_codebooks(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) for the whole-number vectors of ``rows``.

    They start as the vectors of the smallest ids.  Each round every partition
    adds up the parts nearest to each entry, and an entry moves to their mean,
    rounded down; one that no part is nearest to stays.
    """
    first = rows.orderBy("vec_id", "vector").limit(entries).select("vector").collect()
    start = np.array([r["vector"] for r in first], np.int64)
    if not len(start):
        return np.zeros((parts, 0, 0), np.int64)
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components cannot be cut into {parts} equal parts")
    books = start.reshape(len(start), parts, -1).swapaxes(0, 1).copy()
    for _ in range(rounds):
        def add_up(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)  # a count follows the components
            for batch in batches:
                codes, _, own = encode(books, matrix(batch["vector"]))
                for p in range(parts):
                    np.add.at(sums[p, :, :-1], codes[:, p], own[:, p])
                    sums[p, :, -1] += np.bincount(codes[:, p], minlength=books.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "total"])

        totals = np.zeros(books.size + books.shape[0] * books.shape[1], np.int64)  # as many rows arrive
        for row in rows.select("vector").mapInArrow(add_up, "place bigint, total bigint").groupBy("place").agg(F.sum("total")).collect():
            totals[row[0]] = row[1]
        sums = totals.reshape(*books.shape[:2], -1)
        used = sums[:, :, -1] > 0
        books[used] = sums[used][:, :-1] // sums[used][:, -1:]
    return books


def compress(vectors: DataFrame, scale: int = SCALE, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """vec_id, code, error, label_error and codebooks_sha256 of every whole vector.

    code has two hex digits for each part; error is the squared distance of the
    vector to what its code stands for, label_error its sum over equal labels
    (null is one of them).  With fewer vectors than ``entries`` the codebooks are
    as short.  See ``scaled_vectors`` for rows that are left out.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = stored(scaled_vectors(vectors, scale), "whole-vectors")
    books = train_codebooks(rows, parts, entries, rounds)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    @F.arrow_udf("struct<code: string, error: bigint>")
    def code_of(column: pa.Array) -> pa.Array:
        codes, square, _ = encode(books, matrix(column))
        return pa.StructArray.from_arrays([pa.array([bytes(c).hex() for c in codes.astype(np.uint8)], pa.string()),
                                           pa.array(square.sum(1), pa.int64())], ["code", "error"])

    coded = stored(rows.select("vec_id", "label", code_of("vector").alias("c")).select("vec_id", "label", "c.*"), "codes")
    per_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return (coded.join(per_label, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of eight parts for every vector of ``embeddings``."""
    return compress(read_corpus_table(spark, data_dir, "embeddings"))
