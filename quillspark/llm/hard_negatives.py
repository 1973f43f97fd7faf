"""Mine hard negatives: rows of another label that score close to an anchor's positives.

An anchor's positives are its best-scoring rows of the same label.  Its hard
negatives score somewhat below a positive: high enough to teach, low enough not
to be unlabelled positives.  Only rows inside that window matter, so most are
never scored.  The anchors of a block are joined into a minimum spanning tree.
A row's score with an anchor differs from that with its parent by at most the
length of the edge times the row's norm, so scores pass down the tree as bounds,
and only rows whose bounds overlap a window are scored again.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillspark.llm.vectors import matrix, products, scaled_vectors
from quillspark.session import ship_package, stored

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
LEAST, MOST = 30, 90          # a negative's score in percent of its positive's
ANCHORS, ROWS = 1024, 16_384  # that one task compares at once
SLICE = 2048                  # rows whose bounds are held at once


class Tree(NamedTuple):
    """Nodes in an order that puts parents first, the parent of each and the edge's length."""

    order: np.ndarray
    parent: np.ndarray
    length: np.ndarray


def spanning_tree(vectors: np.ndarray) -> Tree:
    """The minimum spanning tree of the rows by Euclidean distance, grown from the first one."""
    n, points = len(vectors), vectors.astype(float)
    square = (points ** 2).sum(1)
    order, parent, nearest = np.zeros(n, int), np.full(n, -1), np.full(n, np.inf)
    outside, node = np.ones(n, bool), 0
    for i in range(n):
        order[i], outside[node] = node, False
        away = np.maximum(square + square[node] - 2 * (points @ points[node]), 0)
        closer = outside & (away < nearest)
        parent[closer], nearest[closer] = node, away[closer]
        node = int(np.where(outside, nearest, np.inf).argmin())
    nearest[0] = 0
    # Rounding in the squares must not make an edge shorter than it is.
    return Tree(order, parent, np.sqrt(nearest + 1e-12 * square.max(initial=0)) * (1 + 1e-9))


def best(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties by smaller id."""
    if len(score) > k:
        close = np.flatnonzero(score >= np.partition(score, -k)[-k])
    else:
        close = np.arange(len(score))
    return close[np.lexsort((ids[close], -score[close]))[:k]]


def window(positive: int, least: int, most: int) -> tuple[int, int]:
    """The lowest and highest score that a negative of this positive may have."""
    return -(-least * positive // 100), most * positive // 100


class Mined(NamedTuple):
    scores: np.ndarray
    ids: np.ndarray


def mine(anchors: np.ndarray, labels: np.ndarray, positives: list[list[int]], rows: np.ndarray, row_labels: np.ndarray,
         ids: np.ndarray, k: int, least: int, most: int) -> tuple[list[list[Mined]], int]:
    """The first ``k`` negatives for every anchor and positive score, and how many products that took."""
    tree, scored = spanning_tree(anchors), 0
    none = Mined(np.empty(0, np.int64), np.empty(0, np.int64))
    found = [[none] * len(own) for own in positives]
    windows = [[window(p, least, most) for p in own] for own in positives]
    for at in range(0, len(rows), SLICE):
        part, part_ids, part_labels = rows[at:at + SLICE], ids[at:at + SLICE], row_labels[at:at + SLICE]
        norm = np.linalg.norm(part.astype(float), axis=1) * (1 + 1e-9)
        low = np.empty((len(anchors), len(part)))
        high = np.empty_like(low)
        for a in tree.order:
            if tree.parent[a] < 0:
                wanted = np.ones(len(part), bool)
            else:
                slack = np.ceil(tree.length[a] * norm) + 1
                low[a], high[a] = low[tree.parent[a]] - slack, high[tree.parent[a]] + slack
                wanted = np.zeros(len(part), bool)
                for (lowest, highest), kept in zip(windows[a], found[a]):
                    # A row below the last of k found ones cannot be among the first k.
                    floor = max(lowest, kept.scores[-1]) if len(kept.ids) == k else lowest
                    wanted |= (high[a] >= floor) & (low[a] <= highest)
                wanted &= part_labels != labels[a]
            again = np.flatnonzero(wanted)
            score = products(anchors[a:a + 1], part[again])[0]
            low[a, again] = high[a, again] = score
            scored += len(again)
            other = part_labels[again] != labels[a]
            for p, (lowest, highest) in enumerate(windows[a]):
                fits = np.flatnonzero(other & (score >= lowest) & (score <= highest))
                if len(fits):
                    both = Mined(np.concatenate([found[a][p].scores, score[fits]]),
                                 np.concatenate([found[a][p].ids, part_ids[again[fits]]]))
                    first = best(*both, k)
                    found[a][p] = Mined(both.scores[first], both.ids[first])
    return found, scored


def _rows_of(columns: list[list], schema: pa.Schema) -> pa.Table:
    return pa.table([pa.array(np.concatenate(c) if c else [], f.type) for c, f in zip(columns, schema)], schema=schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = SCALE, positives: int = POSITIVES,
                   negatives: int = NEGATIVES, least: int = LEAST, most: int = MOST) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, embedding and label; components are scaled and
    rounded down, so scores are exact.  Each anchor is paired with its first
    ``positives`` other rows of its label, and each pair with the first
    ``negatives`` rows of other labels that score ``least`` to ``most`` percent
    of the positive.  Higher scores come first, then smaller ids.  Rows without
    a label or a whole vector (see ``scaled_vectors``) take no part.  A pair
    without a row in its window has no result; nor has one of negative score.
    """
    ship_package(vectors.sparkSession)
    rows = stored(scaled_vectors(vectors, scale).where("vec_id is not null and label is not null")
                  .withColumn("label", F.xxhash64("label")), "whole-vectors")
    anchors = rows.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    anchor_blocks, row_blocks = [max(1, -(-t.count() // size)) for t, size in ((anchors, ANCHORS), (rows, ROWS))]
    block = lambda column, blocks: F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")
    each = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    pair = ["anchors", "rows"]
    candidates = rows.select("vec_id", "label", "vector", each(anchor_blocks).alias("anchors"),
                             block("vec_id", row_blocks).alias("rows")).groupBy(*pair)

    def asked(df: DataFrame):
        return df.select("*", block("anchor_id", anchor_blocks).alias("anchors"), each(row_blocks).alias("rows")).groupBy(*pair)

    near = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64())])

    def nearest_of_label(asked: pa.Table, stored: pa.Table) -> pa.Table:
        out: list[list] = [[], [], []]
        if len(asked) and len(stored):
            ids, labels, known = stored["vec_id"].to_numpy(), stored["label"].to_numpy(), matrix(stored["vector"])
            anchor_ids, anchor_labels, wanted = asked["anchor_id"].to_numpy(), asked["label"].to_numpy(), matrix(asked["vector"])
            for label in np.unique(anchor_labels):
                own, same = np.flatnonzero(anchor_labels == label), np.flatnonzero(labels == label)
                for at in range(0, len(own), 128):
                    some = own[at:at + 128]
                    for anchor, score in zip(anchor_ids[some], products(wanted[some], known[same])):
                        other = np.flatnonzero(ids[same] != anchor)
                        first = other[best(score[other], ids[same[other]], positives)]
                        for column, value in zip(out, (np.full(len(first), anchor), ids[same[first]], score[first])):
                            column.append(value)
        return _rows_of(out, near)

    by_score = lambda keys, name: Window.partitionBy(*keys).orderBy(F.desc(f"{name}_score"), f"{name}_id")
    chosen = (asked(anchors).cogroup(candidates)
              .applyInArrow(nearest_of_label, "anchor_id bigint, positive_id bigint, positive_score bigint")
              .withColumn("nth", F.row_number().over(by_score(["anchor_id"], "positive"))).where(F.col("nth") <= positives)
              .groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("nth", "positive_id", "positive_score"))).alias("positives")))
    known = stored(anchors.join(chosen, "anchor_id"), "positives")

    hard = pa.schema([("anchor_id", pa.int64()), ("nth", pa.int64()), ("negative_id", pa.int64()), ("negative_score", pa.int64())])

    def within_windows(asked: pa.Table, stored: pa.Table) -> pa.Table:
        out: list[list] = [[], [], [], []]
        if len(asked) and len(stored):
            scores = [[p["positive_score"] for p in own] for own in asked["positives"].to_pylist()]
            found, _ = mine(matrix(asked["vector"]), asked["label"].to_numpy(), scores, matrix(stored["vector"]),
                            stored["label"].to_numpy(), stored["vec_id"].to_numpy(), negatives, least, most)
            for anchor, own in zip(asked["anchor_id"].to_numpy(), found):
                for nth, rows in enumerate(own, 1):
                    for column, value in zip(out, (np.full(len(rows.ids), anchor), np.full(len(rows.ids), nth), rows.ids, rows.scores)):
                        column.append(value)
        return _rows_of(out, hard)

    found = (asked(known).cogroup(candidates)
             .applyInArrow(within_windows, "anchor_id bigint, nth bigint, negative_id bigint, negative_score bigint")
             .withColumn("rank", F.row_number().over(by_score(["anchor_id", "nth"], "negative"))).where(F.col("rank") <= negatives))
    return (found.join(known.select("anchor_id", "positives"), "anchor_id")
            .withColumn("positive", F.get("positives", (F.col("nth") - 1).cast("int")))
            .select("anchor_id", "positive.positive_id", "rank", "negative_id", "positive.positive_score", "negative_score"))
