"""Group near-duplicate documents by ProbMinHash signatures.

A text is a weighted set of five-word shingles.  Each shingle fires at the
times of a Poisson process whose rate is its weight, every firing goes to one
register, and a register keeps its earliest one.  Two texts share a register
with their probability Jaccard similarity.  Firings later than all registers
are never drawn.  Bands of registers propose pairs; a pair is a link if the
sets of shingles are at least 0.8 alike; links form groups.

Equal texts are one node from the start.  Being alike is not transitive, so every
two texts of a bucket must be compared or lie in one group.  A bucket's texts are
first compared with one partner, mostly their original, which joins most of them.
Those that stay apart meet all others of that partner in blocks: a matrix product
counts what any two share, and only the links that hold a group together leave a
block, so no pairs of a large group are ever listed.

0.8 on five-word runs is a strict limit: one changed word in twenty-five breaks a
fifth of a text's runs, which leaves two thirds alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm.components import connected_components
from quillspark.llm.documents import packed, read_documents, text_or_empty, unpacked
from quillspark.llm.text_arrays import mix, shingles, slices, word_hashes
from quillspark.session import ship_package, stored

WORDS = 5
ALIKE = 0.8
BANDS, ROWS = 26, 5
REGISTERS = BANDS * ROWS
# Two sets are 0.8 alike if they share this part of their sizes' sum.
SHARE = ALIKE / (1 + ALIKE)
SLACK = 1e-3  # for rounding; sizes are whole numbers
BLOCK_TEXTS, BLOCK_RUNS = 1024, 1 << 20  # texts and shingles in a block, about
COLUMNS = 4096  # shingles in one matrix product


def signature(elements: np.ndarray, weights: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """The element that fires first in each register (0 everywhere without elements)."""
    winner, earliest = np.zeros(registers, np.uint64), np.full(registers, np.inf)
    state, live, weight, time = elements.copy(), elements, weights, np.zeros(len(elements))
    while len(live):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)) / weight
        register = (mix(state ^ np.uint64(0xD6E8FEB86659FD93)) % np.uint64(registers)).astype(np.int64)
        order = np.argsort(-time, kind="stable")  # the earliest is written last
        sooner = order[time[order] < earliest[register[order]]]
        winner[register[sooner]], earliest[register[sooner]] = live[sooner], time[sooner]
        again = time < earliest.max()
        state, live, weight, time = state[again], live[again], weight[again], time[again]
    return winner


def signatures(texts: pa.Array) -> np.ndarray:
    """A row for each text: a hash for each band."""
    rows = []
    for part in slices(texts):
        words, first = word_hashes(part)
        for a, b in zip(first, first[1:]):
            found, count = np.unique(shingles(words[a:b], WORDS), return_counts=True)
            # Repeats count, but less and less, as a set comparison has the last word.
            rows.append(signature(found, 1 + np.log(count)))
    won = np.array(rows, np.uint64).reshape(-1, BANDS, ROWS)

    out = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), won.shape[:2]).copy()
    for k in range(ROWS):
        out = mix(out + won[:, :, k])
    return out.view(np.int64)


def text_key(text: Column) -> Column:
    """16 bytes that stand for a text."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def shingle_sets(texts: DataFrame) -> DataFrame:
    """key and the distinct shingle hashes of ``text``; under five words make one shingle."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = texts.select("key", F.filter(F.split(lowered, r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - WORDS, F.lit(0)))
    run = lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WORDS)])
    return words.select("key", F.array_distinct(F.transform(starts, run)).alias("shingles"))


def band_members(texts: DataFrame) -> DataFrame:
    """bucket and key for each band of each different text."""
    @F.arrow_udf("array<bigint>")
    def bands(texts: pa.Array) -> pa.Array:
        rows = signatures(texts)
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())

    rows = (texts.where(r"text rlike '[^\\x20\\x09-\\x0D]'").select("key", bands("text").alias("bands"))
            .groupBy("key").agg(F.first("bands").alias("bands")))
    return (stored(rows, "signatures")
            .select(F.explode("bands").alias("bucket"), "key"))


def shared_buckets(members: DataFrame) -> DataFrame:
    """The members of buckets that hold several texts."""
    return members.join(members.groupBy("bucket").count().where("count > 1").select("bucket"), "bucket")


def with_partners(members: DataFrame) -> DataFrame:
    """partner, key: each text beside the first one of its bucket, every pair once."""
    # An original shares more bands with its copies than they do with each other.
    held = members.groupBy("key").agg((-F.count("*")).alias("held"))
    members = stored(members.join(held, "key"), "ranked")
    first = members.groupBy("bucket").agg(F.min(F.struct("held", "key")).alias("first"))
    return (members.join(first.select("bucket", F.col("first.key").alias("partner")), "bucket")
            .where("key <> partner").select("partner", "key").distinct())


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """partner, key, n and base_n (sizes of their sets), shared and alike."""
    both = (pairs.join(sets.select("key", F.col("shingles").alias("own")), "key")
            .join(sets.select(F.col("key").alias("partner"), F.col("shingles").alias("base")), "partner"))
    shared = F.size(F.array_intersect("own", "base"))
    return (both.select("partner", "key", F.size("own").alias("n"), F.size("base").alias("base_n"), shared.alias("shared"))
            .withColumn("alike", F.col("shared") >= SHARE * (F.col("n") + F.col("base_n")) - SLACK))


def still_open(near: DataFrame) -> DataFrame:
    """partner, key, n, alike: texts unlike their partner, and those with the same partner that may be like them.

    With |P| shingles in the partner and s shared with it, let far(X) be
    SHARE |X| + |P| / 2 - s.  X and Y are alike only if they have far(X) + far(Y)
    differences from the partner in common, so neither may have fewer.
    """
    far = SHARE * F.col("n") + F.col("base_n") / 2 - F.col("shared")
    spare = F.col("n") + F.col("base_n") - 2 * F.col("shared") - far
    least = near.where("not alike").groupBy("partner").agg(F.min(far).alias("least"))
    rows = near.join(least, "partner").where(~F.col("alike") | (spare >= F.col("least") - SLACK))
    several = rows.groupBy("partner").count().where("count > 1").select("partner")
    return rows.join(several, "partner").select("partner", "key", "n", "alike")


def spanning_links(own: list[np.ndarray], others: list[np.ndarray], same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``own`` and of ``others`` the first of ``own`` that alike sets lead to, or -1.

    ``same[i]`` is the place of own set i among the others, or -1.
    """
    sizes = [np.array([len(x) for x in side]) for side in (own, others)]
    runs, owner = [np.concatenate(side) for side in (own, others)], [np.repeat(np.arange(len(n)), n) for n in sizes]
    values, code = np.unique(np.concatenate(runs), return_inverse=True)
    code = [code[:len(runs[0])], code[len(runs[0]):]]
    count, last = [np.bincount(c, minlength=len(values)) for c in code], np.zeros((2, len(values)), int)
    for side in (0, 1):
        last[side, code[side]] = owner[side]
    alone = (count[0] == 1) & (count[1] == 1) & (same[last[0]] == last[1])   # a text's own, on both sides
    wanted = (count[0] > 0) & (count[1] > 0) & ~alone
    place = np.cumsum(wanted) - 1
    shared = np.zeros((len(own), len(others)), np.float32)
    for at in range(0, int(wanted.sum()), COLUMNS):
        held = []
        for side in (0, 1):
            column = place[code[side]] - at
            here = wanted[code[side]] & (column >= 0) & (column < COLUMNS)
            held.append(np.zeros((len(sizes[side]), COLUMNS), np.float32))
            held[side][owner[side][here], column[here]] = 1
        shared += held[0] @ held[1].T
    link = shared >= SHARE * (sizes[0][:, None] + sizes[1]) - SLACK
    itself = np.flatnonzero(same >= 0)
    link[itself, same[itself]] = True
    none, label, before = len(own), np.arange(len(own)), None
    while before is None or (label != before).any():
        before = label
        reached = np.where(link, label[:, None], none).min(0)
        label = np.minimum(label, np.where(link, reached, none).min(1))
    return label, np.where(reached < none, reached, -1)


def links_in_blocks(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """a, b: links that join all alike texts of ``still_open`` with the same partner."""
    rows = stored(texts.join(sets, "key"), "open")

    def blocks(df: DataFrame, name: str) -> DataFrame:
        size = F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n") / BLOCK_RUNS)
        return df.groupBy("partner").agg(F.ceil(size).cast("int").alias(name))

    apart = rows.where("not alike")
    counts = blocks(apart, "rows").join(blocks(rows, "columns"), "partner")
    number = lambda count: F.pmod(F.xxhash64("key"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    group = ["partner", "row", "column"]

    def dealt(df: DataFrame, row, column):
        return (df.join(counts, "partner").withColumn("row", row).withColumn("column", column)
                .select(*[F.col(c).alias(c) for c in (*group, "key", "shingles")]).groupBy(*group))  # both sides have one origin

    def link(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[bytes, bytes]] = []
        if len(left) and len(right):
            keys = [t["key"].to_pylist() for t in (left, right)]
            sets = [[x.values.to_numpy() for x in t["shingles"]] for t in (left, right)]
            places = {key: i for i, key in enumerate(keys[1])}
            labels = spanning_links(*sets, np.array([places.get(key, -1) for key in keys[0]]))
            found = [(key, keys[0][label]) for side, label in zip(keys, labels) for key, label in zip(side, label.tolist())
                     if label >= 0 and key != keys[0][label]]
        return pa.table([pa.array(c, pa.binary()) for c in (zip(*found) if found else ([], []))], ["a", "b"])

    return (dealt(apart, number("rows"), every("columns")).cogroup(dealt(rows, every("rows"), number("columns")))
            .applyInArrow(link, "a binary, b binary"))


def linked_texts(docs: DataFrame) -> DataFrame:
    """node, root: the keys of texts linked to a different one, and the smallest key of their group."""
    ship_package(docs.sparkSession)
    texts = docs.select(text_or_empty().alias("text")).withColumn("key", text_key(F.col("text")))
    members = stored(shared_buckets(band_members(texts)), "members")
    wanted = members.select("key").distinct()
    sets = stored(shingle_sets(texts.join(wanted, "key").groupBy("key").agg(F.first("text").alias("text"))), "shingles")
    near = stored(compared(with_partners(members), sets), "compared")
    links = near.where("alike").select(F.col("partner").alias("a"), F.col("key").alias("b"))
    return connected_components(links.unionAll(links_in_blocks(still_open(near), sets))).where("node <> root")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, group_id (the smallest doc_id of its group) and group_size, for every row.

    Equal texts are in one group, those without words only with their equals; a
    null text is an empty one.  A document unlike all others is its own group.
    """
    roots = linked_texts(docs)
    rows = (docs.select("doc_id", text_key(text_or_empty()).alias("node")).join(roots, "node", "left")
            .select("doc_id", F.coalesce("root", "node").alias("root")))
    groups = rows.groupBy("root").agg(F.min("doc_id").alias("group_id"), F.count("*").alias("group_size"))
    return rows.join(groups, "root").select("doc_id", "group_id", "group_size")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates."""
    others = linked_texts(docs).select(F.col("node").alias("key"))
    texts = (docs.select(packed(docs), text_key(text_or_empty()).alias("key"))
             .groupBy("key").agg(F.min_by("doc", F.struct("doc.doc_id")).alias("doc")))
    return unpacked(texts.join(others, "key", "left_anti"), docs)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return duplicate_groups(read_documents(spark, data_dir))
