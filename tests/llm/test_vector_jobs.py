"""Hard negatives and vector codes against plain versions of the same rules."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillspark.llm import hard_negatives, vector_codes
from quillspark.llm.documents import read_corpus_table

SCHEMA = "vec_id bigint, embedding array<float>, label int, block int"


def made_up(spark, rows: int = 600, width: int = 16, seed: int = 1):
    """Clustered vectors made up for the test, with ties, copies, zeros, gaps and a clashing column."""
    dice = np.random.default_rng(seed)
    centres = dice.normal(size=(6, width))
    vectors = np.round(centres[dice.integers(0, 6, rows)] + 0.2 * dice.normal(size=(rows, width)), 2)
    vectors[40:80], vectors[90] = vectors[40], 0
    data = [(i, v.tolist(), int(dice.integers(0, 4)), 0) for i, v in enumerate(vectors)]
    odd = [(rows, None, 1, 0), (rows + 1, [], 1, 0), (rows + 2, [float("nan")] * width, 1, 0), (rows + 3, [None] * width, 2, 0),
           (rows + 4, [1.0] * (width + 1), 2, 0), (rows + 5, vectors[3].tolist(), None, 0), (rows + 6, [float("inf")] * width, 1, 0)]
    return spark.createDataFrame(data + odd, SCHEMA).repartition(5)


def whole(df, scale):
    rows = {}
    for r in df.collect():
        v = r["embedding"]
        if v and len(v) == 16 and all(x is not None and np.isfinite(x) for x in v):
            rows[r["vec_id"]] = (np.floor(np.array(v, float) * scale).astype(int), r["label"])
    return rows


def plain_negatives(rows, every):
    rows = {i: r for i, r in rows.items() if r[1] is not None}
    out = set()
    for a in (i for i in rows if i % every == 0):
        score = {i: int(v @ rows[a][0]) for i, (v, _) in rows.items()}
        first = sorted(rows, key=lambda i: (-score[i], i))
        for p in [i for i in first if i != a and rows[i][1] == rows[a][1]][:5]:
            hard = [i for i in first if rows[i][1] != rows[a][1] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out |= {(a, p, n, i, score[p], score[i]) for n, i in enumerate(hard[:10], 1)}
    return out


@pytest.mark.parametrize("blocks", [(1024, 16_384, 2048), (7, 100, 33)])
def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch, blocks):
    for name, value in zip(("ANCHORS", "ROWS", "SLICE"), blocks):
        monkeypatch.setattr(hard_negatives, name, value)
    df = made_up(spark)
    got = hard_negatives.hard_negatives(df, F.col("vec_id") % 20 == 0).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_negatives(whole(df, 256), 20)


def test_bounds_spare_most_products_on_clustered_rows():
    dice = np.random.default_rng(2)
    centres = 200 * dice.normal(size=(20, 32))
    rows = (centres[np.arange(4000) % 20] + 4 * dice.normal(size=(4000, 32))).astype(int)
    labels, positives = np.arange(4000) % 20, [[int(r @ r)] for r in rows[:200]]
    _, scored = hard_negatives.mine(rows[:200], labels[:200], positives, rows, labels, np.arange(4000), 10, 30, 90)
    assert scored < 0.5 * 200 * 4000


def plain_codes(rows, parts=8, entries=16, rounds=6):
    ids = sorted(rows)
    own = np.array([rows[i][0] for i in ids]).reshape(len(ids), parts, -1)
    books = own[:entries].copy()
    for step in range(rounds + 1):
        square = ((own[:, None] - books[None]) ** 2).sum(-1)
        code = square.argmin(1)
        for p in range(parts if step < rounds else 0):
            for e in range(entries):
                if (code[:, p] == e).any():
                    near = own[code[:, p] == e, p]
                    books[e, p] = near.sum(0) // len(near)
    digest = hashlib.sha256(",".join(str(x) for p in range(parts) for x in books[:, p].ravel()).encode()).hexdigest()
    error = {i: int(s) for i, s in zip(ids, square.min(1).sum(1))}
    label = {l: sum(error[i] for i in ids if rows[i][1] == l) for l in {r[1] for r in rows.values()}}
    return {(i, "".join(f"{c:02x}" for c in code[n]), error[i], label[rows[i][1]], digest) for n, i in enumerate(ids)}


def test_codes_equal_plain_k_means(spark):
    df = made_up(spark)
    got = vector_codes.compress(df).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_codes(whole(df, 4096))


def test_tree_finds_the_first_of_equally_near_entries():
    dice = np.random.default_rng(4)
    for size in (1, 2, 5, 16, 200):
        entries, wanted = dice.integers(-3, 4, (size, 3)), dice.integers(-4, 5, (500, 3))
        square = ((wanted[:, None] - entries[None]) ** 2).sum(-1)
        code, found = vector_codes.nearest_entries(entries, wanted)
        assert (code == square.argmin(1)).all() and (found == square.min(1)).all()


def test_few_and_no_vectors(spark):
    df = made_up(spark)
    assert vector_codes.compress(df.where("vec_id < 3")).select("error").distinct().collect() == [(0,)]
    for empty in (df.where("vec_id < 0"), df.where("vec_id >= 600 and vec_id < 604")):
        assert vector_codes.compress(empty).count() == 0
        assert hard_negatives.hard_negatives(empty, F.lit(True)).count() == 0


def test_odd_table(spark, odd_dir):
    vectors = read_corpus_table(spark, odd_dir, "embeddings")
    assert vector_codes.compress(vectors).count() == vectors.where("embedding is not null").count()
