"""Hashtags, threads, influence, erasure, and models kept current.  Small rows are made up for the tests."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillspark.operators.model import CentreModel
from quillspark.plans import clustering, erasure, hashtags, threads
from quillspark.plans.influence import influence
from quillspark.sources.feed import FEED_SCHEMA, read_feed_stream
from quillspark.streaming.centre_jobs import fold_stream
from tests.brute import vector
from tests.compare import assert_same_rows, land

SQL_CASES = [
    (hashtags.hashtag_pairs, hashtags.HASHTAG_PAIRS_SQL),
    (hashtags.trending_hashtags, hashtags.TRENDING_HASHTAGS_SQL),
    (threads.reply_threads, threads.REPLY_THREADS_SQL),
    (erasure.erase_author_posts, erasure.ERASE_AUTHOR_POSTS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_reference(spark, sf_small, odd_dir, job, sql):
    for folder in (sf_small, odd_dir):
        assert_same_rows(job(spark, folder), sql, folder)


def test_long_reply_chain(spark):
    chain = spark.range(1, 100).select("id", (F.col("id") - 1).alias("up"))
    got = {tuple(r) for r in threads.thread_roots(chain).collect()}
    assert got == {(i, 0, i) for i in range(1, 100)}


def test_influence_solves_its_equations(spark):
    # 1 and 2 endorse each other, 2 also 4, 3 endorses both and itself, 4 nobody, 5 endorses 4 and the silent 6.
    pairs = [(1, 2), (2, 1), (2, 4), (3, 1), (3, 2), (3, 3), (4, None), (5, 4), (5, 6)]
    got = {r["user_id"]: r for r in influence(spark.createDataFrame(pairs, "user_id long, retweeted long")).collect()}
    out = {a: [b for x, b in pairs if x == a and b not in (None, a)] for a in range(1, 7)}
    system = np.eye(6)
    for a in range(1, 7):
        for b in range(1, 7):
            share = (b in out[a]) / len(out[a]) if out[a] else 1 / 6
            system[b - 1, a - 1] -= 0.85 * share
    want = np.linalg.solve(system, np.full(6, 0.15))
    assert np.allclose([got[a]["influence"] for a in range(1, 7)], want, rtol=1e-6)
    assert [got[a]["endorsers"] for a in range(1, 7)] == [2, 2, 0, 2, 0, 1]


def test_erasure_keeps_the_rest_and_finds_nothing_twice(spark, scratch):
    post = lambda author, of=None: json.dumps({"id": 1, "user": {"id": author}, "retweetedStatus": {"user": {"id": of}}})
    texts = [post(7), post(8, 7), post(8), "not json 7", " " + post(9) + "\n", post("7")]
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "file_name string, line_no long, value string")
    rows = spark.createDataFrame([("a", post(7)), ("b", None), ("c", post(8))], "id string, tweet_text string")
    gone = erasure.erase_author(lines, rows, 7, f"{scratch}/one").collect()
    assert {(r["store"], r["place"]) for r in gone} == {("archive", "f:0"), ("archive", "f:1"), ("keyed", "a")}
    lines, rows = (spark.read.parquet(f"{scratch}/one/{store}") for store in ("archive", "keyed"))
    assert sorted(r["value"] for r in lines.collect()) == sorted(texts[2:])
    assert sorted(r["id"] for r in rows.collect()) == ["b", "c"]
    assert erasure.erase_author(lines, rows, 7, f"{scratch}/two").count() == 0


def test_refreshed_model_is_kept_only_if_better(spark, sf_small):
    rows = {r["model"]: r for r in clustering.refresh_cluster_model(spark, sf_small).collect()}
    best = min(rows, key=lambda name: rows[name]["cost"])
    assert set(rows) == {"saved", "new"} and [m for m in rows if rows[m]["chosen"]] == [best]


def test_folding_days_over_a_restart_equals_one_pass(spark, scratch):
    texts = {1: ["abab", "xyz"], 2: ["ab", "a", ""], 4: ["xyxy", "yz", None]}
    rows = [dict.fromkeys(FEED_SCHEMA.names) | {"id": 10 * day + i, "text": text, "batch_id": 10 * day + i}
            for day, some in texts.items() for i, text in enumerate(some)]
    feed = spark.createDataFrame(rows, FEED_SCHEMA).withColumn(
        "arrived_at", F.make_timestamp(F.lit(2026), F.lit(11), F.floor(F.col("id") / 10), F.lit(5), F.lit(0), F.lit(0)))
    start = [vector("ab"), vector("xy")]
    for part in ("id <= 20", "id > 20"):     # the second day is split between two runs
        land(feed.where(part), f"{scratch}/feed")
        got = fold_stream(read_feed_stream(spark, f"{scratch}/feed"), CentreModel([c.tolist() for c in start]), 0.5, f"{scratch}/work")
    centres, weights = np.array(start, float), np.ones(2)
    for some in texts.values():
        vectors = np.array([vector(t) for t in some if t is not None], float)
        nearest = ((vectors[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        for j in range(2):
            own, kept = vectors[nearest == j], weights[j] * 0.5
            centres[j] = (kept * centres[j] + own.sum(axis=0)) / (kept + len(own))
            weights[j] = kept + len(own)
    assert np.allclose([r["center"] for r in got], centres) and np.allclose([r["weight"] for r in got], weights)
