"""Streaming jobs: equal to their batch forms, and safe to restart or replay."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from quillspark.plans import feed as FD
from quillspark.plans.clustering import saved_model
from quillspark.streaming import feed_jobs as FJ
from quillspark.streaming import state_jobs as SJ
from quillspark.tables import FEED_POSTS, read_table
from tests.compare import assert_same_rows, duck_rows, land

SQL_CASES = [
    (FJ.feed_stream_source, FJ.FEED_STREAM_SOURCE_SQL),
    (FJ.running_language_counts_stream, FJ.RUNNING_LANGUAGE_COUNTS_SQL),
    (FJ.stream_batch_preview, FJ.STREAM_BATCH_PREVIEW_SQL),
    (FJ.post_text_stream, FJ.POST_TEXT_STREAM_SQL),
    (SJ.windowed_language_counts_stream, SJ.WINDOWED_LANGUAGE_COUNTS_SQL),
    (SJ.kv_updates_stream_upsert, SJ.KV_UPDATES_STREAM_UPSERT_SQL),
    (FJ.bounded_collect, FJ.BOUNDED_COLLECT_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_stream_matches_reference(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_stream_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_dedupe_keeps_first_arrival(spark, sf_small):
    got = {r["id"]: r["batch_id"] for r in SJ.stream_dedupe_posts(spark, sf_small).collect()}
    _, want = duck_rows(SJ.STREAM_DEDUPE_FIRST_BATCH_SQL, sf_small)
    assert got == dict(want)


def _feed_rows(spark, data_dir):
    return sorted((r["batch_id"], r["id"]) for r in read_table(spark, data_dir, FEED_POSTS).collect())


def test_archive_sink_survives_restart(spark, sf_small, scratch):
    feed = read_table(spark, sf_small, FEED_POSTS)
    source = f"{scratch}/feed"
    cut = feed.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    land(feed.where(F.col("batch_id") <= cut), source)
    FJ.archive_stream_sink(spark, sf_small, source_path=source, out=f"{scratch}/out")
    land(feed.where(F.col("batch_id") > cut), source)
    result = FJ.archive_stream_sink(spark, sf_small, source_path=source, out=f"{scratch}/out")
    rows = result.collect()
    assert sorted((r["batch_id"], r["id"]) for r in rows) == _feed_rows(spark, sf_small)
    sample = json.loads(rows[0]["line"])
    assert sample["id"] == rows[0]["id"] and "batch_id" in sample


def test_collect_keeps_whole_batches_up_to_bound(spark, sf_small):
    n = 300
    got = FJ.collect_stream_to_archive(spark, sf_small, n=n).collect()
    decisions = FJ.bounded_collect(spark, sf_small, n).where("kept").collect()
    kept = {r["batch_id"] for r in decisions}
    assert {r["batch_id"] for r in got} == kept
    assert len(got) == sum(r["rows"] for r in decisions)


def test_publish_with_cap(spark, sf_small):
    got = FJ.publish_stream_to_topic(spark, sf_small, cap=1).collect()
    per_batch = {}
    for r in got:
        per_batch.setdefault(r["batch_id"], []).append(r)
        assert r["key"] is None and json.loads(r["value"])["id"] == r["id"]
    assert all(len(v) == 1 for v in per_batch.values())
    firsts = {r["batch_id"]: r["id"] for r in FD.per_batch_cap(spark, sf_small, 1).collect()}
    assert {b: v[0]["id"] for b, v in per_batch.items()} == firsts


def test_topic_sink_round_trip(spark, sf_small):
    got = FJ.topic_stream_sink(spark, sf_small).collect()
    assert sorted(r["id"] for r in got) == sorted(i for _, i in _feed_rows(spark, sf_small))
    assert all("\n" not in r["value"] and json.loads(r["value"])["id"] == r["id"] for r in got)


def test_keyed_batch_keys_match_table_form(spark, sf_small):
    streamed = {(r["key"], r["post_id"]) for r in FJ.keyed_stream_upsert_batch_keys(spark, sf_small).collect()}
    table = {(r["key"], r["post_id"]) for r in FD.keyed_stream_upsert_batch_keys(spark, sf_small).collect()}
    assert streamed == table


def test_scoring_stream_equals_batch(spark, sf_small):
    model = saved_model(spark, sf_small)
    batch = FJ.score_stream(read_table(spark, sf_small, FEED_POSTS), model)
    want = {}
    for r in batch.collect():
        want[(r["batch_id"], r["cluster"])] = want.get((r["batch_id"], r["cluster"]), 0) + 1
    got = {(r["batch_id"], r["cluster"]): r["posts"]
           for r in FJ.cluster_counts_per_batch_stream(spark, sf_small).collect()}
    assert got == want
    picked = FJ.score_stream_by_cluster(spark, sf_small, cluster=6).collect()
    assert len(picked) == sum(v for (b, c), v in want.items() if c == 6)


def test_micro_batch_apply_covers_every_row(spark, sf_small):
    got = {}
    for r in FJ.micro_batch_apply(spark, sf_small).collect():
        got[r["lang"]] = got.get(r["lang"], 0) + r["posts"]
    want = {r["lang"]: r["posts"] for r in FJ.running_language_counts_stream(spark, sf_small).collect()}
    assert got == want


def test_archive_row_count_stream_equals_batch_form(spark, sf_small):
    from quillspark.plans import archive as A
    assert_same_rows(A.archive_row_count(spark, sf_small, "stream"), A.ARCHIVE_ROW_COUNT_SQL, sf_small)


def test_collect_resumes_without_recounting(spark, sf_small, scratch):
    n = 300
    feed = read_table(spark, sf_small, FEED_POSTS)
    source = f"{scratch}/feed"
    cut = feed.agg(F.percentile_approx("batch_id", 0.1)).first()[0]
    land(feed.where(F.col("batch_id") <= cut), source)
    FJ.collect_stream_to_archive(spark, sf_small, n=n, source_path=source, out=f"{scratch}/out")
    land(feed.where(F.col("batch_id") > cut), source)
    resumed = FJ.collect_stream_to_archive(spark, sf_small, n=n, source_path=source, out=f"{scratch}/out")
    kept = {r["batch_id"]: r["rows"] for r in FJ.bounded_collect(spark, sf_small, n).where("kept").collect()}
    got = {}
    for r in resumed.collect():
        got[r["batch_id"]] = got.get(r["batch_id"], 0) + 1
    assert got == kept


def test_windowed_counts_resume_from_open_windows(spark, sf_small, scratch):
    from quillspark.sources.feed import read_feed_stream
    feed = read_table(spark, sf_small, FEED_POSTS)
    source = f"{scratch}/feed"
    cut = feed.agg(F.percentile_approx("batch_id", 0.4)).first()[0]
    land(feed.where(F.col("batch_id") <= cut), source)
    SJ.windowed_counts(read_feed_stream(spark, source), f"{scratch}/out", f"{scratch}/ckpt")
    land(feed.where(F.col("batch_id") > cut), source)
    SJ.windowed_counts(read_feed_stream(spark, source), f"{scratch}/out", f"{scratch}/ckpt")
    result = SJ.read_window_counts(spark, f"{scratch}/out")
    assert_same_rows(result.select("window_start", "lang", "posts"), SJ.WINDOWED_LANGUAGE_COUNTS_SQL, sf_small)
