"""Jobs without exact reference SQL: bounds, round trips and brute force."""

from __future__ import annotations

import json

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from quillspark.plans import archive as A
from quillspark.plans import clustering as C
from quillspark.plans import feed as FD
from quillspark.plans import topics as TP
from quillspark.tables import FEED_POSTS, read_table
from tests import brute


def _utf16_terms(text: str) -> list[str]:
    units = text.encode("utf-16-le")
    units = [units[i:i + 2] for i in range(0, len(units), 2)]
    if len(units) == 1:
        return [text]
    out = []
    for i in range(len(units) - 1):
        pair = units[i] + units[i + 1]
        try:
            out.append(pair.decode("utf-16-le"))
        except UnicodeDecodeError:
            def one(u):
                try:
                    return u.decode("utf-16-le")
                except UnicodeDecodeError:
                    return "?"
            out.append(one(units[i]) + one(units[i + 1]))
    return out


def test_utf16_bigrams_match_python_model(spark):
    # Made-up texts with characters above U+FFFF in every position.
    texts = ["a😀b", "😀", "😀😀", "x😀", "😀y", "ab", "a", "", "🙏🏽 ok 🔥"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    from quillspark.functions.text import utf16_bigrams
    got = {r["id"]: r["u"] for r in df.select("id", utf16_bigrams(F.col("text")).alias("u")).collect()}
    assert got == {i: _utf16_terms(t) if t else [] for i, t in enumerate(texts)}


def test_approximate_distinct_authors(spark, sf_small):
    got = {r["lang"]: r["authors"] for r in A.approx_distinct_authors_per_language(spark, sf_small).collect()}
    exact = {}
    rows = duckdb.sql(f"SELECT value FROM read_parquet('{sf_small}/archive_lines.parquet')").fetchall()
    for (v,) in rows:
        doc = brute.strict_object(v)
        if doc is None or not isinstance(doc.get("user"), dict):
            continue
        uid = doc["user"].get("id")
        if isinstance(uid, int) and not isinstance(uid, bool):
            lang = doc["user"].get("lang")
            exact.setdefault(lang if isinstance(lang, str) else None, set()).add(uid)
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - len(v)) <= 0.05 * len(v)


def test_length_quantiles_within_rank_error(spark, sf_small):
    got = {r["lang"]: r for r in FD.approx_text_length_quantiles(spark, sf_small).collect()}
    lengths = {}
    for r in read_table(spark, sf_small, FEED_POSTS).where("text is not null").collect():
        lengths.setdefault(r["lang"], []).append(len(r["text"]))
    for lang, ls in lengths.items():
        ls = np.array(ls)
        assert got[lang]["rows"] == len(ls)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[lang][col]
            assert v in ls
            assert (ls <= v).sum() >= (q - 0.01) * len(ls)
            assert (ls >= v).sum() >= (1 - q - 0.01) * len(ls)


def test_compact_json_round_trip(spark, sf_small):
    rows = FD.posts_to_compact_json(spark, sf_small).collect()
    feed = read_table(spark, sf_small, FEED_POSTS).collect()
    assert len(rows) == len(feed)
    for r in rows[:300]:
        doc = json.loads(r["json"])
        assert doc["id"] == r["id"] and "\n" not in r["json"]
        assert all(v is not None for v in doc.values())


def test_envelopes(spark, sf_small):
    for r in TP.topic_envelopes_to_json(spark, sf_small).collect():
        doc = json.loads(r["envelope"])
        assert set(doc) == {"topic", "partition", "offset", "timestamp", "timestampType", "key", "value"}
        assert (doc["topic"], doc["partition"], doc["offset"]) == (r["topic"], r["partition"], r["offset"])


def test_json_reformat(spark, sf_small, odd_dir):
    for d in (sf_small, odd_dir):
        status = {(r["topic"], r["partition"], r["offset"]): r["status"]
                  for r in TP.validate_topic_payloads(spark, d).collect()}
        raw = {(r["topic"], r["partition"], r["offset"]): r["value"]
               for r in read_table(spark, d, "topic_records").collect()}
        for r in TP.json_reformat(spark, d).collect():
            k = (r["topic"], r["partition"], r["offset"])
            if status[k] == "ok":
                assert r["valid"] and json.loads(r["pretty"]) == json.loads(bytes(raw[k]).decode())
                assert list(json.loads(r["pretty"])) == list(json.loads(bytes(raw[k]).decode()))
            if status[k] in ("tombstone", "bad_utf8"):
                assert not r["valid"] and r["pretty"] is None


def test_json_reformat_fail_fast(spark, odd_dir):
    with pytest.raises(TP.InvalidPayloadError):
        TP.json_reformat(spark, odd_dir, fail_fast=True)


def test_schema_report_and_view(spark, sf_small):
    paths = {r["path"]: r["type"] for r in A.archive_schema_report(spark, sf_small).collect()}
    assert paths["text"] == "STRING" and paths["user.lang"] == "STRING" and paths["id"] == "BIGINT"
    out = A.cached_view_sql(spark, sf_small, "SELECT count(*) AS n FROM posts WHERE user.lang = 'en'")
    assert out.first()["n"] > 0


def _brute(sf_small):
    rows = duckdb.sql(f"SELECT file_name, line_no, batch_id, value FROM read_parquet('{sf_small}/archive_lines.parquet')").fetchall()
    centres = np.array([c for _, c in duckdb.sql(
        f"SELECT cluster, center FROM read_parquet('{sf_small}/model_centres.parquet') "
        "WHERE model_id = 'bigram-k10-a' ORDER BY cluster").fetchall()])
    posts = []
    for f, n, b, v in rows:
        doc = brute.strict_object(v)
        if doc is not None and isinstance(doc.get("text"), str):
            lang = doc.get("user", {}).get("lang") if isinstance(doc.get("user"), dict) else None
            posts.append(dict(key=(b, f, n), id=doc.get("id"), text=doc["text"],
                              lang=lang if isinstance(lang, str) else None))
    for p in posts:
        p["cluster"], p["distance"] = brute.nearest(brute.vector(p["text"]), centres)
    return centres, posts


def test_cluster_reports(spark, sf_small):
    centres, posts = _brute(sf_small)
    mix = {(r["cluster"], r["lang"]): r["posts"] for r in C.cluster_language_mix(spark, sf_small).collect()}
    want = {}
    for p in posts:
        want[(p["cluster"], p["lang"])] = want.get((p["cluster"], p["lang"]), 0) + 1
    assert mix == want
    firsts = {}
    for p in sorted(posts, key=lambda p: p["key"]):
        if isinstance(p["id"], int):
            firsts.setdefault(p["id"], p)
    distinct = list(firsts.values())
    out = C.cluster_outliers(spark, sf_small, n=5).collect()
    for j in range(len(centres)):
        members = sorted((p for p in distinct if p["cluster"] == j), key=lambda p: (-p["distance"], p["id"]))[:5]
        got = sorted((r for r in out if r["cluster"] == j), key=lambda r: r["rank"])
        assert [r["id"] for r in got] == [p["id"] for p in members]
    ex = C.cluster_example_texts(spark, sf_small, n=3).collect()
    for j in range(len(centres)):
        members = sorted((p for p in distinct if p["cluster"] == j), key=lambda p: p["id"])[:3]
        got = sorted((r for r in ex if r["cluster"] == j), key=lambda r: r["rank"])
        assert [(r["id"], r["text"]) for r in got] == [(p["id"], p["text"]) for p in members]
    drift = {r["cluster"]: r for r in C.cluster_drift_feed_vs_archive(spark, sf_small).collect()}
    assert sum(r["archive_share"] for r in drift.values()) == pytest.approx(1.0)
    assert sum(r["feed_share"] for r in drift.values()) == pytest.approx(1.0)
    for j, r in drift.items():
        assert r["archive_share"] == pytest.approx(sum(p["cluster"] == j for p in posts) / len(posts))


def test_kmeans_from_given_centres(spark, sf_small):
    centres, posts = _brute(sf_small)
    vectors = np.array([brute.vector(p["text"]) for p in posts])
    current, rounds, prev = centres.copy(), 0, None
    while rounds < 100:
        d = ((vectors[:, None, :] - current[None, :, :]) ** 2).sum(axis=2)
        assign = d.argmin(axis=1)
        rounds += 1
        new = current.copy()
        for j in range(len(current)):
            if (assign == j).any():
                new[j] = vectors[assign == j].mean(axis=0)
        changed = prev is None or (assign != prev).any()
        prev, current = assign, new
        if not changed:
            break
    got = {r["cluster"]: r for r in C.kmeans_from_given_centres(spark, sf_small).collect()}
    assert {r["rounds"] for r in got.values()} == {rounds}
    for j in range(len(current)):
        assert got[j]["posts"] == (prev == j).sum()
        assert np.allclose(got[j]["center"], current[j], atol=1e-9)


def test_feed_arrival_latency(spark, sf_small):
    got = {r["day"]: r for r in FD.feed_arrival_latency(spark, sf_small).collect()}
    delays = {}
    for r in read_table(spark, sf_small, FEED_POSTS).collect():
        d = r["arrived_at"] - r["created_at"]
        delays.setdefault(r["arrived_at"].date(), []).append(d.days * 86400 + d.seconds)
    assert set(got) == set(delays)
    for day, ds in delays.items():
        ds = np.array(ds)
        assert got[day]["posts"] == len(ds) and got[day]["late_posts"] == (ds > 3600).sum()
        for q, col in ((0.5, "p50_delay_seconds"), (0.9, "p90_delay_seconds")):
            v = got[day][col]
            assert (ds <= v).sum() >= (q - 0.01) * len(ds) and (ds >= v).sum() >= (1 - q - 0.01) * len(ds)


def test_cost_by_k(spark, sf_tiny):
    rows = C.kmeans_cost_by_k(spark, sf_tiny, max_iter=20).orderBy("k").collect()
    assert [r["k"] for r in rows] == list(range(2, 11))
    assert all(1 <= r["centres"] <= r["k"] and r["cost"] >= 0 for r in rows)


def test_collect_train_score(spark, sf_tiny):
    from quillspark.plans.pipeline import collect_train_score
    got = collect_train_score(spark, sf_tiny, n=100, max_iter=20).collect()
    feed = [r for r in read_table(spark, sf_tiny, FEED_POSTS).collect() if r["text"] is not None]
    assert sorted(r["id"] for r in got) == sorted(r["id"] for r in feed)
    assert all(0 <= r["cluster"] < 10 and r["distance"] >= 0 for r in got)
