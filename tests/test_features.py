"""Bigram and bucket features: golden values, edge cases, brute force."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quillspark.functions.features import bucket_array, squared_norm, term_bucket
from quillspark.functions.text import code_point_bigrams, utf16_bigrams
from tests import brute

# Buckets that Spark's string hash gives for these terms (feature width 1000).
GOLDEN = {"a": 170, "ab": 683, "ba": 220, "[a": 428, "b]": 420, "éé": 396, "é€": 851,
          "€x": 634, "日本": 791}


def test_golden_buckets(spark):
    df = spark.createDataFrame([(t,) for t in GOLDEN], "t string")
    got = {r["t"]: r["b"] for r in df.select("t", term_bucket(F.col("t")).alias("b")).collect()}
    assert got == GOLDEN
    assert {t: brute.bucket(t) for t in GOLDEN} == GOLDEN


def test_edge_texts(spark):
    # Made-up texts covering one character, empty, emoji and a newline.
    rows = [("abab",), ("a",), ("",), ("a😀b",), ("a\nb",), (None,)]
    df = spark.createDataFrame(rows, "t string").select(
        "t", code_point_bigrams(F.col("t")).alias("cp"), utf16_bigrams(F.col("t")).alias("u"),
        bucket_array(F.col("t")).alias("b"))
    got = {r["t"]: r for r in df.collect()}
    assert got["abab"]["cp"] == ["ab", "ba", "ab"]
    assert sorted(got["abab"]["b"]) == [220, 683, 683]
    assert got["a"]["cp"] == ["a"] and got["a"]["b"] == [170]
    assert got[""]["cp"] == [] and got[""]["b"] == []
    assert got["a😀b"]["cp"] == ["a😀", "😀b"]
    assert sorted(got["a😀b"]["b"]) == [49, 343]
    assert got["a😀b"]["u"] == ["a?", "😀", "?b"]
    assert got["a\nb"]["cp"] == ["a\n", "\nb"]
    assert got[None]["b"] is None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=30), min_size=1, max_size=20))
def test_buckets_and_norm_match_brute_force(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", bucket_array(F.col("t")).alias("b")).select(
        "t", "b", squared_norm(F.col("b")).alias("n")).collect()
    for r in rows:
        want = sorted(brute.bucket(g) for g in brute.bigrams(r["t"])) if r["t"] else []
        assert r["b"] == want
        v = brute.vector(r["t"]) if r["t"] else brute.vector("") * 0
        assert r["n"] == float((v ** 2).sum())


def test_buckets_are_sorted_without_a_comparison_function(spark):
    plan = spark.range(1).select(bucket_array(F.col("id").cast("string")))._jdf.queryExecution().executedPlan().toString()
    assert "sort_array" in plan and "lambda left" not in plan
