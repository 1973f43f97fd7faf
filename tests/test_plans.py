"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from quillspark.plans import archive as A
from quillspark.plans import clustering as C
from quillspark.plans import topics as TP
from quillspark.sources.archive import posts_with_text
from quillspark.tables import ARCHIVE_LINES, read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_scoring_passes_over_a_text_once_and_centres_stay_out_of_the_plan(spark, sf_small):
    texts = C.with_buckets(C.archive_text_rows(spark, sf_small), "text")
    assert "Python" not in plan(texts)
    few, many = [plan(C.assign_nearest_centre(spark, sf_small, m)) for m in ("bigram-k10-b", "bigram-k10-a")]
    assert many.count("ArrowEvalPython") == 1 and abs(len(few) - len(many)) < 200


def test_scan_reads_only_needed_columns_and_aggregates_partially(spark, sf_small):
    text = plan(A.posts_per_author_language(spark, sf_small))
    assert "ReadSchema: struct<value:string>" in text
    assert "partial_count" in text


def test_each_line_is_parsed_once(spark, sf_small):
    df = posts_with_text(read_table(spark, sf_small, ARCHIVE_LINES)).select("id", "text")
    assert optimized(df).count("parseJson") == 1


def test_top_n_per_cluster_is_limited_before_the_shuffle(spark, sf_small):
    text = plan(C.cluster_outliers(spark, sf_small))
    assert "WindowGroupLimit" in text


def test_small_side_is_broadcast(spark, sf_small):
    assert "BroadcastExchange" in plan(TP.topic_partition_lag(spark, sf_small))
