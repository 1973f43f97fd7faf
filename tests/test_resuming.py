"""Jobs stopped and started again, broker options, and exports that archives' readers take.

Small rows are made up for the tests.
"""

from __future__ import annotations

from unittest.mock import MagicMock

from pyspark.sql import functions as F

from quillspark.functions import json as J
from quillspark.plans import archive
from quillspark.sources.archive import parse_archive
from quillspark.streaming import feed_jobs, state_jobs
from quillspark.streaming.topic_sink import publish
from quillspark.tables import FEED_POSTS, read_table
from tests.compare import land


def test_streams_go_on_where_they_stopped(spark, sf_tiny, scratch):
    feed = read_table(spark, sf_tiny, FEED_POSTS)
    cut = feed.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    for part in (F.col("batch_id") <= cut, F.col("batch_id") > cut):
        land(feed.where(part), f"{scratch}/feed")
        run = lambda job, name: job(spark, sf_tiny, source_path=f"{scratch}/feed", work=f"{scratch}/{name}")
        first = run(state_jobs.stream_dedupe_posts, "dedupe")
        texts = run(feed_jobs.post_text_stream, "texts")
        counts = run(feed_jobs.running_language_counts_stream, "counts")
        sent = run(feed_jobs.topic_stream_sink, "topic")
    want = {r["id"]: r["b"] for r in feed.groupBy("id").agg(F.min("batch_id").alias("b")).collect()}
    got = first.collect()
    assert len(got) == len(want) and {r["id"]: r["batch_id"] for r in got} == want
    total = feed.count()
    assert (texts.count(), sent.count(), counts.agg(F.sum("posts")).first()[0]) == (total, total, total)


def test_first_arrivals_need_no_python(spark, sf_tiny, capsys):
    state_jobs.stream_dedupe_posts(spark, sf_tiny).explain()
    assert "Python" not in capsys.readouterr().out


def test_compact_text_keeps_what_is_written(spark):
    text = '{ "a" : 12345678901234567890.5 ,\n "b c" : [ 1e400, "x \\" : y" ] }'
    row = spark.createDataFrame([(text,), ('{"k": "' + "ab \\\\" * 100_000 + '"}',)], "v string")
    got = [r[0] for r in row.select(J.compact_json(F.col("v"))).collect()]
    assert got == ['{"a":12345678901234567890.5,"b c":[1e400,"x \\" : y"]}', '{"k":"' + "ab \\\\" * 100_000 + '"}']


def test_status_of_long_ids_and_wide_blanks(spark):
    lines = ['{"id":12345678901234567890,"user":{},"text":""}', " 　", '{"id":1.5,"user":{},"text":""}']
    rows = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], "file_name string, line_no long, value string")
    got = archive.line_status(parse_archive(rows)).orderBy("line_no").select("status").collect()
    assert [r[0] for r in got] == ["ok", "blank", "no_id"]


def test_text_projection_reads_the_feed_on_request(spark, sf_tiny):
    assert archive.post_text_projection(spark, sf_tiny, "feed").count() == read_table(spark, sf_tiny, FEED_POSTS).count()


def test_broker_options_reach_the_writer(monkeypatch):
    options = {"kafka.bootstrap.servers": "host:9092"}
    monkeypatch.setattr("quillspark.streaming.topic_sink._with_headers", lambda rows, topic: rows)
    rows = MagicMock()
    publish(rows, "tweets", None, 0, options)
    rows.write.format.assert_called_with("kafka")
    rows.write.format.return_value.options.assert_called_with(**options)
