"""Jobs whose cost per task or on the driver must not grow with the input."""

from __future__ import annotations

import logging
import os

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark import tables
from quillspark.plans import clustering
from quillspark.session import shared_root
from quillspark.sources.archive import read_archive_text, write_archive_text
from quillspark.streaming import feed_jobs


def files_below(path: str) -> list[str]:
    return [name for _, _, names in os.walk(path) for name in names if name != "_SUCCESS" and name != "._SUCCESS.crc"]


def test_archive_text_makes_one_file_for_each_name(spark, scratch):
    names = ["a/b=1", "plus+and%20 blank", "ünï/[x]", "c:d"]
    rows = [(name, i, f" line {i}\r" if i else "") for name in names for i in range(3)]
    write_archive_text(spark.createDataFrame(rows, "file_name string, line_no long, value string").coalesce(1), f"{scratch}/text")
    assert len(files_below(f"{scratch}/text")) <= len(names) + 3   # a cut between tasks may split a name
    assert not [name for name in files_below(f"{scratch}/text") if not name.startswith("part-")]
    assert sorted(map(tuple, read_archive_text(spark, f"{scratch}/text").collect())) == sorted(rows)


def test_feed_archive_makes_one_file_for_each_batch(spark, scratch):
    lines = [(i // 2, f'{{"id":{i}}}') for i in range(40)]
    for _ in range(2):   # the second time as after a restart
        feed_jobs.write_archive_batches(spark.createDataFrame(lines, "batch_id long, line string"), f"{scratch}/feed", 0)
    assert len(files_below(f"{scratch}/feed")) == 20
    got = feed_jobs.read_archive_batches(spark, f"{scratch}/feed").collect()
    assert sorted((r["batch_id"], r["line"]) for r in got) == sorted(lines)


def test_one_step_writes_no_vectors(spark, sf_tiny):
    before = set(os.listdir(shared_root(spark)))
    clustering.kmeans_one_step(spark, sf_tiny).collect()
    assert set(os.listdir(shared_root(spark))) == before


def test_large_tables_are_read_in_more_tasks(spark, sf_tiny, monkeypatch):
    monkeypatch.setattr(tables, "TASK_BYTES", 4096, raising=False)
    assert tables.read_table(spark, sf_tiny, tables.ARCHIVE_LINES).rdd.getNumPartitions() > spark.sparkContext.defaultParallelism


def test_tables_that_compress_well_are_dealt_by_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 100, raising=False)
    lines = spark.range(5000).selectExpr("'a' file_name", "id line_no", "repeat('x', 500) value").coalesce(1)
    lines.write.parquet(f"{scratch}/archive_lines.parquet")
    read = tables.read_table(spark, scratch, tables.ARCHIVE_LINES)
    sizes = [r["count"] for r in read.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 5000 and max(sizes) <= 110


def test_dealing_a_table_out_holds_no_rows_back(spark, scratch, monkeypatch, capsys):
    monkeypatch.setattr(tables, "TASK_ROWS", 10)
    lines = spark.range(5000).selectExpr("'a' file_name", "id line_no", "repeat('x', 500) value").coalesce(1)
    lines.write.parquet(f"{scratch}/archive_lines.parquet")
    read = tables.read_table(spark, scratch, tables.ARCHIVE_LINES)
    read.explain()
    assert "RoundRobinPartitioning" not in capsys.readouterr().out   # it sorts all rows of a task
    sizes = [r["count"] for r in read.groupBy(F.spark_partition_id()).count().collect()]
    assert sizes == [25] * 200   # a shuffle to more tasks sorts them too
    assert read.columns == lines.columns and sorted(read.collect()) == sorted(lines.collect())


def test_preview_sends_no_rows_to_the_driver(spark, sf_tiny, monkeypatch):
    monkeypatch.setattr(DataFrame, "toLocalIterator", lambda *_, **__: pytest.fail("rows were fetched"))
    monkeypatch.setattr(feed_jobs.log, "level", logging.INFO)
    feed_jobs.log.manager._clear_cache()
    shown = feed_jobs.stream_batch_preview(spark, sf_tiny)
    assert shown.count() > 0
