"""Cases in which rows, digits or positions could get lost.  All rows are made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quillspark.functions import json as J
from quillspark.operators.model import MODEL_SCHEMA, CentreModel, ModelError, assign, load_model
from quillspark.plans import topics
from quillspark.plans.archive import flatten_type
from quillspark.plans.clustering import read_saved_model, save_model
from quillspark.plans.topics import indent_json
from quillspark.sources.archive import read_archive_text, write_archive_text
from quillspark.sources.files import written_once
from quillspark.streaming import feed_jobs
from quillspark.streaming.replay import land_in_waves


def test_indentation_keeps_numbers_and_strings():
    text = '{"a":12345678901234567890.5,"b":[1e400,{}],"c":"x, {\\"y\\"}: [1]","d":[]}'
    assert indent_json(text) == ('{\n  "a": 12345678901234567890.5,\n  "b": [\n    1e400,\n    {}\n  ],\n'
                                 '  "c": "x, {\\"y\\"}: [1]",\n  "d": []\n}')
    plain = {"k": [1, {"m": None}], "n": "é"}
    assert indent_json(json.dumps(plain, ensure_ascii=False)) == json.dumps(plain, indent=2, ensure_ascii=False)


def test_repeated_names_are_valid_json(spark, sf_tiny):
    from quillspark.plans.archive import archive
    archive(spark, sf_tiny)
    row = spark.createDataFrame([('{"id":1,"text":"a","text":"b"}',)], "v string")
    assert row.select(J.is_single_object(F.col("v"))).first()[0]


def test_schema_fields_with_commas_colons_and_quotes():
    assert flatten_type("OBJECT<a: DECIMAL(2,1), `b: ``c`: STRING>") == [("a", "DECIMAL(2,1)"), ("b: `c", "STRING")]


def test_models_load_whole_or_fail(spark):
    row = lambda i, width, stated: ("m", i, [float(i)] * width, stated, "code_point", 42)
    seed = load_model.__globals__["HASH_SEED"]
    rows = [(*row(i, 10, 10)[:5], seed) for i in range(5000)]
    assert load_model(spark.createDataFrame(rows, MODEL_SCHEMA), "m").k == 5000
    rows[7] = (*row(7, 10, 11)[:5], seed)
    with pytest.raises(ModelError):
        load_model(spark.createDataFrame(rows, MODEL_SCHEMA), "m")


def test_commits_cover_what_was_written_and_no_more(spark, sf_small, scratch):
    read = topics.resume_from_committed_offsets(spark, sf_small, commit_path=f"{scratch}/commit")
    ends = {(r["topic"], r["partition"]): r["end"] for r in read.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("end")).collect()}
    commits = {(r["topic"], r["partition"]): r["committed_offset"] for r in spark.read.parquet(f"{scratch}/commit").collect()}
    assert ends.items() <= commits.items()
    left = topics.records(spark, sf_small).select("topic", "partition", "offset").collect()
    assert not [r for r in left if r["offset"] >= commits.get((r["topic"], r["partition"]), 1 << 62)]


def test_facts_of_the_first_start_survive_a_restart(spark, scratch):
    for n in (3, 9):
        table = written_once(spark, f"{scratch}/starts", lambda: spark.range(n))
    assert table.count() == 3


def test_waves_ascend_and_grow_with_the_data(spark, scratch):
    rows = spark.range(4000).select(F.when(F.col("id") % 40 > 0, F.col("id") % 40).alias("batch_id"), "id")
    for parts, least in ((4, 4), (80, 20)):
        path, seen = f"{scratch}/landed-{parts}", []
        for _ in land_in_waves(rows.repartition(parts), path, "batch_id", fewest=least):
            now = {r[0] or 0 for r in spark.read.parquet(path).select("batch_id").distinct().collect()}
            seen.append(now - set().union(*seen))
        assert len(seen) >= least and [b for wave in seen for b in sorted(wave)] == list(range(40))
        assert spark.read.parquet(path).count() == 4000


def test_large_batches_are_written_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(feed_jobs, "FILE_ROWS", 100)
    lines = spark.range(3000).selectExpr("if(id % 3 = 0, 0, id) as batch_id", "cast(id as string) as line")
    feed_jobs.write_archive_batches(lines, f"{scratch}/archive", 0)
    written = spark.read.text(f"{scratch}/archive").select("batch_id", F.col("_metadata.file_name").alias("file"), "value")
    assert written.count() == written.select("value").distinct().count() == 3000
    assert written.where("batch_id = 0").select("file").distinct().count() > 2


def test_lines_are_numbered_over_blocks_and_parts(spark, scratch, monkeypatch):
    rows = spark.range(5000).selectExpr("if(id < 4000, 'a/large', concat('b/', id % 7)) as file_name", "id as line_no",
                                        "if(id % 50 = 0, '', concat(id, repeat(' x', 40), char(13))) as value")
    in_file = Window.partitionBy("file_name").orderBy("line_no")
    rows = rows.withColumn("line_no", F.row_number().over(in_file) - 1)
    write_archive_text(rows, f"{scratch}/text")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = read_archive_text(spark, f"{scratch}/text").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, got)) == sorted(map(tuple, rows.collect()))
    assert spark.read.text(f"{scratch}/text").where("file_name = 'a/large'").select("_metadata.file_name").distinct().count() > 1


def test_a_failed_save_leaves_the_old_model(spark, scratch, monkeypatch):
    path, old, new = f"{scratch}/model", CentreModel([[1.0]], num_features=1), CentreModel([[2.0]], num_features=1)
    save_model(spark, old, path)
    fails = lambda self, session: session.range(1).selectExpr("assert_true(id > 0, 'made to fail') as model_id")
    with monkeypatch.context() as broken, pytest.raises(Exception, match="made to fail"):
        broken.setattr(CentreModel, "to_frame", fails)
        save_model(spark, new, path, "overwrite")
    assert read_saved_model(spark, path).first()["center"] == [1.0]
    save_model(spark, new, path, "overwrite")
    assert read_saved_model(spark, path).first()["center"] == [2.0]


def test_equal_centres_go_to_the_first(spark):
    rows = spark.createDataFrame([([0, 0, 2],), ([],), (None,), ([1],)], "b array<int>")
    model = CentreModel([[9.0, 9.0, 9.0], [2.0, 0.0, 1.0], [0.0, 1.0, 0.0], [2.0, 0.0, 1.0]], num_features=3)
    assert [(r["cluster"], r["distance"]) for r in assign(rows, "b", model).collect()] == [(1, 0.0), (2, 1.0), (2, 1.0), (2, 0.0)]
