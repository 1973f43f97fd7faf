"""Trained corpus jobs: held-out accuracy, odd rows, and the whole pipeline."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quillspark.llm import neighbours, quality_model, toxicity
from quillspark.llm.documents import read_corpus_table, read_documents


def ranked_right(spark, data_dir, rows, label):
    """Share of held-out pairs of a 1 and a 0 that the score orders rightly."""
    held = rows.where("held_out").join(read_corpus_table(spark, data_dir, "labels"), "doc_id").toPandas()
    ones, zeros = held[held[label] == 1].score.to_numpy(), held[held[label] == 0].score.to_numpy()
    return np.mean([(ones > z).mean() + (ones == z).mean() / 2 for z in zeros])


def test_quality_on_held_out_documents(spark, sf_small):
    assert ranked_right(spark, sf_small, quality_model.document_quality(spark, sf_small), "quality") > 0.95


def test_toxicity_on_held_out_documents(spark, sf_small):
    large = os.path.join(os.path.dirname(sf_small), "sf0.1")
    assert ranked_right(spark, large, toxicity.document_toxicity(spark, large), "toxic") > 0.93


def test_quality_is_calibrated_to_all_labels_not_the_sample(spark):
    docs = spark.range(7000).selectExpr("id as doc_id", "'the same made-up text for all' as text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 7 > 0) as quality")
    model = quality_model.train(docs, labels, most=400)
    assert model.levels.min() > 0.8 and model.levels.max() < 0.9  # six of seven are good


def test_misspelt_words_share_their_subwords():
    good, bad = "kind words about the garden ", "you grumblewort you "
    import pyarrow as pa
    bags = toxicity.bags(pa.array([good * 3, bad + good * 2] * 40))
    model = toxicity.fit(bags, np.array([0, 1] * 40))
    fine, known, misspelt = toxicity.rate(pa.array([good * 2, bad + good * 2, "you grumblewart you " + good * 2]), model)
    assert fine < 0.5 < misspelt <= known + 0.05


@pytest.mark.parametrize("job", [quality_model, toxicity])
def test_odd_rows_get_a_score(spark, odd_dir, job):
    docs, labels = read_documents(spark, odd_dir), read_corpus_table(spark, odd_dir, "labels")
    rows = job.score_documents(docs, labels).collect()
    assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert job.score_documents(docs.where("doc_id < 0"), labels).count() == 0
    assert {r["score"] for r in job.score_documents(docs, labels.where("doc_id < 0")).collect()} == {0.5}


@pytest.mark.parametrize("partitions", [neighbours.FEWEST, 20])
def test_recall_of_learned_partitions(spark, sf_small, partitions):
    large = os.path.join(os.path.dirname(sf_small), "sf0.1")
    table = read_corpus_table(spark, large, "embeddings")
    rows = neighbours.nearest(table, F.col("vec_id") % 20 == 0, fewest=partitions)
    found, table = rows.toPandas().groupby("query_id").vec_id.agg(set), table.toPandas()
    vectors, hits = np.array(table.embedding.tolist(), float), []
    for i in np.flatnonzero(table.vec_id % 20 == 0):
        score = vectors @ vectors[i]
        score[i] = -np.inf
        hits.append(len(found[table.vec_id[i]] & set(table.vec_id[np.argsort(-score)[:20]])) / 20)
    assert np.mean(hits) >= 0.9


def test_pipeline_keeps_columns_and_clean_documents(spark, odd_dir):
    docs, kept = read_documents(spark, odd_dir), []
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, odd_dir).cache()
        if name != "packing":
            assert docs.columns == before.columns
            kept.append(docs.count())
    assert kept == sorted(kept, reverse=True) and docs.count() > 0
